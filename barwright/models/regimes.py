"""Detect calm and turbulent market regimes with a two-state hidden Markov model.

Spark aggregates the bars to a few statistics per day. The model runs sequentially over these on the
driver, which is safe because the number of days is bounded. Its labels are joined back by date.
"""

import warnings
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window
from barwright.functions.indicators import clip, daily_return_pct
from barwright.models import parameters
from barwright.session import checkpoint

_CHANGE_LIMIT_PCT = 20.0
_STRESS_FEATURES = ("mean_move_pct", "market_return_pct", "breadth")
_MAX_ITERATIONS = 500
_VARIANCE_FLOOR = 1e-4

# Emissions are Student's t rather than Gaussian, so one outlier day does not switch the regime.
_DEGREES_OF_FREEDOM = 4


@dataclass(frozen=True)
class RegimeModel:
    """The calm and turbulent state means, their shared covariance and the switch probability."""

    means: list[list[float]]
    covariance: list[list[float]]
    switch_chance: float


def market_regimes(
    bars: DataFrame, model_path: str, typical_days: int = 126
) -> DataFrame:
    """Label each trading day ``calm`` or ``turbulent``, and number the resulting phases.

    The daily features are the mean absolute return, the market return and the market breadth.
    ``typical_days`` is the expected regime duration, and days on which few symbols traded are
    down-weighted. ``turbulence``, the probability behind the label, uses future data: it describes
    history and is not a trading signal.
    """
    daily_return = F.col("change")
    daily_stats = checkpoint(
        bars.withColumn("change", daily_return_pct(symbol_window()))
        .withColumn("change", clip(daily_return, _CHANGE_LIMIT_PCT))
        .groupBy("date")
        .agg(
            F.count(daily_return).alias("symbols"),
            F.avg(F.abs(daily_return)).alias("mean_move_pct"),
            F.avg(daily_return).alias("market_return_pct"),
            F.avg(F.signum(daily_return)).alias("breadth"),
        )
    )
    days = daily_stats.fillna(0.0).toArrow().sort_by("date")
    symbol_counts = days["symbols"].to_numpy()
    turbulence = np.zeros(len(days))
    if symbol_counts.any():
        features = np.log1p(
            np.abs(np.column_stack([days[name] for name in _STRESS_FEATURES]))
        )
        weights = np.minimum(
            symbol_counts / np.median(symbol_counts[symbol_counts > 0]), 1
        )
        model, turbulence = _fit_em(features, weights, 1 / typical_days)
        parameters.save_model(bars.sparkSession, model, model_path)

    is_turbulent = turbulence > 0.5
    labels = {
        "date": days["date"],
        "turbulence": turbulence,
        "regime": np.where(is_turbulent, "turbulent", "calm"),
        "phase": 1 + np.cumsum(np.diff(is_turbulent, prepend=is_turbulent[:1])),
    }
    return daily_stats.join(
        F.broadcast(bars.sparkSession.createDataFrame(pa.table(labels))), "date"
    )


def _fit_em(
    features: np.ndarray, weights: np.ndarray, switch_prob: float
) -> tuple[RegimeModel, np.ndarray]:
    """Fit by expectation-maximisation, initialising days with above-average moves as turbulent."""
    turbulence = 1.0 * (features[:, 0] > np.average(features[:, 0], weights=weights))
    variance_floor = _VARIANCE_FLOOR * np.eye(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        state_weights = [
            posterior * weights + 1e-12 for posterior in (1 - turbulence, turbulence)
        ]
        sorted_means = sorted(
            np.average(features, axis=0, weights=w).tolist() for w in state_weights
        )
        # With a shared covariance, states differ only in mean, so neither just absorbs noisy days.
        scatter = sum(
            w.sum() * np.cov(features.T, aweights=w, ddof=0) for w in state_weights
        )
        model = RegimeModel(
            sorted_means,
            (scatter / weights.sum() + variance_floor).tolist(),
            switch_prob,
        )
        previous_turbulence = turbulence
        turbulence = _turbulence_posterior(model, features, weights)
        if np.abs(turbulence - previous_turbulence).max() < 1e-3:
            break
    else:
        warnings.warn(
            f"The regimes were still shifting after {_MAX_ITERATIONS} steps",
            stacklevel=2,
        )
    return model, turbulence


def _turbulence_posterior(
    model: RegimeModel, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each day's posterior probability of turbulence by the forward-backward algorithm."""
    offsets = features[:, None, :] - np.array(model.means)
    sq_distances = np.einsum(
        "dsi,ij,dsj->ds", offsets, np.linalg.inv(model.covariance), offsets
    )
    density = (1 + sq_distances / _DEGREES_OF_FREEDOM) ** (
        -(_DEGREES_OF_FREEDOM + features.shape[1]) / 2
    )
    likelihood_ratios = (density[:, 1] / density[:, 0]) ** weights
    switch_prob = model.switch_chance

    def update_odds(odds: float, ratio: float) -> float:
        return (odds * ratio * (1 - switch_prob) + switch_prob) / (
            odds * ratio * switch_prob + 1 - switch_prob
        )

    def propagate_odds(ratios: np.ndarray) -> np.ndarray:
        return np.fromiter(accumulate(ratios[:-1], update_odds, initial=1.0), float)

    odds = (
        propagate_odds(likelihood_ratios)
        * likelihood_ratios
        * propagate_odds(likelihood_ratios[::-1])[::-1]
    )
    return odds / (1 + odds)
