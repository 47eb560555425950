"""Per-symbol GARCH(1,1) volatility, with the long-run variance fixed at the sample variance."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window
from barwright.functions.indicators import clip, daily_return_pct
from barwright.scaling.whole_series import map_whole_series
from barwright.schemas import BAR_KEY

MAX_PERSISTENCE = 0.999
CHANGE_LIMIT_PCT = 20.0

_FIT_COLUMNS = ["days", "alpha", "beta", "log_likelihood", "next_vol_pct"]

# Start with a grid search, because the likelihood can have several local maxima. The beta grid is
# denser near 1, where the likelihood is most sensitive; alphas are fractions of
# MAX_PERSISTENCE - beta.
_BETA_GRID = np.clip(1 - np.geomspace(1, 1 - MAX_PERSISTENCE, 24), 0, MAX_PERSISTENCE)
_ALPHA_SHARE_GRID = np.array([0, 0.02, 0.06, 0.15, 0.3, 0.45, 0.6, 0.75, 0.87, 0.95, 1])
_GRID_REFINEMENTS = 6


def garch_volatility(bars: DataFrame, min_days: int = 250) -> DataFrame:
    """Fit each symbol's maximum-likelihood ``alpha`` and ``beta`` and forecast next-day volatility.

    Symbols with fewer than ``min_days`` returns, or with only zero returns, are excluded.
    """
    daily_return = F.col("change")
    by_symbol = Window.partitionBy("symbol")
    is_eligible = (F.count(daily_return).over(by_symbol) >= min_days) & (
        F.max(daily_return * daily_return).over(by_symbol) > 0
    )
    returns = (
        bars.withColumn("change", daily_return_pct(symbol_window()))
        .withColumn("eligible", is_eligible)
        .where(F.col("eligible") & daily_return.isNotNull())
        .select(*BAR_KEY, clip(daily_return, CHANGE_LIMIT_PCT).alias("change"))
    )

    def fit_per_symbol(batch: pd.DataFrame) -> pd.DataFrame:
        groups = batch.groupby("symbol", sort=False)["change"]
        fits = [(symbol, *_fit(values.to_numpy())) for symbol, values in groups]
        return pd.DataFrame(fits, columns=["symbol", *_FIT_COLUMNS])

    schema = "symbol string, days long, " + ", ".join(
        f"{name} double" for name in _FIT_COLUMNS[1:]
    )
    return map_whole_series(returns, fit_per_symbol, schema)


def _fit(returns: np.ndarray) -> tuple[int, float, float, float, float]:
    """Fit by grid search, repeatedly refining the grid between the best point's neighbours."""
    squared_returns = returns**2
    long_run_var = squared_returns.mean()
    betas = _BETA_GRID
    alpha_shares = _ALPHA_SHARE_GRID
    for _ in range(_GRID_REFINEMENTS + 1):
        # The small margin keeps alpha + beta within the limit after rounding.
        alphas = np.outer(MAX_PERSISTENCE - betas, alpha_shares) * (1 - 1e-9)
        variances = (
            long_run_var
            + alphas[:, :, None]
            * _discounted_shock_sums(squared_returns - long_run_var, betas)[:, None, :]
        )
        fitted = variances[:, :, :-1]
        log_likelihood = -0.5 * (np.log(fitted) + squared_returns / fitted).sum(axis=2)
        i, j = np.unravel_index(log_likelihood.argmax(), log_likelihood.shape)
        best_fit = (
            alphas[i, j],
            betas[i],
            log_likelihood[i, j],
            np.sqrt(variances[i, j, -1]),
        )
        betas = _refine_grid(betas, i)
        alpha_shares = _refine_grid(alpha_shares, j)
    return len(returns), *best_fit


def _discounted_shock_sums(shocks: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute, per beta, the discounted sum of prior shocks for each day and the forecast day.

    A day's variance is the long-run variance plus alpha times this sum. Each step of the prefix
    scan doubles the summed span, which avoids a loop over days.
    """
    sums = np.tile(np.concatenate([[0.0], shocks]), (len(betas), 1))
    span = 1
    while span < sums.shape[1]:
        sums[:, span:] += betas[:, None] ** span * sums[:, :-span]
        span *= 2
    return sums


def _refine_grid(grid: np.ndarray, index: int) -> np.ndarray:
    lower = grid[max(index - 1, 0)]
    upper = grid[min(index + 1, len(grid) - 1)]
    return np.union1d(
        np.linspace(lower, grid[index], 3), np.linspace(grid[index], upper, 3)
    )
