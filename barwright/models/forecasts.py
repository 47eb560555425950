"""Forecast next-day direction and next-month volatility from technical indicators.

Each model is fitted once for all symbols, on examples whose label was known before the cutoff,
and scores the examples from the cutoff on. Features have no look-ahead, so later bars never change
a forecast. MLlib does the fitting; scoring is a plain column expression.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import (
    symbol_window,
    expanding_window,
    trailing_stddev,
    trailing_mean,
)
from barwright.functions.indicators import clip, daily_return_pct, percent_change
from barwright.functions.times import DateLike, day
from barwright.models import parameters
from barwright.operators.indicators import feature_table
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint
from barwright.sources.tables import overwrite_table

logger = logging.getLogger(__name__)

MONTH_BARS = 20

# Percentages are clipped so that unit errors cannot dominate a fit, and offset to avoid log(0).
_PERCENT_LIMIT = 20.0
_LOG_OFFSET = 0.1


@dataclass(frozen=True)
class LinearModel:
    """The weights and intercept of a linear model over named feature columns."""

    inputs: list[str]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Return the linear predictor for each row."""
        terms = (
            weight * F.col(name) for name, weight in zip(self.inputs, self.weights)
        )
        return sum(terms, F.lit(self.intercept))


def next_day_direction(
    bars: DataFrame, output_path: str, cutoff: DateLike = "2024-01-01"
) -> DataFrame:
    """Predict the ``probability`` that the next close is at or above the current one.

    The result includes the actual outcome as ``went_up``. Writes the ``model`` table and a
    ``metrics`` table with the area under the ROC curve.
    """
    window = symbol_window()
    close = F.col("close_price")
    daily_return = F.col("daily_return_pct")
    volatility = F.col("volatility_20d")
    features = {
        "move": clip(daily_return, _PERCENT_LIMIT / 2),
        "move_in_deviations": F.coalesce(
            clip(F.try_divide(daily_return, volatility), 3), F.lit(0)
        ),
        "unchanged": (daily_return == 0).cast("double"),
        "gap_to_ma_20": clip(percent_change(close, F.col("ma_20")), _PERCENT_LIMIT),
        "gap_to_ma_50": clip(percent_change(close, F.col("ma_50")), _PERCENT_LIMIT),
        "log_volatility": _log_percent(volatility),
        "strength": F.col("rsi_14") / 100,
        "relative_volume": F.coalesce(clip(F.col("vol_ratio"), 5), F.lit(1)),
    }
    outcome_columns = {
        "went_up": F.lead(close).over(window) >= close,
        "known_on": F.lead("date").over(window),
    }
    examples = _select_labelled_examples(
        feature_table(bars), features | outcome_columns
    )
    # With so few features, reweighted least squares needs far fewer passes than a gradient solver.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4)
    model = _fit(estimator, examples, features, F.col("went_up"), cutoff)
    parameters.save_model(bars.sparkSession, model, f"{output_path}/model")

    predictions = examples.where(F.col("date") >= day(cutoff)).select(
        *BAR_KEY, "went_up", (1 / (1 + F.exp(-model.score()))).alias("probability")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions.withColumn("label", F.col("went_up").cast("double"))
    )
    has_both_classes = F.min("went_up") != F.max("went_up")
    _report_metrics(
        predictions, output_path, F.when(has_both_classes, auc).alias("area_under_roc")
    )
    return predictions


def volatility_forecast(
    bars: DataFrame, output_path: str, cutoff: DateLike = "2024-01-01"
) -> DataFrame:
    """Return ``forecast_vol`` for the next 20 days, with the trailing and actual volatility.

    The model is a log-log regression on the mean absolute return over a week, a month, a quarter
    and the full history. Writes the ``model`` table and a ``metrics`` table with the errors of the
    forecast and of the trailing baseline.
    """
    window = symbol_window()
    returns = bars.withColumn("change", daily_return_pct(window)).withColumns(
        {
            "size": F.abs(clip(F.col("change"), _PERCENT_LIMIT)),
            "trailing_vol": trailing_stddev("change", MONTH_BARS, window),
        }
    )
    features = {
        f"size_{n}": _log_percent(trailing_mean("size", n, window)) for n in (5, 20, 60)
    }
    features["size_ever"] = _log_percent(F.avg("size").over(expanding_window(window)))
    outcome_columns = {
        "trailing_vol": F.col("trailing_vol"),
        "actual_vol": F.lead("trailing_vol", MONTH_BARS).over(window),
        "known_on": F.lead("date", MONTH_BARS).over(window),
    }
    examples = _select_labelled_examples(returns, features | outcome_columns)
    estimator = LinearRegression(regParam=1e-6, solver="normal")
    model = _fit(
        estimator, examples, features, _log_percent(F.col("actual_vol")), cutoff
    )
    parameters.save_model(bars.sparkSession, model, f"{output_path}/model")

    forecast = F.greatest(F.exp(model.score()) - _LOG_OFFSET, F.lit(0.0))
    predictions = examples.where(F.col("date") >= day(cutoff)).select(
        *BAR_KEY, "trailing_vol", "actual_vol", forecast.alias("forecast_vol")
    )
    actual = F.col("actual_vol")
    errors = {
        name: F.abs(F.col(f"{name}_vol") - actual) for name in ("forecast", "trailing")
    }
    _report_metrics(
        predictions,
        output_path,
        *(F.avg(error).alias(f"{name}_mean_error") for name, error in errors.items()),
        *(
            F.percentile_approx(e, 0.5).alias(f"{name}_median_error")
            for name, e in errors.items()
        ),
    )
    return predictions


def _log_percent(value: Column) -> Column:
    return F.log(F.least(value, F.lit(_PERCENT_LIMIT)) + _LOG_OFFSET)


def _select_labelled_examples(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Select the bars that have a month of prior history and a known label."""
    has_history = F.row_number().over(symbol_window()) > MONTH_BARS
    return checkpoint(
        df.withColumns({**columns, "has_history": has_history})
        .where(F.col("has_history") & F.col("known_on").isNotNull())
        .select(*BAR_KEY, *columns)
    )


def _fit(
    estimator: Predictor,
    examples: DataFrame,
    features: dict[str, Column],
    label: Column,
    cutoff: DateLike,
) -> LinearModel:
    """Fit on labels known before the cutoff, or return a constant model if they do not vary."""
    feature_names = list(features)
    training = examples.where(F.col("known_on") < day(cutoff)).select(
        *feature_names, label.cast("double").alias("label")
    )
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        logger.warning("Too little history before %s; the forecast is constant", cutoff)
        return LinearModel(feature_names, [0.0] * len(feature_names), min_label or 0.0)
    fitted = estimator.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training
        )
    )
    return LinearModel(
        feature_names, fitted.coefficients.toArray().tolist(), fitted.intercept
    )


def _report_metrics(
    predictions: DataFrame, output_path: str, *metric_exprs: Column
) -> None:
    metrics = overwrite_table(
        predictions.agg(F.count("*").alias("rows"), *metric_exprs),
        f"{output_path}/metrics",
    )
    logger.info("Held-out quality: %s", metrics.first().asDict())
