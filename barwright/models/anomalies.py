"""Multivariate anomaly detection on each bar's return, range and volume."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window
from barwright.functions.indicators import previous_close
from barwright.models import parameters
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint

ANOMALY_FEATURES = ["return", "range", "volume"]

# The 99.9th percentile of the Mahalanobis distance for a three-dimensional normal distribution.
DISTANCE_THRESHOLD = 4.03

_REFITS = 2
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class BaselineModel:
    """The mean and covariance of ``ANOMALY_FEATURES`` on non-anomalous days."""

    means: list[float]
    covariance: list[list[float]]

    def offsets(self) -> list[Column]:
        """Return the mean-centred features. Null features are imputed with the mean."""
        return [
            F.coalesce(F.col(name) - mean, F.lit(0.0))
            for name, mean in zip(ANOMALY_FEATURES, self.means)
        ]

    def distance(self) -> Column:
        """Return the Mahalanobis distance from the mean.

        It accounts for correlation, so a large move scores higher on low than on high volume.
        """
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        offsets = self.offsets()
        whitened = (
            sum(weight * x for weight, x in zip(row, offsets))
            for row in whitening.tolist()
        )
        return F.sqrt(sum(z * z for z in whitened))

    def oddest_aspect(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            F.struct(F.abs(offset / stddev).alias("size"), F.lit(name).alias("name"))
            for name, offset, stddev in zip(ANOMALY_FEATURES, self.offsets(), stddevs)
        )
        return F.greatest(*z_scores)["name"]


def bar_anomaly_scores(bars: DataFrame, model_path: str) -> DataFrame:
    """Score every full bar by its distance from the baseline, and name each anomaly's cause.

    Each feature is scaled by its per-symbol median, so one model covers all symbols. The model is
    refitted without its outliers, which would otherwise inflate the covariance and mask others.
    """
    close = F.col("close_price")
    raw_features = {
        "return": F.abs(F.log(close / previous_close(symbol_window()))),
        "range": (F.col("high_price") - F.col("low_price")) / close,
        "volume": F.col("volume").cast("double"),
    }

    def scale_by_symbol_median(name: str) -> Column:
        value = F.col(name)
        # A symbol has at most one bar per day, so Spark's in-memory median is safe here.
        median = F.median(F.when(value > 0, value)).over(Window.partitionBy("symbol"))
        return (F.signum(value) * F.log1p(F.abs(value) / median)).alias(name)

    scaled_features = map(scale_by_symbol_median, ANOMALY_FEATURES)
    features = checkpoint(
        bars.withColumns(raw_features).select(*BAR_KEY, *scaled_features)
    )
    model = _fit(features)
    for _ in range(_REFITS):
        model = _fit(features.where(model.distance() <= DISTANCE_THRESHOLD))
    parameters.save_model(bars.sparkSession, model, model_path)

    is_anomaly = F.col("anomaly_score") > DISTANCE_THRESHOLD
    return features.withColumn("anomaly_score", model.distance()).select(
        *BAR_KEY,
        "anomaly_score",
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, model.oddest_aspect()).alias("cause"),
    )


def _fit(features: DataFrame) -> BaselineModel:
    """Estimate the feature means and covariance.

    Means ignore nulls. The covariance is averaged over all rows, since scoring also imputes nulls.
    """
    means = [
        mean or 0.0 for mean in features.agg(*map(F.avg, ANOMALY_FEATURES)).first()
    ]
    offsets = BaselineModel(means, []).offsets()
    products = features.agg(*(F.avg(x * y) for x in offsets for y in offsets)).first()
    covariance = np.reshape(
        [value or 0.0 for value in products],
        (len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)),
    )
    return BaselineModel(
        means, (covariance + _VARIANCE_FLOOR * np.eye(len(ANOMALY_FEATURES))).tolist()
    )
