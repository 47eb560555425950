"""K-means segmentation of symbols by price level, volume and volatility."""

import warnings
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window
from barwright.functions.indicators import annualise_volatility, daily_return_pct
from barwright.models import parameters
from barwright.session import checkpoint

_NUM_RESTARTS = 5


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and segment centroids, expressed as z-scores of the input columns."""

    inputs: list[str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the standardised feature columns, using 0 for zero-variance features."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.inputs, self.means, self.deviations)
        ]

    def nearest(self) -> Column:
        """Return the index of the nearest centroid for each row."""
        point = self.point()

        def build_candidate(index: int, centroid: list[float]) -> Column:
            distance = sum(
                (value - coord) ** 2 for value, coord in zip(point, centroid)
            )
            return F.struct(distance.alias("distance"), F.lit(index).alias("number"))

        candidates = (build_candidate(*item) for item in enumerate(self.centres))
        return F.array_min(F.array(*candidates))["number"]


def symbol_segments(
    bars: DataFrame, model_path: str, segments: int = 5, min_bars: int = 20
) -> DataFrame:
    """Cluster symbols by log-transformed price level, volume and volatility.

    Segments are numbered by ascending price. The centroids and scaling parameters are saved to
    ``model_path``.
    """
    metrics = {
        "avg_close": F.avg("close_price"),
        "avg_volume": F.avg("volume"),
        "annualised_vol_pct": annualise_volatility(F.stddev_samp("change")),
    }
    log_features = {f"log_{name}": F.log(name) for name in metrics}
    profiles = checkpoint(
        bars.withColumn("change", daily_return_pct(symbol_window()))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .where(F.col("bars") >= min_bars)
        .withColumns(log_features)
        .dropna(subset=list(log_features))
    )
    model = _fit(profiles, list(log_features), segments)
    parameters.save_model(bars.sparkSession, model, model_path)
    return profiles.select("symbol", *metrics, model.nearest().alias("segment"))


def _fit(df: DataFrame, input_cols: list[str], k: int) -> SegmentModel:
    """Standardise ``input_cols`` and fit ``k`` centroids, or one per distinct point if fewer."""
    num_dims = len(input_cols)
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in input_cols
    )
    stats = [
        value or 0.0 for value in df.agg(*map(F.avg, input_cols), *stddevs).first()
    ]
    model = SegmentModel(
        input_cols, stats[:num_dims], stats[num_dims:], [[0.0] * num_dims]
    )
    points = df.select(F.array(*model.point()).alias("point"))

    distinct_points = sorted(point for (point,) in points.distinct().take(k + 1))
    if len(distinct_points) <= k:
        return replace(model, centres=distinct_points or model.centres)
    vectors = points.select(array_to_vector("point").alias("features"))
    # Poor initialisation can leave a cluster empty, so retry with a different seed.
    for attempt in range(_NUM_RESTARTS):
        fitted = KMeans(k=k, seed=attempt, initSteps=2 + attempt, maxIter=100).fit(
            vectors
        )
        if len(fitted.clusterCenters()) == k and all(fitted.summary.clusterSizes):
            break
    else:
        warnings.warn(
            f"{_NUM_RESTARTS} attempts left some of the {k} segments empty",
            stacklevel=2,
        )
    return replace(
        model, centres=sorted(centroid.tolist() for centroid in fitted.clusterCenters())
    )
