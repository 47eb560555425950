"""Models fitted to the cleaned bars."""

from pyspark.sql import DataFrame, SparkSession

from barwright.models import (
    anomalies,
    factor,
    forecasts,
    garch,
    regimes,
    segments,
    similarity,
)
from barwright.queries.inputs import (
    read_clean_closes,
    read_clean_bars,
    resolve_work_folder,
)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of daily returns."""
    return factor.market_factor_loadings(read_clean_closes(spark, data_dir))


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by daily returns."""
    return similarity.similar_symbols(read_clean_closes(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day volatility."""
    return garch.garch_volatility(read_clean_closes(spark, data_dir))


def next_day_direction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each symbol's next close is flat or higher, from 2024 onward."""
    return forecasts.next_day_direction(
        read_clean_closes(spark, data_dir), resolve_work_folder(spark, work_dir)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast each symbol's volatility over the next 20 days, for dates from 2024 onward."""
    bars = read_clean_closes(spark, data_dir)
    return forecasts.volatility_forecast(bars, resolve_work_folder(spark, work_dir))


def symbol_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster symbols into five segments by price level, volume and volatility."""
    model_path = f"{resolve_work_folder(spark, work_dir)}/model"
    return segments.symbol_segments(read_clean_closes(spark, data_dir), model_path)


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute a multivariate anomaly score for each bar from its return, range and volume."""
    model_path = f"{resolve_work_folder(spark, work_dir)}/model"
    return anomalies.bar_anomaly_scores(read_clean_bars(spark, data_dir), model_path)


def market_regimes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each trading day's market regime as calm or turbulent."""
    model_path = f"{resolve_work_folder(spark, work_dir)}/model"
    return regimes.market_regimes(read_clean_closes(spark, data_dir), model_path)
