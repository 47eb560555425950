"""Jobs that compute the core features and profile the stored bar table."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import features, profiles
from barwright.plans import feature_runs
from barwright.queries.inputs import read_stored_bars, resolve_work_folder


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max close and the number of trading days per symbol."""
    return features.price_summary(read_stored_bars(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day and 50-day moving averages of the close per symbol and date."""
    return features.moving_averages(read_stored_bars(spark, data_dir))


def returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their 20-day volatility, in percent."""
    return features.returns_volatility(read_stored_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest volume spikes across all symbols after 2022-01-01."""
    return features.volume_spikes(read_stored_bars(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day Relative Strength Index per symbol and date, using simple averages."""
    return features.rsi(read_stored_bars(spark, data_dir))


def feature_batch_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all five core features as tables and summarise each per symbol."""
    stored_bars = read_stored_bars(spark, data_dir)
    return feature_runs.feature_batch_run(
        stored_bars, resolve_work_folder(spark, work_dir)
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last date for each stored symbol."""
    return profiles.symbol_coverage(read_stored_bars(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, symbol count and date range of the bar table."""
    return profiles.table_profile(read_stored_bars(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows, the cheapest sanity check after a load."""
    return profiles.row_count(read_stored_bars(spark, data_dir))


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored symbols in sorted order, for a symbol picker."""
    return profiles.list_symbols(read_stored_bars(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last stored date, for a date picker."""
    return profiles.date_bounds(read_stored_bars(spark, data_dir))
