"""Jobs that compute per-symbol indicators and signals from the cleaned bars."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import indicators, signals, smoothing
from barwright.queries.inputs import (
    read_clean_closes,
    read_clean_bars,
    resolve_work_folder,
)
from barwright.sources.tables import overwrite_table


def feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one wide table with every core indicator per symbol and date."""
    features = indicators.feature_table(read_clean_closes(spark, data_dir))
    return overwrite_table(features, f"{resolve_work_folder(spark, work_dir)}/features")


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger Bands (2 standard deviations) and the 14-day average true range."""
    return indicators.volatility_bands(read_clean_bars(spark, data_dir))


def rolling_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low of the close, and flag new highs and lows."""
    return indicators.rolling_year_range(read_clean_closes(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly, monthly and yearly bars with their returns."""
    return indicators.resample_bars(read_clean_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-day and 26-day EMAs, the MACD line and its signal line."""
    return smoothing.ema_macd(read_clean_closes(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day RSI with Wilder's smoothing, as used by most charting tools."""
    return smoothing.wilder_rsi(read_clean_closes(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which each symbol's 20-day and 50-day moving averages cross."""
    return signals.ma_crossovers(read_clean_closes(spark, data_dir))


def crossover_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold, per symbol."""
    return signals.crossover_strategy_returns(read_clean_closes(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive overbought or oversold bars for each symbol."""
    return signals.rsi_episodes(read_clean_closes(spark, data_dir))


def spike_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day and forward returns for each volume spike."""
    return signals.spike_forward_returns(read_clean_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    return signals.max_drawdown(read_clean_closes(spark, data_dir))
