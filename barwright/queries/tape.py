"""Batch jobs over the trade tape."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import corporate_actions, sketches, tape
from barwright.queries.inputs import read_clean_closes, read_stored_bars
from barwright.sources.inputs import read_input


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trades")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily OHLCV bars."""
    return tape.daily_bars(_read_trades(spark, data_dir))


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into five-minute bars with volume-weighted average prices (VWAP)."""
    return tape.intraday_bars(_read_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per symbol and trading session from five-minute returns."""
    sessions = read_input(spark, data_dir, "market_sessions")
    return tape.realized_volatility(_read_trades(spark, data_dir), sessions)


def trade_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and a volume spike flag for each trade."""
    return tape.trade_moving_averages(_read_trades(spark, data_dir))


def trade_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trades with outlier prices that would distort a bar's high or low."""
    return tape.trade_outliers(_read_trades(spark, data_dir))


def trades_against_prior_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest close and 20-day moving average before its trade date."""
    return tape.trades_against_prior_bar(
        _read_trades(spark, data_dir), read_clean_closes(spark, data_dir)
    )


def reconcile_trades_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor daily bars with trades to find missing days and close or volume mismatches."""
    return tape.reconcile_trades_to_bars(
        _read_trades(spark, data_dir), read_stored_bars(spark, data_dir)
    )


def back_adjust_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust trade-derived daily closes for subsequent splits and dividends."""
    actions = read_input(spark, data_dir, "corporate_actions")
    closes = tape.daily_closes(_read_trades(spark, data_dir))
    return corporate_actions.back_adjust_closes(closes, actions)


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded on each venue per day, week and month."""
    return sketches.active_symbols(_read_trades(spark, data_dir))


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's top 20 symbols by trade count."""
    return sketches.most_traded(_read_trades(spark, data_dir))
