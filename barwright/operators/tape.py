"""Bars and indicators from the trade tape.

``trades`` is the raw tape and ``valid_trades`` is the result of ``distinct_valid_trades``. Event time
is used rather than report time, so a late-arriving trade counts on the day it was executed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import (
    symbol_window,
    sorted_array_median,
    expanding_window,
    sorted_values,
    trailing_mean,
)
from barwright.functions.indicators import percent_change, previous_close
from barwright.functions.times import day, interval_start
from barwright.operators.cleaning import closing_bars, is_valid_bar
from barwright.scaling.hot_keys import (
    find_hot_keys,
    apply_with_single_shuffle,
    repartition_by_row_count,
)
from barwright.scaling.joins import as_of_join, lookup
from barwright.scaling.series import Series
from barwright.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS
from barwright.session import checkpoint

TRADE_ORDER = ["traded_at", "trade_id"]


def is_valid_trade() -> Column:
    """Check for a symbol, a positive price and positive shares. Treat a null result as invalid."""
    return F.col("symbol").isNotNull() & (F.col("price") > 0) & (F.col("shares") > 0)


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep the rows that pass ``is_valid_trade`` and add a ``date`` column."""
    valid_trades = trades.where(is_valid_trade()).select(
        "symbol", *TRADE_ORDER, "price", "shares"
    )
    return _with_date(valid_trades)


def distinct_valid_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated valid trades. Redelivered rows are exact duplicates."""
    return filter_valid_trades(trades).distinct()


def _with_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("date", F.col("traded_at").cast("date"))


def as_partial_bars(valid_trades: DataFrame, *keys: Column | str) -> DataFrame:
    """Convert each valid trade to a partial bar that ``merge_partial_bars`` can aggregate."""
    trade = F.struct(*TRADE_ORDER, "price")
    return valid_trades.select(
        *keys,
        trade.alias("first_trade"),
        trade.alias("last_trade"),
        F.col("price").alias("high_price"),
        F.col("price").alias("low_price"),
        F.col("shares").alias("volume"),
        F.lit(1).cast("long").alias("trade_count"),
        (F.col("price") * F.col("shares")).alias("turnover"),
    )


def merge_partial_bars(partial_bars: DataFrame, *keys: str) -> DataFrame:
    """Aggregate to one bar per key. Results can be merged again, in any order, as trades arrive."""
    merged = partial_bars.groupBy(*keys).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *(F.sum(name).alias(name) for name in ("volume", "trade_count", "turnover")),
    )
    return merged.withColumns(
        {
            "open_price": F.col("first_trade.price"),
            "close_price": F.col("last_trade.price"),
            "vwap": F.col("turnover") / F.col("volume"),
        }
    )


def _apply_by_symbol_day(
    trades: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate valid trades and apply ``transform``, which groups by symbol and day.

    Deduplication holds all of a task's trades in memory. To bound task size, hot days are
    partitioned by minute, which leaves few partial bars to merge, and hot minutes by trade ID.
    """

    def deduplicate(valid_trades: DataFrame) -> DataFrame:
        return valid_trades.distinct()

    def deduplicate_hot_minutes(hot_trades: DataFrame) -> DataFrame:
        return apply_with_single_shuffle(hot_trades, ["trade_id"], deduplicate)

    def transform_hot_days(hot_trades: DataFrame) -> DataFrame:
        trades_with_minute = hot_trades.withColumn(
            "minute", interval_start("traded_at", 1)
        )
        return transform(
            apply_with_single_shuffle(
                trades_with_minute,
                ["symbol", "minute"],
                deduplicate,
                deduplicate_hot_minutes,
            )
        )

    return apply_with_single_shuffle(
        filter_valid_trades(trades),
        BAR_KEY,
        lambda df: transform(deduplicate(df)),
        transform_hot_days,
    )


def daily_bars(trades: DataFrame) -> DataFrame:
    """Build one unadjusted bar per symbol and calendar day, including out-of-session trades."""

    def build_bars(valid_trades: DataFrame) -> DataFrame:
        return merge_partial_bars(as_partial_bars(valid_trades, *BAR_KEY), *BAR_KEY)

    return _apply_by_symbol_day(trades, build_bars).select(*BAR_COLUMNS)


def daily_closes(trades: DataFrame) -> DataFrame:
    """Return the same closes as ``daily_bars``, skipping deduplication as it cannot affect them."""
    partial_bars = as_partial_bars(filter_valid_trades(trades), *BAR_KEY)
    return merge_partial_bars(partial_bars, *BAR_KEY).select(*BAR_KEY, "close_price")


def _interval_bars(valid_trades: DataFrame, minutes: int) -> DataFrame:
    bar_start = interval_start("traded_at", minutes).alias("bar_start")
    return merge_partial_bars(
        as_partial_bars(valid_trades, *BAR_KEY, bar_start), *BAR_KEY, "bar_start"
    )


def intraday_bars(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Build bars of length ``minutes``, each with its own VWAP and the day's cumulative VWAP."""
    cumulative_window = expanding_window(
        Window.partitionBy(*BAR_KEY).orderBy("bar_start")
    )
    day_vwap = F.sum("turnover").over(cumulative_window) / F.sum("volume").over(
        cumulative_window
    )

    def build_bars(valid_trades: DataFrame) -> DataFrame:
        return _interval_bars(valid_trades, minutes).withColumn("day_vwap", day_vwap)

    return _apply_by_symbol_day(trades, build_bars).select(
        "symbol", "bar_start", *BAR_VALUE_COLUMNS, "trade_count", "vwap", "day_vwap"
    )


def realized_volatility(
    trades: DataFrame, sessions: DataFrame, minutes: int = 5
) -> DataFrame:
    """Compute the square root of the sum of squared interval returns per symbol and session."""
    traded_at = F.col("traded_at")
    # Broadcast the calendar: it has one row per day regardless of the number of trades.
    session_trades = (
        filter_valid_trades(trades)
        .join(F.broadcast(sessions), "date")
        .where((traded_at >= F.col("opens_at")) & (traded_at < F.col("closes_at")))
    )
    window = Window.partitionBy(*BAR_KEY).orderBy("bar_start")
    # No deduplication needed: only closing prices are used, and duplicates cannot change them.
    return (
        _interval_bars(session_trades, minutes)
        .withColumn("change", 100 * (F.col("close_price") / previous_close(window) - 1))
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("intervals"),
            F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("realized_vol_pct"),
        )
    )


def _trade_series(trades: DataFrame) -> Series:
    """Build each symbol's full series of valid trades, dropping duplicates (adjacent once sorted)."""
    return (
        Series.of(filter_valid_trades(trades).drop("date"), ["symbol"], TRADE_ORDER)
        .with_columns(lambda w: {"id_before": F.lag("trade_id").over(w)}, behind=1)
        .where(~F.col("trade_id").eqNullSafe(F.col("id_before")))
    )


def trade_outliers(
    trades: DataFrame, neighbours: int = 5, factor: float = 2
) -> DataFrame:
    """Return trades priced more than ``factor`` times above or below the centred rolling median."""
    windowed = _trade_series(trades).with_columns(
        lambda w: {
            "prices": sorted_values("price", w.rowsBetween(-neighbours, neighbours))
        },
        behind=neighbours,
        ahead=neighbours,
    )
    median = sorted_array_median("prices").alias("median_price")
    return (
        windowed.select("trade_id", "symbol", "traded_at", "price", median)
        .withColumn("ratio", F.col("price") / F.col("median_price"))
        .where(~F.col("ratio").between(1 / factor, factor))
    )


def trade_moving_averages(trades: DataFrame) -> DataFrame:
    """Compute 20- and 50-trade mean prices and flag trades over twice the 30-trade mean size."""
    windowed = _trade_series(trades).with_columns(
        lambda w: {
            "ma_20": trailing_mean("price", 20, w),
            "ma_50": trailing_mean("price", 50, w),
            "spike": F.col("shares") > 2 * trailing_mean("shares", 30, w),
        },
        behind=49,
    )
    return windowed.select(
        "trade_id", "symbol", "traded_at", "price", "ma_20", "ma_50", "spike"
    )


def trades_against_prior_bar(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Enrich each valid trade with the latest close and 20-day average from before its date.

    The as-of join runs once per symbol and day; trades are then equi-joined to the result.
    """
    bar_history = bars.select(
        *BAR_KEY,
        F.col("date").alias("prior_date"),
        F.col("close_price").alias("prior_close"),
        trailing_mean("close_price", 20, symbol_window()).alias("prior_ma_20"),
    )
    symbol_dates = (
        _with_date(trades).where(F.col("symbol").isNotNull()).select(*BAR_KEY)
    )
    prior_bars = as_of_join(symbol_dates.distinct(), bar_history)
    # Deduplicate after the join to reuse its shuffle.
    enriched_trades = lookup(
        filter_valid_trades(trades),
        prior_bars,
        BAR_KEY,
        hot=find_hot_keys(symbol_dates, BAR_KEY),
    )
    return enriched_trades.distinct().select(
        "trade_id",
        "symbol",
        "price",
        "prior_date",
        "prior_close",
        "prior_ma_20",
        percent_change(F.col("price"), F.col("prior_close")).alias("change_pct"),
    )


def reconcile_trades_to_bars(trades: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare vendor and trade-derived bars over the tape's dates, for symbols with vendor bars."""
    trade_bars = checkpoint(
        daily_bars(trades).select(
            *BAR_KEY,
            F.col("close_price").alias("trade_close"),
            F.col("volume").alias("trade_volume"),
        )
    )
    min_date, max_date, trade_bar_count = trade_bars.agg(
        F.min("date"), F.max("date"), F.count("*")
    ).first()
    vendor_symbols = stored.where(is_valid_bar()).select("symbol").distinct()
    # Avoid a semi-join: Spark would push it below the repartition that sizes its tasks.
    covered_trade_bars = repartition_by_row_count(
        trade_bar_count, trade_bars, ["symbol"]
    ).join(
        repartition_by_row_count(trade_bar_count, vendor_symbols, ["symbol"]), "symbol"
    )
    stored_in_range = stored.where(F.col("date").between(day(min_date), day(max_date)))
    vendor_bars = closing_bars(stored_in_range).select(
        *BAR_KEY,
        F.col("close_price").alias("bar_close"),
        F.col("volume").alias("bar_volume"),
    )
    total_row_count = trade_bar_count + stored_in_range.count()
    measures = ["trade_close", "bar_close", "trade_volume", "bar_volume"]
    status = (
        F.when(F.isnull("trade_close"), "bar_only")
        .when(F.isnull("bar_close"), "trades_only")
        .otherwise("both")
    )
    return (
        repartition_by_row_count(total_row_count, covered_trade_bars, BAR_KEY)
        .join(
            repartition_by_row_count(total_row_count, vendor_bars, BAR_KEY),
            BAR_KEY,
            "full",
        )
        .select(
            *BAR_KEY,
            status.alias("status"),
            *measures,
            F.try_divide("trade_volume", "bar_volume").alias("volume_ratio"),
        )
    )
