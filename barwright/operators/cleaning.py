"""Deduplication and data quality checks for raw bar tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import (
    symbol_window,
    sorted_array_median,
    expanding_window,
    sorted_values,
)
from barwright.functions.indicators import previous_close
from barwright.scaling.hot_keys import find_hot_keys, apply_with_single_shuffle
from barwright.scaling.joins import lookup
from barwright.scaling.series import Series
from barwright.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Deduplication keeps the row that sorts highest on these columns; nulls sort lowest.
DEDUP_ORDER = ["volume", "close_price", "high_price", "low_price", "open_price"]


def has_key() -> Column:
    """Return whether a row has both a symbol and a date."""
    return F.col("symbol").isNotNull() & F.col("date").isNotNull()


def is_valid_bar() -> Column:
    """Return whether a row has a non-null key and a positive close."""
    return has_key() & (F.col("close_price") > 0)


def closing_bars(stored: DataFrame, latest: int | None = None) -> DataFrame:
    """Return one close and volume per symbol and date, from the rows with a positive close.

    If ``latest`` is set, keep only that many of each symbol's most recent bars. Spark drops older
    bars before the shuffle.
    """
    return _deduplicate_bars(stored, ["volume", "close_price"], latest)


def full_bars(stored: DataFrame) -> DataFrame:
    """Return the same bars as ``closing_bars``, including their open, high and low."""
    return _deduplicate_bars(stored, DEDUP_ORDER).select(*BAR_COLUMNS)


def _deduplicate_bars(
    stored: DataFrame, value_cols: Sequence[str], latest: int | None = None
) -> DataFrame:
    """Keep the highest-ranked valid row per bar key, partitioned by symbol and sorted.

    Deduplication shares the shuffle and sort that the caller's window functions already need. Only
    hot symbols incur a second shuffle, which pre-aggregates them to one row per date.
    """
    valid_bars = stored.where(is_valid_bar()).select(*BAR_KEY, *value_cols)
    hot_keys = find_hot_keys(stored, ["symbol"])
    if hot_keys:
        regular_rows, hot_rows = hot_keys.split(valid_bars)
        deduped = hot_rows.groupBy(*BAR_KEY).agg(
            F.max(F.struct(*value_cols)).alias("best")
        )
        valid_bars = regular_rows.unionByName(deduped.select(*BAR_KEY, "best.*"))
    if latest:
        recency_rank = F.dense_rank().over(
            Window.partitionBy("symbol").orderBy(F.desc("date"))
        )
        valid_bars = (
            valid_bars.withColumn("age", recency_rank)
            .where(F.col("age") <= latest)
            .drop("age")
        )
    else:
        valid_bars = hot_keys.in_bounded_tasks(valid_bars, ["symbol"])
    dedup_window = Window.partitionBy("symbol").orderBy(
        "date", *map(F.desc, value_cols)
    )
    return (
        valid_bars.withColumn("date_above", F.lag("date").over(dedup_window))
        .where(~F.col("date").eqNullSafe(F.col("date_above")))
        .drop("date_above")
    )


def dedupe_bars(stored: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, counting total (``copies``) and distinct (``versions``) rows.

    Values are not validated; only rows with a null key are excluded. A symbol too large for one
    task is further partitioned by date, and an oversized date by all bar columns.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*BAR_COLUMNS).agg(F.count("*").alias("copies"))

    def select_preferred(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*BAR_KEY).agg(
            F.max(F.struct(*DEDUP_ORDER)).alias("best"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )

    def dedupe(df: DataFrame) -> DataFrame:
        return select_preferred(count_copies(df))

    def dedupe_hot_dates(hot_rows: DataFrame) -> DataFrame:
        return select_preferred(
            apply_with_single_shuffle(hot_rows, BAR_COLUMNS, count_copies)
        )

    def dedupe_hot_symbols(hot_rows: DataFrame) -> DataFrame:
        return apply_with_single_shuffle(hot_rows, BAR_KEY, dedupe, dedupe_hot_dates)

    return apply_with_single_shuffle(
        stored.where(has_key()), ["symbol"], dedupe, dedupe_hot_symbols
    ).select(
        *BAR_KEY, *(f"best.{name}" for name in BAR_VALUE_COLUMNS), "copies", "versions"
    )


def with_rule_violations(
    stored: DataFrame, sessions: DataFrame, listings: DataFrame
) -> DataFrame:
    """Add ``rules``, the names of the data quality rules each row violates (empty if valid).

    A comparison with null does not count as a violation.
    """
    date = F.col("date")
    hot_keys = find_hot_keys(stored, ["symbol"])
    listed_symbols = listings.select("symbol", F.lit(True).alias("is_listed"))
    # Safe to broadcast: the calendar has one row per day regardless of the number of symbols.
    calendar = F.broadcast(sessions.select("date", F.lit(True).alias("is_session")))
    flagged = Series.of(stored, ["symbol"], ["date"], hot_keys).with_columns(
        lambda w: {
            "has_twin": (date == F.lag(date).over(w)) | (date == F.lead(date).over(w))
        },
        behind=1,
        ahead=1,
    )
    rules = {
        "missing_key": ~has_key(),
        "missing_value": reduce(operator.or_, map(F.isnull, BAR_VALUE_COLUMNS)),
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "negative_volume": F.col("volume") < 0,
        "bad_range": (F.col("high_price") < F.greatest(*PRICE_COLUMNS))
        | (F.col("low_price") > F.least(*PRICE_COLUMNS)),
        "off_calendar": date.isNotNull() & F.isnull("is_session"),
        "unlisted": F.col("symbol").isNotNull() & F.isnull("is_listed"),
        "repeated_key": has_key() & F.col("has_twin"),
    }
    violations = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    return (
        lookup(flagged.select("*"), listed_symbols, ["symbol"], hot=hot_keys)
        .join(calendar, "date", "left")
        .select(*BAR_COLUMNS, violations.alias("rules"))
    )


def price_outliers(
    bars: DataFrame, neighbours: int = 5, factor: float = 2
) -> DataFrame:
    """Find closes more than ``factor`` times above or below the centred rolling median."""
    centred_window = symbol_window().rowsBetween(-neighbours, neighbours)
    return (
        bars.withColumn("closes", sorted_values("close_price", centred_window))
        .select(
            *BAR_KEY, "close_price", sorted_array_median("closes").alias("median_close")
        )
        .withColumn("ratio", F.col("close_price") / F.col("median_close"))
        .where(~F.col("ratio").between(1 / factor, factor))
    )


def flat_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` equal closes, caused by halts or stale vendor prices.

    These runs push volatility towards 0 and, once they fill the RSI window, the RSI to 100.
    ``idle_bars`` counts the bars in the run with no volume.
    """
    window = symbol_window()
    price_changed = ~F.col("close_price").eqNullSafe(previous_close(window))
    return (
        bars.withColumn(
            "start_date",
            F.max(F.when(price_changed, F.col("date"))).over(expanding_window(window)),
        )
        .groupBy("symbol", "start_date", "close_price")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            (F.count("*") - F.count_if(F.col("volume") > 0)).alias("idle_bars"),
        )
        .where(F.col("bars") >= min_bars)
        .select("symbol", "start_date", "end_date", "close_price", "bars", "idle_bars")
    )
