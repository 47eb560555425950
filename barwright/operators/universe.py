"""Selection of user-requested symbols and periods, and their coverage in the bar table."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import expanding_window
from barwright.functions.indicators import SESSIONS_PER_YEAR
from barwright.functions.times import DateLike, day, in_period
from barwright.scaling.hot_keys import HotKeys, find_hot_keys
from barwright.scaling.joins import salted_join, lookup
from barwright.schemas import BAR_KEY


def select_symbols(
    stored_bars: DataFrame,
    symbols: Sequence[str],
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Filter to the given symbols and period with a predicate that is pushed down to the scan."""
    return stored_bars.where(
        F.col("symbol").isin(list(symbols)) & in_period(start, end)
    )


def select_universe(stored_bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each stored row once per ``list_id`` that covers its symbol and date."""
    return join_watchlists(
        stored_bars, watchlists, find_hot_keys(stored_bars, ["symbol"])
    )


def join_watchlists(
    df: DataFrame, watchlists: DataFrame, df_hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each row once to every watchlist covering its symbol and date, even if entries overlap.

    Each period matches only the dates not covered by the list's earlier periods. This resolves
    overlaps on the small side of the join and avoids deduplicating its output.
    """
    preceding_window = (
        Window.partitionBy("list_id", "symbol")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = _deduplicate_periods(watchlists).withColumn(
        "covered_to", F.max("last_day").over(preceding_window)
    )
    watchlist_hot_keys = find_hot_keys(
        watchlists, ["symbol"], fan_out=SESSIONS_PER_YEAR
    )
    date = F.col("date")
    return (
        salted_join(periods, df, ["symbol"], watchlist_hot_keys, df_hot_keys)
        .where(date.between(F.col("first_day"), F.col("last_day")))
        .where(F.isnull("covered_to") | (date > F.col("covered_to")))
        .select("list_id", *df.columns)
    )


def missing_symbols(
    stored_bars: DataFrame, watchlists: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each watchlist's symbols that have no rows in any of their requested periods.

    ``reason`` is ``outside_period`` for a stored symbol, ``no_bars`` for one that is listed but not
    stored, and ``unknown`` otherwise.
    """
    # collect_set is bounded: each symbol has at most one element per calendar day.
    dates_by_symbol = (
        stored_bars.select(*BAR_KEY)
        .groupBy("symbol")
        .agg(F.collect_set("date").alias("dates"))
        .join(
            listings.select("symbol", F.lit(True).alias("is_listed")), "symbol", "full"
        )
    )
    has_bars_in_period = F.exists(
        "dates", lambda date: date.between(F.col("first_day"), F.col("last_day"))
    )
    reason = (
        F.when(F.col("dates").isNotNull(), "outside_period")
        .when(F.col("is_listed"), "no_bars")
        .otherwise("unknown")
    )
    return (
        lookup(
            _deduplicate_periods(watchlists),
            dates_by_symbol,
            ["symbol"],
            hot=find_hot_keys(watchlists, ["symbol"]),
        )
        .groupBy("list_id", "symbol", reason.alias("reason"))
        .agg(F.count_if(has_bars_in_period).alias("served"))
        .where(F.col("served") == 0)
        .drop("served")
    )


def watchlist_index(
    returns: DataFrame, watchlists: DataFrame, base: float = 100
) -> DataFrame:
    """Compute an equal-weighted index per watchlist, starting from ``base`` and rebalanced daily."""
    daily_returns = (
        join_watchlists(returns.select(*BAR_KEY, "daily_return"), watchlists)
        .groupBy("list_id", "date")
        .agg(F.count("*").alias("members"), F.avg("daily_return").alias("mean_return"))
    )
    cumulative_window = expanding_window(Window.partitionBy("list_id").orderBy("date"))
    return daily_returns.select(
        "list_id",
        "date",
        "members",
        (100 * F.col("mean_return")).alias("return_pct"),
        (base * F.product(1 + F.col("mean_return")).over(cumulative_window)).alias(
            "index_level"
        ),
    )


def _deduplicate_periods(watchlists: DataFrame) -> DataFrame:
    """Keep the longest period per list, symbol and start date, capping periods at one per day."""
    first_day = F.coalesce("start_date", day(datetime.date.min.isoformat()))
    last_day = F.coalesce("end_date", day(datetime.date.max.isoformat()))
    return (
        watchlists.where(F.col("symbol").isNotNull())
        .groupBy("list_id", "symbol", first_day.alias("first_day"))
        .agg(F.max(last_day).alias("last_day"))
    )
