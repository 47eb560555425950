"""Gap detection, forward filling and staleness checks based on the trading calendar.

The calendar has one row per day regardless of the number of symbols, so it is always broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window
from barwright.operators.cleaning import has_key
from barwright.scaling.hot_keys import apply_with_single_shuffle
from barwright.schemas import BAR_KEY


def _numbered(sessions: DataFrame) -> DataFrame:
    """Return each date with a sequential ``session`` index and the adjacent session dates."""
    dates = sessions.agg(F.sort_array(F.collect_list("date")).alias("dates"))
    return F.broadcast(
        dates.select("dates", F.posexplode("dates").alias("session", "date")).select(
            "session",
            "date",
            F.get("dates", F.col("session") - 1).alias("session_before"),
            F.get("dates", F.col("session") + 1).alias("session_after"),
        )
    )


def _next_value(column: str) -> Column:
    return F.lead(column).over(symbol_window())


def calendar_gaps(stored_bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each range of consecutive missing sessions between a symbol's first and last row."""

    def compute_gaps(symbol_dates: DataFrame) -> DataFrame:
        return (
            symbol_dates.distinct()
            .join(_numbered(sessions), "date")
            .select(
                "symbol",
                F.col("session_after").alias("gap_start"),
                _next_value("session_before").alias("gap_end"),
                (_next_value("session") - F.col("session") - 1)
                .cast("long")
                .alias("missing_sessions"),
            )
        )

    keys = stored_bars.where(has_key()).select(*BAR_KEY)
    return apply_with_single_shuffle(keys, ["symbol"], compute_gaps).where(
        F.col("missing_sessions") > 0
    )


def fill_sessions(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Forward-fill closes so every session from a symbol's first bar to its last has a row.

    Filled sessions have volume 0. ``source_date`` and ``stale_sessions`` give the age of the close.
    """
    calendar = _numbered(sessions).select("session", "date")
    stale_sessions = F.col("stale_sessions")
    filled_bars = (
        bars.join(calendar, "date")
        .withColumn(
            "gap", F.coalesce(_next_value("session") - F.col("session") - 1, F.lit(0))
        )
        .withColumn("stale_sessions", F.explode(F.sequence(F.lit(0), "gap")))
        .withColumn("session", F.col("session") + stale_sessions)
        .withColumnRenamed("date", "source_date")
    )
    return filled_bars.join(calendar, "session").select(
        *BAR_KEY,
        "close_price",
        F.when(stale_sessions == 0, F.col("volume")).otherwise(0).alias("volume"),
        "source_date",
        stale_sessions.cast("long").alias("stale_sessions"),
    )


def stale_symbols(
    stored_bars: DataFrame, listings: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return listed symbols that lag the table's latest date, with the sessions to backfill."""
    latest_dates = stored_bars.groupBy("symbol").agg(F.max("date").alias("latest"))
    table_max_date = latest_dates.select(F.max("latest")).scalar()
    lagging_symbols = (
        latest_dates.join(listings, "symbol")
        .select(
            "symbol",
            "latest",
            F.least(table_max_date, F.date_sub("delisted_on", 1)).alias("due"),
        )
        .where(F.col("latest") < F.col("due"))
        .withColumn("year", F.explode(F.sequence(F.year("latest"), F.year("due"))))
    )
    calendar = F.broadcast(sessions.select("date", F.year("date").alias("year")))
    return (
        lagging_symbols.join(calendar, "year")
        .where((F.col("date") > F.col("latest")) & (F.col("date") <= F.col("due")))
        .groupBy("symbol", "latest")
        .agg(
            F.count("*").alias("overdue_sessions"),
            F.min("date").alias("fetch_from"),
            F.max("date").alias("fetch_to"),
        )
    )
