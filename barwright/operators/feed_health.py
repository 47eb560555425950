"""Latency and data quality metrics for each venue's trade feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.times import (
    MICROSECONDS_PER_SECOND,
    interval_start,
    microseconds_between,
)
from barwright.operators.tape import is_valid_trade

_COUNTS = ("trade_count", "invalid_count", "late_count")


def window_counts(trades: DataFrame, late_seconds: int = 10) -> DataFrame:
    """Count total, invalid and late trades per venue in 1-hour windows sliding by 15 minutes.

    Windows are based on ``reported_at``, and ``trades`` must already be deduplicated. Trades are
    pre-aggregated into 15-minute buckets, so only the aggregates are replicated into four windows.
    """
    delay = microseconds_between(F.col("traded_at"), F.col("reported_at"))
    bucket_counts = (
        trades.withColumn("delay", delay)
        .groupBy("venue", interval_start("reported_at", 15).alias("quarter"))
        .agg(
            F.count("*").alias("trade_count"),
            (F.count("*") - F.count_if(is_valid_trade())).alias("invalid_count"),
            F.count_if(F.col("delay") > late_seconds * MICROSECONDS_PER_SECOND).alias(
                "late_count"
            ),
            F.max("delay").alias("max_delay_us"),
        )
    )
    window_start = F.window("quarter", "1 hour", "15 minutes")["start"]
    return add_up(bucket_counts.withColumn("window_start", window_start))


def add_up(counts: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of trades into one row per venue and window."""
    return counts.groupBy("venue", "window_start").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.max("max_delay_us").alias("max_delay_us")
    )
