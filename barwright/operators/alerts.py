"""Alerts on unusual intraday volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window, expanding_window, trailing_mean
from barwright.functions.times import DateLike, day, interval_start
from barwright.operators.tape import TRADE_ORDER
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.joins import as_of_join, lookup
from barwright.scaling.series import Series
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint

INTERVAL_MINUTES = 15
_INTERVAL_KEY = [*BAR_KEY, "interval"]


def volume_baselines(bars: DataFrame) -> DataFrame:
    """Return ``avg_vol_30d`` as of each bar's close, and the last date on which it applies."""
    return bars.select(
        *BAR_KEY,
        trailing_mean("volume", 30, symbol_window()).alias("avg_vol_30d"),
        F.lead("date").over(symbol_window()).alias("applies_to"),
    )


def with_interval(valid_trades: DataFrame) -> DataFrame:
    """Add ``interval``, the start of each valid trade's 15-minute interval."""
    return valid_trades.withColumn(
        "interval", interval_start("traded_at", INTERVAL_MINUTES)
    )


def interval_totals(trades: DataFrame) -> DataFrame:
    """Sum ``shares`` per symbol and interval, from either trades or partial totals."""
    return trades.groupBy(*_INTERVAL_KEY).agg(F.sum("shares").alias("shares"))


def filter_active_baselines(baselines: DataFrame, since: DateLike) -> DataFrame:
    """Return the baselines that apply on or after ``since``."""
    return baselines.where(F.isnull("applies_to") | (F.col("applies_to") >= day(since)))


def packed_days(trades: DataFrame) -> DataFrame:
    """Collect the ``interval_totals`` into one ``volumes`` array per symbol and date."""
    volumes = F.collect_list(F.struct("interval", "shares")).alias("volumes")
    return interval_totals(trades).groupBy(*BAR_KEY).agg(volumes)


def explode_intervals(daily_volumes: DataFrame) -> DataFrame:
    """Explode ``volumes`` into one row per interval."""
    return daily_volumes.select("*", F.inline("volumes")).drop("volumes")


def find_crossing_intervals(
    daily_volumes: DataFrame, baselines: DataFrame, factor: float = 2
) -> DataFrame:
    """Find the interval where cumulative daily volume first exceeds ``factor`` times the baseline.

    Only rows of ``daily_volumes`` whose total exceeds the threshold are exploded and sorted.
    """
    total_volume = F.aggregate(
        "volumes.shares", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    with_threshold = as_of_join(daily_volumes, baselines).withColumn(
        "threshold", factor * F.col("avg_vol_30d")
    )
    intraday_window = expanding_window(Window.partitionBy(*BAR_KEY).orderBy("interval"))
    return (
        explode_intervals(with_threshold.where(F.col("threshold") < total_volume))
        .withColumn("volume_so_far", F.sum("shares").over(intraday_window))
        .where(_crosses_threshold())
        .withColumn("before_interval", F.col("volume_so_far") - F.col("shares"))
        .drop("volume_so_far", "shares")
    )


def find_crossing_trades(trades: DataFrame, crossing_intervals: DataFrame) -> DataFrame:
    """Find the trade that crosses each volume threshold, in a single scan of ``trades``.

    Only trades in ``crossing_intervals`` are sorted. They are selected by a shuffle hash join, so
    each task holds only its partition of the interval keys, however many trades an interval has.
    """
    interval_keys = crossing_intervals.select(*_INTERVAL_KEY).hint("shuffle_hash")
    trades = trades.select(*_INTERVAL_KEY, *TRADE_ORDER, "shares")
    interval_trades = checkpoint(trades.join(interval_keys, _INTERVAL_KEY, "left_semi"))
    hot_keys = find_hot_keys(interval_trades, _INTERVAL_KEY)
    thresholds = crossing_intervals.select(
        *_INTERVAL_KEY, "avg_vol_30d", "threshold", "before_interval"
    )
    candidates = lookup(interval_trades, thresholds, _INTERVAL_KEY, "inner", hot_keys)
    return (
        Series.of(candidates, _INTERVAL_KEY, TRADE_ORDER, hot_keys)
        .with_running_total("in_interval", F.col("shares"))
        .select(
            "*",
            (F.col("before_interval") + F.col("in_interval")).alias("volume_so_far"),
        )
        .where(_crosses_threshold())
        .select(*BAR_KEY, "trade_id", "traded_at", "volume_so_far", "avg_vol_30d")
    )


def _crosses_threshold() -> Column:
    threshold = F.col("threshold")
    cum_volume = F.col("volume_so_far")
    return (
        (threshold > 0)
        & (cum_volume > threshold)
        & (cum_volume - F.col("shares") <= threshold)
    )
