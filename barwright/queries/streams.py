"""Streaming jobs that replay the stored feeds and run to completion.

Rerunning a job with the same ``work_dir`` resumes it from its checkpoint.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators.profiles import coverage
from barwright.queries.inputs import read_clean_closes, resolve_work_folder
from barwright.schemas import BAR_COLUMNS
from barwright.sources.folders import unpack_archive
from barwright.sources.inputs import read_input
from barwright.sources.landing import FILE_KEY
from barwright.sources.tables import Table
from barwright.streaming import feeds, landing, trades, updates

# A replayed micro-batch spans weeks rather than seconds, so use coarser table partitions.
_TRADE_PERIOD = "month"
_BATCHES = 3


def _replay_trades(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    feed = read_input(spark, data_dir, "trades")
    return feeds.replay_rows(feed, "reported_at", f"{folder}/inbox", _BATCHES)


def _replay_updates(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    feed = read_input(spark, data_dir, "bar_updates")
    return feeds.replay_rows(feed, "update_id", f"{folder}/inbox", _BATCHES)


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Append ticker files to the bar table as they arrive, and return a per-symbol summary."""
    folder = resolve_work_folder(spark, work_dir)
    if landing_root:
        query = landing.ingest_landing_files(spark, landing_root, folder)
    else:
        archive = read_input(spark, data_dir, "landing_files")
        unpack_archive(archive, f"{folder}/inbox")
        files_per_batch = math.ceil(archive.count() / _BATCHES) or 1
        query = landing.ingest_landing_files(
            spark, f"{folder}/inbox", folder, files_per_batch
        )
    query.awaitTermination()
    bars_by_symbol = Table(spark, f"{folder}/bars").read().groupBy("symbol")
    summary = bars_by_symbol.agg(
        *coverage(), F.count_distinct(*FILE_KEY).alias("files")
    )
    return summary.select("symbol", "rows", "files", "earliest", "latest")


def stream_daily_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily bars from the trade feed, handling duplicate and late trades."""
    folder = resolve_work_folder(spark, work_dir)
    feed = _replay_trades(spark, data_dir, folder)
    trades.maintain_daily_bars(feed, folder, period=_TRADE_PERIOD).awaitTermination()
    return (
        Table(spark, f"{folder}/bars")
        .read()
        .select(*BAR_COLUMNS, "trade_count", "vwap")
    )


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a symbol's cumulative daily volume exceeds twice its 30-day average."""
    folder = resolve_work_folder(spark, work_dir)
    feed = _replay_trades(spark, data_dir, folder)
    bars = read_clean_closes(spark, data_dir)
    trades.maintain_volume_alerts(
        feed, bars, folder, period=_TRADE_PERIOD
    ).awaitTermination()
    return Table(spark, f"{folder}/alerts").read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count late-reported and invalid trades per venue over one-hour sliding windows."""
    folder = resolve_work_folder(spark, work_dir)
    feed = _replay_trades(spark, data_dir, folder)
    trades.maintain_feed_health(feed, folder, period=_TRADE_PERIOD).awaitTermination()
    return Table(spark, f"{folder}/windows").read()


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each bar from a feed whose updates may arrive out of order."""
    folder = resolve_work_folder(spark, work_dir)
    updates.maintain_bars(
        _replay_updates(spark, data_dir, folder), folder
    ).awaitTermination()
    return updates.read_current_bars(spark, folder)


def stream_indicators(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each symbol's latest indicators as new, late and corrected bars arrive."""
    folder = resolve_work_folder(spark, work_dir)
    feed = _replay_updates(spark, data_dir, folder)
    bars = read_clean_closes(spark, data_dir)
    updates.maintain_indicators(feed, bars, folder).awaitTermination()
    return Table(spark, f"{folder}/indicators").read()
