"""Use the Spark event log to check that micro-batch I/O does not grow with the number of prior batches."""

import datetime as dt
import json
import os
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barwright.operators.cleaning import closing_bars
from barwright.schemas import TABLE_SCHEMAS
from barwright.sources.tables import MAX_FOLDERS, Table
from barwright.streaming import feeds, trades, updates
from tests.comparing import settings
from tests.markets import to_arrow_table, frame, make_bar_series, weekdays

BATCHES = 20
SYMBOLS = [f"S{i}" for i in range(10)]
DAYS = weekdays(100 * (BATCHES + 1))
STREAMING_JOBS = {
    "daily_bars": ("trades", trades.maintain_daily_bars, False),
    "feed_health": ("trades", trades.maintain_feed_health, False),
    "volume_alerts": ("trades", trades.maintain_volume_alerts, True),
    "bars": ("bar_updates", updates.maintain_bars, False),
    "indicators": ("bar_updates", updates.maintain_indicators, True),
}


def generate_batch(feed: str, batch_id: int) -> list[tuple]:
    """Generate 1,000 synthetic rows. All trades share one date, and therefore one partition."""
    rows = []
    for row_id in range(1000 * batch_id, 1000 * (batch_id + 1)):
        symbol = SYMBOLS[row_id % 10]
        timestamp = dt.datetime(2024, 6, 3, 9) + dt.timedelta(seconds=row_id)
        trade = row_id, symbol, timestamp, 10.0, 1, "X", timestamp
        update = (
            row_id,
            timestamp,
            "upsert",
            symbol,
            DAYS[100 + row_id // 10],
            *[10.0] * 4,
            1,
        )
        rows.append(trade if feed == "trades" else update)
    return rows


@contextmanager
def event_log(spark, folder: Path):
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    yield
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.removeSparkListener(listener)
    listener.stop()


def count_scanned_rows(folder: Path) -> int:
    """Return the total rows read by all scans, according to the event log in ``folder``."""
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def get_batch_row_counts(log_path: Path) -> dict[str, np.ndarray]:
    """Return the records read and written per micro-batch, keyed by streaming query ID."""
    row_counts = defaultdict(lambda: np.zeros((BATCHES, 2), int))
    batch_by_stage = {}
    for event in map(json.loads, log_path.read_text().splitlines()):
        if query_id := event.get("Properties", {}).get("sql.streaming.queryId"):
            batch = query_id, int(event["Properties"]["streaming.sql.batchId"])
            batch_by_stage |= dict.fromkeys(event.get("Stage IDs", ()), batch)
        elif "Task Metrics" in event and event["Stage ID"] in batch_by_stage:
            (query_id, batch), metrics = (
                batch_by_stage[event["Stage ID"]],
                event["Task Metrics"],
            )
            input_metrics = metrics["Input Metrics"]
            output_metrics = metrics["Output Metrics"]
            row_counts[query_id][batch] += (
                input_metrics["Records Read"],
                output_metrics["Records Written"],
            )
    return row_counts


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def costs(spark, folder) -> dict[str, np.ndarray]:
    for feed in ("trades", "bar_updates"):
        (folder / feed).mkdir()
        for batch_id in range(BATCHES):
            file = folder / feed / f"{batch_id}.parquet"
            pq.write_table(to_arrow_table(feed, generate_batch(feed, batch_id)), file)
            os.utime(file, (batch_id, batch_id))
    volumes = {symbol: [95 * i] * 100 for i, symbol in enumerate(SYMBOLS, start=1)}
    history = [
        bar
        for symbol in SYMBOLS
        for bar in make_bar_series(symbol, [10] * 100, volumes[symbol])
    ]
    bars_df = closing_bars(frame(spark, "stock_bars", history))
    queries = {}
    with event_log(spark, folder), settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        for name, (feed, start_query, requires_bars) in STREAMING_JOBS.items():
            stream_df = feeds.read_parquet_stream(
                spark, str(folder / feed), TABLE_SCHEMAS[feed], 1
            )
            queries[name] = start_query(
                stream_df, *[bars_df] * requires_bars, str(folder / name)
            )
        for query in queries.values():
            query.awaitTermination()
    counts_by_query_id = get_batch_row_counts(folder / "events")
    return {name: counts_by_query_id[query.id] for name, query in queries.items()}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_io_does_not_grow_with_stream_history(costs, name):
    """If each batch reprocessed all prior batches, the second half would cost three times the first."""
    first_half, second_half = (half.sum(axis=0) for half in np.split(costs[name], 2))
    assert costs[name].all() and (second_half < 1.4 * first_half).all(), costs[name].T


def test_folder_count_per_partition_is_bounded(spark, folder, costs):
    for log_dir in folder.rglob("_commits"):
        partitions = Table(spark, log_dir.parent).log.latest()["parts"]
        assert 0 < max(map(len, partitions.values())) <= MAX_FOLDERS
