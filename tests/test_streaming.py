"""Test streaming jobs with out-of-order input and restarts between the commits of a batch."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from barwright.queries.catalog import JOBS
from barwright.queries.inputs import read_clean_closes
from barwright.schemas import TABLE_SCHEMAS
from barwright.sources.tables import Table
from barwright.streaming import feeds, landing, trades, updates
from tests.comparing import REFERENCE_SQL, assert_same_rows, collect_column, run_sql
from tests.markets import (
    BAD_LINE,
    write_landing_files,
    make_bar_series,
    weekdays,
    write_market,
)

# Job name -> (input feed, stream function, whether it takes stored bars, tables in commit order).
STREAMING_JOBS = {
    "stream_daily_bars": (
        "trades",
        trades.maintain_daily_bars,
        False,
        ["bars", "ledger"],
    ),
    "stream_feed_health": (
        "trades",
        trades.maintain_feed_health,
        False,
        ["windows", "ledger"],
    ),
    "stream_volume_alerts": (
        "trades",
        trades.maintain_volume_alerts,
        True,
        ["alerts", "ledger"],
    ),
    "stream_bar_upserts": ("bar_updates", updates.maintain_bars, False, ["versions"]),
    "stream_indicators": (
        "bar_updates",
        updates.maintain_indicators,
        True,
        ["indicators"],
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, unruly_market, tmp_path, stop_before_commit, name
):
    feed_name, start_stream, takes_bars, output_tables = STREAMING_JOBS[name]
    feed_table = pq.read_table(unruly_market / f"{feed_name}.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    batch_indices = np.array_split(
        np.random.default_rng(3).permutation(feed_table.num_rows), 3
    )

    def write_batch(batch_id: int):
        pq.write_table(
            feed_table.take(batch_indices[batch_id]), input_dir / f"{batch_id}.parquet"
        )

    def run_stream():
        stream_df = feeds.read_parquet_stream(
            spark, str(input_dir), TABLE_SCHEMAS[feed_name], files_per_batch=1
        )
        history_args = [read_clean_closes(spark, unruly_market)] if takes_bars else []
        start_stream(stream_df, *history_args, str(tmp_path)).awaitTermination()

    write_batch(0)
    write_batch(1)
    with stop_before_commit(output_tables[-1], after=2):
        run_stream()
    write_batch(2)
    run_stream()

    expected = run_sql(REFERENCE_SQL[name], unruly_market)
    if name == "stream_bar_upserts":
        result_df = updates.read_current_bars(spark, str(tmp_path))
    else:
        result_df = Table(spark, tmp_path / output_tables[0]).read()
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def test_replayed_stream_resumes_and_looks_back_past_many_deleted_bars(
    spark, tmp_path, stop_before_commit
):
    days = weekdays(300)
    updated_at = dt.datetime(2030, 1, 1)
    bar_updates = [(0, updated_at, "upsert", "A", days[170], *[999.0] * 4, 1)]
    bar_updates += [
        (n, updated_at, "delete", "A", day, *[None] * 5)
        for n, day in enumerate(days[:179:-1], 1)
    ]
    market = write_market(
        tmp_path,
        stock_bars=make_bar_series("A", range(1, 301)),
        bar_updates=bar_updates,
    )
    with stop_before_commit("indicators", after=2):
        JOBS["stream_indicators"](spark, str(market), tmp_path / "work")
    result_df = JOBS["stream_indicators"](spark, str(market), tmp_path / "work")
    assert_same_rows(
        result_df.toArrow(), run_sql(REFERENCE_SQL["stream_indicators"], market)
    )
    assert Table(spark, tmp_path / "work" / "indicators").log.version == 4


def test_each_landing_file_is_appended_and_quarantined_once(
    spark, tmp_path, stop_before_commit
):
    def ingest_files(files):
        landing_dir = write_landing_files(tmp_path / "inbox", files)
        landing.ingest_landing_files(
            spark, landing_dir, str(tmp_path), 2
        ).awaitTermination()

    with stop_before_commit("bars", after=1):
        ingest_files({"one/B (cópia).csv": ["B", BAD_LINE]})
    ingest_files(
        {"two/A.csv": ["A"], "two/all_stocks.csv": ["A"], "three/all_stocks.csv": ["C"]}
    )
    special_names = [".SPX.csv", "B:C.csv", "E=%58+.csv", "_X.csv", "_Y=1.csv"]
    ingest_files({f"two/{name}": ["A"] for name in special_names})
    ingest_files({})

    bars_df = Table(spark, tmp_path / "bars").read()
    assert sorted(collect_column(bars_df, "file_name")) == sorted(
        ["A.csv", "B (cópia).csv", *special_names]
    )
    assert collect_column(Table(spark, tmp_path / "quarantine").read(), "line") == [
        BAD_LINE
    ]
