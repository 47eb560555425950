"""Test that task count scales with input size while rows per task stay bounded."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barwright.operators import cleaning, tape
from barwright.queries.catalog import JOBS
from barwright.queries.inputs import read_stored_bars
from barwright.scaling.hot_keys import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from barwright.session import checkpoint
from tests.comparing import (
    REFERENCE_SQL,
    assert_same_rows,
    collect_column,
    run_sql,
    settings,
)
from tests.markets import make_bar_series, write_market
from tests.test_stream_costs import event_log

TARGET_ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write a synthetic market of 8,000 bars with one trade per bar and return its path."""
    bars = [
        bar
        for symbol_id in range(800)
        for bar in make_bar_series(f"S{symbol_id}", range(1, 11))
    ]
    trade_times = (dt.datetime.combine(bar[1], dt.time(10)) for bar in bars)
    trades = [
        (n, bars[n][0], traded_at, 10.0, 5, "X", traded_at)
        for n, traded_at in enumerate(trade_times)
    ]
    return str(
        write_market(tmp_path_factory.mktemp("wide"), stock_bars=bars, trades=trades)
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark, {GROUP_ROWS_SETTING: "200", TASK_ROWS_SETTING: str(TARGET_ROWS_PER_TASK)}
    ):
        yield


def assert_bounded_partition_sizes(df) -> None:
    assert (
        max(collect_column(df.groupBy(F.spark_partition_id()).count(), "count"))
        < 1.6 * TARGET_ROWS_PER_TASK
    )


@pytest.mark.parametrize("name", ["intraday_bars", "daily_bars", "rolling_year_range"])
def test_job_output_has_bounded_partition_sizes(spark, market, name):
    result_df = JOBS[name](spark, market)
    assert_bounded_partition_sizes(result_df)
    assert_same_rows(result_df.toArrow(), run_sql(REFERENCE_SQL[name], market))


def test_reconciliation_bars_have_bounded_partition_sizes(spark, market, monkeypatch):
    name, checkpoints = "reconcile_trades_to_bars", []
    monkeypatch.setattr(
        tape,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    assert_same_rows(
        JOBS[name](spark, market).toArrow(), run_sql(REFERENCE_SQL[name], market)
    )
    assert_bounded_partition_sizes(checkpoints[0])


def test_deduplicated_bars_have_bounded_partition_sizes(spark, market):
    result_df = cleaning.dedupe_bars(read_stored_bars(spark, market))
    assert_bounded_partition_sizes(result_df)
    assert_same_rows(result_df.toArrow(), run_sql(REFERENCE_SQL["dedupe_bars"], market))


def collect_and_check_task_sizes(df, log_dir):
    """Collect to Arrow and assert that each task's shuffle read is under twice the target row count."""
    with event_log(df.sparkSession, log_dir):
        result = df.toArrow()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    tasks = (event["Task Metrics"] for event in events if "Task Metrics" in event)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 2 * TARGET_ROWS_PER_TASK
    )
    return result


@pytest.mark.parametrize("name", ["daily_bars", "intraday_bars"])
def test_skewed_days_and_minutes_are_split_across_tasks(spark, tmp_path, name):
    # Synthetic trades. Each of ten symbols exceeds the task size target but is smaller than an average
    # shuffle partition. Half trade within a single minute, and one trade is redelivered many times.
    def make_trade(n: int) -> tuple:
        offset_seconds = n * 7 % (3600 if n % 2 else 60)
        traded_at = dt.datetime(2024, 1, 2, 10) + dt.timedelta(seconds=offset_seconds)
        return n, f"S{n % 10}", traded_at, 10.0 + n % 97, 1 + n % 13, "X", traded_at

    trades = [
        *map(make_trade, [*range(15_000), *range(0, 15_000, 11)]),
        *[make_trade(0)] * 3000,
    ]
    market = str(write_market(tmp_path, trades=trades))
    result = collect_and_check_task_sizes(JOBS[name](spark, market), tmp_path)
    assert_same_rows(result, run_sql(REFERENCE_SQL[name], market))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_reconciliation_join_has_bounded_task_sizes(
    spark, market, tmp_path, broadcast_bytes
):
    name = "reconcile_trades_to_bars"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result = collect_and_check_task_sizes(JOBS[name](spark, market), tmp_path)
    assert_same_rows(result, run_sql(REFERENCE_SQL[name], market))


def test_frequently_restated_symbols_and_bars_are_split_across_tasks(spark, tmp_path):
    # Synthetic bars. Each of ten symbols exceeds the task size target but is smaller than an average
    # shuffle partition. Half have a single date, and one row has many duplicates, mixing 0.0 and -0.0.
    def make_bar(n: int, open_price: float | None = None) -> tuple:
        date = dt.date(2024, 1, 2) + dt.timedelta(n % 71 if n % 2 else 0)
        return f"S{n % 10}", date, open_price, 99.0, 1.0, 1 + n / 1000, n % 13 or None

    bars = [
        *map(make_bar, [*range(15_000), *range(0, 15_000, 11)]),
        *[make_bar(0, 0.0), make_bar(0, -0.0)] * 1500,
    ]
    market = str(write_market(tmp_path, stock_bars=bars))
    result = collect_and_check_task_sizes(
        cleaning.dedupe_bars(read_stored_bars(spark, market)), tmp_path
    )
    assert_same_rows(result, run_sql(REFERENCE_SQL["dedupe_bars"], market))
