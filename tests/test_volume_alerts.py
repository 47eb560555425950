"""Test the volume alert stream's scan cost and edge-case batches using synthetic trades and bars."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barwright.operators.cleaning import closing_bars
from barwright.schemas import TABLE_SCHEMAS
from barwright.sources.tables import Table
from barwright.streaming import feeds, trades
from tests.markets import to_arrow_table, frame, make_bar_series
from tests.test_stream_costs import event_log, count_scanned_rows

MARKET_OPEN = dt.datetime(2024, 6, 3, 9)


def make_trade(
    trade_id: int, symbol: str | None, offset_minutes: int, shares: int | None
) -> tuple:
    traded_at = MARKET_OPEN + dt.timedelta(minutes=offset_minutes)
    return trade_id, symbol, traded_at, 10.0, shares, "X", traded_at


def write_input_batches(work_dir: Path, batches: list[list[tuple]]) -> None:
    (work_dir / "inbox").mkdir()
    for batch_id, rows in enumerate(batches):
        batch_path = work_dir / "inbox" / f"{batch_id}.parquet"
        pq.write_table(to_arrow_table("trades", rows), batch_path)
        os.utime(batch_path, (batch_id, batch_id))


def run_alert_stream(spark, work_dir: Path) -> list[tuple]:
    """Run the stream and return the sorted alerts. Symbols A and B alert when volume exceeds 200."""
    bars_df = closing_bars(
        frame(
            spark,
            "stock_bars",
            [*make_bar_series("A", [10]), *make_bar_series("B", [10])],
        )
    )
    stream_df = feeds.read_parquet_stream(
        spark, str(work_dir / "inbox"), TABLE_SCHEMAS["trades"], 1
    )
    trades.maintain_volume_alerts(stream_df, bars_df, str(work_dir)).awaitTermination()
    alerts_df = (
        Table(spark, work_dir / "alerts")
        .read()
        .select("symbol", "trade_id", "volume_so_far")
    )
    return sorted(map(tuple, alerts_df.collect()))


def test_scans_fewer_than_four_rows_per_trade(spark, tmp_path):
    daily_batches = [
        [make_trade(1000 * day + n, "A", 1440 * day, 1) for n in range(1000)]
        for day in range(3)
    ]
    write_input_batches(tmp_path, daily_batches)
    with event_log(spark, tmp_path):
        assert run_alert_stream(spark, tmp_path) == [
            ("A", 200, 201),
            ("A", 1200, 201),
            ("A", 2200, 201),
        ]
    assert count_scanned_rows(tmp_path) < 4 * 3000


@pytest.mark.parametrize("commits", [1, 2])
def test_counts_trades_once_with_edge_case_batches_and_restart_after_totals_commit(
    spark, tmp_path, stop_before_commit, commits
):
    invalid_trades = [
        make_trade(1, None, 0, 900),
        make_trade(2, "A", 0, None),
        make_trade(3, "B", 0, 0),
    ]
    initial_trades = [
        make_trade(4, "A", 20, 150),
        make_trade(5, "A", 40, 60),
        make_trade(6, "B", 20, 100),
    ]
    late_trades = [
        make_trade(7, "A", 5, 70),
        make_trade(8, "B", 25, 60),
        make_trade(9, "NO BARS", 5, 900),
    ]
    write_input_batches(
        tmp_path,
        [
            [],
            invalid_trades,
            initial_trades + initial_trades,
            initial_trades + late_trades,
            late_trades,
        ],
    )
    with stop_before_commit("alerts", after=commits):
        run_alert_stream(spark, tmp_path)
    assert run_alert_stream(spark, tmp_path) == [("A", 4, 220)]
