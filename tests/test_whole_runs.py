"""Test the end-to-end jobs that build dashboard tables from raw inputs."""

import datetime as dt

from barwright.queries.charts import updates_to_charts, watchlist_to_comparison
from barwright.sources.tables import Table
from tests.comparing import collect_column, collect_row_counts
from tests.markets import BAD_LINE, HEADER, make_bar_series, weekdays, write_market

DAYS = weekdays(6)
NOON = dt.datetime(2025, 1, 1, 12)


def make_download(frame_id: int, ticker: str, closes: list[float]) -> tuple:
    header = [[name] for name in ("Open", "High", "Low", "Close", "Volume")]
    quotes = [
        {"date": day, "cells": [close] * 4 + [10.0]} for day, close in zip(DAYS, closes)
    ]
    return frame_id, ticker, NOON, header, quotes


def data_lines(csv_dir) -> list[str]:
    return sorted(
        line for file in csv_dir.glob("*.csv") for line in file.read_text().split()[1:]
    )


def test_watchlist_bars_are_landed_loaded_and_overwritten_on_rerun(spark, tmp_path):
    downloads = [
        make_download(1, "A", [10.0, 20.0, 99.0, 10.0, 99.0]),
        make_download(2, "EMPTY", []),
    ]
    downloads += [
        make_download(3, "EARLY", [5.0]),
        make_download(4, "OTHER", [7.0, 8.0]),
    ]
    watchlists = [
        (1, "A", None, DAYS[1]),
        (1, "A", DAYS[3], DAYS[3]),
        (2, "A", DAYS[1], DAYS[1]),
    ] * 2
    watchlists += [
        (1, symbol, DAYS[2], None) for symbol in ("EMPTY", "EARLY", "UNKNOWN", None)
    ]
    data_dir = str(
        write_market(tmp_path, vendor_frames=downloads, watchlists=watchlists)
    )
    work_dir = tmp_path / "work"
    empty_stats = (0, *[None] * 7)

    # Returns of 100% and -50% have a sample standard deviation of 106.066, annualized over 252 sessions.
    assert sorted(
        map(tuple, watchlist_to_comparison(spark, data_dir, work_dir).collect())
    ) == [
        (1, "A", "loaded", 3, DAYS[0], DAYS[3], 13.33, 20.0, 10.0, 30, 1683.75),
        (1, "EARLY", "outside_period", *empty_stats),
        (1, "EMPTY", "unusable", *empty_stats),
        (1, "UNKNOWN", "no_download", *empty_stats),
        (2, "A", "loaded", 1, DAYS[1], DAYS[1], 20.0, 20.0, 20.0, 10, None),
    ]
    per_symbol_lines = data_lines(work_dir / "landing/per_symbol")
    assert len(per_symbol_lines) == 3 and per_symbol_lines == data_lines(
        work_dir / "landing/all_stocks"
    )

    rerun_df = watchlist_to_comparison(
        spark, data_dir, work_dir, tickers="OTHER", start=str(DAYS[1])
    )
    assert collect_column(rerun_df, "avg_close") == [8.0]
    assert collect_column(Table(spark, f"{work_dir}/bars").read(), "symbol") == [
        "OTHER"
    ]
    assert len(data_lines(work_dir / "landing/per_symbol")) == 1


def test_charts_include_stored_landed_and_updated_bars_after_restart(
    spark, tmp_path, stop_before_commit
):
    stored_bars = (
        make_bar_series("A", [1, 2, 3, 4, 5, 6])
        + make_bar_series("A", [10], [200])
        + make_bar_series(None, [1])
    )
    csv_lines = [
        HEADER,
        f"A,{DAYS[1]},1,1,1,20,100",
        f"A,{DAYS[3]},1,1,1,40,100",
        BAD_LINE,
    ]
    updates = [(1, NOON, "upsert", "A", DAYS[3], 1.0, 1.0, 1.0, 15.0, 900)]
    updates += [(2, NOON, "delete", "A", DAYS[4], *[None] * 5)]
    tables = {
        "stock_bars": stored_bars,
        "landing_files": [("run", "A.csv", NOON, "\n".join(csv_lines))],
        "bar_updates": updates,
        "view_requests": [(7, NOON, "A", None, DAYS[4])],
    }
    data_dir = str(write_market(tmp_path, **tables))
    work_dir = tmp_path / "work"
    with stop_before_commit("bars", after=3):
        updates_to_charts(spark, data_dir, work_dir)
    assert Table(spark, f"{work_dir}/bars").read().count() == 6

    charts_df = updates_to_charts(spark, data_dir, work_dir)
    assert sorted(map(tuple, charts_df.collect())) == [
        (7, DAYS[0], 10.0, 200, 10.0, 10.0, None, None, None, 200.0, 1.0, False),
        (7, DAYS[1], 20.0, 100, 15.0, 15.0, 100.0, None, 100.0, 150.0, 0.67, False),
        (7, DAYS[3], 15.0, 900, 15.0, 15.0, -25.0, 88.388, 66.67, 400.0, 2.25, True),
    ]
    rerun_df = updates_to_charts(
        spark, data_dir, work_dir, symbol="A", end=str(DAYS[4])
    )
    assert collect_row_counts(rerun_df) == collect_row_counts(
        charts_df.drop("request_id")
    )
    assert collect_column(Table(spark, f"{work_dir}/quarantine").read(), "line") == [
        BAD_LINE
    ]
    assert collect_column(Table(spark, f"{work_dir}/keyless").read(), "symbol") == [
        None
    ]
