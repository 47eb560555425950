import datetime as dt
import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from barwright.queries.catalog import JOBS
from barwright.queries.inputs import read_stored_bars
from barwright.queries.upkeep import compact_bar_table
from barwright.sources.tables import Table
from tests.comparing import collect_row_counts
from tests.markets import frame, make_bar_series, write_market


def assert_compact(result, source_df, max_rows_per_file: int) -> None:
    rows = result.collect()
    assert Counter(row[1:] for row in rows) == collect_row_counts(source_df)
    rows_per_file = Counter(row.file_number for row in rows)
    assert sorted(rows_per_file) == list(range(1, len(rows_per_file) + 1))
    assert max(rows_per_file.values()) <= max_rows_per_file and len(
        rows_per_file
    ) <= 2 * math.ceil(len(rows) / max_rows_per_file)
    sort_keys = sorted(
        (file_number, symbol is None, (symbol or "").encode(), date or dt.date.max)
        for file_number, symbol, date, *_ in rows
    )
    assert all(previous[1:] <= current[1:] for previous, current in pairwise(sort_keys))


@pytest.fixture
def small_market(tmp_path_factory) -> str:
    bars = make_bar_series("B", range(1, 21)) + make_bar_series("A", range(1, 21))
    return str(write_market(tmp_path_factory.mktemp("small"), stock_bars=bars))


def test_files_stay_sorted_and_within_row_limit_across_compactions(
    strained_spark, unruly_market, tmp_path
):
    source_df = read_stored_bars(strained_spark, str(unruly_market))
    for max_rows_per_file in (250, 1000):
        result = compact_bar_table(
            strained_spark, str(unruly_market), tmp_path, max_rows_per_file
        )
        assert_compact(result, source_df, max_rows_per_file)


def test_index_matches_file_stats_and_rerun_is_noop(spark, small_market, tmp_path):
    first_result = collect_row_counts(
        compact_bar_table(spark, small_market, tmp_path, 8)
    )
    for entry in Table(spark, f"{tmp_path}/bar_files").read().collect():
        file_data = pq.read_table(tmp_path / "bars" / entry.file).to_pydict()
        assert (entry.min_symbol, entry.max_symbol) == (
            min(file_data["symbol"]),
            max(file_data["symbol"]),
        )
        assert (entry.min_date, entry.max_date) == (
            min(file_data["date"]),
            max(file_data["date"]),
        )
        assert entry.rows == len(file_data["date"])
    paths_before = set(tmp_path.rglob("*"))
    assert (
        collect_row_counts(compact_bar_table(spark, small_market, tmp_path, 8))
        == first_result
    )
    assert set(tmp_path.rglob("*")) == paths_before
    assert collect_row_counts(JOBS["rsi"](spark, str(tmp_path))) == collect_row_counts(
        JOBS["rsi"](spark, small_market)
    )


def test_recompacts_updated_table_after_failure_before_commit(
    spark, small_market, tmp_path, stop_before_commit
):
    compact_bar_table(spark, small_market, tmp_path, 8)
    table = Table(spark, f"{tmp_path}/bars")
    updates_df = frame(spark, "stock_bars", make_bar_series("A", [99]))
    table.upsert(updates_df, replaced=updates_df.select("symbol", "date"))
    upserted_df = table.read()
    with stop_before_commit("bars"):
        compact_bar_table(spark, small_market, tmp_path, 8)
    assert collect_row_counts(table.read()) == collect_row_counts(upserted_df)
    assert_compact(compact_bar_table(spark, small_market, tmp_path, 8), upserted_df, 8)
