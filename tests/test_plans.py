"""Tests for the output, failure recovery and idempotency of jobs that write data."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from barwright.plans import loading
from barwright.queries import upkeep_sql
from barwright.queries.catalog import JOBS
from barwright.queries.inputs import read_stored_bars
from barwright.schemas import BAR_COLUMNS
from barwright.sources.exports import COMBINED, CsvExport
from barwright.sources.inputs import read_input
from barwright.sources.tables import Table
from tests.comparing import (
    REFERENCE_SQL,
    assert_same_rows,
    collect_column,
    collect_row_counts,
    run_sql,
)
from tests.markets import (
    BAD_LINE,
    HEADER,
    frame,
    write_landing_files,
    make_bar_series,
    weekdays,
    write_market,
)


def loaded(spark, path) -> dict:
    return dict(
        collect_row_counts(Table(spark, path).read().select("folder", "symbol"))
    )


def count_parquet_rows(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def assert_matches_reference_sql(result_df, job_name, data_dir):
    assert_same_rows(result_df.toArrow(), run_sql(REFERENCE_SQL[job_name], data_dir))


def test_reload_overwrites_only_valid_folders(spark, tmp_path, stop_before_commit):
    table_path = str(tmp_path / "bars")
    initial_files = {
        f"{folder}/A.csv": ["A"]
        for folder in ("shrinks", "breaks", "vanishes", "emptied")
    }
    initial_files |= {
        "shrinks/B.csv": ["B"],
        "shrinks/all_stocks.csv": ["A", "B"],
        "bare/A.csv": ["A"],
    }
    loading.reload_table(
        spark, write_landing_files(tmp_path / "first", initial_files), table_path
    )
    initial_counts = loaded(spark, table_path)
    assert set(initial_counts.values()) == {1} and len(initial_counts) == 6

    updated_files = {
        "shrinks/B.csv": ["B"],
        "breaks/B.csv": ["B", BAD_LINE],
        "emptied/A.csv": [],
    }
    root = write_landing_files(
        tmp_path / "second", updated_files | {"bare/A.txt": ["A"]}
    )
    with stop_before_commit("bars"):
        loading.reload_table(spark, root, table_path)
    assert loaded(spark, table_path) == initial_counts

    report_df = loading.reload_table(spark, root, table_path)
    assert set(collect_row_counts(report_df.select("folder", "status", "rows"))) == {
        ("shrinks", "loaded", 1),
        ("breaks", "malformed", 0),
        ("bare", "no_files", 0),
    }
    expected_rows = [
        ("shrinks", "B"),
        ("breaks", "A"),
        ("vanishes", "A"),
        ("bare", "A"),
    ]
    assert loaded(spark, table_path) == dict.fromkeys(expected_rows, 1)


def test_flat_folder_loads_without_double_counting(spark, tmp_path):
    root = write_landing_files(
        tmp_path / "data",
        {"A.csv": ["A"], "B.csv": ["B"], "all_stocks.csv": ["A", "B"]},
    )
    loading.reload_table(spark, root, str(tmp_path / "bars"))
    assert loaded(spark, tmp_path / "bars") == {(".", "A"): 1, (".", "B"): 1}


def test_malformed_lines_and_empty_folders_are_reported(spark, tmp_path):
    files = {"one/B.csv": ["B", BAD_LINE], "two/old_all_stocks.csv": ["A"]}
    root = write_landing_files(tmp_path / "landing", files)
    (tmp_path / "landing" / "three").mkdir()
    result = loading.read_bars_csv(spark, root, str(tmp_path / "reports"))
    assert collect_column(result.bars, "symbol") == ["B"]
    assert list(collect_row_counts(result.quarantined)) == [("one", "B.csv", BAD_LINE)]
    assert sorted(collect_column(result.empty_folders, "folder")) == ["three", "two"]


def test_landing_writes_matching_exports_and_reports_skipped_tickers(
    spark, unruly_market, tmp_path
):
    downloads_df = read_input(spark, unruly_market, "vendor_frames")
    result = loading.land_vendor_downloads(
        downloads_df, str(tmp_path), "2020-01-01", "2024-12-31"
    )
    assert collect_row_counts(
        CsvExport(spark, tmp_path).read(COMBINED)
    ) == collect_row_counts(result.bars)
    skipped = set(collect_column(result.skipped_tickers, "ticker"))
    assert skipped and skipped == set(collect_column(downloads_df, "ticker")) - set(
        collect_column(result.bars, "symbol")
    )


def test_requested_tickers_without_downloads_are_reported(
    spark, unruly_market, tmp_path
):
    downloads_df = read_input(spark, unruly_market, "vendor_frames")
    known_symbol = run_sql(REFERENCE_SQL["land_vendor_downloads"], unruly_market)[
        "symbol"
    ][0].as_py()
    result = loading.land_vendor_downloads(
        downloads_df, str(tmp_path), None, None, [known_symbol, "NOWHERE"]
    )
    assert set(collect_column(result.bars, "symbol")) == {known_symbol}
    assert collect_column(result.skipped_tickers, "ticker") == ["NOWHERE"]


def test_every_loader_reads_exactly_the_landed_rows(spark, sample_market, tmp_path):
    data_dir = str(sample_market)
    root = str(tmp_path / "landing")
    for _ in range(2):
        landed_counts = collect_row_counts(
            JOBS["land_vendor_downloads"](spark, data_dir, root)
        )
    bars_df = JOBS["read_bars_csv"](spark, data_dir, landing_root=root)
    assert collect_row_counts(bars_df.select(BAR_COLUMNS)) == landed_counts
    for name in ("reload_table", "stream_landing_ingest"):
        report_df = JOBS[name](spark, data_dir, tmp_path / name, landing_root=root)
        assert 0 not in collect_column(report_df, "rows")
        assert (
            collect_row_counts(read_stored_bars(spark, tmp_path / name))
            == landed_counts
        )


def test_combined_export_loads_without_per_symbol_files(spark, tmp_path):
    bars_df = frame(spark, "stock_bars", make_bar_series("A", range(30)))
    CsvExport(spark, tmp_path / "runs" / "first", rows_per_file=10).write(
        bars_df, [COMBINED]
    )
    loading.reload_table(spark, str(tmp_path / "runs"), str(tmp_path / "bars"))
    assert loaded(spark, tmp_path / "bars") == {("first", "A"): 30}


def test_hidden_and_special_character_files_are_read_with_original_names(
    spark, tmp_path
):
    paths = ["a/A.csv", "a/_X.csv", "a/.SPX.csv", "a/_Y=1.csv", "a/B:C.csv"]
    paths += ["_b/%41 +é.csv", "c/%41 +é.csv"]
    root = write_landing_files(tmp_path / "landing folder", dict.fromkeys(paths, ["A"]))
    bars_df = loading.read_bars_csv(spark, root, str(tmp_path / "reports")).bars
    assert sorted(
        f"{row.folder}/{row.file_name}" for row in bars_df.collect()
    ) == sorted(paths)


def test_loading_one_folder_does_not_rewrite_other_folders(spark, tmp_path):
    table_path = str(tmp_path / "bars")
    full_load_root = write_landing_files(
        tmp_path / "all", {f"{i}/A.csv": ["A"] for i in range(40)}
    )
    loading.reload_table(spark, full_load_root, table_path)
    initial_count = count_parquet_rows(tmp_path / "bars")
    loading.reload_table(
        spark, write_landing_files(tmp_path / "one", {"7/B.csv": ["B"]}), table_path
    )
    assert count_parquet_rows(tmp_path / "bars") - initial_count == 2
    assert not Table(spark, table_path).obsolete_folders()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_bar_updates", "bars"),
        ("backfill_symbol_ranges", "bars"),
        ("incremental_feature_refresh", "averages"),
    ],
)
def test_corrections_across_all_years_have_low_write_amplification(
    spark, tmp_path, name, table
):
    days = weekdays(1200)
    updated_at = dt.datetime(2030, 1, 1)
    stored_bars = [
        bar for i in range(100) for bar in make_bar_series(f"S{i}", range(1, 1201))
    ]
    keys = [(symbol, day) for symbol in ("S1", "S2") for day in days[60::50]]
    lines = [f"{symbol},{day},7,7,7,7,1" for symbol, day in keys]
    market = write_market(
        tmp_path,
        stock_bars=stored_bars,
        bar_updates=[
            (n, updated_at, "upsert", *key, *[7.0] * 4, 1) for n, key in enumerate(keys)
        ],
        landing_files=[("a", "S.csv", updated_at, "\n".join([HEADER, *lines]))],
    )
    assert_matches_reference_sql(
        JOBS[name](spark, str(market), tmp_path / "work"), name, market
    )
    assert count_parquet_rows(tmp_path / "work" / table) < 1.05 * len(stored_bars)


def test_landing_preserves_empty_string_ticker(spark, tmp_path):
    header = [[name] for name in ("Open", "High", "Low", "Close", "Volume")]
    quotes = [{"date": dt.date(2024, 1, 2), "cells": [1.0] * 5}]
    downloads_df = frame(
        spark, "vendor_frames", [(1, "", dt.datetime(2025, 1, 1), header, quotes)]
    )
    result = loading.land_vendor_downloads(downloads_df, str(tmp_path), None, None)
    assert collect_column(result.bars, "symbol") == [""]


def test_interrupted_pipeline_resumes_and_completed_pipeline_reruns_all_stages(
    spark, unruly_market, sample_market, tmp_path, stop_before_commit
):
    def run_pipeline():
        return JOBS["download_to_features"](spark, str(unruly_market), tmp_path)

    def get_stage_commit_counts() -> set[int]:
        """Return the distinct per-stage completion counts, based on labelled commits."""
        files_by_log = (log.glob("*.json") for log in tmp_path.rglob("_commits"))
        logs = (
            [json.loads(file.read_text()) for file in commit_files]
            for commit_files in files_by_log
        )
        return {sum(bool(commit["label"]) for commit in log) for log in logs} - {0}

    for stage in ("bars", "features/rsi"):
        with stop_before_commit(stage):
            run_pipeline()
    assert_matches_reference_sql(run_pipeline(), "download_to_features", unruly_market)
    assert get_stage_commit_counts() == {1}
    rerun_df = JOBS["download_to_features"](spark, str(sample_market), tmp_path)
    assert_matches_reference_sql(rerun_df, "download_to_features", sample_market)
    assert get_stage_commit_counts() == {2}


def test_pipeline_fails_when_landed_and_loaded_row_counts_differ(
    spark, unruly_market, tmp_path, stop_before_commit
):
    with stop_before_commit("bars"):
        JOBS["download_to_features"](spark, str(unruly_market), tmp_path)
    export = CsvExport(spark, tmp_path / "landing")
    export.log.commit(**{**export.log.latest(), "rows": export.rows_written() + 1})
    with pytest.raises(RuntimeError, match="Landed .* but loaded"):
        JOBS["download_to_features"](spark, str(unruly_market), tmp_path)
    assert not Table(spark, tmp_path / "bars").exists()


def test_one_failing_feature_fails_the_run(
    spark, unruly_market, tmp_path, stop_before_commit
):
    with stop_before_commit("volume_spikes"):
        JOBS["feature_batch_run"](spark, str(unruly_market), tmp_path)


@pytest.mark.parametrize("name", ["merge_bar_updates", "backfill_symbol_ranges"])
def test_bar_table_updates_are_atomic_and_idempotent(
    spark, unruly_market, tmp_path, stop_before_commit, name
):
    with stop_before_commit("bars", after=1):
        JOBS[name](spark, str(unruly_market), tmp_path)
    input_df = read_input(spark, unruly_market, "stock_bars")
    assert collect_row_counts(
        Table(spark, tmp_path / "bars").read()
    ) == collect_row_counts(input_df)
    for _ in range(2):
        assert_matches_reference_sql(
            JOBS[name](spark, str(unruly_market), tmp_path), name, unruly_market
        )


def test_incremental_refresh_matches_full_recomputation(spark, unruly_market, tmp_path):
    refresh = JOBS["incremental_feature_refresh"]
    assert not refresh(spark, str(unruly_market), tmp_path).isEmpty()
    assert refresh(spark, str(unruly_market), tmp_path).isEmpty()
    averages_df = Table(spark, tmp_path / "averages").read()
    assert_same_rows(
        averages_df.toArrow(), run_sql(upkeep_sql.REVISED_AVERAGES, unruly_market)
    )


def test_clean_and_quarantined_rows_reconcile_with_input(
    spark, unruly_market, tmp_path
):
    JOBS["validate_bars"](spark, str(unruly_market), tmp_path)
    clean_df, quarantine_df = (
        Table(spark, tmp_path / name).read() for name in ("clean", "quarantine")
    )
    input_df = read_input(spark, unruly_market, "stock_bars")
    assert collect_row_counts(clean_df) + collect_row_counts(
        quarantine_df.drop("rules")
    ) == collect_row_counts(input_df)


def test_deduplication_accounts_for_every_row(spark, unruly_market, tmp_path):
    keyed_count = sum(
        collect_column(
            JOBS["dedupe_bars"](spark, str(unruly_market), tmp_path), "copies"
        )
    )
    null_key_count = Table(spark, tmp_path / "keyless").read().count()
    assert (
        null_key_count
        and keyed_count + null_key_count
        == read_input(spark, unruly_market, "stock_bars").count()
    )
