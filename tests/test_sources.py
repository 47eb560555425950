import csv
import datetime as dt
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barwright.operators.ingest import adjust_prices, normalize_bars
from barwright.operators.landing_checks import load_audit
from barwright.operators.universe import select_symbols
from barwright.queries import loading_sql
from barwright.schemas import BAR_SCHEMA
from barwright.sources import folders
from barwright.sources.exports import COMBINED, PER_SYMBOL, CsvExport
from barwright.sources.folders import list_files, unpack_archive
from barwright.sources.inputs import read_input
from barwright.sources.tables import MAX_FOLDERS, Layout, Table
from tests.comparing import (
    assert_same_rows,
    collect_column,
    collect_row_counts,
    run_sql,
    settings,
)
from tests.markets import (
    HEADER,
    EDGE_CASE_SYMBOLS,
    frame,
    write_landing_files,
    make_bar_series,
    weekdays,
    write_market,
)
from tests.test_stream_costs import event_log, count_scanned_rows


@pytest.fixture
def bars(spark):
    """Return January and February bars covering two symbols, plus an all-null row."""
    return frame(
        spark,
        "stock_bars",
        [*make_bar_series("A", range(40)), *make_bar_series("B", [5]), (None,) * 7],
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "bars", Layout.by_period("month"))


@pytest.mark.parametrize("header", ["{}", "('{}', 'AAA')"])
def test_vendor_columns_are_matched_by_name_and_adjusted(spark, header):
    column_names = [
        "Close",
        "DATE",
        "Adj Close",
        "Open",
        "High",
        "Low",
        "Volume",
        "Open Interest",
    ]
    quote = (10.0, dt.datetime(2024, 1, 2), 5.0, 8.0, math.nan, 6.0, 300.0, 1.0)
    raw_df = spark.createDataFrame(
        [quote], [header.format(name) for name in column_names]
    )
    assert normalize_bars(raw_df, "AAA").schema.toNullable() == BAR_SCHEMA
    adjusted_df = adjust_prices(normalize_bars(raw_df, "AAA", keep=["adj_close"]))
    assert tuple(adjusted_df.first()) == (
        "AAA",
        dt.date(2024, 1, 2),
        4,
        None,
        3,
        5,
        300,
    )


def test_select_symbols_date_range_is_inclusive(bars):
    days = weekdays(3)
    assert collect_column(
        select_symbols(bars, ["A", "C"], days[1], days[2]), "close_price"
    ) == [1, 2]


def test_reading_table_raises_until_it_is_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(BAR_SCHEMA)
    assert table.read().schema == BAR_SCHEMA and table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table, bars):
    table.replace(bars)
    with pytest.raises(Exception, match="broken"):
        table.replace(bars.withColumn("volume", F.raise_error("broken").cast("long")))
    assert collect_row_counts(table.read()) == collect_row_counts(bars)


def test_snapshot_stays_readable_after_table_is_overwritten_from_it(table, bars):
    table.replace(bars)
    snapshot_df = table.read()
    table.replace(snapshot_df.where("symbol = 'B'"))
    assert (snapshot_df.count(), table.read().count()) == (42, 1)


def test_upsert_writes_only_changed_rows_and_tombstones(spark, table, bars):
    table.replace(bars)
    initial_files = set(table.read().inputFiles())
    corrected_df = bars.where("symbol = 'B'").withColumn("close_price", F.lit(6.0))
    table.upsert(corrected_df, corrected_df.select("symbol", "date"))
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files).count() == 2
    )
    assert collect_column(table.read().where("symbol = 'B'"), "close_price") == [6]
    assert table.read().count() == 42

    table.compact()
    assert {Path(folder).name for folder in table.obsolete_folders()} == {
        "part=2024-01-01"
    }
    assert spark.read.parquet(*table.read().inputFiles()).count() == 42


def test_deleted_rows_stay_deleted_after_partial_compaction(spark, tmp_path):
    table = Table(spark, tmp_path)
    expected = {key: -1 for key in range(50_000)}
    table.replace(spark.range(len(expected)).withColumn("value", F.lit(-1)))
    initial_files = set(table.read().inputFiles())
    for step in range(MAX_FOLDERS + 3):
        changed_keys_df = spark.range(step, step + 2, numPartitions=1)
        table.upsert(
            changed_keys_df.where("id % 2 = 0").withColumn("value", F.lit(step)),
            changed_keys_df,
        )
        expected.pop(step + 1 - step % 2, None)
        expected[step + step % 2] = step
    assert collect_row_counts(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len(table.log.latest()["parts"]["all"]) <= MAX_FOLDERS
    assert initial_files <= set(table.read().inputFiles())


def test_concurrent_write_from_stale_snapshot_fails(spark, table, bars):
    table.replace(bars)
    concurrent_writer = Table(spark, table.log.path)
    stale_df = concurrent_writer.read()
    table.append(bars)
    with pytest.raises(OSError, match="another job"):
        concurrent_writer.replace(stale_df)
    assert table.read().count() == 84


def test_labelled_append_is_idempotent_after_compaction(table, bars):
    table.append(bars, "batch 1")
    table.append(bars, "batch 2")
    table.compact()
    table.append(bars, "batch 2")
    assert (table.read().count(), len(table.read().inputFiles())) == (84, 3)


def test_latest_commit_is_found_as_log_grows(table):
    for i in range(19):
        table.log.commit(f"commit {i}")
        assert table.holds(f"commit {i}")


def count_exported_symbols(folder: Path) -> Counter:
    """Count rows per symbol across all files in a folder, using a plain CSV reader."""
    lines_by_file = (file.read_text().splitlines() for file in folder.iterdir())
    return Counter(
        row["symbol"] for lines in lines_by_file for row in csv.DictReader(lines)
    )


def test_export_writes_one_file_per_symbol_with_header_and_symbol_column(
    spark, tmp_path, bars
):
    export = CsvExport(spark, tmp_path)
    export.write(bars)
    text = (tmp_path / "per_symbol" / "B.csv").read_text()
    assert text == f"{HEADER}\nB,2024-01-02,5.0,5.0,5.0,5.0,100\n"
    assert Path(export.folder(COMBINED)).name == "all_stocks"
    assert collect_row_counts(export.read()) == collect_row_counts(bars)


def test_both_layouts_share_one_scan_after_counting_symbols(spark, tmp_path):
    market = write_market(tmp_path, stock_bars=make_bar_series("A", range(1000)))
    with event_log(spark, tmp_path):
        CsvExport(spark, tmp_path / "export").write(
            read_input(spark, market, "stock_bars")
        )
    assert count_scanned_rows(tmp_path) < 2100


@pytest.mark.parametrize("rows_per_file", [10, 1000])
def test_both_layouts_preserve_nulls_duplicates_and_edge_case_symbols(
    strained_spark, tmp_path, rows_per_file
):
    rows = [
        *make_bar_series("A", range(25)) * 2,
        *make_bar_series(None, range(25)),
        *[(None,) * 7] * 3,
    ]
    rows += [
        bar
        for symbol in EDGE_CASE_SYMBOLS
        for bar in make_bar_series(symbol, [0.1, None])
    ]
    export = CsvExport(strained_spark, tmp_path, rows_per_file)
    export.write(frame(strained_spark, "stock_bars", rows))
    expected_df = frame(
        strained_spark, "stock_bars", [(row[0] or None, *row[1:]) for row in rows]
    )
    assert (
        collect_row_counts(export.read(PER_SYMBOL))
        == collect_row_counts(export.read(COMBINED))
        == collect_row_counts(expected_df)
    )
    lines_by_file = [
        file.read_text().splitlines() for file in tmp_path.glob("per_symbol/A*.csv")
    ]
    assert len(lines_by_file) == math.ceil(50 / rows_per_file)
    assert max(map(len, lines_by_file)) < 3 * rows_per_file


def test_export_overwrites_previous_export_for_all_readers(spark, tmp_path, bars):
    for rows_per_file, df in [
        (10, bars),
        (100, bars),
        (100, bars.where("symbol = 'B'")),
    ]:
        CsvExport(spark, tmp_path, rows_per_file).write(df)
        expected = Counter(symbol or "" for symbol in collect_column(df, "symbol"))
        assert count_exported_symbols(tmp_path / "per_symbol") == expected
        assert count_exported_symbols(tmp_path / "all_stocks") == expected

    export = CsvExport(spark, tmp_path)
    export.write(bars.where("symbol = 'B'"), [COMBINED])
    assert collect_column(export.read(), "symbol") == ["B"]
    assert not count_exported_symbols(tmp_path / "per_symbol")
    with pytest.raises(FileNotFoundError):
        export.read(PER_SYMBOL)


def test_interrupted_export_is_unreadable_and_cleaned_up_by_next_write(
    spark, tmp_path, bars, stop_before_commit
):
    with stop_before_commit("_export", after=1):
        CsvExport(spark, tmp_path).write(bars)
    with pytest.raises(FileNotFoundError):
        CsvExport(spark, tmp_path).read()
    CsvExport(spark, tmp_path).write(bars.where("symbol = 'B'"))
    assert count_exported_symbols(tmp_path / "per_symbol") == {"B": 1}


def test_empty_export_writes_no_csv(spark, tmp_path, bars):
    export = CsvExport(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        export.read()
    export.write(bars.limit(0))
    assert export.read().isEmpty() and not list(tmp_path.rglob("*.csv"))


def test_line_numbers_are_exact_across_input_splits(
    strained_spark, unruly_market, tmp_path
):
    unpack_archive(
        read_input(strained_spark, unruly_market, "landing_files"), tmp_path.as_uri()
    )
    with settings(strained_spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        audit_df = load_audit(
            list_files(strained_spark, tmp_path.as_uri()), tmp_path.as_uri()
        )
    assert_same_rows(audit_df.toArrow(), run_sql(loading_sql.LOAD_AUDIT, unruly_market))


def test_nested_folders_are_listed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    paths = [f"vendor/daily/{i}/A.csv" for i in range(20)]
    root = write_landing_files(tmp_path, dict.fromkeys(paths, ["A"]))
    original_as_batches = folders._as_batches
    (tmp_path / "vendor/daily/none").mkdir()

    def tag_with_task_id(entries):
        suffix = f".csv@{TaskContext.get().taskAttemptId()}"
        return original_as_batches(
            (path.replace(".csv", suffix), *rest) for path, *rest in entries
        )

    monkeypatch.setattr(folders, "_as_batches", tag_with_task_id)
    listing = [
        path.partition("@") for path in collect_column(list_files(spark, root), "path")
    ]
    assert sorted(path for path, _, _ in listing) == sorted(
        [*paths, "vendor/daily/none/"]
    )
    assert len({task_id for _, _, task_id in listing if task_id}) > 1


@pytest.mark.parametrize("place", [("..", "A.csv"), ("run", "../A.csv")])
def test_unpack_archive_rejects_path_traversal(spark, tmp_path, place):
    archive_df = frame(
        spark, "landing_files", [(*place, dt.datetime(2025, 1, 1), HEADER)]
    )
    with pytest.raises(Exception, match="Not a plain file or folder name"):
        unpack_archive(archive_df, str(tmp_path / "root"))
    assert not list(tmp_path.rglob("*.csv"))
