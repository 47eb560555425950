"""Data quality and maintenance queries for the stored bar table."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import cleaning, revisions, sessions, spelling
from barwright.operators.indicators import rounded_averages
from barwright.plans import loading, upkeep
from barwright.queries.inputs import (
    read_clean_closes,
    read_stored_bars,
    resolve_work_folder,
    get_or_create_working_copy,
)
from barwright.sources.inputs import read_input
from barwright.sources.tables import SYMBOL_DATE_LAYOUT, Table, overwrite_table


def validate_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Separate valid from invalid rows and return every rule violation."""
    return upkeep.validate_bars(
        read_stored_bars(spark, data_dir),
        read_input(spark, data_dir, "market_sessions"),
        read_input(spark, data_dir, "listings"),
        resolve_work_folder(spark, work_dir),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate sharply from neighbouring closes, such as unit errors."""
    return cleaning.price_outliers(read_clean_closes(spark, data_dir))


def flat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical closes, which distort volatility and the RSI."""
    return cleaning.flat_runs(read_clean_closes(spark, data_dir))


def dedupe_bars(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the bar table deduplicated by symbol and date, flagging conflicting duplicates."""
    return upkeep.dedupe_bars(
        read_stored_bars(spark, data_dir), resolve_work_folder(spark, work_dir)
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days missing from each symbol's history."""
    calendar = read_input(spark, data_dir, "market_sessions")
    return sessions.calendar_gaps(read_stored_bars(spark, data_dir), calendar)


def fill_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol and trading day, forward-filling missing closes."""
    calendar = read_input(spark, data_dir, "market_sessions")
    return sessions.fill_sessions(read_clean_closes(spark, data_dir), calendar)


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed symbols with stale history and the date range to download for each."""
    return sessions.stale_symbols(
        read_stored_bars(spark, data_dir),
        read_input(spark, data_dir, "listings"),
        read_input(spark, data_dir, "market_sessions"),
    )


def merge_bar_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into a copy of the bar table."""
    table = get_or_create_working_copy(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    return upkeep.merge_bar_updates(table, read_input(spark, data_dir, "bar_updates"))


def backfill_symbol_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite each symbol's re-downloaded date range in a copy of the bar table."""
    folder = resolve_work_folder(spark, work_dir)
    return loading.backfill_symbol_ranges(
        get_or_create_working_copy(spark, data_dir, folder),
        read_input(spark, data_dir, "landing_files"),
        f"{folder}/quarantine",
    )


def compact_bar_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Compact a copy of the bar table into files sorted by symbol and date."""
    folder = resolve_work_folder(spark, work_dir)
    table = get_or_create_working_copy(spark, data_dir, folder)
    return upkeep.compact_bar_table(table, f"{folder}/bar_files", int(rows_per_file))


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled tickers in bars, downloads and watchlists to listed symbols."""
    vendor_frames = read_input(spark, data_dir, "vendor_frames")
    sources = {
        "stock_bars": read_stored_bars(spark, data_dir),
        "vendor_frames": vendor_frames.withColumnRenamed("ticker", "symbol"),
        "watchlists": read_input(spark, data_dir, "watchlists"),
    }
    return spelling.resolve_symbols(sources, read_input(spark, data_dir, "listings"))


def bar_revision_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every published version of each bar with its validity interval (SCD Type 2)."""
    history = revisions.revision_history(read_input(spark, data_dir, "bar_updates"))
    return overwrite_table(history, f"{resolve_work_folder(spark, work_dir)}/history")


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the stored moving averages from the update feed and return the changes."""
    table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/averages", SYMBOL_DATE_LAYOUT
    )
    if not table.exists():
        table.replace(rounded_averages(read_clean_closes(spark, data_dir)))
    return upkeep.refresh_averages(table, read_input(spark, data_dir, "bar_updates"))
