"""Getting bars in: from vendor downloads to CSV files, and from landing folders to a table."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.times import DateLike
from barwright.operators.landing_checks import select_latest_file_bars
from barwright.operators.profiles import coverage
from barwright.operators.universe import select_symbols
from barwright.scaling.pruning import build_in_filter
from barwright.schemas import BAR_COLUMNS, BAR_KEY
from barwright.session import checkpoint, stage_as_parquet
from barwright.sources import landing, vendor
from barwright.sources.exports import CsvExport
from barwright.sources.folders import RECORDS_NAME, list_files
from barwright.sources.tables import SYMBOL_DATE_LAYOUT, Table, overwrite_table

logger = logging.getLogger(__name__)


class Landed(NamedTuple):
    """Bars read back from the per-ticker files, and tickers skipped for lack of data."""

    bars: DataFrame
    skipped_tickers: DataFrame


class LandingReadResult(NamedTuple):
    """Valid bars, quarantined malformed lines, and folders with no loadable files."""

    bars: DataFrame
    quarantined: DataFrame
    empty_folders: DataFrame


def land_vendor_downloads(
    frames: DataFrame,
    landing_path: str,
    start: DateLike | None,
    end: DateLike | None,
    tickers: Sequence[str] | None = None,
    label: str | None = None,
) -> Landed:
    """Export each ticker's latest usable download as adjusted bars, per ticker and combined.

    ``tickers`` defaults to all downloaded tickers. Those with no download or no data in the date
    range are reported in ``skipped_tickers`` instead of failing the job.
    """
    bars = vendor.get_current_bars(frames, start, end)
    requested_tickers = frames.select("ticker")
    if tickers is not None:
        bars = select_symbols(bars, tickers)
        requested_tickers = frames.sparkSession.createDataFrame(
            [(ticker,) for ticker in tickers], "ticker string"
        )
    return write_landing_bars(bars, requested_tickers, landing_path, label)


def write_landing_bars(
    bars: DataFrame,
    requested_tickers: DataFrame,
    landing_path: str,
    label: str | None = None,
) -> Landed:
    """Make ``bars`` the whole landing folder, and list each wanted ``ticker`` that has none."""
    spark, bars = bars.sparkSession, checkpoint(bars)
    missing_tickers = requested_tickers.subtract(bars.select("symbol").distinct())
    skipped = overwrite_table(
        missing_tickers, f"{landing_path}/{RECORDS_NAME}/skipped_tickers"
    )
    export = CsvExport(spark, landing_path)
    export.write(bars, label=label)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Landed %d rows and skipped %d tickers",
            export.rows_written(),
            skipped.count(),
        )
    return Landed(read_landing_bars(export), skipped)


def read_landing_bars(export: CsvExport) -> DataFrame:
    """Read each exported row once. Tickers are never null, so an empty field is an empty string."""
    return export.read().fillna({"symbol": ""})


def read_bars_csv(
    spark: SparkSession, landing_root: str, report_path: str
) -> LandingReadResult:
    """Read the selected files in each folder, quarantining malformed lines instead of failing.

    The tables ``quarantine`` and ``empty_folders`` are written under ``report_path``.
    """
    files = list_files(spark, landing_root)
    lines = landing.read_data_lines(files, landing_root)
    empty_folders = (
        _summarize_folders(files).where(~F.col("has_files")).select("folder")
    )
    return LandingReadResult(
        landing.select_valid_bars(lines),
        overwrite_table(landing.bad_lines(lines), f"{report_path}/quarantine"),
        overwrite_table(empty_folders, f"{report_path}/empty_folders"),
    )


def reload_table(spark: SparkSession, landing_root: str, table_path: str) -> DataFrame:
    """Reload each folder, replacing its existing rows, and report its load status and coverage.

    Each folder loads atomically: if its status is ``no_files`` or it has a ``malformed`` line, its
    existing rows are preserved. Only the loaded folders' rows are written.
    """
    files = list_files(spark, landing_root)
    lines = landing.read_data_lines(files, landing_root)
    status = (
        F.when(~F.col("has_files"), "no_files")
        .when(F.col("bad_lines") > 0, "malformed")
        .otherwise("loaded")
    )
    bad_line_counts = (
        landing.bad_lines(lines).groupBy("folder").agg(F.count("*").alias("bad_lines"))
    )
    statuses = checkpoint(
        _summarize_folders(files)
        .join(bad_line_counts, "folder", "left")
        .select("folder", status.alias("status"))
    )
    is_loaded = F.col("status") == "loaded"
    loaded_folders = statuses.where(is_loaded).select("folder")

    table = Table(spark, table_path, SYMBOL_DATE_LAYOUT)
    bars = landing.select_valid_bars(lines).drop("file_name")
    table.upsert(
        bars.join(loaded_folders, "folder", "left_semi"), replaced=loaded_folders
    )

    stored_bars = table.read()
    logger.info("%s holds %d rows", table_path, stored_bars.count())
    symbol_coverage = stored_bars.groupBy("folder", "symbol").agg(*coverage())
    skipped_folders = statuses.where(~is_loaded).withColumn(
        "rows", F.lit(0).cast("long")
    )
    return (
        symbol_coverage.join(statuses.where(is_loaded), "folder")
        .unionByName(skipped_folders, allowMissingColumns=True)
        .select("folder", "status", "symbol", "rows", "earliest", "latest")
    )


def backfill_symbol_ranges(
    table: Table, files: DataFrame, quarantine_path: str
) -> DataFrame:
    """Overwrite the date range covered by each symbol's latest landing file.

    Only those ranges are written. Returns the full table, with ``source`` set to ``landing`` for
    backfilled rows and ``stored`` for existing rows.
    """
    lines = stage_as_parquet(landing.read_data_lines(files))
    overwrite_table(landing.bad_lines(lines), quarantine_path)
    incoming_bars = checkpoint(
        select_latest_file_bars(landing.select_valid_bars(lines), files)
    )
    date_ranges = incoming_bars.groupBy("symbol").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    date_ranges = stage_as_parquet(date_ranges)
    stored_bars = (
        table.read()
        .where(build_in_filter(date_ranges.select("symbol"), F.col("symbol")))
        .join(date_ranges, "symbol")
    )
    replaced_keys = (
        stored_bars.where("date between first and last").select(*BAR_KEY).distinct()
    )
    table.upsert(incoming_bars.withColumn("source", F.lit("landing")), replaced_keys)
    return table.read().select(
        F.coalesce("source", F.lit("stored")).alias("source"), *BAR_COLUMNS
    )


def _summarize_folders(files: DataFrame) -> DataFrame:
    loadable_count = F.count_if(landing.is_ticker_file() | landing.is_combined_file())
    return files.groupBy("folder").agg((loadable_count > 0).alias("has_files"))
