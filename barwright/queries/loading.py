"""Ingestion jobs that write vendor downloads to landing files and load them into the bar table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.times import DateLike
from barwright.operators import ingest, landing_checks
from barwright.operators.revisions import is_upsert
from barwright.plans import feature_runs, loading
from barwright.queries.inputs import (
    HISTORY_END,
    HISTORY_START,
    read_stored_bars,
    resolve_work_folder,
)
from barwright.schemas import BAR_COLUMNS
from barwright.session import new_work_folder
from barwright.sources import vendor
from barwright.sources.exports import COMBINED, PER_SYMBOL, CsvExport
from barwright.sources.folders import unpack_archive
from barwright.sources.inputs import read_input


def _resolve_landing_root(spark: SparkSession, data_dir: str) -> str:
    root = new_work_folder(spark)
    unpack_archive(read_input(spark, data_dir, "landing_files"), root)
    return root


def _parse_tickers(tickers: str | None) -> list[str] | None:
    return None if tickers is None else tickers.split(",")


def _export(
    spark: SparkSession, data_dir: str, work_dir: str | None, *layouts: str
) -> CsvExport:
    export = CsvExport(spark, resolve_work_folder(spark, work_dir))
    export.write(read_stored_bars(spark, data_dir), layouts)
    return export


def _union_with_tags(tag_column: str, dfs_by_tag: dict[str, DataFrame]) -> DataFrame:
    return ingest.combine_bars(
        *(
            df.select(F.lit(tag).alias(tag_column), *BAR_COLUMNS)
            for tag, df in dfs_by_tag.items()
        )
    )


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor download as current, superseded, empty or missing columns."""
    return vendor.download_audit(read_input(spark, data_dir, "vendor_frames"))


def vendor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each superseded download the vendor has restated, including refetches."""
    frames = read_input(spark, data_dir, "vendor_frames")
    refetches = read_input(spark, data_dir, "vendor_refetches")
    return vendor.vendor_restatements(frames.unionByName(refetches))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the unadjusted quotes of each valid download to the seven-column bar schema."""
    frames = vendor.filter_usable_frames(read_input(spark, data_dir, "vendor_frames"))
    return ingest.normalize_bars(
        vendor.explode_vendor_quotes(frames), keep=["frame_id"]
    )


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of each valid download, scaled to the adjusted close where available."""
    return vendor.to_adjusted_bars(
        vendor.filter_usable_frames(read_input(spark, data_dir, "vendor_frames"))
    )


def land_vendor_downloads(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
    tickers: str | None = None,
) -> DataFrame:
    """Write each ticker's latest download as adjusted CSV bars, plus a combined copy."""
    folder = resolve_work_folder(spark, work_dir)
    frames = read_input(spark, data_dir, "vendor_frames")
    return loading.land_vendor_downloads(
        frames, folder, start, end, _parse_tickers(tickers)
    ).bars


def download_to_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: DateLike = HISTORY_START,
    end: DateLike = HISTORY_END,
    run_id: str | None = None,
    tickers: str | None = None,
) -> DataFrame:
    """Land downloads, load bars and compute features in a single resumable run."""
    folder = resolve_work_folder(spark, work_dir)
    frames = read_input(spark, data_dir, "vendor_frames")
    paths = (f"{folder}/{name}" for name in ("landing", "bars", "features"))
    return feature_runs.download_to_features(
        frames, start, end, *paths, run_id, _parse_tickers(tickers)
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files are selected for loading, with valid and malformed line counts."""
    return landing_checks.load_audit(read_input(spark, data_dir, "landing_files"))


def combined_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each folder's combined CSV against its per-ticker files."""
    return landing_checks.combined_file_check(
        read_input(spark, data_dir, "landing_files")
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new days and the restated history that each landing folder would bring."""
    files = read_input(spark, data_dir, "landing_files")
    return landing_checks.reload_diff(files, read_stored_bars(spark, data_dir))


def read_bars_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Parse landing files into typed bars without double counting, quarantining malformed lines."""
    root = landing_root or _resolve_landing_root(spark, data_dir)
    return loading.read_bars_csv(spark, root, resolve_work_folder(spark, work_dir)).bars


def reload_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Load every sound landing folder in place of its earlier rows and report the coverage."""
    root = landing_root or _resolve_landing_root(spark, data_dir)
    return loading.reload_table(
        spark, root, f"{resolve_work_folder(spark, work_dir)}/bars"
    )


def combine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored bars with the feed's upserts, without deduplicating."""
    upserts = read_input(spark, data_dir, "bar_updates").where(is_upsert())
    return _union_with_tags(
        "source", {"stored": read_stored_bars(spark, data_dir), "feed": upserts}
    )


def export_bars_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the stored bars in the per-symbol and combined CSV layouts, and read both back."""
    export = _export(spark, data_dir, work_dir, PER_SYMBOL, COMBINED)
    return _union_with_tags(
        "layout", {layout: export.read(layout) for layout in (PER_SYMBOL, COMBINED)}
    )


def write_symbol_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export only the per-symbol CSV datasets, and read them back."""
    return _export(spark, data_dir, work_dir, PER_SYMBOL).read()


def write_combined_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export only the combined CSV dataset, and read it back."""
    return _export(spark, data_dir, work_dir, COMBINED).read()
