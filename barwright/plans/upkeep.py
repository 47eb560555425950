"""Maintenance of a stored bar table and its derived tables without a full reload."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators import cleaning, revisions
from barwright.plans.loading import backfill_symbol_ranges
from barwright.scaling.pruning import build_in_filter
from barwright.scaling.series import Series
from barwright.schemas import BAR_COLUMNS, BAR_KEY
from barwright.session import checkpoint, stage_as_parquet
from barwright.sources.tables import Table, overwrite_table

logger = logging.getLogger(__name__)


def validate_bars(
    stored_bars: DataFrame, sessions: DataFrame, listings: DataFrame, output_path: str
) -> DataFrame:
    """Split the rows into the tables ``clean`` and ``quarantine`` under ``output_path``.

    Returns one row per quarantined row and violated ``rule``.
    """
    validated = checkpoint(
        cleaning.with_rule_violations(stored_bars, sessions, listings)
    )
    is_clean = F.size("rules") == 0
    clean = overwrite_table(
        validated.where(is_clean).drop("rules"), f"{output_path}/clean"
    )
    quarantine = overwrite_table(
        validated.where(~is_clean), f"{output_path}/quarantine"
    )
    passed = clean.count()
    failed = quarantine.count()
    total = stored_bars.count()
    if passed + failed != total:
        raise RuntimeError(
            f"{passed} clean and {failed} quarantined rows do not make {total}"
        )
    logger.info("%d of %d rows were quarantined", failed, total)
    return quarantine.select(F.explode("rules").alias("rule"), *BAR_COLUMNS)


def dedupe_bars(stored_bars: DataFrame, output_path: str) -> DataFrame:
    """Write and return ``bars``, deduplicated by key; rows with a missing key go to ``keyless``."""
    overwrite_table(stored_bars.where(~cleaning.has_key()), f"{output_path}/keyless")
    return overwrite_table(cleaning.dedupe_bars(stored_bars), f"{output_path}/bars")


def merge_bar_updates(table: Table, updates: DataFrame) -> DataFrame:
    """Merge the latest update for each key into a bar table and return the full table.

    The merge writes only the updates and reads no existing rows. ``update_id`` identifies the
    update that produced each row.
    """
    latest_updates = checkpoint(revisions.last_updates(updates))
    upserts = latest_updates.where(revisions.is_upsert()).select(
        *BAR_COLUMNS, "update_id"
    )
    table.upsert(upserts, replaced=latest_updates.select(*BAR_KEY))
    return table.read().select(*BAR_COLUMNS, "update_id")


def enforce_primary_key(table: Table, keyless_path: str) -> None:
    """Deduplicate a bar table by symbol and date, and quarantine rows missing either.

    Removing rows with missing keys requires a full rewrite. If there are none, only the duplicated
    keys are rewritten.
    """
    stored_bars = table.read().select(*BAR_COLUMNS)
    keyless = stored_bars.where(~cleaning.has_key())
    deduped = cleaning.dedupe_bars(stored_bars)
    if keyless.isEmpty():
        upserts = stage_as_parquet(deduped.where("copies > 1").select(*BAR_COLUMNS))
        table.upsert(upserts, replaced=upserts.select(*BAR_KEY))
    else:
        overwrite_table(keyless, keyless_path)
        table.replace(deduped.select(*BAR_COLUMNS))


def update_bar_table(
    table: Table, files: DataFrame, updates: DataFrame, report_path: str
) -> DataFrame:
    """Backfill from landing files, merge updates, enforce the primary key, and return the table.

    Each stage is a single idempotent commit, so an interrupted run leaves the table consistent and
    can be retried. ``quarantine`` and ``keyless`` are written under ``report_path``.
    """
    backfill_symbol_ranges(table, files, f"{report_path}/quarantine")
    merge_bar_updates(table, updates)
    enforce_primary_key(table, f"{report_path}/keyless")
    return table.read().select(*BAR_COLUMNS)


def compact_bar_table(table: Table, index_path: str, rows_per_file: int) -> DataFrame:
    """Cluster a bar table by symbol and date, and return its rows with their ``file_number``.

    Spark skips files using their Parquet statistics. So that readers can prune files without
    opening them, the table at ``index_path`` lists each ``file`` with its min and max symbol and
    date. A rerun on an unchanged table writes nothing.
    """
    table.cluster(rows_per_file)
    bars = table.read().select(*BAR_COLUMNS, F.col("_metadata.file_path").alias("file"))
    bars = bars.withColumn("file", F.substring_index("file", "/", -3))
    index = Table(table.spark, index_path)
    label = f"before commit {table.log.version}"
    if not index.holds(label):
        index.replace(_compute_file_ranges(bars), label)
    file_numbers = index.read().select("file", "file_number")
    return bars.join(file_numbers, "file").select("file_number", *BAR_COLUMNS)


def _compute_file_ranges(bars: DataFrame) -> DataFrame:
    sort_key = F.struct(
        *(field for name in BAR_KEY for field in (F.isnull(name), F.col(name)))
    )
    file_stats = bars.groupBy("file").agg(
        F.count("*").alias("rows"),
        *(F.min(name).alias(f"min_{name}") for name in BAR_KEY),
        *(F.max(name).alias(f"max_{name}") for name in BAR_KEY),
        F.struct(F.min(sort_key).alias("first"), F.max(sort_key).alias("last")).alias(
            "span"
        ),
    )
    ordered_files = Series.of(
        stage_as_parquet(file_stats.withColumn("table", F.lit(0))),
        ["table"],
        ["span", "file"],
    )
    file_number = F.col("file_number").cast("int")
    return ordered_files.with_row_number("file_number").select(
        file_number, *file_stats.drop("span").columns
    )


def refresh_averages(table: Table, updates: DataFrame) -> DataFrame:
    """Incrementally refresh a ``rounded_averages`` table and return the changed rows."""
    latest_updates = checkpoint(revisions.last_updates(updates, ["close_price"]))
    averages = table.read().where(
        build_in_filter(latest_updates.select("symbol"), F.col("symbol"))
    )
    changes = checkpoint(revisions.average_changes(averages, latest_updates))
    upserts = changes.where(F.col("change") != "removed").drop("change")
    table.upsert(upserts, replaced=changes.select(*BAR_KEY))
    return changes
