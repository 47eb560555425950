"""Streaming jobs that apply the vendor's change feed of new, corrected and deleted bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.operators import revisions
from barwright.operators.indicators import MAX_LOOKBACK_BARS, latest_indicators
from barwright.scaling.pruning import build_in_filter
from barwright.schemas import BAR_COLUMNS, BAR_KEY
from barwright.session import checkpoint
from barwright.sources.tables import SYMBOL_DATE_LAYOUT, Layout, Table
from barwright.streaming.batches import for_each_batch

# Retain extra bars so that a few deletes do not force a read of the older history.
_LOOKBACK_BARS = MAX_LOOKBACK_BARS + 14


def maintain_bars(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Apply the change feed to the table read by ``read_current_bars``.

    Each batch appends its latest update per bar to ``<path>/versions`` without reading the table.
    Compaction removes superseded versions. Deletes are retained as tombstones so that a
    late-arriving older version cannot restore a deleted bar.
    """
    versions_table = Table(
        updates.sparkSession,
        f"{path}/versions",
        SYMBOL_DATE_LAYOUT,
        revisions.last_updates,
    )
    versions_table.create(revisions.last_updates(updates).schema)

    def process_batch(batch: DataFrame, label: str) -> None:
        versions_table.append(revisions.last_updates(batch), label)

    return for_each_batch(updates, process_batch, path, interval)


def read_current_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the current bars that ``maintain_bars`` stores under ``path``, with update metadata."""
    latest_updates = revisions.last_updates(Table(spark, f"{path}/versions").read())
    return latest_updates.where(revisions.is_upsert()).select(
        *BAR_COLUMNS, "update_id", "published_at"
    )


def maintain_indicators(
    updates: DataFrame, bars: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest indicators for every updated symbol in ``<path>/indicators``.

    ``<path>/recent`` stores one row per symbol with the versions of its most recent bars, seeded
    from ``bars``. Each batch processes only the rows for its own symbols. All versions are also
    appended to ``<path>/versions``, which is read only to backfill symbols that deletes have left
    with too few bars for the lookback window.
    """
    spark = updates.sparkSession
    versions_table = Table(
        spark, f"{path}/versions", SYMBOL_DATE_LAYOUT, _get_latest_close_updates
    )
    recent_table = Table(spark, f"{path}/recent", Layout(order=["symbol"]))
    indicators_table = Table(spark, f"{path}/indicators", SYMBOL_DATE_LAYOUT)
    if not recent_table.exists():
        versions_table.replace(_to_initial_versions(bars))
        recent_table.replace(_get_recent_bars(versions_table.read()))
    indicators_table.create(latest_indicators(bars).schema)

    def process_batch(batch: DataFrame, label: str) -> None:
        latest_updates = checkpoint(_get_latest_close_updates(batch))
        versions_table.append(latest_updates, label)
        symbols = latest_updates.select("symbol").distinct()
        stored_versions = _read_for_symbols(recent_table, symbols).select(
            "symbol", "since", F.inline("versions")
        )
        recent_bars = checkpoint(
            _get_recent_bars(
                stored_versions.unionByName(latest_updates, allowMissingColumns=True)
            )
        )
        needs_backfill = F.col("since").isNotNull() & (
            F.col("bars") < MAX_LOOKBACK_BARS
        )
        if not (
            backfill_symbols := recent_bars.where(needs_backfill).select("symbol")
        ).isEmpty():
            backfilled = _get_recent_bars(
                _read_for_symbols(versions_table, backfill_symbols)
            )
            recent_bars = checkpoint(
                recent_bars.where(~needs_backfill).union(backfilled)
            )
        recent_table.upsert(recent_bars, symbols, label)
        closes = recent_bars.select("symbol", F.inline("versions")).where(
            revisions.sets_close()
        )
        indicators_table.upsert(latest_indicators(closes), symbols, label)

    return for_each_batch(updates, process_batch, path, interval)


def _get_latest_close_updates(updates: DataFrame) -> DataFrame:
    return revisions.last_updates(updates, ["close_price"])


def _to_initial_versions(bars: DataFrame) -> DataFrame:
    return bars.select(
        *BAR_KEY,
        F.lit(None).cast("timestamp_ntz").alias("published_at"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit("upsert").alias("kind"),
        "close_price",
    )


def _read_for_symbols(table: Table, symbols: DataFrame) -> DataFrame:
    return (
        table.read()
        .where(build_in_filter(symbols, F.col("symbol")))
        .join(symbols, "symbol", "left_semi")
    )


def _get_recent_bars(versions: DataFrame) -> DataFrame:
    """Collect the latest version per date, covering each symbol's last ``_LOOKBACK_BARS`` bars.

    The ``versions`` array is complete from the ``since`` date onward, or for the full history if
    ``since`` is null. The input may also have a ``since`` column.
    """
    if "since" not in versions.columns:
        versions = versions.withColumn("since", F.lit(None).cast("date"))
    symbol_window = Window.partitionBy("symbol")
    is_bar = revisions.sets_close()
    newer_rows_window = symbol_window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fields = [*revisions.VERSION_ORDER, "kind", "close_price"]
    complete_since = F.when(
        F.count_if(is_bar) == _LOOKBACK_BARS, F.min("date")
    ).otherwise(F.max("since"))
    return (
        versions.repartition("symbol")
        .groupBy(*BAR_KEY)
        .agg(F.max(F.struct(*fields)).alias("last"), F.max("since").alias("since"))
        .select(*BAR_KEY, "last.*", F.max("since").over(symbol_window).alias("since"))
        .withColumn("newer_bars", F.count_if(is_bar).over(newer_rows_window))
        .where(F.col("newer_bars") < _LOOKBACK_BARS)
        .where(F.col("date") >= F.coalesce("since", "date"))
        .groupBy("symbol")
        .agg(
            complete_since.alias("since"),
            F.count_if(is_bar).alias("bars"),
            F.collect_list(F.struct("date", *fields)).alias("versions"),
        )
    )
