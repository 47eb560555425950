"""Streaming jobs that maintain tables from the live trade feed."""

import datetime
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.times import MICROSECONDS_PER_SECOND, to_epoch_micros
from barwright.operators import alerts, feed_health, tape
from barwright.scaling.hot_keys import apply_with_single_shuffle
from barwright.scaling.pruning import build_time_range_filter, collect_time_spans
from barwright.schemas import ALERT_SCHEMA, BAR_KEY
from barwright.session import checkpoint
from barwright.sources.tables import Layout, Table
from barwright.streaming.batches import for_each_batch

_INTERVAL_MICROSECONDS = alerts.INTERVAL_MINUTES * 60 * MICROSECONDS_PER_SECOND


def maintain_daily_bars(
    trades: DataFrame, path: str, interval: str | None = None, period: str = "day"
) -> StreamingQuery:
    """Maintain ``<path>/bars`` by merging each batch of trades into the affected daily bars.

    ``period`` sets the partition granularity, as it does for every job in this module.
    """

    def merge_bars(partial_bars: DataFrame) -> DataFrame:
        return tape.merge_partial_bars(partial_bars, *BAR_KEY)

    def aggregate_to_bars(new_trades: DataFrame) -> DataFrame:
        return merge_bars(
            tape.as_partial_bars(tape.filter_valid_trades(new_trades), *BAR_KEY)
        )

    def process_batch(new_trades: DataFrame, label: str) -> None:
        _combine_and_upsert(
            bars_table,
            checkpoint(aggregate_to_bars(new_trades)),
            BAR_KEY,
            merge_bars,
            label,
        )

    bars_table = Table(trades.sparkSession, f"{path}/bars", Layout.by_period(period))
    bars_table.create(aggregate_to_bars(trades).schema)
    return _for_each_deduplicated_batch(trades, process_batch, path, interval, period)


def maintain_feed_health(
    trades: DataFrame, path: str, interval: str | None = None, period: str = "day"
) -> StreamingQuery:
    """Maintain per-venue counts over one-hour sliding windows in ``<path>/windows``."""

    def process_batch(new_trades: DataFrame, label: str) -> None:
        counts = checkpoint(feed_health.window_counts(new_trades))
        _combine_and_upsert(
            windows_table, counts, ["window_start"], feed_health.add_up, label
        )

    layout = Layout.by_period(period, "window_start", ["window_start", "venue"])
    windows_table = Table(trades.sparkSession, f"{path}/windows", layout)
    windows_table.create(feed_health.window_counts(trades).schema)
    return _for_each_deduplicated_batch(trades, process_batch, path, interval, period)


def maintain_volume_alerts(
    trades: DataFrame,
    bars: DataFrame,
    path: str,
    interval: str | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Maintain ``<path>/alerts`` with at most one alert per symbol and day.

    ``<path>/totals`` stores one row of 15-minute volumes per symbol and day. For each row a batch
    updates, these volumes identify the interval that crosses the alert threshold. That interval's
    trades are reread from ``<path>/trades`` only if a new trade falls in or before it.
    ``<path>/baselines`` is backfilled to the earliest year required by any trade.
    """
    spark, date_layout = trades.sparkSession, Layout.by_period(period)
    expiry_layout = Layout.by_period("year", "applies_to", ["applies_to"])
    baselines_table, earliest_year = (
        Table(spark, f"{path}/baselines", expiry_layout),
        math.inf,
    )
    trades_table = Table(
        spark, f"{path}/trades", Layout.by_period(period, order=["tick"])
    )
    totals_table = Table(spark, f"{path}/totals", date_layout)
    alerts_table = Table(spark, f"{path}/alerts", date_layout)

    def prepare_trades(df: DataFrame) -> DataFrame:
        return alerts.with_interval(tape.filter_valid_trades(df)).drop("price")

    def merge_totals(daily_totals: DataFrame) -> DataFrame:
        return alerts.packed_days(alerts.explode_intervals(daily_totals))

    def load_baselines(start_date: datetime.date) -> DataFrame:
        nonlocal earliest_year
        if start_date.year < earliest_year:
            year_start = start_date.replace(month=1, day=1)
            baselines_table.replace(
                alerts.filter_active_baselines(
                    alerts.volume_baselines(bars), year_start
                )
            )
            earliest_year = start_date.year
        return alerts.filter_active_baselines(baselines_table.read(), start_date)

    def process_batch(new_trades: DataFrame, label: str) -> None:
        trades_table.append(
            prepare_trades(new_trades).withColumn("tick", to_epoch_micros("traded_at")),
            label,
            in_ranges=True,
        )
        batch_totals = checkpoint(
            apply_with_single_shuffle(
                prepare_trades(new_trades), BAR_KEY, alerts.packed_days
            )
        )
        updated_totals = _combine_and_upsert(
            totals_table, batch_totals, BAR_KEY, merge_totals, label, reused=True
        )
        (start_date,) = batch_totals.agg(F.min("date")).first()
        if start_date is None:
            return

        changed_keys = batch_totals.select(
            *BAR_KEY, F.array_min("volumes.interval").alias("changed_from")
        )
        crossings = alerts.find_crossing_intervals(
            updated_totals, load_baselines(start_date)
        )
        crossings = crossings.join(changed_keys, BAR_KEY).where(
            "interval >= changed_from"
        )
        crossings = checkpoint(
            crossings.withColumn("tick", to_epoch_micros("interval"))
        )
        time_spans = collect_time_spans(crossings, "tick", _INTERVAL_MICROSECONDS)
        if not time_spans.isEmpty():
            time_filter = build_time_range_filter(
                time_spans, "tick", reach=_INTERVAL_MICROSECONDS - 1
            )
            crossing_trades = alerts.find_crossing_trades(
                trades_table.read(near=time_spans).where(time_filter), crossings
            )
            alerts_table.upsert(crossing_trades, crossings.select(*BAR_KEY), label)

    totals_table.create(alerts.packed_days(prepare_trades(trades)).schema)
    alerts_table.create(ALERT_SCHEMA)
    return _for_each_deduplicated_batch(trades, process_batch, path, interval, period)


def _combine_and_upsert(
    table: Table,
    incoming_rows: DataFrame,
    key_columns: list[str],
    combine: Callable[[DataFrame], DataFrame],
    label: str,
    reused: bool = False,
) -> DataFrame:
    """Combine ``incoming_rows`` with existing rows by key, and upsert only the affected keys.

    Rows with new keys are inserted unchanged. Returns the table's updated rows for the incoming
    keys. Set ``reused`` to checkpoint the merged result and avoid recomputing it.
    """
    if not table.has_files():
        table.append(incoming_rows, label)
        return incoming_rows
    incoming_keys = incoming_rows.select(*key_columns)
    existing_rows = checkpoint(
        table.read(near=incoming_keys).join(incoming_keys, key_columns, "left_semi")
    )
    if table.holds(label):
        return existing_rows
    existing_keys = existing_rows.select(*key_columns)
    merged_rows = combine(
        existing_rows.unionByName(
            incoming_rows.join(existing_keys, key_columns, "left_semi")
        )
    )
    upsert_rows = merged_rows.unionByName(
        incoming_rows.join(existing_keys, key_columns, "left_anti")
    )
    upsert_rows = checkpoint(upsert_rows) if reused else upsert_rows
    table.upsert(upsert_rows, existing_keys, label)
    return upsert_rows


def _for_each_deduplicated_batch(
    trades: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    path: str,
    interval: str | None,
    period: str,
) -> StreamingQuery:
    """Deduplicate trades within and across batches, then call ``process_batch(new_trades, label)``.

    ``<path>/ledger`` stores every processed trade ID, sorted by report time. A duplicate has the
    same report time as its original, so the scan is pruned to the batch's time ranges, however late
    its trades are. The ledger is written last, so a replayed batch finds the same new trades.
    Deduplication uses a range shuffle on time, which writes to time-sorted tables also reuse.
    """

    def to_ledger_entries(df: DataFrame) -> DataFrame:
        date = F.col("reported_at").cast("date").alias("date")
        return df.select("trade_id", date, to_epoch_micros("reported_at").alias("tick"))

    def filter_new_trades(batch: DataFrame) -> DataFrame:
        if not ledger.has_files():
            return batch
        time_spans = collect_time_spans(
            to_ledger_entries(batch), "tick", _INTERVAL_MICROSECONDS
        )
        processed = ledger.read(near=time_spans).where(
            build_time_range_filter(time_spans, "tick")
        )
        processed = checkpoint(processed.select("trade_id"))
        return (
            batch
            if processed.isEmpty()
            else batch.join(processed, "trade_id", "left_anti")
        )

    def deduplicate_and_process(batch: DataFrame, label: str) -> None:
        if ledger.holds(label):
            return
        deduplicated = (
            filter_new_trades(batch)
            .repartitionByRange("reported_at", "trade_id")
            .distinct()
        )
        new_trades = checkpoint(deduplicated.sortWithinPartitions("reported_at"))
        process_batch(new_trades, label)
        ledger.append(to_ledger_entries(new_trades), label, in_ranges=True)

    ledger = Table(
        trades.sparkSession, f"{path}/ledger", Layout.by_period(period, order=["tick"])
    )
    ledger.create(to_ledger_entries(trades).schema)
    return for_each_batch(trades, deduplicate_and_process, path, interval)
