"""Operators for the vendor's change feed of inserted, corrected and deleted bars.

Versions of a bar are ordered by ``published_at`` and then ``update_id``, never by arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.indicators import SESSIONS_PER_YEAR
from barwright.functions.times import in_requested_period
from barwright.operators.indicators import (
    MAX_LOOKBACK_BARS,
    rounded_average,
    with_recency_rank,
)
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.joins import point_in_time_join
from barwright.scaling.series import Series
from barwright.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS

VERSION_ORDER = ["published_at", "update_id"]


def is_upsert() -> Column:
    """Return whether an update is an upsert rather than a delete."""
    return F.col("kind") == "upsert"


def sets_close() -> Column:
    """Return whether an update is an upsert with a positive close.

    Any other update removes the bar from indicator calculations.
    """
    return is_upsert() & (F.col("close_price") > 0)


def last_updates(
    updates: DataFrame, values: Sequence[str] = tuple(BAR_VALUE_COLUMNS)
) -> DataFrame:
    """Return the latest update per symbol and date, including deletes, with ``values`` columns."""
    latest = F.max(F.struct(*VERSION_ORDER, "kind", *values)).alias("last")
    return updates.groupBy(*BAR_KEY).agg(latest).select(*BAR_KEY, "last.*")


def average_changes(averages: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Compute the change set from applying ``latest_updates`` to a ``rounded_averages`` table.

    Each symbol is recomputed from its earliest updated date, with one window of earlier closes as
    lookback. Old and new values share a row, so the merge, the windows and the comparison need only
    one shuffle. ``change`` is ``added``, ``removed`` or ``changed``; rows contain the new values.
    """
    value_cols = ["close_price", "ma_20", "ma_50"]
    close = F.col("close_price")
    start_dates = latest_updates.groupBy("symbol").agg(F.min("date").alias("start"))
    affected = averages.join(start_dates, "symbol")
    lookback = with_recency_rank(affected.where("date < start")).where(
        F.col("age") < MAX_LOOKBACK_BARS
    )
    existing = lookback.unionByName(
        affected.where("date >= start"), allowMissingColumns=True
    ).select(
        *BAR_KEY, "age", *(F.col(name).alias(f"old_{name}") for name in value_cols)
    )
    incoming = latest_updates.select(
        *BAR_KEY, "update_id", F.when(sets_close(), close).alias("new_close")
    )
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    merged = (
        combined.repartition("symbol")
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in BAR_KEY
            )
        )
        .withColumn("close_price", F.nvl2("update_id", "new_close", "old_close_price"))
        .withColumn("is_gone", close.isNull())
    )
    # Partition removed bars separately to exclude them from the remaining bars' window frames.
    window_spec = Window.partitionBy("symbol", "is_gone").orderBy("date")
    old_values = F.struct(*(F.col(f"old_{name}").alias(name) for name in value_cols))
    change_type = (
        F.when(F.col("is_gone"), "removed")
        .when(F.isnull("old_close_price"), "added")
        .otherwise("changed")
    )
    return (
        merged.withColumns(
            {f"ma_{n}": rounded_average(n, window_spec) for n in (20, 50)}
        )
        .where(F.isnull("age") & (old_values != F.struct(*value_cols)))
        .select(*BAR_KEY, change_type.alias("change"), *value_cols)
    )


def revision_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with version numbers and validity intervals.

    Consecutive identical upserts are deduplicated, which also handles redelivery.
    """
    payload = F.struct("kind", *BAR_VALUE_COLUMNS)
    return (
        Series.of(updates, BAR_KEY, VERSION_ORDER)
        .with_columns(
            lambda w: {"repeats": payload.eqNullSafe(F.lag(payload).over(w))}, behind=1
        )
        .where(~F.col("repeats"))
        .with_columns(lambda w: {"valid_to": F.lead("published_at").over(w)}, ahead=1)
        .where(is_upsert())
        .with_row_number("version")
        .select(
            "update_id",
            *BAR_COLUMNS,
            "version",
            F.col("published_at").alias("valid_from"),
            "valid_to",
        )
    )


def point_in_time_view(
    bars: DataFrame, updates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the closes as of each request's ``requested_at``, with their source ``update_id``.

    A stored bar is valid until its first update, and each update is valid until the next one.
    """
    first_updates = updates.groupBy(*BAR_KEY).agg(
        F.min("published_at").alias("valid_to")
    )
    original = bars.select(*BAR_KEY, "close_price").join(first_updates, BAR_KEY, "left")
    closes = updates.select(*BAR_KEY, *VERSION_ORDER, "kind", "close_price")
    revised = (
        Series.of(closes, BAR_KEY, VERSION_ORDER)
        .with_columns(lambda w: {"valid_to": F.lead("published_at").over(w)}, ahead=1)
        .where(sets_close())
        .select(
            *original.columns, "update_id", F.col("published_at").alias("valid_from")
        )
    )
    as_of_closes = point_in_time_join(
        requests,
        revised.unionByName(original, allowMissingColumns=True),
        ["symbol"],
        "requested_at",
        probes_hot=find_hot_keys(requests, ["symbol"], fan_out=SESSIONS_PER_YEAR),
        versions_hot=find_hot_keys(updates, ["symbol"]),
    )
    return as_of_closes.where(in_requested_period()).select(
        "request_id", "date", "close_price", "update_id"
    )
