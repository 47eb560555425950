"""Splits, dividends and ticker changes. Duplicate actions resolve to the highest ``action_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.frames import expanding_window
from barwright.scaling.graphs import resolve_chains
from barwright.scaling.joins import as_of_join, lookup
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint


def _deduplicate_actions(actions: DataFrame, *value_cols: str) -> DataFrame:
    """Keep one action per symbol, kind and ex-date, renaming ``ex_date`` to ``date``."""
    return (
        actions.groupBy("symbol", F.col("ex_date").alias("date"), "kind")
        .agg(F.max(F.struct("action_id", *value_cols)).alias("last"))
        .select(*BAR_KEY, "kind", *(f"last.{name}" for name in value_cols))
    )


def back_adjust_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return raw closes with the ``factor`` for all later splits and dividends, and ``adj_close``.

    A dividend's factor depends on the last close before its ex-date. Non-positive split ratios, and
    dividend amounts not strictly between zero and that close, are treated as invalid and ignored.
    """
    kind = F.col("kind")
    ratio = F.col("split_ratio")
    cash = F.col("cash_amount")
    events = _deduplicate_actions(
        actions.where(kind.isin("split", "dividend")), "split_ratio", "cash_amount"
    )
    timeline = bars.select(*BAR_KEY, "close_price").unionByName(
        events, allowMissingColumns=True
    )
    # Price rows have a null kind, so they sort after actions effective on the same date.
    asc_window = Window.partitionBy("symbol").orderBy("date", kind.asc_nulls_last())
    desc_window = Window.partitionBy("symbol").orderBy(
        F.desc("date"), kind.desc_nulls_first()
    )
    prev_close = F.col("close_before")
    event_factor = (
        F.when((kind == "split") & (ratio > 0), 1 / ratio)
        .when(
            (kind == "dividend") & (cash > 0) & (cash < prev_close),
            1 - cash / prev_close,
        )
        .otherwise(1.0)
    )
    return (
        timeline.withColumn(
            "close_before",
            F.last("close_price", True).over(expanding_window(asc_window)),
        )
        .withColumn(
            "factor", F.product(event_factor).over(expanding_window(desc_window))
        )
        .where(kind.isNull())
        .select(*BAR_KEY, "close_price", "factor")
        .withColumn("adj_close", F.col("close_price") * F.col("factor"))
    )


def _resolve_rename_chains(actions: DataFrame) -> DataFrame:
    """Resolve each rename to its final ``current_symbol`` and the number of ``hops`` to reach it.

    Each rename links to the next rename of its new ticker. Edges only point forward in time, so a
    chain terminates even if it reuses an earlier ticker.
    """
    is_rename = (F.col("kind") == "rename") & F.col("new_symbol").isNotNull()
    renames = _deduplicate_actions(actions.where(is_rename), "new_symbol").select(
        *BAR_KEY, F.struct(*BAR_KEY, "new_symbol").alias("node")
    )
    by_new_symbol = renames.select(
        F.col("node.new_symbol").alias("symbol"), "date", "node"
    )
    edges = as_of_join(
        by_new_symbol, renames.withColumnRenamed("node", "target"), forward=True
    )
    resolved = resolve_chains(edges.where(F.col("target").isNotNull()))
    return renames.join(resolved, "node", "left").select(
        *BAR_KEY,
        F.coalesce("target.new_symbol", "node.new_symbol").alias("current_symbol"),
        (F.coalesce("hops", F.lit(0)) + 1).alias("hops"),
    )


def symbol_lineage(
    listings: DataFrame, actions: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each listed symbol's current ticker, hops to it, and its company's first bar date."""
    earliest_chain = F.min_by(F.struct("current_symbol", "hops"), "date").alias("chain")
    chains = (
        _resolve_rename_chains(actions)
        .groupBy("symbol")
        .agg(earliest_chain)
        .select("symbol", "chain.*")
    )
    lineage = checkpoint(
        listings.select("symbol")
        .join(chains, "symbol", "left")
        .join(
            stored.groupBy("symbol").agg(F.min("date").alias("earliest")),
            "symbol",
            "left",
        )
        .select(
            "symbol",
            F.coalesce("current_symbol", "symbol").alias("current_symbol"),
            F.coalesce("hops", F.lit(0)).alias("hops"),
            "earliest",
        )
    )
    start_dates = lineage.groupBy("current_symbol").agg(
        F.min("earliest").alias("history_start")
    )
    return lookup(lineage, start_dates, ["current_symbol"]).select(
        "symbol", "current_symbol", "hops", "history_start"
    )


def continuous_history(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Merge each company's closes into one series under its current ticker, for use by indicators.

    A bar belongs to the company that held its ticker on that date: it is mapped through the
    ticker's next rename, or keeps the ticker if there is none. ``traded_as`` is the original
    ticker. If several of a company's tickers have a bar on the same date, the one with the fewest
    renames to the current ticker is kept, with ties broken by ascending ticker.
    """
    candidate = F.struct(
        F.coalesce("hops", F.lit(0)), "symbol", "close_price", "volume"
    )
    return (
        as_of_join(bars, _resolve_rename_chains(actions), forward=True)
        .groupBy(F.coalesce("current_symbol", "symbol").alias("company"), "date")
        .agg(F.min(candidate).alias("bar"))
        .select(
            F.col("company").alias("symbol"),
            "date",
            "bar.close_price",
            "bar.volume",
            F.col("bar.symbol").alias("traded_as"),
        )
    )
