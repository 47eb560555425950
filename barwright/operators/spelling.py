"""Fuzzy matching of mistyped tickers to listed symbols.

Two names are one edit apart if deleting the same position from both makes them equal, or if deleting
a character from one gives the other. Indexing both sides by these deletion variants turns the search
into an equi-join that finds every match without pairwise comparisons.
"""

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A variant's ``place`` is the 1-based position of the deleted character, or one of these sentinels.
_WHOLE, _ANYWHERE = 0, -1


def resolve_symbols(sources: Mapping[str, DataFrame], listings: DataFrame) -> DataFrame:
    """Return each unlisted ``symbol`` per source table, with its count of ``rows`` and its matches.

    Names are compared after trimming spaces and uppercasing a-z. ``candidates`` counts the listings
    that match exactly (``distance`` 0) or, failing that, are one insertion, deletion or substitution
    away (``distance`` 1). ``listed_symbol`` is null unless there is exactly one candidate.
    """
    counts = (
        table.where(F.col("symbol").isNotNull())
        .groupBy(F.lit(source).alias("source"), "symbol")
        .agg(F.count("*").alias("rows"))
        for source, table in sources.items()
    )
    unlisted = reduce(lambda acc, df: acc.union(df), counts)
    unlisted = unlisted.join(listings, "symbol", "left_anti")
    max_symbol_length = listings.agg(F.max(F.length("symbol"))).first()[0] or 0
    matches = _build_lookup_keys(unlisted, max_symbol_length).join(
        _build_variant_index(listings), ["place", "form"], "left"
    )

    def aggregate_closest_matches(agg_func, column: str) -> Column:
        values_by_distance = (
            F.when(F.col("distance") == distance, F.col(column)) for distance in (0, 1)
        )
        return F.coalesce(*map(agg_func, values_by_distance))

    candidate_count = aggregate_closest_matches(F.sum, "listings")
    return matches.groupBy("source", "symbol", "rows").agg(
        F.min(F.when(F.col("listings") > 0, F.col("distance"))).alias("distance"),
        F.coalesce(candidate_count, F.lit(0)).alias("candidates"),
        F.when(candidate_count == 1, aggregate_closest_matches(F.min, "listed")).alias(
            "listed_symbol"
        ),
    )


def _build_variant_index(listings: DataFrame) -> DataFrame:
    """Return one row per variant, with its count of ``listings`` and lowest symbol as ``listed``."""
    index_entries = F.concat(
        _to_index_entries(F.array("name"), _WHOLE),
        _to_index_entries(F.col("shortened")),
        _to_index_entries(F.array_distinct("shortened"), _ANYWHERE),
    )
    return (
        listings.select("symbol", _normalise_symbol().alias("name"))
        .withColumn("shortened", _deletion_variants())
        .select("symbol", F.inline(index_entries))
        .groupBy("place", "form")
        .agg(F.count("*").alias("listings"), F.min("symbol").alias("listed"))
    )


def _build_lookup_keys(unlisted: DataFrame, max_symbol_length: int) -> DataFrame:
    """Build the index join keys. A listing at either ``distance`` matches exactly one of them."""
    one_edit_keys = F.concat(
        _to_index_entries(F.col("shortened")),
        _to_index_entries(F.array("name"), _ANYWHERE),
        _to_index_entries(F.array_distinct("shortened"), _WHOLE),
    )
    keys_by_distance = F.array(
        _to_index_entries(F.array("name"), _WHOLE), one_edit_keys
    )
    # Skip values too long to match any listing (e.g. pasted text); their variants take quadratic space.
    variants = F.when(F.length("name") <= max_symbol_length + 1, _deletion_variants())
    return (
        unlisted.withColumn("name", _normalise_symbol())
        .withColumn("shortened", variants)
        .select(
            *unlisted.columns, F.posexplode(keys_by_distance).alias("distance", "forms")
        )
        .select(*unlisted.columns, "distance", F.inline("forms"))
    )


def _normalise_symbol() -> Column:
    return F.translate(F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase)


def _deletion_variants() -> Column:
    """Return every single-character deletion of ``name``, ordered by position."""
    copies = F.array_repeat("name", F.length("name"))
    return F.transform(
        copies, lambda name, index: F.overlay(name, F.lit(""), index + 1, 1)
    )


def _to_index_entries(variants: Column, position: int | None = None) -> Column:
    def build_entry(variant: Column, index: Column) -> Column:
        entry_position = index + 1 if position is None else F.lit(position)
        return F.struct(entry_position.alias("place"), variant.alias("form"))

    return F.transform(variants, build_entry)
