"""Exact pairwise correlations between the symbols of a group, over each pair's overlapping days.

A self-join of returns on date would shuffle one row per pair and day. Instead, each symbol is
shuffled as a single vector. Each group is hashed into blocks of bounded size, each task processes
a tile (a pair of blocks), and matrix products compute all of the tile's sums at once. Tasks emit
individual pairs only when the output requires them, and large groups split into evenly sized tasks.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.indicators import SESSIONS_PER_YEAR
from barwright.operators.indicators import daily_returns, with_daily_return
from barwright.operators.return_vectors import (
    to_dense_matrix,
    local_distinct_days,
    return_vectors,
)
from barwright.operators.universe import join_watchlists
from barwright.scaling.graphs import connected_components
from barwright.scaling.hot_keys import find_hot_keys
from barwright.scaling.joins import lookup
from barwright.schemas import BAR_KEY
from barwright.session import checkpoint, get_shuffle_partitions

BLOCK_SYMBOLS = 512

# Below this fraction of the sum of squares, a variance from raw sums is mostly rounding error.
_NOISE_TOLERANCE = 1e-4


class TilePairs(NamedTuple):
    """The symbol pairs in a tile, as indices ``a < b`` into the sorted ``symbols`` array."""

    symbols: np.ndarray
    a: np.ndarray
    b: np.ndarray
    days: np.ndarray
    correlation: np.ndarray


def watchlist_correlations(
    bars: DataFrame,
    watchlists: DataFrame,
    min_days: int = 20,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Compute pairwise return correlations for each watchlist over its membership periods.

    The correlation is null if either series is constant.
    """
    member_returns = join_watchlists(
        daily_returns(bars).select(*BAR_KEY, "daily_return"), watchlists
    )
    members = return_vectors(member_returns, ["list_id", "symbol"]).where(
        F.size("days") >= min_days
    )

    def compute_pair_correlations(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate(tile, min_days)
        return pd.DataFrame(
            {
                "list_id": tile["list_id"].iloc[0],
                "symbol_a": pairs.symbols[pairs.a],
                "symbol_b": pairs.symbols[pairs.b],
                "days": pairs.days,
                "correlation": pairs.correlation,
            }
        )

    schema = (
        "list_id long, symbol_a string, symbol_b string, days long, correlation double"
    )
    return _map_tiles(
        checkpoint(members), "list_id", block_symbols, compute_pair_correlations, schema
    )


def correlation_clusters(
    bars: DataFrame,
    listings: DataFrame,
    threshold: float = 0.7,
    min_days: int = 60,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Cluster each industry's symbols into connected components of the correlation graph.

    Two symbols share an edge if their correlation is at least ``threshold``. ``cluster`` is the
    smallest symbol in the component. Regardless of edge density, each tile emits one row per
    connected symbol, with its degree and the smallest symbol in its tile-local component.
    """
    vectors = return_vectors(with_daily_return(bars))
    symbols = checkpoint(
        vectors.join(listings.select("symbol", "industry"), "symbol", "left")
    )
    members = symbols.where(
        F.col("industry").isNotNull() & (F.size("days") >= min_days)
    )

    def find_local_components(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate(tile, min_days)
        is_edge = pairs.correlation >= threshold
        a, b = pairs.a[is_edge], pairs.b[is_edge]
        degrees = np.bincount(np.concatenate([a, b]), minlength=len(tile))
        local_roots = pairs.symbols[_label_components(len(tile), a, b)]
        return pd.DataFrame({"a": pairs.symbols, "b": local_roots, "links": degrees})[
            degrees > 0
        ]

    edges = checkpoint(
        _map_tiles(
            members,
            "industry",
            block_symbols,
            find_local_components,
            "a string, b string, links long",
        )
    )
    total_degrees = edges.groupBy(F.col("a").alias("symbol")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(edges).withColumnRenamed("node", "symbol")
    clustered = checkpoint(
        symbols.select("symbol")
        .join(total_degrees, "symbol", "left")
        .join(roots, "symbol", "left")
        .select("symbol", F.coalesce("root", "symbol").alias("cluster"), "links")
    )
    cluster_sizes = clustered.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return lookup(clustered, cluster_sizes, ["cluster"]).select(
        "symbol",
        "cluster",
        "cluster_size",
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def _map_tiles(
    members: DataFrame,
    group_col: str,
    block_symbols: int,
    tile_func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to each tile, assigning every pair in a group to exactly one tile."""
    hot_keys = find_hot_keys(members, [group_col], fan_out=SESSIONS_PER_YEAR)
    block_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_symbols).alias("blocks")
    )
    tile_key = [group_col, "low_block", "high_block"]
    return (
        lookup(members, block_counts, [group_col], "inner", hot_keys)
        .withColumn("block", F.pmod(F.xxhash64("symbol"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .select(*tile_key, "block", "symbol", "days", "returns")
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(tile_func, schema)
    )


def _correlate(tile: pd.DataFrame, min_days: int) -> TilePairs:
    """Correlate the pairs assigned to this tile that overlap on at least ``min_days`` days.

    The correlation is NaN if either series is constant.
    """
    tile = tile.sort_values("symbol")
    returns = to_dense_matrix(tile, local_distinct_days(tile), absent=np.nan)
    left = np.flatnonzero(tile["block"] == tile["low_block"])
    right = np.flatnonzero(tile["block"] == tile["high_block"])
    x = np.nan_to_num(returns[left])
    y = np.nan_to_num(returns[right]).T
    has_x = 1.0 - np.isnan(returns[left])
    has_y = 1.0 - np.isnan(returns[right]).T

    overlap_days = has_x @ has_y
    mask = overlap_days >= max(min_days, 1)
    if tile["low_block"].iloc[0] == tile["high_block"].iloc[0]:
        mask = np.triu(mask, 1)
    days = overlap_days[mask]
    sum_x = (x @ has_y)[mask]
    sum_y = (has_x @ y)[mask]
    sum_sq_x = (x**2 @ has_y)[mask]
    sum_sq_y = (has_x @ y**2)[mask]
    sq_dev_x = sum_sq_x - sum_x**2 / days
    sq_dev_y = sum_sq_y - sum_y**2 / days
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = ((x @ y)[mask] - sum_x * sum_y / days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    rows, columns = np.nonzero(mask)
    a = np.minimum(left[rows], right[columns])
    b = np.maximum(left[rows], right[columns])
    is_unstable = (sq_dev_x < _NOISE_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _NOISE_TOLERANCE * sum_sq_y
    )
    for pair in np.flatnonzero(is_unstable):
        correlation[pair] = _centred_correlation(returns[[a[pair], b[pair]]])
    return TilePairs(
        tile["symbol"].to_numpy(), a, b, days.astype(np.int64), correlation.clip(-1, 1)
    )


def _centred_correlation(pair_returns: np.ndarray) -> float:
    overlap = pair_returns[:, ~np.isnan(pair_returns).any(axis=0)]
    return np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan


def _label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given the edges ``a``-``b``."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        min_labels = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, min_labels)
        np.minimum.at(labels, b, min_labels)
        labels = labels[labels]
    return labels
