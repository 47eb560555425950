"""Approximate nearest-neighbour search for similar symbols across the whole market.

Symbols are clustered by cosine similarity into a hierarchical k-means tree of cells, which gains a
level each time the symbol count grows by a factor of the fan-out. Each level's centroids are stored
in a DataFrame and joined, so there is no limit on their number. Each query symbol (``seekers``)
probes its nearest leaves and is compared with the symbols indexed there (``residents``). The probe
count adapts per query, doubling until the additional leaves no longer improve its results.

The search shuffles quantised codes, a quarter of the size of the vectors, and sends each code once
per task rather than once per cell. Only the resulting candidates are reranked with exact vectors.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.return_vectors import (
    collect_distinct_days,
    to_dense_matrix,
    clipped_return_vectors,
    local_distinct_days,
    iter_chunks,
)
from barwright.session import stage_as_parquet

_FIRST_PROBES = 4
_MATRIX_SYMBOLS = 2_000
_BLOCK_SYMBOLS = 1_500
_TILE_SYMBOLS = 30_000
_TILE_VISITS = 150_000
_ROOT = ""

# A code is a sparse quantised vector: a bitmap of trading days and an int16 value per set bit.
_CODE = ["moved", "steps"]
_CODE_SCHEMA = "symbol string, moved binary, steps binary"
_STEP_TYPE = np.dtype("<i2")

# Quantisation error in a similarity is about 1e-5. Scores within this margin are reranked exactly.
_CLOSE_CALL = 2e-4


def similar_symbols(
    bars: DataFrame,
    peers: int = 5,
    min_moves: int = 60,
    cell_symbols: int = 16,
    fan_out: int = 64,
) -> DataFrame:
    """Return up to ``peers`` peers per symbol, ranked by cosine similarity of clipped daily returns.

    Similarities are exact, and recall is about 90%. The search stops earlier for symbols whose
    peers are well separated from the rest. Symbols with fewer than ``min_moves`` non-zero returns
    are excluded. Each leaf holds about ``cell_symbols`` symbols.
    """
    num_moves = F.size(F.filter("returns", lambda value: value != 0))
    vectors = stage_as_parquet(
        clipped_return_vectors(bars).where(num_moves >= max(min_moves, 1))
    )
    codes = stage_as_parquet(_quantise_vectors(vectors))
    levels, residents = _build_kmeans_tree(codes, cell_symbols, fan_out)
    num_leaves = levels[-1].count()
    num_candidates = 2 * peers

    queries = codes
    num_probes = _FIRST_PROBES
    probe_history = []
    results = []
    while True:
        probes = _descend(queries, levels, num_probes)
        if probe_history:
            probes = probes.join(
                _union_by_name(probe_history), ["symbol", "cell"], "left_anti"
            )
        probe_history.append(stage_as_parquet(probes))
        matches = _search_cells(
            _union_with_codes(probe_history[-1], queries), residents, num_candidates + 1
        )
        # The first pass has no previous result, so use its nearer half of the leaves as the baseline.
        reach = F.when(
            F.lit(not results) & (F.col("place") <= num_probes / 2), 0
        ).otherwise(num_probes)
        results.append(
            stage_as_parquet(
                _top_k(matches.where("symbol != peer"), num_candidates).withColumn(
                    "reach", reach
                )
            )
        )

        top_peers = _top_k(
            _union_by_name(results).join(queries, "symbol", "left_semi"), peers
        )
        has_converged = (F.count("*") == peers) & (F.max("reach") < num_probes)
        converged = (
            top_peers.groupBy("symbol")
            .agg(has_converged.alias("settled"))
            .where("settled")
        )
        if num_probes < num_leaves:
            queries = stage_as_parquet(queries.join(converged, "symbol", "left_anti"))
        if num_probes >= num_leaves or queries.isEmpty():
            candidates = _top_k(_union_by_name(results), num_candidates).join(
                _assign_blocks(residents, levels[-1]), "symbol"
            )
            return _rerank_exact(candidates, vectors, peers)
        num_probes *= 2


def _build_kmeans_tree(
    codes: DataFrame, cell_symbols: int, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's centroids with their parent ``cell``, and the codes with their leaf.

    Within each cell, one k-means iteration from random seeds produces the next level's centroids.
    A centroid takes the ``symbol`` of its seed, which also serves as the ID of its own cell.
    """
    num_leaves = max(codes.count() / cell_symbols, 1)
    depth = max(math.ceil(math.log(num_leaves, fan_out)), 1)
    levels = []
    assignments = codes.select("symbol", F.lit(_ROOT).alias("cell"))
    for height in reversed(range(depth)):
        cell_size = cell_symbols * num_leaves ** (height / depth)
        seed_counts = stage_as_parquet(
            assignments.groupBy("cell").agg(
                F.ceil(F.count("*") / cell_size).alias("wanted")
            )
        )
        seed_hash = F.xxhash64("symbol", F.lit(height))
        buckets = assignments.join(seed_counts, "cell").groupBy(
            "cell", F.pmod(seed_hash, "wanted")
        )
        seeds = stage_as_parquet(
            buckets.agg(F.min_by("symbol", seed_hash).alias("symbol")).select(
                "cell", "symbol"
            )
        )
        seed_assignments = stage_as_parquet(
            _assign_nearest_cells(assignments, codes, seeds.join(codes, "symbol"))
        )
        levels.append(
            stage_as_parquet(
                _compute_centroids(seed_assignments, codes).join(seeds, "symbol")
            )
        )
        assignments = stage_as_parquet(
            _assign_nearest_cells(assignments, codes, levels[-1])
        )
    return levels, stage_as_parquet(assignments.join(codes, "symbol"))


def _assign_nearest_cells(
    assignments: DataFrame, codes: DataFrame, centres: DataFrame
) -> DataFrame:
    """Assign each symbol to the nearest child centroid of its current cell."""
    members = _union_with_codes(assignments.withColumn("place", F.lit(1)), codes)
    nearest = _top_k(_search_cells(members, centres, 1), 1)
    return nearest.select("symbol", F.col("peer").alias("cell"))


def _compute_centroids(assignments: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum and encode each cell's unit vectors. Large cells are salted and summed in two stages."""

    def sum_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield each cell's sum as a direction and a magnitude (``weight``).

        A chunk's last sum is carried over because its cell may continue in the next chunk.
        """
        pending = []
        for chunk in (chunk for batch in batches for chunk in _iter_row_chunks(batch)):
            weighted = (
                _normalise_rows(_decode_codes(chunk)) * chunk[["weight"]].to_numpy()
            )
            totals = pd.concat([*pending, pd.DataFrame(weighted, chunk["symbol"])])
            totals = totals.groupby(level=0, sort=False).sum()
            pending = [totals[-1:]]
            yield from map(encode_sums, [totals[:-1]] if len(totals) > 1 else [])
        yield from map(encode_sums, pending)

    def encode_sums(sums: pd.DataFrame) -> pd.DataFrame:
        return _encode_matrix(sums.index, sums.to_numpy()).assign(
            weight=np.linalg.norm(sums, axis=1)
        )

    salt_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / _MATRIX_SYMBOLS).alias("parts")
    )
    salt = F.pmod(F.xxhash64("symbol"), "parts").alias("part")
    members = assignments.join(salt_counts, "cell").join(codes, "symbol")
    sums = members.select(
        F.col("cell").alias("symbol"), *_CODE, F.lit(1.0).alias("weight"), salt
    )
    for keys in (["symbol", "part"], ["symbol"]):
        sorted_sums = sums.repartition(*keys).sortWithinPartitions("symbol")
        sums = sorted_sums.mapInPandas(sum_vectors, f"{_CODE_SCHEMA}, weight double")
    return sums.drop("weight")


def _descend(seekers: DataFrame, levels: list[DataFrame], num_probes: int) -> DataFrame:
    """Find each query's nearest leaves by beam search, keeping ``num_probes`` cells per level.

    ``place`` is the leaf's rank for that query.
    """
    probes = seekers.select(
        "symbol", F.lit(_ROOT).alias("cell"), F.lit(1).alias("place")
    )
    for depth, centres in enumerate(levels):
        queries = _union_with_codes(
            stage_as_parquet(probes) if depth else probes, seekers
        )
        nearest = _top_k(_search_cells(queries, centres, num_probes), num_probes)
        probes = nearest.select("symbol", "peer", "rank").toDF(*probes.columns)
    return probes


def _union_with_codes(probes: DataFrame, codes: DataFrame) -> DataFrame:
    """Union the probe rows with one code row per query. Code rows have a null ``cell``."""
    return probes.unionByName(codes, allowMissingColumns=True)


def _search_cells(seekers: DataFrame, residents: DataFrame, count: int) -> DataFrame:
    """Return a superset of each query's ``count`` nearest neighbours in the cells it probes.

    ``seekers`` is the output of ``_union_with_codes``. Cells are hash-partitioned into ``district``
    buckets, with large cells salted, and queries into ``crowd`` buckets. Each tile is one
    (``district``, ``crowd``) pair and receives each code once.
    """
    probes = seekers.where("cell is not null").drop(*_CODE)
    codes = seekers.where("cell is null").select("symbol", *_CODE)
    cells = probes.groupBy("cell").agg(F.count("*").alias("visits"))
    cells = stage_as_parquet(cells.join(residents.groupBy("cell").count(), "cell"))
    cell_buckets, query_buckets = _choose_grid_shape(cells, codes.count())

    salt_counts = cells.select(
        "cell", F.ceil(F.col("count") / _MATRIX_SYMBOLS).alias("parts")
    )
    cell_bucket = F.pmod(F.xxhash64("cell", "part"), F.lit(cell_buckets)).alias(
        "district"
    )
    query_bucket = F.pmod(F.xxhash64("symbol"), F.lit(query_buckets))
    routes = probes.join(salt_counts, "cell").withColumn(
        "part", _explode_range(F.col("parts"))
    )
    routes = routes.select("symbol", "cell", "place", cell_bucket)
    if cell_buckets <= _FIRST_PROBES:
        codes = codes.withColumn("district", _explode_range(F.lit(cell_buckets)))
    else:
        codes = codes.join(routes.select("symbol", "district").distinct(), "symbol")
    members = residents.join(salt_counts, "cell").withColumn(
        "part", F.pmod(F.xxhash64("symbol"), "parts")
    )
    members = members.select(
        "symbol",
        "cell",
        *_CODE,
        cell_bucket,
        _explode_range(F.lit(query_buckets)).alias("crowd"),
    )
    bucketed = (
        _union_with_codes(routes, codes)
        .withColumn("crowd", query_bucket)
        .unionByName(members, True)
    )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        is_probe = tile["place"].notna()
        is_code = tile["cell"].isna()
        return _nearest(
            tile[is_probe], tile[is_code], tile[~is_probe & ~is_code], count
        )

    return (
        bucketed.withColumn(
            "tile", (F.col("district") * query_buckets + F.col("crowd")).cast("int")
        )
        .drop("district", "crowd")
        .repartitionById(cell_buckets * query_buckets, "tile")
        .groupBy("tile")
        .applyInPandas(
            search_tile, "symbol string, place int, peer string, similarity double"
        )
    )


def _choose_grid_shape(cells: DataFrame, seekers: int) -> tuple[int, int]:
    """Return the numbers of cell buckets and query buckets for ``seekers`` queries.

    The grid bounds tile size and uses the available cores while minimising code replication.
    """
    num_probes, num_members = (
        total or 1 for total in cells.agg(F.sum("visits"), F.sum("count")).first()
    )
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    num_tiles = math.ceil(
        max(min(num_cores, num_probes / _MATRIX_SYMBOLS), num_probes / _TILE_VISITS)
    )

    def evaluate_grid(cell_buckets: int) -> tuple[int, int, int]:
        query_copies = min(seekers * cell_buckets, num_probes)
        query_buckets = math.ceil(
            max(num_tiles, query_copies / _TILE_SYMBOLS) / cell_buckets
        )
        return query_copies + num_members * query_buckets, cell_buckets, query_buckets

    min_cell_buckets = math.ceil(num_members / _TILE_SYMBOLS)
    return min(
        map(evaluate_grid, range(min_cell_buckets, min_cell_buckets + num_tiles))
    )[1:]


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _nearest(
    probes: pd.DataFrame, codes: pd.DataFrame, residents: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return each query's nearest neighbours within one tile, breaking ties by ascending symbol."""
    residents = residents.sort_values("symbol")
    query_idx = pd.Index(codes["symbol"]).get_indexer(probes["symbol"])
    probes_by_cell = probes.groupby("cell").indices
    matches = []
    query_codes, member_codes = (
        pdf[_CODE].to_records(index=False) for pdf in (codes, residents)
    )
    for cell, member_idx in residents.groupby("cell").indices.items():
        if cell not in probes_by_cell:
            continue
        peers = _decode_codes(member_codes[member_idx])
        for chunk in _iter_row_chunks(probes_by_cell[cell]):
            queries = _decode_codes(query_codes[query_idx[chunk]])
            similarity = (
                queries @ peers.T / _safe_row_norms(queries) / _safe_row_norms(peers).T
            )
            top_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :count]
            scores = np.take_along_axis(similarity, top_idx, axis=1)
            matches.append(
                (
                    chunk.repeat(top_idx.shape[1]),
                    member_idx[top_idx.ravel()],
                    scores.ravel(),
                )
            )
    if not matches:
        return pd.DataFrame()
    probe_idx, peer_idx, similarity = map(np.concatenate, zip(*matches))
    order = np.lexsort((peer_idx, -similarity, query_idx[probe_idx]))
    sorted_query_idx = query_idx[probe_idx[order]]
    top_idx = order[
        np.arange(len(order)) - sorted_query_idx.searchsorted(sorted_query_idx) < count
    ]
    return pd.DataFrame(
        {
            "symbol": probes["symbol"].to_numpy()[probe_idx[top_idx]],
            "place": probes["place"].to_numpy(np.int32)[probe_idx[top_idx]],
            "peer": residents["symbol"].to_numpy()[peer_idx[top_idx]],
            "similarity": similarity[top_idx],
        }
    )


def _assign_blocks(residents: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign each symbol to a size-bounded ``block`` of nearby symbols that share many peers."""
    parents = leaves.select(
        F.col("symbol").alias("cell"), F.col("cell").alias("parent")
    )
    members = residents.select("symbol", "cell").join(parents, "cell")
    salt_counts = members.groupBy("parent").agg(
        F.ceil(F.count("*") / _BLOCK_SYMBOLS).alias("parts")
    )
    block = F.xxhash64("parent", F.pmod(F.xxhash64("symbol"), "parts")).alias("block")
    return members.join(salt_counts, "parent").select("symbol", block)


def _rerank_exact(candidates: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Rerank candidates by exact similarity and return the top ``k`` per symbol.

    Only candidates in the approximate top ``k``, or within ``_CLOSE_CALL`` of it, are rescored.
    Each vector is shuffled once to each ``block`` that needs it.
    """
    top_scores = F.when(F.col("rank") <= k, F.col("similarity"))
    cutoff = F.min(top_scores).over(Window.partitionBy("symbol")) - _CLOSE_CALL
    shortlist = candidates.withColumn("lowest", cutoff).where("similarity >= lowest")
    pairs = stage_as_parquet(shortlist.select("block", "symbol", "peer"))
    block_symbols = pairs.select(
        "block", F.explode(F.array("symbol", "peer")).alias("symbol")
    ).distinct()
    num_partitions = max(math.ceil(vectors.count() / _BLOCK_SYMBOLS), 1)

    def score_pairs(block: pd.DataFrame) -> pd.DataFrame:
        vector_rows = block[block["peer"].isna()]
        pair_rows = block[["symbol", "peer"]].dropna()
        unit_vectors = _normalise_rows(
            to_dense_matrix(vector_rows, local_distinct_days(vector_rows))
        )
        symbol_index = pd.Index(vector_rows["symbol"])
        pair_idx = np.column_stack(
            [symbol_index.get_indexer(pair_rows[name]) for name in pair_rows]
        )
        dot_products = [
            (unit_vectors[chunk[:, 0]] * unit_vectors[chunk[:, 1]]).sum(axis=1)
            for chunk in _iter_row_chunks(pair_idx)
        ]
        return pair_rows.assign(similarity=np.concatenate(dot_products))

    scored = (
        pairs.unionByName(
            stage_as_parquet(block_symbols).join(vectors, "symbol"),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInPandas(score_pairs, "symbol string, peer string, similarity double")
    )
    return _top_k(scored, k).select("symbol", "rank", "peer", "similarity")


def _quantise_vectors(vectors: DataFrame) -> DataFrame:
    days = collect_distinct_days(vectors)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches, len(days)):
            yield _encode_matrix(chunk["symbol"], to_dense_matrix(chunk, days))

    return vectors.mapInPandas(encode, _CODE_SCHEMA)


def _encode_matrix(symbols: Iterable[str], matrix: np.ndarray) -> pd.DataFrame:
    """Quantise each row to a sparse code, scaling its largest magnitude to the int16 maximum."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1) * np.iinfo(_STEP_TYPE).max
    rows = zip(symbols, np.rint(scaled).astype(_STEP_TYPE))
    codes = [
        (symbol, np.packbits(row != 0).tobytes(), row[row != 0].tobytes())
        for symbol, row in rows
    ]
    return pd.DataFrame(codes, columns=["symbol", *_CODE])


def _decode_codes(codes: pd.DataFrame | np.recarray) -> np.ndarray:
    """Decode to dense integer-valued rows, whose dot products are exact in any summation order."""
    nonzero_mask = np.unpackbits(
        np.frombuffer(b"".join(codes["moved"]), np.uint8)
    ).view(bool)
    matrix = np.zeros(len(nonzero_mask))
    matrix[nonzero_mask] = np.frombuffer(b"".join(codes["steps"]), _STEP_TYPE).astype(
        float
    )
    return matrix.reshape(len(codes), -1)


def _iter_row_chunks(rows: pd.DataFrame | np.ndarray) -> Iterator:
    return (
        rows[start : start + _MATRIX_SYMBOLS]
        for start in range(0, len(rows), _MATRIX_SYMBOLS)
    )


def _safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.where(norms > 0, norms, 1)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _safe_row_norms(matrix)


def _top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= count)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
