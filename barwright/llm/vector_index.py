"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor
Search" (2021). Vectors near a cluster boundary are replicated to several lists. A query finds
nearby centroids in a broadcast graph and probes the lists whose centroids are within a multiple of
its distance to the nearest one. That ratio is calibrated on recall measured against brute force.

The lists are concatenated and split into equal-sized shards (the ``shelf`` column), each searched
by one task. An oversized list spans several shards, and its queries are routed to all of them.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    hash_rows,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
)
from barwright.llm.batches import to_list_array
from barwright.llm.centroids import CentroidGraph, fit_balanced_centroids, unit
from barwright.llm.cosine import (
    HITS_SCHEMA,
    TopKCandidates,
    find_exact_neighbours,
    to_scaled_matrix,
    ranked,
    filter_valid_vectors,
)
from barwright.session import get_shuffle_partitions, stage_as_parquet

log = logging.getLogger(__name__)

_LISTS_PER_SQRT_ROWS = 8
_SAMPLE_PER_LIST = 8
_PROBES_PER_BATCH = 1 << 18


@dataclass
class VectorIndex:
    """Sharded posting lists, with the beam ``width`` and distance ``ratio`` used for search.

    ``recall`` is the recall measured with these settings on a sample of the indexed vectors.
    """

    postings: DataFrame
    layout: Broadcast
    dimensions: int
    max_k: int
    width: int
    ratio: float
    recall: float

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for the top hits.

        Each query returns ``k`` rows, or all candidates if there are fewer, with ties broken by
        smaller id. Vectors with the query's own id are excluded, and rows that share an id are
        ranked together. Queries that would be invalid for indexing return no rows. Dimension
        mismatches are handled by zero-padding.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"This index answers for 1 to {self.max_k} neighbours")
        queries = stage_as_parquet(filter_valid_vectors(queries).distinct())
        dimensions = max(
            queries.agg(F.max(F.size("embedding"))).first()[0] or 0, self.dimensions
        )
        broadcast_layout = self.layout
        width = self.width
        ratio = self.ratio

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            layout = _IndexLayout(**broadcast_layout.value)
            for batch in _limit_batch_rows(batches, _PROBES_PER_BATCH // width + 1):
                list_ids, ratios = layout.probe(
                    to_scaled_matrix(batch["embedding"], dimensions), width
                )
                yield layout.visits(batch, *layout.enough(list_ids, ratios <= ratio, k))

        def search_shard(shard_queries: pa.Table, postings: pa.Table) -> pa.Table:
            candidates = TopKCandidates(shard_queries, postings, dimensions, k)
            posting_rows = dict(_rows_by_list(postings))
            for list_id, query_rows in _rows_by_list(shard_queries):
                if list_id in posting_rows:
                    candidates.compare(query_rows, posting_rows[list_id])
            return pa.Table.from_batches([candidates.hits()])

        routed_queries = stage_as_parquet(
            queries.mapInArrow(route_queries, _sharded_schema(queries))
        )
        salted_dfs = _salt_hot_shards(
            routed_queries, self.postings, broadcast_layout.value["shelf_rows"]
        )
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        partition_cols = ("shelf", "crowd")
        routed_queries, postings = (
            df.repartition(n_partitions, *partition_cols).groupBy(*partition_cols)
            for df in salted_dfs
        )
        return ranked(
            routed_queries.cogroup(postings).applyInArrow(search_shard, HITS_SCHEMA), k
        )


def build_vector_index(
    vectors: DataFrame,
    max_k: int = 5,
    target_recall: float = 0.98,
    replicas: int = 8,
    replica_ratio: float = 1.3,
    max_sample_components: int = 1 << 23,
    shelf_numbers: int = 1 << 20,
    n_calibration_queries: int = 400,
) -> VectorIndex:
    """Index each row's ``embedding`` by ``vec_id`` for searches of up to ``max_k`` neighbours.

    Centroids are fitted on a sample of at most ``max_sample_components`` vector components. Each
    vector is assigned to at most ``replicas`` lists, within ``replica_ratio`` times the distance to
    its nearest centroid. A shard holds about ``shelf_numbers`` components. The search is widened
    until ``n_calibration_queries`` sampled vectors reach ``target_recall``, measured against brute
    force over all rows.

    Rows with a null id are skipped, as are vectors that are null, zero or contain null or
    non-finite components. Shorter vectors are zero-padded, duplicate rows are dropped and other
    columns are ignored. Empty input produces an index that returns no results.
    """
    spark = vectors.sparkSession
    vectors = stage_as_parquet(
        _cap_duplicate_vectors(filter_valid_vectors(vectors), max_k)
    )
    n_rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = dimensions or 1
    sample = _sample_vectors(
        vectors, n_rows, max(max_sample_components // dimensions, 1)
    )
    graph = _fit_graph(sample, n_rows, dimensions)

    assigned = stage_as_parquet(
        _assign_posting_lists(vectors, graph, dimensions, replicas, replica_ratio)
    )
    sizes, primary_counts = _list_sizes(assigned, len(graph.centroids))
    layout = _IndexLayout(
        graph.centroids,
        graph.links,
        sizes,
        primary_counts,
        shelf_numbers // dimensions + 1,
    )
    broadcast_layout = spark.sparkContext.broadcast(vars(layout))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_IndexLayout(**broadcast_layout.value).postings, batches)

    calibration_queries = sample.slice(0, n_calibration_queries)
    width, ratio, recall = _calibrate(
        layout, assigned, calibration_queries, dimensions, max_k, target_recall
    )
    log.info(
        "%d lists, beam %d, ratio %.3f: recall %.3f", len(sizes), width, ratio, recall
    )
    postings = assigned.mapInArrow(assign_shards, _sharded_schema(vectors))
    return VectorIndex(
        postings, broadcast_layout, dimensions, max_k, width, ratio, recall
    )


@dataclass
class _IndexLayout(CentroidGraph):
    """A centroid graph with the metadata needed to map posting lists to shards.

    For each list, ``sizes`` counts its postings and ``homes`` counts the ids that have it as their
    primary (nearest) list. ``shelf_rows`` is the target number of postings per shard.
    """

    sizes: np.ndarray
    homes: np.ndarray
    shelf_rows: int

    def probe(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists near each query and their distances relative to the nearest one."""
        unit_vectors = unit(queries[:, : self.centroids.shape[1]]).astype(np.float32)
        list_ids, distances = self.search(unit_vectors, width)
        return list_ids, distances / distances[:, :1]

    def enough(
        self, list_ids: np.ndarray, within_ratio: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, list) pairs to search.

        Selects the lists within the distance ratio, adding more until they hold over ``k`` ids.
        """
        cumulative_counts = self.homes[list_ids].cumsum(axis=1)
        row, column = np.nonzero(
            within_ratio | (cumulative_counts - self.homes[list_ids] <= k)
        )
        underfilled_rows = np.flatnonzero(cumulative_counts[:, -1] <= k)
        largest_lists = np.argsort(-self.homes)[: k + 1]
        query_rows = np.concatenate(
            [row, np.repeat(underfilled_rows, len(largest_lists))]
        )
        return query_rows, np.concatenate(
            [list_ids[row, column], np.tile(largest_lists, len(underfilled_rows))]
        )

    def postings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Assign each posting to a shard by hashing it to a position within its list."""
        rows, list_ids = _flatten_lists(batch["lists"])
        hashes = hash_rows(batch["vec_id"].to_numpy()[rows], list_ids) >> 1
        positions = (
            sizes_to_offsets(self.sizes)[list_ids]
            + hashes.view(np.int64) % self.sizes[list_ids]
        )
        return _group_by_shard(batch, rows, positions // self.shelf_rows, list_ids)

    def visits(
        self, batch: pa.RecordBatch, rows: np.ndarray, list_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Route each query to every shard that holds part of one of its lists."""
        offsets = sizes_to_offsets(self.sizes)
        first_shard = offsets[list_ids] // self.shelf_rows
        last_shard = (offsets[list_ids + 1] - 1) // self.shelf_rows
        shard_counts = last_shard - first_shard + 1
        return _group_by_shard(
            batch,
            rows.repeat(shard_counts),
            concat_ranges(first_shard, shard_counts),
            list_ids.repeat(shard_counts),
        )


def _cap_duplicate_vectors(vectors: DataFrame, max_k: int) -> DataFrame:
    """Keep the ``max_k + 1`` smallest ids per distinct vector, since ties are broken by smaller id.

    Spark also applies this limit before the shuffle, however many duplicates there are. The window
    is partitioned by hash first because sorting by the vectors alone rebuilds both arrays for
    every comparison.
    """
    embedding_window = Window.partitionBy(F.xxhash64("embedding"), "embedding")
    duplicate_rank = F.row_number().over(embedding_window.orderBy("vec_id"))
    numbered = vectors.distinct().withColumn("copy", duplicate_rank)
    return numbered.where(F.col("copy") <= max_k + 1).drop("copy")


def _sample_vectors(vectors: DataFrame, n_rows: int, max_samples: int) -> pa.Table:
    hashed = vectors.withColumn(
        "draw", F.xxhash64("vec_id", "embedding") / 2.0**64 + 0.5
    )
    return (
        hashed.where(F.col("draw") * n_rows <= max_samples)
        .toArrow()
        .sort_by("draw")
        .slice(0, max_samples)
    )


def _fit_graph(sample: pa.Table, n_rows: int, dimensions: int) -> CentroidGraph:
    matrices = [
        to_scaled_matrix(batch["embedding"], dimensions)
        for batch in sample.to_batches(4096)
    ]
    unit_vectors = np.vstack(
        [np.empty((0, dimensions)), *map(unit, matrices)], dtype=np.float32
    )
    n_lists = min(
        _LISTS_PER_SQRT_ROWS * math.isqrt(n_rows), len(sample) // _SAMPLE_PER_LIST
    )
    return CentroidGraph.of(fit_balanced_centroids(unit_vectors, max(n_lists, 1)))


def _assign_posting_lists(
    vectors: DataFrame,
    graph: CentroidGraph,
    dimensions: int,
    replicas: int,
    replica_ratio: float,
) -> DataFrame:
    """Add a ``lists`` column with each vector's posting list ids, nearest first.

    A list is pruned if its centroid is closer to an already selected centroid than to the vector,
    because the same queries would probe both lists.
    """
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(vars(graph))

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(**broadcast_graph.value)
        for batch in _limit_batch_rows(batches, _PROBES_PER_BATCH // dimensions + 1):
            unit_vectors = unit(
                to_scaled_matrix(batch["embedding"], dimensions)
            ).astype(np.float32)
            list_ids, distances = graph.search(unit_vectors, 2 * replicas)
            centroids = graph.centroids[list_ids]
            pairwise_distances = np.sqrt(
                np.maximum(2 - 2 * centroids @ centroids.transpose(0, 2, 1), 0)
            )
            selected = distances <= replica_ratio * distances[:, :1]
            for rank in range(1, list_ids.shape[1]):
                is_redundant = (
                    selected[:, :rank]
                    & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
                ).any(axis=1)
                selected[:, rank] &= ~is_redundant & (
                    selected[:, :rank].sum(axis=1) < replicas
                )
            offsets = sizes_to_offsets(selected.sum(axis=1))
            yield batch.append_column(
                "lists", to_list_array(offsets, list_ids[selected])
            )

    return vectors.mapInArrow(
        assign_lists, f"{vectors.schema.toDDL()}, lists array<long>"
    )


def _list_sizes(assigned: DataFrame, n_lists: int) -> tuple[np.ndarray, np.ndarray]:
    def count_per_list(df: DataFrame) -> np.ndarray:
        count_table = df.groupBy("list").count().toArrow()
        counts = np.zeros(n_lists, np.int64)
        counts[count_table["list"].to_numpy()] = count_table["count"].to_numpy()
        return counts

    primary_lists = assigned.groupBy("vec_id").agg(
        F.min(F.col("lists")[0]).alias("list")
    )
    return count_per_list(
        assigned.select(F.explode("lists").alias("list"))
    ), count_per_list(primary_lists)


def _calibrate(
    layout: _IndexLayout,
    assigned: DataFrame,
    queries: pa.Table,
    dimensions: int,
    k: int,
    target_recall: float,
) -> tuple[int, float, float]:
    """Return the smallest beam width and ratio reaching the target, and the measured recall."""
    ground_truth = stage_as_parquet(
        find_exact_neighbours(assigned, queries, dimensions, k)
    )
    ground_truth = ground_truth.join(assigned.select("vec_id", "lists"), "vec_id")
    ground_truth = (
        ground_truth.groupBy("query_id", "vec_id")
        .agg(F.min("lists").alias("lists"))
        .toArrow()
    )
    if not len(ground_truth):
        return len(layout.sizes), math.inf, 1.0
    query_rows = pc.index_in(
        ground_truth["query_id"], queries["vec_id"].combine_chunks()
    ).to_numpy()
    neighbour_rows, neighbour_lists = _flatten_lists(
        ground_truth["lists"].combine_chunks()
    )
    query_matrix = to_scaled_matrix(queries["embedding"], dimensions)
    width = 16
    while True:
        list_ids, ratios = layout.probe(query_matrix, width)
        ratio_matrix = np.full(
            (len(query_matrix), len(layout.sizes)), np.inf, np.float32
        )
        np.put_along_axis(ratio_matrix, list_ids, ratios, axis=1)
        required_ratios = np.minimum.reduceat(
            ratio_matrix[query_rows[neighbour_rows], neighbour_lists],
            run_offsets(neighbour_rows)[:-1],
        )
        if np.isinf(required_ratios).mean() <= (1 - target_recall) / 2 or width >= len(
            layout.sizes
        ):
            ratio = float(
                np.sort(required_ratios)[
                    math.ceil(target_recall * len(required_ratios)) - 1
                ]
            )
            return list_ids.shape[1], ratio, float((required_ratios <= ratio).mean())
        width *= 2


def _salt_hot_shards(
    routed_queries: DataFrame, postings: DataFrame, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot shard's queries into groups of about ``rows_per_salt`` to reduce skew.

    The shard's postings are replicated for every salt value (the ``crowd`` column).
    """
    salt_counts = stage_as_parquet(
        routed_queries.groupBy("shelf").agg(
            F.ceil(F.count("*") / rows_per_salt).alias("crowds")
        )
    )
    query_salt = F.pmod(F.xxhash64("vec_id"), "crowds")
    all_salts = F.sequence(F.lit(0), F.col("crowds") - 1)
    return (
        routed_queries.join(salt_counts, "shelf").withColumn("crowd", query_salt),
        postings.join(salt_counts.toDF("shelf", "crowds"), "shelf").withColumn(
            "crowd", F.explode(all_salts)
        ),
    )


def _sharded_schema(vectors: DataFrame) -> str:
    return f"{vectors.schema.toDDL()}, shelf long, lists array<long>"


def _group_by_shard(
    batch: pa.RecordBatch, rows: np.ndarray, shard_ids: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    """Return one row per (vector, shard) pair, with the vector's list ids in that shard."""
    order = np.lexsort([shard_ids, rows])
    offsets = run_offsets(rows[order], shard_ids[order])
    first_indices = order[offsets[:-1]]
    sharded = batch.select(["vec_id", "embedding"]).take(rows[first_indices])
    sharded = sharded.append_column("shelf", pa.array(shard_ids[first_indices]))
    return sharded.append_column("lists", to_list_array(offsets, list_ids[order]))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return group_indices(lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def _rows_by_list(shard_table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    rows, list_ids = _flatten_lists(shard_table["lists"].combine_chunks())
    order = np.argsort(list_ids)
    for start, end in pairwise(run_offsets(list_ids[order]).tolist()):
        yield int(list_ids[order[start]]), rows[order[start:end]]


def _limit_batch_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )
