"""Exact cosine similarity: vector validation, per-task top-k selection and brute-force search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import distinct, concat_ranges, run_offsets
from barwright.llm.centroids import unit

HITS_SCHEMA = "query_id long, vec_id long, score double"
_CELLS_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-12


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to a zero-padded, double-precision matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents its
    squared norm from overflowing or underflowing.
    """
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


class TopKCandidates:
    """Track the top ``k`` candidates for each query across batches of comparisons."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
    ):
        self._k = k
        self._ids = [table["vec_id"].to_numpy() for table in (queries, candidates)]
        self._vectors = [
            to_scaled_matrix(table["embedding"], dimensions)
            for table in (queries, candidates)
        ]
        self._units = [unit(matrix) for matrix in self._vectors]
        self._floors = np.full(len(queries), -2.0)
        self._pairs = [np.empty((2, 0), np.int64)]
        self._waiting = 0

    def compare(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Score all pairs of the given query and candidate rows, excluding pairs with equal ids.

        A pair outscored by ``k`` other ids in its batch is pruned before rescoring.
        """
        candidate_ids = self._ids[1][candidate_idx]
        cutoff_rank = self._k + len(candidate_ids) - len(distinct(candidate_ids))
        for batch in np.array_split(
            query_idx, len(query_idx) * len(candidate_idx) // _CELLS_PER_BATCH + 1
        ):
            scores = self._units[0][batch] @ self._units[1][candidate_idx].T
            scores[self._ids[0][batch, None] == candidate_ids] = -np.inf
            if cutoff_rank <= len(candidate_ids):
                thresholds = np.partition(scores, -cutoff_rank, axis=1).take(
                    -cutoff_rank, axis=1
                )
                self._floors[batch] = np.maximum(self._floors[batch], thresholds)
            rows, columns = np.nonzero(
                scores >= self._floors[batch, None] - _ROUNDING_TOLERANCE
            )
            self._pairs.append(np.stack([batch[rows], candidate_idx[columns]]))
            self._waiting += len(rows)
            if self._waiting > 2 * self._k * len(self._floors):
                self._settle()

    def hits(self) -> pa.RecordBatch:
        """Return each query's top ``k`` pairs as a record batch matching ``HITS_SCHEMA``."""
        (query_idx, candidate_idx), scores = self._settle()
        ids = {
            "query_id": self._ids[0][query_idx],
            "vec_id": self._ids[1][candidate_idx],
        }
        return pa.record_batch(ids | {"score": scores})

    def _settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Rescore the buffered pairs and keep the top ``k`` distinct ids per query.

        Pairs are rescored individually so that identical vectors get identical scores.
        """
        pairs = np.hstack(self._pairs)
        num_batches = pairs.shape[1] * self._units[0].shape[1] // _CELLS_PER_BATCH + 1
        scores = np.concatenate(
            [self._cosines(*batch) for batch in np.array_split(pairs, num_batches, 1)]
        )
        query_idx = pairs[0]
        candidate_ids = self._ids[1][pairs[1]]
        pair_idx = np.lexsort([-scores, candidate_ids, query_idx])
        pair_idx = pair_idx[
            run_offsets(query_idx[pair_idx], candidate_ids[pair_idx])[:-1]
        ]
        pair_idx = pair_idx[np.lexsort([-scores[pair_idx], query_idx[pair_idx]])]
        offsets = run_offsets(query_idx[pair_idx])
        kth_idx = pair_idx[offsets[:-1][np.diff(offsets) >= self._k] + self._k - 1]
        self._floors[query_idx[kth_idx]] = scores[kth_idx]
        pair_idx = pair_idx[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), self._k))
        ]
        self._pairs, self._waiting = [pairs[:, pair_idx]], 0
        return self._pairs[0], scores[pair_idx]

    def _cosines(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        a = self._vectors[0][query_idx]
        b = self._vectors[1][candidate_idx]
        return (a * b).sum(axis=1) / (
            np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        )


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct ids per query by score, breaking ties by smallest id."""
    deduped_df = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimensions: int, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by brute force, in one scan of valid vectors.

    ``queries`` is broadcast and must fit in memory.
    """
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = TopKCandidates(
                broadcast_queries.value, pa.Table.from_batches([batch]), dimensions, k
            )
            for candidate_idx in np.array_split(
                np.arange(len(batch)), len(batch) // (16 * k) + 1
            ):
                top_k.compare(np.arange(len(broadcast_queries.value)), candidate_idx)
            yield top_k.hits()

    return ranked(
        vectors.select("vec_id", "embedding").mapInArrow(search_partition, HITS_SCHEMA),
        k,
    )
