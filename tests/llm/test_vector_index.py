import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm.centroids import CentroidGraph, fit_balanced_centroids, unit
from barwright.llm.cosine import TopKCandidates
from barwright.llm.vector_index import _cap_duplicate_vectors, build_vector_index
from tests.llm import corpora

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors: np.ndarray):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    return spark.createDataFrame(pa.table(columns))


def generate_skewed_vectors(count: int) -> np.ndarray:
    """Generate vectors: a third in one dense cluster, a sixth identical, and the rest random."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 24))
    vectors[::3] = vectors[0] + 0.02 * rng.normal(size=vectors[::3].shape)
    vectors[1::6] = vectors[1]
    return vectors


def test_recall_scores_and_ranking_against_brute_force(strained_spark):
    vectors = generate_skewed_vectors(3000)
    vectors_df = table(strained_spark, vectors)
    index = build_vector_index(vectors_df, shelf_numbers=24 * 150)
    actual = index.search(vectors_df.where("vec_id % 7 = 0"), k=5).toPandas()

    cosines = (unit(vectors) @ unit(vectors).T).round(12)
    np.fill_diagonal(cosines, -2)
    expected = {
        (q, v)
        for q in range(0, 3000, 7)
        for v in np.argsort(-cosines[q], kind="stable")[:5]
    }
    assert len(actual) == len(expected)
    assert len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        expected
    )
    assert index.recall >= 0.98
    assert np.allclose(
        actual.score, cosines[actual.query_id, actual.vec_id], rtol=0, atol=1e-11
    )
    ordered = actual.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert ordered["rank"].tolist() == [1, 2, 3, 4, 5] * (len(expected) // 5)
    posting_list_sizes = index.postings.groupBy("shelf").count().toPandas()["count"]
    assert posting_list_sizes.max() < 250 and posting_list_sizes.sum() > 3000


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=5)]
    vectors_df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "shelf", "score"
    )
    actual = (
        build_vector_index(vectors_df)
        .search(vectors_df, k=5)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.vec_id, row.score) for row in actual] == [
        *((1, 2, 1), (1, 3, 1), (1, 4, -1)),
        *((2, 1, 1), (2, 3, 1), (2, 4, -1)),
        *((3, 1, 1), (3, 2, 1), (3, 4, -1)),
        *((4, 1, -1), (4, 2, -1), (4, 3, -1)),
    ]


def test_empty_index_returns_no_results(spark):
    index = build_vector_index(spark.createDataFrame([], SCHEMA))
    assert index.search(spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA), k=5).isEmpty()
    with pytest.raises(ValueError, match="1 to 5"):
        index.search(spark.createDataFrame([], SCHEMA), k=6)


def test_balanced_centroids_split_dense_cluster():
    sample = unit(np.unique(generate_skewed_vectors(6000), axis=0))
    cluster_sizes = np.bincount(
        (sample @ fit_balanced_centroids(sample, 50).T).argmax(axis=1)
    )
    assert cluster_sizes.max() < 2 * len(sample) / 50


def test_graph_search_finds_nearest_centroids():
    centroids, queries = np.split(
        unit(np.random.default_rng(1).normal(size=(3200, 24))), [3000]
    )
    centroid_ids, distances = CentroidGraph.of(centroids).search(queries, width=16)
    assert (centroid_ids[:, 0] == (queries @ centroids.T).argmax(axis=1)).mean() > 0.95
    assert (np.diff(distances) >= 0).all() and all(
        len(set(row)) == 16 for row in centroid_ids
    )


def test_graph_search_has_bounded_peak_memory():
    centroids, queries = np.split(
        unit(np.random.default_rng(2).normal(size=(1200, 64))), [1000]
    )
    graph = CentroidGraph.of(centroids)
    tracemalloc.start()
    graph.search(queries, width=16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * queries.nbytes


def test_duplicate_cap_sorts_by_hash_and_keeps_smallest_ids(spark):
    rows = [(n, [1.0, -0.0 if n % 2 else 0.0]) for n in range(6)] * 2 + [(9, [1.0])]
    capped_df = _cap_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), max_k=2)
    assert sorted(row.vec_id for row in capped_df.collect()) == [0, 1, 2, 9]
    assert "xxhash64" in capped_df._jdf.queryExecution().optimizedPlan().toString()


def test_rescores_only_top_k_pairs_in_block(monkeypatch):
    rescored = []
    original_cosines = TopKCandidates._cosines

    def spy_cosines(top_k, query_indices, candidate_indices):
        rescored.extend(query_indices)
        return original_cosines(top_k, query_indices, candidate_indices)

    monkeypatch.setattr(TopKCandidates, "_cosines", spy_cosines)
    vectors = np.random.default_rng(3).normal(size=(200, 8))
    rows = pa.table({"vec_id": np.arange(200), "embedding": list(vectors)})
    top_k = TopKCandidates(rows, rows, dimensions=8, k=5)
    top_k.compare(np.arange(200), np.arange(200))
    assert len(top_k.hits()) == len(rescored) == 5 * 200


def test_duplicate_ids_and_ties_do_not_evict_top_k_neighbours():
    ids = [0, 7, 7, 7, 5, 4, 3, 2]
    slopes = [0.0, 0.1, 0.1, 0.2, 1.0, 1.0, 1.0, 2.0]
    rows = pa.table({"vec_id": ids, "embedding": [[1.0, slope] for slope in slopes]})
    top_k = TopKCandidates(rows.slice(0, 1), rows, dimensions=2, k=3)
    for block in (np.arange(0), np.arange(8)):
        top_k.compare(np.arange(1), block)
    assert top_k.hits()["vec_id"].to_pylist() == [7, 3, 4]
