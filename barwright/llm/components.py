"""Connected components of a graph with 64-bit keys, using per-partition graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import stage_as_parquet

FOREST_SCHEMA = "key long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``key`` in the two-column ``edges`` to ``root``, the smallest key in its component.

    Roots have no row of their own. Each iteration contracts every partition's edges into star
    graphs, leaving at most one row per key per partition regardless of degree. It then applies
    pointer jumping and repartitions by key, until every key has one root and no root has a parent.
    """
    edges = stage_as_parquet(edges.toDF("key", "root"))
    num_partitions = edges.count() // edges_per_task + 1
    edges = edges.repartition(num_partitions)
    while True:
        forest = stage_as_parquet(edges.mapInArrow(_contract_partition, FOREST_SCHEMA))
        if num_partitions == 1 or _has_converged(forest):
            return forest
        parents_df = forest.groupBy("key").agg(F.min("root")).toDF("root", "above")
        joined_df = forest.join(stage_as_parquet(parents_df), "root", "left")
        edges = stage_as_parquet(
            joined_df.select("key", F.coalesce("above", "root").alias("root"))
        )
        edges = edges.repartition(num_partitions, "key")


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Compute ``connected_components`` for an in-memory edge list."""
    keys, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parent = np.arange(len(keys))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = keys[parent] != keys
    return pa.record_batch(
        {"key": keys[is_non_root], "root": keys[parent[is_non_root]]}
    )


def with_root(
    df: DataFrame, forest: DataFrame, key: str = "key", root: str = "root"
) -> DataFrame:
    """Add the component root of ``key`` as ``root``. Keys not in the forest map to themselves."""
    return df.join(forest.toDF(key, root), key, "left").withColumn(
        root, F.coalesce(root, key)
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield local_connected_components(
            *(column.to_numpy() for column in pa.Table.from_batches(batch_list).columns)
        )


def _has_converged(forest: DataFrame) -> bool:
    nodes_df = forest.select("key").union(forest.select("root").distinct())
    return nodes_df.groupBy("key").count().where("count > 1").isEmpty()
