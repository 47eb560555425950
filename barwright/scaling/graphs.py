"""Graph traversals whose iteration count is logarithmic in the path length.

Every join here reshuffles both sides, so adaptive query execution (AQE) can split the skewed
partitions caused by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.session import checkpoint


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve acyclic ``node -> target`` edges to each node's final ``target`` and its ``hops``.

    Each node must have at most one outgoing edge. Uses pointer jumping: every iteration replaces
    a target with that target's own target, doubling the distance covered.
    """
    paths = checkpoint(
        edges.select("node", "target", F.lit(1).cast("long").alias("hops"))
    )
    while True:
        next_paths = paths.select(
            F.col("node").alias("target"),
            F.col("target").alias("further"),
            F.col("hops").alias("further_hops"),
        )
        paths = checkpoint(
            paths.join(next_paths, "target", "left").select(
                "node",
                F.coalesce("further", "target").alias("target"),
                (F.col("hops") + F.coalesce("further_hops", F.lit(0))).alias("hops"),
                F.col("further_hops").isNotNull().alias("moved"),
            )
        )
        if paths.where("moved").isEmpty():
            return paths.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``(a, b)`` edges to the smallest node of its component.

    That smallest node is the ``root`` and has no row of its own. Each iteration links every node
    to its smallest neighbour, if smaller than itself, and contracts the resulting trees. This at
    least halves a component's node count every two iterations.
    """
    edges = _deduplicate_edges(edges)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        new_roots = resolve_chains(parents).select(
            "node", F.col("target").alias("root")
        )
        roots = checkpoint(
            _relabel_nodes(roots, "root", new_roots).unionByName(new_roots)
        )
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", new_roots), "b", new_roots)
        )
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return checkpoint(normalized.where(F.col("a") != F.col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    labels = roots.select(F.col("node").alias(column), F.col("root").alias("_new_name"))
    relabeled = df.join(labels, column, "left").withColumn(
        column, F.coalesce("_new_name", column)
    )
    return relabeled.drop("_new_name")
