"""Exact similarity join between groups that share LSH buckets but are not connected by star edges.

A neighbourhood usually contains only a few texts. For a large one, star edges are first built
around its most representative texts, and a lossless prefix filter splits it. The remaining
comparisons are partitioned into block pairs of bounded size, each of which returns its connected
components as star edges instead of all matching pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import sizes_to_offsets
from barwright.llm.batches import with_arrow_columns, as_list, to_list_array
from barwright.llm.components import (
    FOREST_SCHEMA,
    connected_components,
    local_connected_components,
    with_root,
)
from barwright.llm.jaccard import JaccardMatcher
from barwright.session import get_shuffle_partitions, stage_as_parquet

BLOCK_BYTES_SETTING = "spark.barwright.llm.blockBytes"
_BLOCK_BYTES = 2 << 20
_BLOCK_TEXTS = 500


def find_remaining_edges(members: DataFrame, similarity: JaccardMatcher) -> DataFrame:
    """Return edges connecting all groups in a neighbourhood that have a similar pair of texts.

    ``members`` has one row per ``key``, with its ``text``, its group's ``root`` and its
    ``neighbourhood``.
    """
    block_bytes = int(
        members.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(_BLOCK_BYTES))
    )
    block_fraction = F.greatest(F.length("text") / block_bytes, F.lit(1 / _BLOCK_TEXTS))
    members = _with_block_counts(
        stage_as_parquet(members.withColumn("share", block_fraction)), min_texts=3
    )
    oversized = members.where("blocks > 1").drop(
        "neighbourhood", "largest", "blocks", "open_blocks"
    )
    if oversized.isEmpty():
        return _compare_block_pairs(members, similarity)

    candidates = stage_as_parquet(_prefix_star_edges(oversized, similarity))
    verified = similarity.check(candidates, oversized.select("key", "text")).where(
        "similar"
    )
    forest = connected_components(
        oversized.select("key", "root").union(verified.drop("similar"))
    )
    regrouped = with_root(oversized.drop("root"), forest)
    split_members = stage_as_parquet(
        with_root(regrouped, connected_components(candidates), root="neighbourhood")
    )
    members = members.where("blocks = 1").unionByName(
        _with_block_counts(split_members, min_texts=2)
    )
    return forest.union(_compare_block_pairs(members, similarity))


def _with_block_counts(members: DataFrame, min_texts: int) -> DataFrame:
    """Keep neighbourhoods with multiple groups and at least ``min_texts`` texts; add block counts.

    ``blocks`` is the number of blocks a neighbourhood needs, and ``open_blocks`` is the number it
    needs excluding its ``largest`` group.
    """
    group_stats = members.groupBy("neighbourhood", "root").agg(
        F.sum("share").alias("share"), F.count("*").alias("texts")
    )
    block_counts = group_stats.groupBy("neighbourhood").agg(
        F.max_by("root", "share").alias("largest"),
        F.ceil(F.sum("share")).alias("blocks"),
        F.ceil(F.sum("share") - F.max("share")).alias("open_blocks"),
        ((F.count("*") > 1) & (F.sum("texts") >= min_texts)).alias("unsettled"),
    )
    return members.join(
        stage_as_parquet(block_counts.where("unsettled").drop("unsettled")),
        "neighbourhood",
    )


def _prefix_star_edges(members: DataFrame, similarity: JaccardMatcher) -> DataFrame:
    """Build candidate star edges per prefix shingle, with the text of largest ``reach`` as the hub.

    Similar texts from different groups always share one of these star graphs. Texts with only
    boilerplate in common do not, nor do most heavily edited copies of a frequently copied text.
    """
    texts = members.select("key", "root", "text")
    shingle_sets = with_arrow_columns(
        texts,
        partial(_compute_shingle_sets, similarity),
        "set array<long>",
        F.col("text"),
    )
    postings = stage_as_parquet(shingle_sets.drop("text")).select(
        "key",
        "root",
        F.size("set").cast("long").alias("size"),
        F.explode("set").alias("shingle"),
    )
    prefixes = stage_as_parquet(_select_prefix_shingles(postings, similarity.threshold))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max(F.struct("reach", "key")).alias("widest"),
        F.min("size").alias("smallest"),
        (F.min("root") < F.max("root")).alias("mixed"),
    )
    return (
        prefixes.join(stage_as_parquet(shingle_stats.where("mixed")), "shingle")
        .where("reach >= smallest and size <= widest.reach and key != widest.key")
        .select("key", F.col("widest.key").alias("hub"))
        .distinct()
    )


def _compute_shingle_sets(similarity: JaccardMatcher, texts: pa.Array) -> dict:
    sets = similarity.sets(as_list(texts))
    return {
        "set": to_list_array(
            sizes_to_offsets([*map(len, sets)]), np.concatenate(sets).view(np.int64)
        )
    }


def _select_prefix_shingles(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply the prefix filter: keep shingles that could be the rarest shared with a similar text.

    The overlap is then at most ``rest``, which counts this shingle and the more frequent ones. That
    meets the threshold only if the other text has at most ``reach`` shingles (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    frequencies = stage_as_parquet(
        postings.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
    max_overlap = F.col("rest").cast("long")
    size = F.col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        postings.join(frequencies, "shingle")
        .withColumn("rest", F.row_number().over(frequency_window))
        .where(max_overlap * denominator >= size * numerator)
        .withColumn(
            "reach", F.floor(max_overlap * (numerator + denominator) / numerator) - size
        )
        .drop("rest", "count")
    )


def _compare_block_pairs(members: DataFrame, similarity: JaccardMatcher) -> DataFrame:
    """Compare each (``low``, ``high``) block pair of a neighbourhood in one task by matrix product.

    Blocks beyond the first ``open_blocks`` contain only the largest group, so they are not compared
    with each other.
    """

    def compare_blocks(texts: pa.Table) -> pa.Table:
        roots = texts["root"].to_numpy()
        block_ids = texts["block"].to_numpy()
        rows, columns = (
            np.flatnonzero(block_ids == texts[side][0].as_py())
            for side in ("low", "high")
        )
        adjacency = similarity.link_matrix(
            similarity.sets(as_list(texts["text"])), rows, columns
        )
        row_idx, col_idx = np.nonzero(adjacency & (roots[rows, None] != roots[columns]))
        return pa.Table.from_batches(
            [local_connected_components(roots[rows[row_idx]], roots[columns[col_idx]])]
        )

    blocks = F.col("blocks")
    open_blocks = F.col("open_blocks")
    n_eligible_blocks = F.when(F.col("root") == F.col("largest"), blocks).otherwise(
        open_blocks
    )
    n_partner_blocks = F.when(F.col("block") < open_blocks, blocks).otherwise(
        open_blocks
    )
    partition_cols = ("neighbourhood", "low", "high")
    return (
        members.withColumn("block", F.pmod("key", n_eligible_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*partition_cols, "block", "root", "text")
        .repartition(get_shuffle_partitions(members.sparkSession), *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(compare_blocks, FOREST_SCHEMA)
    )
