"""Cluster documents or paragraphs by the Jaccard similarity of their word shingles.

Each text is identified by ``key``, a 64-bit hash of its bytes, so exact duplicates collapse into
a single graph node.

1. Compute a MinHash signature for each text and assign it to one LSH bucket per band.
2. Link each bucket member to the bucket's smallest key (the hub). This star graph has fewer edges
   than members.
3. Verify the star edges against the full shingle sets and build connected components from those
   that pass.
4. A star misses pairs that are similar to each other but not to the hub. Components connected by a
   rejected edge therefore form a neighbourhood, which ``neighbourhoods`` searches exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import sizes_to_offsets
from barwright.llm.batches import (
    with_arrow_columns,
    as_list,
    to_list_array,
    to_utf8_bytes,
)
from barwright.llm.components import connected_components, with_root
from barwright.llm.jaccard import JaccardMatcher, shingle_sets
from barwright.llm.minhash import Banding
from barwright.llm.neighbourhoods import find_remaining_edges
from barwright.llm.words import TokenizedTexts
from barwright.session import stage_as_parquet


def group_similar(
    df: DataFrame, matcher: JaccardMatcher, banding: Banding, min_words: int = 1
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` (distinct shingle count) and ``root`` (cluster id).

    Rows share a ``root`` when their texts are transitively similar. Texts with fewer than
    ``min_words`` words get zero shingles and a null root.
    """
    keyed = df.withColumn("text", to_utf8_bytes()).withColumn("key", F.xxhash64("text"))
    compute_buckets = partial(
        _compute_lsh_buckets, matcher.shingle_words, banding, min_words
    )
    bucketed = with_arrow_columns(
        keyed, compute_buckets, "n_shingles long, buckets array<long>", F.col("text")
    )
    bucketed = stage_as_parquet(bucketed.drop("text"))

    edges = stage_as_parquet(_star_edges(bucketed))
    candidate_keys = edges.select(
        F.explode(F.array("key", "hub")).alias("key")
    ).distinct()
    texts = stage_as_parquet(_lookup_texts(keyed, stage_as_parquet(candidate_keys)))
    checked_edges = stage_as_parquet(matcher.check(edges, texts))
    components = connected_components(
        checked_edges.where("similar").select("key", "hub")
    )

    members = _neighbourhood_members(
        texts, components, checked_edges.where("not similar")
    )
    components = connected_components(
        components.union(find_remaining_edges(members, matcher))
    )
    clustered = with_root(bucketed.drop("buckets"), components).drop("key")
    return clustered.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")))


def _compute_lsh_buckets(
    shingle_words: int, banding: Banding, min_words: int, texts: pa.Array
) -> dict:
    words = TokenizedTexts(as_list(texts))
    shingles, counts = words.shingles(shingle_words)
    has_min_words = words.counts >= max(min_words, 1)
    shingles, counts = shingles[np.repeat(has_min_words, counts)], counts[has_min_words]
    set_sizes = np.zeros(len(texts), np.int64)
    set_sizes[has_min_words] = [
        len(shingle_set) for shingle_set in shingle_sets(shingles, counts)
    ]
    buckets = banding.buckets(shingles, counts).ravel()
    offsets = sizes_to_offsets(has_min_words * banding.bands)
    return {"n_shingles": set_sizes, "buckets": to_list_array(offsets, buckets)}


def _star_edges(bucketed: DataFrame) -> DataFrame:
    """Return an edge from each bucket member to its hub, the smallest key in the bucket.

    Tolerates skew: hubs use partial aggregation, and Spark splits hot buckets in the join.
    """
    members = bucketed.select("key", F.explode("buckets").alias("bucket"))
    key_ranges = members.groupBy("bucket").agg(
        F.min("key").alias("hub"), F.max("key").alias("last")
    )
    hubs = stage_as_parquet(key_ranges.where("hub < last").drop("last"))
    return (
        members.join(hubs, "bucket").where("key != hub").select("key", "hub").distinct()
    )


def _lookup_texts(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the text for each key.

    Duplicates are dropped before the shuffle, and the join reuses that shuffle.
    """
    texts = keyed.select("key", "text").dropDuplicates(["key"])
    return texts.join(keys, "key")


def _neighbourhood_members(
    texts: DataFrame, components: DataFrame, rejected_edges: DataFrame
) -> DataFrame:
    edge_roots = with_root(
        with_root(rejected_edges, components), components, "hub", "hub_root"
    )
    linked_roots = connected_components(
        edge_roots.where("root != hub_root").select("root", "hub_root")
    )
    neighbourhoods = linked_roots.select(
        F.explode(F.array("key", "root")), "root"
    ).distinct()
    return with_root(texts, components).join(
        stage_as_parquet(neighbourhoods.toDF("root", "neighbourhood")), "root"
    )
