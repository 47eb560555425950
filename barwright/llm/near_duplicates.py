"""Near-duplicate detection using MinHash LSH, star-graph candidate pairs and exact verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import filter_by_document_keys, text_key
from barwright.llm.jaccard import JaccardMatcher
from barwright.llm.minhash import Banding
from barwright.llm.similar_texts import group_similar
from barwright.session import stage_as_parquet


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    max_bins: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` for each row.

    Two documents are connected when the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is marked ``kept``. Every edge is verified on the full sets. The MinHash signature has
    at most ``max_bins`` values and a false negative rate of about ``miss_rate`` at the threshold.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no
    shingles and matches nothing. A row with a null ``doc_id`` gets a null ``component_id`` and is
    kept. Duplicate rows get the same result; rows that share only an id are evaluated on their own
    texts and distinguished by the ``text_key`` hash. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    keyed_docs = docs.select("doc_id", "text", text_key())
    matcher = JaccardMatcher(threshold, shingle_words)
    grouped = group_similar(
        keyed_docs, matcher, Banding.tuned(threshold, miss_rate, max_bins)
    )
    groups = grouped.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    labelled = grouped.join(stage_as_parquet(groups.where("size > 1")), "root", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Kept rows with the same id and text are deduplicated to the one with the smallest row hash.
    """
    key_counts = (
        near_duplicate_groups(docs, **options)
        .groupBy("doc_id", "text_key", "kept")
        .count()
    )
    duplicate_keys = stage_as_parquet(key_counts.where("not kept or count > 1"))
    unique_docs = filter_by_document_keys(docs, duplicate_keys, "left_anti")
    if (tied_keys := duplicate_keys.where("kept")).isEmpty():
        return unique_docs
    row = F.struct("*")
    tied_groups = filter_by_document_keys(docs, tied_keys, "left_semi").groupBy(
        "doc_id", text_key()
    )
    return unique_docs.union(
        tied_groups.agg(F.min_by(row, F.md5(F.to_json(row))).alias("row")).select(
            "row.*"
        )
    )
