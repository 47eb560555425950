"""Byte-pair encoding (BPE) and decoding of whole documents, using a tree merge of chunks.

A text is recursively halved at arbitrary character positions into short chunks. The chunks of a
long text are encoded in parallel tasks, then merged pairwise up the tree. A window around each
chunk boundary is re-encoded, doubling in size until its tokens exactly match those on both sides.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers, which training
data loaders can read without copying (``numpy.frombuffer(token_ids, "<u4")``).
"""

import unicodedata
from collections.abc import Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.batches import with_arrow_columns, as_list, split_batches
from barwright.llm.columns import DOCUMENT_KEY, text_key
from barwright.llm.vocabulary import Vocabulary
from barwright.llm.word_merges import ID_TYPE
from barwright.session import get_shuffle_partitions

_FIRST_WINDOW_CHARS = 128
_MIN_MATCHING_TOKENS = 4


class EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row, without adding special tokens.

    Token ids match the tokenizers library's output for the whole text. Texts up to ``leaf_chars``
    bytes are encoded as a single leaf, without a shuffle. ``round_trip`` adds the same ``decoded``
    column as ``decode``, without needing a second Python process per task.

    Null text is treated as empty and invalid UTF-8 is replaced with U+FFFD. Rows with null or
    duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    def build_output_columns(token_ids: pa.Array) -> dict:
        decoded = (
            {"decoded": vocabulary.decode(as_list(token_ids))} if round_trip else {}
        )
        return {"token_ids": token_ids} | decoded

    def tokenize(texts: pa.Array) -> dict:
        return build_output_columns(vocabulary.encode(texts))

    def merge_document(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        ids = (
            np.frombuffer(packed, ID_TYPE) for packed in as_list(leaves["token_ids"])
        )
        root = merge_leaves(
            list(map(EncodedChunk, as_list(leaves["text"]), ids)), vocabulary
        )
        row = {name: leaves[name][:1] for name in ("doc_id", "copies")}
        return pa.table(row | build_output_columns(pa.array([root.ids.tobytes()])))

    result_schema = "token_ids binary" + ", decoded string" * round_trip
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > leaf_chars
    short_df, long_df = (
        docs.where(cond).select("doc_id", text) for cond in (~is_long, is_long)
    )

    leaves_df = _encode_leaves(long_df, vocabulary, leaf_chars)
    merged_schema = (
        f"{leaves_df.select('doc_id', 'copies').schema.toDDL()}, {result_schema}"
    )
    merged_df = leaves_df.groupBy(*DOCUMENT_KEY).applyInArrow(
        merge_document, merged_schema
    )
    long_encoded_df = merged_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
    short_encoded_df = with_arrow_columns(
        short_df, tokenize, result_schema, F.col("text")
    )
    encoded_df = short_encoded_df.drop("text").unionByName(long_encoded_df)
    n_tokens = (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, *encoded_df.columns[1:])


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, including special tokens. Nulls decode as empty."""

    def detokenize(token_ids: pa.Array) -> dict:
        return {"decoded": vocabulary.decode(as_list(token_ids))}

    return with_arrow_columns(
        df, detokenize, "decoded string", F.coalesce("token_ids", F.lit(b""))
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text evenly into the smallest power-of-two number of chunks that fit ``leaf_chars``."""
    num_leaves = 1 << (max(len(text) - 1, 0) // leaf_chars).bit_length()
    offsets = (len(text) * i // num_leaves for i in range(num_leaves + 1))
    return [text[start:end] for start, end in pairwise(offsets)]


def merge_leaves(chunks: list[EncodedChunk], vocabulary: Vocabulary) -> EncodedChunk:
    """Merge the leaves of a perfect binary tree pairwise, level by level."""
    while len(chunks) > 1:
        chunks = [
            merge_encodings(left, right, vocabulary)
            for left, right in batched(chunks, 2)
        ]
    return chunks[0]


def merge_encodings(
    left: EncodedChunk, right: EncodedChunk, vocabulary: Vocabulary
) -> EncodedChunk:
    """Merge two adjacent encoded chunks by re-encoding a window around their boundary.

    The window is encoded both whole and as two sides to find the tokens that merging changes.
    These are replaced once the adjacent unchanged tokens also match the original chunks. In the
    worst case, the window grows to cover both chunks.
    """
    text = left.text + right.text
    boundary = len(left.text)
    width = _FIRST_WINDOW_CHARS
    while True:
        start, end = _window(text, boundary, width)
        parts = text[start:boundary], text[boundary:end], text[start:end]
        before_ids, after_ids, window_ids = map(vocabulary.ids, parts)
        head = _find_splice_point(left.ids, before_ids, window_ids) if start else (0, 0)
        tail = (
            _find_splice_point(right.ids[::-1], after_ids[::-1], window_ids[::-1])
            if end < len(text)
            else (0, 0)
        )
        if head and tail and head[1] + tail[1] <= len(window_ids):
            middle_ids = window_ids[head[1] : len(window_ids) - tail[1]]
            ids = [
                left.ids[: head[0]],
                middle_ids,
                right.ids[len(right.ids) - tail[0] :],
            ]
            return EncodedChunk(text, np.concatenate(ids))
        width *= 2


def _window(text: str, boundary: int, width: int) -> tuple[int, int]:
    """Return window offsets spanning ``width`` characters on each side of ``boundary``.

    The window is widened to keep combining marks with their base character.
    """
    start = max(boundary - width, 0)
    end = min(boundary + width, len(text))
    while start and unicodedata.combining(text[start]):
        start -= 1
    while end < len(text) and unicodedata.combining(text[end]):
        end += 1
    return start, end


def _find_splice_point(
    chunk_ids: np.ndarray, side_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return how many leading tokens to keep from the chunk and to skip in the window.

    Returns None if the encodings do not match closely enough to splice safely.
    """
    min_len = min(len(side_ids), len(window_ids))
    prefix_len = int(
        np.argmin(np.append(side_ids[:min_len] == window_ids[:min_len], False))
    )
    overlap = side_ids[prefix_len - _MIN_MATCHING_TOKENS :]
    if prefix_len < _MIN_MATCHING_TOKENS or not np.array_equal(
        chunk_ids[-len(overlap) :], overlap
    ):
        return None
    return len(chunk_ids) - (len(side_ids) - prefix_len), prefix_len


def _encode_leaves(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Split texts into leaves, repartition the leaves across tasks and encode them.

    Identical rows are deduplicated and counted first, so each group contains exactly one text.
    """
    deduped_df = docs.groupBy("doc_id", text_key()).agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            leaves = [
                split_into_leaves(text, leaf_chars) for text in as_list(batch["text"])
            ]
            yield batch.drop_columns("text").append_column("leaves", pa.array(leaves))

    def tokenize(leaves: pa.Array) -> dict:
        return {"token_ids": vocabulary.encode(leaves)}

    leaves_df = (
        deduped_df.mapInArrow(
            split_texts,
            f"{deduped_df.drop('text').schema.toDDL()}, leaves array<string>",
        )
        .select(*DOCUMENT_KEY, "copies", F.posexplode("leaves").alias("leaf", "text"))
        .repartition(get_shuffle_partitions(docs.sparkSession), *DOCUMENT_KEY, "leaf")
    )
    return with_arrow_columns(leaves_df, tokenize, "token_ids binary", F.col("text"))
