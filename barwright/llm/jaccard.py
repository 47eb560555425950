"""Exact Jaccard similarity between texts, computed on their sets of word shingles."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwright.llm.arrays import (
    distinct,
    hash_rows,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
)
from barwright.llm.batches import as_list, split_batches
from barwright.llm.words import TokenizedTexts

_COLUMNS_PER_BATCH = 2048


class JaccardMatcher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles of ``shingle_words``
    words are compared by 64-bit hash, and the threshold is checked with integer arithmetic.
    """

    def __init__(self, threshold: float = 0.8, shingle_words: int = 5):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and a shingle needs a word"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10_000)

    def check(self, edges: DataFrame, texts: DataFrame) -> DataFrame:
        """Add a ``similar`` flag to (``key``, ``hub``) edges, using a (``key``, ``text``) table."""

        def compare_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", "hub_text"):
                key_texts, hub_texts = as_list(batch["text"]), as_list(
                    batch["hub_text"]
                )
                unique_texts = list({*key_texts, *hub_texts})
                sets = dict(zip(unique_texts, self.sets(unique_texts), strict=True))
                is_similar = [
                    self.links(sets[a], sets[b])
                    for a, b in zip(key_texts, hub_texts, strict=True)
                ]
                yield batch.select(["key", "hub"]).append_column(
                    "similar", pa.array(is_similar)
                )

        pairs = edges.join(texts, "key").join(texts.toDF("hub", "hub_text"), "hub")
        return pairs.mapInArrow(compare_pairs, "key long, hub long, similar boolean")

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each text."""
        return shingle_sets(*TokenizedTexts(texts).shingles(self.shingle_words))

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sets meet the similarity threshold."""
        total_size = len(left) + len(right)
        return self._reached(
            total_size - len(distinct(np.concatenate([left, right]))), total_size
        )

    def link_matrix(
        self,
        sets: Sequence[np.ndarray],
        row_indices: np.ndarray,
        column_indices: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean match matrix for the sets at ``row_indices`` and ``column_indices``."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        intersection_sizes = _intersection_sizes(
            np.concatenate(sets), sizes, row_indices, column_indices
        )
        return self._reached(
            intersection_sizes, sizes[row_indices, None] + sizes[column_indices]
        )

    def _reached(self, overlap, total_size):
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            total_size - overlap
        )


def shingle_sets(shingles: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the sorted, distinct shingles in each consecutive group, sized by ``counts``."""
    return [
        distinct(shingles[start:end])
        for start, end in pairwise(sizes_to_offsets(counts).tolist())
    ]


def _intersection_sizes(
    shingles: np.ndarray,
    sizes: np.ndarray,
    row_indices: np.ndarray,
    column_indices: np.ndarray,
) -> np.ndarray:
    """Count shared shingles by multiplying the set-by-shingle incidence matrix by its transpose.

    Shingles that occur in exactly the same sets are merged into one weighted column, so
    near-duplicates need few columns.
    """
    order = np.argsort(shingles)
    set_ids = group_indices(sizes)[order]
    offsets = run_offsets(shingles[order])
    membership_hashes = np.add.reduceat(
        hash_rows(np.arange(len(sizes)))[set_ids], offsets[:-1]
    )
    _, unique_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    starts = offsets[unique_indices]
    counts = np.diff(offsets)[unique_indices]
    intersection_sizes = np.zeros((len(row_indices), len(column_indices)))
    for start in range(0, len(weights), _COLUMNS_PER_BATCH):
        chunk = slice(start, start + _COLUMNS_PER_BATCH)
        incidence = np.zeros((len(sizes), len(weights[chunk])))
        incidence[
            set_ids[concat_ranges(starts[chunk], counts[chunk])],
            group_indices(counts[chunk]),
        ] = 1
        intersection_sizes += (incidence[row_indices] * weights[chunk]) @ incidence[
            column_indices
        ].T
    return intersection_sizes
