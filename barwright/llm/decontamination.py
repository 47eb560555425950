"""Benchmark contamination detection by greedy string tiling, which also matches reordered passages.

The benchmark is split into blocks of bounded size. Each block's seeds (n-grams of ``min_match``
tokens) are matched against document n-grams in a map-side broadcast join, so documents are never
shuffled. Shared seeds give an upper bound on a document's coverage of an item, and only candidate
pairs whose bound meets the threshold are tiled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    split_by_weight,
    distinct,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from barwright.llm.batches import as_list, split_batches, to_utf8_bytes
from barwright.llm.columns import (
    DOCUMENT_KEY,
    left_join_null_safe,
    filter_by_document_keys,
    text_key,
)
from barwright.llm.tiling import greedy_string_tiling
from barwright.llm.words import ALPHANUMERICS, TokenizedTexts, lower_case
from barwright.session import stage_as_parquet

_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_start", "doc_start", "length")])
)
_MATCHES_PER_BATCH = 1 << 20
_FILTER_BITS = 22


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return (document, item) pairs with tiles covering at least ``min_coverage`` of item tokens.

    The output columns are ``doc_id``, ``text_key`` (a hash of the document text), ``item_id``,
    ``coverage`` and ``tiles`` (in token positions). Text is lowercased and tokenized on ASCII
    punctuation and whitespace, and each tile has at least ``min_match`` tokens. The documents are
    scanned once per ``block_bytes`` of benchmark text.

    Texts that are null or shorter than ``min_match`` tokens never match; all others are compared in
    full. Items are deduplicated by text, keeping the smallest ``item_id``. Null ids are preserved,
    duplicate documents produce duplicate rows, extra columns are ignored, and an empty input
    produces no rows.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError("The coverage must be in (0, 1] and a tile needs a token")
    texts = docs.select("doc_id", text_key(), to_utf8_bytes().alias("text"))
    items = stage_as_parquet(
        benchmark.groupBy(to_utf8_bytes().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    schema = (
        f"{texts.select(*DOCUMENT_KEY).schema.toDDL()}, {items.select('item_id').schema.toDDL()}, "
        "coverage double, tiles array<struct<item_start: long, doc_start: long, length: long>>"
    )
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    matches = []
    for block_id in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        block = docs.sparkSession.sparkContext.broadcast(block_items)
        match_partition = partial(_match_block, block, min_coverage, min_match)
        matches.append(stage_as_parquet(texts.mapInArrow(match_partition, schema)))
        block.unpersist()
    return reduce(lambda left, right: left.union(right), matches)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Summarize the results of ``find_benchmark_matches`` for each input row.

    The output has ``doc_id``, ``contaminated`` and ``n_items``, plus the ``item_id`` and
    ``coverage`` of the item with the highest coverage, with ties broken by the smallest id. For a
    clean document, ``item_id`` is null and ``coverage`` is 0.
    """
    matches = (
        find_benchmark_matches(docs, benchmark, **options).drop("tiles").distinct()
    )
    best_matches = matches.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"].alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_keys = docs.select("doc_id", text_key())
    flagged = left_join_null_safe(
        doc_keys,
        stage_as_parquet(best_matches),
        doc_id=F.col("doc_id"),
        text_key=F.col("text_key"),
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    flagged = flagged.select("doc_id", contaminated, "n_items", "item_id", "coverage")
    return flagged.fillna(0, ["n_items", "coverage"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns."""
    matched_keys = (
        find_benchmark_matches(docs, benchmark, **options)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return filter_by_document_keys(docs, stage_as_parquet(matched_keys), "left_anti")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(lower_case(as_list(texts)), ALPHANUMERICS)


class _SeedIndex:
    """An inverted index from n-grams of ``size`` tokens to their positions in a block's items."""

    def __init__(self, items: TokenizedTexts, size: int):
        self._items, self._size = items, size
        seeds, counts = items.grams(size)
        order = np.argsort(seeds)
        self._places = concat_ranges(items.offsets[:-1], counts)[order]
        self._offsets = run_offsets(seeds[order])
        self._seeds = seeds[order[self._offsets[:-1]]]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[seeds >> 64 - _FILTER_BITS] = True

    def candidates(
        self, docs: TokenizedTexts, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the (document, item) index pairs whose seed coverage meets ``min_coverage``."""
        doc_indices, seed_indices = self._shared(docs)
        match_counts = self._offsets[seed_indices + 1] - self._offsets[seed_indices]
        doc_offsets = run_offsets(doc_indices)
        for start, end in split_by_weight(
            np.add.reduceat(match_counts, doc_offsets[:-1]), _MATCHES_PER_BATCH
        ):
            chunk = slice(doc_offsets[start], doc_offsets[end])
            positions = self._places[
                concat_ranges(self._offsets[seed_indices[chunk]], match_counts[chunk])
            ]
            yield from self._covering(
                np.repeat(doc_indices[chunk], match_counts[chunk]),
                positions,
                min_coverage,
            )

    def _shared(self, docs: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document, seed) matches as two parallel index arrays."""
        ngrams, counts = docs.grams(self._size)
        filter_hits = np.flatnonzero(
            self._filter[(ngrams >> 64 - _FILTER_BITS).view(np.int64)]
        )
        seed_indices = np.minimum(
            self._seeds.searchsorted(ngrams[filter_hits]), len(self._seeds) - 1
        )
        is_match = self._seeds[seed_indices] == ngrams[filter_hits]
        doc_indices = (
            sizes_to_offsets(counts).searchsorted(filter_hits[is_match], "right") - 1
        )
        return np.divmod(
            distinct(doc_indices * len(self._offsets) + seed_indices[is_match]),
            len(self._offsets),
        )

    def _covering(
        self, doc_indices: np.ndarray, positions: np.ndarray, min_coverage: float
    ) -> Iterator:
        num_tokens = len(self._items.hashes)
        doc_indices, positions = np.divmod(
            np.sort(doc_indices * num_tokens + positions), num_tokens
        )
        item_indices = self._items.offsets.searchsorted(positions, "right") - 1
        pair_starts = run_offsets(doc_indices, item_indices)[:-1]
        newly_covered = np.minimum(np.diff(positions, prepend=0), self._size)
        newly_covered[pair_starts] = self._size
        upper_bounds = (
            np.add.reduceat(newly_covered, pair_starts)
            / self._items.counts[item_indices[pair_starts]]
        )
        candidate_starts = pair_starts[upper_bounds >= min_coverage]
        return zip(
            doc_indices[candidate_starts].tolist(),
            item_indices[candidate_starts].tolist(),
            strict=True,
        )


def _match_block(
    block: Broadcast,
    min_coverage: float,
    min_match: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items = _tokenize(block.value["text"])
    item_ids = block.value["item_id"].combine_chunks()
    seed_index = _SeedIndex(items, min_match)
    for batch in split_batches(batches, "text"):
        docs, matches = _tokenize(batch["text"]), []
        for doc_idx, item_idx in seed_index.candidates(docs, min_coverage):
            tiles = greedy_string_tiling(
                items.of_text(item_idx), docs.of_text(doc_idx), min_match
            )
            coverage = sum(length for _, _, length in tiles) / items.counts[item_idx]
            if coverage >= min_coverage:
                matches.append((doc_idx, item_idx, coverage, sorted(tiles)))
        if matches:
            doc_idx, item_idx, coverage, tiles = map(list, zip(*matches, strict=True))
            columns = {name: batch[name].take(doc_idx) for name in DOCUMENT_KEY}
            columns |= {"item_id": item_ids.take(item_idx), "coverage": coverage}
            yield pa.record_batch(columns | {"tiles": pa.array(tiles, _TILES_TYPE)})
