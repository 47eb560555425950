"""Removing paragraphs and passages that an earlier document already holds.

Paragraphs are long lines, and consecutive short lines joined until they are as long. They are
sketched and banded for high recall, colliding ones are verified by their exact Jaccard similarity,
and each connected component stays only in its first document.

A passage that was pasted into the middle of a paragraph, or that is wrapped differently, may leave
no similar paragraphs. So every run of ``min_words`` words is also taken as a sliding paragraph,
with a sketch of one band: the smallest hash among its long shingles. Equal runs always collide, and
neighbouring runs share their minimum, so only about one word in eighteen is shuffled. Colliding
runs are then compared whole, at an edit distance of zero.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    distinct,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
)
from barwright.llm.batches import (
    with_arrow_columns,
    as_list,
    to_list_array,
    split_batches,
    to_utf8_bytes,
)
from barwright.llm.columns import (
    DOCUMENT_KEY,
    left_join_null_safe,
    text_key,
    temp_column_name,
)
from barwright.llm.jaccard import JaccardMatcher, shingle_sets
from barwright.llm.minhash import Banding
from barwright.llm.similar_texts import group_similar
from barwright.llm.words import TokenizedTexts
from barwright.session import stage_as_parquet

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-3,
    max_bins: int = 64,
) -> DataFrame:
    """Cut repeats out of ``text``, and add ``removed_words`` and ``removed_spans``.

    A paragraph is a line of at least ``min_words`` words, or consecutive shorter lines that have as
    many together. It goes if a chain of paragraphs, each with a similarity of at least
    ``threshold`` to the next, leads to a document with a smaller ``doc_id``. So does any run of
    ``min_words`` words that such a document has too, apart from white space and the case of A-Z.
    The spans are half-open ranges of UTF-8 bytes in the original text.

    Every row stays, with an empty text if nothing is left of it. Repeats inside one document, or
    among rows of one ``doc_id``, are left alone. So are null and empty texts, and rows without an
    id, which take no part. Texts of any length count whole, other columns pass through unless they
    have one of the two added names, and an empty table gives no rows.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_key(), "text")
    banding = Banding.tuned(threshold, miss_rate, max_bins)
    lines = _find_duplicate_lines(
        texts, JaccardMatcher(threshold, shingle_words), banding, min_words
    )
    repeats = stage_as_parquet(lines).join(
        stage_as_parquet(_find_duplicate_runs(texts, min_words)), DOCUMENT_KEY, "full"
    )

    found = temp_column_name()
    rest = temp_column_name()
    repeats = stage_as_parquet(
        repeats.select(*DOCUMENT_KEY, F.struct("lines", "runs").alias(found))
    )
    cut = with_arrow_columns(
        left_join_null_safe(docs, repeats, doc_id=F.col("doc_id"), text_key=text_key()),
        partial(_remove_spans, rest, min_words),
        f"{rest} binary, removed_words long, removed_spans array<struct<start: long, end: long>>",
        F.when(F.col(found).isNotNull(), to_utf8_bytes()),
        F.col(found),
    )
    return cut.withColumn("text", F.coalesce(F.col(rest).cast("string"), "text")).drop(
        found, rest
    )


def _find_duplicate_lines(
    texts: DataFrame, similarity: JaccardMatcher, banding: Banding, min_words: int
) -> DataFrame:
    """Per document, the ``lines`` of the paragraphs whose component starts in an earlier one."""
    schema = (
        f"{texts.select(*DOCUMENT_KEY).schema.toDDL()}, start int, end int, text binary"
    )
    paragraphs = (
        texts.withColumn("text", to_utf8_bytes())
        .mapInArrow(partial(_split_paragraphs, min_words), schema)
        .withColumn("text", F.col("text").cast("string"))
    )
    grouped = group_similar(paragraphs, similarity, banding, min_words).where(
        "root is not null"
    )
    later = _filter_shared_keys(stage_as_parquet(grouped), "root").where(
        "doc_id > first"
    )
    lines = F.sequence("start", F.col("end") - 1)
    return later.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_set(lines)).alias("lines")
    )


def _split_paragraphs(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        found = [
            (row, start, end, b"\n".join(lines[start:end]))
            for row, lines in enumerate(
                text.split(b"\n") for text in as_list(batch["text"])
            )
            for start, end in _paragraph_ranges(lines, size)
        ]
        if found:
            rows, starts, ends, texts = zip(*found, strict=True)
            yield (
                batch.select(DOCUMENT_KEY)
                .take(pa.array(rows))
                .append_column("start", pa.array(starts, pa.int32()))
                .append_column("end", pa.array(ends, pa.int32()))
                .append_column("text", pa.array(texts, pa.binary()))
            )


def _paragraph_ranges(lines: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    """Half-open ranges of lines with ``size`` words or more: a long line, or several short ones.

    Short lines that are left over join the short ones before them. Ranges never overlap, since a
    chain of overlapping paragraphs would lead from a repeated passage into text that is new.
    """
    counts = enumerate(len(line.split(maxsplit=size)) for line in lines)
    for _, stretch in groupby(counts, lambda line: line[1] >= size):
        stretch = list(stretch)
        bounds, words = [stretch[0][0]], 0
        for number, count in stretch:
            words += count
            if words >= size:
                bounds.append(number + 1)
                words = 0
        bounds[-1] = stretch[-1][0] + 1
        yield from pairwise(bounds)


def _find_duplicate_runs(texts: DataFrame, size: int) -> DataFrame:
    """Per document, the first words of ``runs`` that cover all which an earlier one holds too.

    An exact copy repeats from end to end, so copies are set aside before any run is compared.
    """
    schema = "minima array<long>, last_run int"
    signed = with_arrow_columns(
        texts, partial(_distinct_minhashes, size), schema, to_utf8_bytes()
    )
    signed = stage_as_parquet(signed.drop("text").where("last_run >= 0"))
    copies = _filter_shared_keys(signed.drop("minima"), "text_key").where(
        "doc_id > first"
    )
    copies = stage_as_parquet(copies.distinct())

    originals = signed.join(copies, DOCUMENT_KEY, "left_anti")
    minima = originals.select("doc_id", F.explode("minima").alias("minimum"))
    colliding = _filter_shared_keys(minima, "minimum")
    suspects = stage_as_parquet(
        colliding.groupBy("doc_id").agg(F.collect_set("minimum").alias("minima"))
    )
    schema = f"{texts.select(*DOCUMENT_KEY).schema.toDDL()}, start int, run long"
    suspect_texts = texts.withColumn("text", to_utf8_bytes()).join(suspects, "doc_id")
    runs = stage_as_parquet(
        suspect_texts.mapInArrow(partial(_find_colliding_runs, size), schema)
    )

    end_to_end = F.array_append(
        F.sequence(F.lit(0), "last_run", F.lit(size)), F.col("last_run")
    )
    return (
        _filter_shared_keys(runs, "run")
        .where("doc_id > first")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("start").alias("runs"))
        .join(copies, DOCUMENT_KEY, "left_anti")
        .union(copies.select(*DOCUMENT_KEY, end_to_end))
    )


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` several documents have, with the ``first`` of those.

    The aggregation is partial and the join can be split, so a key may be in any number of them.
    """
    spread = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return rows.join(stage_as_parquet(spread.where("first < last").drop("last")), key)


def _minhash_runs(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The MinHash of every run of ``size`` words, and the number of runs in each text."""
    shingle_words = max(size // 3, 1)
    minima, shingle_counts = words.grams(shingle_words)
    width, covered = size - shingle_words + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    counts = np.maximum(words.counts - size + 1, 0)
    return (
        minima[concat_ranges(sizes_to_offsets(shingle_counts)[:-1], counts)].view(
            np.int64
        ),
        counts,
    )


def _distinct_minhashes(size: int, texts: pa.Array) -> dict:
    minima, counts = _minhash_runs(TokenizedTexts(as_list(texts)), size)
    text = group_indices(counts)
    changes = run_offsets(text, minima)[:-1]
    sets = shingle_sets(
        minima[changes], np.bincount(text[changes], minlength=len(texts))
    )
    minima = to_list_array(sizes_to_offsets([*map(len, sets)]), np.concatenate(sets))
    return {"minima": minima, "last_run": counts.astype(np.int32) - 1}


def _find_colliding_runs(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts(as_list(batch["text"]))
        minima, counts = _minhash_runs(words, size)
        changes = run_offsets(minima)
        collides = np.isin(minima[changes[:-1]], batch["minima"].flatten().to_numpy())
        chosen = np.flatnonzero(np.repeat(collides, np.diff(changes)))
        text = group_indices(counts)[chosen]
        starts = (chosen - sizes_to_offsets(counts)[text]).astype(np.int32)
        fingerprints = words.grams(size)[0][chosen].view(np.int64)
        runs = (
            batch.select(DOCUMENT_KEY)
            .take(text)
            .append_column("start", pa.array(starts))
        )
        yield runs.append_column("run", pa.array(fingerprints))


def _remove_spans(
    name: str, size: int, texts: pa.Array, repeats: pa.StructArray
) -> dict:
    rests = [None] * len(texts)
    removed = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    lines, runs = (field.to_numpy(zero_copy_only=False) for field in repeats.flatten())
    for row, text in enumerate(as_list(texts)):
        if text is not None:
            removed[row], spans[row] = _compute_removal_spans(
                text, lines[row], runs[row], size
            )
            bounds = [0, *(bound for span in spans[row] for bound in span), len(text)]
            rests[row] = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
    return {
        name: pa.array(rests, pa.binary()),
        "removed_words": removed,
        "removed_spans": pa.array(spans, _SPANS_TYPE),
    }


def _compute_removal_spans(
    text: bytes, lines: np.ndarray | None, runs: np.ndarray | None, size: int
) -> tuple[int, list[tuple[int, int]]]:
    """The number of words in these lines and runs, and the byte ranges that remove them."""
    words = TokenizedTexts([text])
    starts = words.starts - words.text_starts[0]
    ends = words.ends - words.text_starts[0]
    gone = np.zeros(len(starts), bool)
    if lines is not None:
        breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
        gone |= np.isin(np.searchsorted(breaks, starts), lines)
    if runs is not None:
        position = np.arange(len(starts))
        runs = distinct(runs)
        gone |= runs.searchsorted(position, "right") > runs.searchsorted(
            position - size, "right"
        )
    gaps = np.stack([np.append(0, ends), np.append(starts, len(text))], axis=1)
    stretches = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(
        -1, 2
    )
    return int(gone.sum()), [
        _extend_span_over_gap(text, *around) for around in gaps[stretches].tolist()
    ]


def _extend_span_over_gap(
    text: bytes, before: list[int], after: list[int]
) -> tuple[int, int]:
    """The range between two gaps, with the one that has fewer line breaks, or both at an end."""
    if before[0] == 0 or after[1] == len(text):
        return before[0], after[1]
    if text.count(b"\n", *after) > text.count(b"\n", *before):
        return before[0], after[0]
    return before[1], after[1]
