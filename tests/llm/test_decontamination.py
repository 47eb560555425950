import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm.arrays import hash_rows
from barwright.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from barwright.llm.tiling import greedy_string_tiling
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

ITEM = generate_words(1, 40)
OTHER = generate_words(2, 20)
REFRAIN = generate_words(3, 5)
TOKENS = st.lists(st.integers(0, 2), max_size=25)


def benchmark(spark):
    items = [ITEM, OTHER, ITEM, REFRAIN * 6, *EDGE_CASE_TEXTS]
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_match - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    pattern[pattern_start : pattern_start + length] = [
                        "used in pattern"
                    ] * length
                    text[text_start : text_start + length] = ["used in text"] * length
                    tiles.append((pattern_start, text_start, length))
    return tiles


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    hashed = (hash_rows(np.array(tokens, np.int64)) for tokens in (pattern, text))
    assert greedy_string_tiling(*hashed, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_flags_exact_reordered_and_partial_matches(spark, block_bytes):
    cases = [
        (generate_words(10, 30) + ITEM + generate_words(11, 30), 0, 1.0),
        (
            ITEM[30:] + generate_words(12, 9) + ITEM[10:30] + ITEM[5:10] + ITEM[:5],
            0,
            1.0,
        ),
        (", ".join(OTHER).upper(), 1, 1.0),
        (generate_words(13, 200_000) + OTHER, 1, 1.0),
        (OTHER + ITEM, 0, 1.0),
        (ITEM[:20], 0, 0.5),
        (ITEM[:19], None, 0.0),
        (
            [word for start in range(36, -1, -3) for word in ITEM[start : start + 3]],
            None,
            0.0,
        ),
        (REFRAIN * 2, None, 0.0),
        (REFRAIN * 5000, 3, 1.0),
        *((text, None, 0.0) for text in EDGE_CASE_TEXTS[:5]),
    ]
    docs = documents(spark, [text for text, _, _ in cases])
    flags = collect_by_id(
        flag_contaminated(docs, benchmark(spark), block_bytes=block_bytes)
    )
    actual = [
        (flags[doc_id].item_id, flags[doc_id].coverage) for doc_id in range(len(cases))
    ]
    assert actual == [(item_id, coverage) for _, item_id, coverage in cases]
    assert all(row.contaminated == (row.item_id is not None) for row in flags.values())
    assert flags[4].n_items == 2


def test_tiles_report_match_offsets_and_lengths(spark):
    docs = documents(spark, [ITEM[25:] + generate_words(10, 3) + ITEM[:25]])
    (match,) = find_benchmark_matches(docs, benchmark(spark)).collect()
    assert list(map(tuple, match.tiles)) == [(0, 18, 25), (25, 0, 15)]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    docs = documents(
        spark, [ITEM, "clean", ITEM, ITEM, "clean"], ids=[None, None, 1, 1, 1]
    )
    clean_rows = drop_contaminated(
        corpora.with_conflicting_columns(docs), benchmark(spark)
    ).collect()
    assert [row.text for row in clean_rows] == [
        "clean"
    ] * 2 and corpora.preserves_conflicting_columns(clean_rows)


def test_empty_inputs_produce_no_matches(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(documents(spark, [ITEM]), benchmark(spark).limit(0)).count()
        == 1
    )
