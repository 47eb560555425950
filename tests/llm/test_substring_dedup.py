from itertools import pairwise

import pytest

from barwright.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_words,
    generate_words,
    reference_split_words,
)

PASSAGE = generate_words(1, 80)
PARAGRAPH = generate_words(2, 130)
LONG = generate_words(3, 50_000)


def lines(*word_lists: list[str]) -> str:
    return "\n".join(map(" ".join, word_lists))


TEXTS = {
    "source": lines(
        generate_words(10, 70) + PASSAGE + generate_words(11, 70), PARAGRAPH
    ),
    "pasted": lines(generate_words(12, 90) + PASSAGE + generate_words(13, 90)),
    "rewrapped": lines(
        generate_words(14, 9), PASSAGE[:40], PASSAGE[40:], generate_words(15, 9)
    ).upper(),
    "just_long_enough": lines(
        generate_words(16, 40) + PASSAGE[7:57] + generate_words(17, 40)
    ),
    "too_short": lines(generate_words(18, 40) + PASSAGE[7:56] + generate_words(19, 40)),
    "reworded": lines(
        generate_words(20, 8), mutate_words(PARAGRAPH, 42, 85), generate_words(21, 8)
    ),
    "reworded_again": lines(
        mutate_words(PARAGRAPH, 20, 42, 85, 110), generate_words(22, 8)
    ),
    "repeats_itself": lines(generate_words(23, 60), generate_words(23, 60)),
    "long": lines(LONG),
    "end_of_long": lines(generate_words(24, 5), LONG[-60:]),
    **{f"copy_{n}": lines(generate_words(25, 55)) for n in range(60)},
    **{f"odd_{n}": text for n, text in enumerate(EDGE_CASE_TEXTS * 2)},
}


@pytest.fixture(scope="module")
def cut(strained_spark) -> dict:
    docs = corpora.with_conflicting_columns(
        documents(strained_spark, list(TEXTS.values())), "runs"
    )
    rows = collect_by_id(remove_repeated_passages(docs))
    return {name: rows[doc_id] for doc_id, name in enumerate(TEXTS)}


def reference_substring_dedup(texts: list[str | None]) -> list[list[str]]:
    """Return each text's retained words, using all-pairs matching of long lines and a 50-gram set."""
    lines_per_doc = ((text or "").split("\n") for text in texts)
    lines_by_key = {
        (doc_id, n): line
        for doc_id, doc_lines in enumerate(lines_per_doc)
        for n, line in enumerate(doc_lines)
    }
    long_lines = {
        key: line
        for key, line in lines_by_key.items()
        if len(reference_split_words(line)) >= 50
    }
    cluster_roots = corpora.reference_similarity_clusters(long_lines, "0.8")
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words = reference_split_words(text)
        removal_mask = [
            cluster_roots.get(key, key)[0] < doc_id
            for key, line in lines_by_key.items()
            if key[0] == doc_id
            for _ in reference_split_words(line)
        ]
        ngrams = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        for start in (start for start, ngram in enumerate(ngrams) if ngram in seen):
            removal_mask[start : start + 50] = [True] * 50
        seen.update(ngrams)
        results.append(
            [
                word
                for word, is_removed in zip(words, removal_mask, strict=True)
                if not is_removed
            ]
        )
    return results


def test_retained_words_match_brute_force_reference(cut):
    assert [
        reference_split_words(row.text) for row in cut.values()
    ] == reference_substring_dedup(list(TEXTS.values()))


def test_removed_spans_and_word_counts_match_output_text(cut):
    for name, row in cut.items():
        text = bytearray((TEXTS[name] or "").encode())
        for start, end in reversed(row.removed_spans):
            del text[start:end]
        assert text.decode() == (row.text or "")
        assert row.removed_words == len(reference_split_words(TEXTS[name])) - len(
            reference_split_words(row.text)
        )


def test_passage_removal_leaves_one_separator(cut):
    assert cut["pasted"].text == lines(generate_words(12, 90) + generate_words(13, 90))
    assert cut["reworded"].text == lines(generate_words(20, 8), generate_words(21, 8))
    assert cut["reworded_again"].text == lines(generate_words(22, 8))
    assert cut["end_of_long"].text == lines(generate_words(24, 5))
    assert cut["just_long_enough"].removed_words == 50
    assert cut["copy_59"].text == ""


def test_first_occurrences_unique_texts_and_edge_cases_are_unchanged(cut):
    unchanged = ["source", "too_short", "repeats_itself", "long", "copy_0"]
    assert all(
        cut[name].text == TEXTS[name]
        for name in TEXTS
        if name in unchanged or "odd" in name
    )
    assert corpora.preserves_conflicting_columns(cut.values())


def split_into_lines(words: list[str], *breaks: int) -> list[list[str]]:
    return [words[start:end] for start, end in pairwise([0, *breaks, len(words)])]


def test_removes_near_duplicates_spanning_short_lines(spark):
    # Synthetic texts, mutated so that no 50-word sequence matches exactly.
    note = generate_words(30, 96)
    verse = generate_words(31, 150)
    unique_lines = [
        generate_words(32, 60),
        generate_words(33, 60),
        generate_words(34, 8),
    ]
    texts = [
        lines(*split_into_lines(note, 25, 73, 75)),
        lines(*split_into_lines(verse, *range(10, 150, 10))),
        lines(*split_into_lines(mutate_words(note, 30, 60), 25, 73, 75)),
        lines(
            unique_lines[0],
            *split_into_lines(mutate_words(note, 47), 20, 20, 60),
            *unique_lines[1:],
        ),
        lines(
            *split_into_lines(
                mutate_words(verse[:100], 25, 70) + generate_words(35, 50),
                *range(10, 150, 10),
            )
        ),
        lines(*split_into_lines(mutate_words(note, 10, 40, 80), 25, 73, 75)),
    ]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.removed_words for row in rows] == [0, 0, 96, 96, 100, 0]
    remaining_text = lines(*split_into_lines(generate_words(35, 50), 10, 20, 30, 40))
    assert [row.text for row in rows] == [
        *texts[:2],
        "",
        lines(*unique_lines),
        remaining_text,
        texts[5],
    ]


def test_skips_null_ids_and_handles_duplicate_rows_consistently(spark):
    docs = documents(spark, [PASSAGE] * 5, ids=[None, 1, 1, 2, 2])
    rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.removed_words for row in rows] == [0, 0, 0, 80, 80]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
