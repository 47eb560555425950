import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from barwright.llm.arrays import hash_rows
from barwright.llm.count_shuffle import Counts, ShufflePlan
from barwright.llm.hash_arrays import ShardedHashTable, Shard
from barwright.llm.language_model import LanguageModel, train_language_model
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    reference_split_words,
)

VOCABULARY = sorted(set(generate_words(0, 400)))
START, END = " start", " end"


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate synthetic sentences in which each word has a few high-probability successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        word_ids = [0]
        for _ in range(rng.randint(1, 15)):
            word_ids.append(
                (word_ids[-1] % 9 * 5 + int(rng.paretovariate(0.7))) % len(VOCABULARY)
            )
        texts.append(" ".join(VOCABULARY[word_id] for word_id in word_ids[1:]))
    return texts


TRAINING_TEXTS = [
    *generate_sentences(1, 500),
    *EDGE_CASE_TEXTS,
    *["the same line"] * 40,
]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.following = defaultdict(Counter)
        self.discounts = {}
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            t = Counter(ngram_counts.values())
            y = t[1] / (t[1] + 2 * t[2])
            self.discounts[n] = [
                0,
                *(c - (c + 1) * y * t[c + 1] / t[c] for c in (1, 2, 3)),
            ]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *reference_split_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return self.chance(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        discounted_count = counts[ngram[-1]] - discounts[min(counts[ngram[-1]], 3)]
        return (
            discounted_count + backoff_mass * self.chance(ngram[1:])
        ) / counts.total()

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.chance(g)) for g, n in Counter(self.grams(text)).items()
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS), shard_bytes=8000)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(strained_spark, order):
    trained = train_language_model(
        documents(strained_spark, TRAINING_TEXTS), order, shard_bytes=8000
    )
    texts = [
        *TRAINING_TEXTS[:50],
        *generate_sentences(2, 50),
        *EDGE_CASE_TEXTS,
        "unseen words",
        "the same " * 300_000,
    ]
    scored = collect_by_id(trained.score(documents(strained_spark, texts)))
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    assert [scored[n].score for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )


def test_multi_stage_shuffle_produces_same_model(spark, model):
    docs = documents(spark, TRAINING_TEXTS)
    multi_stage = train_language_model(docs, shard_bytes=6000, fan_out=2)
    assert (
        ShufflePlan(multi_stage.shards, 2).spans == [4, 2, 1] and multi_stage.shards < 8
    )
    assert (multi_stage.tokens, multi_stage.discounts) == (
        model.tokens,
        model.discounts,
    )
    assert collect_by_id(multi_stage.score(docs)) == collect_by_id(model.score(docs))


@pytest.mark.parametrize(
    ("shards", "hops"), [(1, 1), (100, 1), (101, 2), (12_000_000, 4)]
)
def test_blocks_per_task_are_bounded_by_fan_out(shards, hops):
    plan = ShufflePlan(shards, fan_out=100)
    records = Counts([np.arange(50_000)], [np.ones(50_000, int)])
    assert len(plan.spans) == hops and len(plan.pack(records)) <= 100


@pytest.mark.parametrize(
    "context", [(START, START), ("the", "same"), ("never", "seen")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    tokens = [*reference.following[()], " unknown"]
    assert sum(
        reference.chance((*context, token)) for token in tokens
    ) == pytest.approx(1)


def test_computes_token_counts_add_one_score_and_perplexity(spark, model):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*reference_split_words(text), END]
    )
    texts = [*generate_sentences(3, 20), *EDGE_CASE_TEXTS, "THE unseen line"]
    scored = collect_by_id(
        model.score(corpora.with_conflicting_columns(documents(spark, texts), "score"))
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for doc_id, text in enumerate(texts):
        frequencies, row = [
            counts[token] for token in [*reference_split_words(text), END]
        ], scored[doc_id]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(frequencies)))
    assert corpora.preserves_conflicting_columns(scored.values())


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    held_out = generate_sentences(4, 200)
    forward_scores, reversed_scores = (
        model.score(documents(spark, texts))
        .groupBy()
        .sum("score", "base_score")
        .first()
        for texts in (held_out, [text.split()[::-1] for text in held_out])
    )
    assert forward_scores[0] > forward_scores[1] > reversed_scores[0]


def test_saved_model_can_be_loaded_but_not_overwritten(spark, model):
    assert LanguageModel.load(spark, model.path) == model
    with pytest.raises(ValueError, match="new folder"):
        train_language_model(documents(spark, ["a"]), path=model.path)


def test_scoring_does_not_shuffle(spark, model):
    assert "Exchange" not in corpora.get_physical_plan(
        model.score(documents(spark, ["a"]))
    )


def test_handles_empty_input(spark, model):
    assert model.score(documents(spark, [])).isEmpty()
    empty_model = train_language_model(documents(spark, []))
    row = empty_model.score(documents(spark, ["a b"], [None])).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


@pytest.mark.parametrize("size", [0, 1, 17, 50_000])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(tmp_path, size):
    keys = np.sort(hash_rows(np.arange(size)))
    table = ShardedHashTable(f"file:{tmp_path}", 3, width=2)
    rows = np.column_stack([np.arange(size) % 5 + 1, np.arange(size) * 2**20])
    for shard_id in range(3):
        in_shard = keys % 3 == shard_id
        table.write(
            shard_id, Shard.of(keys[in_shard], list(rows[in_shard].T), np.uint32)
        )
    assert np.array_equal(table.lookup(keys[::-1]), rows[::-1])
    assert not table.lookup(hash_rows(np.arange(size, size + 10_000))).any()


@pytest.mark.skipif(
    not Path("/proc/self/maps").exists(), reason="needs Linux's list of maps"
)
def test_hash_table_limits_memory_mapped_shards(tmp_path):
    keys = np.sort(hash_rows(np.arange(2000)))
    table = ShardedHashTable(f"file:{tmp_path}", 40, width=1, max_mapped=5)
    values = np.arange(1, 2001)
    for shard_id in range(40):
        in_shard = keys % 40 == shard_id
        table.write(shard_id, Shard.of(keys[in_shard], [values[in_shard]], np.uint32))
    for _ in range(2):
        assert np.array_equal(table.lookup(keys)[:, 0], values)
        assert Path("/proc/self/maps").read_text().count(str(tmp_path)) == 5
