import random

import numpy as np
import pytest

from barwright.llm.arrays import hash_rows
from barwright.llm.components import connected_components
from barwright.llm.minhash import Banding, compute_signatures
from barwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from barwright.llm.neighbourhoods import BLOCK_BYTES_SETTING
from tests.comparing import collect_row_counts, settings
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_words,
    generate_words,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build edge cases, transitive matches, many duplicates, near-threshold edits and boilerplate."""
    rng = random.Random(0)
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 260)
    footer = generate_words(3, 70)
    variants = [
        mutate_words(base_words, *rng.sample(range(120), rng.randint(0, 5)))[
            : rng.randint(105, 120)
        ]
        for _ in range(150)
    ]
    word_lists = [
        *(
            chain_words[start : start + 100]
            for start in rng.sample(range(0, 160, 5), 32)
        ),
        *[generate_words(4, 30)] * 100,
        *variants,
        *(generate_words(100 + n, 25) + footer for n in range(30)),
        generate_words(5, 104),
        generate_words(5, 104)[:89],
        generate_words(6, 104),
        generate_words(6, 104)[:88],
        generate_words(7, 60_000),
        mutate_words(generate_words(7, 60_000), 59_000),
        generate_words(7, 30_000) + generate_words(8, 30_000),
    ]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, word_lists)]


@pytest.fixture(scope="module")
def true_groups(texts) -> dict:
    return corpora.reference_similarity_clusters(dict(enumerate(texts)), "0.85")


@pytest.mark.parametrize("block_bytes", [2_000_000, 40_000])
def test_groups_match_all_pairs_reference(
    strained_spark, texts, true_groups, block_bytes
):
    with settings(strained_spark, {BLOCK_BYTES_SETTING: block_bytes}):
        actual = collect_by_id(
            near_duplicate_groups(documents(strained_spark, texts), threshold=0.85)
        )
    assert {n: row.component_id for n, row in actual.items()} == true_groups
    assert all(
        row.n_shingles == len(corpora.shingles_of(texts[n]))
        for n, row in actual.items()
    )
    assert all(row.kept == (n == row.component_id) for n, row in actual.items())


def test_handles_null_and_duplicate_ids_with_conflicting_columns(spark):
    a = generate_words(1, 20)
    b = generate_words(2, 20)
    docs = documents(
        spark, [a, a, a, a, b, b, None, None], ids=[None, 1, 1, 2, 2, 3, 4, 5]
    )
    deduplicated = drop_near_duplicates(corpora.with_conflicting_columns(docs, "kept"))
    expected = documents(spark, [a, a, b, None, None], ids=[None, 1, 2, 4, 5])
    assert collect_row_counts(deduplicated) == collect_row_counts(
        corpora.with_conflicting_columns(expected, "kept")
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    num_pairs = 200
    starts = (
        np.arange(num_pairs)[:, None, None] * 10**6 + np.array([0, size // 3])[:, None]
    )
    shingles = hash_rows((starts + np.arange(size)).ravel())
    signatures = compute_signatures(shingles, np.full(2 * num_pairs, size), bins=128)
    assert np.isin(signatures, shingles).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_tuned_banding_meets_miss_rate_within_max_bins(threshold):
    banding = Banding.tuned(threshold, miss_rate=1e-5, max_bins=256)
    assert banding.bands * banding.rows <= 256
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-5


def test_connected_components_converge_across_partitions(strained_spark):
    rng = random.Random(1)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000 + n, 2000) for n in range(200)),
        (7000, 7000),
    ]
    rng.shuffle(edges)
    components = connected_components(
        strained_spark.createDataFrame(edges, "a long, b long"), edges_per_task=130
    )
    expected = corpora.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_row_counts(components) == {
        (key, root): 1 for key, root in expected.items() if key != root
    }
