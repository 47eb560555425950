"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "root",
    "hub",
    "first",
    "text_key",
    "lines",
    "digest",
    "gram",
    "lists",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ñandú ñandú \x00 中文 🙂",
    "123 ... 456",
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(count)]


def mutate_words(words: list[str], *positions: int) -> list[str]:
    return [f"{word}{i}x" if i in positions else word for i, word in enumerate(words)]


def documents(spark, texts, ids=None):
    """Build a DataFrame from texts or word lists, numbered from 0 unless ``ids`` is given."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    rows = list(zip(ids or range(len(texts)), joined_texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df, *extra_columns: str):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_id(df, key="doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles_of(text: str | None) -> set:
    words = reference_split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_similarity_clusters(texts: dict, threshold: str) -> dict:
    """Map each key to the smallest in its connected component, by all-pairs Jaccard similarity."""
    shingles = {key: shingles_of(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(shingles, edges)
