"""Language identification using averaged, hashed subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained on a bounded sample, and inference runs map-side on full texts.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    split_by_weight,
    mix64,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    run_offsets,
)
from barwright.llm.batches import with_arrow_columns, as_list, to_utf8_bytes
from barwright.llm.words import LETTERS, TokenizedTexts, lower_case
from barwright.session import stage_as_parquet

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SUBWORD_BYTES = np.array([2, 3, 5])
_ROWS_AT_ONCE = 1 << 16
_BATCH = 32
_OVERDRAW = 1.1


@dataclass
class LanguageIdentifier:
    """A trained model whose size depends only on its bucket, dimension and language counts.

    For a text of ``n`` words the logits are scaled by ``sharpness * n / (n + half_words)``. Both
    parameters are fitted on held-out text, so scores are calibrated probabilities at every length.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_words: float = 1.0

    def predict(self, docs: DataFrame, min_score: float = 0.6) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

        Predictions use only the full ``text``, with ties broken by language sort order. A row is
        rejected if its score is below ``min_score``, as with mixed-language texts and unknown
        scripts. Texts that are null or have no letters are labelled ``und`` with score 0 and
        rejected. A model with no languages also labels all other texts ``und``, but does not reject
        them. Input columns are preserved unless they share a name with an added column.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self))

        def predict_batch(texts: pa.Array, has_letter: pa.Array) -> dict:
            model = LanguageIdentifier(**broadcast_params.value)
            probs = np.zeros((len(texts), len(model.languages) + 1))
            if model.languages:
                probs[:, 1:] = model.probabilities(as_list(texts))
            has_no_letters = ~has_letter.to_numpy(zero_copy_only=False)
            probs[has_no_letters] = 0
            predictions = probs.argmax(axis=1)
            scores = probs.max(axis=1)
            return {
                "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
                    predictions
                ),
                "score": scores,
                "rejected": has_no_letters | ((predictions > 0) & (scores < min_score)),
            }

        has_letter = F.coalesce(F.col("text").rlike(_LETTER), F.lit(False))
        schema = "lang_pred string, score double, rejected boolean"
        return with_arrow_columns(
            docs, predict_batch, schema, to_utf8_bytes(), has_letter
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated probability of every language for each text."""
        words = _words(texts)
        logits = self._logits(words, np.arange(len(words.hashes)), words.counts)
        return _softmax(
            logits * _logit_scale(words.counts, self.sharpness, self.half_words)
        )

    def _logits(
        self, words: TokenizedTexts, word_indices: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute logits for consecutive groups of ``word_indices``, embedding each word once."""
        encoded = pc.dictionary_encode(words.hashes[word_indices])
        codes = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[codes] = word_indices
        buckets, subword_counts = _hash_subwords(
            words, unique_indices, len(self.embeddings)
        )
        word_embeddings = _sum_rows(self.embeddings, buckets, subword_counts)
        word_totals = np.column_stack([word_embeddings @ self.weights, subword_counts])
        sums = _sum_rows(word_totals, codes, word_counts)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    def _descend(
        self,
        buckets: np.ndarray,
        subword_counts: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
    ):
        """Take one gradient descent step on the cross-entropy loss of a mini-batch."""
        mean_embeddings = (
            _sum_rows(self.embeddings, buckets, subword_counts)
            / subword_counts[:, None]
        )
        logit_grads = _softmax(mean_embeddings @ self.weights)
        logit_grads[np.arange(len(labels)), labels] -= 1
        updates = (
            learning_rate * logit_grads @ self.weights.T / subword_counts[:, None]
        ).astype(np.float32)
        for column, update in zip(self.embeddings.T, updates.T, strict=True):
            np.subtract.at(column, buckets, np.repeat(update, subword_counts))
        self.weights -= learning_rate * mean_embeddings.T @ logit_grads / len(labels)

    def _calibrate(
        self, logits: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
    ):
        """Minimise held-out log loss by grid search. Platt's targets keep the scale finite."""
        targets = np.full(logits.shape, 1 / (len(labels) + logits.shape[1]))
        targets[np.arange(len(labels)), labels] *= len(labels) + 1

        def log_loss(params: tuple[float, float]) -> float:
            return -(
                targets
                * np.log(_softmax(logits * _logit_scale(word_counts, *params)) + 1e-30)
            ).sum()

        param_grid = product(
            np.geomspace(0.1, 10, 25).tolist(), (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
        )
        self.sharpness, self.half_words = min(param_grid, key=log_loss)


def train_language_identifier(
    docs: DataFrame,
    sample_bytes: int = 16 << 20,
    buckets: int = 1 << 18,
    dimensions: int = 16,
    steps_per_language: int = 150,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The sample contains deduplicated, untruncated texts. ``sample_bytes`` is divided equally among
    the languages, and each may exceed its budget by one text. 80% of the texts are used for
    stochastic gradient descent, as random excerpts so the model also handles short texts. The other
    20% are held out for calibration. The result is independent of partitioning and duplicate rows.
    If no rows qualify, the model has no languages.
    """
    sample = _balanced_sample(docs, sample_bytes, seed)
    languages, labels = np.unique(
        np.array(as_list(sample["lang"]), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    model = LanguageIdentifier(
        languages.tolist(),
        np.zeros((buckets, dimensions), np.float32),
        rng.normal(size=(dimensions, len(languages))).astype(np.float32),
    )
    words = _words(as_list(sample["text"]))
    is_held_out = (np.arange(len(labels)) - labels.searchsorted(labels)) % 5 == 4

    def sample_excerpts(texts: np.ndarray, num_excerpts: int, max_words: int):
        """Sample word spans of log-uniform length, with equal probability for each language."""
        lang_offsets = run_offsets(labels[texts])
        lang_indices = rng.integers(len(lang_offsets) - 1, size=num_excerpts)
        text_indices = texts[
            rng.integers(lang_offsets[lang_indices], lang_offsets[lang_indices + 1])
        ]
        word_counts = np.minimum(
            max_words ** rng.random(num_excerpts), words.counts[text_indices]
        ).astype(np.int64)
        starts = words.offsets[text_indices] + rng.integers(
            words.counts[text_indices] - word_counts + 1
        )
        return concat_ranges(starts, word_counts), word_counts, labels[text_indices]

    train_indices = np.flatnonzero(~is_held_out)
    num_steps = steps_per_language * len(languages)
    for step in range(num_steps):
        word_indices, word_counts, batch_labels = sample_excerpts(
            train_indices, _BATCH, max_words=32
        )
        subwords, subword_counts = _hash_subwords(words, word_indices, buckets)
        subword_counts = np.add.reduceat(
            subword_counts, sizes_to_offsets(word_counts)[:-1]
        )
        model._descend(
            subwords,
            subword_counts,
            batch_labels,
            learning_rate * (1 - step / num_steps),
        )
    if is_held_out.any():
        word_indices, word_counts, batch_labels = sample_excerpts(
            np.flatnonzero(is_held_out), 4000, max_words=512
        )
        model._calibrate(
            model._logits(words, word_indices, word_counts), word_counts, batch_labels
        )
    return model


def _balanced_sample(docs: DataFrame, sample_bytes: int, seed: int) -> pa.Table:
    """Sample the texts with the smallest hashes in each language, up to its byte budget.

    A hash threshold prefilters each language to just over its budget before any text is shuffled.
    """
    labelled = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        F.col("lang").cast("string"),
        to_utf8_bytes().alias("text"),
        (F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5).alias("draw"),
    )
    text_sizes = labelled.select(
        "lang", "draw", F.length("text").alias("bytes")
    ).distinct()
    lang_stats = text_sizes.groupBy("lang").agg(
        F.sum("bytes").alias("bytes"), F.min("draw").alias("low")
    )
    lang_stats = stage_as_parquet(lang_stats)
    bytes_per_lang = sample_bytes / max(lang_stats.count(), 1)
    threshold = F.greatest(_OVERDRAW * bytes_per_lang / F.col("bytes"), "low")
    prefiltered = labelled.join(lang_stats, "lang").where(F.col("draw") <= threshold)
    sample = prefiltered.dropDuplicates(["lang", "draw"]).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    lang_offsets = run_offsets(sample["lang"].to_numpy())
    byte_offsets = sizes_to_offsets(pc.binary_length(sample["text"]).to_numpy())[:-1]
    return sample.filter(
        byte_offsets - byte_offsets[lang_offsets[:-1]].repeat(np.diff(lang_offsets))
        < bytes_per_lang
    )


def _words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts(lower_case(texts), LETTERS)


def _hash_subwords(
    words: TokenizedTexts, word_indices: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of space-padded words, returning bucket ids and counts per word."""
    position_counts = words.ends[word_indices] - words.starts[word_indices] + 1
    bucket_ids = [np.empty(0, np.int32)]
    for start, end in split_by_weight(position_counts, _ROWS_AT_ONCE):
        chunk = word_indices[start:end]
        counts = position_counts[start:end]
        starts = concat_ranges(words.starts[chunk] - 1, counts)[:, None]
        remaining_bytes = np.repeat(words.ends[chunk] + 1, counts)[:, None] - starts
        hashes = mix64(
            words.bytes_at(starts, np.minimum(remaining_bytes, _SUBWORD_BYTES))
        )
        bucket_ids.append(((hashes >> 32) * buckets >> 32).astype(np.int32).ravel())
    return np.concatenate(bucket_ids), position_counts * len(_SUBWORD_BYTES)


def _sum_rows(
    table: np.ndarray, rows: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum consecutive groups of ``table[rows]``, processing the rows in chunks of bounded size."""
    sums = np.zeros((len(group_sizes), table.shape[1]), table.dtype)
    group_ids = group_indices(group_sizes)
    for start in range(0, len(rows), _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        group_starts = run_offsets(group_ids[chunk])[:-1]
        sums[group_ids[chunk][group_starts]] += np.add.reduceat(
            table.take(rows[chunk], axis=0), group_starts
        )
    return sums


def _logit_scale(
    word_counts: np.ndarray, sharpness: float, half_words: float
) -> np.ndarray:
    return (sharpness * word_counts / (word_counts + half_words))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
