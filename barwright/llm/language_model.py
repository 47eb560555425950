"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The first pass
counts tokens and assigns token IDs. The second pass counts the highest-order n-grams, and each
order then produces the continuation counts and context statistics for the next lower order.
Every order is stored as sorted hash arrays, which scoring tasks memory-map, so scoring requires
no shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    sizes_to_offsets,
    concat_ranges,
)
from barwright.llm.batches import (
    with_arrow_columns,
    as_list,
    split_batches,
    to_utf8_bytes,
)
from barwright.llm.count_shuffle import BLOCK_SCHEMA, Counts, ShufflePlan, sum_by_shard
from barwright.llm.hash_arrays import MAX_MAPPED_SHARDS, ShardedHashTable, Shard
from barwright.llm.words import TokenizedTexts
from barwright.session import new_work_folder, stage_as_parquet
from barwright.sources.paths import exists, qualify_path

# Token IDs: 0 is the unknown token, 1 is the start token, and vocabulary IDs begin at 2.
_START, _FIRST_WORD = 1, 2
_END_HASH = np.uint64(1)
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
_SLICE_BYTES = 4 << 20
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass
class LanguageModel:
    """An n-gram language model stored under ``path``.

    Each n-gram's row starts with its count. Below the highest order, this is the continuation count
    (the number of distinct preceding words), and the row also holds context statistics: the total
    count of the n-gram's one-token extensions and how many of them have a count of 1, 2 and 3+.
    ``empty_context`` holds the same statistics for the empty context, and ``discounts[n - 1][c]``
    is the discount subtracted from an n-gram count ``c`` of 0, 1, 2 or 3+.
    """

    path: str
    order: int
    shards: int
    tokens: int = 0
    distinct_tokens: int = 0
    empty_context: list[int] = field(default_factory=list)
    discounts: list[list[float]] = field(default_factory=list)

    def __post_init__(self):
        make_table = partial(
            ShardedHashTable,
            shards=self.shards,
            max_mapped=MAX_MAPPED_SHARDS // (self.order + 1),
        )
        self._vocabulary = make_table(f"{self.path}/vocabulary", width=2)
        self._grams = {
            n: make_table(f"{self.path}/order-{n}", width=1 if n == self.order else 5)
            for n in range(1, self.order + 1)
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model saved under ``path`` by ``train_language_model``."""
        metadata = json.loads(spark.read.text(f"{path}/model").first()[0])
        return cls(**metadata | {"path": qualify_path(spark, path)})

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the log10 probability (``score``) and ``perplexity`` of each full ``text``.

        ``n_tokens`` counts the words plus the end token; ``n_known`` counts those seen in training.
        ``base_score`` is a baseline log10 probability from a unigram model with add-one smoothing.
        Null text is treated as empty and contains only the end token. A model trained on an empty
        corpus scores 0. Other columns are preserved unless they share a name with an output column,
        and an empty DataFrame returns no rows.
        """
        return with_arrow_columns(
            docs,
            self._score_texts,
            _SCORES_SCHEMA,
            to_utf8_bytes(),
            limit=_SLICE_BYTES // 2,
        )

    def _score_texts(self, texts: pa.Array) -> dict:
        sequence, positions, token_counts, frequencies = self._number_tokens(texts)
        probs = np.full(len(positions), 1 / (self.distinct_tokens + 1))
        context_stats = np.array([self.empty_context])
        for n, discounts in enumerate(map(np.array, self.discounts), start=1):
            shifted = [
                sequence[shift : len(sequence) - n + 1 + shift] for shift in range(n)
            ]
            rows = self._grams[n].lookup(hash_rows(*shifted))
            counts = rows[positions - n + 1, 0]
            totals = context_stats[:, 0]
            backoff_mass = sum(
                context_stats[:, count] * discounts[count] for count in (1, 2, 3)
            )
            discounted = counts - discounts[np.minimum(counts, 3)]
            probs = np.where(
                totals,
                (discounted + backoff_mass * probs) / np.maximum(totals, 1),
                probs,
            )
            if n < self.order:
                context_stats = rows.take(positions - n, axis=0)[:, 1:]
        base_probs = (frequencies + 1) / (self.tokens + self.distinct_tokens + 1)
        starts = sizes_to_offsets(token_counts)[:-1]
        scores = np.add.reduceat(np.log10(probs), starts)
        return {
            "n_tokens": token_counts,
            "n_known": np.add.reduceat(frequencies > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probs), starts),
            "score": scores,
            "perplexity": 10 ** (-scores / token_counts),
        }

    def _number_tokens(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Encode texts as one sequence of token IDs, left-padding each text with start tokens.
        Return the sequence, token positions, token count per text and training frequencies.
        """
        token_hashes, token_indices, token_counts = _tokenize(texts)
        token_ids, frequencies = self._vocabulary.lookup(hash_rows(token_hashes)).T
        offsets = sizes_to_offsets(token_counts + self.order - 1)
        positions = concat_ranges(offsets[:-1] + self.order - 1, token_counts)
        token_ids = downcast_unsigned(token_ids)
        sequence = np.full(offsets[-1], _START, token_ids.dtype)
        sequence[positions] = token_ids[token_indices]
        return sequence, positions, token_counts, frequencies[token_indices]

    def _count_words(
        self, plan: ShufflePlan, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", limit=_SLICE_BYTES):
            token_hashes, token_indices, _ = _tokenize(batch["text"])
            yield plan.pack(Counts([token_hashes], [np.bincount(token_indices)]))

    def _store_words(self, shard_id: int, word_counts: Counts) -> list:
        """Write a vocabulary shard, assigning its smallest IDs to its most frequent words."""
        (frequencies,) = word_counts.sums
        token_ids = np.empty(len(word_counts), np.int64)
        by_rank = np.argsort(frequencies, kind="stable")[::-1]
        token_ids[by_rank] = (
            _FIRST_WORD + shard_id + self.shards * np.arange(len(word_counts))
        )
        shard = Shard.of(
            hash_rows(*word_counts.keys), [token_ids, frequencies], np.uint64
        )
        self._vocabulary.write(shard_id, shard)
        return []

    def _count_grams(
        self, plan: ShufflePlan, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", limit=_SLICE_BYTES):
            sequence, positions, _, _ = self._number_tokens(batch["text"])
            ngrams = [sequence[positions - lag] for lag in reversed(range(self.order))]
            yield plan.pack(Counts(ngrams, [np.ones(len(positions), np.uint8)]))

    def _store_grams(
        self, plan: ShufflePlan, n: int, shard_id: int, ngrams: Counts
    ) -> Iterator[pa.RecordBatch]:
        """Write a shard and emit counts for each n-gram's suffix and prefix of ``n - 1`` tokens."""
        self._grams[n].write(
            shard_id, Shard.of(hash_rows(*ngrams.keys), ngrams.sums, np.uint32)
        )
        if n > 1:
            counts = ngrams.sums[0]
            seen, once, twice, three_plus, zeros = (
                mask.view(np.uint8)
                for mask in (
                    counts > 0,
                    counts == 1,
                    counts == 2,
                    counts > 2,
                    counts < 0,
                )
            )
            yield plan.pack(Counts(ngrams.keys[1:], [seen, *[zeros] * 4]))
            yield plan.pack(
                Counts(ngrams.keys[:-1], [zeros, counts, once, twice, three_plus])
            )

    def _summarise(self, spark: SparkSession) -> None:
        """Compute the totals and discounts from each table's histogram of counts."""

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                shard_id for batch in batches for shard_id in as_list(batch["id"])
            ):
                for n, table in {0: self._vocabulary, **self._grams}.items():
                    shard = table.shard(shard_id)
                    counts = shard.rows[:, 0 if n else 1].astype(np.int64)
                    entries = np.bincount(shard.codes, minlength=len(counts))
                    bins, bin_indices = np.unique(
                        np.minimum(counts, 5), return_inverse=True
                    )
                    sums = np.zeros((2, len(bins)), np.int64)
                    np.add.at(sums[0], bin_indices, entries)
                    np.add.at(sums[1], bin_indices, entries * counts)
                    columns = [np.full(len(bins), n), bins, *sums]
                    yield pa.record_batch(
                        columns, names=["n", "count", "entries", "total"]
                    )

        histograms = spark.range(self.shards).mapInArrow(
            compute_histograms, "n long, count long, entries long, total long"
        )
        entries, totals = np.zeros((2, self.order + 1, 6), np.int64)
        for n, count, *sums in (
            histograms.groupBy("n", "count").sum("entries", "total").collect()
        ):
            entries[n, count], totals[n, count] = sums
        self.tokens, self.distinct_tokens = int(totals[0].sum()), int(entries[0].sum())
        self.empty_context = [
            *map(int, (totals[1].sum(), *entries[1, 1:3], entries[1, 3:].sum()))
        ]
        self.discounts = [
            estimate_discounts(*histogram[1:5].tolist()) for histogram in entries[1:]
        ]


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    path: str | None = None,
    shard_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> LanguageModel:
    """Count all n-grams in each full ``text`` and save the model to the new directory ``path``.

    Training uses one shard, and one task per stage, for every ``shard_bytes`` of text. Aggregating
    counts takes one shuffle for every factor of ``fan_out`` in the shard count; ``fan_out`` does
    not affect the result.

    Null text is treated as empty, duplicate rows are each counted, and other columns are ignored.
    An empty DataFrame produces a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    path = qualify_path(spark, path or new_work_folder(spark))
    if order < 1 or exists(spark, path):
        raise ValueError("A model needs an order of at least 1 and a new folder")
    texts = docs.select(to_utf8_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    model = LanguageModel(path, order, shards=total_bytes // shard_bytes + 1)
    plan = ShufflePlan(model.shards, fan_out)

    word_counts = texts.mapInArrow(partial(model._count_words, plan), BLOCK_SCHEMA)
    stage_as_parquet(sum_by_shard(word_counts, plan, (1, 1), model._store_words))
    ngrams = texts.mapInArrow(partial(model._count_grams, plan), BLOCK_SCHEMA)
    for n in range(order, 0, -1):
        column_counts = n, model._grams[n].width
        ngrams = sum_by_shard(
            ngrams, plan, column_counts, partial(model._store_grams, plan, n)
        )
    stage_as_parquet(ngrams)

    model._summarise(spark)
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(asdict(model)))).write.text(
        f"{path}/model"
    )
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Fall back to 0.5, 1 and 1.5 if the corpus is too small or repetitive to give positive discounts.
    """
    if not (n1 and n2 and n3):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0.0, *discounts] if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct token hashes, each token's index into them, and the token count per text."""
    tokenized = TokenizedTexts(as_list(texts))
    encoded = pc.dictionary_encode(
        np.insert(tokenized.hashes, tokenized.offsets[1:], _END_HASH)
    )
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        tokenized.counts + 1,
    )
