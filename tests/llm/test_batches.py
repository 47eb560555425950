"""Tests for Python worker memory usage during and after a task. All texts are synthetic."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from barwright.llm import batches, language_id


def test_task_releases_memory_after_last_slice(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    original_release = batches.release_memory
    monkeypatch.setattr(
        batches, "release_memory", lambda: (original_release(), release_count.add(1))
    )
    docs = spark.range(6, numPartitions=3).withColumn("text", F.lit("some words"))

    def compute_sizes(texts: pa.Array) -> dict:
        return {"size": pc.binary_length(texts)}

    rows = batches.with_arrow_columns(
        docs, compute_sizes, "size int", batches.to_utf8_bytes()
    ).collect()
    assert [row.size for row in rows] == [10] * 6 and release_count.value == 3
    assert (
        len(list(batches.split_batches([pa.record_batch({"text": ["a"]})], "text")))
        == 1
    )
    assert release_count.value == 4


def test_language_identification_respects_slice_size_limit(spark, monkeypatch):
    labelled_docs = spark.createDataFrame(
        [("some words", "en")], "text string, lang string"
    )
    model = language_id.train_language_identifier(
        labelled_docs, buckets=64, steps_per_language=1
    )
    oversized_count = spark.sparkContext.accumulator(0)
    original_words = language_id._words
    max_bytes = 1.1 * batches.SLICE_BYTES

    def words_spy(texts: list[bytes]):
        oversized_count.add(sum(map(len, texts)) > max_bytes)
        return original_words(texts)

    monkeypatch.setattr(language_id, "_words", words_spy)
    docs = spark.range(300, numPartitions=1).withColumn(
        "text", F.lit("some words " * 1000)
    )
    assert model.predict(docs).where("lang_pred = 'en'").count() == 300
    assert oversized_count.value == 0
