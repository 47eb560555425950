"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage takes the Spark session,
the previous stage's output and the input table directory. All stages but the last preserve their
input columns. See each stage's operator for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import bpe
from barwright.llm.decontamination import drop_contaminated
from barwright.llm.inputs import DEFAULT_TOKENIZER, read_table
from barwright.llm.language_id import train_language_identifier
from barwright.llm.near_duplicates import drop_near_duplicates
from barwright.llm.substring_dedup import remove_repeated_passages
from barwright.llm.vocabulary import Vocabulary
from barwright.session import build_session, stage_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects.

    For example, documents with no letters are rejected.
    """
    model = train_language_identifier(docs)
    renamed_docs = _rename_passthrough_columns(docs)
    accepted = model.predict(renamed_docs).where("not rejected")
    return accepted.select(renamed_docs.columns).toDF(*docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest ID."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages found in an earlier document, and drop documents that become empty."""
    renamed_docs = _rename_passthrough_columns(docs)
    deduplicated = remove_repeated_passages(renamed_docs).where(
        "removed_words = 0 or text != ''"
    )
    if "n_chars" in docs.columns:
        updated_length = F.when(F.col("removed_words") > 0, F.length("text"))
        deduplicated = deduplicated.withColumn(
            "n_chars", F.coalesce(updated_length, "n_chars")
        )
    return deduplicated.select(renamed_docs.columns).toDF(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs and a SHA-256 digest of the decoded text."""
    vocabulary = Vocabulary(spark, DEFAULT_TOKENIZER)
    decoded = bpe.encode(docs, vocabulary, round_trip=True)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns to avoid collisions with columns that an operator adds."""
    used_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in used_columns else f"other_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
