"""Corpus input tables, each stored as a Parquet file or directory in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages`` or ``benchmark`` using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
