"""File-based streaming sources, and a helper to replay stored feeds through them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barwright.sources.paths import exists

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ROWS_PER_FILE = 500_000


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``source_dir``."""
    return (
        _build_stream_reader(spark, files_per_batch).schema(schema).parquet(source_dir)
    )


def read_csv_file_stream(
    spark: SparkSession, root: str, files_per_batch: int
) -> DataFrame:
    """Stream the binary ``content`` of CSV files that arrive under ``root`` by rename or upload."""
    reader = (
        _build_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(root, pathGlobFilter="*.csv", recursiveFileLookup=True)


def replay_rows(
    feed: DataFrame, arrival_column: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stage a stored feed once, range-partitioned by ``arrival_column``, and stream it back."""
    spark = feed.sparkSession
    files_per_batch = math.ceil(feed.count() / num_batches / _ROWS_PER_FILE) or 1
    if not exists(spark, f"{staging_dir}/_SUCCESS"):
        feed.repartitionByRange(
            files_per_batch * num_batches, arrival_column
        ).write.parquet(staging_dir, "append")
    return read_parquet_stream(spark, staging_dir, feed.schema, files_per_batch)


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
