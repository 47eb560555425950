"""Input tables, stored in a data directory as one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import TABLE_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to avoid an inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
