"""Save and load model parameters and scores as small tables that any Parquet reader can open."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import SparkSession

from barwright.sources.tables import Table


def save_model(spark: SparkSession, model, path: str) -> None:
    """Overwrite the table at ``path`` with one row of the dataclass ``model``'s fields."""
    model_df = spark.createDataFrame(pa.Table.from_pylist([asdict(model)]))
    Table(spark, path).replace(model_df)


def load(spark: SparkSession, model_type: type, path: str):
    """Load the ``model_type`` instance that ``save_model`` wrote to ``path``."""
    return model_type(**Table(spark, path).read().first().asDict())
