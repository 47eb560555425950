"""Helpers for joining results back to an input DataFrame without column name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_id", "text_key"]


def text_key() -> Column:
    """Hash the text. With ``doc_id``, this identifies a document despite null or duplicate ids."""
    return F.xxhash64("text").alias("text_key")


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``left_semi`` or ``left_anti`` join on ``doc_id`` and ``text_key``."""
    id_alias = temp_column_name()
    key_alias = temp_column_name()
    join_conditions = [
        F.col("doc_id").eqNullSafe(F.col(id_alias)),
        text_key() == F.col(key_alias),
    ]
    return docs.join(
        keys_df.select(*DOCUMENT_KEY).toDF(id_alias, key_alias), join_conditions, how
    )


def left_join_null_safe(
    left_df: DataFrame, right_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left-join ``right_df`` to ``left_df`` using null-safe equality.

    ``join_keys`` maps column names in ``right_df`` to expressions on ``left_df``. Non-key columns
    of ``right_df`` replace any existing columns with the same names.
    """
    prefix = temp_column_name()
    aliases = {name: f"{prefix}_{name}" for name in right_df.columns}
    value_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name not in join_keys
    }
    join_conditions = [
        key.eqNullSafe(F.col(aliases[name])) for name, key in join_keys.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, "left"
    )
    return joined_df.withColumns(value_cols).drop(*aliases.values())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().int}"
