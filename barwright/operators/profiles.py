"""Profiling queries on a raw bar table, for post-load checks and dashboard filter options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coverage() -> list[Column]:
    """Return aggregate expressions for a group's row count and earliest and latest date."""
    return [
        F.count("*").alias("rows"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
    ]


def row_count(stored: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows``."""
    return stored.agg(F.count("*").alias("total_rows"))


def date_bounds(stored: DataFrame) -> DataFrame:
    """Return a single row with the table's ``min_date`` and ``max_date``."""
    return stored.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def list_symbols(stored: DataFrame) -> DataFrame:
    """Return the distinct symbols sorted in byte order, nulls last."""
    return stored.select("symbol").distinct().orderBy(F.asc_nulls_last("symbol"))


def symbol_coverage(stored: DataFrame) -> DataFrame:
    """Return each symbol's row count and date range, sorted by symbol."""
    return stored.groupBy("symbol").agg(*coverage()).orderBy(F.asc_nulls_last("symbol"))


def table_profile(stored: DataFrame) -> DataFrame:
    """Return a single row with the row count, symbol count and date range, even for empty input."""
    return stored.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
