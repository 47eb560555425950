"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.scaling.hot_keys import HotKeys
from barwright.scaling.series import Series


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the keys, ``aggregates`` and ``median`` per group, excluding rows with a null value.

    Spark's built-in exact median holds all of a group's values in one task's memory. This finds
    the middle rows by row number instead, using a sort that can spill and splits large groups.
    """
    series = Series.of(df.where(F.col(value_col).isNotNull()), keys, [value_col], hot)
    is_middle_row = F.abs(2 * F.col("_place") - F.col("_size") - 1) <= 1
    return (
        series.with_row_number("_place", "_size")
        .select("*")
        .groupBy(*keys)
        .agg(
            *aggregates, F.avg(F.when(is_middle_row, F.col(value_col))).alias("median")
        )
    )
