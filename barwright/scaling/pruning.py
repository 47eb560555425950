"""Pushdown filters that let a Parquet scan skip data that cannot match a small table.

The filters allow false positives, so the subsequent join still determines the result.
"""

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_VALUES = 200
_MAX_RANGES = 24


def build_in_filter(values_df: DataFrame, column: Column) -> Column:
    """Build an IN filter on ``column`` from the single-column ``values_df``.

    Falls back to a literal true if there are too many distinct values.
    """
    values = [value for (value,) in values_df.distinct().take(_MAX_IN_LIST_VALUES + 1)]
    return column.isin(values) if len(values) <= _MAX_IN_LIST_VALUES else F.lit(True)


def collect_time_spans(df: DataFrame, time_col: str, bucket_width: int) -> DataFrame:
    """Return the ``first`` and ``last`` value of the integer ``time_col`` per date and time bucket.

    The calendar bounds the number of spans, so they are collected to the driver. They can then
    replace ``df`` in time lookups without triggering another job.
    """
    buckets = df.groupBy(
        "date", F.floor(F.col(time_col) / bucket_width).alias("stretch")
    )
    spans = buckets.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    return df.sparkSession.createDataFrame(spans.toArrow(), spans.schema)


def build_time_range_filter(
    spans_df: DataFrame, time_col: str, reach: int = 0
) -> Column:
    """Build a range filter on ``time_col`` that covers the spans from ``collect_time_spans``.

    The end of each span is extended by ``reach``. The spans are then merged into at most
    ``_MAX_RANGES`` ranges, split at the widest gaps.
    """
    spans = sorted((span.first, span.last + reach) for span in spans_df.collect())
    gap_indices = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    bounds = sorted({0, *gap_indices[: _MAX_RANGES - 1], len(spans)})
    ranges = (
        F.col(time_col).between(spans[a][0], spans[b - 1][1])
        for a, b in pairwise(bounds)
    )
    return reduce(operator.or_, ranges, F.lit(False))
