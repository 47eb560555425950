"""Sparse vectors of daily returns, indexed by day, for jobs that compare symbols."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.indicators import clip
from barwright.operators.indicators import daily_returns

# Unit errors produce returns of thousands of percent, which would dominate any dot product.
RETURN_LIMIT = 0.2

_MAX_CHUNK_CELLS = 4_000_000


def return_vectors(returns: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Collect each key's returns into parallel ``days`` (days since epoch) and ``returns`` arrays.

    Each key has at most one return per day, so array size is bounded by the date range.
    """
    value = F.col("daily_return")
    entry = F.when(value.isNotNull(), F.struct(F.unix_date("date").alias("day"), value))
    return (
        returns.groupBy(*keys)
        .agg(F.collect_list(entry).alias("entries"))
        .select(
            *keys,
            F.col("entries.day").alias("days"),
            F.col("entries.daily_return").alias("returns"),
        )
    )


def clipped_return_vectors(bars: DataFrame) -> DataFrame:
    """Build each symbol's return vector, with values clipped to +/- ``RETURN_LIMIT``."""
    clipped = clip(F.col("daily_return"), RETURN_LIMIT)
    return return_vectors(daily_returns(bars).withColumn("daily_return", clipped))


def collect_distinct_days(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days to the driver; at most one value per calendar day."""
    days = vectors.select(F.explode("days")).distinct().collect()
    return np.sort(np.array([day for (day,) in days], dtype=np.int32))


def local_distinct_days(*pdfs: pd.DataFrame) -> np.ndarray:
    """Return the sorted distinct days across the vectors in a task's pandas DataFrames."""
    return np.unique(np.concatenate([days for pdf in pdfs for days in pdf["days"]]))


def iter_chunks(
    batches: Iterable[pd.DataFrame], num_cols: int
) -> Iterator[pd.DataFrame]:
    """Split batches into chunks to limit the size of a dense matrix with ``num_cols`` columns."""
    chunk_size = max(1, _MAX_CHUNK_CELLS // max(num_cols, 1))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.iloc[start : start + chunk_size]


def to_dense_matrix(
    vectors: pd.DataFrame, days: np.ndarray, absent: float = 0.0
) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per day in sorted ``days``."""
    matrix = np.full((len(vectors), len(days)), absent)
    for row, vector_days, returns in zip(matrix, vectors["days"], vectors["returns"]):
        row[np.searchsorted(days, vector_days)] = returns
    return matrix
