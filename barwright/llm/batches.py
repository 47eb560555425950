"""Helpers for processing text in size-bounded Arrow batches on Python workers."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import split_by_weight
from barwright.llm.columns import temp_column_name

SLICE_BYTES = 1 << 20
_ROW_BYTES = 128


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary so invalid UTF-8 can pass through Arrow. Nulls become empty bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow string or binary column to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``columns`` total about ``limit`` bytes per slice.

    Rows are never split, so a single large row can exceed the limit.
    """
    for batch in batches:
        for start, end in split_by_weight(
            sum(_estimate_row_bytes(batch[name]) for name in columns), limit
        ):
            yield batch.slice(start, end - start)
    release_memory()


def with_arrow_columns(
    rows: DataFrame,
    compute_fn: Callable[..., dict[str, pa.Array | np.ndarray]],
    schema: str,
    text: Column,
    *extra_cols: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute_fn`` receives size-bounded slices of ``text`` and ``extra_cols`` as Arrow arrays and
    returns the new columns keyed by name. All other columns stay in the JVM.
    """

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in split_by_weight(
                _estimate_row_bytes(batch.field(0)), limit
            ):
                columns = compute_fn(*batch.slice(start, end - start).flatten())
                yield pa.record_batch(columns).to_struct_array()
        release_memory()

    inputs = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate([text, *extra_cols]))
    )
    struct_col = temp_column_name()
    output_cols = {
        name: F.col(struct_col)[name] for name in compute_udf.returnType.names
    }
    # Mark the UDF nondeterministic so a filter on an output column does not evaluate it twice.
    udf_result = compute_udf.asNondeterministic()(inputs)
    return (
        rows.withColumn(struct_col, udf_result)
        .withColumns(output_cols)
        .drop(struct_col)
    )


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark pools idle Python workers and reuses them in turn. Their allocators retain freed memory,
    so in a multi-operator pipeline every worker would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
