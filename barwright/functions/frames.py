"""Window frames for time series. Frames count rows, not days, and may be partial at the start."""

import operator
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_CHUNK_SIZE = 10


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date.

    Assumes one row per symbol and date, so each partition is bounded and fits in one task.
    """
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return a frame covering the current row and up to ``length - 1`` preceding rows."""
    if length < 1:
        raise ValueError(f"A frame needs at least one row, not {length}")
    return window.rowsBetween(1 - length, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame, keeping the ordering so other frames can share the sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_mean(column: str, length: int, window: WindowSpec) -> Column:
    """Return the mean of non-null values in the last ``length`` rows, or null if there are none.

    Spark recomputes a sliding frame's sum for every row, so long frames are built from ten-row
    partial sums shared across lengths: the 20- and 50-row means cost ten additions and seven
    lookups instead of seventy additions. Subtracting cumulative sums would be cheaper still,
    but one extreme outlier would reduce the precision of every later value.
    """
    value = F.col(column).cast("double")
    if length < 2 * _CHUNK_SIZE:
        return F.avg(value).over(trailing_window(window, length))

    sum_expr = F.sum(F.coalesce(value, F.lit(0.0)))
    sizes = {
        offset: min(_CHUNK_SIZE, length - offset)
        for offset in range(0, length, _CHUNK_SIZE)
    }
    sums = {
        size: sum_expr.over(trailing_window(window, size))
        for size in set(sizes.values())
    }
    partial_sums = (
        F.lag(sums[size], offset, 0.0).over(window) for offset, size in sizes.items()
    )
    running_count = F.count(value).over(expanding_window(window))
    # Wrap both references in lag so Spark computes the running count only once.
    count = F.lag(running_count, 0).over(window) - F.lag(running_count, length, 0).over(
        window
    )
    return F.try_divide(reduce(operator.add, partial_sums), count)


def trailing_stddev(column: Column | str, length: int, window: WindowSpec) -> Column:
    """Return the sample standard deviation of the last ``length`` rows.

    The result is null if the frame has fewer than two non-null values.
    """
    return F.stddev_samp(column).over(trailing_window(window, length))


def sorted_values(column: str, frame: WindowSpec) -> Column:
    """Collect the non-null values of a small frame into a sorted array."""
    return F.sort_array(F.collect_list(column).over(frame))


def sorted_array_median(column: str) -> Column:
    """Return the median of a ``sorted_values`` array, averaging the middle two for even sizes."""
    array, count = F.col(column), F.size(column)
    return (array[F.shiftright(count - 1, 1)] + array[F.shiftright(count, 1)]) / 2
