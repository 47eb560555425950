"""Expressions for dates and exchange-local timestamps, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = datetime.date | str

MICROSECONDS_PER_SECOND = 1_000_000


def day(value: DateLike | Column | None) -> Column:
    """Convert a parameter to a date column so it is never interpolated into SQL text."""
    return F.lit(value).cast("date")


def in_period(start: DateLike | Column | None, end: DateLike | Column | None) -> Column:
    """Check whether ``date`` is between ``start`` and ``end`` inclusive. A null bound is open."""
    date = F.col("date")
    lower = day(start)
    upper = day(end)
    return (
        date.isNotNull()
        & (lower.isNull() | (date >= lower))
        & (upper.isNull() | (date <= upper))
    )


def in_requested_period() -> Column:
    """Check whether ``date`` is between the row's ``start_date`` and ``end_date``."""
    return in_period(F.col("start_date"), F.col("end_date"))


def explode_periods(*periods: str) -> Column:
    """Explode ``date`` into one row of ``period`` and ``period_start`` per requested period.

    Supported periods are ``day``, ``week`` (starting Monday), ``month``, ``quarter`` and ``year``.
    """
    unknown = set(periods) - {"day", "week", "month", "quarter", "year"}
    if unknown:
        raise ValueError(f"Unknown periods: {sorted(unknown)}")

    def build_period_struct(period: str) -> Column:
        start = F.col("date") if period == "day" else F.trunc("date", period)
        return F.struct(F.lit(period).alias("period"), start.alias("period_start"))

    return F.inline(F.array(*map(build_period_struct, periods)))


def interval_start(timestamp_col: str, minutes: int) -> Column:
    """Floor a timestamp to an interval of ``minutes``, aligned to midnight."""
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    return midnight + F.expr("INTERVAL 1 MINUTE") * (
        minute_of_day - minute_of_day % minutes
    )


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function(
        "div", end - start, F.lit(datetime.timedelta(microseconds=1))
    )


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert to epoch microseconds in exchange-local time, which support Parquet data skipping."""
    epoch = day(datetime.date(1970, 1, 1)).cast("timestamp_ntz")
    return microseconds_between(epoch, F.col(timestamp_col))
