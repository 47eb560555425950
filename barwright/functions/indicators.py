"""Unrounded technical indicator formulas shared by batch, chart and streaming jobs."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barwright.functions.frames import trailing_window

# Market conventions: trading sessions per year and the RSI thresholds for the neutral zone.
SESSIONS_PER_YEAR = 252
OVERSOLD = 30
OVERBOUGHT = 70


def previous_close(window: WindowSpec) -> Column:
    """Return the previous row's close price, or null for the first row of a partition."""
    return F.lag("close_price").over(window)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is zero."""
    return F.try_divide(value - base, base) * 100


def daily_return_pct(window: WindowSpec) -> Column:
    """Return the percent change from the previous close."""
    return percent_change(F.col("close_price"), previous_close(window))


def close_change(window: WindowSpec) -> Column:
    """Return the close price minus the previous close."""
    return F.col("close_price") - previous_close(window)


def simple_rsi(change: Column, period: int, window: WindowSpec) -> Column:
    """Compute the Relative Strength Index from unsmoothed sums of the last ``period`` changes.

    Returns 100 if the frame has no losses, even if prices are flat, and null if ``change`` is null.
    """
    frame = trailing_window(window, period)
    gains = F.sum(F.greatest(change, F.lit(0.0))).over(frame)
    losses = F.sum(F.greatest(-change, F.lit(0.0))).over(frame)
    rsi = 100 - 100 / (1 + F.try_divide(gains, losses))
    return F.when(change.isNotNull(), F.coalesce(rsi, F.lit(100.0)))


def rsi_zone(rsi: Column, low: float = OVERSOLD, high: float = OVERBOUGHT) -> Column:
    """Classify RSI as ``overbought`` (> ``high``), ``oversold`` (< ``low``) or ``neutral``."""
    return (
        F.when(rsi > high, "overbought")
        .when(rsi < low, "oversold")
        .otherwise("neutral")
    )


def annualise_volatility(
    stddev: Column, periods_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Annualise the standard deviation of per-period returns."""
    return stddev * math.sqrt(periods_per_year)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
