"""Deterministic rounding for output values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GUARD_SCALE = 1e4
_ONE_PLUS_EPSILON = math.nextafter(1.0, 2.0)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round with four guard digits first, then to ``decimals`` with ties away from zero.

    A mean of cent prices often falls on a half cent, with floating-point error that depends on
    summation order. The first step removes that error, so results are independent of
    partitioning. ``rint`` rounds half to even, so values are multiplied by one plus epsilon to
    break ties away from zero. Unlike ``round``, this does not allocate a decimal per row.
    """
    scale = 10.0**decimals
    pre_rounded = F.rint(value * scale * _GUARD_SCALE) / _GUARD_SCALE
    # Tiny negative values round to -0.0; adding zero normalises them to 0.0.
    return F.rint(pre_rounded * _ONE_PLUS_EPSILON) / scale + 0.0
