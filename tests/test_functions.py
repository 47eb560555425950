import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.functions.frames import symbol_window, trailing_mean
from barwright.functions.rounding import round_half_up
from barwright.functions.times import (
    explode_periods,
    interval_start,
    microseconds_between,
)
from tests.comparing import collect_column
from tests.markets import frame, make_bar_series


def round_all(spark, values, decimals):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    return collect_column(
        df.select(round_half_up(F.col("x"), decimals).alias("x")), "x"
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, -1.005, 2.675, 0.125, 1.0049996, 1.0049994, None]
    assert round_all(spark, values, 2) == [1.01, -1.01, 2.68, 0.13, 1.01, 1.0, None]
    assert round_all(spark, [0.5, 2.5, -0.5, 4799185100.5], 0) == [1, 3, -1, 4799185101]


def test_small_negative_value_rounds_to_positive_zero(spark):
    assert math.copysign(1, round_all(spark, [-1e-5], 2)[0]) == 1


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**6), 10**6, places=5), min_size=1), st.integers(1, 4))
def test_rounding_matches_decimal_arithmetic(spark, values, decimals):
    unit = Decimal(10) ** -decimals
    expected = [float(value.quantize(unit, ROUND_HALF_UP)) for value in values]
    assert round_all(spark, list(map(float, values)), decimals) == expected


@pytest.mark.parametrize("length", [1, 14, 20, 27, 50])
def test_trailing_mean_skips_nulls_and_keeps_precision_after_outlier(spark, length):
    closes = [None, 1e18, *range(60), *[None] * 55, *range(10)]
    bars = frame(spark, "stock_bars", make_bar_series("A", closes))
    means = bars.withColumn(
        "mean", trailing_mean("close_price", length, symbol_window())
    )
    windows = (closes[max(0, end - length) : end] for end in range(1, len(closes) + 1))
    non_null_windows = (
        [close for close in window if close is not None] for window in windows
    )
    expected = [
        sum(values) / len(values) if values else math.nan for values in non_null_windows
    ]
    actual = collect_column(means.orderBy("date"), "mean")
    assert [mean is None for mean in actual] == list(map(math.isnan, expected))
    np.testing.assert_allclose(np.array(actual, float), expected, rtol=1e-12)


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="at least one row"):
        trailing_mean("close_price", 0, symbol_window())
    with pytest.raises(ValueError, match="fortnight"):
        explode_periods("fortnight")


def test_exchange_times_ignore_daylight_saving(strained_spark):
    timestamps = strained_spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 01:00:00' AS early,"
        " TIMESTAMP_NTZ '2024-03-10 02:34:59.999999' AS late"
    )
    start, elapsed = timestamps.select(
        interval_start("late", 5), microseconds_between(F.col("early"), F.col("late"))
    ).first()
    assert (start, elapsed) == (dt.datetime(2024, 3, 10, 2, 30), 95 * 60 * 10**6 - 1)
