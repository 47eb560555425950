"""Test recursive indicators against a sequential reference on a series spanning many Arrow batches."""

import math
from itertools import accumulate

import numpy as np
import pytest

from barwright.operators.smoothing import ema_macd, wilder_rsi
from tests.markets import frame, make_bar_series

CLOSES = np.array(
    [50 + math.sin(day * day) + math.sin(day / 50) for day in range(12_000)]
)


def reference_ema(values, alpha: float) -> np.ndarray:
    return np.array(
        list(accumulate(values, lambda ema, value: ema + alpha * (value - ema)))
    )


@pytest.fixture(scope="module")
def values_of(strained_spark):
    bars_df = frame(
        strained_spark,
        "stock_bars",
        make_bar_series("LONG", CLOSES) + make_bar_series("B", range(1, 30)),
    )

    def compute_indicator(indicator) -> np.ndarray:
        arrow_table = (
            indicator(bars_df).where("symbol = 'LONG'").toArrow().sort_by("date")
        )
        return np.array(arrow_table.columns[2:])

    return compute_indicator


def test_ema_macd_matches_reference_implementation(values_of):
    fast_ema = reference_ema(CLOSES, 2 / 13)
    slow_ema = reference_ema(CLOSES, 2 / 27)
    expected = [
        fast_ema,
        slow_ema,
        fast_ema - slow_ema,
        reference_ema(fast_ema - slow_ema, 2 / 10),
    ]
    np.testing.assert_allclose(values_of(ema_macd), expected, rtol=0, atol=1e-10)


def test_wilder_rsi_matches_reference_implementation(values_of):
    gains_and_losses = (np.maximum(sign * np.diff(CLOSES), 0) for sign in (1, -1))
    avg_gain, avg_loss = (
        reference_ema([changes[:14].mean(), *changes[14:]], 1 / 14)
        for changes in gains_and_losses
    )
    expected = [avg_gain, avg_loss, 100 * avg_gain / (avg_gain + avg_loss)]
    np.testing.assert_allclose(values_of(wilder_rsi), expected, rtol=0, atol=1e-10)
