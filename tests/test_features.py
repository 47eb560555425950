"""Test features against hand-computed values, including cases that differ from textbook formulas."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.operators import features
from barwright.operators.charts import Charts, compare_symbols
from barwright.plans.dashboard import dashboard_refresh
from barwright.queries.catalog import JOBS
from tests.comparing import collect_column, collect_row_counts
from tests.markets import frame, make_bar_series, weekdays

BASIC = make_bar_series("BASIC", [100, 110, 99, 99, 108.9], [100, 100, 100, 100, 600])
LONG = make_bar_series(
    "LONG",
    [100 + row + 3 * (row % 2 == 0) for row in range(1, 61)],
    [5000 if row == 25 else 1000 + 10 * row for row in range(1, 61)],
)
DAYS = weekdays(60)


@pytest.fixture
def bars(spark):
    return lambda *series: frame(
        spark, "stock_bars", [row for rows in series for row in rows]
    )


def test_core_features_on_short_series(bars):
    df = bars(BASIC)
    assert tuple(features.price_summary(df).first()) == ("BASIC", 103.38, 99, 110, 5)
    assert collect_column(features.moving_averages(df), "ma_50") == [
        100,
        105,
        103,
        102,
        103.38,
    ]
    returns = features.returns_volatility(df)
    assert collect_column(returns, "daily_return_pct") == [10, -10, 0, 10]
    assert collect_column(returns, "volatility_20d") == [None, 14.1421, 10, 9.5743]
    assert collect_column(features.rsi(df), "rsi_14") == [100, 47.62, 47.62, 64.4]
    assert list(collect_row_counts(features.volume_spikes(df))) == [
        ("BASIC", DAYS[4], 600, 200, 3)
    ]


def test_rolling_windows_drop_oldest_row_at_frame_boundary(bars):
    df = bars(LONG)
    averages = features.moving_averages(df).collect()
    assert [
        (averages[row - 1].ma_20, averages[row - 1].ma_50) for row in (20, 21, 50, 51)
    ] == [
        (112, 112),
        (113, 112.43),
        (142, 127),
        (143, 128),
    ]
    volatility = collect_column(features.returns_volatility(df), "volatility_20d")
    assert volatility[18:21] == [2.7846, 2.777, 2.7432]
    charts = Charts.for_symbol(df, "LONG")
    assert [row[2:] for row in charts.rsi_view().collect()[12:14]] == [
        (70, "neutral"),
        (66.67, "neutral"),
    ]
    assert collect_column(charts.volume_view(), "avg_vol_30d")[53:55] == [1520, 1405]
    assert tuple(compare_symbols(df).first()) == ("LONG", 132, 163, 101, 82050, 37.69)


def test_indicators_reset_at_period_start(bars):
    view = Charts.for_symbol(bars(BASIC), "BASIC", start=DAYS[2]).price_view()
    assert collect_column(view, "ma_20") == [99, 99, 102.3]
    assert features.volume_spikes(bars(BASIC), after=DAYS[2]).isEmpty()
    assert (
        Charts.for_symbol(bars(BASIC), "BASIC", DAYS[3], DAYS[1]).price_view().isEmpty()
    )


def test_null_close_row_is_kept_in_averages_and_dropped_from_returns(bars):
    df = bars(make_bar_series("HOLE", [10, None, 12, 15]))
    assert collect_column(features.moving_averages(df), "ma_20") == [10, 10, 11, 12.33]
    assert collect_column(features.returns_volatility(df), "daily_return_pct") == [25]


def test_day_after_zero_close_has_price_change_but_no_return(bars):
    df = bars(make_bar_series("ZERO", [10, 0, 5]))
    assert collect_column(features.returns_volatility(df), "daily_return_pct") == [-100]
    assert collect_column(features.rsi(df), "rsi_14") == [0, 33.33]


def test_rsi_is_100_for_flat_series(bars):
    assert collect_column(
        features.rsi(bars(make_bar_series("FLAT", [50, 50, 50]))), "rsi_14"
    ) == [100, 100]


def test_loss_that_rounds_to_zero_is_labeled_up(bars):
    view = Charts.for_symbol(
        bars(make_bar_series("TINY", [100, 99.9999])), "TINY"
    ).volatility_view()
    assert view.first()[1:] == (0, None, "up")


@pytest.mark.parametrize(
    ("volumes", "last_row", "in_ranking"),
    [
        ([499, 499, 2002], (1000, 2, False), True),
        ([500, 500, 2000], (1000, 2, False), False),
        ([1, 1, 5], (2, 2.14, True), True),
        ([0, 0, 0], (0, None, False), False),
    ],
)
def test_spike_flag_uses_rounded_ratio_and_ranking_uses_exact_ratio(
    bars, volumes, last_row, in_ranking
):
    df = bars(make_bar_series("A", [1, 1, 1], volumes))
    assert Charts.for_symbol(df, "A").volume_view().collect()[-1][2:] == last_row
    assert features.volume_spikes(df).count() == in_ranking


def test_spike_ranking_breaks_ties_by_symbol(bars):
    symbols = [f"T{index:02d}" for index in range(21)]
    df = bars(
        *(
            make_bar_series(symbol, [1, 1, 1], [1, 1, 10])
            for symbol in reversed(symbols)
        )
    )
    assert collect_column(features.volume_spikes(df), "symbol") == symbols[:20]


def test_column_names_include_window_length(bars):
    assert features.moving_averages(bars(BASIC), windows=(10,)).columns[-1] == "ma_10"
    assert collect_column(features.rsi(bars(BASIC), period=2), "rsi_2") == [
        100,
        47.62,
        0,
        100,
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.none() | st.integers(-5, 500), min_size=2, max_size=70), st.randoms()
)
def test_features_are_independent_of_row_order_other_symbols_and_future_bars(
    spark, closes, rng
):
    symbol_rows = make_bar_series("A", closes)
    midpoint = len(closes) // 2
    shuffled_rows = rng.sample(
        symbol_rows + make_bar_series("B", closes[::-1]), 2 * len(symbol_rows)
    )
    in_first_half = (F.col("symbol") == "A") & (
        F.col("date") < symbol_rows[midpoint][1]
    )
    for feature in (
        features.moving_averages,
        features.returns_volatility,
        features.rsi,
    ):
        expected = feature(frame(spark, "stock_bars", symbol_rows[:midpoint]))
        assert collect_row_counts(
            feature(frame(spark, "stock_bars", shuffled_rows)).where(in_first_half)
        ) == collect_row_counts(expected)


def test_dashboard_parameters_are_safe_from_sql_injection(bars):
    # This synthetic symbol would alter the query if it were interpolated into the SQL text.
    injection_symbol = "x' OR '1'='1"
    df = bars(BASIC, make_bar_series(injection_symbol, [1, 2, 3]))
    dashboard = dashboard_refresh(df, injection_symbol, DAYS[1], DAYS[2].isoformat())
    closes = dashboard.where("section = 'price' AND measure = 'close_price'").select(
        "symbol", "value"
    )
    assert set(collect_row_counts(closes)) == {
        (injection_symbol, 2),
        (injection_symbol, 3),
    }


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("moving_averages", lambda row: (row["symbol"], row["date"])),
        ("returns_volatility", lambda row: (row["symbol"], row["date"])),
        ("rsi", lambda row: (row["symbol"], row["date"])),
        ("symbol_coverage", lambda row: (row["symbol"],)),
        ("price_summary", lambda row: (row["avg_close"] and -row["avg_close"],)),
        ("compare_symbols", lambda row: (row["avg_close"] and -row["avg_close"],)),
        ("volume_spikes", lambda row: (row["vol_ratio"] and -row["vol_ratio"],)),
    ],
)
def test_reports_are_sorted_with_nulls_last(session_and_market, name, order):
    rows = JOBS[name](*session_and_market).toArrow().to_pylist()
    sort_keys = [[(value is None, value) for value in order(row)] for row in rows]
    assert sort_keys == sorted(sort_keys)
