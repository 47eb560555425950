"""Test signal, market, calendar and trade jobs on small synthetic inputs with hand-computed results."""

import datetime as dt
import math
from itertools import accumulate

import pytest

from barwright.queries.catalog import JOBS
from tests.markets import make_bar_series, weekdays, write_market

D = weekdays(70)


def at(day: int, time_of_day: str) -> dt.datetime:
    return dt.datetime.combine(D[day], dt.time.fromisoformat(time_of_day))


def make_bars(symbol: str, closes_by_day: dict[int, float]) -> list[tuple]:
    return [
        (symbol, D[day], *[float(close)] * 4, 100)
        for day, close in closes_by_day.items()
    ]


def make_listing(symbol: str, delisted_on: dt.date | None = None) -> tuple:
    return symbol, f"{symbol} Ltd", "Tech", "T1", None, delisted_on


def make_trade(
    trade_id: int, traded_at: dt.datetime, price: float, shares: int = 100
) -> tuple:
    return trade_id, "A", traded_at, float(price), shares, "X", at(9, "00:00")


def renames(*changes: tuple[str, str, int]) -> list[tuple]:
    return [
        (
            action_id,
            old_symbol,
            "rename",
            D[day],
            None,
            None,
            new_symbol,
            at(0, "00:00"),
        )
        for action_id, (old_symbol, new_symbol, day) in enumerate(changes)
    ]


def make_download(frame_id: int, closes: list[float]) -> tuple:
    header = [[name] for name in ("Open", "High", "Low", "Close", "Volume")]
    quotes = [
        {"date": day, "cells": [close] * 4 + [1.0]} for day, close in zip(D, closes)
    ]
    return frame_id, "A", at(frame_id + 5, "12:00"), header, quotes


def following(symbol: str, beta: float, alpha: float = 0.0) -> list[tuple]:
    """Build bars with the given beta and alpha against market returns alternating between +1% and -1%."""
    returns = [alpha + beta * market_return for market_return in [0.01, -0.01] * 32]
    return make_bar_series(
        symbol, list(accumulate(returns, lambda close, r: close * (1 + r), initial=100))
    )


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its rows, ignoring order."""

    def assert_job_output(name: str, tables: dict, expected: list[tuple]):
        result_df = JOBS[name](spark, str(write_market(tmp_path, **tables)))
        actual = [tuple(row) for row in result_df.collect()]
        assert len(actual) == len(expected), actual
        for row in expected:
            approx_values = (
                pytest.approx(v, abs=1e-9) if type(v) in (int, float) else v
                for v in row
            )
            assert tuple(approx_values) in actual

    return assert_job_output


CROSSOVER_INPUTS = {"stock_bars": make_bar_series("A", [10] * 20 + [31, 1, 1, 1, 40])}
SIGNAL_EXAMPLES = {
    "ma_crossovers": (
        CROSSOVER_INPUTS,
        [("A", D[23], "death", 1, 9.7, 9.75), ("A", D[24], "golden", 40, 11.2, 10.96)],
    ),
    "crossover_strategy_returns": (CROSSOVER_INPUTS, [("A", 25, 3, 1, 1 / 31, 4)]),
    "rsi_episodes": (
        {"stock_bars": make_bar_series("A", [10, 11, 12, 10, 4, 2])},
        [
            ("A", D[1], D[2], "overbought", 2, 100, False),
            ("A", D[4], D[5], "oversold", 2, 16.67, True),
        ],
    ),
    "spike_forward_returns": (
        {
            "stock_bars": make_bar_series(
                "A", [10, 10, 10, 20, 22, 20, 20, 20, 10], [1, 1, 1, 9] + [1] * 5
            )
        },
        [("A", D[3], 3, 100, 10, -50, None)],
    ),
    "max_drawdown": (
        {
            "stock_bars": make_bar_series("A", [10, 20, 20, 15, 5, 20])
            + make_bar_series("B", [1, 2])
        },
        [("A", 75, D[1], D[4], D[5]), ("B", 0, None, None, None)],
    ),
}

SMALL_MARKET_INPUTS = {
    "stock_bars": make_bar_series("A", [10, 11, 11])
    + make_bar_series("B", [10, 8, 10])
    + make_bar_series("C", [10, 10]),
    "listings": [make_listing("A"), make_listing("B")],
    "watchlists": [(1, "A", None, None), (1, "B", D[1], None), (1, "B", D[2], None)],
}
CORRELATED_MARKET_INPUTS = {
    "stock_bars": following("A", 0.5)
    + following("B", 1)
    + following("C", 2, alpha=0.001),
    "listings": [make_listing("A"), make_listing("B"), make_listing("N")],
    "watchlists": [
        *((1, symbol, D[11], None) for symbol in "ACNU"),
        (1, "B", D[66], None),
    ],
}
TECH_VOLATILITY = (10 + 45) / 2 / math.sqrt(2) * math.sqrt(252)
MARKET_EXAMPLES = {
    "market_breadth": (
        SMALL_MARKET_INPUTS,
        [(D[0], 3, 0, 0, 0, 0, 0), (D[1], 3, 1, 1, 1, 1, 0), (D[2], 2, 1, 0, 1, 2, 1)],
    ),
    "top_movers": (
        SMALL_MARKET_INPUTS,
        [
            (D[1], "gainer", 1, "A", 11, 10),
            (D[1], "loser", 1, "B", 8, -20),
            (D[2], "gainer", 1, "B", 10, 25),
        ],
    ),
    "latest_screener": (
        SMALL_MARKET_INPUTS,
        [
            ("A", "A Ltd", "Tech", D[2], 11, 10.67, 100, "overbought", 1),
            ("B", "B Ltd", "Tech", D[2], 10, 9.33, 50, "neutral", 2),
            ("C", None, None, D[1], 10, 10, 100, "overbought", 1),
        ],
    ),
    "rsi_quintile_returns": (
        SMALL_MARKET_INPUTS,
        [(dt.date(2024, 1, 1), 1, 1, 25, 25), (dt.date(2024, 1, 1), 3, 1, 0, 0)],
    ),
    "sector_comparison": (
        SMALL_MARKET_INPUTS,
        [
            ("sector_year", "Tech", 2024, 2, 600, TECH_VOLATILITY),
            ("sector_year", "unknown", 2024, 1, 200, None),
            ("sector", "Tech", None, 2, 600, TECH_VOLATILITY),
            ("sector", "unknown", None, 1, 200, None),
            ("market", None, None, 3, 800, TECH_VOLATILITY),
        ],
    ),
    "watchlist_index": (
        SMALL_MARKET_INPUTS,
        [(1, D[1], 2, -5, 95), (1, D[2], 2, 12.5, 106.875)],
    ),
    "select_universe": (
        SMALL_MARKET_INPUTS,
        [
            (1, *bar)
            for bar in make_bar_series("A", [10, 11, 11])
            + make_bars("B", {1: 8, 2: 10})
        ],
    ),
    "market_beta": (
        CORRELATED_MARKET_INPUTS,
        [("A", 64, 0.5, 0, 1), ("B", 64, 1, 0, 1), ("C", 64, 2, 0.001, 1)],
    ),
    "watchlist_correlations": (CORRELATED_MARKET_INPUTS, [(1, "A", "C", 54, 1)]),
    "correlation_clusters": (
        CORRELATED_MARKET_INPUTS,
        [("A", "A", 2, 1), ("B", "A", 2, 1), ("C", "C", 1, 0)],
    ),
    "missing_symbols": (
        CORRELATED_MARKET_INPUTS,
        [(1, "B", "outside_period"), (1, "N", "no_bars"), (1, "U", "unknown")],
    ),
    "symbol_lineage": (
        {
            "listings": [make_listing(symbol) for symbol in "ABCZ"],
            "corporate_actions": renames(("A", "B", 2), ("B", "C", 4)),
            "stock_bars": make_bars("A", {1: 5}) + make_bars("C", {6: 5}),
        },
        [
            ("A", "C", 2, D[1]),
            ("B", "C", 1, D[1]),
            ("C", "C", 0, D[1]),
            ("Z", "Z", 0, None),
        ],
    ),
}

CALENDAR_GAP_INPUTS = {
    "stock_bars": make_bars("A", {0: 1, 3: 2, 5: 3}) + make_bars("B", {1: 7}),
    "market_sessions": [
        (D[day], at(day, "09:30"), at(day, "16:00")) for day in range(6)
    ],
    "listings": [make_listing("A"), make_listing("B", delisted_on=D[4])],
}
CALENDAR_EXAMPLES = {
    "calendar_gaps": (
        CALENDAR_GAP_INPUTS,
        [("A", D[1], D[2], 2), ("A", D[4], D[4], 1)],
    ),
    "fill_sessions": (
        CALENDAR_GAP_INPUTS,
        [
            ("A", D[0], 1, 100, D[0], 0),
            ("A", D[1], 1, 0, D[0], 1),
            ("A", D[2], 1, 0, D[0], 2),
            ("A", D[3], 2, 100, D[3], 0),
            ("A", D[4], 2, 0, D[3], 1),
            ("A", D[5], 3, 100, D[5], 0),
            ("B", D[1], 7, 100, D[1], 0),
        ],
    ),
    "stale_symbols": (CALENDAR_GAP_INPUTS, [("B", D[1], 2, D[2], D[3])]),
}

TRADE_TIMES = [
    at(1, "09:30"),
    at(1, "09:34"),
    at(1, "09:35"),
    at(1, "16:30"),
    at(2, "10:00"),
]
TRADE_INPUTS = {
    "trades": [
        make_trade(0, TRADE_TIMES[0], 10),
        *[make_trade(1, TRADE_TIMES[1], 12)] * 2,
        make_trade(2, TRADE_TIMES[2], 9, shares=1000),
        make_trade(3, TRADE_TIMES[3], 11, shares=200),
        make_trade(4, TRADE_TIMES[4], 5.5),
        make_trade(5, TRADE_TIMES[4], 0),
    ],
    "stock_bars": make_bar_series("A", [8, 10], [100, 700]),
    "market_sessions": CALENDAR_GAP_INPUTS["market_sessions"],
    "corporate_actions": [
        (1, "A", "split", D[2], 2.0, None, None, TRADE_TIMES[0]),
        (2, "A", "dividend", D[3], None, 0.55, None, TRADE_TIMES[0]),
    ],
}
TRADE_EXAMPLES = {
    "daily_bars": (
        TRADE_INPUTS,
        [("A", D[1], 10, 12, 9, 11, 1400), ("A", D[2], *[5.5] * 4, 100)],
    ),
    "intraday_bars": (
        TRADE_INPUTS,
        [
            ("A", TRADE_TIMES[0], 10, 12, 10, 12, 200, 2, 11, 11),
            ("A", TRADE_TIMES[2], 9, 9, 9, 9, 1000, 1, 9, 11_200 / 1200),
            ("A", TRADE_TIMES[3], 11, 11, 11, 11, 200, 1, 11, 13_400 / 1400),
            ("A", TRADE_TIMES[4], 5.5, 5.5, 5.5, 5.5, 100, 1, 5.5, 5.5),
        ],
    ),
    "realized_volatility": (TRADE_INPUTS, [("A", D[1], 2, 25), ("A", D[2], 1, None)]),
    "trade_moving_averages": (
        TRADE_INPUTS,
        [
            (0, "A", TRADE_TIMES[0], 10, 10, 10, False),
            (1, "A", TRADE_TIMES[1], 12, 11, 11, False),
            (2, "A", TRADE_TIMES[2], 9, 31 / 3, 31 / 3, True),
            (3, "A", TRADE_TIMES[3], 11, 10.5, 10.5, False),
            (4, "A", TRADE_TIMES[4], 5.5, 9.5, 9.5, False),
        ],
    ),
    "trades_against_prior_bar": (
        TRADE_INPUTS,
        [
            (0, "A", 10, D[0], 8, 8, 25),
            (1, "A", 12, D[0], 8, 8, 50),
            (2, "A", 9, D[0], 8, 8, 12.5),
            (3, "A", 11, D[0], 8, 8, 37.5),
            (4, "A", 5.5, D[1], 10, 9, -45),
        ],
    ),
    "reconcile_trades_to_bars": (
        TRADE_INPUTS,
        [
            ("A", D[1], "both", 11, 10, 1400, 700, 2),
            ("A", D[2], "trades_only", 5.5, None, 100, None, None),
        ],
    ),
    "back_adjust_closes": (
        TRADE_INPUTS,
        [("A", D[1], 11, 0.45, 4.95), ("A", D[2], 5.5, 0.9, 4.95)],
    ),
}

QUALITY_EXAMPLES = {
    "trade_outliers": (
        {
            "trades": [
                make_trade(n, TRADE_TIMES[n], price)
                for n, price in enumerate([10, 20, 100, 10, 5])
            ]
        },
        [(2, "A", TRADE_TIMES[2], 100, 10, 10)],
    ),
    "flat_runs": (
        {
            "stock_bars": make_bar_series(
                "A", [1] * 4 + [2] * 5 + [1], [9, 9, 9, 9, 9, 0, None, 9, 9, 9]
            )
        },
        [("A", D[4], D[8], 2, 5, 2)],
    ),
    "vendor_restatements": (
        {
            "vendor_frames": [
                make_download(1, [20.0, 22.0, 12.0]),
                make_download(2, [10.0, 11.0, 12.0, 13.0]),
            ]
        },
        [(1, "A", 3, 2, D[1], 50)],
    ),
}
EXAMPLES = (
    SIGNAL_EXAMPLES
    | MARKET_EXAMPLES
    | CALENDAR_EXAMPLES
    | TRADE_EXAMPLES
    | QUALITY_EXAMPLES
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(check, name):
    check(name, *EXAMPLES[name])


def test_refetch_restates_downloads_and_earlier_refetches(check):
    tables = {
        "vendor_frames": [make_download(1, [20.0, 22.0, 12.0])],
        "vendor_refetches": [
            make_download(2, [20.0, 11.0]),
            make_download(3, [10.0, 11.0, 12.0]),
        ],
    }
    check(
        "vendor_restatements",
        tables,
        [(1, "A", 3, 2, D[1], 50), (2, "A", 2, 1, D[0], 50)],
    )


def test_restatements_compare_only_last_quote_for_duplicate_dates(check):
    def make_download_with_duplicates(
        frame_id: int, earlier_closes: list[float], final_closes: list[float]
    ) -> tuple:
        *metadata, quotes = make_download(frame_id, final_closes)
        return *metadata, make_download(frame_id, earlier_closes)[-1] + quotes

    tables = {
        "vendor_frames": [make_download_with_duplicates(1, [9.0, 20.0], [10.0, 20.0])],
        "vendor_refetches": [
            make_download_with_duplicates(2, [11.0, 20.0], [10.0, 10.0])
        ],
    }
    check("vendor_restatements", tables, [(1, "A", 2, 1, D[1], 50)])


def test_sample_market_has_restated_histories(spark, sample_market):
    restatements_df = JOBS["vendor_restatements"](spark, str(sample_market))
    assert not restatements_df.where("restated_rows > 5").isEmpty()


@pytest.mark.parametrize(
    ("changes", "companies"),
    [
        pytest.param(
            [("B", "C", 2), ("A", "B", 4)], {500: "BBCCCC", 10: "AAAABB"}, id="reused"
        ),
        pytest.param(
            [("A", "B", 3), ("B", "A", 3)], {500: "BBBAAA", 10: "AAABBB"}, id="swapped"
        ),
        pytest.param(
            [("A", "B", 2), ("B", "A", 4)], {10: "AABBAA", 500: "     B"}, id="returned"
        ),
    ],
)
def test_continuous_history_preserves_all_bars_and_keeps_companies_separate(
    check, changes, companies
):
    """`companies` maps each company's constant close price to its tickers, one character per day."""
    expected = [
        (tickers[-1], D[day], close, 100, ticker)
        for close, tickers in companies.items()
        for day, ticker in enumerate(tickers)
        if ticker != " "
    ]
    stored_bars = [
        (ticker, day, *[float(close)] * 4, 100) for _, day, close, _, ticker in expected
    ]
    tables = {"stock_bars": stored_bars, "corporate_actions": renames(*changes)}
    check("continuous_history", tables, expected)
