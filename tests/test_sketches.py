"""Test approximate aggregations against exact results."""

import math

import numpy as np

from barwright.operators.sketches import most_traded
from barwright.queries.catalog import JOBS
from barwright.queries.inputs_sql import INDICATORS_CTE, VALID_TRADES_CTE
from tests.comparing import run_sql


def query_exact_values(query: str, data_dir) -> dict:
    """Run the query and return each row's last column, keyed by its remaining columns."""
    rows = (tuple(row.values()) for row in run_sql(query, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_return_quantiles_are_within_rank_error_tolerance(session_and_market):
    returns_by_group = query_exact_values(
        f"""WITH {INDICATORS_CTE}
        SELECT sector, year, list(100 * ret) FROM (
            SELECT coalesce(sector, 'unknown') AS sector, year(date) AS year, ret
            FROM moves LEFT JOIN listings USING (symbol) WHERE ret IS NOT NULL
        ) GROUP BY year, ROLLUP (sector)""",
        session_and_market[1],
    )
    rows = JOBS["approx_return_quantiles"](*session_and_market).collect()
    assert len(rows) == len({row[:3] for row in rows}) == 5 * len(returns_by_group)
    for sector, year, percentile, count, estimate in rows:
        values = np.sort(returns_by_group[sector, year])
        min_rank = max(math.floor((percentile / 100 - 0.001) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * count) + 1, count)
        assert count == len(values)
        assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def test_active_symbol_counts_are_within_five_percent(session_and_market):
    exact_counts = query_exact_values(
        f"""WITH {VALID_TRADES_CTE}
        SELECT venue, period, date_trunc(period, date)::DATE, count(DISTINCT symbol)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM valid) GROUP BY ALL""",
        session_and_market[1],
    )
    rows = JOBS["approx_active_symbols"](*session_and_market).collect()
    assert {row[:3] for row in rows} == exact_counts.keys()
    for row in rows:
        assert (
            abs(row.active_symbols - exact_counts[row[:3]])
            <= 0.05 * exact_counts[row[:3]]
        )


def test_most_traded_matches_exact_top_k_within_tolerance(session_and_market):
    exact_counts = query_exact_values(
        f"""WITH {VALID_TRADES_CTE}
        SELECT date_trunc('week', date)::DATE, symbol, count(*) FROM valid GROUP BY ALL""",
        session_and_market[1],
    )
    rows = sorted(JOBS["approx_most_traded"](*session_and_market).collect())
    for week in {week for week, _ in exact_counts}:
        counts_by_symbol = {
            symbol: count
            for (trade_week, symbol), count in exact_counts.items()
            if trade_week == week
        }
        top_rows, total = [row for row in rows if row.week == week], sum(
            counts_by_symbol.values()
        )
        assert [row.rank for row in top_rows] == list(
            range(1, min(20, len(counts_by_symbol)) + 1)
        )
        assert top_rows == sorted(
            top_rows, key=lambda row: (-row.trade_count, row.symbol)
        )
        for row in top_rows:
            assert row.week_trades == total
            assert (
                abs(row.trade_count - counts_by_symbol.pop(row.symbol))
                <= 0.0005 * total
            )
        assert (
            max(counts_by_symbol.values(), default=0)
            <= top_rows[-1].trade_count + 0.0005 * total
        )


def test_most_traded_finds_top_k_in_high_cardinality_near_uniform_data(spark):
    trades_df = spark.range(100_001).selectExpr(
        "id as trade_id",
        "format_string('S%05d', 49999 - id % 50000) as symbol",
        "timestamp_ntz '2024-01-03 10:00:00' as traded_at",
        "1d as price",
        "1L as shares",
    )
    top_rows = [tuple(row[1:]) for row in sorted(most_traded(trades_df).collect())]
    expected_ties = [(n + 2, f"S{n:05d}", 2, 100_001) for n in range(19)]
    assert top_rows == [(1, "S49999", 3, 100_001), *expected_ties]
