import pytest

from barwright.operators.correlations import (
    correlation_clusters,
    watchlist_correlations,
)
from barwright.queries import market_sql
from barwright.queries.inputs import read_clean_closes
from barwright.sources.inputs import read_input
from tests.comparing import assert_same_rows, run_sql
from tests.markets import frame, make_bar_series


@pytest.mark.parametrize(
    ("job", "groups", "statement"),
    [
        (correlation_clusters, "listings", market_sql.CORRELATION_CLUSTERS),
        (watchlist_correlations, "watchlists", market_sql.WATCHLIST_CORRELATIONS),
    ],
    ids=["clusters", "watchlists"],
)
def test_splitting_groups_into_blocks_preserves_all_pairs(
    spark, sample_market, job, groups, statement
):
    bars = read_clean_closes(spark, sample_market)
    result = job(bars, read_input(spark, sample_market, groups), block_symbols=3)
    assert_same_rows(result.toArrow(), run_sql(statement, sample_market))


def test_correlation_is_null_for_constant_but_not_near_constant_returns(spark):
    noise = [1 + 1e-6 * (day % 3) for day in range(25)]
    closes = {
        "DOUBLING": [2.0**day for day in range(25)],
        "FLAT": [5] * 25,
        "STEADY": [1.5**day * factor for day, factor in enumerate(noise)],
        "WOBBLY": noise,
    }
    bars = frame(
        spark,
        "stock_bars",
        [bar for item in closes.items() for bar in make_bar_series(*item)],
    )
    watchlists = frame(
        spark, "watchlists", [(1, symbol, None, None) for symbol in closes]
    )
    correlations = {
        row[1:3]: row.correlation
        for row in watchlist_correlations(bars, watchlists).collect()
    }
    assert correlations.pop(("STEADY", "WOBBLY")) == pytest.approx(1, abs=1e-9)
    assert list(correlations.values()) == [None] * 5
