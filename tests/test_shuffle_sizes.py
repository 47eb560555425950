"""Check shuffle sizes of the most expensive jobs on synthetic data, using the Spark event log."""

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pandas as pd

from barwright.models import similarity
from barwright.queries.catalog import JOBS
from tests.comparing import REFERENCE_SQL, assert_same_rows, run_sql
from tests.markets import make_bar_series, write_market
from tests.test_models import assert_peer_recall, bars_from_returns, local
from tests.test_stream_costs import event_log


def sum_shuffle_writes(log_dir: Path, unit: str) -> int:
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for metrics in task_metrics
    )


def to_wide_returns(returns: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(
        returns[:, 1:].T, columns=[f"S{n:04d}" for n in range(len(returns))]
    )


def test_similarity_search_does_not_shuffle_a_vector_per_probe(spark, tmp_path):
    returns = np.random.default_rng(0).normal(0, 0.01, size=(200, 500))
    with event_log(spark, tmp_path):
        result = local(similarity.similar_symbols(bars_from_returns(spark, returns)))
    assert_peer_recall(result, to_wide_returns(returns), recall=0.85)
    assert sum_shuffle_writes(tmp_path, "Bytes") < 16 * returns.nbytes


def test_similarity_search_has_full_recall_with_oversized_cells_and_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_MATRIX_SYMBOLS", 7)
    monkeypatch.setattr(similarity, "_TILE_SYMBOLS", 6)
    returns = np.random.default_rng(1).normal(0, 0.01, size=(40, 80))
    result = local(similarity.similar_symbols(bars_from_returns(spark, returns)))
    assert_peer_recall(result, to_wide_returns(returns), recall=1)


def test_volume_alerts_have_bounded_shuffle_records_per_trade(spark, tmp_path):
    timestamps = [
        dt.datetime(2024, 6, 3) + dt.timedelta(minutes=2 * n) for n in range(9000)
    ]
    trades = [
        (n, f"S{n % 10}", timestamp, 10.0, 1, "X", timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    bars = [bar for n in range(10) for bar in make_bar_series(f"S{n}", [10], [10 * n])]
    market = write_market(tmp_path, stock_bars=bars, trades=trades)
    with event_log(spark, tmp_path):
        result = JOBS["stream_volume_alerts"](spark, str(market)).toArrow()
    assert_same_rows(result, run_sql(REFERENCE_SQL["stream_volume_alerts"], market))
    assert result.num_rows and sum_shuffle_writes(tmp_path, "Records") < 5 * len(trades)
