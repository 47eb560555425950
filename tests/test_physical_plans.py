"""Test the physical plan properties that determine performance at scale."""

import re
from unittest.mock import Mock

import pytest

from barwright.operators.charts import Charts
from barwright.operators.cleaning import closing_bars
from barwright.operators.indicators import feature_table
from barwright.plans import feature_runs
from barwright.queries.catalog import JOBS
from barwright.queries.inputs import read_stored_bars
from barwright.scaling import series
from barwright.scaling.hot_keys import find_hot_keys
from barwright.sources.folders import list_files, scan_lines
from tests.comparing import settings
from tests.markets import write_landing_files


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "moving_averages",
        "returns_volatility",
        "rsi",
        "volume_spikes",
        "volatility_bands",
        "rolling_year_range",
        "resample_bars",
        "ema_macd",
        "wilder_rsi",
        "garch_volatility",
        "ma_crossovers",
        "crossover_strategy_returns",
        "rsi_episodes",
        "spike_forward_returns",
        "max_drawdown",
        "price_outliers",
        "flat_runs",
        "daily_bars",
        "intraday_bars",
        "trade_moving_averages",
        "trade_outliers",
    ],
)
def test_cleaning_windows_and_ordering_share_one_shuffle(
    spark, sample_market, plan_of, name
):
    plan = plan_of(JOBS[name](spark, str(sample_market)))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "SinglePartition" not in plan and not count_plan_nodes(
        plan, "BatchEvalPython"
    )


def test_table_bucketed_by_symbol_avoids_shuffle(
    spark, sample_market, tmp_path, plan_of
):
    writer = read_stored_bars(spark, sample_market).write.bucketBy(4, "symbol")
    writer.saveAsTable("bucketed_bars", path=str(tmp_path / "bars"))
    assert not count_plan_nodes(
        plan_of(feature_table(closing_bars(spark.table("bucketed_bars")))), "Exchange"
    )


def test_chart_scan_pushes_down_filters_and_prunes_columns(
    spark, sample_market, plan_of
):
    charts = Charts.for_symbol(
        read_stored_bars(spark, sample_market), "A", "2021-01-04", "2021-06-30"
    )
    plan = plan_of(charts.volume_view())
    for pushed_filter in (
        "EqualTo(symbol,A)",
        "(date,2021-01-04)",
        "(date,2021-06-30)",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<symbol:string,date:date,volume:bigint>" in plan


def test_requested_charts_shuffle_inputs_but_not_output(spark, sample_market, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(JOBS["rsi_view"](spark, str(sample_market)))
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Sort")) == (
        2,
        3,
    )


def test_top_movers_applies_window_group_limit_before_shuffle(
    spark, sample_market, plan_of
):
    assert (
        count_plan_nodes(
            plan_of(JOBS["top_movers"](spark, str(sample_market))), "WindowGroupLimit"
        )
        == 2
    )


def test_dashboard_charts_share_one_scan_of_filtered_bars(
    spark, sample_market, plan_of
):
    plan = plan_of(JOBS["dashboard_refresh"](spark, str(sample_market)))
    assert count_plan_nodes(plan, "Scan parquet") == 1 and "EqualTo(symbol" not in plan
    assert "rangepartitioning(symbol" not in plan


def test_feature_run_detects_hot_keys_once(spark, sample_market, monkeypatch):
    spy = Mock(wraps=find_hot_keys)
    for module in (feature_runs, series):
        monkeypatch.setattr(module, "find_hot_keys", spy)
    JOBS["feature_batch_run"](spark, str(sample_market))
    assert spy.call_count == 1


def test_regular_landing_files_use_native_text_scan(spark, tmp_path, plan_of):
    root = write_landing_files(tmp_path, {"one/A.csv": ["A"], "two/B.csv": ["B"]})
    plan = plan_of(scan_lines(list_files(spark, root), root))
    assert (
        count_plan_nodes(plan, "Scan text") == 1
        and "Arrow" not in plan
        and "Python" not in plan
    )
