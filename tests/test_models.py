"""Test models against brute-force references, synthetic patterns and held-out data."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwright.models import (
    anomalies,
    factor,
    forecasts,
    parameters,
    regimes,
    segments,
    similarity,
)
from barwright.queries.catalog import JOBS
from barwright.queries.inputs import read_clean_closes
from barwright.sources.tables import Table
from tests.comparing import load_clean_history, collect_column
from tests.markets import frame, make_bar_series, weekdays

CUTOFF = dt.date(2024, 1, 1)


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_return_matrix(data_dir) -> pd.DataFrame:
    returns = load_clean_history(data_dir).dropna(subset="ret")
    return (
        returns.pivot(index="date", columns="symbol", values="ret")
        .clip(-0.2, 0.2)
        .fillna(0)
    )


def bars_from_returns(spark, returns: np.ndarray):
    closes = 50 * np.cumprod(1 + returns, axis=1)
    rows = [
        bar
        for index, series in enumerate(closes)
        for bar in make_bar_series(f"S{index:04d}", series)
    ]
    return frame(spark, "stock_bars", rows)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def load_labeled_examples(data_dir, horizon: int) -> pd.DataFrame:
    history = load_clean_history(data_dir)
    by_symbol = history.groupby("symbol")
    history["later_close"] = by_symbol["close_price"].shift(-horizon)
    history["later_deviation"] = by_symbol["deviation_20"].shift(-horizon)
    in_test_set = (
        (by_symbol.cumcount() >= 20)
        & history["later_close"].notna()
        & (history["date"] >= CUTOFF)
    )
    return history[in_test_set]


@pytest.mark.parametrize("stripe_cells", [factor.STRIPE_CELLS, 40_000])
def test_factor_loadings_match_dense_svd(session_and_market, stripe_cells):
    matrix = load_return_matrix(session_and_market[1])
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    result = local(
        factor.market_factor_loadings(
            read_clean_closes(*session_and_market), stripe_cells
        )
    )
    result = result.sort_values("symbol")
    assert list(result["symbol"]) == list(matrix.columns)
    assert np.allclose(
        result["loading"], components[0] * np.sign(components[0].sum()), atol=1e-7
    )
    assert np.allclose(
        result["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_flat_market_has_unit_norm_loadings_and_null_explained_share(spark):
    result = factor.market_factor_loadings(bars_from_returns(spark, np.zeros((4, 3))))
    assert [row[1:] for row in result.collect()] == [(0.5, None)] * 4


def assert_peer_recall(result: pd.DataFrame, matrix: pd.DataFrame, recall: float):
    unit_vectors = matrix.loc[:, (matrix != 0).sum() >= 60].apply(
        lambda col: col / np.linalg.norm(col)
    )
    cosines = (unit_vectors.T @ unit_vectors).mask(
        np.eye(unit_vectors.shape[1], dtype=bool), -2
    )
    top5_thresholds = cosines.apply(lambda col: col.nlargest(5).iloc[-1])
    expected = (
        cosines.stack().loc[list(zip(result["symbol"], result["peer"]))].to_numpy()
    )
    assert np.allclose(result["similarity"], expected, atol=1e-9)
    assert not result.duplicated(["symbol", "peer"]).any()
    ordered = result.sort_values(
        ["symbol", "similarity", "peer"], ascending=[True, False, True]
    )
    assert (ordered["rank"] == ordered.groupby("symbol").cumcount() + 1).all()
    assert (
        expected >= top5_thresholds[result["symbol"]].to_numpy() - 1e-12
    ).sum() >= recall * 5 * len(top5_thresholds)


def test_similarity_search_is_exact_for_small_market(session_and_market):
    result = local(JOBS["approx_similar_symbols"](*session_and_market))
    assert_peer_recall(result, load_return_matrix(session_and_market[1]), recall=1)


def test_similarity_search_has_high_recall_with_many_cells(spark, large_market):
    result = similarity.similar_symbols(
        read_clean_closes(spark, large_market), cell_symbols=15
    )
    assert_peer_recall(local(result), load_return_matrix(large_market), recall=0.85)


def test_comparison_count_grows_subquadratically(spark, monkeypatch):
    """Use synthetic markets of correlated groups, sized to produce one- and two-level trees."""
    original_search = similarity._search_cells
    comparison_counts = []

    def count_and_search(queries, candidates, count):
        cell_sizes = (
            Counter(collect_column(df.select("cell"), "cell"))
            for df in (queries, candidates)
        )
        query_counts, candidate_counts = cell_sizes
        comparison_counts[-1] += sum(
            query_counts[cell] * candidate_counts[cell] for cell in query_counts
        )
        return original_search(queries, candidates, count)

    monkeypatch.setattr(similarity, "_search_cells", count_and_search)
    for n_symbols in (512, 4096):
        rng = np.random.default_rng(n_symbols)
        group_sizes = (1, 8, 8, 128, 128)
        group_factors = (
            rng.normal(size=(n_symbols // n, 100)).repeat(n, axis=0)
            for n in group_sizes
        )
        returns = 0.005 * sum(group_factors)
        comparison_counts.append(0)
        result = local(similarity.similar_symbols(bars_from_returns(spark, returns)))
        symbols = [f"S{index:04d}" for index in range(n_symbols)]
        assert_peer_recall(
            result, pd.DataFrame(returns[:, 1:].T, columns=symbols), recall=0.85
        )
    assert comparison_counts[1] < 8**1.3 * comparison_counts[0]


def reference_garch(returns: np.ndarray, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0
    for ret in returns:
        log_likelihood = log_likelihood - 0.5 * (np.log(variance) + ret**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_match_reference_and_grid_search_likelihood(session_and_market):
    returns = (
        load_clean_history(session_and_market[1])
        .dropna(subset="ret")
        .groupby("symbol")["ret"]
    )
    pct_returns = {
        symbol: (100 * series).clip(-20, 20).to_numpy() for symbol, series in returns
    }
    alphas, betas = np.meshgrid(
        np.linspace(0, 1, 70) ** 2, 1 - np.linspace(0, 1, 70) ** 2
    )
    is_stationary = alphas + betas <= 0.999
    fits = JOBS["garch_volatility"](*session_and_market).collect()
    expected_days = {
        symbol: len(series)
        for symbol, series in pct_returns.items()
        if len(series) >= 250
    }
    assert {fit.symbol: fit.days for fit in fits} == expected_days
    for fit in fits:
        series = pct_returns[fit.symbol]
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit[-2:] == pytest.approx(
            reference_garch(series, fit.alpha, fit.beta), rel=1e-9
        )
        best_log_likelihood = reference_garch(
            series, alphas[is_stationary], betas[is_stationary]
        )[0].max()
        assert fit.log_likelihood >= best_log_likelihood - 0.5


def test_direction_model_beats_reversal_baseline_on_test_set(
    spark, sample_market, tmp_path
):
    result = local(JOBS["next_day_direction"](spark, str(sample_market), tmp_path))
    joined = load_labeled_examples(sample_market, 1).merge(
        result, on=["symbol", "date"], how="outer"
    )
    assert len(joined) == len(result) and joined["probability"].between(0, 1).all()
    assert (joined["went_up"] == (joined["later_close"] >= joined["close_price"])).all()
    auc = area_under_roc(joined["probability"], joined["went_up"])
    assert auc > area_under_roc(-joined["ret"], joined["went_up"])
    metrics = Table(spark, tmp_path / "metrics").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert any(
        parameters.load(spark, forecasts.LinearModel, tmp_path / "model").weights
    )


def test_volatility_forecast_beats_trailing_baseline(spark, sample_market, tmp_path):
    result = local(JOBS["volatility_forecast"](spark, str(sample_market), tmp_path))
    joined = load_labeled_examples(sample_market, 20).merge(
        result, on=["symbol", "date"], how="outer"
    )
    assert np.allclose(joined["trailing_vol"], joined["deviation_20"])
    assert np.allclose(joined["actual_vol"], joined["later_deviation"])
    model_errors = (joined["forecast_vol"] - joined["actual_vol"]).abs()
    baseline_errors = (joined["trailing_vol"] - joined["actual_vol"]).abs()
    assert (
        model_errors.mean() < baseline_errors.mean()
        and model_errors.median() < baseline_errors.median()
    )
    metrics = Table(spark, tmp_path / "metrics").read().first()
    assert metrics.forecast_mean_error == pytest.approx(model_errors.mean())


@pytest.mark.parametrize(
    "model", [forecasts.next_day_direction, forecasts.volatility_forecast]
)
def test_forecasts_have_no_lookahead_bias(spark, unruly_market, tmp_path, model):
    bars = read_clean_closes(spark, unruly_market)
    is_past = F.col("date") <= "2024-01-03"
    perturbed_close = F.when(is_past, F.col("close_price")).otherwise(9.0)
    perturbed_bars = bars.withColumn("close_price", perturbed_close)
    expected, actual = (
        local(model(df, str(tmp_path)).where(is_past).orderBy("symbol", "date")).iloc[
            :, -1
        ]
        for df in (bars, perturbed_bars)
    )
    assert len(expected) and np.allclose(expected, actual, rtol=0, atol=1e-9)


def test_direction_probability_is_half_without_training_data(spark, tmp_path):
    bars = frame(spark, "stock_bars", make_bar_series("A", range(1, 24)))
    assert collect_column(
        forecasts.next_day_direction(bars, str(tmp_path)), "probability"
    ) == [0.5, 0.5]


@pytest.mark.parametrize(
    "history", [[10, 11] * 40, [10] * 42 + [9]], ids=["predictable", "constant_inputs"]
)
@pytest.mark.parametrize(
    "model", [forecasts.next_day_direction, forecasts.volatility_forecast]
)
def test_forecasts_are_finite_for_degenerate_training_data(
    spark, tmp_path, model, history
):
    rows = make_bar_series("A", [*history, *[10, 11] * 15])
    result = model(
        frame(spark, "stock_bars", rows), str(tmp_path), cutoff=rows[len(history)][1]
    )
    predictions = local(result).iloc[:, -1]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


def test_segments_converge_with_low_within_cluster_variance(
    session_and_market, tmp_path
):
    result = local(JOBS["symbol_segments"](*session_and_market, tmp_path)).set_index(
        "symbol"
    )
    by_symbol = load_clean_history(session_and_market[1]).groupby("symbol")
    profiles = by_symbol.agg({"close_price": "mean", "volume": "mean", "ret": "std"})[
        by_symbol.size() >= 20
    ]
    profiles = profiles[(profiles > 0).all(axis=1)] * [1, 1, 100 * 252**0.5]
    assert np.allclose(result.sort_index().iloc[:, :3], profiles)

    points = np.log(profiles).apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = points.groupby(result["segment"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result["segment"].sort_index()).mean() >= 0.98
    assert distances.min(axis=1).sum() <= 0.6 * (points**2).sum().sum()
    saved_model = parameters.load(
        session_and_market[0], segments.SegmentModel, tmp_path / "model"
    )
    assert np.allclose(saved_model.centres, centroids, atol=0.02)


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, distinct):
    returns = np.random.default_rng(4).normal(0, 0.02, (distinct, 25)).repeat(3, axis=0)
    result = segments.symbol_segments(bars_from_returns(spark, returns), str(tmp_path))
    assert set(collect_column(result, "segment")) == set(range(min(distinct, 5)))


def test_injected_high_volatility_period_is_labeled_turbulent(spark, tmp_path):
    rng = np.random.default_rng(5)
    is_turbulent = np.arange(300) // 60 == 3
    returns = (
        rng.normal(size=(25, 300)) + rng.normal(size=300) * (0.3 + is_turbulent)
    ) / 100
    bars = bars_from_returns(spark, returns * (1 + 1.5 * is_turbulent))
    result = local(regimes.market_regimes(bars, str(tmp_path))).sort_values("date")
    assert list(result["date"]) == weekdays(300)
    assert ((result["regime"] == "turbulent") == is_turbulent).mean() > 0.95
    assert result["phase"].max() == 3


def test_injected_anomalies_score_highest_with_correct_cause(spark, tmp_path):
    rng, rows = np.random.default_rng(6), []
    for index, cause in enumerate([*anomalies.ANOMALY_FEATURES, "none"]):
        for day_index, day in enumerate(weekdays(200)):
            shock = dict.fromkeys(anomalies.ANOMALY_FEATURES, 1) | {
                cause: 50 if day_index == 199 else 1
            }
            close = 10.0**index * rng.lognormal(0, 0.01) * shock["return"]
            high = close * (1 + 0.02 * rng.lognormal(0, 0.3) * shock["range"])
            volume = int(1000 * 10**index * rng.lognormal(0, 0.3) * shock["volume"])
            rows.append(
                (
                    cause,
                    day,
                    close,
                    high if day_index % 50 else None,
                    close,
                    close,
                    volume,
                )
            )
    result = local(
        anomalies.bar_anomaly_scores(frame(spark, "stock_bars", rows), str(tmp_path))
    )
    top_anomalies = result.nlargest(3, "anomaly_score")
    assert sorted(top_anomalies["cause"]) == sorted(anomalies.ANOMALY_FEATURES)
    assert (top_anomalies["cause"] == top_anomalies["symbol"]).all()
    assert len(result) == len(rows) and result["is_anomaly"].mean() < 0.01


def test_scores_cover_all_bars_and_regimes_cover_all_dates(session_and_market):
    history = load_clean_history(session_and_market[1])
    scores = local(JOBS["bar_anomaly_scores"](*session_and_market))
    assert len(scores) == len(history) and np.isfinite(scores["anomaly_score"]).all()
    daily_regimes = local(JOBS["market_regimes"](*session_and_market))
    assert sorted(daily_regimes["date"]) == sorted(set(history["date"]))
    mean_moves = daily_regimes.groupby("regime")["mean_move_pct"].mean()
    assert mean_moves["turbulent"] > mean_moves["calm"]
