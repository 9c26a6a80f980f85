"""Tests for fitted models: holdout accuracy, no look-ahead bias, and agreement with reference implementations."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom import schemas
from barloom.models import direction, regimes, volatility
from barloom.models.saved import read_metrics
from barloom.plans import market as market_queries
from barloom.plans import market_sql
from barloom.plans.defaults import TEST_FROM
from barloom.sources.market_data import MarketData
from tests.build import day, create_df
from tests.compare import assert_results_equal, to_records, run_sql


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_direction_model_generalises_to_holdout_period(spark, sample_market, tmp_path):
    examples_pdf = run_sql(market_sql.DIRECTION_EXAMPLES, sample_market).to_pandas()
    base_rate = examples_pdf[examples_pdf.next_date < TEST_FROM].went_up.mean()
    scored_pdf = market_queries.next_day_direction_model(
        spark, sample_market, model_dir=str(tmp_path)
    ).toPandas()
    test_pdf = examples_pdf[examples_pdf.session_date >= TEST_FROM].merge(
        scored_pdf, on=["symbol", "session_date", "went_up"]
    )
    assert (
        len(test_pdf)
        == len(scored_pdf)
        == (examples_pdf.session_date >= TEST_FROM).sum()
    )
    assert test_pdf.p_up.between(0, 1, inclusive="neither").all()

    auc = area_under_roc(test_pdf.p_up, test_pdf.went_up)
    log_loss = -np.log(
        np.where(test_pdf.went_up, test_pdf.p_up, 1 - test_pdf.p_up)
    ).mean()
    assert auc >= area_under_roc(test_pdf.change, test_pdf.went_up) - 0.02
    assert (
        log_loss
        <= -np.log(np.where(test_pdf.went_up, base_rate, 1 - base_rate)).mean() + 0.005
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert (metrics["area_under_roc"], metrics["log_loss"]) == pytest.approx(
        (auc, log_loss), abs=1e-3
    )


def test_volatility_forecast_beats_naive_baseline(spark, sample_market, tmp_path):
    scored_df = market_queries.volatility_forecast_model(
        spark, sample_market, model_dir=str(tmp_path)
    )
    assert_results_equal(
        scored_df.drop("forecast"),
        run_sql(market_sql.VOLATILITY_TEST_EXAMPLES, sample_market),
    )
    scored_pdf = scored_df.toPandas()
    mse, naive_mse = (
        ((scored_pdf[column] - scored_pdf.realised_rms) ** 2).mean()
        for column in ("forecast", "past_rms")
    )
    assert scored_pdf.forecast.min() >= 0 and mse <= 0.9 * naive_mse
    assert read_metrics(spark, str(tmp_path))["mean_squared_error"] == pytest.approx(
        mse
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(direction, "p_up"), (volatility, "forecast")],
    ids=["direction", "volatility"],
)
def test_models_have_no_look_ahead_bias(
    spark, awkward_market, tmp_path, model, prediction
):
    data = MarketData(spark, awkward_market)
    cutoff = date(2024, 1, 20)
    is_after_cutoff = F.col("timestamp").cast("date") > cutoff
    perturbed_bars_df = data.bars.withColumn(
        "close",
        F.when(is_after_cutoff, F.col("close") * (1 + F.rand(1) / 100)).otherwise(
            F.col("close")
        ),
    )
    expected_df, actual_df = (
        model.train_and_test(
            bars_df, data.trading_days, TEST_FROM, str(tmp_path / name)
        )
        .where(F.col("session_date") <= cutoff)
        .select("symbol", "session_date", prediction)
        for name, bars_df in (("original", data.bars), ("altered", perturbed_bars_df))
    )
    assert not expected_df.isEmpty()
    assert_results_equal(actual_df, expected_df)


def test_clusters_are_compact_and_non_empty(spark, sample_market):
    clustered_df = market_queries.symbol_behaviour_clusters(spark, sample_market)
    assert_results_equal(
        clustered_df.drop("cluster"), run_sql(market_sql.SYMBOL_FEATURES, sample_market)
    )
    clustered_pdf = clustered_df.toPandas()
    features = clustered_pdf[["mean_return", "volatility", "log_volume"]]
    scaled_features = (features - features.mean()) / features.std()

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(clustered_pdf.cluster).mean()
    nearest_cluster = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_cluster == clustered_pdf.cluster).mean() >= 0.9
    assert compute_inertia(clustered_pdf.cluster) <= 0.9 * compute_inertia(
        (clustered_pdf.volatility.rank(method="first") - 1) * 5 // len(clustered_pdf)
    )


def test_clustering_handles_edge_cases_and_few_symbols(spark, awkward_market):
    clustered_df = market_queries.symbol_behaviour_clusters(spark, awkward_market)
    assert_results_equal(
        clustered_df.drop("cluster"),
        run_sql(market_sql.SYMBOL_FEATURES, awkward_market),
    )


def evaluate_garch(returns: np.ndarray, alpha, beta):
    """Return the GARCH(1,1) log-likelihood (up to a constant) and next variance for scalar or array parameters."""
    base_variance = variance = (returns**2).mean()
    log_likelihood = 0.0
    for value in returns:
        log_likelihood = log_likelihood - (np.log(variance) + value**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * base_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, market):
    grouped_returns = (
        run_sql(market_sql.ALL_DAILY_RETURNS, market)
        .to_pandas()
        .groupby("symbol")
        .change
    )
    returns_by_symbol = {
        symbol: returns.to_numpy()
        for symbol, returns in grouped_returns
        if len(returns) >= 250 and returns.any()
    }
    param_grid = np.array(
        [(alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)]
    ).T
    fitted = to_records(market_queries.garch_volatility_fit(spark, market))
    assert sorted(row["symbol"] for row in fitted) == sorted(returns_by_symbol)
    for row in fitted:
        returns = returns_by_symbol[row["symbol"]]
        assert (
            min(row["alpha"], row["beta"]) >= 0 and row["alpha"] + row["beta"] <= 0.99
        )
        assert (row["days"], row["base_variance"]) == pytest.approx(
            (len(returns), (returns**2).mean())
        )
        assert (row["score"], row["next_variance"]) == pytest.approx(
            evaluate_garch(returns, row["alpha"], row["beta"]), rel=1e-9
        )
        assert row["score"] >= evaluate_garch(returns, *param_grid)[0].max() - 1e-6


def test_regime_model_recovers_synthetic_regimes(spark, tmp_path):
    rng = np.random.default_rng(3)
    # Drift, standard deviation and volume of each synthetic regime.
    regime_params = {
        "calm": (0, 0.006, 1_000),
        "trending": (0.01, 0.008, 1_300),
        "turbulent": (0, 0.03, 2_500),
    }
    bars, true_regimes = [], {}
    for symbol in map(str, range(30)):
        close, day_index, scale = 100.0, 0, rng.uniform(0.5, 2)
        for regime in rng.permutation(list(regime_params) * 3):
            drift, stddev, volume = regime_params[regime]
            sign = rng.choice([-1, 1])
            for _ in range(50):
                close *= math.exp(scale * rng.normal(sign * drift, stddev))
                bars.append(
                    {
                        "symbol": symbol,
                        "timestamp": day(day_index),
                        "close": close,
                        "volume": volume * scale * rng.lognormal(0, 0.3),
                    }
                )
                true_regimes[symbol, day(day_index).date()] = regime
                day_index += 1
    calendar_df = create_df(
        spark,
        schemas.TRADING_DAYS_SCHEMA,
        [(day(day_index).date(),) for day_index in range(450)],
    )
    labelled = to_records(
        regimes.fit_and_label(
            create_df(spark, schemas.BARS_SCHEMA, bars), calendar_df, str(tmp_path)
        )
    )
    assert len(labelled) == len(true_regimes)
    assert (
        np.mean(
            [
                row["regime"] == true_regimes[row["symbol"], row["session_date"]]
                for row in labelled
            ]
        )
        > 0.85
    )
    assert regimes.load(spark, str(tmp_path)).transitions.diagonal().min() > 0.9


def test_regime_model_labels_every_session_with_a_close(spark, awkward_market):
    labelled_df = market_queries.market_regime_model(spark, awkward_market)
    expected_sessions = run_sql(
        f"SELECT symbol, session_date FROM ({market_sql.SESSION_FORWARD_FILL}) WHERE stale_days = 0",
        awkward_market,
    )
    assert_results_equal(
        labelled_df.select("symbol", "session_date"), expected_sessions
    )
    assert all(
        row["regime"] in regimes.REGIMES and 1 / 3 <= row["probability"] <= 1 + 1e-9
        for row in to_records(labelled_df)
    )
