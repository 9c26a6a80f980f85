"""Tests that check minimum-variance weights against an explicitly computed covariance matrix."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barloom.models.portfolios import min_variance_weights
from barloom.plans import market as queries
from barloom.plans.shared_sql import DAILY_RETURNS
from tests.build import create_df
from tests.compare import assert_results_equal, run_sql


def covariances(returns_pdf: pd.DataFrame, symbols: list[str]) -> np.ndarray:
    pivoted_pdf = returns_pdf[returns_pdf.symbol.isin(symbols)].pivot(
        index="symbol", columns="session", values="daily_return"
    )
    pivoted_pdf = pivoted_pdf.loc[symbols]
    deviations = pivoted_pdf.sub(pivoted_pdf.mean(axis=1), axis=0).fillna(0).to_numpy()
    day_counts = pivoted_pdf.count(axis=1).to_numpy()
    return (
        deviations
        @ deviations.T
        / np.sqrt(np.outer(day_counts, day_counts))
        * (0.9 + 0.1 * np.eye(len(day_counts)))
    )


def brute_force_min_variance_weights(cov_matrix: np.ndarray) -> np.ndarray:
    candidates = []
    for size in range(1, len(cov_matrix) + 1):
        for subset in map(list, combinations(range(len(cov_matrix)), size)):
            weights = np.zeros(len(cov_matrix))
            weights[subset] = np.linalg.solve(
                cov_matrix[np.ix_(subset, subset)], np.ones(size)
            )
            candidates += [weights / weights.sum()] if weights.min() >= 0 else []
    return min(candidates, key=lambda weights: weights @ cov_matrix @ weights)


def assert_weights_optimal(
    weights_pdf: pd.DataFrame, returns_pdf: pd.DataFrame
) -> None:
    for _, members in weights_pdf.groupby("watchlist_id"):
        cov_matrix = covariances(returns_pdf, list(members.symbol))
        weights = members.weight.to_numpy()
        variance = weights @ cov_matrix @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
        # Moving weight to any member must not lower the variance.
        assert (cov_matrix @ weights).min() >= variance * (1 - 1e-7)
        assert np.allclose(members.volatility, np.sqrt(variance), rtol=1e-9, atol=0)
        assert np.allclose(
            members.equal_volatility, np.sqrt(cov_matrix.mean()), rtol=1e-9, atol=0
        )
        if len(weights) <= 7:
            assert weights == pytest.approx(
                brute_force_min_variance_weights(cov_matrix), abs=1e-7
            )


def test_weights_are_optimal_for_every_watchlist(spark, market):
    eligible_sql = "SELECT symbol, count(*) AS days FROM returns GROUP BY 1 HAVING days >= 30 AND min(change) < max(change)"
    members_sql = f"WITH {DAILY_RETURNS} SELECT DISTINCT * FROM watchlists JOIN ({eligible_sql}) USING (symbol)"
    returns = run_sql(
        f"WITH {DAILY_RETURNS} SELECT symbol, session, change AS daily_return FROM returns",
        market,
    )
    result = queries.watchlist_min_risk_weights(spark, market).toArrow()
    assert result.num_rows > 0
    assert_results_equal(
        result.select(["watchlist_id", "symbol", "days"]), run_sql(members_sql, market)
    )
    assert_weights_optimal(result.to_pandas(), returns.to_pandas())


def test_weights_are_unchanged_when_large_watchlists_are_solved_in_blocks(spark):
    rng = np.random.default_rng(1)
    returns = (rng.normal(size=(40, 3)) + 1) @ rng.normal(
        size=(3, 60)
    ) / 200 + rng.normal(size=(40, 60)) / 300
    returns[1], returns[2] = returns[0], 0.01
    rows = [
        (f"S{n}", day, returns[n, day])
        for n in range(40)
        for day in range(60)
        if day >= (31 if n == 3 else n // 2)
    ]
    returns_df = create_df(
        spark, "symbol STRING, session INT, daily_return DOUBLE", rows
    )
    watchlists = {
        1: range(40),
        2: range(20, 40),
        3: [0, 1, 1, 2, 3],
        4: [5, 99],
        5: [2],
    }
    watchlist_rows = [
        (watchlist_id, f"S{n}")
        for watchlist_id, members in watchlists.items()
        for n in members
    ] + [(3, None)]
    watchlists_df = create_df(
        spark, "watchlist_id BIGINT, symbol STRING", watchlist_rows
    )

    baseline = min_variance_weights(returns_df, watchlists_df).toArrow()
    assert_weights_optimal(baseline.to_pandas(), returns_df.toPandas())
    small_watchlist_weights = {
        row["symbol"]: row["weight"]
        for row in baseline.to_pylist()
        if row["watchlist_id"] > 2
    }
    assert small_watchlist_weights == pytest.approx({"S0": 0.5, "S1": 0.5, "S5": 1})
    assert_results_equal(
        min_variance_weights(returns_df, watchlists_df, block_members=8),
        baseline,
        absolute=1e-8,
    )
    assert min_variance_weights(returns_df, watchlists_df.limit(0)).count() == 0
