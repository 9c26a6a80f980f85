"""Tests that compare sketches, similarity search and matrix methods with exact results."""

import math

import numpy as np
import pytest

from barloom.analytics.closes import compute_daily_returns
from barloom.analytics.correlation import compute_watchlist_correlations
from barloom.analytics.similarity import find_similar_symbols
from barloom.plans import audits, audits_sql, market_sql
from barloom.plans import market as market_queries
from barloom.sources.market_data import MarketData
from tests.build import create_df
from tests.compare import assert_results_equal, to_records, run_sql

RETURNS_SCHEMA = "symbol STRING, session INT, daily_return DOUBLE"


def centred_matrix(returns_pdf, min_days: int):
    """Return the mean-centred symbol-by-session matrix and the number of returns per symbol.

    Symbols with fewer than `min_days` returns are dropped, and missing values are filled with 0.
    """
    pivoted_pdf = returns_pdf.pivot(index="symbol", columns="session", values="change")
    pivoted_pdf = pivoted_pdf[pivoted_pdf.count(axis=1) >= min_days]
    return pivoted_pdf.sub(pivoted_pdf.mean(axis=1), axis=0).fillna(
        0
    ), pivoted_pdf.count(axis=1)


def measure_neighbour_shortfall(
    neighbours: list[dict], symbols: list[str], vectors: np.ndarray
) -> float:
    """Validate the result and return the gap in mean cosine similarity to the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    symbol_index = {symbol: i for i, symbol in enumerate(symbols)}
    np.fill_diagonal(cosines, -np.inf)
    top_k = min(5, len(symbols) - 1)
    neighbours = sorted(
        neighbours, key=lambda row: (symbol_index[row["symbol"]], row["rank"])
    )
    assert [(row["symbol"], row["rank"]) for row in neighbours] == [
        (symbol, rank + 1) for symbol in symbols for rank in range(top_k)
    ]
    assert len({(row["symbol"], row["neighbour"]) for row in neighbours}) == len(
        neighbours
    )
    similarities = np.array([row["similarity"] for row in neighbours])
    assert similarities == pytest.approx(
        [
            cosines[symbol_index[row["symbol"]], symbol_index[row["neighbour"]]]
            for row in neighbours
        ]
    )
    assert (np.diff(similarities.reshape(-1, top_k)) <= 0).all()
    return np.sort(cosines)[:, -top_k:].mean() - similarities.mean()


def test_return_quantiles_are_within_rank_error(spark, market):
    exact = {
        row["month"]: row["changes"]
        for row in to_records(run_sql(market_sql.SORTED_BAR_RETURNS, market))
    }
    estimates = to_records(market_queries.approx_return_quantiles(spark, market))
    assert {row["month"]: row["returns"] for row in estimates} == {
        month: len(returns) for month, returns in exact.items()
    }
    for row in estimates:
        returns, count = exact[row["month"]], row["returns"]
        for percentile in (1, 5, 50, 95, 99):
            min_rank = math.floor((percentile / 100 - 0.002) * count)
            max_rank = math.ceil((percentile / 100 + 0.002) * count) + 1
            assert (
                returns[max(min_rank, 1) - 1]
                <= row[f"p{percentile:02}"]
                <= returns[min(max_rank, count) - 1]
            )


def test_distinct_estimates_are_within_five_percent(spark, market):
    exact = {
        (row["grain"], row["period_start"]): row
        for row in to_records(run_sql(audits_sql.EXACT_DISTINCT_BARS, market))
    }
    estimates = {
        (row["grain"], row["period_start"]): row
        for row in to_records(audits.approx_distinct_bars(spark, market))
    }
    assert estimates.keys() == exact.keys()
    for period, row in estimates.items():
        assert row["messages"] == exact[period]["messages"]
        assert [row["symbols"], row["bars"]] == pytest.approx(
            [exact[period]["symbols"], exact[period]["bars"]], rel=0.05, abs=2
        )


def test_heavy_hitters_include_all_frequent_symbols_and_exclude_rare_ones(
    spark, market
):
    exact = {
        (row["record_date"], row["symbol"]): row
        for row in to_records(run_sql(audits_sql.EXACT_SYMBOL_TRAFFIC, market))
    }
    estimates = {
        (row["record_date"], row["symbol"]): row
        for row in to_records(audits.approx_heavy_symbols(spark, market))
    }
    assert {
        key
        for key, row in exact.items()
        if row["messages"] > 0.01 * row["day_messages"]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row["day_messages"] == exact[key]["day_messages"]
        assert (
            exact[key]["messages"]
            >= 0.005 * row["day_messages"]
            >= abs(row["messages"] - exact[key]["messages"])
        )


def test_factor_loadings_match_svd(spark, market):
    matrix, day_counts = centred_matrix(
        run_sql(market_sql.ALL_DAILY_RETURNS, market).to_pandas(), 30
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    expected = [
        {
            "symbol": symbol,
            "days": day_counts[symbol],
            "loading": loading,
            "explained_share": explained_variance_ratio,
        }
        for symbol, loading in zip(
            matrix.index, left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
        )
    ]
    assert_results_equal(market_queries.market_factor_loadings(spark, market), expected)


def test_approx_neighbour_similarity_is_close_to_exact(spark, market):
    returns_pdf = run_sql(
        f"FROM ({market_sql.ALL_DAILY_RETURNS}) WHERE year(session_date) = 2024", market
    ).to_pandas()
    matrix, _ = centred_matrix(returns_pdf, 60)
    matrix = matrix[matrix.any(axis=1)]
    neighbours = to_records(market_queries.approx_similar_symbols(spark, market))
    assert (
        measure_neighbour_shortfall(neighbours, list(matrix.index), matrix.to_numpy())
        < 0.06
    )


@pytest.mark.parametrize("sectors", [1, 150])
def test_similarity_search_is_accurate_on_large_market_with_duplicate_series(
    spark, sectors
):
    rng = np.random.default_rng(sectors)
    returns = rng.normal(size=(sectors, 64))[
        rng.integers(sectors, size=1_800)
    ] + rng.normal(size=(1_800, 64))
    returns[:600] = returns[0]
    symbols = [f"S{i}" for i in range(len(returns))]
    returns_df = create_df(
        spark,
        RETURNS_SCHEMA,
        [
            (symbol, day, value)
            for symbol, row in zip(symbols, returns)
            for day, value in enumerate(row)
        ],
    )
    neighbours = to_records(find_similar_symbols(returns_df, block_members=64))
    assert (
        measure_neighbour_shortfall(
            neighbours, symbols, returns - returns.mean(axis=1, keepdims=True)
        )
        < 0.035
    )


def test_correlations_are_unchanged_when_watchlists_are_split_into_blocks(
    spark, awkward_market
):
    data = MarketData(spark, awkward_market)
    actual_df = compute_watchlist_correlations(
        compute_daily_returns(data.bars, data.trading_days),
        data.watchlists,
        block_members=2,
    )
    assert_results_equal(
        actual_df, run_sql(market_sql.WATCHLIST_CORRELATIONS, awkward_market)
    )


def test_correlation_is_null_when_one_series_is_constant_on_overlapping_days(spark):
    rows = [("A", day, 0.1 if day < 40 else day / 1_000) for day in range(80)]
    rows += [("B", day, day % 3 / 100) for day in range(40)]
    watchlists_df = create_df(
        spark, "watchlist_id BIGINT, symbol STRING", [(1, "A"), (1, "B")]
    )
    assert to_records(
        compute_watchlist_correlations(
            create_df(spark, RETURNS_SCHEMA, rows), watchlists_df
        )
    ) == [
        {"symbol_a": "A", "symbol_b": "B", "lists": 1, "days": 40, "correlation": None}
    ]
