"""Market-wide analytics queries and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.analytics import correlation, market
from barloom.analytics.closes import compute_daily_returns
from barloom.analytics.risk import backtest_value_at_risk
from barloom.analytics.similarity import find_similar_symbols
from barloom.functions.times import within
from barloom.models import direction, regimes, volatility
from barloom.models.garch import fit_garch
from barloom.models.portfolios import min_variance_weights
from barloom.models.segments import segment_symbols
from barloom.plans.defaults import INDEX_SYMBOL, TEST_FROM
from barloom.sources.market_data import MarketData
from barloom.sources.scratch import create_scratch_folder


def session_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close over all trading days between its first and last close."""
    data = MarketData(spark, data_dir)
    return market.forward_fill(data.bars, data.trading_days)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers among tracked symbols for each trading day."""
    data = MarketData(spark, data_dir)
    return market.find_top_movers(data.bars, data.trading_days, data.tracked_symbols)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and symbols above their 60-day moving average for each trading day."""
    data = MarketData(spark, data_dir)
    return market.compute_market_breadth(data.bars, data.trading_days)


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weighted index of the tracked symbols, excluding the market index symbol."""
    data = MarketData(spark, data_dir)
    return market.compute_equal_weighted_index(
        _exclude_index_symbol(data.bars), data.trading_days, data.tracked_symbols
    )


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = INDEX_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta against the benchmark from daily returns."""
    data = MarketData(spark, data_dir)
    return market.compute_betas(data.bars, data.trading_days, benchmark)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into monthly quintiles by three-month return and compute each quintile's next-month return."""
    return market.compute_momentum_quantiles(MarketData(spark, data_dir).bars)


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume and value by exchange, year and month, with subtotals."""
    return market.compute_turnover_by_exchange(MarketData(spark, data_dir).bars)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of all bar returns for each month."""
    return market.compute_return_quantiles(MarketData(spark, data_dir).bars)


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's one-day value at risk from its trailing 250 returns and count the breaches."""
    data = MarketData(spark, data_dir)
    return backtest_value_at_risk(compute_daily_returns(data.bars, data.trading_days))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist."""
    data = MarketData(spark, data_dir)
    return correlation.compute_watchlist_correlations(
        compute_daily_returns(data.bars, data.trading_days), data.watchlists
    )


def watchlist_min_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights for each watchlist from daily returns."""
    data = MarketData(spark, data_dir)
    return min_variance_weights(
        compute_daily_returns(data.bars, data.trading_days), data.watchlists
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly correlated watchlist pairs, excluding the market index symbol."""
    data = MarketData(spark, data_dir)
    return correlation.find_correlation_clusters(
        compute_daily_returns(_exclude_index_symbol(data.bars), data.trading_days),
        data.watchlists,
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the market's dominant common factor."""
    data = MarketData(spark, data_dir)
    return correlation.compute_factor_loadings(
        compute_daily_returns(data.bars, data.trading_days)
    )


def approx_similar_symbols(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by daily returns in `year`."""
    data = MarketData(spark, data_dir)
    # The year's first return needs the close of the previous trading day.
    previous_trading_day = (
        data.trading_days.where(F.year("session_date") < year)
        .agg(F.max("session_date"))
        .first()[0]
    )
    bars = data.bars.where(within(previous_trading_day, date(year + 1, 1, 1)))
    return find_similar_symbols(
        compute_daily_returns(bars, data.trading_days).where(
            F.year("session_date") == year
        )
    )


def next_day_direction_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a next-day direction classifier; return its predicted probabilities from `test_from` onwards."""
    data = MarketData(spark, data_dir)
    return direction.train_and_test(
        data.bars,
        data.trading_days,
        test_from,
        model_dir or create_scratch_folder(spark),
    )


def volatility_forecast_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a seven-day forward volatility model; return its forecasts from `test_from` onwards."""
    data = MarketData(spark, data_dir)
    return volatility.train_and_test(
        data.bars,
        data.trading_days,
        test_from,
        model_dir or create_scratch_folder(spark),
    )


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by return, volatility and liquidity."""
    data = MarketData(spark, data_dir)
    return segment_symbols(data.bars, data.trading_days)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model for each symbol; return its parameters and next-day variance forecast."""
    data = MarketData(spark, data_dir)
    return fit_garch(compute_daily_returns(data.bars, data.trading_days))


def market_regime_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a regime model; return a calm, trending or turbulent label for each symbol and day."""
    data = MarketData(spark, data_dir)
    return regimes.fit_and_label(
        data.bars, data.trading_days, model_dir or create_scratch_folder(spark)
    )


def _exclude_index_symbol(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("symbol") != INDEX_SYMBOL)
