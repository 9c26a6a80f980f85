"""Queries that provide chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import candles, charts
from barloom.analytics.averages import HISTORY_START, build_sma_rows_between
from barloom.functions.times import Moment, as_utc, within
from barloom.jobs.exports import export_candles
from barloom.operators.selection import filter_symbols
from barloom.plans.defaults import CHART_FROM, CHART_TO, INDEX_SYMBOL
from barloom.sources.market_data import MarketData
from barloom.sources.scratch import materialize, create_scratch_folder


def ma_chart_series(
    spark: SparkSession,
    data_dir: str,
    symbol: str = INDEX_SYMBOL,
    start: Moment = CHART_FROM,
    end: Moment = CHART_TO,
) -> DataFrame:
    """Return one symbol's three SMAs over a time range, oldest first, for the moving-average panel."""
    bars = filter_symbols(MarketData(spark, data_dir).bars, [symbol]).where(
        within(HISTORY_START, None)
    )
    return charts.get_panel_series(
        materialize(build_sma_rows_between(bars, start, end)), symbol, start, end
    )


def candle_chart_series(
    spark: SparkSession,
    data_dir: str,
    symbol: str = INDEX_SYMBOL,
    start: Moment = CHART_FROM,
    end: Moment = CHART_TO,
) -> DataFrame:
    """Return one symbol's bars over a time range, oldest first and labelled up or down, for the candlestick panel."""
    return charts.get_candle_series(
        MarketData(spark, data_dir).bars, symbol, start, end
    )


def chart_request_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for each candlestick request, downsampled to at most 100 candles."""
    data = MarketData(spark, data_dir)
    return charts.serve_candle_requests(data.bars, data.chart_requests)


def chart_request_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for each moving-average request, downsampled to at most 100 points."""
    data = MarketData(spark, data_dir)
    return charts.serve_average_requests(
        data.bars.where(within(HISTORY_START, None)), data.chart_requests
    )


def chart_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day, panel and outcome (served, or the reason the chart was empty)."""
    data = MarketData(spark, data_dir)
    return charts.summarize_request_outcomes(data.bars, data.chart_requests)


def price_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's latest close as of the time of each chart request."""
    data = MarketData(spark, data_dir)
    return charts.get_price_as_of_request(data.bars, data.chart_requests)


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily, weekly and monthly candles partitioned by grain, and return them."""
    return export_candles(
        MarketData(spark, data_dir).bars, f"{create_scratch_folder(spark)}/candles"
    )


def equal_volume_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's bars into 20 candles of roughly equal volume, so active periods get more chart space."""
    return candles.build_equal_volume_candles(MarketData(spark, data_dir).bars)


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dojis, gaps, inside bars and engulfing bars for all symbols."""
    return candles.find_patterns(MarketData(spark, data_dir).bars)


def candle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of seven or more up or down candles, with the price change over each streak."""
    return candles.find_streaks(MarketData(spark, data_dir).bars)


def volume_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume profile across 20 price bins."""
    return charts.compute_volume_profile(MarketData(spark, data_dir).bars)


def watchlist_rebased_series(
    spark: SparkSession,
    data_dir: str,
    start: Moment = CHART_FROM,
    end: Moment = CHART_TO,
) -> DataFrame:
    """Rebase each watchlist's members to 100 and aggregate them for each trading day that overlaps the range."""
    data = MarketData(spark, data_dir)
    return charts.rebase_watchlists(
        data.bars,
        data.trading_days,
        data.watchlists,
        as_utc(start).date(),
        as_utc(end).date(),
    )


def monthly_return_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot returns into a heatmap table with one row per symbol and year and one column per month."""
    return charts.pivot_monthly_returns(MarketData(spark, data_dir).bars)
