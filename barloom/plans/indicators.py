"""Queries for technical indicators and moving-average signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import indicators, signals
from barloom.analytics.averages import HISTORY_START
from barloom.analytics.swings import find_swings
from barloom.functions.times import Moment, within
from barloom.plans.defaults import RUN_DATE, TEST_FROM
from barloom.sources.market_data import MarketData


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where the 7-bar SMA crosses the 30-bar SMA, or the 30-bar SMA crosses the 60-bar SMA."""
    return signals.find_crossovers(MarketData(spark, data_dir).bars)


def sma_screener(
    spark: SparkSession, data_dir: str, run_time: Moment = RUN_DATE
) -> DataFrame:
    """Rank the tracked symbols by how far their close is above the 60-bar SMA as of `run_time`."""
    data = MarketData(spark, data_dir)
    return signals.screen_symbols(
        data.bars.where(within(HISTORY_START, run_time)), data.tracked_symbols
    )


def crossover_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each symbol while its 7-bar SMA is above its 30-bar SMA, compared with buy-and-hold."""
    return signals.backtest(MarketData(spark, data_dir).bars)


def crossover_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns across all symbols at 7, 30 and 60 bars after a crossover."""
    return signals.compute_post_crossover_returns(MarketData(spark, data_dir).bars)


def sma_window_tuning(
    spark: SparkSession, data_dir: str, test_from: Moment = TEST_FROM
) -> DataFrame:
    """Select each symbol's best SMA window pair on data before `test_from` and evaluate it out of sample."""
    return signals.tune_windows(MarketData(spark, data_dir).bars, test_from)


def bar_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar returns and 30-bar rolling volatility for each symbol."""
    return indicators.compute_returns_and_volatility(MarketData(spark, data_dir).bars)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the 20-bar SMA."""
    return indicators.bands(MarketData(spark, data_dir).bars)


def calendar_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple and volume-weighted average close over a rolling window of 30 calendar days."""
    return indicators.compute_calendar_averages(MarketData(spark, data_dir).bars)


def year_high_low_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that close at a new one-year high or low."""
    return indicators.find_breakouts(MarketData(spark, data_dir).bars)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose volume exceeds three times the average of the previous 30 bars."""
    return indicators.find_volume_spikes(MarketData(spark, data_dir).bars)


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV): cumulative volume, signed by the direction of each change in close."""
    return indicators.compute_on_balance_volume(MarketData(spark, data_dir).bars)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery timestamp."""
    return indicators.compute_max_drawdowns(MarketData(spark, data_dir).bars)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, their difference (MACD) and its 9-bar signal line."""
    return indicators.macd(MarketData(spark, data_dir).bars)


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return indicators.compute_rsi_and_atr(MarketData(spark, data_dir).bars)


def zigzag_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks and troughs followed by a reversal of at least 12.5%."""
    return find_swings(MarketData(spark, data_dir).bars)
