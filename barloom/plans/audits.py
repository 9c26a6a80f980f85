"""Audit and data quality queries for the message log and the stored bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import log, quality
from barloom.analytics.averages import HISTORY_START, find_zeroed_sma_ranges
from barloom.functions.times import Moment, within
from barloom.functions.wire import decode_valid_bars
from barloom.jobs.exports import export_version_history
from barloom.jobs.quarantine import quarantine
from barloom.operators.selection import filter_symbols
from barloom.plans.defaults import RUN_DATE
from barloom.sources.market_data import MarketData
from barloom.sources.scratch import create_scratch_folder
from barloom.sources.warehouse import Warehouse


def message_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write invalid messages to a rejects table and return each one's partition, offset, reason and size."""
    rejects_table = Warehouse.scratch(spark).rejected_messages
    quarantine(MarketData(spark, data_dir).messages, rejects_table, strict)
    return rejects_table.read().selectExpr(
        "partition", "offset", "reason", "length(value) AS body_bytes"
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in message bodies to detect schema drift."""
    return log.profile_json_fields(MarketData(spark, data_dir).messages)


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed deliveries per feed and symbol, and report the most frequent error."""
    return log.summarize_deliveries(MarketData(spark, data_dir).delivery_reports)


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of every logged version of each bar, with its validity interval."""
    return export_version_history(
        MarketData(spark, data_dir).messages, f"{create_scratch_folder(spark)}/versions"
    )


def bars_as_known_at(
    spark: SparkSession, data_dir: str, cutoff: Moment = "2024-08-15 12:00:00"
) -> DataFrame:
    """Return a snapshot of the logged bars as of `cutoff`, flagging those revised later."""
    return log.get_bars_as_of(
        decode_valid_bars(MarketData(spark, data_dir).messages), cutoff
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic and count the acknowledged messages in each."""
    data = MarketData(spark, data_dir)
    return log.find_offset_gaps(data.messages, data.delivery_reports)


def message_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new, late, duplicate and correction messages per day."""
    return log.summarize_arrivals(
        decode_valid_bars(MarketData(spark, data_dir).messages)
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts in the log per day, per week and overall."""
    return log.estimate_distinct_counts(
        decode_valid_bars(MarketData(spark, data_dir).messages)
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for more than 1% of each day's messages, with estimated counts."""
    return log.find_frequent_symbols(
        decode_valid_bars(MarketData(spark, data_dir).messages)
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracked symbols that have no bars and stored symbols that are untracked."""
    data = MarketData(spark, data_dir)
    return quality.check_symbol_coverage(data.bars, data.tracked_symbols)


def feed_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the lag in trading days between each tracked symbol's latest usable close and the run date."""
    data = MarketData(spark, data_dir)
    return quality.check_freshness(
        data.bars, data.trading_days, data.tracked_symbols, run_date
    )


def store_vendor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored bars against the latest vendor data, returning missing, extra and mismatched bars."""
    data = MarketData(spark, data_dir)
    return quality.reconcile(data.bars, data.vendor_bars)


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars that violate each validation rule, per symbol."""
    data = MarketData(spark, data_dir)
    return quality.count_rule_violations(data.bars, data.trading_days)


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing from each symbol's series."""
    data = MarketData(spark, data_dir)
    return quality.find_missing_sessions(data.bars, data.trading_days)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars with an unchanged close."""
    return quality.find_stale_price_runs(MarketData(spark, data_dir).bars)


def blanked_average_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges where a missing close zeroes a tracked symbol's 60-bar moving average, and their lengths."""
    data = MarketData(spark, data_dir)
    return find_zeroed_sma_ranges(
        filter_symbols(
            data.bars.where(within(HISTORY_START, None)), data.tracked_symbols
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate by more than 50% from the median of neighbouring closes."""
    return quality.find_close_outliers(MarketData(spark, data_dir).bars)
