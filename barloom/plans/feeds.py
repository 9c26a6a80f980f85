"""Queries that publish the feeds, load bars and populate the averages table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.analytics.averages import (
    HISTORY_START,
    SMA_LOOKBACK_BARS,
    build_sma_rows,
    build_sma_rows_from_series,
    compute_moving_averages,
)
from barloom.analytics.vendor import adjust_for_splits, find_adjustment_steps, normalize
from barloom.functions.times import Moment, within
from barloom.functions.wire import decode_valid_bars, parse_encoded_fields
from barloom.jobs.averages import refresh_averages, repair_averages, report_rows_written
from barloom.jobs.exports import export_bars
from barloom.jobs.feeds import Feed, publish, publish_and_trace, publish_repairs
from barloom.jobs.loads import apply_patches, load_vendor_bars
from barloom.jobs.pipeline import run_pipeline
from barloom.operators.latest import latest_per_key
from barloom.operators.selection import filter_symbols
from barloom.plans.defaults import RUN_DATE
from barloom.schemas import BAR_COLUMNS, BAR_KEY, MESSAGE_ORDER
from barloom.sources.market_data import MarketData
from barloom.sources.scratch import materialize, create_scratch_folder
from barloom.sources.series_table import SeriesTable
from barloom.sources.topic import FolderTopic
from barloom.sources.vendor_source import read_vendor_archive
from barloom.sources.warehouse import Warehouse


def vendor_feed_scan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the tracked symbols' bars for each feed, pushing its date range down to the vendor source."""
    data = MarketData(spark, data_dir)

    def scan_feed(feed: Feed) -> DataFrame:
        vendor_bars = read_vendor_archive(
            spark, data.vendor_files.location, feed.covers()
        )
        return normalize(vendor_bars, "fetch_seq").select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return filter_symbols(
        scan_feed(Feed.history(run_date)).unionByName(scan_feed(Feed.recent(run_date))),
        data.tracked_symbols,
    )


def history_feed_publish(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the tracked symbols' vendor bars from 2020 to two days before `run_date`; return the messages sent."""
    return _publish_and_read_back(MarketData(spark, data_dir), Feed.history(run_date))


def recent_feed_publish(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the tracked symbols' vendor bars for `run_date` and the previous day; return the messages sent."""
    return _publish_and_read_back(MarketData(spark, data_dir), Feed.recent(run_date))


def repair_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest vendor version of each missing or mismatched tracked bar; return the messages sent."""
    data = MarketData(spark, data_dir)
    topic = FolderTopic(spark, create_scratch_folder(spark))
    publish_repairs(data.bars, data.vendor_bars, data.tracked_symbols, topic)
    return parse_encoded_fields(topic.read())


def feed_delivery_audit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish both feeds and count the delivery reports that match their message, per feed and symbol."""
    data = MarketData(spark, data_dir)
    topic = FolderTopic(spark, create_scratch_folder(spark))
    return publish_and_trace(
        data.vendor_bars,
        data.tracked_symbols,
        topic,
        create_scratch_folder(spark),
        run_date,
    )


def feeds_to_sma_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the feed, ingestion and averages jobs in order, starting from an empty topic; return the averages table."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_pipeline(
        data.vendor_bars,
        data.tracked_symbols,
        FolderTopic(spark, create_scratch_folder(spark)),
        warehouse,
        run_date,
    )
    return warehouse.averages.read()


def vendor_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of every vendor bar into a new bars table; return it with each bar's version count."""
    warehouse = Warehouse.scratch(spark)
    load_vendor_bars(MarketData(spark, data_dir).vendor_bars, warehouse)
    return warehouse.bars.read().select(*BAR_COLUMNS, "versions")


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each vendor bar, adjusted for splits and dividends."""
    return adjust_for_splits(MarketData(spark, data_dir).vendor_bars)


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits, dividends and their effective dates from the vendor's adjusted closes."""
    return find_adjustment_steps(MarketData(spark, data_dir).vendor_bars)


def batch_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patches into a copy of the stored bars; return the table."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.bars.seed(data.bars)
    apply_patches(data.patches, warehouse)
    return warehouse.bars.bars()


def ordered_bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored bars partitioned by year, sorted and numbered by time per symbol; return the export."""
    return export_bars(
        MarketData(spark, data_dir).bars, f"{create_scratch_folder(spark)}/bars"
    )


def sma_table_refresh(
    spark: SparkSession, data_dir: str, run_time: Moment = RUN_DATE
) -> DataFrame:
    """Build and return a new averages table from the tracked symbols' stored bars up to `run_time`."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rows_written = refresh_averages(
        data.bars, warehouse, data.tracked_symbols, run_time=run_time
    )
    report_rows_written(rows_written, warehouse)
    return warehouse.averages.read()


def series_table_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars to a bucketed, sorted table and compute all symbols' averages from it without a shuffle."""
    table = SeriesTable(spark, create_scratch_folder(spark)).write(
        MarketData(spark, data_dir).bars
    )
    return build_sma_rows_from_series(
        table.series(before=SMA_LOOKBACK_BARS, after=1).where(
            within(HISTORY_START, None)
        )
    )


def sma_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an averages table, patch its source bars and refresh it incrementally; return only the rewritten rows."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.bars.seed(data.bars)
    refresh_averages(data.bars, warehouse, data.tracked_symbols)
    return repair_averages(
        apply_patches(data.patches, warehouse), warehouse, data.tracked_symbols
    )


def messages_to_sma_batch(
    spark: SparkSession, data_dir: str, end: Moment = "2024-08-31"
) -> DataFrame:
    """Rebuild the tracked symbols' averages up to `end` using only the raw message log."""
    data = MarketData(spark, data_dir)
    closes = (
        decode_valid_bars(data.messages)
        .where(within(HISTORY_START, end))
        .select(*BAR_KEY, *MESSAGE_ORDER, "close")
    )
    latest_closes = latest_per_key(
        filter_symbols(closes, data.tracked_symbols), BAR_KEY, MESSAGE_ORDER
    )
    return build_sma_rows(materialize(latest_closes.drop(*MESSAGE_ORDER)))


def moving_average_custom(
    spark: SparkSession,
    data_dir: str,
    lengths: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Compute moving averages for the given columns and window lengths (default: close 20 and 200, volume 30)."""
    return compute_moving_averages(
        MarketData(spark, data_dir).bars,
        lengths or {"close": (20, 200), "volume": (30,)},
    )


def _publish_and_read_back(data: MarketData, feed: Feed) -> DataFrame:
    topic = FolderTopic(data.spark, create_scratch_folder(data.spark))
    publish(feed, data.vendor_bars, data.tracked_symbols, topic)
    return parse_encoded_fields(topic.read())
