"""Feed jobs that download vendor bars and publish them to the topic as JSON messages."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barloom import schemas
from barloom.analytics.averages import HISTORY_START
from barloom.analytics.log import trace_deliveries
from barloom.analytics.quality import find_bars_to_repair
from barloom.analytics.vendor import normalize
from barloom.functions.measures import has_key
from barloom.functions.times import Moment, as_utc, timestamp_literal
from barloom.jobs.reports import report_deliveries, report_failures
from barloom.operators.selection import Symbols, filter_symbols
from barloom.schemas import BAR_KEY, PRICES
from barloom.sources.files import Folder
from barloom.sources.topic import Topic
from barloom.sources.vendor_client import Client, download, yahoo_finance

log = logging.getLogger(__name__)


class Feed(NamedTuple):
    """A named time range [`start`, `end`) of bars. The two feeds for a run date are contiguous and don't overlap."""

    name: str
    start: Moment
    end: Moment

    @classmethod
    def history(cls, run_date: date, start: Moment = HISTORY_START) -> Feed:
        """Return the feed from `start` up to, but excluding, the day before `run_date`."""
        return cls("history", start, run_date - timedelta(days=1))

    @classmethod
    def recent(cls, run_date: date) -> Feed:
        """Return the feed for `run_date` and the previous day, including incomplete bars."""
        return cls("recent", run_date - timedelta(days=1), run_date + timedelta(days=1))

    def covers(self) -> Column:
        """Return a predicate for vendor rows in the feed's time range."""
        return (F.col("bar_time") >= timestamp_literal(self.start)) & (
            F.col("bar_time") < timestamp_literal(self.end)
        )


def download_feed(
    feed: Feed,
    symbols: DataFrame,
    client: Client,
    connections: int = 8,
    last_seq: int = 0,
) -> DataFrame:
    """Download the feed's date range as vendor rows with `fetch_seq` above `last_seq`. Each action downloads again."""
    return download(
        symbols, as_utc(feed.start).date(), as_utc(feed.end).date(), client, connections
    ).select(
        (F.monotonically_increasing_id() + last_seq + 1).alias("fetch_seq"),
        F.current_timestamp().alias("fetched_at"),
        "symbol",
        "bar_time",
        *PRICES,
        "adj_close",
        F.col("volume").try_cast("long").alias("volume"),
    )


def land_downloads(
    feed: Feed,
    symbols: DataFrame,
    location: str,
    client: Client = yahoo_finance,
    connections: int = 8,
) -> int:
    """Download the feed's date range for all symbols, append it to the vendor table, and return the row count.

    New rows get a higher `fetch_seq` than all existing rows, making them the latest versions of their bars.
    """
    spark, last_seq = symbols.sparkSession, None
    if Folder(spark, location).exists():
        last_seq = (
            spark.read.schema(schemas.VENDOR_BARS_SCHEMA)
            .parquet(location)
            .agg(F.max("fetch_seq"))
            .first()[0]
        )
    vendor_bars = download_feed(feed, symbols, client, connections, last_seq or 0)
    observation = Observation()
    vendor_bars.observe(observation, F.count("*").alias("rows")).write.parquet(
        location, mode="append"
    )
    return observation.get.get("rows", 0)


def get_feed_bars(feed: Feed, vendor_bars: DataFrame, symbols: Symbols) -> DataFrame:
    """Return the vendor rows in the feed's range as bars with a `sequence`, keeping all versions and duplicates."""
    bars = normalize(vendor_bars.where(feed.covers()), "fetch_seq")
    # Assigning row IDs at the scan makes duplicates distinct, so heavily duplicated rows can be spread across tasks.
    # The ID expression blocks predicate pushdown, so apply a symbol list filter first.
    if not isinstance(symbols, DataFrame):
        bars = filter_symbols(bars, symbols)
        symbols = None
    sequence = F.struct("fetch_seq", F.monotonically_increasing_id().alias("row"))
    return filter_symbols(
        bars.withColumn("sequence", sequence).drop("fetch_seq"), symbols
    )


def publish(
    feed: Feed,
    vendor_bars: DataFrame,
    symbols: Symbols,
    topic: Topic,
    reports: str | None = None,
) -> int:
    """Publish one message per feed row, with each bar's versions oldest first, and return the delivered count.

    If `reports` is set, a delivery report per message is appended there, along with any reports missing after an
    interrupted run. Raises if the write fails. Reruns are safe because ingestion deduplicates bars by key.
    """
    return _publish_bars(
        feed.name, get_feed_bars(feed, vendor_bars, symbols), topic, reports
    )


def publish_and_trace(
    vendor_bars: DataFrame,
    symbols: Symbols,
    topic: Topic,
    reports: str,
    run_date: date,
    start: Moment = HISTORY_START,
) -> DataFrame:
    """Publish both feeds with a delivery report per message, and return the `trace_deliveries` result."""
    for feed in (Feed.history(run_date, start), Feed.recent(run_date)):
        publish(feed, vendor_bars, symbols, topic, reports)
    delivery_reports = vendor_bars.sparkSession.read.schema(
        schemas.DELIVERY_REPORTS_SCHEMA
    ).parquet(reports)
    return trace_deliveries(delivery_reports, topic.read())


def publish_repairs(
    bars: DataFrame,
    vendor_bars: DataFrame,
    symbols: Symbols,
    topic: Topic,
    reports: str | None = None,
) -> int:
    """Publish the latest vendor version of each bar that is missing or different in the stored `bars`."""
    bars_to_repair = find_bars_to_repair(
        bars, filter_symbols(vendor_bars.where(has_key(time="bar_time")), symbols)
    )
    return _publish_bars(
        "repair",
        bars_to_repair.withColumn("sequence", F.struct(*BAR_KEY)),
        topic,
        reports,
    )


def _publish_bars(
    feed_name: str, bars: DataFrame, topic: Topic, reports: str | None
) -> int:
    try:
        delivered_count = topic.publish(bars, feed_name if reports else None)
    except Exception as error:
        if reports:
            report_failures(bars, feed_name, error, reports)
        raise
    if reports:
        report_deliveries(topic, reports)
    log.info("the %s feed delivered %d messages", feed_name, delivered_count)
    return delivered_count
