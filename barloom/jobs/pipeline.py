"""End-to-end pipeline from vendor downloads to the averages table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barloom.analytics.averages import HISTORY_START
from barloom.functions.times import Moment, to_epoch_micros
from barloom.jobs.averages import refresh_averages
from barloom.jobs.feeds import Feed, publish
from barloom.operators.selection import Symbols
from barloom.sources.topic import Topic
from barloom.sources.warehouse import Warehouse
from barloom.streaming.ingest import ingest


def run_pipeline(
    vendor_bars: DataFrame,
    symbols: Symbols,
    topic: Topic,
    warehouse: Warehouse,
    run_date: date,
    start: Moment = HISTORY_START,
    reports: str | None = None,
) -> DataFrame:
    """Publish both feeds, ingest the topic, refresh the averages through `run_date`, and return the rows written.

    Safe to rerun after an interruption at any stage: the feeds republish the same versions in the same
    order, ingestion resumes from its checkpoint, and both tables reach the same final state.
    """
    warehouse.create()
    history_feed = Feed.history(run_date, start)
    recent_feed = Feed.recent(run_date)
    for feed in (history_feed, recent_feed):
        publish(feed, vendor_bars, symbols, topic, reports)
    ingest(topic, warehouse)
    end = to_epoch_micros(recent_feed.end) - 1
    return refresh_averages(
        warehouse.bars.bars(start, end), warehouse, symbols, start, end
    )
