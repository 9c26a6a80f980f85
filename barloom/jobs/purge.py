"""Purge invalid bars that an upsert cannot fix, and remove their contribution to the averages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.averages import HISTORY_START
from barloom.functions.measures import is_positive
from barloom.functions.times import Moment, utc_date
from barloom.jobs.averages import withdraw_from_averages
from barloom.operators.selection import aggregate_by_symbol
from barloom.sources.files import remove_if_owned
from barloom.sources.footprint import ScanScope
from barloom.sources.scratch import scratch_scope
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_purge_reason(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add `reason`: 'off_calendar' for a non-trading UTC date, else 'bad_close' unless close is finite and positive."""
    calendar = F.broadcast(trading_days.select("session_date").distinct())
    reason = (
        F.when(F.col("session_date").isNull(), "off_calendar")
        .when(is_positive("close"), F.lit(None))
        .otherwise("bad_close")
    )
    joined = bars.join(calendar, utc_date() == F.col("session_date"), "left")
    return joined.select(*bars.columns, reason.alias("reason"))


def purge_bars(
    warehouse: Warehouse, trading_days: DataFrame, start: Moment = HISTORY_START
) -> list[str]:
    """Move invalid bars to `purged_bars`, repair the averages, and compact both tables to drop obsolete rows.

    Only year partitions with deleted or replaced rows are rewritten. No averages are created for symbols without any.
    Bars are deleted after the repair, so an interrupted run finds them again on retry and gives the same result.
    Superseded directories written by this run are removed. Those from earlier runs are returned and left for the
    storage retention policy to expire.
    """
    bars = warehouse.create().bars
    averages = warehouse.averages
    invalid_bars = with_purge_reason(bars.read(), trading_days).where(
        "reason IS NOT NULL"
    )
    warehouse.purged_bars.create()
    if not invalid_bars.isEmpty():
        purged = warehouse.purged_bars.upsert(invalid_bars)
        with scratch_scope():
            symbols_with_averages = aggregate_by_symbol(
                averages.versions(ScanScope.of_symbols(purged))
            )
            withdraw_from_averages(purged, warehouse, symbols_with_averages, start)
        bars.delete(purged)
        log.info(
            "purged %d bars into %s",
            purged.count(),
            warehouse.purged_bars.folder.location,
        )
    for table in (bars, averages):
        table.compact()
    superseded_locations = [*bars.superseded(), *averages.superseded()]
    return [
        location
        for location in superseded_locations
        if not remove_if_owned(warehouse.spark, location)
    ]
