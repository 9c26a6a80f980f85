"""Reconcile the warehouse and the serving store with an updated symbol list."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.averages import HISTORY_START
from barloom.functions.times import Moment, within
from barloom.jobs.feeds import Feed, download_feed
from barloom.jobs.loads import load_vendor_bars
from barloom.jobs.serving import refresh_serving_data
from barloom.operators.selection import filter_symbols, aggregate_by_symbol
from barloom.sources.footprint import ScanScope
from barloom.sources.scratch import materialize, scratch_scope
from barloom.sources.serving import ServingStore
from barloom.sources.vendor_client import Client
from barloom.sources.warehouse import Warehouse


def get_symbol_statuses(bars: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Return each `symbol` with its `status`: 'added' if only listed, 'retired' if only stored, or 'kept' if both."""
    all_symbols = bars.selectExpr("symbol", "1 AS side").unionByName(
        listed_symbols.selectExpr("symbol", "2 AS side")
    )
    return aggregate_by_symbol(
        all_symbols, F.expr("elt(bit_or(side), 'retired', 'added', 'kept') AS status")
    )


def apply_symbol_list(
    warehouse: Warehouse,
    store: ServingStore,
    listed_symbols: DataFrame,
    vendor: DataFrame | Client,
    start: Moment = HISTORY_START,
) -> DataFrame:
    """Backfill listed symbols that have no bars, retire unlisted symbols, and return the statuses.

    `vendor`, a downloads table or a client, is queried only for added symbols from `start` onward. All bars of a
    retired symbol are archived in `retired_bars` before deletion. The averages (for all symbols) and the serving store
    are updated by streams from the bars table, so rerunning after an interruption at any stage gives the same result.
    """
    refresh_serving_data(warehouse, store, None, start)
    statuses = get_symbol_statuses(warehouse.bars.bars(), listed_symbols)
    with scratch_scope():
        _backfill_symbols(
            statuses.where("status = 'added' AND symbol != ''"),
            vendor,
            warehouse,
            start,
        )
        _retire_symbols(statuses.where("status = 'retired'"), warehouse)
    refresh_serving_data(warehouse, store, None, start)
    return statuses


def _backfill_symbols(
    symbols: DataFrame, vendor: DataFrame | Client, warehouse: Warehouse, start: Moment
) -> None:
    if isinstance(vendor, DataFrame):
        history = filter_symbols(
            vendor.where(ScanScope.of_symbols(symbols).has_symbol()), symbols
        )
    else:
        history = download_feed(
            Feed("added", start, datetime.now(UTC) + timedelta(days=1)), symbols, vendor
        )
    history = materialize(history.where(within(start, None, "bar_time")))
    if not history.isEmpty():
        load_vendor_bars(history, warehouse)


def _retire_symbols(symbols: DataFrame, warehouse: Warehouse) -> None:
    archive = warehouse.retired_bars.create()
    if not symbols.isEmpty():
        bars = warehouse.bars.read(
            narrow=lambda df: filter_symbols(df, symbols),
            near=ScanScope.of_symbols(symbols),
        )
        warehouse.bars.delete(archive.upsert(bars))
