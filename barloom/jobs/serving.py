"""Write to the warehouse while keeping its averages and a serving store in sync.

    downloads ─┐          ┌──────────────────► served bars
    topic ─────┼─► bars ──┤
    patches ───┘          └─► averages ──────► served averages

Each arrow is a stream with its own checkpoint, so the job is safe to rerun after an interruption at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.averages import HISTORY_START
from barloom.functions.times import Moment
from barloom.jobs.averages import catch_up_averages
from barloom.jobs.loads import apply_patches, load_vendor_bars
from barloom.operators.selection import Symbols
from barloom.sources.changes import IncompleteWriteError
from barloom.sources.landed import LandedFiles, process_available_batches
from barloom.sources.scratch import materialize
from barloom.sources.serving import ServingStore
from barloom.sources.topic import Topic
from barloom.sources.warehouse import Warehouse
from barloom.streaming.ingest import ingest

log = logging.getLogger(__name__)


def refresh_serving_data(
    warehouse: Warehouse,
    store: ServingStore,
    symbols: Symbols,
    start: Moment = HISTORY_START,
) -> None:
    """Propagate changes in the bars table to the symbols' averages and the serving store."""
    try:
        catch_up_averages(warehouse.create(), symbols, start)
        store.catch_up(warehouse)
    except IncompleteWriteError as error:
        log.warning(
            "%s has an unfinished write; it is served once that has ended or was repeated",
            error,
        )


def sync_serving_store(
    warehouse: Warehouse,
    store: ServingStore,
    symbols: Symbols,
    downloads: LandedFiles | None = None,
    topic: Topic | None = None,
    patches: LandedFiles | None = None,
    start: Moment = HISTORY_START,
) -> None:
    """Ingest new downloads, topic messages and patches, calling `refresh_serving_data` first and after each write.

    Reruns skip files that were already processed, so stale downloads can't overwrite newer messages.
    """

    def refresh(*_: object) -> None:
        refresh_serving_data(warehouse, store, symbols, start)

    refresh()
    if downloads is not None:
        _load_new_files(
            downloads, "downloads", "bar_time", "fetch_seq", load_vendor_bars, warehouse
        )
        refresh()
    if topic is not None:
        ingest(topic, warehouse, after_batch=refresh)
    if patches is not None:
        _load_new_files(
            patches, "patches", "timestamp", "patch_id", apply_patches, warehouse
        )
        refresh()


def _load_new_files(
    files: LandedFiles,
    checkpoint_name: str,
    time_col: str,
    sequence_col: str,
    write_batch: Callable[[DataFrame, Warehouse], object],
    warehouse: Warehouse,
) -> None:
    """Load files that may arrive out of order, skipping rows whose key has landed with a higher `sequence_col`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            recent_rows = files.read().where(
                F.col(sequence_col) >= batch_df.agg(F.min(sequence_col)).first()[0]
            )
            grouped = recent_rows.groupBy(
                F.col("symbol").alias("_symbol"), F.col(time_col).alias("_time")
            )
            max_sequences = materialize(
                grouped.agg(F.max(sequence_col).alias("_newest"))
            )
            is_outdated = F.expr(
                f"symbol = _symbol AND {time_col} = _time AND {sequence_col} < _newest"
            )
            batch_df = batch_df.join(max_sequences, is_outdated, "left_anti")
        write_batch(batch_df, warehouse)

    process_available_batches(
        files.stream(), warehouse.progress(checkpoint_name), process_batch
    )
