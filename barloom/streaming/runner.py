"""Run streaming queries, either resuming from a checkpoint or replaying from the beginning."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barloom.sources.files import Folder
from barloom.sources.scratch import scratch_scope
from barloom.sources.warehouse import Warehouse
from barloom.streaming.batch_counts import BatchCountListener


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and metrics settings for a streaming query.

    By default, the query resumes from its checkpoint in the warehouse, processes the available data and stops.
    `follow` keeps it running at the given trigger interval, such as "30 seconds". `replay` starts a new pass from
    the earliest retained message; the old checkpoint is left in place, and later runs resume from the new one.
    If `counts` is set, each batch's size and duration are written to that folder.
    """

    progress: str | None = None
    follow: str | None = None
    replay: bool = False
    counts: str | None = None

    def progress_folder(self, warehouse: Warehouse, name: str) -> Folder:
        return Folder(warehouse.spark, self.progress or warehouse.progress(name))

    def pass_number(self, warehouse: Warehouse, name: str) -> int:
        pass_folders = self.progress_folder(warehouse, name).matches("pass=*")
        latest_pass = max(
            (int(folder.removeprefix("pass=")) for folder in pass_folders), default=0
        )
        return latest_pass + 1 if self.replay else max(latest_pass, 1)


class BatchId(NamedTuple):
    """Identifies a micro-batch by its zero-based number within one pass over the source. Stable across retries."""

    pass_number: int
    number: int


def run_stream(
    writer: DataStreamWriter, name: str, warehouse: Warehouse, run: StreamRun
) -> None:
    """Run a query until it has caught up or, if `run.follow` is set, until it is stopped. Raises if the query fails."""
    pass_number = run.pass_number(warehouse, name)
    query_name = f"{name}-{uuid.uuid4().hex}"
    checkpoint = f"{run.progress_folder(warehouse, name).location}/pass={pass_number}"
    writer = writer.queryName(query_name).option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=run.follow)
        if run.follow
        else writer.trigger(availableNow=True)
    )
    with ExitStack() as stack:
        if run.counts:
            listener = BatchCountListener(
                Folder(warehouse.spark, run.counts), query_name, name, pass_number
            )
            stack.enter_context(listener.listening())
        query = writer.start()
        stack.callback(query.stop)
        query.awaitTermination()


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame], object],
    name: str,
    warehouse: Warehouse,
    run: StreamRun,
) -> None:
    """Call `handle` on each micro-batch. For a streaming aggregation, a batch contains only the updated groups.

    Spark commits the batch to the checkpoint after `handle` returns, so the last batch is retried after a crash.
    Handlers must be idempotent.
    """
    run_numbered_batches(
        stream, lambda batch_df, _: handle(batch_df), name, warehouse, run
    )


def run_numbered_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, BatchId], object],
    name: str,
    warehouse: Warehouse,
    run: StreamRun,
) -> None:
    """Like `run_batches`, but also pass the `BatchId` to the handler."""
    pass_number = run.pass_number(warehouse, name)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch_scope():
            handle(batch_df, BatchId(pass_number, batch_number))

    run_stream(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        name,
        warehouse,
        run,
    )
