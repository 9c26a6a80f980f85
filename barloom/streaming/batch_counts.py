"""Micro-batch metrics collected from Spark's progress events, without an extra pass over the data."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from barloom.sources.files import Folder

log = logging.getLogger(__name__)

BATCH_COUNTS_SCHEMA = (
    "stream STRING, pass BIGINT, batch BIGINT, started_at TIMESTAMP, milliseconds BIGINT, "
    "messages BIGINT, accepted BIGINT, rejected BIGINT"
)

_VALIDATION_OBSERVATION = "validation"
_LAST_EVENT_TIMEOUT_SECONDS = 60


def with_validation_counts(decoded_df: DataFrame) -> DataFrame:
    """Add accepted and rejected message counts to the stream's progress events as observed metrics."""
    counts = F.expr("count_if(reason IS NULL) AS accepted"), F.count("reason").alias(
        "rejected"
    )
    return decoded_df.observe(_VALIDATION_OBSERVATION, *counts)


def read_batch_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per completed batch. `accepted` and `rejected` are null for streams that don't observe them.

    These metrics are best-effort and meant for monitoring: recomputed rows are double-counted, and a killed
    process may not record its last batch. Use the `Ledger` for exact counts.
    """
    return spark.read.schema(BATCH_COUNTS_SCHEMA).json(location, mode="DROPMALFORMED")


class BatchCountListener(StreamingQueryListener):
    """Writes a JSON metrics file for each batch of the query named `query_name`. A retried batch overwrites its file."""

    def __init__(self, folder: Folder, query_name: str, stream: str, pass_number: int):
        self.folder = folder
        self.query_name = query_name
        self.labels = {"stream": stream, "pass": pass_number}
        self.run_id = None
        self.ended = threading.Event()

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Register the listener for the duration of the context.

        Events are delivered asynchronously, so on exit this waits for the query's termination event.
        """
        streams = self.folder.spark.streams
        self.folder.create()
        streams.addListener(self)
        try:
            yield
        finally:
            if self.run_id and not self.ended.wait(_LAST_EVENT_TIMEOUT_SECONDS):
                log.warning(
                    "the last batches of %s may be missing from %s",
                    self.query_name,
                    self.folder.location,
                )
            streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name != self.query_name or "addBatch" not in progress.durationMs:
            return
        validation_counts = progress.observedMetrics.get(_VALIDATION_OBSERVATION)
        record = {
            **self.labels,
            "batch": progress.batchId,
            "started_at": progress.timestamp,
            "milliseconds": progress.batchDuration,
            "messages": progress.numInputRows,
            **(validation_counts.asDict() if validation_counts else {}),
        }
        self.folder.write_text(
            "{stream}-{pass}-{batch}.json".format_map(record), json.dumps(record)
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.run_id:
            self.ended.set()
