"""Landing folder sources and incremental processing of newly arrived files."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.files import Folder
from barloom.sources.scratch import scratch_scope

# For CSV and JSON: fail the job if a file doesn't match the declared schema.
_TEXT_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}

# By default a stream skips files over a week older than the newest, and moved files keep their modification time.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class LandedFiles(NamedTuple):
    """A folder of files, or a single file, with a declared schema."""

    spark: SparkSession
    location: str
    schema: str
    format: str = "parquet"

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.location, self.format, self.schema, **_TEXT_OPTIONS
        )

    def stream(self, **options: object) -> DataFrame:
        location = self.location
        if Folder(self.spark, location).is_file():
            # The streaming file source requires a directory or a glob, so turn the file name into a glob.
            parent, separator, file_name = location.rpartition("/")
            location = f"{parent}{separator}{{{file_name}}}"
        return self.spark.readStream.load(
            location,
            self.format,
            self.schema,
            **_TEXT_OPTIONS,
            **_NO_FILE_AGE_LIMIT,
            **options,
        )


def process_available_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Call `handler` with each micro-batch available since the checkpoint and its batch ID, then return. Raise on failure.

    Processing is at-least-once: Spark commits its progress atomically after `handler` returns, so the last batch
    may be replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
