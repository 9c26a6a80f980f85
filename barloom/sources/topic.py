"""The topic that feeds publish to and streaming jobs consume, backed by a folder of Parquet files or by Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barloom import schemas
from barloom.functions.times import to_epoch_micros, within
from barloom.functions.wire import encode_bar
from barloom.session import get_shuffle_partitions
from barloom.sources.files import Folder
from barloom.sources.landed import LandedFiles

# Limit the micro-batch size, so that a large backlog is committed incrementally and a failure replays only one batch.
BATCH_BYTES = 64 << 30
BATCH_MESSAGES = 100_000_000

# Logs up to this size are scanned in full to find their end offsets.
SHORT_LOG_BYTES = 1 << 30

# The low bits of `monotonically_increasing_id`, which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """A partitioned log of messages with the columns of `schemas.MESSAGES_SCHEMA`."""

    address: str

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream all retained and future messages, starting from the earliest offset."""

    def publish(self, bars: DataFrame, feed: str | None = None) -> int:
        """Publish one message per bar, keyed by symbol and tagged with `feed` if given. Return the message count.

        Versions of the same bar are published in `sequence` order. A failed write raises, and
        retrying is safe: consumers treat a duplicate as the same version.
        """

    def receipts(self) -> DataFrame:
        """Stream the `feed`, `symbol`, `partition`, `offset` and record `timestamp` of messages tagged with a feed."""


def stream_files(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return LandedFiles(spark, location, schema).stream(**rate_limit)


class FolderTopic:
    """A topic stored as Parquet files in one folder. Supports one producer at a time.

    Each publish adds at most one file per partition. `partitions` defaults to the number of shuffle partitions.
    The feed tag is stored in an extra `feed` column, which is not exposed to message consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = "bars",
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.location = str(location)
        self.address = Folder(spark, self.location).qualified()
        self.name = name
        self.files_per_batch = files_per_batch
        self.partitions = partitions

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(self.location)

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.location, schemas.MESSAGES_SCHEMA, self.files_per_batch
        )

    def receipts(self) -> DataFrame:
        schema = "feed STRING, key BINARY, partition BIGINT, offset BIGINT, timestamp TIMESTAMP"
        return _to_delivery_receipts(stream_files(self.spark, self.location, schema))

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. when mirroring another topic."""
        messages.write.mode("append").parquet(self.location)

    def publish(self, bars: DataFrame, feed: str | None = None) -> int:
        """Publish bars range-partitioned by `sequence`, with one task per topic partition.

        All messages from one call share a record timestamp later than any in the log, so sorting by (timestamp,
        partition, offset) puts them in `sequence` order, after all previously published messages.
        """
        partitions = self.partitions or get_shuffle_partitions(self.spark)
        next_offsets, record_time = self._log_end(partitions)
        first_offset = F.from_json(F.lit(str(next_offsets)), "ARRAY<BIGINT>")[
            F.spark_partition_id()
        ]
        observation = Observation()
        self.append(
            bars.repartitionByRange(partitions, "sequence")
            .sortWithinPartitions("sequence")
            .select(
                F.spark_partition_id().cast("long").alias("partition"),
                (
                    first_offset
                    + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
                ).alias("offset"),
                F.timestamp_micros(F.lit(record_time)).alias("timestamp"),
                F.lit(self.name).alias("topic"),
                *_key_value_columns(),
                *([F.lit(feed).alias("feed")] if feed else []),
            )
            .observe(observation, F.count("*").alias("messages"))
        )
        return observation.get.get("messages", 0)

    def tail(self, partitions: int) -> DataFrame:
        """Return messages that include the latest overall and the last in each of the first `partitions` partitions.

        For a large log, the most recently modified files give a lower bound on the high watermarks. Filtering on that
        bound lets Parquet statistics skip older files, and stays correct even if modification times are misleading.
        """
        if Folder(self.spark, self.location).size() <= SHORT_LOG_BYTES:
            return self.read()
        files_df = self.spark.read.format("binaryFile").load(self.location)
        recent_paths = [
            path
            for (path,) in files_df.orderBy(F.desc("modificationTime"))
            .select("path")
            .take(2 * partitions)
        ]
        watermarks = _get_partition_high_watermarks(
            self.read().where(
                F.col("_metadata.file_name").isin(
                    [path.split("/")[-1] for path in recent_paths]
                )
            )
        )
        offsets = {
            partition: offset
            for partition, offset, _ in watermarks
            if 0 <= partition < partitions
        }
        if not offsets:
            return self.read()
        has_recent_timestamp = within(
            max(last_time for *_, last_time in watermarks), None
        )
        has_high_offset = (F.col("partition") < partitions) & (
            F.col("offset") >= min(offsets.values())
        )
        in_unseen_partition = F.col("partition").isin(
            sorted(set(range(partitions)) - offsets.keys())
        )
        return self.read().where(
            has_recent_timestamp | has_high_offset | in_unseen_partition
        )

    def _log_end(self, partitions: int) -> tuple[list[int], int]:
        """Return the next offset for each partition and the next record timestamp in microseconds."""
        offsets = [0] * partitions
        record_time = to_epoch_micros(datetime.now(UTC))
        if Folder(self.spark, self.location).exists():
            for partition, offset, last_time in _get_partition_high_watermarks(
                self.tail(partitions)
            ):
                record_time = max(record_time, last_time + 1)
                if 0 <= partition < partitions:
                    offsets[partition] = offset + 1
        return offsets, record_time


class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` connector, to which `options` are passed unchanged.

    The feed tag is stored in the `feed` record header.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.address = f"{bootstrap_servers}/{name}"
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", BATCH_MESSAGES)
        )

    def receipts(self) -> DataFrame:
        reader = self.spark.readStream.options(
            maxOffsetsPerTrigger=BATCH_MESSAGES, includeHeaders=True
        )
        return _to_delivery_receipts(
            self._load(
                reader,
                "STRING(get(filter(headers, one -> one.key = 'feed'), 0).value) AS feed",
            )
        )

    def publish(self, bars: DataFrame, feed: str | None = None) -> int:
        """Publish all versions of a bar in order from one task. They share a key, so they go to the same partition."""
        observation = Observation()
        records_df = (
            bars.repartition(*schemas.BAR_KEY)
            .sortWithinPartitions("sequence")
            .select(*_key_value_columns())
        )
        if feed:
            header = F.struct(
                F.lit("feed").alias("key"), F.lit(feed).cast("binary").alias("value")
            )
            records_df = records_df.withColumn("headers", F.array(header))
        writer = records_df.observe(observation, F.count("*").alias("messages")).write
        writer.format("kafka").options(**self.options, topic=self.name).save()
        return observation.get.get("messages", 0)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, *extra_exprs: str
    ) -> DataFrame:
        # Offsets that expired before being consumed are skipped; the offset gap audit reports them.
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }
        records_df = reader.format("kafka").options(**options).load()
        columns = (
            "BIGINT(partition) AS partition",
            "offset",
            "timestamp",
            "topic",
            "key",
            "value",
        )
        return records_df.selectExpr(*columns, *extra_exprs)


def _get_partition_high_watermarks(messages: DataFrame) -> list[tuple[int, int, int]]:
    """Return (partition, max offset, max record timestamp in microseconds) for each partition."""
    return (
        messages.groupBy("partition")
        .agg(F.max("offset"), F.unix_micros(F.max("timestamp")))
        .collect()
    )


def _to_delivery_receipts(messages: DataFrame) -> DataFrame:
    tagged_df = messages.where("feed IS NOT NULL")
    return tagged_df.selectExpr(
        "feed", "STRING(key) AS symbol", "partition", "offset", "timestamp"
    )


def _key_value_columns() -> list[Column]:
    """Return the serialized key and value columns. Apply after the shuffle, as the text is much larger than the numbers."""
    return [
        F.col("symbol").cast("binary").alias("key"),
        encode_bar().cast("binary").alias("value"),
    ]
