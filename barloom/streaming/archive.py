"""Streams with append-only Parquet sinks: the full message archive and the deduplicated feed of bar versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom import schemas
from barloom.functions.times import utc_date, utc_year
from barloom.functions.wire import decode_messages, decode_valid_bars
from barloom.schemas import BAR_COLUMNS, BAR_KEY, MEASURES
from barloom.sources.files import Folder
from barloom.sources.footprint import PAGE_OPTIONS, ScanScope
from barloom.sources.scratch import materialize
from barloom.sources.topic import Topic
from barloom.sources.warehouse import Warehouse
from barloom.streaming.runner import StreamRun, run_batches, run_stream


def archive_messages(
    topic: Topic, warehouse: Warehouse, run: StreamRun = StreamRun()
) -> DataFrame:
    """Append every message to `archive/status=<valid or rejected>/record_date=<date>` and return the archive.

    Valid messages are stored as typed bars, and rejected ones as their reason and raw payload. Spark's
    file sink logs the files of committed batches, so each message is read back exactly once.
    """
    if run.replay:
        raise ValueError(
            "a replay would archive messages twice; archive into a new warehouse instead"
        )
    location = warehouse.location("archive")
    archive_df = decode_messages(topic.stream()).select(
        "partition",
        "offset",
        "recorded_at",
        *(
            F.expr(f"IF(reason IS NULL, {col_name}, NULL) AS {col_name}")
            for col_name in BAR_COLUMNS
        ),
        "reason",
        F.expr("IF(reason IS NULL, NULL, value) AS value"),
        F.expr("IF(reason IS NULL, 'valid', 'rejected') AS status"),
        utc_date("recorded_at").alias("record_date"),
    )
    writer = (
        archive_df.writeStream.format("parquet")
        .option("path", location)
        .partitionBy("status", "record_date")
    )
    run_stream(writer, "archive", warehouse, run)
    return warehouse.spark.read.schema(archive_df.schema).parquet(location)


def pass_on_new_versions(
    topic: Topic, warehouse: Warehouse, run: StreamRun = StreamRun()
) -> DataFrame:
    """Deduplicate bar versions, append the new ones to `distinct_versions` and return the full output.

    Duplicates can arrive years apart, so no watermark could safely expire state. Each batch is anti-joined
    against the existing output instead, which also makes retries idempotent. The output is partitioned
    by month and sorted by symbol, so a batch only scans its own months and symbols.
    """
    output = Folder(warehouse.spark, warehouse.location("distinct_versions"))
    output.create()

    def read_output() -> DataFrame:
        return warehouse.spark.read.schema(f"{schemas.BARS_SCHEMA}, month INT").parquet(
            output.location
        )

    def append_new_versions(batch_df: DataFrame) -> None:
        new_df = batch_df.distinct().withColumn(
            "month", 100 * utc_year() + F.month(utc_date())
        )
        if output.matches("month=*"):
            new_df = materialize(new_df)
            months = [month for (month,) in new_df.select("month").distinct().collect()]
            pruned_df = read_output().where(
                F.col("month").isin(months) & ScanScope.of_symbols(new_df).has_symbol()
            )
            existing_df = pruned_df.join(
                new_df.select(*BAR_KEY), list(BAR_KEY), "left_semi"
            )
            conditions = [f"new.{col_name} = old.{col_name}" for col_name in BAR_KEY]
            conditions += [
                f"new.{col_name} <=> old.{col_name}" for col_name in MEASURES
            ]
            new_df = new_df.alias("new").join(
                existing_df.alias("old"), F.expr(" AND ".join(conditions)), "left_anti"
            )
        writer = (
            new_df.hint("rebalance", "month")
            .sortWithinPartitions("month", *BAR_KEY)
            .write.partitionBy("month")
        )
        writer.options(**PAGE_OPTIONS).parquet(output.location, mode="append")

    run_batches(
        decode_valid_bars(topic.stream()).select(*BAR_COLUMNS),
        append_new_versions,
        "distinct_versions",
        warehouse,
        run,
    )
    return read_output().drop("month")
