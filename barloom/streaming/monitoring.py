"""Streams that monitor the topic: ingest metrics, feed bursts and delivery reconciliation.

Each is a stateful aggregation in update mode. Spark's state store holds the running totals, consistent
with the checkpoint, and the groups updated by each batch are upserted into a table. There is no
watermark, so late data is never dropped and state never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.times import MICROS_PER_MINUTE, period_number
from barloom.functions.wire import REJECT_REASONS, decode_messages, decode_valid_bars
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.scratch import materialize
from barloom.sources.topic import Topic
from barloom.sources.warehouse import Warehouse
from barloom.streaming.runner import StreamRun, run_batches

_METRICS_SCHEMA = "partition BIGINT, window_start TIMESTAMP, " + ", ".join(
    f"{col_name} BIGINT"
    for col_name in ("messages", "body_bytes", "valid", *REJECT_REASONS)
)
_ACTIVITY_SCHEMA = (
    "symbol STRING, period BIGINT, first_sent TIMESTAMP, last_sent TIMESTAMP, "
    "messages BIGINT, oldest_bar TIMESTAMP, newest_bar TIMESTAMP"
)
_DELIVERY_EXCEPTIONS_SCHEMA = "partition BIGINT, offset BIGINT, status STRING, recorded_at TIMESTAMP, reported_at TIMESTAMP"


def maintain_ingest_metrics(
    topic: Topic,
    warehouse: Warehouse,
    run: StreamRun = StreamRun(),
    length: str = "1 hour",
    slide: str = "30 minutes",
) -> KeyedTable:
    """Count messages, bytes and rejects by reason per topic partition and sliding window, in `ingest_metrics`."""
    metrics = warehouse.table(
        "ingest_metrics", _METRICS_SCHEMA, ["partition", "window_start"]
    ).create()
    messages_df = decode_messages(topic.stream()).selectExpr(
        "partition", "recorded_at", "reason", "coalesce(length(value), 0) AS bytes"
    )
    windowed_df = messages_df.groupBy(
        "partition", F.window("recorded_at", length, slide)
    ).agg(
        F.count("*").alias("messages"),
        F.sum("bytes").alias("body_bytes"),
        F.expr("count_if(reason IS NULL) AS valid"),
        *(
            F.expr(f"count_if(reason = '{reason}') AS {reason}")
            for reason in REJECT_REASONS
        ),
    )
    metrics_df = windowed_df.withColumn("window_start", F.col("window.start"))
    run_batches(metrics_df, metrics.upsert, "ingest_metrics", warehouse, run)
    return metrics


def maintain_feed_bursts(
    topic: Topic,
    warehouse: Warehouse,
    run: StreamRun = StreamRun(),
    silence_minutes: int = 30,
) -> DataFrame:
    """Sessionize each symbol's valid messages into bursts, splitting on gaps longer than `silence_minutes`.

    Such a gap can't occur within a tumbling window of that length, so the stream only keeps totals per
    symbol and window, and merges them into bursts at read time. State therefore doesn't grow with message
    volume, and a late message that bridges two bursts needs no retraction.
    """
    max_gap_micros = silence_minutes * MICROS_PER_MINUTE
    table_name = f"feed_activity_{silence_minutes}m"
    activity = warehouse.table(
        table_name, _ACTIVITY_SCHEMA, ["symbol", "period"]
    ).create()
    by_period = decode_valid_bars(topic.stream()).groupBy(
        "symbol", period_number("recorded_at", max_gap_micros).alias("period")
    )
    totals_df = by_period.agg(
        F.min("recorded_at").alias("first_sent"),
        F.max("recorded_at").alias("last_sent"),
        F.count("*").alias("messages"),
        F.min("timestamp").alias("oldest_bar"),
        F.max("timestamp").alias("newest_bar"),
    )
    run_batches(totals_df, activity.upsert, table_name, warehouse, run)

    symbol_window = Window.partitionBy("symbol").orderBy("period")
    gap_micros = F.unix_micros("first_sent") - F.unix_micros(
        F.lag("last_sent").over(symbol_window)
    )
    flagged_df = activity.read().withColumn("opens", gap_micros > max_gap_micros)
    sessionized_df = flagged_df.withColumn(
        "burst", F.count_if("opens").over(symbol_window)
    )
    bursts_df = sessionized_df.groupBy("symbol", "burst").agg(
        F.min("first_sent").alias("burst_start"),
        F.max("last_sent").alias("burst_end"),
        F.sum("messages").alias("messages"),
        F.min("oldest_bar").alias("oldest_bar"),
        F.max("newest_bar").alias("newest_bar"),
    )
    return bursts_df.drop("burst")


def match_deliveries(
    topic: Topic,
    reports: DataFrame,
    warehouse: Warehouse,
    run: StreamRun = StreamRun(),
    slow_minutes: int = 5,
) -> DataFrame:
    """Reconcile a stream of delivery `reports` with the topic and return 'lost', 'unreported' and 'slow' deliveries.

    A stream-stream outer join would require a watermark, so both streams are unioned and grouped by partition and
    offset instead. If the missing side arrives and the delivery wasn't slow, the exception is resolved by setting
    its status to null.
    """
    exceptions = warehouse.table(
        "delivery_exceptions", _DELIVERY_EXCEPTIONS_SCHEMA, ["partition", "offset"]
    ).create()
    acknowledged_df = reports.where(
        "error IS NULL AND partition IS NOT NULL AND offset IS NOT NULL"
    )
    events_df = (
        topic.stream()
        .selectExpr(*exceptions.key, "timestamp AS recorded_at")
        .unionByName(
            acknowledged_df.select(*exceptions.key, "reported_at"),
            allowMissingColumns=True,
        )
    )
    status = F.expr(
        "CASE WHEN recorded_at IS NULL THEN 'lost' WHEN reported_at IS NULL THEN 'unreported' "
        f"WHEN unix_micros(reported_at) - unix_micros(recorded_at) > {slow_minutes * MICROS_PER_MINUTE}L THEN 'slow' END"
    )
    deliveries_df = events_df.groupBy(*exceptions.key).agg(
        F.min("recorded_at").alias("recorded_at"),
        F.min("reported_at").alias("reported_at"),
    )

    def read_open_exceptions() -> DataFrame:
        return exceptions.read().where("status IS NOT NULL")

    def upsert_exceptions(batch_df: DataFrame) -> None:
        if exceptions.is_new():
            exceptions.upsert(batch_df.where("status IS NOT NULL"))
            return
        # Materialize the whole batch first: a join could short-circuit and leave the state store uncommitted.
        batch_df = materialize(batch_df)
        resolved_df = batch_df.where("status IS NULL").join(
            read_open_exceptions(), exceptions.key, "left_semi"
        )
        exceptions.upsert(batch_df.where("status IS NOT NULL").unionByName(resolved_df))

    run_batches(
        deliveries_df.withColumn("status", status),
        upsert_exceptions,
        "delivery_exceptions",
        warehouse,
        run,
    )
    return read_open_exceptions()
