"""Producer delivery reports.

Feeds tag their messages with the feed name, so the topic write is the only commit. A streaming query derives the
reports from the topic. After an interruption, the next run reports only delivered messages that have no report yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.functions.times import within
from barloom.operators.series import Series
from barloom.sources.files import short_digest
from barloom.sources.landed import LandedFiles, process_available_batches
from barloom.sources.scratch import materialize, scratch_scope
from barloom.sources.topic import Topic


def report_deliveries(topic: Topic, location: str) -> None:
    """Write exactly one delivery report, with partition and offset, for each feed-tagged message in the topic."""

    def append_unreported(receipts: DataFrame, _: int) -> None:
        min_sent_micros = receipts.agg(F.unix_micros(F.min("timestamp"))).first()[0]
        if min_sent_micros is None:
            return
        # A report never predates its message, so Parquet statistics prune all reports except those of a replayed batch.
        reports = LandedFiles(
            receipts.sparkSession, location, schemas.DELIVERY_REPORTS_SCHEMA
        ).read()
        existing_reports = reports.where(
            within(min_sent_micros, None, "reported_at")
        ).where("error IS NULL")
        if not existing_reports.isEmpty():
            receipts = receipts.join(
                existing_reports, ["partition", "offset"], "left_anti"
            )
        _append(
            receipts.withColumn("reported_at", F.greatest("timestamp", F.now())),
            location,
        )

    process_available_batches(
        topic.receipts(),
        f"{location.rstrip('/')}/_checkpoint/{short_digest(topic.address)}",
        append_unreported,
    )


def report_failures(
    bars: DataFrame, feed_name: str, error: Exception, location: str
) -> None:
    """Write a failed delivery report for each bar, with no partition or offset.

    Readers deduplicate identical reports, so reports for the same symbol are timestamped one microsecond apart.
    """
    with scratch_scope():
        failed_bars = materialize(
            bars.select("symbol", F.monotonically_increasing_id().alias("row"))
        )
        reports = (
            Series.split(failed_bars, ["symbol"], ["row"])
            .numbered("turn")
            .to_frame()
            .select(
                F.expr("timestamp_micros(unix_micros(now()) + turn) AS reported_at"),
                F.lit(feed_name).alias("feed"),
                "symbol",
                F.lit(f"{type(error).__name__}: {error}".splitlines()[0]).alias(
                    "error"
                ),
            )
        )
        _append(reports, location)


def _append(reports: DataFrame, location: str) -> None:
    reports.to(StructType.fromDDL(schemas.DELIVERY_REPORTS_SCHEMA)).write.parquet(
        location, mode="append"
    )
