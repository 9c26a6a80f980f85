"""Test that streaming jobs produce the same tables regardless of batching, restarts, duplicates or replays."""

import pytest

from barloom import schemas
from barloom.functions.wire import decode_messages, select_rejected_messages
from barloom.sources.market_data import MarketData
from barloom.sources.topic import FolderTopic, stream_files
from barloom.streaming import archive, monitoring
from tests.awkward_market import at
from tests.build import create_df, message, messages
from tests.compare import assert_results_equal


def _run_message_archive(topic, warehouse, market_data, reports):
    valid_df = archive.archive_messages(topic, warehouse).where("status = 'valid'")
    return valid_df.select("partition", "offset", "recorded_at", *schemas.BAR_COLUMNS)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)


def make_bar(symbol: str, date: str, close: float | None) -> dict:
    return {"symbol": symbol, "timestamp": date, "close": close}


def test_archive_is_partitioned_by_status_and_date(spark, warehouse, awkward_market):
    market_data = MarketData(spark, awkward_market)
    rejected_df = select_rejected_messages(decode_messages(market_data.messages))
    archived_df = archive.archive_messages(market_data.topic, warehouse)
    assert_results_equal(
        archived_df.where("status = 'rejected'").select(*rejected_df.columns),
        rejected_df,
    )
    partition_df = spark.read.parquet(
        warehouse.location("archive/status=valid/record_date=2024-08-11")
    )
    assert (
        partition_df.count()
        == archived_df.where(
            "status = 'valid' AND DATE(recorded_at) = '2024-08-11'"
        ).count()
        > 0
    )


def test_late_message_merges_adjacent_bursts(spark, warehouse, topic):
    def ingest_and_get_burst_sizes(*minutes: int) -> list[int]:
        records = [
            message(
                minute,
                make_bar("A", "2024-08-15", 1),
                at(2024, 8, 20, minute // 60, minute % 60),
            )
            for minute in minutes
        ]
        topic.append(messages(spark, records).coalesce(1))
        return [
            row.messages
            for row in monitoring.maintain_feed_bursts(topic, warehouse)
            .orderBy("burst_start")
            .collect()
        ]

    assert ingest_and_get_burst_sizes(0, 60, 91) == [1, 1, 1]
    assert ingest_and_get_burst_sizes(30) == [3, 1]


def test_delivery_exception_is_cleared_when_missing_message_or_report_arrives(
    spark, warehouse, topic, tmp_path
):
    reports_dir = str(tmp_path / "reports")

    def ingest_and_get_exceptions(
        sent_offsets: list[int], ack_delays: dict[int, int]
    ) -> dict[int, str]:
        topic.append(
            messages(spark, [message(offset, b"") for offset in sent_offsets]).coalesce(
                1
            )
        )
        reports = [
            (at(2024, 8, 20, 0, delay), "recent", None, 0, offset, None)
            for offset, delay in ack_delays.items()
        ]
        create_df(spark, schemas.DELIVERY_REPORTS_SCHEMA, reports).write.parquet(
            reports_dir, mode="append"
        )
        exceptions_df = monitoring.match_deliveries(
            topic,
            stream_files(spark, reports_dir, schemas.DELIVERY_REPORTS_SCHEMA),
            warehouse,
        )
        return dict(exceptions_df.select("offset", "status").collect())

    assert ingest_and_get_exceptions([1, 3, 4], {2: 0, 3: 9}) == {
        1: "unreported",
        2: "lost",
        3: "slow",
        4: "unreported",
    }
    assert ingest_and_get_exceptions([2], {1: 5, 3: 1, 4: 6}) == {4: "slow"}
