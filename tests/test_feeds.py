"""Tests for downloading, publishing and the end-to-end pipeline."""

import os
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barloom import schemas
from barloom.analytics.quality import reconcile
from barloom.analytics.vendor import find_adjustment_steps, get_latest_versions
from barloom.functions.wire import decode_valid_bars
from barloom.jobs import pipeline
from barloom.jobs.feeds import Feed, get_feed_bars, land_downloads, publish
from barloom.plans import feeds_sql
from barloom.plans.defaults import RUN_DATE
from barloom.sources.market_data import MarketData
from barloom.sources.topic import FolderTopic
from tests.awkward_market import at
from tests.build import day, create_df
from tests.compare import assert_results_equal, to_records, run_sql

AUGUST_16 = date(2024, 8, 16)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def vendor(spark, rows):
    return create_df(
        spark,
        schemas.VENDOR_BARS_SCHEMA,
        [
            dict(zip(("fetch_seq", "bar_time", "close"), row), symbol="A")
            for row in rows
        ],
    )


def test_downloads_deduplicate_symbols_and_supersede_earlier_versions(spark, tmp_path):
    def make_client(close):
        # Fake vendor: A uses a local time zone, B has only a Close column, and other symbols have no data.
        def fake_client(symbol, start, end):
            days = pd.date_range(start, end, inclusive="left")
            responses = {
                "A": pd.DataFrame(
                    {"Close": close, "Volume": [5, None], "Note": "x"},
                    days.tz_localize("Asia/Bangkok"),
                ),
                "B": pd.DataFrame({"Close": close}, days),
            }
            return responses.get(symbol, pd.DataFrame())

        return fake_client

    symbols_df = create_df(
        spark, "symbol STRING", [("A",), ("A",), ("B",), ("C",), ("",)]
    )
    landing_path = str(tmp_path / "vendor")
    for close in (1.0, 2.0):
        assert (
            land_downloads(
                Feed.recent(AUGUST_16), symbols_df, landing_path, make_client(close)
            )
            == 4
        )
    latest_df = get_latest_versions(spark.read.parquet(landing_path)).select(
        "symbol", "timestamp", "close", "volume", "versions"
    )
    assert sorted(tuple(row.values()) for row in to_records(latest_df)) == [
        ("A", at(2024, 8, 14, 17), 2.0, 5.0, 2),
        ("A", at(2024, 8, 15, 17), 2.0, None, 2),
        ("B", at(2024, 8, 15), 2.0, None, 2),
        ("B", at(2024, 8, 16), 2.0, None, 2),
    ]


def test_classifies_adjustment_steps(spark):
    factors = [0.25, 0.25, 0.5, 0.5001, None, 0.52, 0.51, 0.051]
    rows = [
        {
            "fetch_seq": n,
            "symbol": "A",
            "bar_time": day(n),
            "close": 10.0,
            "adj_close": factor and 10 * factor,
        }
        for n, factor in enumerate(factors)
    ]
    steps_df = find_adjustment_steps(create_df(spark, schemas.VENDOR_BARS_SCHEMA, rows))
    kinds_by_day = {row.effective_date.day: row.kind for row in steps_df.collect()}
    assert kinds_by_day == {
        3: "split",
        6: "dividend",
        7: "inconsistent",
        8: "reverse_split",
    }


def test_history_and_recent_feeds_have_no_gap_or_overlap(spark):
    timestamps = [
        at(2019, 12, 31),
        at(2020, 1, 1),
        at(2024, 8, 14, 23, 59, 59),
        at(2024, 8, 15),
        at(2024, 8, 16, 23),
        at(2024, 8, 17),
        None,
    ]
    vendor_df = vendor(spark, [(n, ts, 1.0) for n, ts in enumerate(timestamps)])
    feed_timestamps = [
        [row["timestamp"] for row in to_records(get_feed_bars(feed, vendor_df, ["A"]))]
        for feed in (Feed.history(AUGUST_16), Feed.recent(AUGUST_16))
    ]
    assert feed_timestamps == [timestamps[1:3], timestamps[3:5]]


def test_publish_preserves_version_order_and_continues_offsets_across_runs(
    spark, topic
):
    for start_seq in (0, 500):
        vendor_df = vendor(
            spark,
            [
                (n, at(2024, 8, 16), float(n))
                for n in reversed(range(start_seq, start_seq + 500))
            ],
        )
        assert publish(Feed.recent(AUGUST_16), vendor_df, None, topic) == 500
    ordered_df = decode_valid_bars(topic.read()).orderBy(*schemas.MESSAGE_ORDER)
    assert [row.close for row in ordered_df.collect()] == list(range(1_000))
    for row in (
        topic.read()
        .groupBy("partition")
        .agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
        .collect()
    ):
        assert row.offsets == list(range(len(row.offsets)))


def test_duplicate_messages_are_distributed_across_partitions(spark, topic):
    publish(
        Feed.recent(AUGUST_16),
        vendor(spark, [(1, at(2024, 8, 16), 1.0)] * 4_000),
        None,
        topic,
    )
    partition_sizes = [
        count for _, count in topic.read().groupBy("partition").count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_000


def test_partition_count_can_change_between_runs(spark, tmp_path):
    for num_partitions, start_seq in ((3, 0), (1, 30), (2, 60)):
        topic = FolderTopic(spark, str(tmp_path), partitions=num_partitions)
        vendor_df = vendor(
            spark,
            [(n, at(2024, 8, 16), float(n)) for n in range(start_seq, start_seq + 30)],
        )
        publish(Feed.recent(AUGUST_16), vendor_df, None, topic)
    messages = decode_valid_bars(topic.read()).orderBy(*schemas.MESSAGE_ORDER).collect()
    assert [row.close for row in messages] == list(range(90))
    assert len({(row.partition, row.offset) for row in messages}) == 90 and {
        row.partition for row in messages
    } == {0, 1, 2}


def test_end_offsets_of_large_log_are_read_from_latest_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barloom.sources.topic.SHORT_LOG_BYTES", 0)
    topic = FolderTopic(spark, str(tmp_path / "a topic"), partitions=2)
    for start_seq in range(0, 100, 20):
        vendor_df = vendor(
            spark,
            [(n, at(2024, 8, 16), float(n)) for n in range(start_seq, start_seq + 20)],
        )
        publish(Feed.recent(AUGUST_16), vendor_df, None, topic)
    messages = decode_valid_bars(topic.read()).orderBy(*schemas.MESSAGE_ORDER).collect()
    assert [row.close for row in messages] == list(range(100))
    assert sorted((row.partition, row.offset) for row in messages) == [
        divmod(n, 50) for n in range(100)
    ]
    tail_df = topic.tail(2)
    assert tail_df.count() == 20
    assert (
        "PushedFilters: [Or(" in tail_df._jdf.queryExecution().executedPlan().toString()
    )


def test_end_offsets_of_large_log_do_not_depend_on_file_mtimes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barloom.sources.topic.SHORT_LOG_BYTES", 0)
    topic = FolderTopic(spark, str(tmp_path), partitions=2)

    def append_messages(*positions):
        rows = [
            dict(zip(("partition", "offset", "timestamp"), position))
            for position in positions
        ]
        create_df(spark, schemas.MESSAGES_SCHEMA, rows).write.option(
            "maxRecordsPerFile", 1
        ).parquet(topic.location, mode="append")

    append_messages((0, 70, day(0)), (1, 3, day(0)), (5, 0, at(2100, 1, 1)))
    for path in Path(topic.location).glob("*.parquet"):
        os.utime(path, (0, 0))
    append_messages(*((0, offset, day(1)) for offset in range(10, 15)))
    publish(
        Feed.recent(AUGUST_16),
        vendor(spark, [(n, at(2024, 8, 16), 1.0) for n in range(2)]),
        None,
        topic,
    )
    published = to_records(topic.read().where("value IS NOT NULL").orderBy("partition"))
    assert [(row["partition"], row["offset"]) for row in published] == [(0, 71), (1, 4)]
    assert all(row["timestamp"] > at(2100, 1, 1) for row in published)


def test_publish_raises_on_write_failure_and_succeeds_on_retry(spark, topic):
    vendor_df = vendor(spark, [(n, at(2024, 8, 16), 1.0) for n in range(50)])
    failing_df = vendor_df.withColumn(
        "close", F.expr("IF(fetch_seq = 49, raise_error('made-up failure'), close)")
    )
    with pytest.raises(PySparkException):
        publish(Feed.recent(AUGUST_16), failing_df, None, topic)
    assert (
        publish(Feed.recent(AUGUST_16), vendor_df, None, topic)
        == topic.read().count()
        == 50
    )


def test_empty_feed_publishes_no_messages(spark, topic):
    assert (
        publish(
            Feed.recent(AUGUST_16),
            vendor(spark, [(1, at(2021, 1, 1), 1.0)]),
            ["A"],
            topic,
        )
        == 0
    )


@pytest.mark.parametrize("stage", ["ingest", "refresh_averages"])
def test_pipeline_can_be_rerun_after_stage_failure(
    spark, warehouse, topic, awkward_market, monkeypatch, stage
):
    data = MarketData(spark, awkward_market)

    def fail_stage(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(pipeline, stage, fail_stage)
        pipeline.run_pipeline(
            data.vendor_bars, data.tracked_symbols, topic, warehouse, RUN_DATE
        )
    pipeline.run_pipeline(
        data.vendor_bars, data.tracked_symbols, topic, warehouse, RUN_DATE
    )
    assert_results_equal(
        warehouse.averages.read(), run_sql(feeds_sql.FEEDS_TO_SMA_TABLE, awkward_market)
    )
