"""Tests for filter pushdown in the vendor data source."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barloom import cli
from barloom.functions.wire import parse_encoded_fields
from barloom.jobs.feeds import Feed
from barloom.sources.market_data import MarketData
from barloom.sources.topic import FolderTopic
from barloom.sources.vendor_source import (
    read_live_vendor,
    register_vendor_source,
    read_vendor_archive,
)
from tests.compare import assert_results_equal

# Fake vendor client that logs every request. Daily bars start at 17:00 UTC, and the symbol "NONE" returns no data.
CLIENT_SOURCE_TEMPLATE = """
import pandas as pd

def client(symbol, start, end):
    with open({log!r}, "a") as log:
        log.write(f"{{symbol}} {{start}} {{end}}\\n")
    days = pd.date_range(start, end, inclusive="left", tz="Asia/Bangkok")
    return pd.DataFrame() if symbol == "NONE" else pd.DataFrame({{"Close": days.day, "Volume": float("inf")}}, days)
"""


@pytest.fixture(scope="module")
def request_log(spark, tmp_path_factory):
    client_dir = tmp_path_factory.mktemp("client")
    (client_dir / "made_up_vendor.py").write_text(
        CLIENT_SOURCE_TEMPLATE.format(log=str(client_dir / "requests"))
    )
    spark.sparkContext.addPyFile(str(client_dir / "made_up_vendor.py"))
    return client_dir / "requests"


@pytest.fixture
def requests(request_log):
    request_log.write_text("")
    return lambda: sorted(request_log.read_text().splitlines())


@pytest.fixture(scope="module")
def archive(spark, sample_market, tmp_path_factory) -> str:
    """Write the sample vendor bars to 24 Parquet files, range-partitioned by year and symbol, and return the path."""
    path = str(tmp_path_factory.mktemp("archive") / "vendor_bars")
    MarketData(spark, sample_market).vendor_bars.repartitionByRange(
        24, F.year("bar_time"), "symbol"
    ).write.parquet(path)
    return path


def partitions(df) -> int:
    return df.rdd.getNumPartitions()


def test_symbol_and_date_filters_prune_archive_partitions(spark, archive):
    parquet_df = spark.read.parquet(archive)
    symbol_filter = F.col("symbol") == parquet_df.agg(F.min("symbol")).first()[0]
    date_filter = Feed.recent(date(2024, 8, 22)).covers()
    partition_counts = []
    for condition in (
        F.lit(True),
        date_filter,
        date_filter & symbol_filter,
        F.col("bar_time") < "1999-01-01",
    ):
        actual_df = read_vendor_archive(spark, archive, condition)
        assert_results_equal(actual_df, parquet_df.where(condition))
        partition_counts.append(partitions(actual_df))
    assert (
        len(parquet_df.inputFiles())
        == partition_counts[0]
        > partition_counts[1]
        > partition_counts[2]
        >= partition_counts[3]
    )


def test_reads_archive_from_hadoop_only_file_system(spark, archive):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.vendor.link./archive", Path(archive).parent.as_uri()
    )
    date_filter = Feed.recent(date(2024, 8, 22)).covers()
    viewfs_df = read_vendor_archive(
        spark, "viewfs://vendor/archive/vendor_bars", date_filter
    )
    assert_results_equal(viewfs_df, spark.read.parquet(archive).where(date_filter))


def test_archive_path_supports_special_characters(spark, archive, tmp_path):
    path = shutil.copytree(archive, tmp_path / "100% of année 2024")
    assert (
        read_vendor_archive(spark, f"file:{path}", "true").count()
        == spark.read.parquet(archive).count()
    )


@pytest.mark.parametrize(
    "condition",
    [
        "bar_time > '2024-08-20' AND bar_time <= '2024-08-22' AND close > 50",
        "bar_time = '2024-08-21' AND symbol != 'ZMAIN.XQ'",
        "symbol IN ('ZMAIN.XQ', 'none', NULL) AND symbol LIKE 'Z%'",
        "symbol = 'ZMAIN.XQ' OR bar_time IS NULL",
    ],
)
def test_pushed_and_residual_filters_match_parquet_scan(spark, archive, condition):
    expected_df = spark.read.parquet(archive).where(condition)
    assert not expected_df.isEmpty()
    assert_results_equal(read_vendor_archive(spark, archive, condition), expected_df)


def test_scan_is_reusable_with_different_filters(spark, archive):
    def get_row_counts(df) -> tuple[int, ...]:
        index_df = df.where("symbol = 'ZMAIN.XQ'")
        return (
            index_df.count(),
            df.count(),
            index_df.union(df.where("bar_time >= '2024-01-01'")).count(),
        )

    condition = "bar_time >= '2023-01-01'"
    assert get_row_counts(
        read_vendor_archive(spark, archive, condition)
    ) == get_row_counts(spark.read.parquet(archive).where(condition))


def test_live_vendor_receives_one_request_per_matching_symbol_and_year(spark, requests):
    condition = "symbol IN ('A', 'NONE', 'unlisted') AND bar_time >= '2023-12-30' AND bar_time < '2024-01-02'"
    rows = read_live_vendor(
        spark,
        ["A", "B", "C", "NONE", ""],
        condition,
        "made_up_vendor:client",
        connections=2,
    ).collect()
    assert sorted((row.symbol, row.close, row.volume) for row in rows) == [
        ("A", day, None) for day in (1, 2, 31)
    ]
    assert len({row.fetch_seq for row in rows}) == 3
    date_ranges = "2023-12-29 2024-01-01", "2024-01-01 2024-01-03"
    assert requests() == [
        f"{symbol} {date_range}"
        for symbol in ("A", "NONE")
        for date_range in date_ranges
    ]


def test_live_vendor_receives_no_requests_for_empty_or_unbounded_scans(spark, requests):
    assert (
        read_live_vendor(spark, ["A"], "symbol = 'B'", "made_up_vendor:client").count()
        == 0
    )
    with pytest.raises(PySparkException, match="name the symbols"):
        register_vendor_source(spark).read.format("vendor").load().count()
    assert requests() == []


def test_publish_and_sql_commands_read_from_live_vendor(spark, tmp_path, requests):
    client_args = ["--client", "made_up_vendor:client"]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    cli.main(
        [
            "publish",
            "recent",
            "--run-date",
            "2024-08-22",
            "--symbols",
            "A",
            "--topic",
            topic.location,
            *client_args,
        ]
    )
    published_timestamps = sorted(
        row.timestamp for row in parse_encoded_fields(topic.read()).collect()
    )
    assert published_timestamps == ["2024-08-21 17:00:00", "2024-08-22 17:00:00"]
    statement = "SELECT close FROM vendor WHERE symbol = 'B' AND bar_time = '2024-03-04 17:00:00'"
    cli.main(
        [
            "sql",
            statement,
            "--warehouse",
            str(tmp_path),
            "--output",
            str(tmp_path / "answer"),
            *client_args,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [(5.0,)]
    with pytest.raises(SystemExit, match="only once"):
        cli.main(
            [
                "sql",
                f"{statement} UNION ALL {statement}",
                "--warehouse",
                str(tmp_path),
                *client_args,
            ]
        )
    assert requests() == ["A 2024-08-20 2024-08-24", "B 2024-03-03 2024-03-06"]
