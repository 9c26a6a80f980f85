"""Tests that joins on symbol split skewed partitions, with broadcast disabled and a third of the bars on one key."""

import re

import pytest
from pyspark.sql import functions as F

from barloom.analytics import charts, quality
from barloom.analytics.indicators import find_breakouts
from barloom.operators import asof
from barloom.operators.selection import filter_symbols
from barloom.operators.slicing import SLICE_ROWS_SETTING
from barloom.sources.scratch import materialize

_JOIN_ON_SYMBOL = r"SortMergeJoin(\(skew=true\))? \[symbol#\d+\], "


@pytest.fixture
def bars(spark, settings):
    """Return skewed synthetic bars and scale Spark's thresholds down to match the data size."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 32)
    settings(SLICE_ROWS_SETTING, 3_000)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 3)
    ohlcv_exprs = (
        f"10 + rand({seed}) AS {name}"
        for seed, name in enumerate(("open", "high", "low", "close", "volume"))
    )
    key_exprs = (
        "IF(id % 3 = 0, 'INDEX', 'S' || id % 1000) AS symbol",
        "timestamp_seconds(1600000000 + 60 * id) AS timestamp",
    )
    return materialize(
        spark.range(90_000, numPartitions=6).selectExpr(*key_exprs, *ohlcv_exprs)
    )


@pytest.fixture
def requests(bars):
    ranges_df = bars.groupBy("symbol").agg(
        F.min("timestamp").alias("range_from"), F.max("timestamp").alias("range_to")
    )
    return materialize(
        ranges_df.selectExpr(
            "*",
            "xxhash64(symbol) AS request_id",
            "range_to AS requested_at",
            "'ma' AS panel",
        )
    )


def get_skew_join_flags(df) -> list[bool]:
    """Execute the query and return the skew flag of each sort-merge join keyed only on symbol in the final plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    final_plan = execution.executedPlan().toString().split("== Initial Plan ==")[0]
    return [bool(skew) for skew in re.findall(_JOIN_ON_SYMBOL, final_plan)]


def capture_intermediate_results(module, monkeypatch) -> list:
    """Patch the module's `materialize` and return a list that collects the DataFrames passed to it."""
    captured_dfs = []
    monkeypatch.setattr(
        module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def test_filter_symbols_uses_skew_join(bars, requests):
    assert get_skew_join_flags(filter_symbols(bars, requests)) == [True]


def test_volume_profile_uses_skew_join(bars):
    assert get_skew_join_flags(charts.compute_volume_profile(bars)) == [True]


def test_reconciliation_uses_skew_join(bars):
    vendor_df = bars.selectExpr(
        "*", "1L AS fetch_seq", "timestamp AS bar_time", "close AS adj_close"
    ).drop("timestamp")
    assert get_skew_join_flags(quality.reconcile(bars, vendor_df)) == [True]


def test_breakouts_use_skew_join(bars):
    assert get_skew_join_flags(
        find_breakouts(
            bars.withColumn("close", F.unix_seconds("timestamp") + F.rand(0)), days=1
        )
    )[:1] == [True]


def test_as_of_lookup_uses_skew_join(bars, requests, monkeypatch):
    captured_dfs = capture_intermediate_results(asof, monkeypatch)
    charts.get_price_as_of_request(bars, requests)
    assert get_skew_join_flags(captured_dfs[0]) == [True]


def test_average_requests_use_skew_joins(bars, requests, monkeypatch):
    captured_dfs = capture_intermediate_results(charts, monkeypatch)
    charts.serve_average_requests(bars, requests)
    assert get_skew_join_flags(captured_dfs[0]) == [True, True]
