"""Test that long series are distributed across tasks and give the same results as unsplit processing."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom.operators import components
from barloom.operators.asof import asof_join
from barloom.operators.components import connected_components
from barloom.operators.salting import salted_join
from barloom.operators.series import Series, max_fold, min_fold, total
from barloom.operators.slicing import SLICE_COLUMN, SLICE_ROWS_SETTING
from barloom.operators.trailing import trailing_aggregates
from tests.build import day, create_df
from tests.compare import assert_results_equal, to_records


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame with a null-key series and a hot key that holds a third of the rows.

    The hot key's timestamps are clustered within about a second, apart from a few outliers.
    """
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN NULL ELSE STRING(id % 500) END AS symbol",
        "timestamp_micros(IF(id % 999 = 0, id * 100000000000L, id)) AS timestamp",
        "IF(id % 7 = 0, NULL, hash(id) % 100) AS value",
    )


def test_hot_key_is_split_into_balanced_slices(spark):
    series = Series.split(create_skewed_df(spark, 1_800_000), before=59)
    slice_sizes = [
        count
        for _, count in series.rows.where("symbol = 'hot'")
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert len(slice_sizes) >= 9
    assert max(slice_sizes) < 1_800_000 / 20
    assert 600_000 < sum(slice_sizes) < 600_000 * 1.2
    tasks = (
        series.shuffle()
        .rows.where("symbol = 'hot'")
        .groupBy(F.spark_partition_id())
        .agg(F.count_distinct(SLICE_COLUMN))
    )
    slices_per_task = [count for _, count in tasks.collect()]
    assert (
        len(slices_per_task) == 8 and max(slices_per_task) - min(slices_per_task) <= 1
    )


def test_short_series_are_not_sliced(spark):
    assert not Series.split(create_skewed_df(spark, 3_000)).sliced


@pytest.mark.parametrize("slice_rows", [2, 40, 3_000])
def test_window_frames_and_running_aggregates_match_unsplit_window(
    spark, settings, slice_rows
):
    df = create_skewed_df(spark, 30_000 if slice_rows > 100 else 7_000)
    window = Window.partitionBy("symbol").orderBy("timestamp")
    expected = df.withColumns(
        {
            "around": F.sum("value").over(window.rowsBetween(-9, 4)),
            "so_far": F.sum("value").over(window),
            "best_before": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "worst_from_here": F.min("value").over(
                Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
            ),
            "position": F.row_number().over(window),
        }
    )
    settings(SLICE_ROWS_SETTING, slice_rows)
    series = Series.split(df, before=9, after=4)
    assert series.sliced
    series = series.with_columns(
        around=F.sum("value").over(series.window.rowsBetween(-9, 4))
    ).running(
        so_far=total("value"),
        best_before=max_fold("value").excluding_current(),
        worst_from_here=min_fold("value").from_the_end(),
        position=total(F.lit(1)),
    )
    assert_results_equal(series.to_frame(), expected)


@pytest.mark.parametrize("includes_current", [True, False])
def test_trailing_aggregates_match_range_frame(spark, tiny_slices, includes_current):
    df = create_skewed_df(spark, 4_000).where("symbol IS NOT NULL")
    span_micros = 600
    frame_bounds = (1 - span_micros, 0) if includes_current else (-span_micros, -1)
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_micros("timestamp"))
        .rangeBetween(*frame_bounds)
    )
    expected = df.withColumns(
        {"sum": F.sum("value").over(window), "top": F.max("value").over(window)}
    )
    aggregates = {"sum": total("value"), "top": max_fold("value")}
    assert_results_equal(
        trailing_aggregates(
            df, span_micros, aggregates, includes_current=includes_current
        ),
        expected,
    )


@pytest.mark.parametrize(("strictly_before", "on_the_dot"), [(False, 20), (True, 10)])
def test_asof_join_matches_latest_preceding_row(
    spark, tiny_slices, strictly_before, on_the_dot
):
    right_df = create_df(
        spark,
        "symbol STRING, timestamp TIMESTAMP, value INT",
        [("A", day(n), n) for n in (0, 10, 20, 30)],
    )
    lookups = [
        ("A", day(15), 10),
        ("A", day(99), 30),
        ("B", day(15), None),
        (None, day(15), None),
    ]
    lookups += [("A", day(20), on_the_dot)] * 100
    left_df = create_df(
        spark,
        "id INT, symbol STRING, at TIMESTAMP, expected INT",
        [(n, *row) for n, row in enumerate(lookups)],
    )
    joined_df = asof_join(
        left_df, right_df, at="at", distinct_by=["id"], strictly_before=strictly_before
    )
    assert joined_df.count() == len(lookups)
    assert joined_df.where("NOT found.value <=> expected").isEmpty()


def test_connected_components_handles_long_chains_and_large_stars_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(components, "_LOCAL_EDGES", 100)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    chain, star, pair = (
        rng.sample([f"{prefix}{n}" for n in range(size)], size)
        for prefix, size in (("c", 600), ("s", 300), ("Đ", 2))
    )
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(reversed(pair)),
        ("x", "x"),
    ]
    components_df = connected_components(
        create_df(spark, "a STRING, b STRING", edges).repartition(8), "a", "b"
    )
    assert sorted(to_records(components_df), key=lambda row: row["node"]) == [
        {"node": node, "root": min(component)}
        for component in (chain, star, pair)
        for node in sorted(component)
    ]


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = create_skewed_df(spark, 6_000).select("symbol", "timestamp")
    lookup_df = (
        skewed_df.select("symbol")
        .distinct()
        .where("symbol != '7'")
        .selectExpr("*", "explode(array(1, 2)) AS n")
    )
    joined_df = salted_join(
        skewed_df, lookup_df, "symbol", spread_by=["timestamp"], rows_per_copy=20
    )
    assert_results_equal(joined_df, skewed_df.join(lookup_df, "symbol"))
    rows_per_task = Counter(
        row.task
        for row in joined_df.select("*", F.spark_partition_id().alias("task")).collect()
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 5
