"""Test that the bucketed table matches Series.split without a shuffle and distributes long series across buckets."""

import pytest
from pyspark.sql import functions as F

from barloom.analytics.averages import (
    SMA_LOOKBACK_BARS,
    build_sma_rows,
    build_sma_rows_from_series,
)
from barloom.operators.series import Series
from barloom.operators.slicing import SLICE_ROWS_SETTING
from barloom.plans.defaults import INDEX_SYMBOL
from barloom.sources.market_data import MarketData
from barloom.sources.series_table import SeriesTable
from tests.build import closes
from tests.compare import assert_results_equal


@pytest.mark.parametrize("slice_rows", [25, 1_000_000])
def test_averages_need_no_shuffle_and_no_sort(
    spark, tmp_path, awkward_market, settings, capsys, slice_rows
):
    settings(SLICE_ROWS_SETTING, slice_rows)
    bars = MarketData(spark, awkward_market).bars
    table = SeriesTable(spark, str(tmp_path)).write(bars, buckets=6)
    averages = build_sma_rows_from_series(table.series(SMA_LOOKBACK_BARS, 1))
    averages.explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan
        and "Sort " not in plan
        and "volume" not in plan
    )
    assert_results_equal(averages, build_sma_rows(bars))
    assert_results_equal(
        table.series().numbered().to_frame(), Series.split(bars).numbered().to_frame()
    )


def test_index_symbol_is_distributed_across_buckets(
    spark, tmp_path, awkward_market, tiny_slices
):
    table = SeriesTable(spark, str(tmp_path)).write(
        MarketData(spark, awkward_market).bars, buckets=6
    )
    index_df = build_sma_rows_from_series(table.series(SMA_LOOKBACK_BARS, 1)).where(
        F.col("symbol") == INDEX_SYMBOL
    )
    partition_sizes = [
        count for _, count in index_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 6 and max(partition_sizes) < sum(partition_sizes) / 3


def test_reads_latest_version_even_if_not_registered_in_catalog(spark, tmp_path):
    table = SeriesTable(spark, str(tmp_path)).write(closes(spark))
    assert table.bars().count() == 0
    table.write(closes(spark, A=[1.0, 2.0]), before=3)
    for catalog_table in spark.catalog.listTables("default", "bar_series_*"):
        spark.sql(f"DROP TABLE default.{catalog_table.name}")
    assert_results_equal(
        SeriesTable(spark, str(tmp_path)).bars(), closes(spark, A=[1.0, 2.0])
    )
    with pytest.raises(ValueError, match="only 3 bars before"):
        table.series(before=4)
