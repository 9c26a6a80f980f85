"""Tests for the core jobs' physical plans: column pruning, predicate pushdown, shuffles and JVM-only execution."""

import pytest

from barloom.analytics.averages import build_sma_rows
from barloom.analytics.charts import get_candle_series
from barloom.functions.times import within
from barloom.functions.wire import decode_valid_bars
from barloom.operators.slicing import TASK_COLUMN
from barloom.plans import market
from barloom.plans.defaults import CHART_FROM, CHART_TO, INDEX_SYMBOL
from barloom.sources.market_data import MarketData
from tests.build import closes


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_averages_read_three_columns_and_shuffle_once(spark, awkward_market, plan_of):
    plan = plan_of(
        build_sma_rows(
            MarketData(spark, awkward_market).bars.where(within("2020-01-01", None))
        )
    )
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp,close:double>" in plan
    assert "GreaterThanOrEqual(timestamp" in plan
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert "Python" not in plan


def test_slicing_long_series_adds_no_extra_shuffle_of_bars(
    spark, awkward_market, tiny_slices, plan_of
):
    plan = plan_of(build_sma_rows(MarketData(spark, awkward_market).bars))
    # The bars are the leftmost input, so all their downstream operators are printed above their scan.
    downstream_plan, _ = plan.split("FileScan")
    (shuffle,) = [line for line in downstream_plan.splitlines() if "Exchange" in line]
    assert TASK_COLUMN in shuffle


def test_candle_series_pushes_down_symbol_and_range_filters(
    spark, awkward_market, plan_of
):
    plan = plan_of(
        get_candle_series(
            MarketData(spark, awkward_market).bars, INDEX_SYMBOL, CHART_FROM, CHART_TO
        )
    )
    pushed_filters = plan.split("PushedFilters")[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            f"EqualTo(symbol,{INDEX_SYMBOL})",
            "GreaterThanOrEqual",
            "LessThanOrEqual",
        )
    )


def test_messages_are_decoded_once_regardless_of_filters(
    spark, awkward_market, plan_of
):
    bars_df = decode_valid_bars(MarketData(spark, awkward_market).messages)
    plan = plan_of(
        bars_df.where(within("2020-01-01", "2024-08-31")).where("symbol != 'A'")
    )
    assert plan.count("from_json(") == plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_small_merge_does_not_shuffle_table(spark, warehouse, plan_of):
    warehouse.bars.seed(closes(spark, A=[1.0] * 50))
    warehouse.bars.upsert_bars(closes(spark, A=[2.0]))
    assert "Exchange hashpartitioning" not in plan_of(warehouse.bars.bars())


def test_top_movers_uses_partial_group_limit(spark, awkward_market, plan_of):
    group_limits = [
        line
        for line in plan_of(market.top_movers(spark, awkward_market)).splitlines()
        if "GroupLimit" in line
    ]
    assert any("Partial" in line for line in group_limits)
