"""Tests for moving averages, using series whose expected values can be computed by hand."""

import math
from datetime import timedelta

import pandas as pd
import pytest

from barloom import schemas
from barloom.analytics.averages import build_sma_rows, compute_moving_averages
from barloom.operators.slicing import SLICE_ROWS_SETTING
from barloom.sources.market_data import MarketData
from tests.build import closes, day, create_df
from tests.compare import to_records

RAMP = [float(n) for n in range(1, 71)]


def averages_by_row(sma_df) -> dict[int, tuple]:
    """Map each 1-based row number in RAMP to its (sma_7, sma_30, sma_60) values."""
    return {
        (row["timestamp"] - day(-1)).days: (row["sma_7"], row["sma_30"], row["sma_60"])
        for row in to_records(sma_df)
    }


def test_averages_are_zero_until_their_window_is_full(spark):
    actual = averages_by_row(
        build_sma_rows(closes(spark, A=RAMP, B=[9.0] * 70)).where("symbol = 'A'")
    )
    assert [actual[n] for n in (6, 7, 29, 30, 59, 60, 70)] == [
        (0, 0, 0),
        (4, 0, 0),
        (26, 0, 0),
        (27, 15.5, 0),
        (56, 44.5, 0),
        (57, 45.5, 30.5),
        (67, 55.5, 40.5),
    ]


@pytest.mark.parametrize("hole", [None, math.nan, math.inf])
def test_average_is_zero_when_window_contains_null_or_non_finite_value(spark, hole):
    actual = averages_by_row(
        build_sma_rows(closes(spark, A=[*RAMP[:9], hole, *RAMP[10:]]))
    )
    assert [actual[n][0] for n in (9, 10, 16, 17)] == [6, 0, 0, 14]
    assert (actual[39][1], actual[40][1], actual[69][2], actual[70][2]) == (
        0,
        25.5,
        0,
        40.5,
    )


def test_extreme_close_does_not_affect_averages_after_leaving_window(spark):
    assert averages_by_row(build_sma_rows(closes(spark, A=[1e300, *RAMP[1:]])))[61] == (
        58,
        46.5,
        31.5,
    )


def test_deduplicates_bars_in_same_second_keeping_latest(spark):
    timestamps = [day(n) for n in range(7)] + [day(6) + timedelta(microseconds=999_999)]
    bars_df = create_df(
        spark,
        schemas.BARS_SCHEMA,
        [
            {"symbol": "A", "timestamp": ts, "close": close}
            for ts, close in zip(timestamps, RAMP)
        ],
    )
    actual = averages_by_row(build_sma_rows(bars_df))
    assert (len(actual), actual[7][0]) == (7, 5)


def test_results_are_identical_regardless_of_slicing_and_partitioning(
    spark, settings, awkward_market
):
    bars_df = MarketData(spark, awkward_market).bars
    expected = sorted(map(tuple, build_sma_rows(bars_df).collect()))
    settings(SLICE_ROWS_SETTING, 7)
    assert (
        sorted(map(tuple, build_sma_rows(bars_df.repartition(5)).collect())) == expected
    )


def test_matches_pandas_rolling_mean_for_any_window_length(spark, tiny_slices):
    values = [None if n == 40 else math.sin(n) * n for n in range(120)]
    window_lengths = (1, 2, 13, 64, 500)
    actual = (
        compute_moving_averages(closes(spark, A=values), {"close": window_lengths})
        .orderBy("timestamp")
        .toPandas()
    )
    for length in window_lengths:
        expected = pd.Series(values).rolling(length).mean()
        pd.testing.assert_series_equal(
            actual[f"close_ma_{length}"].astype(float), expected, check_names=False
        )
