"""Test recursive indicators against plain Python reference implementations that loop over each full series."""

import random
from itertools import groupby

import pytest

from barloom.analytics.indicators import compute_rsi_and_atr
from barloom.analytics.swings import find_swings
from barloom.operators.slicing import SLICE_ROWS_SETTING
from barloom.plans import indicators
from tests.build import closes
from tests.compare import assert_results_equal, to_records, run_sql


def load_usable_series(data_dir: str, *price_columns: str):
    condition = " AND ".join(
        f"isfinite({name}) AND {name} > 0" for name in price_columns
    )
    return group_by_symbol(
        to_records(
            run_sql(
                f"FROM stored_bars WHERE {condition} ORDER BY symbol, timestamp",
                data_dir,
            )
        )
    )


def group_by_symbol(bars: list[dict]) -> list[list[dict]]:
    return [list(series) for _, series in groupby(bars, lambda bar: bar["symbol"])]


def key(bar: dict) -> dict:
    return {"symbol": bar["symbol"], "timestamp": bar["timestamp"]}


def reference_macd(bars):
    fast = slow = bars[0]["close"]
    signal = 0.0
    for bar in bars:
        fast += 2 / 13 * (bar["close"] - fast)
        slow += 2 / 27 * (bar["close"] - slow)
        signal += 2 / 10 * (fast - slow - signal)
        yield {
            **key(bar),
            "ema_12": fast,
            "ema_26": slow,
            "macd": fast - slow,
            "macd_signal": signal,
        }


def reference_rsi_and_atr(bars):
    price_moves = [
        (
            max(bar["close"] - prev_bar["close"], 0),
            max(prev_bar["close"] - bar["close"], 0),
            max(bar["high"], prev_bar["close"]) - min(bar["low"], prev_bar["close"]),
        )
        for prev_bar, bar in zip(bars, bars[1:])
    ]
    smoothed = [sum(seed_values) / 14 for seed_values in zip(*price_moves[:14])]
    for move_index, bar in enumerate(bars[14:], 13):
        if move_index > 13:
            smoothed = [
                (13 * prev_avg + value) / 14
                for prev_avg, value in zip(smoothed, price_moves[move_index])
            ]
        gain, loss, true_range = smoothed
        yield {
            **key(bar),
            "rsi_14": 100 * gain / (gain + loss) if gain + loss else 50.0,
            "atr_14": true_range,
        }


def reference_swings(bars):
    candidate, kind, swing_number = bars[0], "peak", 0
    for bar in bars[1:]:
        close, extreme = bar["close"], candidate["close"]
        if close > extreme if kind == "peak" else close < extreme:
            candidate = bar
        elif close <= 0.875 * extreme if kind == "peak" else close >= 1.125 * extreme:
            swing_number += 1
            swing_point = {
                "timestamp": candidate["timestamp"],
                "close": extreme,
                "confirmed_at": bar["timestamp"],
            }
            yield {
                "symbol": bar["symbol"],
                "swing": swing_number,
                "kind": kind,
                **swing_point,
            }
            candidate = bar
            kind = "trough" if kind == "peak" else "peak"


def test_macd_matches_reference(spark, market):
    expected = [
        row
        for bars in load_usable_series(market, "close")
        for row in reference_macd(bars)
    ]
    assert_results_equal(indicators.ema_macd(spark, market), expected, absolute=1e-8)


def test_rsi_and_atr_match_reference(spark, market):
    expected = [
        row
        for bars in load_usable_series(market, "high", "low", "close")
        for row in reference_rsi_and_atr(bars)
    ]
    assert_results_equal(indicators.wilder_rsi_atr(spark, market), expected)


def test_rsi_stays_constant_when_prices_are_flat_across_many_slices(spark, tiny_slices):
    bars = closes(spark, A=[10.0, 13.0, 12.0] + [12.0] * 3_000).selectExpr(
        "symbol", "timestamp", "close", "close AS high", "close AS low"
    )
    assert [
        row["rsi_14"] for row in to_records(compute_rsi_and_atr(bars))
    ] == pytest.approx([75.0] * (3_003 - 14))


def test_swings_match_reference(spark, market):
    expected = [
        row
        for bars in load_usable_series(market, "close")
        for row in reference_swings(bars)
    ]
    assert_results_equal(indicators.zigzag_swings(spark, market), expected)


@pytest.mark.parametrize("slice_rows", [3, 20])
def test_swings_match_reference_near_reversal_thresholds(spark, settings, slice_rows):
    settings(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(slice_rows)
    levels = [56.0, 60.0, 63.0, 64.0, 65.0, 68.0, 71.0, 72.0, 73.0, 74.0, 80.0, 81.0]
    closes_by_symbol = {
        f"S{n}": rng.choices(rng.sample(levels, 2 + n % 5), k=60)
        + rng.choices(rng.sample(levels, 3), k=60)
        for n in range(150)
    }
    bars = closes(spark, **closes_by_symbol)
    assert_results_equal(
        find_swings(bars),
        [
            row
            for series in group_by_symbol(to_records(bars))
            for row in reference_swings(series)
        ],
    )
