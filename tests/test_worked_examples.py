"""Tests on small synthetic inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest

from barloom import schemas
from barloom.analytics.averages import find_zeroed_sma_ranges
from barloom.analytics.candles import build_equal_volume_candles
from barloom.analytics.charts import summarize_request_outcomes
from barloom.analytics.quality import check_freshness
from barloom.analytics.risk import backtest_value_at_risk
from barloom.functions.wire import decode_messages
from barloom.models import direction, volatility
from barloom.models.saved import read_metrics
from tests.awkward_market import at
from tests.build import closes, day, create_df, message, messages

REJECTION_REASON_CASES = {
    '"close": +INF': "malformed",
    '"close": -INF': "malformed",
    '"close": +Infinity': "malformed",
    '"close": NaN, "open": -Infinity, "note": "a NaN, \\" +INF"': None,
    '"close": "\\"NaN\\""': "bad_number",
    '"close": "NaN"': None,
    '"close": "+5"': "bad_number",
    '"close": ".5"': "bad_number",
    '"close": "007"': "bad_number",
}
SYMBOL_CASES = {
    "[]": None,
    "{}": None,
    "true": None,
    "NaN": None,
    '"[]"': "[]",
    '"true"': "true",
    '"NaN"': "NaN",
    "7203": "7203",
}


def calendar(spark, days: int):
    return create_df(
        spark, schemas.TRADING_DAYS_SCHEMA, [(day(n).date(),) for n in range(days)]
    )


def test_decodes_number_and_symbol_edge_cases(spark):
    fragments = [
        f'"symbol": "A", {measures}' for measures in REJECTION_REASON_CASES
    ] + [f'"symbol": {symbol}' for symbol in SYMBOL_CASES]
    input_messages = [
        message(offset, f'{{{fragment}, "timestamp": "2024-08-16"}}'.encode())
        for offset, fragment in enumerate(fragments)
    ]
    decoded = (
        decode_messages(messages(spark, input_messages)).orderBy("offset").collect()
    )
    assert [row.reason for row in decoded[: len(REJECTION_REASON_CASES)]] == list(
        REJECTION_REASON_CASES.values()
    )
    assert [
        row.reason or row.symbol for row in decoded[len(REJECTION_REASON_CASES) :]
    ] == [expected_symbol or "bad_key" for expected_symbol in SYMBOL_CASES.values()]


def test_request_outcomes_depend_on_panel(spark):
    bars_df = create_df(
        spark,
        schemas.BARS_SCHEMA,
        [{"symbol": "A", "timestamp": ts} for ts in (at(2019, 12, 30), at(2020, 1, 2))],
    )
    full_range = (at(2019, 1, 1), at(2021, 1, 1))
    early_range = (at(2019, 1, 1), at(2019, 12, 31))
    request_params = [
        ("candles", full_range),
        ("ma", full_range),
        ("ma", early_range),
        (None, full_range),
        ("pie", full_range),
    ]
    requests_df = create_df(
        spark,
        schemas.CHART_REQUESTS_SCHEMA,
        [
            (n, day(0), panel, "A", *date_range)
            for n, (panel, date_range) in enumerate(request_params)
        ],
    )
    assert {
        (row.panel, row.outcome): (row.requests, row.bars)
        for row in summarize_request_outcomes(bars_df, requests_df).collect()
    } == {
        ("candles", "served"): (1, 2),
        ("ma", "served"): (1, 1),
        ("ma", "empty_range"): (1, 0),
        (None, "unknown_panel"): (1, 0),
        ("pie", "unknown_panel"): (1, 0),
    }


@pytest.mark.parametrize("sliced", [False, True])
def test_zeroed_sma_ranges_exclude_warm_up_period(spark, request, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
    prices_with_nulls = [None if n in (10, 150, 155) else 1.0 for n in range(300)]
    zeroed_ranges = (
        find_zeroed_sma_ranges(
            closes(spark, A=prices_with_nulls, SHORT=prices_with_nulls[:40])
        )
        .orderBy("span_start")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in zeroed_ranges] == [
        ("A", day(59), day(69), 11, 0),
        ("A", day(150), day(214), 65, 2),
    ]


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path):
    bars_df = closes(spark, A=[100 + math.sin(n) for n in range(30)])
    trading_days_df = calendar(spark, 30)
    predictions = direction.train_and_test(
        bars_df, trading_days_df, date(2024, 1, 1), str(tmp_path / "direction")
    ).collect()
    assert [row.p_up for row in predictions] == [0.5] * 28
    forecasts = volatility.train_and_test(
        bars_df, trading_days_df, date(2024, 1, 1), str(tmp_path / "volatility")
    ).collect()
    assert len(forecasts) == 16 and all(
        row.forecast == row.past_rms for row in forecasts
    )
    assert all(
        read_metrics(spark, str(tmp_path / name))["is_baseline"]
        for name in ("direction", "volatility")
    )


def test_freshness_measures_lag_in_trading_days(spark):
    bars_df = closes(
        spark, NOW=[1.0] * 10, LATE=[1.0] * 5 + [None] * 5, OLD=[1.0] * 4, NEVER=[-1.0]
    )
    tracked_df = create_df(
        spark,
        schemas.TRACKED_SYMBOLS_SCHEMA,
        [(symbol, None) for symbol in ("NOW", "NOW", "LATE", "OLD", "NEVER")],
    )
    actual = check_freshness(
        bars_df, calendar(spark, 20), tracked_df, day(9).date()
    ).collect()
    assert sorted((row.symbol, row.sessions_behind, row.status) for row in actual) == [
        ("LATE", 5, "late"),
        ("NEVER", None, "never"),
        ("NOW", 0, "current"),
        ("OLD", 6, "dormant"),
    ]


def test_equal_volume_candles_bucket_bars_by_preceding_cumulative_volume(spark):
    volumes = [10.0, 0.0, 60.0, 5.0, 25.0]
    rows = [
        {"symbol": "A", "timestamp": day(n), "close": float(n), "volume": volume}
        for n, volume in enumerate(volumes)
    ]
    candles = (
        build_equal_volume_candles(
            create_df(spark, schemas.BARS_SCHEMA, rows), candles=4
        )
        .orderBy("candle")
        .collect()
    )
    assert [(row.candle, row.close, row.volume) for row in candles] == [
        (0, 2, 70),
        (2, 3, 5),
        (3, 4, 25),
    ]


def test_value_at_risk_breach_requires_strictly_greater_loss(spark):
    returns = [
        ("A", n, value)
        for n, value in enumerate([-0.01, 0.02, -0.03, -0.03, 0.01, -0.05, 0.0])
    ]
    returns_df = create_df(
        spark, "symbol STRING, session INT, daily_return DOUBLE", returns
    )
    actual = backtest_value_at_risk(returns_df, window=3, rank=1).first()
    assert (
        actual.tested,
        actual.breaches,
        actual.value_at_risk,
        actual.expected_breaches,
    ) == (4, 1, 0.05, 1)
