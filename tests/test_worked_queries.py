"""End-to-end query tests on small synthetic market datasets with hand-calculated expected results."""

from datetime import date
from itertools import accumulate

import pytest

from barloom import schemas
from barloom.plans import charts, indicators, market
from tests.awkward_market import at
from tests.build import closes, day, create_df


@pytest.fixture
def folder_with(spark, tmp_path):
    """Return a function that writes the given bars and a calendar in which every day is a trading day."""

    def write_dataset(bars_df) -> str:
        bars_df.write.parquet(str(tmp_path / "stored_bars.parquet"))
        trading_days_df = create_df(
            spark, schemas.TRADING_DAYS_SCHEMA, [(day(n).date(),) for n in range(40)]
        )
        trading_days_df.write.parquet(str(tmp_path / "trading_days.parquet"))
        return str(tmp_path)

    return write_dataset


def test_candle_patterns(spark, folder_with):
    candles = [
        ((10, 11, 9, 10), {"doji"}),
        ((14, 15, 12, 13), {"gap_up"}),
        ((1, 1, 0, 1), set()),
        ((13, 16, 12, 15), {"bullish_engulfing"}),
        ((15, 15.5, 12.2, 12.5), {"inside", "bearish_engulfing"}),
        ((11, 11, 11, 11), {"gap_down"}),
    ]
    bars_df = create_df(
        spark,
        schemas.BARS_SCHEMA,
        [("A", day(n), *prices, None) for n, (prices, _) in enumerate(candles)],
    )
    actual = (
        charts.candle_patterns(spark, folder_with(bars_df))
        .select("close", "pattern")
        .collect()
    )
    assert sorted(actual) == sorted(
        (prices[-1], pattern) for prices, patterns in candles for pattern in patterns
    )


def test_bollinger_bands(spark, folder_with):
    bands_df = indicators.bollinger_bands(
        spark, folder_with(closes(spark, A=[1.0, None, 7.0] * 10, B=[0.1] * 20))
    )
    full_window_df = bands_df.where("middle_band IS NOT NULL").select(
        "symbol", "lower_band", "middle_band", "upper_band"
    )
    assert bands_df.count() == 40
    assert [tuple(row) for row in sorted(full_window_df.collect())] == [
        ("A", -2, 4, 10),
        pytest.approx(("B", 0.1, 0.1, 0.1)),
    ]


def test_benchmark_beta(spark, folder_with):
    def returns_to_prices(returns: list[float]) -> list[float]:
        return list(
            accumulate(
                returns,
                lambda price, daily_return: price * (1 + daily_return),
                initial=100.0,
            )
        )

    benchmark_returns = [0.01, -0.02, 0.04] * 10
    leveraged_prices = returns_to_prices(
        [0.001 + 2 * daily_return for daily_return in benchmark_returns]
    )
    bars_df = closes(
        spark,
        INDEX=returns_to_prices(benchmark_returns),
        GEARED=leveraged_prices,
        FLAT=[5.0] * 31,
        SHORT=leveraged_prices[:30],
    )
    actual = sorted(
        market.benchmark_beta(spark, folder_with(bars_df), "INDEX").collect()
    )
    expected = [("FLAT", 30, 0, 0, None), ("GEARED", 30, 2, 0.001, 1)]
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_momentum_quintiles(spark, folder_with):
    closes_by_symbol = {
        "A": {1: 10, 4: 5, 5: 10},
        "B": {1: 10, 4: 20, 5: 10},
        "C": {1: 10, 4: 20},
        "D": {3: 10, 4: 10},
    }
    rows = [
        {"symbol": symbol, "timestamp": at(2024, month, day_of_month), "close": close}
        for symbol, monthly_closes in closes_by_symbol.items()
        for month, last_valid_close in monthly_closes.items()
        for day_of_month, close in ((1, 99), (15, last_valid_close), (20, 0))
    ]
    actual_df = market.momentum_quintiles(
        spark, folder_with(create_df(spark, schemas.BARS_SCHEMA, rows))
    ).orderBy("quintile")
    april = date(2024, 4, 1)
    assert actual_df.collect() == [
        (april, 1, 1, -0.5, 1, 1),
        (april, 2, 1, 1, 1, -0.5),
        (april, 4, 1, 1, 0, None),
    ]


def test_turnover_rollup(spark, folder_with):
    trades = [
        ("A.B.X", 0, 2, 10),
        ("A.B.X", 40, 3, 0),
        ("C.X", 1, 5, 1),
        ("D", 0, 1, 1),
        ("C.X", 2, 5, -1),
    ]
    rows = [
        {"symbol": symbol, "timestamp": day(n), "close": close, "volume": volume}
        for symbol, n, close, volume in trades
    ]
    assert set(
        market.turnover_rollup(
            spark, folder_with(create_df(spark, schemas.BARS_SCHEMA, rows))
        ).collect()
    ) == {
        ("month", "X", 2024, 1, 2, 2, 11, 25),
        ("month", "X", 2024, 2, 1, 1, 0, 0),
        ("month", "", 2024, 1, 1, 1, 1, 1),
        ("year", "X", 2024, None, 3, 2, 11, 25),
        ("year", "", 2024, None, 1, 1, 1, 1),
        ("exchange", "X", None, None, 3, 2, 11, 25),
        ("exchange", "", None, None, 1, 1, 1, 1),
        ("total", None, None, None, 4, 3, 12, 26),
    }
