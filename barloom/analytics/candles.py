"""Candlestick resampling, pattern detection and streak detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.measures import direction, finite_columns, is_positive
from barloom.functions.times import utc_date
from barloom.operators.runs import label_runs
from barloom.operators.series import Series, total
from barloom.schemas import BAR_KEY, PRICES

PATTERNS = {
    "doji": "close = open AND high > low",
    "gap_up": "low > previous_high",
    "gap_down": "high < previous_low",
    "inside": "high < previous_high AND low > previous_low",
    "bullish_engulfing": "open <= previous_close AND previous_close < previous_open AND previous_open < close",
    "bearish_engulfing": "open >= previous_close AND previous_close > previous_open AND previous_open > close",
}


def candle_aggregates() -> list[Column]:
    """Return expressions that aggregate a group of bars into one OHLCV candle, ignoring nulls in each measure."""
    return [
        F.expr("min_by(open, IF(open IS NULL, NULL, timestamp)) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, IF(close IS NULL, NULL, timestamp)) AS close"),
        F.expr("sum(volume) AS volume"),
        F.expr("count(*) AS bars"),
    ]


def resample_candles(bars: DataFrame) -> DataFrame:
    """Resample each symbol's bars to 'day', 'week' (from Monday) and 'month' grains, ignoring non-finite values."""
    periods = bars.withColumns({**finite_columns(), "day": utc_date()}).selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, period_start)",
    )
    return periods.groupBy("symbol", "grain", "period_start").agg(*candle_aggregates())


def build_equal_volume_candles(bars: DataFrame, candles: int = 20) -> DataFrame:
    """Aggregate each symbol's history into at most `candles` candles of roughly equal volume, numbered from 0.

    Bars are never split: each is assigned to the candle containing its first traded share. Only bars
    with a finite, positive volume are included.
    """
    valid_bars = bars.where(is_positive("volume")).withColumns(finite_columns())
    volume_sum = total("volume")
    running_volumes = (
        Series.split(valid_bars)
        .running(before=volume_sum.excluding_current(), rest=volume_sum.from_the_end())
        .to_frame()
    )
    candle_index = f"INT(least(floor({candles} * coalesce(before / (before + rest), 0)), {candles - 1})) AS candle"
    time_bounds = F.min("timestamp").alias("first_bar"), F.max("timestamp").alias(
        "last_bar"
    )
    return running_volumes.groupBy("symbol", F.expr(candle_index)).agg(
        *time_bounds, *candle_aggregates()
    )


def find_patterns(bars: DataFrame) -> DataFrame:
    """Return one row per bar and matching `PATTERNS` entry, using only bars with finite, positive OHLC prices."""
    valid_bars = bars.select(*BAR_KEY, *PRICES)
    for name in PRICES:
        valid_bars = valid_bars.where(is_positive(name))
    series = Series.split(valid_bars, before=1)
    lagged = series.with_columns(
        **{f"previous_{name}": F.lag(name).over(series.window) for name in PRICES}
    )
    patterns_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in PATTERNS.items()
    )
    matches = lagged.to_frame().selectExpr(
        *BAR_KEY, f"explode(array({patterns_sql})) AS pattern", "close"
    )
    return matches.where("pattern IS NOT NULL")


def find_streaks(bars: DataFrame, min_bars: int = 7) -> DataFrame:
    """Find runs of at least `min_bars` (>= 2) up or down candles, with the `change` from first open to last close."""
    has_valid_prices = is_positive("open") & is_positive("close")
    with_direction = bars.select(
        *BAR_KEY,
        "open",
        "close",
        F.when(has_valid_prices, direction()).alias("direction"),
    )
    runs = label_runs(with_direction, "direction").groupBy(
        "symbol", "run_start", "direction"
    )
    streaks = runs.agg(
        F.max("timestamp").alias("streak_end"),
        F.count("*").alias("bars"),
        F.expr("max_by(close, timestamp) / min_by(open, timestamp) - 1 AS change"),
    )
    return streaks.where(F.col("bars") >= min_bars).selectExpr(
        "symbol",
        "run_start AS streak_start",
        "streak_end",
        "direction",
        "bars",
        "change",
    )
