"""Technical indicators over each symbol's full history. Unless noted, bars without a valid close are skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.analytics.closes import get_valid_closes
from barloom.functions.measures import direction, is_non_negative, is_positive
from barloom.functions.times import MICROS_PER_DAY
from barloom.operators.moving import moving_means, moving_sums
from barloom.operators.recurrence import solve_linear_recurrences
from barloom.operators.selection import aggregate_by_symbol
from barloom.operators.series import Series, max_fold, total
from barloom.operators.trailing import trailing_aggregates
from barloom.schemas import BAR_KEY


def compute_returns_and_volatility(bars: DataFrame, length: int = 30) -> DataFrame:
    """Compute simple and log returns, and the unannualised sample standard deviation of the last `length` log returns."""
    series = Series.split(get_valid_closes(bars), before=length)
    series = series.with_columns(
        ratio=F.col("close") / F.lag("close").over(series.window),
        is_full=F.row_number().over(series.window) > length,
    ).with_columns(simple_return=F.expr("ratio - 1"), log_return=F.log("ratio"))
    rolling_stddev = F.stddev_samp("log_return").over(
        series.window.rowsBetween(1 - length, 0)
    )
    returns = series.with_columns(deviation=rolling_stddev).to_frame()
    return returns.selectExpr(
        *BAR_KEY,
        "simple_return",
        "log_return",
        f"IF(is_full, deviation, NULL) AS volatility_{length}",
    )


def bands(bars: DataFrame, length: int = 20, num_stddevs: float = 2.0) -> DataFrame:
    """Compute Bollinger Bands: the `length`-bar mean close +/- `num_stddevs` population standard deviations."""
    series = Series.split(get_valid_closes(bars), before=length - 1)
    series = series.with_columns(
        deviation=F.stddev_pop("close").over(series.window.rowsBetween(1 - length, 0))
    )
    rolling_stats = moving_means(series, {"mean": ("close", length)}).to_frame()
    # Summing identical closes can introduce rounding error, so use the close itself to keep the bands equal to it.
    with_middle_band = rolling_stats.withColumn(
        "middle_band", F.expr("IF(deviation = 0 AND mean IS NOT NULL, close, mean)")
    )
    return with_middle_band.selectExpr(
        *BAR_KEY,
        "close",
        "middle_band",
        f"middle_band + {num_stddevs}D * deviation AS upper_band",
        f"middle_band - {num_stddevs}D * deviation AS lower_band",
    )


def compute_calendar_averages(bars: DataFrame, days: int = 30) -> DataFrame:
    """Compute the mean close and VWAP over the trailing `days` calendar days, for bars with a valid volume."""
    valid_bars = get_valid_closes(bars, "volume").where(is_non_negative("volume"))
    sums = {
        "bars": total(F.lit(1)),
        "closes": total("close"),
        "turnover": total(F.expr("close * volume")),
        "volumes": total("volume"),
    }
    return trailing_aggregates(valid_bars, days * MICROS_PER_DAY, sums).selectExpr(
        *BAR_KEY,
        "bars",
        "closes / bars AS mean_close",
        "try_divide(turnover, volumes) AS vwap",
    )


def find_breakouts(bars: DataFrame, days: int = 365) -> DataFrame:
    """Find bars closing above or below every close of the prior `days` days, once a symbol has that much history."""
    closes = get_valid_closes(bars)
    # Negate the close so the max struct gives the lowest close, with ties still broken by the latest timestamp.
    extremes = {
        "top": max_fold(F.expr("struct(close AS level, timestamp)")),
        "bottom": max_fold(F.expr("struct(-close AS level, timestamp)")),
    }
    breakouts = trailing_aggregates(
        closes, days * MICROS_PER_DAY, extremes, includes_current=False
    ).where("close > top.level OR -close > bottom.level")
    first_timestamps = aggregate_by_symbol(closes, F.min("timestamp").alias("first"))
    return (
        breakouts.join(first_timestamps, "symbol")
        .where(
            f"unix_micros(timestamp) - unix_micros(first) >= {days * MICROS_PER_DAY}L"
        )
        .selectExpr(
            *BAR_KEY,
            "IF(close > top.level, 'high', 'low') AS kind",
            "close",
            "IF(close > top.level, top.level, -bottom.level) AS previous_extreme",
            "IF(close > top.level, top.timestamp, bottom.timestamp) AS previous_at",
        )
    )


def find_volume_spikes(
    bars: DataFrame, length: int = 30, factor: float = 3
) -> DataFrame:
    """Find bars with volume above `factor` times the mean of the prior `length` bars. Only volume must be valid."""
    valid_bars = bars.where(is_non_negative("volume")).select(
        *BAR_KEY, "volume", direction().alias("direction")
    )
    series = Series.split(valid_bars, before=length)
    series = series.with_columns(previous=F.lag("volume").over(series.window))
    with_baseline = moving_sums(series, {"baseline": ("previous", length)}).to_frame()
    return with_baseline.where(
        f"baseline > 0 AND baseline < {length / factor}D * volume"
    ).selectExpr(
        *BAR_KEY,
        "volume",
        f"baseline / {length} AS baseline_volume",
        f"volume / (baseline / {length}) AS ratio",
        "direction",
    )


def compute_on_balance_volume(bars: DataFrame) -> DataFrame:
    """Compute on-balance volume (OBV): cumulative volume, added on a higher close and subtracted on a lower one."""
    series = Series.split(get_valid_closes(bars, "volume"), before=1)
    change_sign = F.signum(F.col("close") - F.lag("close").over(series.window))
    signed_volume = (
        F.coalesce(
            change_sign * F.when(is_non_negative("volume"), F.col("volume")), F.lit(0.0)
        )
        + 0.0
    )
    with_obv = (
        series.with_columns(signed_volume=signed_volume)
        .running(obv=total("signed_volume"))
        .to_frame()
    )
    return with_obv.select(*BAR_KEY, "signed_volume", "obv")


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery time.

    Each bar is assigned to the preceding running peak, and is either below it or is its only recovery
    bar. A single pass and a group-by on the peak therefore yield both drawdowns and recoveries.
    """
    prior_peak = max_fold(F.struct("close", "timestamp")).excluding_current()
    with_peak = Series.split(get_valid_closes(bars)).running(peak=prior_peak).to_frame()
    drawdown_sql = "struct(-(1 - close / peak.close) AS depth, timestamp, close)"
    drawdowns = with_peak.groupBy("symbol", "peak").agg(
        F.expr(f"min(IF(close < peak.close, {drawdown_sql}, NULL)) AS trough"),
        F.expr("min(IF(close >= peak.close, timestamp, NULL)) AS recovered_at"),
    )
    max_drawdowns = drawdowns.groupBy("symbol").agg(
        F.expr(
            "min(IF(trough IS NULL, NULL, struct(trough, peak, recovered_at))) AS worst"
        )
    )
    return max_drawdowns.selectExpr(
        "symbol",
        "coalesce(-worst.trough.depth, 0) AS max_drawdown",
        "worst.peak.timestamp AS peak_at",
        "worst.peak.close AS peak_close",
        "worst.trough.timestamp AS trough_at",
        "worst.trough.close AS trough_close",
        "worst.recovered_at",
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference `macd`, and its EMA `macd_signal`.

    An EMA of an EMA equals a weighted sum of two single EMAs (by partial fractions). The signal
    line therefore needs only a third EMA of the close rather than a second pass.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three lengths must differ")
    alphas = {n: 2 / (n + 1) for n in (fast, slow, signal)}
    series = Series.split(get_valid_closes(bars), before=1)
    series = series.with_columns(is_first=F.isnull(F.lag("close").over(series.window)))
    recurrences = {
        f"ema_{n}": (F.lit(1 - alpha), F.expr(f"IF(is_first, close, {alpha}D * close)"))
        for n, alpha in alphas.items()
    }

    def build_signal_term(n: int) -> str:
        return f"{alphas[signal] * (1 - alphas[n]) / (alphas[signal] - alphas[n])}D * (ema_{n} - ema_{signal})"

    return solve_linear_recurrences(series, recurrences, BAR_KEY).selectExpr(
        *BAR_KEY,
        f"ema_{fast}",
        f"ema_{slow}",
        f"ema_{fast} - ema_{slow} AS macd",
        f"{build_signal_term(fast)} - {build_signal_term(slow)} AS macd_signal",
    )


def compute_rsi_and_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range from bars with a valid high, low and close."""
    valid_bars = get_valid_closes(bars, "high", "low").where(
        is_positive("high") & is_positive("low")
    )
    series = Series.split(valid_bars, before=length + 1)
    series = series.with_columns(
        previous=F.lag("close").over(series.window),
        steps=F.row_number().over(series.window) - 1,
    ).with_columns(
        gain=F.expr("greatest(close - previous, 0)"),
        loss=F.expr("greatest(previous - close, 0)"),
        true_range=F.expr("greatest(high, previous) - least(low, previous)"),
    )

    def build_wilder_recurrence(name: str) -> tuple[Column, Column]:
        # Accumulate the first `length` values without decay to seed the recurrence with their mean.
        decay = F.expr(f"IF(steps <= {length}, 1D, {(length - 1) / length}D)")
        return decay, F.expr(f"IF(steps = 0, 0D, {name} / {length})")

    recurrences = {
        name: build_wilder_recurrence(name) for name in ("gain", "loss", "true_range")
    }
    smoothed = solve_linear_recurrences(series, recurrences, [*BAR_KEY, "steps"])
    return smoothed.where(F.col("steps") >= length).selectExpr(
        *BAR_KEY,
        f"IF(gain + loss = 0, 50D, 100 * gain / (gain + loss)) AS rsi_{length}",
        f"true_range AS atr_{length}",
    )
