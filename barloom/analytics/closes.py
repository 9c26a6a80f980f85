"""Cleaned price series used by most analytics: valid closes, daily closes and daily returns.

A daily series has at most one row per calendar date, regardless of the underlying bar frequency.
It is therefore safe to window, or collect into an array, per symbol without splitting it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.measures import is_positive
from barloom.functions.times import truncate_to_day, utc_date, utc_month
from barloom.schemas import BAR_KEY

# Larger one-day moves are treated as stock splits or data entry errors rather than returns.
MAX_DAILY_RETURN = 0.25


def get_valid_closes(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, close and `extra_columns` from bars with a finite, positive close."""
    return bars.where(is_positive("close")).select(*BAR_KEY, "close", *extra_columns)


def sessions(trading_days: DataFrame) -> DataFrame:
    """Return the calendar with a zero-based `session` index. One row per date keeps it small enough to broadcast."""
    session_index = (
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("session_date")) - 1
    )
    return F.broadcast(
        trading_days.select("session_date", session_index.alias("session"))
    )


def daily_closes(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return the last valid close per symbol and trading day, omitting days without one."""
    by_day = get_valid_closes(bars).groupBy("symbol", utc_date().alias("session_date"))
    return by_day.agg(F.max_by("close", "timestamp").alias("close")).join(
        sessions(trading_days), "session_date"
    )


def get_monthly_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid close per symbol and month, omitting months without one."""
    by_month = get_valid_closes(bars).groupBy("symbol", utc_month().alias("month"))
    return by_month.agg(F.max_by("close", "timestamp").alias("close"))


def previous_close() -> Column:
    """Return an expression over daily closes for the symbol's close on the previous trading day, null if missing."""
    window = Window.partitionBy("symbol").orderBy("session")
    return F.when(
        F.lag("session").over(window) == F.col("session") - 1,
        F.lag("close").over(window),
    )


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add `daily_return`, null if the previous trading day has no close or the move exceeds `MAX_DAILY_RETURN`."""
    returns = closes.withColumn("daily_return", F.col("close") / previous_close() - 1)
    valid_return = F.expr(
        f"IF(abs(daily_return) <= {MAX_DAILY_RETURN}D, daily_return, NULL)"
    )
    return returns.withColumn("daily_return", valid_return)


def compute_daily_returns(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute the daily return per symbol and trading day, dropping null returns."""
    returns = with_daily_return(daily_closes(bars, trading_days)).where(
        "daily_return IS NOT NULL"
    )
    return returns.select("symbol", "session_date", "session", "daily_return")


def collect_return_histories(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect time-ordered `sessions` and `returns` arrays of length `days` per symbol with `days` >= `min_days`."""
    histories = returns.groupBy("symbol").agg(
        F.expr("sort_array(collect_list(struct(session, daily_return))) AS path")
    )
    return histories.where(f"size(path) >= {min_days}").selectExpr(
        "symbol",
        "BIGINT(size(path)) AS days",
        "path.session AS sessions",
        "path.daily_return AS returns",
    )


def last_closes_by_day(bars: DataFrame) -> DataFrame:
    """Return the last valid `close` and its `timestamp` per symbol and `day`, including non-trading days."""
    by_day = get_valid_closes(bars).groupBy("symbol", truncate_to_day().alias("day"))
    return by_day.agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("close", "timestamp").alias("close"),
    )
