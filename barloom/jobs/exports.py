"""Jobs that export derived tables as plain Parquet. Each output version replaces the previous one once complete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.analytics.candles import resample_candles
from barloom.analytics.log import build_version_history
from barloom.functions.times import utc_year
from barloom.functions.wire import decode_valid_bars
from barloom.operators.series import Series
from barloom.schemas import BAR_KEY
from barloom.sources.editions import VersionedOutput


def export_bars(bars: DataFrame, location: str) -> DataFrame:
    """Export all bars with their per-symbol `position`, partitioned by `year` and sorted by key within each file."""
    numbered_bars = (
        Series.split(bars.withColumn("year", utc_year())).numbered().to_frame()
    )
    return _replace(numbered_bars, location, ["year"], BAR_KEY)


def export_candles(bars: DataFrame, location: str) -> DataFrame:
    """Export daily, weekly and monthly candles, partitioned by `grain`."""
    return _replace(
        resample_candles(bars), location, ["grain"], ["symbol", "period_start"]
    )


def export_version_history(messages: DataFrame, location: str) -> DataFrame:
    """Export the full version history of each bar, derived from the messages."""
    return _replace(
        build_version_history(decode_valid_bars(messages)),
        location,
        [],
        [*BAR_KEY, "version"],
    )


def _replace(
    df: DataFrame,
    location: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Write `df` as a new output version and return a DataFrame that reads it back."""
    with VersionedOutput(df.sparkSession, location).new() as version_path:
        df.sortWithinPartitions(*partition_cols, *sort_cols).write.partitionBy(
            *partition_cols
        ).parquet(version_path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(version_path).select(*df.columns)
    )
