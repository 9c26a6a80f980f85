"""Symbol filtering and per-symbol aggregates for use in joins."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.sources.scratch import materialize

# A DataFrame with a `symbol` column, a small collection of symbols, or None for all symbols.
Symbols = DataFrame | Collection[str] | None


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter to the given symbols by exact match. Duplicate symbols don't duplicate rows.

    If `symbols` is a DataFrame with many duplicates, deduplicate it with `aggregate_by_symbol` first.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol"), "symbol", "left_semi").select(
            *df.columns
        )
    return df.where(
        F.col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols))
    )


def aggregate_by_symbol(
    df: DataFrame, *aggregates: Column, key: str = "symbol"
) -> DataFrame:
    """Aggregate to one row per symbol and materialize the result, so that a hot symbol can't skew joins to it.

    Spark broadcasts a materialized table if it is small enough, and otherwise splits the skewed partitions of
    the join. It can't do the latter if either side ends in an aggregate on the join key.
    """
    return materialize(
        df.groupBy(key).agg(*aggregates) if aggregates else df.select(key).distinct()
    )
