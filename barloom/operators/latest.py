"""Deduplication that keeps the latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order`, preserving any null values in that row.

    Partial aggregation means each task shuffles at most one row per key, regardless of the number of duplicates.
    """
    struct_fields = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order)),
    ]
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(struct_fields)})) AS _newest")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_newest.{name}" for name in df.columns)
    )
