"""Aggregates over a trailing time window, at a per-row cost independent of the number of rows in the window."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import period_number
from barloom.operators.series import Fold, Series


def trailing_aggregates(
    df: DataFrame,
    duration: int,
    folds: Mapping[str, Fold],
    *,
    includes_current: bool = True,
    key: str = "symbol",
    time: str = "timestamp",
) -> DataFrame:
    """Add per-key aggregates over a trailing window of `duration` microseconds to each row.

    The window is (t - duration, t], or [t - duration, t) without the current row. A range frame would
    recompute the whole window for every row, which is quadratic for a dense series. Instead, time is divided
    into blocks of length `duration`, so that a window is a suffix of one block plus a prefix of the next
    (van Herk 1992; Gil and Werman 1993). Every row gets a copy shifted forward by `duration`. In each block,
    a forward pass over the originals gives the prefix and a backward pass over the copies gives the suffix.
    """
    # On equal timestamps, a shifted copy sorts before the row if it is outside the window, and after if inside.
    shifted_tiebreaker = -1 if includes_current else 1
    exploded_df = (
        df.selectExpr("*", f"explode(array(0, {shifted_tiebreaker})) AS _turn")
        .withColumn(
            "_time",
            F.expr(
                f"timestamp_micros(unix_micros({time}) + IF(_turn = 0, 0L, {duration}L))"
            ),
        )
        .withColumn("_block", period_number("_time", duration))
    )
    is_shifted = F.col("_turn") != 0
    running_folds = {}
    for name, fold in folds.items():
        prefix_fold = fold.over(F.when(~is_shifted, fold.column))
        running_folds[f"_recent_{name}"] = (
            prefix_fold if includes_current else prefix_fold.excluding_current()
        )
        running_folds[f"_older_{name}"] = fold.over(
            F.when(is_shifted, fold.column)
        ).from_the_end()
    running_df = (
        Series.split(exploded_df, [key, "_block"], ["_time", "_turn"])
        .running(**running_folds)
        .to_frame()
    )
    merged_columns = (
        fold.merge(F.col(f"_older_{name}"), F.col(f"_recent_{name}")).alias(name)
        for name, fold in folds.items()
    )
    return running_df.where(~is_shifted).select(*df.columns, *merged_columns)
