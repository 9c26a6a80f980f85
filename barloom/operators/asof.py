"""As-of join: match each row of one table to the latest preceding row of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.selection import aggregate_by_symbol
from barloom.operators.series import Series, max_fold
from barloom.sources.scratch import materialize


def asof_join(
    left_df: DataFrame,
    points: DataFrame,
    *,
    at: str,
    distinct_by: Sequence[str],
    key: str = "symbol",
    time: str = "timestamp",
    strictly_before: bool = False,
) -> DataFrame:
    """Join each left row to the latest point with the same key at or before `at`.

    The match is added as `found`, a struct of the point's time and other columns, or null if there is none.
    `distinct_by` breaks ties between left rows, so that many rows with one timestamp can still be split across tasks.
    Both sides are unioned into one series and scanned once, which avoids the fan-out of a range join.
    """
    fields = ", ".join(
        [time, *(name for name in points.columns if name not in (key, time))]
    )
    # Of the points before a key's first left row, only the latest can match, so only that one is shuffled.
    time_bounds = aggregate_by_symbol(
        left_df, F.min(at).alias("_first"), F.max(at).alias("_last"), key=key
    )
    candidates = (
        points.join(time_bounds, key)
        .where(f"{time} <= _last")
        .groupBy(key, F.expr(f"IF({time} >= _first, {time}, NULL)"))
        .agg(F.expr(f"max(struct({fields})) AS _point"))
    )
    combined_df = candidates.selectExpr(
        key, f"_point.{time} AS _time", "0 AS _turn", "_point"
    ).unionByName(
        left_df.selectExpr(
            "*", f"{at} AS _time", f"{-1 if strictly_before else 1} AS _turn"
        ),
        allowMissingColumns=True,
    )
    series = Series.split(
        materialize(combined_df), [key], ["_time", "_turn", *distinct_by]
    )
    return (
        series.running(found=max_fold("_point"))
        .to_frame()
        .where("_turn != 0")
        .select(*left_df.columns, "found")
    )
