"""Detection of runs of consecutive rows with the same value (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.series import Series, max_fold


def label_runs(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("symbol",),
    time: str = "timestamp",
) -> DataFrame:
    """Return the rows in runs of two or more equal values, adding each run's start time as `run_start`.

    A null value belongs to no run and ends the current one.
    """
    series = Series.split(df, keys, [time], before=1, after=1)
    current = F.col(value_col)
    series = series.with_columns(
        _continues=F.coalesce(
            current == F.lag(value_col).over(series.window), F.lit(False)
        ),
        _goes_on=F.coalesce(
            current == F.lead(value_col).over(series.window), F.lit(False)
        ),
    ).where("_continues OR _goes_on")
    labelled = series.running(
        run_start=max_fold(F.expr(f"IF(_continues, NULL, {time})"))
    )
    return labelled.to_frame().drop("_continues", "_goes_on")
