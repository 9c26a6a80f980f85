"""Exponential smoothing and other linear recurrences `y = decay * previous y + gain`, exact over the full series."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.series import Series
from barloom.operators.slicing import SLICE_COLUMN, broadcast_left_join
from barloom.operators.workers import pickle_module_by_value


def solve_linear_recurrences(
    series: Series,
    recurrences: Mapping[str, tuple[Column, Column]],
    keep: Sequence[str],
) -> DataFrame:
    """Solve each `name: (decay, gain)` recurrence starting from zero, and return the results with the `keep` columns.

    Each slice reduces to a single equivalent step: the product of its decays and the sum of its decayed
    gains. Running the recurrence over those steps gives every slice its exact initial value, so
    the slices of a long series can be solved in parallel without any warm-up error.
    """
    names = list(recurrences)
    coefficients = {}
    for name, (decay, gain) in recurrences.items():
        coefficients |= {
            f"_decay_{name}": decay.cast("double"),
            f"_gain_{name}": gain.cast("double"),
        }
    series = series.with_columns(**coefficients).own_rows()
    df = series.with_columns(_opens=F.row_number().over(series.window) == 1).rows
    if series.sliced:
        df = broadcast_left_join(
            df, _slice_initial_values(series, names), series.groups
        )
        df = df.withColumns(
            {
                f"_gain_{name}": F.expr(
                    f"_gain_{name} + IF(_opens, _decay_{name} * coalesce(_y_{name}, 0), 0)"
                )
                for name in names
            }
        )
    # Zero the decay on each group's first row so that state doesn't leak between series in a partition.
    df = df.withColumns(
        {f"_decay_{name}": F.expr(f"IF(_opens, 0D, _decay_{name})") for name in names}
    )
    result_df = _solve(
        df.sortWithinPartitions(*series.groups, *series.order), names, keep
    )
    return result_df.withColumnsRenamed({f"_y_{name}": name for name in names})


def _slice_initial_values(series: Series, names: Sequence[str]) -> DataFrame:
    """Compute the initial value of each slice of a long series from the preceding slices."""
    following_window = Window.partitionBy(*series.groups).orderBy(
        *map(F.desc, series.order)
    )
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    decayed_df = series.rows.where(f"{SLICE_COLUMN} IS NOT NULL").withColumns(
        {
            f"_gain_{name}": F.col(f"_gain_{name}")
            * F.coalesce(F.product(f"_decay_{name}").over(following_window), F.lit(1.0))
            for name in names
        }
    )
    slice_coefficients = decayed_df.groupBy(*series.groups).agg(
        *(F.product(f"_decay_{name}").alias(f"_decay_{name}") for name in names),
        *(F.sum(f"_gain_{name}").alias(f"_gain_{name}") for name in names),
    )
    series_window = Window.partitionBy(*series.keys).orderBy(SLICE_COLUMN)
    lagged_df = slice_coefficients.withColumns(
        {
            column: F.lag(column, 1, 0.0).over(series_window)
            for column in _coefficient_columns(names)
        }
    )
    return _solve(lagged_df.sortWithinPartitions(*series.groups), names, series.groups)


def _coefficient_columns(names: Sequence[str]) -> list[str]:
    return [
        f"_{coefficient}_{name}" for name in names for coefficient in ("decay", "gain")
    ]


def _solve(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    schema = df.select(
        *keep, *(F.lit(0.0).alias(f"_y_{name}") for name in names)
    ).schema.toNullable()
    return df.select(*keep, *_coefficient_columns(names)).mapInArrow(
        partial(_prefix_scan, names=names, keep=list(keep)), schema
    )


def _prefix_scan(
    batches: Iterator[pa.RecordBatch], names: Sequence[str], keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Solve each batch by recursive doubling (Kogge and Stone 1973), carrying its last value into the next batch."""
    last_values = dict.fromkeys(names, 0.0)
    for batch in batches:
        result_batch = batch.select(keep)
        for name in names:
            decay, y = (
                batch[f"_{coefficient}_{name}"].to_numpy().copy()
                for coefficient in ("decay", "gain")
            )
            y[:1] += decay[:1] * last_values[name]
            stride = 1
            while stride < len(y):
                y[stride:] += decay[stride:] * y[:-stride]
                decay[stride:] *= decay[:-stride]
                stride *= 2
            last_values[name] = y[-1] if len(y) else last_values[name]
            result_batch = result_batch.append_column(f"_y_{name}", pa.array(y))
        yield result_batch


pickle_module_by_value(__name__)
