"""Moving sums and means over the last n rows of a series."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import cache, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.operators.series import Series


def moving_sums(series: Series, windows: Mapping[str, tuple[str, int]]) -> Series:
    """For each `name: (column, n)`, add the sum of the column over the current and n - 1 preceding rows.

    A sum is null unless all n rows exist and are non-null. Spark recomputes a sliding frame for
    every row; summing short blocks and then the block sums takes only about 2 * sqrt(n) additions.
    Nothing is subtracted, so a very large value can't cause precision loss in later windows, and
    results are bitwise identical regardless of slice boundaries.
    """
    lengths_by_column = defaultdict(list)
    for column, length in windows.values():
        if length < 1:
            raise ValueError(f"a window must cover at least one row, not {length}")
        lengths_by_column[column].append(length)
    block_lengths = {
        column: _choose_block_length(lengths)
        for column, lengths in lengths_by_column.items()
    }

    @cache
    def lag(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(series.window) if offset else F.col(column)

    def window_sum(column: str, length: int) -> Column:
        aligned_length = length - length % block_lengths[column]
        partial_sums = [
            lag(f"_block_{column}", offset)
            for offset in range(0, aligned_length, block_lengths[column])
        ]
        return reduce(
            add,
            partial_sums
            + [lag(column, offset) for offset in range(aligned_length, length)],
        )

    block_sums = {
        f"_block_{column}": reduce(
            add, (lag(column, offset) for offset in range(block_length))
        )
        for column, block_length in block_lengths.items()
    }
    summed = series.with_columns(**block_sums).with_columns(
        **{name: window_sum(*w) for name, w in windows.items()}
    )
    return replace(summed, rows=summed.rows.drop(*block_sums))


def moving_means(series: Series, windows: Mapping[str, tuple[str, int]]) -> Series:
    """Add moving means by dividing each `moving_sums` result by its window length."""
    summed = moving_sums(series, windows)
    return summed.with_columns(
        **{name: F.expr(f"{name} / {length}") for name, (_, length) in windows.items()}
    )


def _choose_block_length(lengths: list[int]) -> int:
    """Return the block length that minimizes the number of lag expressions across all windows."""
    max_length = max(lengths)
    return min(
        range(1, max_length + 1),
        key=lambda size: size + max_length // size + sum(n % size for n in lengths),
    )
