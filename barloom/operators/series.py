"""Window functions and running aggregates over ordered series of any length.

    series = Series.split(bars, before=1)
    series = series.with_columns(previous=F.lag("close").over(series.window))
    result = series.running(peak=max_fold("close")).to_frame()

The rows are shuffled once, by series and slice, and every later step reuses that partitioning. If no
series is long enough to slice, the plan is an ordinary window partitioned by the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.operators.slicing import (
    OWNED_COLUMN,
    SLICE_COLUMN,
    TASK_COLUMN,
    SlicePlan,
    assign_slices,
    broadcast_left_join,
    plan_slices,
)


@dataclass(frozen=True)
class Fold:
    """An associative aggregate with mergeable partial results. Nulls are ignored."""

    value: Column | str
    reduce: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    includes_current: bool = True
    backwards: bool = False

    def excluding_current(self) -> Fold:
        return replace(self, includes_current=False)

    def from_the_end(self) -> Fold:
        return replace(self, backwards=True)

    @property
    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value

    def over(self, value: Column | str) -> Fold:
        """Return the same aggregate applied to another column."""
        return replace(self, value=value)


def total(value: Column | str) -> Fold:
    return Fold(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def max_fold(value: Column | str) -> Fold:
    """Return a max aggregate. For a struct whose first field is the time, it selects the latest value."""
    return Fold(value, F.max, F.greatest)


def min_fold(value: Column | str) -> Fold:
    return Fold(value, F.min, F.least)


@dataclass(frozen=True)
class Series:
    """Rows grouped into series by `keys` and sorted by `order`, with long series split into slices."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SlicePlan | None
    shuffled: bool = False
    presliced: bool = False

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("timestamp",),
        *,
        before: int = 0,
        after: int = 0,
        like: DataFrame | None = None,
    ) -> Series:
        """Slice `df` for window frames of up to `before` preceding and `after` following rows.

        `order` must start with a non-null column, and must be unique within a series if frames are used.
        The key and order columns are read twice to plan the slice boundaries. If `df` is expensive to compute,
        materialize it first, or pass as `like` a cheaper DataFrame that has the same rows in each series.
        """
        plan = plan_slices(df if like is None else like, keys, order, before, after)
        return cls(
            assign_slices(df, keys, order, plan) if plan else df,
            tuple(keys),
            tuple(order),
            plan,
        )

    @classmethod
    def whole(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Series:
        """Create unsliced series from data known to be short, such as one row per trading day."""
        return cls(df, tuple(keys), tuple(order), cuts=None, shuffled=True)

    @classmethod
    def stored(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("timestamp",),
    ) -> Series:
        """Wrap the output of an earlier `split`, read from a table bucketed by series and slice."""
        return cls(
            df, tuple(keys), tuple(order), cuts=None, shuffled=True, presliced=True
        )

    @property
    def sliced(self) -> bool:
        return self.presliced or self.cuts is not None

    @property
    def groups(self) -> tuple[str, ...]:
        """The window's partition columns."""
        return (*self.keys, SLICE_COLUMN, TASK_COLUMN) if self.sliced else self.keys

    @cached_property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns, which may use `window` within the `before` and `after` limits given to `split`."""
        shuffled = self.shuffle()
        return replace(shuffled, rows=shuffled.rows.withColumns(columns))

    def shuffle(self) -> Series:
        if self.shuffled:
            return self
        # Repartition explicitly, because Spark would otherwise reuse an upstream partitioning by the keys alone.
        df = (
            self.rows.repartitionById(self.cuts.tasks, TASK_COLUMN)
            if self.cuts
            else self.rows.repartition(*self.keys)
        )
        return replace(self, rows=df, shuffled=True)

    def where(self, condition: Column | str) -> Series:
        """Filter rows. Window frames may be incomplete afterwards, but running aggregates remain correct."""
        return replace(self, rows=self.rows.where(condition))

    def own_rows(self) -> Series:
        """Drop the overlap rows copied from neighbouring slices."""
        return self.where(OWNED_COLUMN) if self.sliced else self

    def running(self, **folds: Fold) -> Series:
        """Add running aggregates over each series, across slice boundaries.

        Each slice is aggregated independently and then merged with the totals of the preceding slices.
        """
        series = self.own_rows()
        windows = {False: series.window}
        if any(fold.backwards for fold in folds.values()):
            windows[True] = Window.partitionBy(*self.groups).orderBy(
                *map(F.desc, self.order)
            )
        partials = series.with_columns(
            **{
                name: fold.reduce(fold.value).over(
                    _cumulative_frame(windows[fold.backwards], fold.includes_current)
                )
                for name, fold in folds.items()
            }
        )
        if not self.sliced:
            return partials
        carry_folds = {f"_carried_{name}": fold for name, fold in folds.items()}
        joined_df = broadcast_left_join(
            partials.rows, series._carry(carry_folds), self.groups
        )
        merged_columns = {
            name: fold.merge(F.col(f"_carried_{name}"), F.col(name))
            for name, fold in folds.items()
        }
        return replace(
            partials, rows=joined_df.withColumns(merged_columns).drop(*carry_folds)
        )

    def numbered(self, name: str = "position") -> Series:
        """Number the rows of each series from 1."""
        return self.running(**{name: total(F.lit(1))})

    def numbered_from_both_ends(self) -> Series:
        """Add `position`, counted from the first row, and `remaining`, counted from the last."""
        return self.running(
            position=total(F.lit(1)), remaining=total(F.lit(1)).from_the_end()
        )

    def to_frame(self) -> DataFrame:
        """Return a DataFrame without the overlap rows and internal slicing columns."""
        return self.own_rows().rows.drop(SLICE_COLUMN, OWNED_COLUMN, TASK_COLUMN)

    def _carry(self, folds: dict[str, Fold]) -> DataFrame:
        """For each slice of a long series, aggregate all slices that precede it in each fold's direction."""
        slices = self.rows.where(f"{SLICE_COLUMN} IS NOT NULL").groupBy(*self.groups)
        slice_totals = slices.agg(
            *(fold.reduce(fold.value).alias(name) for name, fold in folds.items())
        )
        series_window = Window.partitionBy(*self.keys)
        preceding_frames = {
            False: _cumulative_frame(series_window.orderBy(SLICE_COLUMN), False),
            True: _cumulative_frame(series_window.orderBy(F.desc(SLICE_COLUMN)), False),
        }
        return slice_totals.withColumns(
            {
                name: fold.reduce(name).over(preceding_frames[fold.backwards])
                for name, fold in folds.items()
            }
        )


def _cumulative_frame(window: WindowSpec, includes_current: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_current else -1)
