"""Partition a long sequence of indivisible groups into contiguous shards, minimizing the largest shard.

A cut can only fall on a *boundary*, the cumulative size at the end of a group. The minimum shard capacity is found by
binary search, and each candidate capacity is checked for feasibility by filling shards greedily.

The boundaries stay in a Spark table. The search runs on a coarse index of boundary ranges, which Spark refines only
around the cuts and only when a check requires it. The result is exact, and the amount of data collected to the driver
depends on the number of shards rather than the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each refinement query returns about 2**DETAIL_BITS ranges or four per cut, whichever is greater.
DETAIL_BITS = 14


class BoundaryRange(NamedTuple):
    """A summary of the boundaries from `first` to `last`, which differ only in their low `bits`."""

    first: int
    last: int
    boundaries: int
    bits: int


class BoundaryIndex:
    """A lazily refined index of the boundaries in a materialized table's `end` column, plus a boundary at 0.

    The values in `end` must be distinct and positive.
    """

    def __init__(self, ends: DataFrame, detail_bits: int = DETAIL_BITS):
        self.ends, self.detail_bits = ends, detail_bits
        first, last, count = ends.selectExpr("min(end)", "max(end)", "count(*)").first()
        self.total = last or 0
        self.stretches = [
            BoundaryRange(0, 0, 1, 0),
            *([BoundaryRange(first, last, count, last.bit_length())] if count else []),
        ]
        self.doubts: set[BoundaryRange] = set()

    def known_below(self, offset: int) -> int:
        """Return the largest boundary at or below `offset` that is already in the index."""
        boundary_range = self.stretches[
            bisect_right(self.stretches, offset, key=attrgetter("first")) - 1
        ]
        return (
            boundary_range.last
            if boundary_range.last <= offset
            else boundary_range.first
        )

    def below(self, offset: int) -> int:
        """Return the largest boundary at or below `offset`.

        If the index is too coarse to determine it, mark the range for refinement and return `offset` itself.
        """
        return offset if self._is_doubtful(offset) else self.known_below(offset)

    def above(self, offset: int) -> int:
        """Like `below`, but return the smallest boundary at or above `offset`, or the last one if there is none."""
        offset = min(offset, self.total)
        boundary_range = self._reaching(offset)
        return (
            offset
            if self._is_doubtful(offset)
            else (
                boundary_range.first
                if offset <= boundary_range.first
                else boundary_range.last
            )
        )

    def widest_group(self) -> tuple[int, int]:
        """Return the start offset and size of the largest group between two adjacent ranges."""
        gaps = (
            (before.last, after.first - before.last)
            for before, after in pairwise(self.stretches)
        )
        return max(gaps, key=lambda gap: gap[1], default=(0, 0))

    def resolve_doubts(self) -> None:
        """Split all ranges marked for refinement into subranges in a single Spark job."""
        split_bits = max(2, self.detail_bits - (len(self.doubts) - 1).bit_length())

        def split_ranges(bits: int) -> DataFrame:
            prefixes = [
                boundary_range.first >> bits
                for boundary_range in self.doubts
                if boundary_range.bits == bits
            ]
            matching_ends = self.ends.where(F.shiftright("end", bits).isin(prefixes))
            subrange_bits = max(bits - split_bits, 0)
            subranges = matching_ends.groupBy(
                F.shiftright("end", subrange_bits).alias("cell")
            )
            return subranges.agg(
                F.min("end"), F.max("end"), F.count("*"), F.lit(subrange_bits)
            ).drop("cell")

        subrange_rows = reduce(
            DataFrame.union,
            map(split_ranges, {boundary_range.bits for boundary_range in self.doubts}),
        ).collect()
        self.stretches = sorted(
            {*self.stretches} - self.doubts
            | {BoundaryRange(*row) for row in subrange_rows}
        )
        self.doubts.clear()

    def _reaching(self, offset: int) -> BoundaryRange:
        return self.stretches[
            bisect_left(self.stretches, min(offset, self.total), key=attrgetter("last"))
        ]

    def _is_doubtful(self, offset: int) -> bool:
        boundary_range = self._reaching(offset)
        if (
            needs_refinement := boundary_range.boundaries > 2
            and boundary_range.first < offset < boundary_range.last
        ):
            self.doubts.add(boundary_range)
        return needs_refinement


def find_min_capacity(index: BoundaryIndex, n_shards: int) -> int:
    """Return the minimum achievable size of the largest shard."""
    low = -(-index.total // n_shards)
    high = index.total
    while low < high:
        middle = (low + high) // 2
        low, high = (
            (low, middle)
            if _is_feasible(index, n_shards, middle)
            else (middle + 1, high)
        )
    return low


def find_shard_starts(index: BoundaryIndex, n_shards: int) -> list[int]:
    """Return the start boundary of each shard, such that no shard exceeds the minimum capacity."""
    capacity = find_min_capacity(index, n_shards)
    index.doubts.clear()
    while True:
        starts = _find_balanced_cuts(index, n_shards, capacity)
        if not index.doubts:
            return starts
        index.resolve_doubts()


def _is_feasible(index: BoundaryIndex, n_shards: int, capacity: int) -> bool:
    """Check greedily whether all groups fit in `n_shards` shards of the given capacity.

    Succeeds if the known boundaries suffice, and fails if even cutting at unresolved offsets is not enough.
    Otherwise, refines the index and retries.
    """

    def covers_all_groups(floor_boundary: Callable[[int], int]) -> bool:
        return (
            reduce(
                lambda start, _: floor_boundary(start + capacity), range(n_shards), 0
            )
            == index.total
        )

    while not covers_all_groups(index.known_below):
        index.doubts.clear()
        if not covers_all_groups(index.below):
            return False
        index.resolve_doubts()
    return True


def _find_balanced_cuts(
    index: BoundaryIndex, n_shards: int, capacity: int
) -> list[int]:
    """Place each cut as close to an even split as possible, between the backward and forward greedy cuts.

    Always taking the forward greedy cut would leave all spare capacity in the last shards, and one very large group
    would leave most of them empty.
    """
    earliest_starts = [index.total]
    for _ in range(n_shards - 1):
        earliest_starts.append(index.above(earliest_starts[-1] - capacity))
    starts, (largest_start, largest_size) = [0], index.widest_group()
    for remaining_shards in range(n_shards - 1, 0, -1):
        start = starts[-1]
        remaining_size = index.total - starts[-1]
        needs_own_shard = (
            start <= largest_start and largest_size * n_shards > index.total
        )
        target = start + max(
            1,
            (
                (remaining_size - largest_size) // remaining_shards
                if needs_own_shard
                else remaining_size // (remaining_shards + 1)
            ),
        )
        lower = index.below(target)
        upper = index.above(target)
        nearest = lower if start < lower and target - lower <= upper - target else upper
        starts.append(
            min(
                max(nearest, earliest_starts[remaining_shards]),
                index.below(start + capacity),
            )
        )
    return starts
