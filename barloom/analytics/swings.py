"""Zigzag swing detection: peaks and troughs followed by a reversal of a given size.

Detection is a state machine that tracks a candidate bar and the swing type being sought. To process
the slices of a long series in parallel, each is first reduced to a digest with the same state
transition as the full slice. A prefix scan over the digests gives each slice its initial state.

Each input step is `(time, close, seek)`: a regular bar if `seek` is 0, otherwise a state to restore.
The scan is vectorized: each leg is searched with cumulative extremes over windows that double in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.analytics.closes import get_valid_closes
from barloom.operators.series import Series
from barloom.operators.slicing import SLICE_COLUMN
from barloom.operators.workers import to_record_batches, pickle_module_by_value
from barloom.sources.scratch import materialize

PEAK, TROUGH = 1, -1

_INITIAL_SCAN_SIZE = 128

_STEP_SCHEMA = {
    "symbol": "STRING",
    "slice": "BIGINT",
    "time": "BIGINT",
    "close": "DOUBLE",
    "seek": "BIGINT",
}
_SWING_SCHEMA = {
    "symbol": "STRING",
    "time": "BIGINT",
    "close": "DOUBLE",
    "kind": "BIGINT",
    "confirmed": "BIGINT",
}


def find_swings(bars: DataFrame, reversal: float = 0.125) -> DataFrame:
    """Return each symbol's confirmed swings, numbered from 1. Peaks and troughs alternate, starting with a peak."""
    series = Series.split(get_valid_closes(bars))
    steps = series.rows.selectExpr(
        "symbol",
        f"BIGINT({f'coalesce({SLICE_COLUMN}, -1)' if series.sliced else -1}) AS slice",
        "unix_micros(timestamp) AS time",
        "close",
        "0L AS seek",
    )
    if series.sliced:
        digests = _map_ordered_slices(
            steps.where("slice >= 0"),
            ["symbol", "slice"],
            partial(_summarize_slices, reversal),
            _STEP_SCHEMA,
        )
        steps = steps.unionByName(
            _map_ordered_slices(
                digests,
                ["symbol"],
                partial(_compute_initial_states, reversal),
                _STEP_SCHEMA,
            )
        )
    swings = _map_ordered_slices(
        steps, ["symbol", "slice"], partial(_detect_swings, reversal), _SWING_SCHEMA
    )
    if series.sliced:
        swing_series = Series.split(materialize(swings), order=["time"])
    else:
        swing_series = Series.whole(swings, ["symbol"], ["time"])
    return (
        swing_series.numbered("swing")
        .to_frame()
        .selectExpr(
            "symbol",
            "swing",
            f"IF(kind = {PEAK}, 'peak', 'trough') AS kind",
            "timestamp_micros(time) AS timestamp",
            "close",
            "timestamp_micros(confirmed) AS confirmed_at",
        )
    )


class _Slice(NamedTuple):
    symbol: str
    number: int
    times: np.ndarray
    closes: np.ndarray
    seeks: np.ndarray


def _map_ordered_slices(
    steps: DataFrame, group_cols: list[str], func: Callable, schema: dict[str, str]
) -> DataFrame:
    """Apply `func` to each group's slices in time order, holding one slice in memory at a time."""
    group_key = itemgetter(*range(len(group_cols)))

    def process_partition(batches):
        results = (
            row
            for _, slices in groupby(_iter_slices(batches), group_key)
            for row in func(slices)
        )
        return to_record_batches(results, list(schema))

    ordered = steps.repartition(*group_cols).sortWithinPartitions(
        "symbol", "slice", "time"
    )
    return ordered.mapInArrow(
        process_partition,
        ", ".join(f"{name} {data_type}" for name, data_type in schema.items()),
    )


def _iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_Slice]:
    def iter_chunks() -> Iterator[_Slice]:
        for batch in batches:
            symbol_ids = batch["symbol"].dictionary_encode().indices.to_numpy()
            slice_ids = batch["slice"].to_numpy()
            starts = np.flatnonzero(
                np.diff(symbol_ids, prepend=-1) | np.diff(slice_ids, prepend=0)
            )
            steps = (
                np.split(batch[name].to_numpy(), starts[1:])
                for name in ("time", "close", "seek")
            )
            yield from map(
                _Slice,
                batch["symbol"].take(starts).to_pylist(),
                slice_ids[starts].tolist(),
                *steps,
            )

    for key, chunks in groupby(iter_chunks(), itemgetter(0, 1)):
        yield _Slice(*key, *map(np.concatenate, zip(*(chunk[2:] for chunk in chunks))))


@dataclass
class _SwingDetector:
    reversal: float
    time: int = 0
    close: float = 0.0
    seek: int = PEAK

    def take(self, steps: _Slice) -> list[tuple[int, float, int, int]]:
        """Process all steps and return the time, close, kind and confirmation time of each swing."""
        swings, start = [], 0
        for state_idx in np.flatnonzero(steps.seeks):
            swings += self.walk(
                steps.times[start:state_idx], steps.closes[start:state_idx]
            )
            self.time, self.close, self.seek = (
                steps.times[state_idx],
                steps.closes[state_idx],
                int(steps.seeks[state_idx]),
            )
            start = state_idx + 1
        return swings + self.walk(steps.times[start:], steps.closes[start:])

    def walk(
        self, times: np.ndarray, closes: np.ndarray
    ) -> list[tuple[int, float, int, int]]:
        """Like `take`, but for regular bars only. Closes are negated to detect troughs as peaks."""
        swings, pos, scan_size = [], 0, _INITIAL_SCAN_SIZE
        while pos < len(closes):
            signed = self.seek * closes[pos : pos + scan_size]
            candidate = self.seek * self.close
            extremes = np.maximum(np.maximum.accumulate(signed), candidate)
            reversal_offset = _count_leading_false(
                signed <= extremes * (1 - self.seek * self.reversal)
            )
            if reversal_offset and extremes[reversal_offset - 1] > candidate:
                extreme_idx = pos + signed[:reversal_offset].argmax()
                self.time, self.close = times[extreme_idx], closes[extreme_idx]
            pos = pos + reversal_offset
            scan_size = 2 * scan_size
            if reversal_offset < len(signed):
                swings.append((self.time, self.close, self.seek, times[pos]))
                self.time, self.close, self.seek = times[pos], closes[pos], -self.seek
                pos, scan_size = pos + 1, _INITIAL_SCAN_SIZE
        return swings


def _count_leading_false(flags: np.ndarray) -> int:
    first = int(flags.argmax())
    return first if flags[first] else len(flags)


def _detect_swings(reversal: float, slices: Iterable[_Slice]) -> Iterator[tuple]:
    return (
        (steps.symbol, *swing)
        for steps in slices
        for swing in _SwingDetector(reversal).take(steps)
    )


def _compute_initial_states(
    reversal: float, digests: Iterable[_Slice]
) -> Iterator[tuple]:
    """Yield each slice's final state as the first step of the next slice."""
    detector = _SwingDetector(reversal)
    for digest in digests:
        detector.take(digest)
        yield digest.symbol, digest.number + 1, detector.time, detector.close, detector.seek


def _summarize_slices(reversal: float, slices: Iterable[_Slice]) -> Iterator[tuple]:
    """Reduce each slice to a few steps that produce the same state transition as all of its bars.

    If an earlier close is a full reversal below a bar, that bar becomes the candidate peak for any initial state.
    The rest of the scan is then determined, so only the final state is emitted. Otherwise the slice is split
    into segments whose price range is too narrow for a reversal, and only each one's lowest and highest bars matter.
    """
    for symbol, slice_id, times, closes, _ in slices:
        sync_idx = _count_leading_false(
            np.minimum.accumulate(closes) <= closes * (1 - reversal)
        )
        if sync_idx < len(closes):
            detector = _SwingDetector(reversal, times[sync_idx], closes[sync_idx], PEAK)
            detector.walk(times[sync_idx:], closes[sync_idx:])
            yield symbol, slice_id, detector.time, detector.close, detector.seek
            continue
        start = 0
        while start < len(closes):
            remaining = closes[start:]
            segment = remaining[
                : _count_leading_false(
                    np.maximum.accumulate(remaining)
                    >= np.minimum.accumulate(remaining) * (1 + reversal)
                )
            ]
            for idx in sorted({start + segment.argmin(), start + segment.argmax()}):
                yield symbol, slice_id, times[idx], closes[idx], 0
            start += len(segment)


pickle_module_by_value(__name__)
