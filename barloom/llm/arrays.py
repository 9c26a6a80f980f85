"""Small NumPy and Arrow steps that the operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks that fit the processor's cache. A longer text is a block of its own.
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 generator."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths, each element's run and its place within that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions in each range, one range after the other, and the ranges' bounds among them."""
    bounds = lengths_to_offsets(ends - starts)
    return (
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts),
        bounds,
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lists_by_row(
    values: np.ndarray | pa.Array, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """One list per row, from values that are ordered by their `rows`."""
    return to_list_array(values, np.searchsorted(rows, np.arange(row_count + 1)))


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of the values between each pair of consecutive bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_binary_array(
    binaries: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `binaries_of`. A null counts as empty."""
    binaries = binaries.cast(pa.binary()).fill_null(b"")
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(binaries) + 1, 4 * binaries.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def label_connected_components(
    first: np.ndarray, second: np.ndarray, size: int
) -> np.ndarray:
    """For each of `size` nodes, the least node that the given edges connect it to."""
    roots = np.arange(size)
    while (apart := roots[first] != roots[second]).any():
        first = roots[first[apart]]
        second = roots[second[apart]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != (above := roots[roots])).any():
            roots = above
    return roots


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and the texts' bounds among them."""
    points = np.frombuffer(
        "".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    return points, lengths_to_offsets([len(text) for text in texts])


def decode_texts(texts: pa.Array) -> list[str]:
    """Python strings, in which a null is empty and each byte that isn't valid UTF-8 is a lone surrogate."""
    return [
        (text or b"").decode(errors="surrogateescape")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def get_code_point_alphabet(points: np.ndarray) -> list[int]:
    """All of ASCII and the other code points that occur, in order."""
    return [*range(128), *np.unique(points[points >= 128]).tolist()]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows, each holding about `size` bytes of a text column or elements of a list column."""
    sizes = (
        list_lengths(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column).fill_null(0).to_numpy()
    )
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(column):
        fitting = np.searchsorted(bounds, bounds[start] + size, "right") - 1
        end = int(np.clip(fitting, start + 1, start + BLOCK_ROWS))
        yield slice(start, end)
        start = end
