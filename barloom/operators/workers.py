"""Helpers for the few steps that run in Python workers on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_BATCH_ROWS = 10_000

# Limits memory use: a task's intermediate arrays are many times the size of the chunk being processed.
MAX_CHUNK_VALUES = 100_000


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so it needn't be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a plain tuple. The batches must not contain nulls."""
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )


def to_record_batches(
    rows: Iterable[tuple], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Convert tuples of strings, 64-bit integers and doubles to Arrow record batches."""
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], names=list(names)
        )


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the source row index of each value."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lengths)), lengths)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rebatch_by_length(
    batches: Iterable[pa.RecordBatch], column: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks of at most `max_rows` rows, longest list in `column` first, as `SeriesBatch` requires.

    A chunk holds at most `MAX_CHUNK_VALUES` list values in total. A longer list is emitted unsplit as its own chunk.
    """
    for batch in batches:
        lengths = batch[column].value_lengths().to_numpy()
        remaining_indices = np.argsort(-lengths, kind="stable")
        while len(remaining_indices):
            chunk_size = np.count_nonzero(
                np.cumsum(lengths[remaining_indices[:max_rows]]) <= MAX_CHUNK_VALUES
            )
            chunk_indices, remaining_indices = np.split(
                remaining_indices, [max(chunk_size, 1)]
            )
            yield batch.take(chunk_indices)


class SeriesBatch:
    """A list column of non-empty series, sorted longest first, for vectorized iteration across all of them."""

    def __init__(self, column: pa.ListArray):
        self.values, self.rows = flatten_list_column(column)
        self.lengths = column.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def steps(self) -> Iterator[np.ndarray]:
        """For each step from 0, yield the indices into `values` of all series that have an element at that step."""
        active_counts = np.searchsorted(-self.lengths, -np.arange(self.lengths[0]))
        return (self.starts[:count] + step for step, count in enumerate(active_counts))


pickle_module_by_value(__name__)
