"""Vectorised word tokenization, n-gram hashing, and helpers to count or remove word spans."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_runs,
    flatten_binary_array,
    list_lengths,
    mix64,
)
from barloom.llm.frames import make_block_udf

SPANS_TYPE = "array<struct<start:int,end:int>>"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps every separator to a space."""
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower else table


_ASCII_SYMBOLS = "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())

# The three tokenization modes. Lower-casing only applies to the ASCII letters A to Z.
VERBATIM = _build_translation_table(string.whitespace, lower=False)
CASELESS = _build_translation_table(string.whitespace, lower=True)
ALPHANUMERIC = _build_translation_table(_ASCII_SYMBOLS, lower=True)


class TokenizedTexts:
    """A block of texts split into words, indexed consecutively across the block. A null text has no words."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, self.text_bounds = flatten_binary_array(padded)
        self.data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        ) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_words] - 1) // 8
        run_idx, chunk_idx = expand_runs(extra_chunk_counts)
        word_idx = long_words[run_idx]
        offsets = 8 * chunk_idx + 8
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverses,
        )

    def run_hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the polynomial rolling hash of the `length` words beginning at each index in `starts`."""
        sums, inverses = self._prefix_sums
        return (sums[starts + length] - sums[starts]) * inverses[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that lies within a single text."""
        num_windows = max(len(self) - length + 1, 0)
        return np.flatnonzero(self.rows[:num_windows] == self.rows[length - 1 :])

    def spelled(self, word_indices: np.ndarray) -> pa.BinaryArray:
        """Return the normalised bytes of the given words."""
        boundaries = np.stack([self.starts, self.starts + self.lengths], axis=1).ravel()
        return to_binary_array(self.data, np.append(boundaries, len(self.data))).take(
            2 * word_indices
        )

    def marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given half-open ranges."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of possibly overlapping spans. Returns 0 if `spans` is null."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("reach"))

    initial = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    return F.coalesce(
        F.aggregate(F.sort_array(spans), initial, merge_span)["total"], F.lit(0)
    )


def remove_word_spans(
    spark: SparkSession, text: Column, spans: Column, translation_table: bytes
) -> Column:
    """Remove the words in `spans` from the text, along with their trailing separators."""

    def remove_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        words = TokenizedTexts(texts, translation_table)
        word_offsets = np.repeat(words.bounds[:-1], list_lengths(span_lists))
        flat_spans = span_lists.flatten()
        removed_words = np.flatnonzero(
            words.marked(
                word_offsets + flat_spans.field("start").to_numpy(),
                word_offsets + flat_spans.field("end").to_numpy(),
            )
        )
        data, bounds = flatten_binary_array(texts)
        starts = np.append(words.starts - words.rows, len(data))
        deltas = np.zeros(len(data) + 1, np.int8)
        deltas[starts[removed_words]] = 1
        deltas[
            np.minimum(starts[removed_words + 1], bounds[words.rows[removed_words] + 1])
        ] -= 1
        retained_idx = np.flatnonzero(np.cumsum(deltas[:-1], dtype=np.int8) == 0)
        return to_binary_array(
            data[retained_idx], np.searchsorted(retained_idx, bounds)
        )

    has_spans = F.size(spans) > 0
    cleaned_text = make_block_udf(spark, remove_spans, "binary")(
        F.when(has_spans, text), spans
    )
    return F.when(has_spans, cleaned_text.cast("string")).otherwise(text)
