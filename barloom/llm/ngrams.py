"""Sparse counts of hashed character n-grams, used as features by the language and toxicity classifiers."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    BLOCK_BYTES,
    to_code_points,
    decode_texts,
    get_code_point_alphabet,
    mark_run_starts,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounts(NamedTuple):
    """A sparse text-by-bucket count matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, len(self.has_letter))


def count_ngrams(
    texts: pa.Array,
    orders: Sequence[int],
    bits: int,
    bucket_mask: np.ndarray | None = None,
) -> NgramCounts:
    """Count the n-grams of each full text in 2**bits hash buckets, optionally restricted by `bucket_mask`.

    Letters are lowercased and combining marks are preserved. Each run of other characters, and each end
    of a text, becomes a single space. Null texts are treated as empty.
    """
    code_points, rows, has_letter = _normalize_code_points(texts)
    key_type = np.uint32 if len(texts) << bits <= 1 << 32 else np.uint64
    keys = np.zeros(0, key_type)
    counts = np.zeros(0, np.int64)
    for start in range(0, len(code_points), 2 * BLOCK_BYTES):
        chunk = slice(start, start + 2 * BLOCK_BYTES + max(orders) - 1)
        chunk_keys = _pack_ngram_keys(
            code_points[chunk], rows[chunk].astype(key_type), orders, bits
        )
        chunk_keys = np.sort(
            chunk_keys
            if bucket_mask is None
            else chunk_keys[bucket_mask.take(chunk_keys & (1 << bits) - 1)]
        )
        run_starts = np.flatnonzero(mark_run_starts(chunk_keys))
        new_keys = chunk_keys[run_starts]
        new_counts = np.diff(run_starts, append=len(chunk_keys))
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, new_counts])
            ).astype(np.int64)
        keys, counts = new_keys, new_counts
    return NgramCounts(
        (keys >> bits).astype(np.intp),
        (keys & (1 << bits) - 1).astype(np.intp),
        counts,
        has_letter,
    )


def _pack_ngram_keys(
    code_points: np.ndarray, rows: np.ndarray, orders: Sequence[int], bits: int
) -> np.ndarray:
    """Return a packed (row, bucket) key for each n-gram that starts in the first two blocks."""
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for order in range(1, max(orders) + 1):
        count = min(max(len(code_points) - order + 1, 0), 2 * BLOCK_BYTES)
        ngram_ends = slice(order - 1, order - 1 + count)
        hashes = (
            (hashes[:count] ^ hashes[:count] >> 15) + code_points[ngram_ends]
        ) * _HASH_MULTIPLIER
        if order in orders:
            keys.append(
                (rows[:count] << bits | hashes >> 32 - bits)[
                    rows[:count] == rows[ngram_ends]
                ]
            )
    return np.concatenate(keys)


def _normalize_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points([f" {text} " for text in decode_texts(texts)])
    alphabet = get_code_point_alphabet(code_points)
    translation_table = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet:
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            translation_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    code_points = translation_table.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return (
        code_points[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))[keep_mask],
        has_letter,
    )
