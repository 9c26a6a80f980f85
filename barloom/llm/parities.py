"""An exact bitmap filter for set similarity joins, using a few bits per element (Sandes, Teodoro and Melo 2017).

A set's *parity bitmap* has one bit per hash residue, set if that residue occurs an odd number of times. Shared elements
cancel under XOR, so the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
difference. Bitmap lengths are powers of two, and XOR-folding a bitmap in half gives the same set's shorter bitmap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import to_binary_array, lengths_to_offsets, flatten_binary_array

_BITS_PER_ELEMENT = 4


def compute_parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compute the parity bitmap of each set of hashes delimited by consecutive offsets."""
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(_BITS_PER_ELEMENT * sizes, 64))).astype(
        np.int64
    )
    bit_offsets = lengths_to_offsets(widths)
    bit_positions = np.repeat(bit_offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    return to_binary_array(
        np.packbits(np.bincount(bit_positions, minlength=bit_offsets[-1]) & 1),
        bit_offsets // 8,
    )


def bitmap_word_counts(bitmaps: pa.BinaryArray) -> np.ndarray:
    """Return the number of 64-bit words in each bitmap."""
    return np.diff(flatten_binary_array(bitmaps)[1]) // 8


def fold_bitmaps(bitmaps: pa.BinaryArray, n_words: int) -> np.ndarray:
    """XOR-fold each bitmap into a row of `n_words` 64-bit words. Every bitmap must be at least that long."""
    values, offsets = flatten_binary_array(bitmaps, np.uint64)
    return np.bitwise_xor.reduceat(values.reshape(-1, n_words), offsets[:-1] // n_words)


def intersection_upper_bound(
    first: np.ndarray, second: np.ndarray, first_size, second_size
) -> np.ndarray:
    """Return an upper bound on the intersection size, given rows of equal-length parity bitmaps."""
    hamming_distance = np.bitwise_count(first ^ second).sum(axis=-1, dtype=np.int64)
    return np.minimum(
        (first_size + second_size - hamming_distance) // 2,
        np.minimum(first_size, second_size),
    )
