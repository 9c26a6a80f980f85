"""Shingle hashing and fast similarity sketches (Dahlgaard, Knudsen and Thorup 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import mix64, expand_ranges, mark_run_starts
from barloom.llm.words import CASELESS, TokenizedTexts

_UNFILLED = np.uint64(2**64 - 1)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, along with per-text offsets.

    A text with fewer than `shingle_size` words produces a single shingle containing all of them.
    """
    words = TokenizedTexts(texts, CASELESS)
    remaining = words.bounds[words.rows + 1] - np.arange(len(words))
    starts = np.flatnonzero(
        (remaining >= shingle_size) | (remaining == words.counts[words.rows])
    )
    hashes = mix64(
        words.run_hashes(starts, np.minimum(remaining[starts], shingle_size))
    )
    row_ids = words.rows[starts]
    for shingles in np.split(
        hashes, np.searchsorted(row_ids, np.arange(1, len(texts)))
    ):
        shingles.sort()
    is_distinct = mark_run_starts(hashes, row_ids)
    return hashes[is_distinct], np.searchsorted(
        row_ids[is_distinct], np.arange(len(texts) + 1)
    )


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute `n_bins` values per set. Two sets match in each bin with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first
    round that hits it. After `n_bins` rounds, each further round sends all elements to one bin, so every bin
    of a non-empty set is filled within `2 * n_bins` rounds. A set is skipped once its sketch is full, which
    takes about `n_bins * log(n_bins)` hashes in addition to one per element. Unlike with one-permutation
    hashing, the fraction of matching bins satisfies Chernoff bounds regardless of how small the sets are.
    """
    sketches = np.full((len(offsets) - 1, n_bins), _UNFILLED)
    active_sets = np.flatnonzero(np.diff(offsets))
    next_round = 0
    while len(active_sets):
        # Later rounds cannot overwrite earlier ones, so rounds can be batched for small sets.
        rounds = np.arange(next_round, min(max(2 * next_round, 1), 2 * n_bins))
        positions, set_offsets = expand_ranges(
            offsets[active_sets], offsets[active_sets + 1]
        )
        hashes = mix64(elements[positions, None] + mix64(rounds + 1))
        bins = np.where(
            rounds < n_bins,
            (hashes & 0xFFFF).view(np.int64) * n_bins >> 16,
            rounds - n_bins,
        )
        bins += np.repeat(active_sets * n_bins, np.diff(set_offsets))[:, None]
        np.minimum.at(
            sketches.reshape(-1),
            bins.ravel(),
            (rounds.astype(np.uint64) << 48 | hashes >> 16).ravel(),
        )
        active_sets = active_sets[(sketches[active_sets] == _UNFILLED).any(axis=1)]
        next_round = rounds[-1] + 1
    return sketches


def hash_bands(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each sketch, seeded with the band index."""
    band_hashes = np.arange(n_bands, dtype=np.uint64)
    for bin_values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        band_hashes = mix64(mix64(band_hashes) + bin_values)
    return band_hashes
