"""A Bloom filter of bounded size over 64-bit hashes, built on the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BIT_SHIFTS = (46, 52, 58)


class BloomFilter:
    """Blocked Bloom filter with no false negatives and a false-positive rate of about 1% below `4 * MAX_WORDS` keys.

    With more keys, the size is capped at 32 MB and the false-positive rate rises. Each key sets three bits in one word.
    Lowering `keys_per_word` reduces false positives until the size cap is reached.
    """

    def __init__(self, keys: DataFrame, keys_per_word: float = _KEYS_PER_WORD):
        self.words = np.zeros(
            min(MAX_WORDS, int(keys.count() // keys_per_word) + 1), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, INT(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        keys_by_word = keys.toDF("key").groupBy(
            F.pmod("key", len(self.words)).alias("word")
        )
        word_masks = keys_by_word.agg(
            F.bit_or(F.expr(mask_expr)).alias("bits")
        ).toArrow()
        self.words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[keys % len(self.words)]
        return np.logical_and.reduce(
            [words >> (keys >> shift & 63) & 1 for shift in _BIT_SHIFTS]
        )
