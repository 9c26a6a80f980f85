"""Find words at edit distance 1 in a vocabulary of any size by sorting their rotations (a permuterm index).

A terminator is appended to each word, and `head + tail + $` is rotated to `tail$head`. Every character of a word ends
one such rotation, and dropping it leaves a prefix, the *stem*. The sorted rotations that extend a stem by at most one
character form a range, which contains exactly the words that differ by a single edit at that position:

    ur$col     colur     the stem itself: the character is deleted
    ur$colo    colour    one extra character: an insertion or substitution
    ur$colu    coluur

Rotations are many times larger than their words, so they are generated and sorted within each task. Only the words
are shuffled, partitioned by *tile*: the words whose stems have the same `size` and match outside the split positions
`first` to `last`. A range never spans two tiles, and has at most one word per character of the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import to_code_points, expand_runs, mark_run_starts
from barloom.llm.frames import broadcast_if_small, configure_for_text
from barloom.sources.scratch import materialize

TILE_LETTERS = 1 << 19

_NEIGHBOURS_SCHEMA = "word string, n long, n_near long, nearest string, nearest_n long"


def find_edit_neighbours(
    vocabulary: DataFrame, tile_letters: int = TILE_LETTERS
) -> DataFrame:
    """Return each `word` with its count `n`, its number of neighbours `n_near`, and its most frequent neighbour.

    Neighbours differ by inserting, deleting or substituting one code point. The most frequent one is `nearest`, with
    count `nearest_n`; both are null if there are no neighbours, and ties go to the first in code-point order.
    Input words must be distinct and non-null, and are scanned several times. `tile_letters` limits how much a task
    sorts at once and does not affect the result.
    """
    configure_for_text(vocabulary.sparkSession)
    vocabulary = vocabulary.select("word", F.col("n").cast("long"))
    tiles = (
        _assign_tiles(vocabulary, tile_letters)
        .repartition("tile")
        .sortWithinPartitions("size", "tile")
    )
    matches = tiles.mapInArrow(
        lambda batches: map(_scan_ranges, _rebatch_by_tile(batches)), _NEIGHBOURS_SCHEMA
    )
    all_words = matches.unionByName(
        vocabulary.withColumn("n_near", F.lit(0)), allowMissingColumns=True
    )
    best = F.min(
        F.expr("IF(nearest IS NULL, NULL, struct(-nearest_n AS rarity, nearest))")
    )
    totals = all_words.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), best.alias("best")
    )
    return totals.selectExpr(
        "word", "n", "n_near", "best.nearest", "-best.rarity AS nearest_n"
    )


def _assign_tiles(vocabulary: DataFrame, tile_letters: int) -> DataFrame:
    """Assign each word to four tiles (two stem sizes, two halves of the positions), then bisect oversized tiles."""
    stems = vocabulary.withColumn(
        "size", F.expr("explode(array(length(word) - 1, length(word)))")
    )
    tiles = _split_tiles(stems.selectExpr("*", "0 AS first", "size AS last"))
    completed = []
    while True:
        tile_sizes = (
            tiles.where("first < last")
            .groupBy("tile")
            .agg(F.expr("sum(size) - max(size) AS letters"))
        )
        oversized = materialize(
            tile_sizes.where(F.col("letters") > tile_letters).select("tile")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, tiles)
        oversized = broadcast_if_small(oversized)
        completed.append(tiles.join(oversized, "tile", "left_anti"))
        tiles = materialize(_split_tiles(tiles.join(oversized, "tile", "left_semi")))


def _split_tiles(tiles: DataFrame) -> DataFrame:
    midpoint = "INT((first + last) DIV 2)"
    halves = tiles.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, first, {midpoint}, {midpoint} + 1, last) AS (first, last)",
    )
    tile_key = (
        "xxhash64(size, first, last, left(word, first), right(word, size - last))"
    )
    return halves.where("first <= last").withColumn("tile", F.expr(tile_key))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches that each have a single `size` and contain only complete tiles."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(mark_run_starts(rows["tile"].to_numpy()))[-1]
        yield from _split_by_size(rows[:last_tile_start])
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield from _split_by_size(rows)


def _split_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by `size`, dropping single-word tiles because they contain no neighbours."""
    tile_ids = np.cumsum(mark_run_starts(batch["tile"].to_numpy()))
    batch = batch.filter(np.bincount(tile_ids)[tile_ids] > 1)
    offsets = [*np.flatnonzero(mark_run_starts(batch["size"].to_numpy())), len(batch)]
    return (batch[start:end] for start, end in pairwise(offsets))


def _scan_ranges(block: pa.RecordBatch) -> pa.RecordBatch:
    """Find each word's neighbour count and most frequent neighbour without expanding its ranges into pairs."""
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    code_points, offsets = to_code_points(block["word"].to_pylist())
    word_idx, split_pos, is_range_start = _sort_rotations(block, code_points, offsets)
    range_ids = np.cumsum(is_range_start) - 1
    range_starts = np.flatnonzero(is_range_start)

    def count_in_range(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, range_starts, dtype=np.int64)[range_ids]

    is_longer = np.diff(offsets)[word_idx] > block["size"][0].as_py()
    # Deleting any character in a run of repeats gives the same word, so only the first counts as a deletion.
    edit_pos = np.minimum(offsets[word_idx] + split_pos, len(code_points) - 1)
    is_deletion = is_longer & (
        (split_pos == 0) | (code_points[edit_pos] != code_points[edit_pos - 1])
    )
    n_longer = count_in_range(is_longer)
    n_shorter = count_in_range(~is_longer)
    neighbour_counts = np.where(
        is_longer, n_longer - 1 + is_deletion * n_shorter, count_in_range(is_deletion)
    )

    has_neighbour = n_longer + n_shorter > 1
    first_neighbour = (range_starts[range_ids] + is_range_start)[has_neighbour]
    nearest = np.full(len(block), len(block))
    np.minimum.at(nearest, word_idx[has_neighbour], word_idx[first_neighbour])
    matched_idx = np.flatnonzero(nearest < len(block))
    words = block.take(matched_idx)
    best = block.take(nearest[matched_idx])
    n_near = np.bincount(word_idx, neighbour_counts)[matched_idx].astype(np.int64)
    return pa.record_batch(
        {
            "word": words["word"],
            "n": words["n"],
            "n_near": n_near,
            "nearest": best["word"],
            "nearest_n": best["n"],
        }
    )


def _sort_rotations(
    block: pa.RecordBatch, code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each rotation's word index, split position and range-start flag, sorted by stem and then by row order.

    A stem `tail$head` is encoded as the ranks of its two parts, so memory use is linear in word length.
    """
    size = block["size"][0].as_py()
    n_words = len(block)
    first_split = block["first"].to_numpy()
    head_ranks = _rank_prefixes(code_points[offsets[:-1, None] + np.arange(size)])
    tail_ranks = _rank_prefixes(code_points[offsets[1:, None] - 1 - np.arange(size)])
    word_idx, step = expand_runs(block["last"].to_numpy() - first_split + 1)
    split = first_split[word_idx] + step
    stem_keys = (
        (size - split) * n_words + tail_ranks[word_idx, size - split]
    ) * n_words + head_ranks[word_idx, split]
    order = np.argsort(stem_keys, kind="stable")
    return word_idx[order], split[order], mark_run_starts(stem_keys[order])


def _rank_prefixes(code_points: np.ndarray) -> np.ndarray:
    """Return the rank of each row's length-j prefix in column j. Input rows read outward from the terminator."""
    padded = np.pad(code_points, ((0, 0), (1, 0)))
    order = np.argsort(padded.view(f"U{padded.shape[1]}").ravel())
    prefix_differs = np.logical_or.accumulate(
        padded[order[1:]] != padded[order[:-1]], axis=1
    )
    ranks = np.zeros(padded.shape, np.int32)
    ranks[order[1:]] = np.cumsum(prefix_differs, axis=0, dtype=np.int32)
    return ranks
