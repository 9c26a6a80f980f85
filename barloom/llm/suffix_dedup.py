"""Find and remove repeated passages using a word-level sparse suffix array.

Each window of `min_words` words keeps only its minimizer, the suffix whose prefix has the lowest hash,
so identical windows select the same suffix. The array is sorted in two stages: suffixes are bucketed by prefix,
which eliminates most of them as singletons, and each bucket is then sorted by the words after the prefix.
A match is extended right using the longest common prefix (LCP) of adjacent suffixes and left using the preceding
words, up to the bounds of the windows that selected the suffix. Overlapping windows merge into passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lists_by_row,
    mix64,
    mark_run_starts,
)
from barloom.llm.frames import (
    make_block_udf,
    broadcast_if_small,
    materialize_lookup,
    map_text_blocks,
    share,
    get_versioned_texts,
    with_findings,
    with_text,
)
from barloom.llm.key_filter import BloomFilter
from barloom.llm.words import (
    VERBATIM,
    TokenizedTexts,
    count_covered_words,
    remove_word_spans,
)
from barloom.sources.scratch import materialize, materialize_with_cleanup

_TEXT_KEY = ["doc_id", "version"]
_SUFFIXES_SCHEMA = (
    "bucket long, doc_id long, version int, position int, before binary, after binary"
)
_MATCHES_SCHEMA = (
    "doc_id long, version int, start int, end int, is_later boolean, digest long"
)


@dataclass(frozen=True)
class SparseSuffixSettings:
    """Samples about one in `min_words / 4` suffixes and sorts each bucket in slices of about `slice_rows` rows."""

    min_words: int = 50
    slice_rows: int = 1000

    @property
    def reach(self) -> int:
        """Number of words in a window that fall outside its minimizer's prefix."""
        return self.min_words // 2

    @property
    def opening(self) -> int:
        return self.min_words - self.reach

    def minimisers(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimizer's position and how many words its windows cover before and after its prefix."""
        windows = words.windows(self.min_words)
        starts = np.arange(max(len(words) - self.opening + 1, 0))
        min_keys = mix64(
            words.run_hashes(starts, self.opening)
        ) >> 32 << 32 | starts.astype(np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        positions = (min_keys[windows] & 0xFFFFFFFF).astype(np.int64)
        first = np.flatnonzero(mark_run_starts(positions))
        last = first + np.diff(first, append=len(positions)) - 1
        return (
            positions[first],
            positions[first] - windows[first],
            windows[last] + self.reach - positions[first],
        )

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts(texts, VERBATIM)
        starts = self.minimisers(words)[0]
        return lists_by_row(
            words.run_hashes(starts, self.opening).view(np.int64),
            words.rows[starts],
            len(texts),
        )

    def suffixes(
        self, block: pa.RecordBatch, bucket_filter: BloomFilter
    ) -> pa.RecordBatch:
        """Return the suffixes whose bucket passes `bucket_filter`.

        `before` and `after` hold hashes of the words around the prefix, ordered nearest first and zero-padded.
        """
        words = TokenizedTexts(block["text"], VERBATIM)
        minimizers, words_before, words_after = self.minimisers(words)
        buckets = words.run_hashes(minimizers, self.opening).view(np.int64)
        selected = np.flatnonzero(bucket_filter.passes(buckets))
        starts = minimizers[selected]
        rows = words.rows[minimizers[selected]]
        offsets = np.arange(self.reach)
        word_hashes = words.hashes.astype(np.uint32) | 1

        def encode_context(
            positions: np.ndarray, lengths: np.ndarray
        ) -> pa.BinaryArray:
            padded = word_hashes.take(positions, mode="clip") * (
                offsets < lengths[selected, None]
            )
            return to_binary_array(
                padded.ravel(), self.reach * np.arange(len(starts) + 1)
            )

        return pa.record_batch(
            {
                "bucket": buckets[selected],
                **{name: block[name].take(rows) for name in _TEXT_KEY},
                "position": (starts - words.bounds[rows]).astype(np.int32),
                "before": encode_context(starts[:, None] - 1 - offsets, words_before),
                "after": encode_context(
                    starts[:, None] + self.opening + offsets, words_after
                ),
            }
        )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield matches among sorted suffixes. Buffer each batch's last slice, as it may continue in the next batch."""
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_start = np.flatnonzero(
                mark_run_starts(rows["bucket"].to_numpy(), rows["slice"].to_numpy())
            )[-1]
            if last_start:
                yield from self._matches(rows[:last_start])
            pending = [rows[last_start:]]
        for rows in pending:
            yield from self._matches(rows)

    def _matches(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield spans repeated within a slice, plus a digest of each window that needs a cross-slice comparison."""
        bucket = rows["bucket"].to_numpy()
        position = rows["position"].to_numpy()
        n_rows = len(rows)
        before, after = (
            flatten_binary_array(rows[side], np.uint32)[0].reshape(n_rows, -1)
            for side in ("before", "after")
        )
        lcp = np.append(
            -1, np.cumprod(after[1:] == after[:-1], axis=1, dtype=np.int8).sum(axis=1)
        )
        lcp[mark_run_starts(bucket, rows["slice"].to_numpy())] = -1
        sort_keys = [
            rows[name].to_numpy() for name in ("position", "version", "doc_id")
        ]
        order = np.lexsort(sort_keys)
        rank = np.empty(n_rows, np.int64)
        rank[order] = np.cumsum(
            mark_run_starts(*(column[order] for column in sort_keys))
        )

        def to_batch(
            idx: np.ndarray,
            start: np.ndarray,
            end: np.ndarray,
            is_later: bool,
            digest=None,
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    **{name: rows[name].take(idx) for name in _TEXT_KEY},
                    "start": start.astype(np.int32),
                    "end": end.astype(np.int32),
                    "is_later": np.full(len(idx), is_later),
                    "digest": (
                        pa.nulls(len(idx), pa.int64())
                        if digest is None
                        else digest.view(np.int64)
                    ),
                }
            )

        # Column `left` represents the window with `left` words before the prefix and the rest after it.
        is_later, is_repeated = np.zeros((2, n_rows, self.reach + 1), bool)
        left_digests = _prefix_digests(before, bucket)
        right_digests = _prefix_digests(after, ~bucket)
        words_before = np.count_nonzero(before, axis=1)
        words_after = np.count_nonzero(after, axis=1)
        is_sliced = rows["slices"].to_numpy() > 1
        for left in range(self.reach + 1):
            right = self.reach - left
            idx = np.flatnonzero((words_before >= left) & (words_after >= right))
            lcp_interval = np.cumsum(lcp < right)[idx].astype(np.uint64)
            group_keys, group_ids = np.unique(
                left_digests[left][idx] + mix64(lcp_interval), return_inverse=True
            )
            first = np.full(len(group_keys), n_rows + 1)
            last = np.zeros(len(group_keys), np.int64)
            np.minimum.at(first, group_ids, rank[idx])
            np.maximum.at(last, group_ids, rank[idx])
            is_later[idx, left], is_repeated[idx, left] = (
                rank[idx] > first[group_ids],
                last[group_ids] > first[group_ids],
            )
            cross_slice_idx = idx[is_sliced[idx] & ~is_later[idx, left]]
            if len(cross_slice_idx):
                start = position[cross_slice_idx] - left
                digest = (
                    mix64(left_digests[left][cross_slice_idx])
                    + right_digests[right][cross_slice_idx]
                )
                yield to_batch(
                    cross_slice_idx, start, start + self.min_words, False, digest
                )
        for mask, mark_later in ((is_repeated, False), (is_later, True)):
            idx = np.flatnonzero(mask.any(axis=1))
            min_left = mask[idx].argmax(axis=1)
            max_left = self.reach - mask[idx, ::-1].argmax(axis=1)
            yield to_batch(
                idx,
                position[idx] - max_left,
                position[idx] - min_left + self.min_words,
                mark_later,
            )


def _prefix_digests(word_hashes: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
    digests = [mix64(seeds)]
    for column in word_hashes.T:
        digests.append(mix64(digests[-1] + column))
    return digests


def find_repeated_passages(
    docs: DataFrame, settings: SparseSuffixSettings = SparseSuffixSettings()
) -> DataFrame:
    """Return `doc_id`, `version` and two sorted lists of word spans: `repeated` and its subset `later`.

    Words are split on ASCII whitespace and compared verbatim by hash. A word is `repeated` if it lies in a window
    of `min_words` words that also occurs elsewhere, and `later` if that window occurs earlier in the same text or in
    a text with a smaller id. Spans are zero-based and end-exclusive. Texts without repeats, null texts and null ids
    produce no rows. Duplicate rows count as one document; different texts with the same id are separate documents.
    Texts are never truncated, and empty input returns no rows.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(get_versioned_texts(docs), settings),
    )


def passage_dedup_report(
    docs: DataFrame, settings: SparseSuffixSettings = SparseSuffixSettings()
) -> DataFrame:
    """Return `doc_id`, `has_repeat`, `n_repeated_words`, `n_removed_words` and the deduplicated `text` for each row.

    Null text stays null, and a text with all its words removed becomes blank.
    """
    annotated_df, spans_col = _annotate_repeats(docs.select("doc_id", "text"), settings)
    return annotated_df.select(
        "doc_id",
        F.col(spans_col).isNotNull().alias("has_repeat"),
        count_covered_words(F.col(spans_col)["repeated"]).alias("n_repeated_words"),
        count_covered_words(F.col(spans_col)["later"]).alias("n_removed_words"),
        _remove_duplicate_spans(annotated_df, spans_col).alias("text"),
    )


def remove_repeated_passages(
    docs: DataFrame, settings: SparseSuffixSettings = SparseSuffixSettings()
) -> DataFrame:
    """Remove the later occurrences found by `find_repeated_passages`, preserving all rows and columns."""
    annotated_df, spans_col = _annotate_repeats(docs, settings)
    return with_text(
        annotated_df, _remove_duplicate_spans(annotated_df, spans_col)
    ).drop(spans_col)


def _annotate_repeats(
    docs: DataFrame, settings: SparseSuffixSettings
) -> tuple[DataFrame, str]:
    passages = broadcast_if_small(
        find_repeated_passages(docs, settings),
        32 * (F.size("repeated") + F.size("later")),
    )
    return with_findings(docs, passages, ["repeated", "later"])


def _remove_duplicate_spans(annotated_df: DataFrame, spans_col: str) -> Column:
    return remove_word_spans(
        annotated_df.sparkSession, F.col("text"), F.col(spans_col)["later"], VERBATIM
    )


def _find_repeated_spans(texts: DataFrame, settings: SparseSuffixSettings) -> DataFrame:
    spark = texts.sparkSession
    buckets = texts.select(
        F.explode(make_block_udf(spark, settings.buckets, "array<long>")("text")).alias(
            "bucket"
        )
    )
    bucket_counts = materialize(buckets.groupBy("bucket").count().where("count > 1"))
    skewed_buckets = broadcast_if_small(
        bucket_counts.where(F.col("count") > settings.slice_rows)
    )
    # Rescan the texts to avoid a join. Bloom filter false positives are singletons, so they produce no matches.
    bucket_filter = share(spark, BloomFilter(bucket_counts.select("bucket")))

    suffix_array = (
        map_text_blocks(
            texts,
            lambda block: settings.suffixes(block, bucket_filter.value),
            _SUFFIXES_SCHEMA,
        )
        .join(skewed_buckets, "bucket", "left")
        .withColumn(
            "slices", F.ceil(F.coalesce("count", F.lit(1)) / settings.slice_rows)
        )
        .drop("count")
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "position"), "slices"))
        .repartition("bucket", "slice")
        .sortWithinPartitions("bucket", "slice", "after")
    )
    matches = materialize(suffix_array.mapInArrow(settings.compare, _MATCHES_SCHEMA))
    spans = (
        matches.where("digest IS NULL")
        .drop("digest")
        .union(_find_cross_slice_duplicates(matches.where("digest IS NOT NULL")))
    )
    return _merge_spans(spans)


def _find_cross_slice_duplicates(windows: DataFrame) -> DataFrame:
    """Given each window's first occurrence per slice of a skewed bucket, return those found in multiple slices."""
    location = F.struct(*_TEXT_KEY, "start")
    bounds = windows.groupBy("digest").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    duplicates = windows.join(
        materialize_lookup(bounds.where("first != last").drop("last"), F.lit(48)),
        "digest",
    )
    return duplicates.select(
        *_TEXT_KEY, "start", "end", (location != F.col("first")).alias("is_later")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans and return one row per text. Every `later` span also counts as `repeated`."""
    exploded_df = spans.repartition(*_TEXT_KEY).withColumn(
        "is_later", F.expr("explode(array_distinct(array(false, is_later)))")
    )
    window_spec = Window.partitionBy(*_TEXT_KEY, "is_later").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = exploded_df.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    numbered_df = flagged_df.withColumn("passage", F.sum("opens").over(window_spec))
    passages = numbered_df.groupBy(*_TEXT_KEY, "is_later", "passage").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    conditions = {"repeated": ~F.col("is_later"), "later": F.col("is_later")}
    return passages.groupBy(*_TEXT_KEY).agg(
        *(
            F.sort_array(F.collect_list(F.when(cond, F.col("span")))).alias(name)
            for name, cond in conditions.items()
        )
    )
