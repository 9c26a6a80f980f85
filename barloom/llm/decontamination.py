"""Detect benchmark contamination in training texts using a broadcast hash set of normalised word windows.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window is an n-gram of
`window_words` consecutive words from a benchmark item; a shorter item forms a single window.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    expand_runs,
    list_lengths,
    lists_by_row,
    to_list_array,
    expand_ranges,
    mark_run_starts,
    to_struct_array,
)
from barloom.llm.frames import (
    make_block_udf,
    broadcast_if_small,
    map_text_blocks,
    share,
    unique_column_name,
    with_text,
)
from barloom.llm.key_filter import BloomFilter
from barloom.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedTexts,
    count_covered_words,
    remove_word_spans,
)
from barloom.sources.scratch import materialize, materialize_with_cleanup

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Memory limit for one broadcast set. For larger benchmarks, only a Bloom filter of the hashes is broadcast.
MAX_SET_BYTES = 64 << 20

# The Bloom filter is probed for every word in the corpus, so keep it sparse to limit false positives.
_BLOOM_KEYS_PER_WORD = 0.25

_SCAN_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
_CANDIDATE_SCHEMA = "digest binary, window binary, span struct<start:int,end:int>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, and the matched `item_ids` (sorted strings) and `spans` per row of `docs`.

    A word matches if it lies within any occurrence of a window; spans are zero-based, end-exclusive word ranges.
    Null and empty texts in either table have no words. Rows are scanned independently, so null or duplicate
    document ids have no effect. An item with a null id matches words but isn't listed; a duplicate is listed once.
    Other columns are ignored, and an empty benchmark matches nothing. Each text is scanned once and in full,
    regardless of its length or the benchmark size; `max_set_bytes` doesn't affect the result.
    """
    scanned, result_name = _scan_documents(
        docs.select("doc_id", "text"), benchmark, window_words, max_set_bytes
    )
    result = F.col(result_name)
    return scanned.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        count_covered_words(result["spans"]).alias("n_hit"),
        F.sort_array(F.array_distinct(result["item_ids"])).alias("item_ids"),
        result["spans"].alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, preserving all columns."""
    scanned, result_name = _scan_documents(docs, benchmark, window_words, max_set_bytes)
    return scanned.where(F.size(F.col(result_name)["spans"]) == 0).drop(result_name)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Remove the words matched by `find_contamination`, keeping all documents. Cleaned texts aren't rescanned."""
    scanned, result_name = _scan_documents(docs, benchmark, window_words, max_set_bytes)
    cleaned_text = remove_word_spans(
        docs.sparkSession, F.col("text"), F.col(result_name)["spans"], ALPHANUMERIC
    )
    return with_text(scanned, cleaned_text).drop(result_name)


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`window`, `item_id`) pairs, with each window as space-separated words."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _extract_words().alias("words")
    ).where("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select(F.explode(windows).alias("window"), "item_id").distinct()


def _extract_words() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_set_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches to `docs`, and return the DataFrame and the column name."""
    spark = docs.sparkSession
    result_name = unique_column_name(docs, "contamination")
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    entry_bytes = (
        F.octet_length("window")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + 16 * window_words
        + 96
    )
    window_items = windows.groupBy("window").agg(F.collect_list("item_id").alias("ids"))
    if (windows.agg(F.sum(entry_bytes)).first()[0] or 0) <= max_set_bytes:
        window_set_bc = share(spark, _WindowSet(window_items.toArrow()))
        return (
            docs.withColumn(
                result_name,
                make_block_udf(
                    spark, lambda texts: window_set_bc.value.scan(texts), _SCAN_SCHEMA
                )("text"),
            ),
            result_name,
        )

    digest = F.unhex(F.sha2("text", 256))
    texts = docs.select(digest.alias("digest"), "text")
    hits = materialize_with_cleanup(
        spark, lambda: _find_hits_by_join(texts, materialize(window_items))
    )
    list_bytes = F.expr(
        "aggregate(item_ids, 32L * size(spans) + 64, (bytes, id) -> bytes + octet_length(id) + 16)"
    )
    lookup = broadcast_if_small(hits, list_bytes).select(
        F.struct("*").alias(result_name)
    )
    hit_col = F.col(result_name)
    result = F.struct(
        F.size(_extract_words()).cast("long").alias("n_words"),
        *(
            F.coalesce(hit_col[field], F.array()).alias(field)
            for field in ("spans", "item_ids")
        ),
    )
    return (
        docs.join(lookup, digest == hit_col["digest"], "left").withColumn(
            result_name, result
        ),
        result_name,
    )


def _find_hits_by_join(texts: DataFrame, window_items: DataFrame) -> DataFrame:
    """Return `spans` and `item_ids` for each text `digest` with matches, when the benchmark is too large to broadcast.

    Only windows that pass a Bloom filter of the benchmark hashes are shuffled, once per distinct text, and joined to
    the benchmark on the window text. Both sides are plain scans, so Spark can split partitions skewed by a hot window.
    """
    spark = texts.sparkSession
    lengths = [
        length
        for (length,) in window_items.select(F.size(F.split("window", " ")))
        .distinct()
        .collect()
    ]
    hashes = materialize(
        window_items.select(
            make_block_udf(spark, _hash_windows, "long")("window").alias("hash")
        )
    )
    bloom_filter_bc = share(spark, BloomFilter(hashes, _BLOOM_KEYS_PER_WORD))
    candidates = map_text_blocks(
        texts,
        lambda block: _find_candidate_windows(block, lengths, bloom_filter_bc.value),
        _CANDIDATE_SCHEMA,
    )
    occurrences = materialize(
        candidates.groupBy("digest", "window").agg(F.collect_set("span").alias("spans"))
    )
    verified = occurrences.join(
        window_items.withColumn("window", F.col("window").cast("binary")), "window"
    )
    hit_positions = "flatten(transform(flatten(collect_list(spans)), span -> sequence(span.start, span.end - 1)))"
    hits_by_digest = verified.groupBy("digest").agg(
        F.sort_array(F.array_distinct(F.expr(hit_positions))).alias("hit"),
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("item_ids"),
    )
    run_starts, run_ends = (
        f"filter(hit, (word, nth) -> NOT get(hit, nth + {step}) <=> word + {step})"
        for step in (-1, 1)
    )
    spans = f"zip_with({run_starts}, {run_ends}, (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans"
    return hits_by_digest.selectExpr("digest", spans, "item_ids")


def _hash_windows(windows: pa.Array) -> pa.Array:
    words = TokenizedTexts(windows, ALPHANUMERIC)
    return pa.array(words.run_hashes(words.bounds[:-1], words.counts).view(np.int64))


def _find_candidate_windows(
    block: pa.RecordBatch, lengths: list[int], bloom_filter: BloomFilter
) -> pa.RecordBatch:
    """Return the word windows of the given lengths whose hashes pass the Bloom filter."""
    words = TokenizedTexts(block["text"], ALPHANUMERIC)

    def find_candidate_ranges(length: int) -> np.ndarray:
        starts = words.windows(length)
        return starts[
            bloom_filter.passes(words.run_hashes(starts, length).view(np.int64))
        ] + np.array([[0], [length]])

    starts, ends = np.concatenate(
        [find_candidate_ranges(length) for length in lengths], axis=1
    )
    rows, (word_indices, offsets) = words.rows[starts], expand_ranges(starts, ends)
    span_starts, span_ends = (np.array([starts, ends]) - words.bounds[rows]).astype(
        np.int32
    )
    window = pc.binary_join(
        to_list_array(words.spelled(word_indices), offsets), pa.scalar(b" ")
    )
    span = to_struct_array(start=span_starts, end=span_ends)
    return pa.record_batch(
        {"digest": block["digest"].take(rows), "window": window, "span": span}
    )


class _WindowSet:
    """Distinct windows sorted by hash, with a bitmap prefilter that rejects most non-matching lookups."""

    def __init__(self, windows: pa.Table):
        words = TokenizedTexts(windows["window"].combine_chunks(), ALPHANUMERIC)
        hashes = words.run_hashes(words.bounds[:-1], words.counts)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.first_word = words.bounds[order]
        self.lengths = words.counts[order]
        self.words = words.spelled(np.arange(len(words)))
        self.item_ids = windows["ids"].combine_chunks().take(order)
        self.distinct_lengths = np.unique(self.lengths).tolist()
        self.shift = np.uint64(64 - (32 * len(hashes) + 1).bit_length())
        self.filter = np.zeros(1 << 64 - int(self.shift), bool)
        self.filter[hashes >> self.shift] = True

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        matches = [self._occurrences(words, length) for length in self.distinct_lengths]
        starts, entries = np.concatenate([np.zeros((2, 0), np.int64), *matches], axis=1)
        hit_indices = np.flatnonzero(
            words.marked(starts, starts + self.lengths[entries])
        )
        run_starts = np.flatnonzero(
            mark_run_starts(
                hit_indices - np.arange(len(hit_indices)), words.rows[hit_indices]
            )
        )
        rows = words.rows[hit_indices[run_starts]]
        span_starts = hit_indices[run_starts] - words.bounds[rows]
        spans = to_struct_array(
            start=span_starts.astype(np.int32),
            end=(span_starts + np.diff(run_starts, append=len(hit_indices))).astype(
                np.int32
            ),
        )
        return to_struct_array(
            n_words=words.counts,
            spans=lists_by_row(spans, rows, len(texts)),
            item_ids=self._items(words.rows[starts], entries, len(texts)),
        )

    def _occurrences(self, words: TokenizedTexts, length: int) -> np.ndarray:
        """Return the start index and set entry of each matching window of the given length, verified word by word."""
        starts = words.windows(length)
        hashes = words.run_hashes(starts, length)
        candidates = np.flatnonzero(self.filter[(hashes >> self.shift).view(np.int64)])
        low, high = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        candidate_indices, offsets = expand_runs(high - low)
        pairs = np.array(
            [starts[candidates[candidate_indices]], low[candidate_indices] + offsets]
        )
        starts, entries = pairs = pairs[:, self.lengths[pairs[1]] == length]
        if not len(starts):
            return pairs
        text_indices, benchmark_indices = (
            (start[:, None] + np.arange(length)).ravel()
            for start in (starts, self.first_word[entries])
        )
        is_equal = pc.equal(
            words.spelled(text_indices), self.words.take(benchmark_indices)
        ).to_numpy(zero_copy_only=False)
        return pairs[:, is_equal.reshape(-1, length).all(axis=1)]

    def _items(
        self, rows: np.ndarray, entries: np.ndarray, row_count: int
    ) -> pa.ListArray:
        rows, entries = np.unique(np.array([rows, entries]), axis=1)
        id_lists = self.item_ids.take(entries)
        row_items = pa.table(
            {"row": np.repeat(rows, list_lengths(id_lists)), "item": id_lists.flatten()}
        )
        distinct = (
            row_items.group_by(["row", "item"], use_threads=False)
            .aggregate([])
            .sort_by("row")
        )
        return lists_by_row(
            distinct["item"].combine_chunks(), distinct["row"].to_numpy(), row_count
        )
