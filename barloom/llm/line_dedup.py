"""Deduplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson and Aiken 2003).

A window starts at a line and extends until it contains `min_lines` lines or `min_words` words. Its fingerprint is
its minimum line hash, so identical windows always share a fingerprint. Only fingerprints are compared across the
corpus. Each repeated fingerprint is expanded to the windows that selected it, and each window is extended line by
line up to `min_lines`. The resulting spans overlap, so they fully cover a repeated run of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    broadcast_if_small,
    materialize_lookup,
    get_versioned_texts,
    with_findings,
    with_text,
)
from barloom.sources.scratch import materialize, materialize_with_cleanup

MIN_LINES = 3
MIN_WORDS = 50

# Space, tab, carriage return, vertical tab and form feed.
_WHITESPACE = " \t\r\x0b\x0c"


def find_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return `doc_id`, `version` and `lines`, the sorted zero-based numbers of the lines in duplicate runs.

    A run is at least `min_lines` consecutive lines, or fewer if they contain `min_words` words, so a long paragraph
    qualifies on its own but a heading does not. Lines are trimmed before comparison, and blank lines are skipped.
    A run is a duplicate if it also starts earlier in the same text or in one with a smaller id, so the first
    occurrence of every line is kept.

    Texts without duplicates, null texts and null ids produce no row. Duplicate rows count as one document. Different
    texts with the same id are separate documents, in an arbitrary but deterministic order. Texts are never
    truncated, and run time is linear in the number of lines. Empty input returns no rows.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_later_occurrences(
            get_versioned_texts(docs), min_lines, min_words
        ),
    )


def _find_later_occurrences(
    texts: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    fingerprints = materialize(_compute_fingerprints(texts, min_lines, min_words))
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    matches = fingerprints.join(
        materialize_lookup(repeated_fingerprints), "fingerprint", "left_semi"
    )
    windows = materialize(_extend_matches(matches, min_lines))

    # Every occurrence of a window after the first is a duplicate. Subtracting first occurrences avoids a skewed join.
    first_position = F.min(F.struct("doc_id", "version", "span")).alias("place")
    first_occurrences = (
        windows.groupBy("content")
        .agg(first_position)
        .selectExpr("place.*", "true AS is_first")
    )
    all_occurrences = windows.selectExpr(
        "doc_id", "version", "span", "false AS is_first"
    )
    duplicate_spans = F.expr(
        "array_except(collect_set(span), collect_set(IF(is_first, span, NULL))) AS spans"
    )
    spans_by_doc = (
        all_occurrences.union(first_occurrences)
        .groupBy("doc_id", "version")
        .agg(duplicate_spans)
        .where("size(spans) > 0")
    )
    line_numbers = F.expr(
        "flatten(transform(spans, span -> sequence(INT(span >> 32), INT(span & 4294967295))))"
    )
    return spans_by_doc.select(
        "doc_id", "version", F.sort_array(F.array_distinct(line_numbers)).alias("lines")
    )


def build_line_dedup_report(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the deduplicated `text` for each row (see `find_repeated_lines`).

    A null text stays null and has zero lines. A text becomes empty if all its lines are removed.
    """
    annotated_docs, lines_to_remove, _ = _mark_repeated_lines(
        docs.select("doc_id", "text"), min_lines, min_words
    )
    return annotated_docs.select(
        "doc_id",
        F.coalesce(F.array_size(_split_lines()), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(lines_to_remove), F.lit(0))
        .cast("long")
        .alias("n_removed"),
        _remove_lines(lines_to_remove).alias("text"),
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_share_left: float = 0.0,
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from each document, preserving all columns.

    A document is dropped if the removal leaves it blank or with less than `min_share_left` of its words.
    """

    def count_words(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\S+"))

    annotated_docs, lines_to_remove, findings_col = _mark_repeated_lines(
        docs, min_lines, min_words
    )
    required_words = F.greatest(min_share_left * count_words(F.col("text")), F.lit(1))
    retained_docs = annotated_docs.where(
        lines_to_remove.isNull()
        | (count_words(_remove_lines(lines_to_remove)) >= required_words)
    )
    return with_text(retained_docs, _remove_lines(lines_to_remove)).drop(findings_col)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _mark_repeated_lines(
    docs: DataFrame, min_lines: int, min_words: int
) -> tuple[DataFrame, Column, str]:
    repeated_lines = broadcast_if_small(
        find_repeated_lines(docs, min_lines, min_words), 4 * F.size("lines")
    )
    annotated_docs, findings_col = with_findings(docs, repeated_lines, ["lines"])
    return annotated_docs, F.col(findings_col)["lines"], findings_col


def _remove_lines(lines_to_remove: Column) -> Column:
    """Remove the given line numbers from `text`. A one-element array avoids re-splitting the text for every line."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), lines_to_remove
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(lines_to_remove.isNull(), F.col("text")).otherwise(
        F.transform(F.array(_split_lines()), join_remaining_lines)[0]
    )


def _compute_fingerprints(
    texts: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return one row per window minimum, with the `lengths` and `context` lines of the windows that selected it."""
    line_metadata = F.transform(
        _split_lines(),
        lambda line, line_number: _line_metadata(line, line_number, min_words),
    )
    non_blank_lines = texts.select(
        "doc_id",
        "version",
        F.filter(line_metadata, lambda line: line.isNotNull()).alias("lines"),
    )
    # `lengths` holds the line count of the window starting at each line. Only the last few lines can lack a window.
    word_count = "aggregate(sequence(nth, nth + n - 1), 0, (total, at) -> total + lines[at].words)"
    is_complete = f"IF(nth + n > size(lines), false, n = {min_lines} OR {word_count} >= {min_words})"
    window_length = f"INT(array_position(transform(sequence(1, {min_lines}), n -> {is_complete}), true))"
    window_lengths = (
        f"array_remove(transform(lines, (first, nth) -> {window_length}), 0)"
    )
    # `chosen` holds the position of each window's leftmost minimum hash. These positions are non-decreasing.
    window_min = "array_min(transform(sequence(nth, nth + length - 1), at -> struct(lines[at].hash AS hash, at AS at)))"
    min_positions = f"transform(lengths, (length, nth) -> {window_min}.at)"
    # `starts` holds the first window of each group of consecutive windows that select the same line.
    group_starts = "array_compact(transform(chosen, (at, nth) -> IF(at <=> get(chosen, nth - 1), NULL, nth)))"
    group_end = "coalesce(get(starts, nth + 1), size(chosen)) - 1"
    window_groups = f"""transform(starts, (start, nth) -> named_struct(
        'fingerprint', lines[chosen[start]].hash,
        'lengths', {_array_slice_sql("lengths", "start", group_end)},
        'context', {_array_slice_sql("lines", "start", f"least({group_end} + {min_lines}, size(lines)) - 1")}))"""
    windows = non_blank_lines.withColumn("lengths", F.expr(window_lengths)).withColumn(
        "chosen", F.expr(min_positions)
    )
    grouped_windows = windows.withColumn("starts", F.expr(group_starts))
    return grouped_windows.select(
        "doc_id", "version", F.inline_outer(F.expr(window_groups))
    ).where("fingerprint IS NOT NULL")


def _array_slice_sql(array: str, first: str, last: str) -> str:
    """Build SQL for an inclusive array slice. Inside a lambda, `slice` would copy the whole array on every call."""
    return f"transform(sequence({first}, {last}), at -> {array}[at])"


def _line_metadata(line: Column, line_number: Column, min_words: int) -> Column:
    """Return the line's hash, number and word count (capped at `min_words`), or null for a blank line."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    word_count = F.size(F.split(trimmed, f"[{_WHITESPACE}]+", min_words))
    return F.when(
        trimmed != "",
        F.struct(
            F.xxhash64(trimmed).alias("hash"),
            line_number.alias("number"),
            word_count.alias("words"),
        ),
    )


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Expand each fingerprint to the windows that selected it, and extend each window line by line to `min_lines`.

    Short lines at the end of a run have no window of their own inside it, so only extending an earlier window covers
    them. `span` packs a window's first and last line numbers into one long, because Spark's set operations use
    hashing for numbers but not for structs.
    """
    ends = f"sequence(nth + length - 1, least(nth + {min_lines}, size(context)) - 1)"
    runs = f"transform({ends}, till -> {_array_slice_sql('context', 'nth', 'till')})"
    extended_runs = f"flatten(transform(lengths, (length, nth) -> {runs}))"
    span = "(BIGINT(run[0].number) << 32) + element_at(run, -1).number AS span"
    windows = matches.select(
        "doc_id", "version", F.explode(F.expr(extended_runs)).alias("run")
    )
    return windows.selectExpr("run.hash AS content", "doc_id", "version", span)
