"""Parse plain-text chat transcripts into turns and render them in a canonical training format.

The parser is a hidden Markov model with two states per role: one starts a turn and one continues it. Each line
emits its speaker marker, if any, and a few layout features. Viterbi decoding combines these with the speaker
transition probabilities, so it can assign a role to an unmarked turn and ignore a marker that is only quoted.

The continuation states have tied parameters, so a turn's length can never outweigh its opening marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import lengths_to_offsets, list_lengths, to_list_array
from barloom.llm.frames import make_block_udf, let, share, unique_column_name

ROLES = ("system", "user", "assistant", "tool")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Supported markers for a speaker name N at the start of a line: <|im_start|>N, <|N|>, [N], ### N, **N:** and N:
_MARKER = r"^[ \t]*(?:<\|im_start\|>N|<\|N\|>|\[N\]:?|#{1,4} ?N(?::|$)|\*\*N(?::\*\*|\*\*:)|N:(?=\s|$))".replace(
    "N", r"\p{L}{1,20}"
)
_NAME = r"\p{L}+(?=\P{L}*$)"

_NUM_STATES = 2 * len(ROLES)
_FEATURES, _BUCKETS = 5, 4096
_SMOOTHING = 0.1

# Line length and last character are weak signals, so their emissions are shrunk toward the mean across states.
_WORDING, _BORROWED = slice(2, 4), 0.1


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters for transcript parsing.

    State 2r starts a turn of role r and 2r + 1 continues it. The last transition row is the initial distribution.
    """

    log_transitions: np.ndarray
    log_emissions: np.ndarray

    @property
    def known_names(self) -> list[int]:
        """Hash buckets of the speaker names seen in training."""
        return np.flatnonzero(self.log_emissions[:_BUCKETS].any(axis=1)).tolist()

    def decode(self, features: pa.ListArray) -> pa.ListArray:
        """Return the most likely state sequence per transcript. Each Viterbi step is vectorized across transcripts."""
        lengths = list_lengths(features) // _FEATURES
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        )
        steps = [
            offsets[longest_first[:count]] + step
            for step, count in enumerate(active_counts)
        ]
        scores = self.log_emissions[
            features.flatten().to_numpy().reshape(-1, _FEATURES)
        ].sum(axis=1)
        backpointers = np.zeros(scores.shape, np.int8)
        scores[offsets[:-1][lengths > 0]] += self.log_transitions[-1]
        for line_indices in steps[1:]:
            path_scores = scores[line_indices - 1, :, None] + self.log_transitions[:-1]
            backpointers[line_indices] = path_scores.argmax(axis=1)
            scores[line_indices] += path_scores.max(axis=1)
        states = scores.argmax(axis=1).astype(np.int32)
        for line_indices in steps[:0:-1]:
            states[line_indices - 1] = backpointers[line_indices, states[line_indices]]
        return to_list_array(states, offsets)


def fit_transcript_model(annotated_df: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in annotated transcripts.

    `segments` holds one struct per turn, with its `role` and raw `text` including the marker. Joining the texts with
    newlines gives the transcript. Segments whose role is null or not in `ROLES` are not counted, and null text is
    treated as empty. Roles absent from the training data are never predicted. Use `transcript_examples` to build
    these rows from conversations.
    """
    roles = F.array(*map(F.lit, ROLES))

    def get_line_states(segment: Column) -> Column:
        start_state = (2 * (F.array_position(roles, segment["role"]) - 1)).cast("int")
        lines = _split_lines(F.coalesce(segment["text"], F.lit("")))
        return F.transform(lines, lambda _, i: start_state + (i > 0).cast("int"))

    texts_df = annotated_df.where("size(segments) > 0").select(
        F.array_join(F.col("segments.text"), "\n", "").alias("text"),
        F.flatten(F.transform("segments", get_line_states)).alias("states"),
    )
    features_df = _with_features(texts_df, "features")
    # Each line increments one cell per feature, plus a transition cell for the previous state, stored after them.
    prev_state_sql = (
        f"IF(nth = 0, {_NUM_STATES}, IF(states[nth - 1] >= 0, states[nth - 1], NULL))"
    )
    emission_cells_sql = (
        "array("
        + ", ".join(
            f"features.buckets[nth * {_FEATURES} + {feature_idx}]"
            for feature_idx in range(_FEATURES)
        )
        + ")"
    )
    line_cells_sql = f"concat({emission_cells_sql}, array({_FEATURES * _BUCKETS} + {prev_state_sql}))"
    events_sql = (
        f"transform(states, (state, nth) -> struct(state, {line_cells_sql} AS cells))"
    )
    cells_df = features_df.select(F.inline(F.expr(events_sql))).select(
        "state", F.explode("cells").alias("cell")
    )
    counts = np.zeros((_FEATURES * _BUCKETS + _NUM_STATES + 1, _NUM_STATES))
    # The layout feature already captures a missing marker, so exclude empty names to avoid counting it twice.
    informative_df = cells_df.where(
        (F.col("state") >= 0) & (F.col("cell") != _hash_bucket(F.lit("")))
    )
    for state, cell, count in informative_df.groupBy("state", "cell").count().collect():
        counts[cell, state] = count
    emissions = counts[: -_NUM_STATES - 1].reshape(_FEATURES, _BUCKETS, _NUM_STATES)
    transitions = counts[-_NUM_STATES - 1 :]
    return TranscriptModel(
        _transition_log_probs(transitions), _emission_log_probs(emissions)
    )


def parse_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each row's `text` into `turns`, an array of `role` and `text` structs with the markers removed.

    A null or blank transcript has no turns, and text before the first marker becomes its own turn. Each row is
    parsed independently as a complete transcript, regardless of ids, in time linear in its line count. Ties between
    roles are broken by their order in `ROLES`. An empty DataFrame yields no rows. Other columns are preserved,
    except that an existing `turns` column is replaced.

    If at least two speaker names are known to the model, other labels such as `Note:` or `else:` are plain text.
    """
    spark = transcripts_df.sparkSession
    features_col = unique_column_name(transcripts_df, "features")
    shared_model = share(spark, model)
    decode_udf = make_block_udf(
        spark, lambda features: shared_model.value.decode(features), "array<int>"
    )
    trimmed = F.nullif(F.regexp_replace("text", r"\A\s+", ""), F.lit(""))
    features_df = _with_features(
        transcripts_df, features_col, trimmed, model.known_names
    )
    states_col = unique_column_name(features_df, "states")
    decoded_df = features_df.withColumn(
        states_col, decode_udf(F.col(features_col)["buckets"])
    )
    return decoded_df.withColumn(
        "turns", _assemble_turns(F.col(features_col)["lines"], F.col(states_col))
    ).drop(features_col, states_col)


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.coalesce(F.array_join(F.transform(turns, render_turn), ""), F.lit(""))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\r?\n")


def _with_features(
    df: DataFrame,
    output_col: str,
    text: Column | None = None,
    known: Sequence[int] = (),
) -> DataFrame:
    """Add a struct column of `lines` and their hashed feature `buckets`, with `_FEATURES` buckets per line."""

    def extract_features(lines: Column) -> Column:
        def extract_with_markers(markers: Column) -> Column:
            # A blank line before a marker is only informative if the transcript separates turns with blank lines.
            is_marker_after_blank = F.transform(
                markers,
                lambda marker, i: (marker != "") & (F.trim(F.get(lines, i - 1)) == ""),
            )
            spacing = F.when(
                F.array_contains(is_marker_after_blank, True), "spaced"
            ).otherwise("tight")
            first_marker_format = _strip_speaker_name(
                F.get(F.array_remove(markers, ""), 0)
            )
            layout = F.struct(
                first_marker_format.alias("shape"), spacing.alias("spacing")
            )
            return let(layout, partial(build_feature_struct, lines, markers))

        labels = F.transform(
            lines, lambda line: F.trim(F.regexp_extract(line, _MARKER, 0))
        )
        return let(
            let(labels, partial(_speaker_markers, known)) if known else labels,
            extract_with_markers,
        )

    def build_feature_struct(lines: Column, markers: Column, layout: Column) -> Column:
        def hash_line_features(line: Column, i: Column) -> Column:
            marker, trimmed = markers[i], F.trim(line)
            style = (
                F.when(marker == "", "none")
                .when(_strip_speaker_name(marker) == layout["shape"], "usual")
                .otherwise("odd")
            )
            prev_line_type = F.when(
                F.trim(F.get(lines, i - 1)) != "", "text"
            ).otherwise("blank")
            content = F.substr(trimmed, F.length(marker) + 1)
            values = [
                _extract_speaker_name(marker),
                F.concat_ws(
                    " ",
                    style,
                    prev_line_type,
                    layout["spacing"],
                    (trimmed == "").cast("string"),
                ),
                F.ceil(F.log2(F.length(content) + 1) / 2).cast("string"),
                F.regexp_replace(F.right(content, F.lit(1)), r"[\p{L}\p{N}]", "a"),
                (trimmed == marker).cast("string"),
            ]
            return F.array(
                *(
                    _hash_bucket(value) + feature_idx * _BUCKETS
                    for feature_idx, value in enumerate(values)
                )
            )

        return F.struct(
            lines.alias("lines"),
            F.flatten(F.transform(lines, hash_line_features)).alias("buckets"),
        )

    # Explode a single-element array to stop Spark from inlining the whole expression at every reference.
    return df.withColumn(
        output_col,
        F.explode(
            F.array(
                let(
                    _split_lines(F.col("text") if text is None else text),
                    extract_features,
                )
            )
        ),
    )


def _speaker_markers(known: Sequence[int], labels: Column) -> Column:
    """Return each line's label, blanking unknown names if at least two distinct `known` names are present."""
    known_labels = F.transform(
        labels,
        lambda label: F.when(
            (label != "") & _hash_bucket(_extract_speaker_name(label)).isin(known),
            label,
        ).otherwise(""),
    )

    def select_markers(markers: Column) -> Column:
        speakers = F.array_distinct(
            F.transform(F.array_remove(markers, ""), _extract_speaker_name)
        )
        return F.when(F.size(speakers) > 1, markers).otherwise(labels)

    return let(known_labels, select_markers)


def _hash_bucket(value: Column) -> Column:
    return F.pmod(F.hash(value), _BUCKETS)


def _extract_speaker_name(marker: Column) -> Column:
    return F.lower(F.regexp_extract(marker, _NAME, 0))


def _strip_speaker_name(marker: Column) -> Column:
    return F.regexp_replace(marker, _NAME, "")


def _assemble_turns(lines: Column, states: Column) -> Column:
    roles = F.array(*map(F.lit, ROLES))

    def build_turns(turn_starts: Column) -> Column:
        def build_turn(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(turn_starts, i + 1), F.size(states))
            raw_text = F.array_join(
                F.transform(
                    F.sequence(start, end - 1), lambda line_idx: lines[line_idx]
                ),
                "\n",
            )
            content = F.regexp_replace(raw_text, rf"(?m)\A{_MARKER}", "")
            text = F.regexp_replace(
                F.btrim(content, F.lit(" \t\n")), r"\s?<\|im_end\|>\z", ""
            )
            return F.struct(
                roles[F.shiftright(states[start], 1)].alias("role"), text.alias("text")
            )

        return F.transform(turn_starts, build_turn)

    return let(
        F.array_compact(
            F.transform(states, lambda state, i: F.when(state % 2 == 0, i))
        ),
        build_turns,
    )


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition log probabilities.

    Any role seen in training can start a turn after any line, but a continuation must keep the previous line's role.
    """
    from_state, to_state = np.indices(counts.shape)
    is_seen = counts[:, ::2].any(axis=0) | ~counts.any()
    smoothed = (counts + _SMOOTHING) * (
        is_seen[to_state // 2]
        & ((to_state % 2 == 0) | (from_state // 2 == to_state // 2))
    )
    continuation_states = np.arange(1, _NUM_STATES, 2)
    self_loop_count = counts[continuation_states, continuation_states].sum()
    self_loop_odds = (self_loop_count + _SMOOTHING) / (
        counts[continuation_states].sum() - self_loop_count + _SMOOTHING
    )
    smoothed[continuation_states, continuation_states] = self_loop_odds * smoothed[
        continuation_states, ::2
    ].sum(axis=1)
    with np.errstate(divide="ignore"):
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _emission_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed emission log probabilities. Unseen values, such as unknown speaker names, favor no state."""
    counts = np.where(
        np.arange(_NUM_STATES) % 2, counts[..., 1::2].sum(axis=2, keepdims=True), counts
    )
    is_seen = counts.any(axis=2, keepdims=True)
    totals = counts.sum(axis=1, keepdims=True) + _SMOOTHING * np.maximum(
        is_seen.sum(axis=1, keepdims=True), 1
    )
    probs = (counts + _SMOOTHING) / totals
    probs[_WORDING] += _BORROWED * (
        probs[_WORDING].mean(axis=2, keepdims=True) - probs[_WORDING]
    )
    return np.where(is_seen, np.log(probs), 0).reshape(-1, _NUM_STATES)
