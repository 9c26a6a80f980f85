"""Generate training examples for the transcript parser by rendering structured conversations in varied formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common speaker marker formats and labels for each role.
MARKER_STYLES = [
    "%s: ",
    "### %s:\n",
    "[%s] ",
    "**%s:** ",
    "<|%s|>\n",
    "<|im_start|>%s\n",
]
SPEAKER_LABELS = {
    "system": ["System", "system", "SYSTEM", "Context"],
    "user": ["User", "Human", "USER", "Q"],
    "assistant": ["Assistant", "AI", "BOT", "A"],
    "tool": ["Tool", "Function", "TOOL", "Observation"],
}


def build_annotated_transcripts(
    conversations: DataFrame, lost_percent: int = 3, quoted_percent: int = 3
) -> DataFrame:
    """Return one row per `conv_id` with its ordered turns (`truth`) and their `segments` for `fit_transcript_model`.

    A hash of the id selects the marker style and whether a blank line follows each turn (`is_spaced`). Some turns
    are split into paragraphs, have their marker dropped, or quote a line under another speaker's marker.

    Input rows have `conv_id`, `turn`, `role` and `text`, and are sorted by the last three, nulls first. Rows are
    deduplicated, null text is treated as empty, null or unknown roles get no marker, and rows with a null id form one
    conversation. Empty input returns no rows. A transcript is a single text, so each conversation must fit in one row.
    """

    def hash_choice(salt: str, n_choices: int, *keys: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "conv_id", *keys), n_choices).cast("int")

    def format_marker(role: Column, style: Column) -> Column:
        labels = F.create_map(
            *(
                col
                for name, aliases in SPEAKER_LABELS.items()
                for col in (F.lit(name), F.lit(aliases))
            )
        )
        return F.when(
            role.isin(*SPEAKER_LABELS),
            F.printf(style, labels[role][hash_choice("names", 4)]),
        ).otherwise("")

    content = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n"))
    quoted_role = F.lit(["user", "assistant"])[hash_choice("quoted role", 2, "turn")]
    quotation = F.concat(
        F.lit("\n"),
        format_marker(quoted_role, F.lit(MARKER_STYLES[0])),
        F.substring_index(content, "\n", 1),
    )
    text = F.concat(
        F.when(
            hash_choice("paragraphs", 4, "turn") == 0,
            F.replace(content, F.lit("\n"), F.lit("\n\n")),
        ).otherwise(content),
        F.when(
            hash_choice("quote", 100, "turn") < quoted_percent, F.rtrim(quotation)
        ).otherwise(""),
    )
    speaker_marker = format_marker(
        F.col("role"), F.lit(MARKER_STYLES)[hash_choice("style", len(MARKER_STYLES))]
    )
    prefix = F.when(hash_choice("lost", 100, "turn") < lost_percent, "").otherwise(
        speaker_marker
    )
    turn = F.struct("turn", "role", text.alias("text"), prefix.alias("opening"))
    grouped_df = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_set(turn)).alias("truth")
    )
    segment_expr = (
        r"struct(one.role, one.opening || one.text || IF(is_spaced, '\n', '') AS text)"
    )
    transcripts = grouped_df.withColumn("is_spaced", hash_choice("spacing", 2) == 0)
    return transcripts.withColumn(
        "segments", F.expr(f"transform(truth, one -> {segment_expr})")
    )
