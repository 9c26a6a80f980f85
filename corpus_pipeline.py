"""Five-stage pipeline from raw documents to token ids. Each stage consumes the full output of the previous one.

A stage takes the Spark session, the current documents and the directory of input tables. All stages except the last
preserve the input columns. See each operator for how it handles null ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe
from barloom.llm.decontamination import drop_contaminated
from barloom.llm.frames import read_table
from barloom.llm.language import fit_language_model, filter_by_language
from barloom.llm.line_dedup import remove_repeated_lines
from barloom.llm.minhash import drop_near_duplicates
from barloom.sources.scratch import materialize_with_cleanup


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or isn't confidently classified as a labelled language.

    If there are texts but none has a `lang` label to train on, raise ValueError instead of dropping them all.
    """
    model = fit_language_model(docs)
    if not model.languages and not docs.where("text IS NOT NULL").isEmpty():
        raise ValueError(
            "no document has both a text and a `lang`, so no language can be learned"
        )
    return filter_by_language(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of lines, and drop documents that lose most of their words as a result.

    Those documents are near duplicates, but their remaining text would no longer match the original in the next stage.
    """
    return remove_repeated_lines(docs, min_share_left=0.5)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and round-trip decoding check. Null text yields no tokens."""
    tokenized_df = docs.select(
        "doc_id",
        "text",
        bpe.round_trip(spark, bpe.read_ranks(), F.col("text")).alias("tokens"),
    )
    return tokenized_df.select(
        "doc_id",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("minhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""

    def run_stages(stages: list) -> DataFrame:
        """Run `stages` recursively and return the final output.

        Each stage's input is materialized within its scratch scope, so it is deleted as soon as the output is written.
        """
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
