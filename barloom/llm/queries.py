"""Ready-to-run queries that apply the corpus operators, with default settings, to a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe
from barloom.llm.chat import fit_transcript_model, parse_transcripts, render_chatml
from barloom.llm.conversation_repair import repair_conversations
from barloom.llm.decontamination import find_contamination
from barloom.llm.embedding_dedup import cluster_duplicate_embeddings
from barloom.llm.frames import is_held_out, read_table
from barloom.llm.known_licenses import build_known_license_catalog
from barloom.llm.language import fit_language_model, predict_language
from barloom.llm.licenses import scan_licenses
from barloom.llm.line_dedup import build_line_dedup_report
from barloom.llm.minhash import cluster_near_duplicates
from barloom.llm.sharding import assign_shards, text_group_key, stored_size, text_bytes
from barloom.llm.spelling import group_variants, count_words
from barloom.llm.suffix_dedup import passage_dedup_report
from barloom.llm.toxicity import fit_toxicity_model, toxicity_score
from barloom.llm.transcript_examples import build_annotated_transcripts


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document and report the number of lines removed."""
    return build_line_dedup_report(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the IDs of the matching items."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of the token IDs and the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    tokens = docs.select(
        "doc_id", bpe.round_trip(spark, bpe.read_ranks(), F.col("text")).alias("tokens")
    )
    return tokens.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses and notices found in each document as a comma-separated list."""
    matches = scan_licenses(
        read_table(spark, data_dir, "documents"), build_known_license_catalog(spark)
    )
    return matches.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license_text",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = predict_language(
        spark, fit_language_model(docs.where(~is_held_out())), F.col("text")
    )
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", "guess.*")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster. The smallest ID in each cluster is kept."""
    return cluster_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster. The smallest ID in each cluster is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen long passages from each document and report the number of duplicated words."""
    return passage_dedup_report(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Held-out labels are excluded from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = toxicity_score(
        spark, fit_toxicity_model(docs, labels.where(~is_held_out())), F.col("text")
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and slot in one of 16 size-balanced shards. Equal texts share a shard."""
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        text_group_key().alias("copies"),
    )
    sharded = assign_shards(entries, group=F.col("copies"), size=F.col("size"))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the much more frequent spelling it is a variant of, if any."""
    return group_variants(count_words(read_table(spark, data_dir, "documents")))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation with its errors, the minimum-cost edits that fix them, and the repaired turns."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def formatted_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `transcripts` into turns and render them as ChatML, using a parser trained on `conversations`."""
    model = fit_transcript_model(
        build_annotated_transcripts(read_table(spark, data_dir, "conversations"))
    )
    parsed = parse_transcripts(read_table(spark, data_dir, "transcripts"), model)
    return parsed.withColumn("text", render_chatml(F.col("turns")))
