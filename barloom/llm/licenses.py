"""Detect licenses by hashing their canonical text, using only built-in Spark SQL functions.

Canonicalization follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list markers,
copyright lines, the copyright holder's name and spelling variants. Only the full license text matches, so mentions
and modified licenses are not reported. A license can appear anywhere in a document as a run of consecutive *units*
(lines, further split at sentence boundaries). A run is hashed only if its prefix and length match a catalog entry.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.frames import broadcast_if_small, let
from barloom.sources.scratch import materialize

# Maps spelling variants found in licenses to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Phrases that enclose the copyright holder's name (up to `MAX_HOLDER_LENGTH` characters) in BSD and MIT licenses.
HOLDER_DELIMITERS = {
    "neither the name": "may be used",
    "is provided by": "as is",
    "in no event shall": "be liable",
}
MAX_HOLDER_LENGTH = 160

# Matches a copyright line with a holder or year, but not a wrapped line that happens to start with "copyright".
_COPYRIGHT_LINE = r"[^\p{L}\p{N}\n©]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|(?:\(c\)|©)[ \t]*+\d{4}|©)[^\n]*+"
_LIST_MARKER = r"[^\p{L}\p{N}\n]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# Each catalog row holds the prefix, length and SHA-256 digest of a canonical license text.
CATALOG_SCHEMA = "license_id string, opening string, length int, digest string"
PREFIX_LENGTH = 16
MAX_PREFIXES_AND_LENGTHS = 50_000


def build_license_catalog(texts: DataFrame) -> DataFrame:
    """Build a catalog with `CATALOG_SCHEMA` from `license_id` and `text` columns, skipping null or blank rows."""
    units = F.get(
        F.filter(
            _canonical_variants(F.col("text")), lambda variant: F.size(variant) > 0
        ),
        0,
    )
    canonical = texts.select(
        "license_id", F.explode(F.array(F.array_join(units, ""))).alias("text")
    )
    return canonical.dropna().selectExpr(
        "license_id",
        f"left(text, {PREFIX_LENGTH}) AS opening",
        "length(text) AS length",
        "sha2(text, 256) AS digest",
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with the sorted ids of the `licenses` it contains.

    `is_license_text` is true if the entire text is a license. Null, empty and unmatched texts have no licenses, and
    empty input returns no rows. All matches are reported when several licenses share a text or a license quotes a
    notice. Texts are never truncated. Rows with the same id, including null, are aggregated together. Other columns
    are ignored.
    """
    catalog = materialize(catalog)
    prefix_length_pairs = (
        catalog.select("opening", "length")
        .distinct()
        .limit(MAX_PREFIXES_AND_LENGTHS + 1)
        .collect()
    )
    if len(prefix_length_pairs) > MAX_PREFIXES_AND_LENGTHS:
        raise ValueError("the catalogue is too large for one scan")
    runs = F.flatten(
        F.transform(
            _canonical_variants(F.col("text")),
            lambda units: _hash_candidate_runs(units, prefix_length_pairs),
        )
    )
    digest_lookup = broadcast_if_small(
        catalog.select("digest", "license_id"), F.octet_length("license_id") + 64
    )
    return (
        docs.select("doc_id", F.inline_outer(runs))
        .join(digest_lookup, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.expr("count_if(is_whole AND license_id IS NOT NULL) > 0").alias(
                "is_license_text"
            ),
        )
    )


def read_license_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalog from a folder with one text file per license, named by id as in the SPDX license list."""
    path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    license_id = F.regexp_extract(path, r"([^/]+?)(\.txt)?$", 1)
    files = spark.read.text(folder, wholetext=True)
    return build_license_catalog(
        files.select(license_id.alias("license_id"), F.col("value").alias("text"))
    )


def _canonical_variants(text: Column) -> Column:
    """Return distinct arrays of canonical units: first without copyright lines and "All rights reserved", then with."""

    def build_variants(lowered: Column) -> Column:
        texts = F.array_distinct(
            F.array(F.regexp_replace(lowered, rf"\n{_COPYRIGHT_LINE}", "\n"), lowered)
        )
        return F.transform(texts, _split_canonical_units)

    base_variants = let(
        F.concat(F.lit("\n"), _strip_copyright_holders(F.lower(text))), build_variants
    )
    return let(
        base_variants,
        lambda variants: F.array_distinct(
            F.concat(
                F.array(F.array_remove(variants[0], _ALL_RIGHTS_RESERVED)), variants
            )
        ),
    )


def _strip_copyright_holders(lowered: Column) -> Column:
    pattern = "|".join(
        rf"({before}).{{1,{MAX_HOLDER_LENGTH}}}?\b({after})\b"
        for before, after in HOLDER_DELIMITERS.items()
    )
    replacement = " ".join(
        f"${group + 1}" for group in range(2 * len(HOLDER_DELIMITERS))
    )
    return F.regexp_replace(
        lowered, "(?s)" + pattern.replace(" ", r"\W++"), replacement
    )


def _split_canonical_units(lowered: Column) -> Column:
    """Split lowercased text into canonical units containing only letters and digits."""
    segmented = F.regexp_replace(lowered, rf"\n{_LIST_MARKER}|[.!?:][ \t]", "\n")
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        SPELLING_VARIANTS.items(),
        segmented,
    )
    return F.array_remove(
        F.split(F.regexp_replace(normalized, r"[^a-z\n\p{L}\p{N}]+", ""), "\n"), ""
    )


def _hash_candidate_runs(
    units: Column, prefix_length_pairs: list[tuple[str, int]]
) -> Column:
    """Return the `digest` and `is_whole` flag of each run whose prefix and length match a catalog entry."""
    lengths_by_prefix: dict[str, list[int]] = {}
    for prefix, length in prefix_length_pairs:
        lengths_by_prefix.setdefault(prefix, []).append(length)
    lengths_map = F.from_json(
        F.lit(json.dumps(lengths_by_prefix)), "map<string,array<int>>"
    )
    last_idx = F.size(units) - 1
    partial_prefixes = sorted(
        {
            prefix[:n_chars]
            for prefix in lengths_by_prefix
            for n_chars in range(1, len(prefix) + 1)
        }
    )

    def concat_units(start: Column, end: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(start, F.least(end, last_idx)), lambda i: units[i]),
            "",
        )

    def lookup_lengths(head: Column) -> Column:
        """Return the lengths of catalog texts whose prefix matches `head`. A very short text is its own prefix."""
        prefixes = (
            F.left(head, F.lit(n_chars))
            for n_chars in sorted({PREFIX_LENGTH, *map(len, lengths_by_prefix)})
        )
        matches = (
            F.when(prefix.isin(list(lengths_by_prefix)), lengths_map[prefix])
            for prefix in prefixes
        )
        return F.flatten(F.array_compact(F.array(*matches)))

    def hash_runs_with_lengths(start: Column, target_lengths: Column) -> Column:
        def extend_run(acc: Column, i: Column) -> Column:
            length = acc["length"] + F.length(units[i])
            ends = F.when(
                F.array_contains(target_lengths, length), F.array_append(acc["ends"], i)
            )
            return F.struct(
                length.alias("length"), ends.otherwise(acc["ends"]).alias("ends")
            )

        def hash_run(end: Column) -> Column:
            is_whole = (start == 0) & (end == last_idx)
            return F.struct(
                F.sha2(concat_units(start, end), 256).alias("digest"),
                is_whole.alias("is_whole"),
            )

        initial_state = F.struct(
            F.lit(0).alias("length"), F.array().cast("array<int>").alias("ends")
        )
        candidate_ends = F.sequence(
            start,
            F.least(
                start + F.coalesce(F.array_max(target_lengths), F.lit(0)), last_idx
            ),
        )
        return F.transform(
            F.aggregate(candidate_ends, initial_state, extend_run)["ends"], hash_run
        )

    def hash_runs_at(start: Column) -> Column:
        return let(
            let(concat_units(start, start + PREFIX_LENGTH - 1), lookup_lengths),
            lambda lengths: hash_runs_with_lengths(start, lengths),
        )

    candidate_starts = F.transform(
        units,
        lambda unit, i: F.when(
            F.left(unit, F.lit(PREFIX_LENGTH)).isin(partial_prefixes), i
        ),
    )
    return F.flatten(F.transform(F.array_compact(candidate_starts), hash_runs_at))
