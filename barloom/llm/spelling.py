"""Group spelling variants in a corpus by mapping rare words to much more frequent words at edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import broadcast_if_small
from barloom.llm.permuterm import TILE_LETTERS, find_edit_neighbours
from barloom.sources.scratch import materialize, materialize_with_cleanup

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def ascii_lower(word: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII input uses `lower`, which is equivalent and much faster."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, uppercase, uppercase.lower())
    )


def count_words(
    docs: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    char_class: str = LATIN_LETTER,
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences.

    Words are maximal runs of the regex class `char_class`, with A to Z lowercased. Only `text` is read.
    Null and empty texts contribute no words, and duplicate rows are counted each time.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{char_class}{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select(F.explode(matches).alias("run")).select(
        ascii_lower(F.col("run")).alias("word")
    )
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, dominance: int = 10, tile_letters: int = TILE_LETTERS
) -> DataFrame:
    """Group the output of `count_words` by spelling, returning `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    `n_near` counts the words that differ by one inserted, deleted or substituted code point. The most frequent one
    (first in code-point order on ties) is the word's `form`, with count `form_n`, if it occurs at least `dominance`
    times as often; otherwise both are null. The chain of forms ends at `root`, which identifies the group and is the
    word itself if it has no form. Empty input returns no rows. Memory use is linear in word length.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    is_variant = F.col("nearest_n") >= dominance * F.col("n")
    forms = {
        "form": F.when(is_variant, F.col("nearest")),
        "form_n": F.when(is_variant, F.col("nearest_n")),
    }
    words = materialize_with_cleanup(
        counts.sparkSession,
        lambda: find_edit_neighbours(materialize(counts), tile_letters)
        .withColumns(forms)
        .drop("nearest", "nearest_n"),
    )
    roots = broadcast_if_small(
        _resolve_form_roots(words), F.octet_length("form") + F.octet_length("root")
    )
    return words.join(roots, "form", "left").select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_form_roots(words: DataFrame) -> DataFrame:
    """Resolve the `root` of each `form` that is itself a variant, using pointer jumping.

    Counts grow geometrically along a chain of forms, so chains are short. Each iteration doubles the distance covered.
    """
    variants = words.where("form IS NOT NULL")
    edges = variants.selectExpr("word AS form", "form AS root")
    roots = materialize(
        edges.join(variants.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = roots.join(
            roots.selectExpr("form AS root", "root AS beyond"), "root", "left"
        )
        if next_hops.where("beyond IS NOT NULL").isEmpty():
            return roots
        roots = materialize(
            next_hops.selectExpr("form", "coalesce(beyond, root) AS root")
        )
