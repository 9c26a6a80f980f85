"""Test spelling variant grouping against an all-pairs comparison. All words and misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from barloom.llm import permuterm
from barloom.llm.spelling import group_variants, count_words
from tests.build import create_df
from tests.compare import assert_results_equal
from tests.llm.corpus import collect_by_id, documents, ascii_lower


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts: dict[str, int], dominance: int = 10) -> list[dict]:
    neighbors = {
        word: [candidate for candidate in counts if is_within_one_edit(word, candidate)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        {"word": word, "form": corrections.get(word), "root": find_root(word), "n": n}
        | {"n_near": len(neighbors[word]), "form_n": counts.get(corrections.get(word))}
        for word, n in counts.items()
    ]


def create_vocabulary_df(spark, counts: dict[str, int]):
    return create_df(spark, "word string, n long", counts.items()).repartition(3)


@pytest.mark.parametrize("tile_letters", [permuterm.TILE_LETTERS, 40])
def test_dense_vocabulary_matches_brute_force(
    spark, settings, no_broadcasts, tile_letters
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(1)
    words = ("".join(rng.choices("aab$é𝔸", k=rng.randint(1, 7))) for _ in range(1500))
    counts = {word: rng.choice([1, 1, 2, 3, 9, 27, 81, 243, 729]) for word in words}
    expected = reference_variants(counts, dominance=3)
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_results_equal(
        group_variants(create_vocabulary_df(spark, counts), 3, tile_letters), expected
    )


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"x" * (7 + step): 2 * 10**step for step in range(12)}
    assert {
        row.root
        for row in group_variants(create_vocabulary_df(spark, counts)).collect()
    } == {"x" * 18}


def test_handles_edge_case_documents(spark):
    texts = [
        None,
        "",
        "Necessary, " * 20,
        "NECESARY-necesary neccessary",
        "Überraschung überraschung short " * 2,
    ]
    docs_df = documents(
        spark,
        [*enumerate(texts), (3, texts[3]), (None, "necessery7necessery necessity")],
    )
    counts = Counter(
        word
        for row in docs_df.collect()
        for word in re.findall("[a-zÀ-ÿ]{7,}", ascii_lower(row.text))
    )
    result_df = group_variants(count_words(docs_df))
    assert_results_equal(
        result_df, reference_variants({word: n for word, n in counts.items() if n > 1})
    )
    corrections = {
        word: row["form"] for word, row in collect_by_id(result_df, "word").items()
    }
    assert (
        corrections["necessery"],
        corrections["necesary"],
        corrections["Überraschung"],
    ) == ("necessary", None, None)
    assert group_variants(count_words(documents(spark, []))).count() == 0


def test_breaks_frequency_ties_lexicographically(spark):
    result = collect_by_id(
        group_variants(
            create_vocabulary_df(spark, {"bat": 2, "bét": 20, "bzt": 20, "bt": 19})
        ),
        "word",
    )
    assert (result["bat"]["form"], result["bat"]["n_near"]) == ("bzt", 3)


def test_compares_very_long_words_without_truncation(spark):
    word = "".join(random.Random(2).choices("abc", k=300_000))
    variants = [word[:-5] + "z" + word[-4:], word[:9] + word[10:], "zz" + word[2:]]
    docs_df = documents(spark, [" ".join([word] * 20), " ".join(variants * 2)])
    result = collect_by_id(group_variants(count_words(docs_df)), "word")
    assert [result[variant]["root"] == word for variant in variants] == [
        True,
        True,
        False,
    ]
    assert result[word]["n_near"] == 2


def test_distributes_words_with_common_prefix_across_tiles(spark):
    rng = random.Random(3)
    counts = {
        "commonprefix" + "".join(rng.choices("abcdefgh", k=6)): 2 for _ in range(3000)
    }
    tiles_df = permuterm._assign_tiles(
        create_vocabulary_df(spark, counts), tile_letters=2000
    )
    assert (
        tiles_df.groupBy("tile").count().selectExpr("max(count)").first()[0]
        <= 2000 // 17 + 1
    )
