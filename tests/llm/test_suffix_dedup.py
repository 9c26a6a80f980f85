import random

import pytest

from barloom.llm.suffix_dedup import (
    SparseSuffixSettings,
    passage_dedup_report,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_words,
    find_repeated_windows,
)


def assert_matches_brute_force(spark, words_by_doc, settings):
    report = collect_by_id(
        passage_dedup_report(
            documents(
                spark,
                [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()],
            ),
            settings,
        )
    )
    repeated_indices, removed_indices = find_repeated_windows(
        words_by_doc, settings.min_words
    )
    assert any(removed_indices.values())
    for doc_id, words in words_by_doc.items():
        row = report[doc_id]
        assert (row["n_repeated_words"], row["n_removed_words"]) == (
            len(repeated_indices[doc_id]),
            len(removed_indices[doc_id]),
        )
        assert row["text"].split() == [
            word for i, word in enumerate(words) if i not in removed_indices[doc_id]
        ]
        assert row["has_repeat"] == bool(repeated_indices[doc_id])


@pytest.mark.parametrize("slice_rows", [1000, 4])
def test_finds_short_repeats_among_many_partial_matches(
    spark, no_broadcasts, slice_rows
):
    rng = random.Random(slice_rows)
    words_by_doc = {
        doc_id: rng.choices("abc", k=rng.randrange(60)) for doc_id in range(150)
    }
    assert_matches_brute_force(
        spark, words_by_doc, SparseSuffixSettings(min_words=9, slice_rows=slice_rows)
    )


def test_deduplicates_only_passages_of_at_least_fifty_words(spark):
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in (49, 50, 51, 400)]
    words_by_doc = {
        doc_id: generate_words(rng, doc_id)
        + passages[doc_id % 4]
        + generate_words(rng, 30)
        for doc_id in range(40)
    }
    words_by_doc |= {
        40: generate_words(rng, 100_000) + passages[1],
        41: ["again"] * 5000,
    }
    assert_matches_brute_force(spark, words_by_doc, SparseSuffixSettings())


def test_handles_edge_case_rows(spark):
    passage = "one two\nthree four"
    rows = [
        (1, passage),
        (1, passage),
        (2, f"x {passage} y"),
        (2, "z"),
        (3, None),
        (4, ""),
        (None, passage),
        (5, passage),
    ]
    docs_df = documents(spark, rows)
    settings = SparseSuffixSettings(min_words=4)
    result_df = remove_repeated_passages(docs_df, settings)
    assert_columns_preserved(result_df, docs_df)
    expected = [
        (1, passage),
        (1, passage),
        (2, "x y"),
        (2, "z"),
        (3, None),
        (4, ""),
        (None, passage),
        (5, ""),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in result_df.collect()), key=repr
    ) == sorted(expected, key=repr)
    assert passage_dedup_report(docs_df.limit(0)).count() == 0
