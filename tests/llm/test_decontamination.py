import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import key_filter, queries, queries_sql
from barloom.llm.decontamination import (
    MAX_SET_BYTES,
    WORD_PATTERN,
    _WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from barloom.llm.frames import BROADCAST_BYTES_KEY, read_table
from barloom.llm.words import TokenizedTexts
from tests.compare import assert_results_equal, run_sql
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    ascii_lower,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 AS window", "2 AS words"
    )


def words_of(text):
    return re.findall(WORD_PATTERN, ascii_lower(text))


@pytest.mark.parametrize("max_set_bytes", [1 << 20, 9000])
def test_contamination_matches_brute_force(spark, max_set_bytes):
    rng = random.Random(max_set_bytes)

    def generate_text(num_words):
        return "".join(
            rng.choice(["A", "b", "É", "a_very9long8word"]) + rng.choice(" ,\n")
            for _ in range(num_words)
        )

    items = [
        (rng.choice([None, *range(12)]), generate_text(rng.randrange(2, 9)))
        for _ in range(14)
    ] + [(20, None), (21, "?!")]
    texts = [generate_text(rng.randrange(30)) for _ in range(80)] + [
        None,
        "",
        generate_text(40_000),
    ]
    result = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, items), 4, max_set_bytes
        )
    )
    tokenized_items = [
        (item_id, words)
        for item_id, item_text in items
        if (words := words_of(item_text))
    ]
    ngrams = [
        (item_id, words[start : start + 4])
        for item_id, words in tokenized_items
        for start in range(max(len(words) - 3, 1))
    ]
    for doc_id, words in enumerate(map(words_of, texts)):
        matches = [
            (item_id, start, len(ngram))
            for item_id, ngram in ngrams
            for start in range(len(words))
            if words[start : start + len(ngram)] == ngram
        ]
        assert result[doc_id]["n_words"] == len(words)
        assert result[doc_id]["n_hit"] == len(
            {start + offset for _, start, length in matches for offset in range(length)}
        )
        assert result[doc_id]["item_ids"] == sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "run_hashes",
        lambda self, first, length: np.zeros(len(first), np.uint64),
    )
    window_set = _WindowSet(pa.table({"window": ["a b", "c d"], "ids": [["1"], ["2"]]}))
    assert window_set.scan(pa.array(["a d c d", "b a"])).field(
        "item_ids"
    ).to_pylist() == [["2"], []]


@pytest.mark.parametrize("max_set_bytes", [MAX_SET_BYTES, 0])
def test_span_and_document_removal_handle_edge_cases(spark, max_set_bytes):
    benchmark_df = benchmark(spark, [(1, "Secret answer"), (1, "Secret answer")])
    options = {"max_set_bytes": max_set_bytes}
    rows = [
        (1, "The SECRET, answer! stays"),
        (None, "secret answer"),
        (2, "secret"),
        (2, "secret"),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, **options)
    filtered_df = drop_contaminated(docs_df, benchmark_df, **options)
    assert [row.text for row in cleaned_df.collect()] == [
        "The stays",
        "",
        "secret",
        "secret",
        None,
        "",
    ]
    assert [row.doc_id for row in filtered_df.collect()] == [2, 2, 3, 4]
    assert_columns_preserved(cleaned_df, docs_df)
    assert_columns_preserved(filtered_df, docs_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0), **options).count() == len(
        rows
    )
    assert find_contamination(docs_df.limit(0), benchmark_df, **options).count() == 0


def test_join_with_saturated_prefilter_matches_broadcast_lookup(
    spark, sample_corpus, settings, monkeypatch
):
    docs_df, benchmark_df = (
        read_table(spark, sample_corpus, name) for name in ("documents", "benchmark")
    )
    expected = collect_by_id(find_contamination(docs_df, benchmark_df))
    monkeypatch.setattr(key_filter, "MAX_WORDS", 64)
    settings(BROADCAST_BYTES_KEY, 0)
    assert (
        collect_by_id(find_contamination(docs_df, benchmark_df, max_set_bytes=0))
        == expected
    )
    assert any(row["spans"] for row in expected.values())


def test_query_matches_reference_sql(spark, sample_corpus):
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, sample_corpus)
    assert_results_equal(
        queries.benchmark_contamination(spark, sample_corpus), expected
    )
