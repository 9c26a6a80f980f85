import random
from itertools import combinations, takewhile

import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.line_dedup import build_line_dedup_report, remove_repeated_lines
from tests.compare import assert_results_equal, run_sql
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_words,
    find_repeated_windows,
)


def find_lines_in_maximal_repeats(
    lines_by_doc: dict, min_lines: int, min_words: int
) -> dict:
    """Return duplicate line indices per document, using the longest match at every pair of positions."""
    positions = [
        (doc_id, start)
        for doc_id, lines in sorted(lines_by_doc.items())
        for start in range(len(lines))
    ]
    duplicate_indices = {doc_id: set() for doc_id in lines_by_doc}
    for (source_id, source_start), (doc_id, start) in combinations(positions, 2):
        line_pairs = zip(
            lines_by_doc[source_id][source_start:], lines_by_doc[doc_id][start:]
        )
        matched_lines = [
            line for line, _ in takewhile(lambda pair: pair[0] == pair[1], line_pairs)
        ]
        if (
            len(matched_lines) >= min_lines
            or len(" ".join(matched_lines).split()) >= min_words
        ):
            duplicate_indices[doc_id].update(range(start, start + len(matched_lines)))
    return duplicate_indices


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_removed_lines_match_brute_force(spark, no_broadcasts, min_lines):
    rng = random.Random(min_lines)
    lines_by_doc = {
        doc_id: rng.choices("abcde", k=rng.randrange(1, 30)) for doc_id in range(60)
    } | {60: ["same"] * 20_000}
    report = collect_by_id(
        build_line_dedup_report(
            documents(
                spark,
                [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()],
            ),
            min_lines,
        )
    )
    duplicate_indices = find_repeated_windows(lines_by_doc, min_lines)[1]
    for doc_id, lines in lines_by_doc.items():
        assert report[doc_id]["text"] == "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices[doc_id]
        )
        assert (report[doc_id]["n_lines"], report[doc_id]["n_removed"]) == (
            len(lines),
            len(duplicate_indices[doc_id]),
        )


@pytest.mark.parametrize("min_lines, min_words", [(3, 5), (6, 8)])
def test_removes_blocks_below_min_lines_when_min_words_is_met(
    spark, no_broadcasts, min_lines, min_words
):
    rng = random.Random(min_words)
    line_pool = ["a", "b", "c", "d  e", "f g\th", "i j k l", "m n o p q r s t u"]
    lines_by_doc = {
        doc_id: rng.choices(line_pool, k=rng.randrange(1, 12)) for doc_id in range(80)
    }
    docs_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    report = collect_by_id(build_line_dedup_report(docs_df, min_lines, min_words))
    duplicate_indices = find_lines_in_maximal_repeats(
        lines_by_doc, min_lines, min_words
    )
    for doc_id, lines in lines_by_doc.items():
        assert report[doc_id]["text"] == "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices[doc_id]
        )


def test_removes_entire_repeated_block_and_keeps_surrounding_lines(spark):
    rng = random.Random(0)
    line_word_counts = [
        (5, 360, 7),
        (60, 10),
        (60, 3, 4),
        (2, 3, 4, 60, 5),
        (60, 0, 60, 0, 1),
    ]
    blocks = [
        "\n".join(" ".join(generate_words(rng, count)) for count in word_counts)
        for word_counts in line_word_counts
    ]
    embedded_blocks = [
        f"above {i}\n{block}\nbelow {i}" for i, block in enumerate(blocks)
    ]
    report = collect_by_id(
        build_line_dedup_report(documents(spark, [*blocks, *blocks, *embedded_blocks]))
    )
    surrounding_texts = [f"above {i}\nbelow {i}" for i in range(len(blocks))]
    assert [report[doc_id]["text"] for doc_id in sorted(report)] == [
        *blocks,
        *[""] * len(blocks),
        *surrounding_texts,
    ]


def test_removes_repeated_paragraph_and_keeps_line_below_min_words(spark):
    rng = random.Random(0)
    paragraph, short_line, first_half, second_half = (
        " ".join(generate_words(rng, count)) for count in (50, 49, 25, 25)
    )
    texts = [
        f"{name}\n{paragraph}\n{name}\n{short_line}\n{name}\n{first_half}\n{second_half}"
        for name in ("first", "second")
    ]
    report = collect_by_id(build_line_dedup_report(documents(spark, texts)))
    assert [report[doc_id]["text"] for doc_id in (0, 1)] == [
        texts[0],
        f"second\nsecond\n{short_line}\nsecond",
    ]


def test_handles_edge_case_rows(spark):
    block = "a\nb\nc"
    docs_df = documents(
        spark,
        [
            (1, block),
            (1, block),
            (2, "x\n a \r\n\nb\nc\ny"),
            (3, block),
            (4, None),
            (5, ""),
            (None, block),
            (2, "a\nb"),
        ],
    )
    result_df = remove_repeated_lines(docs_df)
    assert_columns_preserved(result_df, docs_df)
    expected = [
        (1, block),
        (1, block),
        (2, "x\ny"),
        (2, "a\nb"),
        (4, None),
        (5, ""),
        (None, block),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in result_df.collect()), key=repr
    ) == sorted(expected, key=repr)
    assert remove_repeated_lines(docs_df.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, sample_corpus):
    assert_results_equal(
        queries.line_dedup(spark, sample_corpus),
        run_sql(queries_sql.LINE_DEDUP, sample_corpus),
    )
