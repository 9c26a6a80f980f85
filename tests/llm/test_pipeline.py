import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm.__main__ import main
from barloom.sources.scratch import materialize
from tests.llm.corpus import assert_columns_preserved, documents, generate_words


def write_corpus(spark, data_dir, rows, benchmark_text):
    docs_df = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") != 3, "xx")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    a, b, c, d, benchmark_text, long_text = (
        " ".join(generate_words(rng, count)) for count in (60, 60, 60, 60, 12, 100_000)
    )
    block = f"{a}\n{b}\n{c}"
    rows = [
        block,
        "123 456",
        None,
        d,
        block,
        f"{d} more",
        f"first {benchmark_text} last",
        long_text,
        "",
        (7, long_text),
        (None, "no id"),
    ]
    docs_df, remaining_ids_by_stage = (
        write_corpus(spark, tmp_path, rows, benchmark_text),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert_columns_preserved(result_df, docs_df)
        docs_df = result_df
        remaining_ids_by_stage.append(
            {row.doc_id for row in docs_df.select("doc_id").collect()} - {None, 0, 3, 7}
        )
    assert remaining_ids_by_stage == [{4, 5, 6}, {5, 6}, {6}, set()]
    tokenized_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert sorted(row.doc_id for row in tokenized_rows if row.doc_id is not None) == [
        0,
        3,
        7,
        7,
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )


def test_fully_removes_exact_duplicate_ending_in_short_line(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "\n".join(" ".join(generate_words(rng, count)) for count in word_counts)
        for word_counts in [(5, 360, 7), (60, 10)]
    ]
    write_corpus(spark, tmp_path, [*texts, *texts], "a passage that no document holds")
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == [0, 1]


def test_fully_removes_near_duplicate_with_one_edited_word(spark, tmp_path):
    rng = random.Random(1)
    lines = [" ".join(generate_words(rng, 60)) for _ in range(8)]
    edited_lines = [*lines[:2], f"edited {lines[2].partition(' ')[2]}", *lines[3:5]]
    texts = ["\n".join(doc_lines) for doc_lines in (lines[:5], edited_lines, lines[4:])]
    docs_df = write_corpus(spark, tmp_path, texts, "a passage that no document holds")
    deduplicated_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(tmp_path))
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        0: texts[0],
        2: "\n".join(lines[5:]),
    }


def test_raises_when_corpus_has_no_language_labels(spark):
    docs_df = documents(spark, ["some words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.identify_languages(spark, docs_df, "unused")


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_runs_query_from_cli(spark, tmp_path):
    write_corpus(spark, tmp_path, ["clean text", "a leaked answer"], "Leaked answer")
    main(
        [
            "benchmark_contamination",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert {
        row.doc_id: row.n_hit
        for row in spark.read.parquet(str(tmp_path / "found")).collect()
    } == {0: 0, 1: 2}
