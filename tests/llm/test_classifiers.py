"""Tests for the language ID and toxicity classifiers. The "languages" and "insults" are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm import language, queries, toxicity
from barloom.llm.frames import is_held_out, read_table
from barloom.llm.language import (
    fit_language_model,
    filter_by_language,
    predict_language,
)
from barloom.llm.ngrams import count_ngrams
from barloom.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_score
from tests.compare import assert_results_equal
from tests.llm.corpus import assert_columns_preserved, documents, generate_words


def test_ngram_counts_match_python_reference():
    long_text = "".join(random.Random(0).choices("abc", k=2_500_000))
    ngrams = count_ngrams(pa.array(["Éa, 12 éA!", None, long_text]), (1, 3), 21)
    for row, normalized in enumerate([" éa éa ", " ", f" {long_text} "]):
        expected = Counter(
            normalized[i : i + size]
            for size in (1, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(ngrams.counts[ngrams.rows == row]) == sorted(expected.values())
    assert ngrams.has_letter.tolist() == [True, False, True]


def test_language_id_accuracy_on_held_out_documents(spark, sample_corpus):
    result = queries.language_id(spark, sample_corpus).join(
        read_table(spark, sample_corpus, "documents"), "doc_id"
    )
    accuracy, min_score, max_score = (
        result.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "min(score)", "max(score)")
        .first()
    )
    assert accuracy > 0.98 and 0 < min_score <= max_score <= 1


def test_language_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text: str) -> Counter:
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        return Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )

    rng = random.Random(1)
    alphabets = {"x": "aaabé", "y": "abbéé", "z": "aabbé"}
    train_rows = [
        (" ".join(generate_words(rng, 9, alphabets[lang])), lang)
        for lang in "xxxyyz" * 3
    ]
    counts = {
        lang: sum(
            (extract_ngrams(text) for text, label in train_rows if label == lang),
            Counter(),
        )
        for lang in alphabets
    }
    vocabulary = set(sum(counts.values(), Counter()))

    def compute_joint_score(text: str, lang: str) -> float:
        total = counts[lang].total() + 0.1 * len(vocabulary)
        log_probs = (
            n * math.log((counts[lang][ngram] + 0.1) / total)
            for ngram, n in extract_ngrams(text).items()
            if ngram in vocabulary
        )
        return math.exp(sum(log_probs) / 3) * sum(
            label == lang for _, label in train_rows
        )

    model = fit_language_model(
        spark.createDataFrame(train_rows, "text string, lang string")
    )
    texts = [", ".join(generate_words(rng, 2, "Aabéq")) for _ in range(30)]
    for text, prediction in (
        documents(spark, texts)
        .select("text", predict_language(spark, model, "text"))
        .collect()
    ):
        joint = {lang: compute_joint_score(text, lang) for lang in alphabets}
        assert prediction == (
            max(joint, key=joint.get),
            pytest.approx(max(joint.values()) / sum(joint.values()), abs=1e-4),
        )


def test_hash_bucket_count_is_independent_of_language_count(spark):
    rng = random.Random(2)

    def generate_text(lang_index: int) -> str:
        return " ".join(
            generate_words(
                rng, 20, "".join(chr(0x4E00 + 3 * lang_index + i) for i in range(5))
            )
        )

    train_rows = [
        (generate_text(lang_index), f"l{lang_index:02}") for lang_index in range(100)
    ] * 2
    model = fit_language_model(
        spark.createDataFrame(train_rows, "text string, lang string").coalesce(1)
    )
    assert model.bits == language.HASH_BITS and np.allclose(
        model.log_priors, math.log(0.01)
    )
    predictions = model.predict(
        pa.array([generate_text(lang_index) for lang_index in range(100)])
    )
    assert predictions.field("lang_pred").to_pylist() == [
        lang for _, lang in train_rows[:100]
    ]


@pytest.mark.parametrize("query", [queries.language_id, queries.toxicity])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, query):
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            " ".join(generate_words(rng, 9, "abc" if doc_id % 2 else "bcd"))
            for doc_id in range(60)
        ],
    )
    results = []
    for name, label in (
        ("true", F.col("doc_id") % 2),
        ("flipped", (F.col("doc_id") + is_held_out().cast("int")) % 2),
    ):
        docs.withColumn("lang", label.cast("string")).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        docs.select("doc_id", label.alias("toxic")).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(query(spark, f"{tmp_path}/{name}"))
    assert_results_equal(*results)


def test_toxicity_model_is_optimal_over_all_buckets_and_ignores_duplicates(spark):
    rng = random.Random(4)
    insults = ["zonkwit", "blarghead", "snerf"]
    toxic = np.array([rng.random() < 0.3 for _ in range(120)], int)
    texts = [
        " ".join(generate_words(rng, 8, "abcd") + rng.sample(insults, int(flag)))
        for flag in toxic
    ]
    toxic[:4] = 1 - toxic[:4]
    docs = documents(spark, [*enumerate(texts), *enumerate(texts[:50])])
    labels = spark.createDataFrame(enumerate(toxic.tolist()), "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels, buckets_per_round=40)

    ngrams = count_ngrams(pa.array(texts), toxicity.ORDERS, toxicity.BITS)
    buckets, columns = np.unique(ngrams.buckets, return_inverse=True)
    features = np.zeros((len(texts), len(buckets)))
    features[ngrams.rows, columns] = 1
    rates = [
        features[toxic == label].sum(axis=0)
        * features.sum()
        / features[toxic == label].sum()
        + 8
        for label in (0, 1)
    ]
    scaled_features = features * np.log(rates[1] / rates[0])
    weights = np.zeros(len(buckets))
    intercept = 0.0
    for _ in range(6000):
        scores = 1 / (1 + np.exp(-scaled_features @ weights - intercept))
        weights -= 0.002 * (scaled_features.T @ (scores - toxic) + weights)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.002 * 0.3, 0)
        intercept -= 0.002 * ((scores - toxic).sum() + np.tanh(intercept / 2))
    assert len(model.buckets) > 40
    assert model.score(pa.array(texts)).to_numpy() == pytest.approx(scores, abs=0.005)


def test_language_id_handles_edge_case_rows(spark):
    train_rows = [
        ("aaa aab", "x"),
        ("aaa aab", "x"),
        ("ééz zéé", "y"),
        ("ééz zéé", "y"),
        (None, None),
        ("aaa", None),
    ]
    model = fit_language_model(
        spark.createDataFrame(train_rows, "text string, lang string")
    )
    docs = documents(
        spark, ["AAA", "zéé " * 400_000, None, "", "12 !", "中"]
    ).withColumn("lang", F.lit(None).cast("string"))
    predictions = [
        tuple(row[0])
        for row in docs.select(predict_language(spark, model, F.col("text"))).collect()
    ]
    assert [lang for lang, _ in predictions] == ["x", "y", "und", "und", "und", "x"]
    assert [round(score, 1) for _, score in predictions] == [1, 1, 0, 0, 0, 0.5]
    filtered_df = filter_by_language(docs, model)
    assert_columns_preserved(filtered_df, docs)
    assert [row.lang for row in filtered_df.collect()] == ["x", "y"]
    assert filter_by_language(docs, model, ["y"]).count() == 1
    assert filter_by_language(docs, fit_language_model(docs.limit(0))).count() == 0


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, sample_corpus):
    result = queries.toxicity(spark, sample_corpus).join(
        read_table(spark, sample_corpus, "labels"), "doc_id"
    )
    held_out = result.where("held_out").toPandas()
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.93


def test_toxicity_detects_single_insult_in_long_text_and_handles_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 40, "abcdefg") + ["zonkwit"] * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("clash")
    )
    model = fit_toxicity_model(
        documents(spark, [*texts, None]).withColumn("toxic", F.lit(1)), labels
    )
    long_text = " ".join(generate_words(rng, 200_000, "abcdefg"))
    docs = documents(
        spark, [f"{long_text} ZONKWIT!", long_text, None, "", (None, "zonkwit")]
    )
    filtered_df = drop_toxic(docs, model)
    assert_columns_preserved(filtered_df, docs)
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2, 3]
    untrained_score = toxicity_score(
        spark, fit_toxicity_model(docs.limit(0), labels), F.col("text")
    )
    assert np.allclose([row[0] for row in docs.select(untrained_score).collect()], 0.5)
