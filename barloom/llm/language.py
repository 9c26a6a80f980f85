"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.arrays import to_struct_array
from barloom.llm.frames import (
    make_block_udf,
    configure_for_text,
    share,
    iter_text_blocks,
    unique_column_name,
)
from barloom.llm.ngrams import count_ngrams
from barloom.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
HASH_BITS = 18

# The broadcast model takes 8 bytes per observed (language, bucket) pair.
MAX_CELLS = 1 << 25

# Maximum number of languages a task aggregates at once. Beyond this, each new language flushes one partial aggregate.
_MAX_BUFFERED_LANGUAGES = 32


@dataclass(frozen=True)
class LanguageModel:
    """Sparse matrix of log-probabilities, indexed by language and hash bucket.

    Each language's row is its baseline from `floors` in every bucket `seen` in any language, plus `boosts` in its own
    `buckets`. N-grams not seen in training don't contribute to any language's score.
    """

    languages: tuple[str, ...]
    bits: int
    log_priors: np.ndarray
    seen: np.ndarray
    floors: np.ndarray
    buckets: list[np.ndarray]
    boosts: list[np.ndarray]

    def log_probabilities(self) -> Iterator[np.ndarray]:
        for floor, buckets, boosts in zip(self.floors, self.buckets, self.boosts):
            log_probs = self.seen * np.float32(floor)
            log_probs[buckets] += boosts
            yield log_probs

    def predict(self, texts: pa.Array) -> pa.StructArray:
        ngrams = count_ngrams(texts, NGRAM_ORDERS, self.bits)
        best_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = [
                ngrams.row_sums(log_probs.take(ngrams.buckets) * ngrams.counts)
                for log_probs in self.log_probabilities()
            ]
            # Each character is counted once per n-gram order, so rescale to avoid an overconfident posterior.
            log_joint = (
                np.array(log_likelihoods) / len(NGRAM_ORDERS) + self.log_priors[:, None]
            )
            best_indices = np.where(
                ngrams.has_letter, log_joint.argmax(axis=0), best_indices
            )
            score = np.where(
                ngrams.has_letter,
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
                score,
            )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            score=score,
        )


def fit_language_model(
    docs: DataFrame, smoothing: float = 0.1, bits: int = HASH_BITS
) -> LanguageModel:
    """Fit the model on all rows with non-null `text` and `lang`, without deduplicating them.

    N-grams are hashed into 2**`bits` buckets, regardless of the number of languages. Only non-zero counts are shuffled
    and collected; more than `MAX_CELLS` of them raises `ValueError`. With no training rows, the model has no languages.
    """
    configure_for_text(docs.sparkSession)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in iter_text_blocks(batches):
            ngrams = count_ngrams(block["text"], NGRAM_ORDERS, bits)
            labels = block["lang"].dictionary_encode()
            row_labels = labels.indices.to_numpy()
            ngram_labels = row_labels[ngrams.rows]
            for label, language in enumerate(labels.dictionary.to_pylist()):
                if language not in totals:
                    if len(totals) == _MAX_BUFFERED_LANGUAGES:
                        yield _to_sparse_counts(*totals.popitem())
                    totals[language] = np.zeros((1 << bits) + 1, np.int64)
                label_mask = ngram_labels == label
                np.add.at(
                    totals[language],
                    ngrams.buckets[label_mask],
                    ngrams.counts[label_mask],
                )
                totals[language][-1] += (row_labels == label).sum()
        yield from (
            _to_sparse_counts(language, counts) for language, counts in totals.items()
        )

    # An extra cell after the last bucket stores each language's document count.
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    partial_counts = labelled.mapInArrow(
        count_partition_ngrams, "lang string, bucket int, total long"
    )
    cells = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("total").alias("total"))
    )
    if cells.count() > MAX_CELLS:
        raise ValueError(
            f"the model has over {MAX_CELLS} counts and is too large to broadcast; use fewer bits"
        )
    cells = cells.toArrow().sort_by([("lang", "ascending"), ("bucket", "ascending")])
    buckets = cells["bucket"].to_numpy()
    totals = cells["total"].to_numpy()
    doc_count_indices = np.flatnonzero(buckets == 1 << bits)
    lang_slices = [
        slice(start + 1, end) for start, end in pairwise([-1, *doc_count_indices])
    ]
    seen = np.bincount(buckets, minlength=(1 << bits) + 1)[:-1] > 0
    return LanguageModel(
        tuple(cells["lang"].take(doc_count_indices).to_pylist()),
        bits,
        np.log(totals[doc_count_indices] / totals[doc_count_indices].sum()),
        seen,
        np.log(
            [
                smoothing / (totals[lang_slice].sum() + smoothing * seen.sum())
                for lang_slice in lang_slices
            ]
        ),
        [buckets[lang_slice] for lang_slice in lang_slices],
        [
            np.log1p(totals[lang_slice] / smoothing).astype(np.float32)
            for lang_slice in lang_slices
        ],
    )


def _to_sparse_counts(language: str, totals: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(totals).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "total": totals[buckets],
        }
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of the full text's most likely language (`lang_pred`) and its posterior probability (`score`).

    Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically.
    """
    model_bc = share(spark, model)
    return make_block_udf(
        spark,
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
    )(text)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep documents classified as one of `languages` (default: all in the model) with at least `min_score`.

    Texts of undetermined language are dropped. Columns are unchanged, except that a null `lang` gets the prediction.
    """
    result_name = unique_column_name(docs, "language")
    prediction = F.col(result_name)
    allowed_languages = list(model.languages if languages is None else languages)
    filtered = docs.withColumn(
        result_name, predict_language(docs.sparkSession, model, F.col("text"))
    ).where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= min_score)
    )
    if "lang" in docs.columns:
        filtered = filtered.withColumn(
            "lang", F.coalesce("lang", prediction["lang_pred"])
        )
    return filtered.drop(result_name)
