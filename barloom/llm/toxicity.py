"""Score toxicity with a linear model over character n-grams scaled by their naive Bayes log-count ratios.

Scaling by the ratio (Wang and Manning 2012) weakens regularization for discriminative n-grams and strengthens it
for all others, which matters when a single insult determines the label of a long text.

The model is an elastic-net logistic regression over all hash buckets. Its weights are sparse, so training uses
a working set: fit a subset of buckets, compute the gradient of every bucket on the cluster, add those that violate
the optimality conditions, and repeat until none remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.arrays import blocks, list_lengths, lists_by_row
from barloom.llm.frames import (
    make_block_udf,
    configure_for_text,
    materialize_lookup,
    share,
    iter_text_blocks,
    unique_column_name,
)
from barloom.llm.ngrams import NgramCounts, count_ngrams
from barloom.sources.scratch import materialize, scratch_scope

ORDERS = (4, 5, 6)
BITS = 21
MAX_EXAMPLES = 50_000
BUCKETS_PER_ROUND = 2048

_SMOOTHING = 8.0
_SPARSITY, _SHRINKAGE = 0.3, 1.0
# The fit has converged when no gradient exceeds the L1 penalty bound by more than this.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted buckets, their weights premultiplied by the log-count ratios, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts, self.buckets)
        return pa.array(
            _sigmoid(
                np.bincount(rows, self.weights[features], len(texts)) + self.intercept
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    buckets_per_round: int = BUCKETS_PER_ROUND,
) -> ToxicityModel:
    """Train on the full text of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_examples` labels are sampled by id hash. `buckets_per_round` trades passes over the sample against
    memory and does not affect the model. Null labels and ids are ignored. Examples are deduplicated by id, keeping
    the maximum label and text. Null text is treated as empty. With no examples, every score is 0.5.
    """
    configure_for_text(docs.sparkSession)
    valid_df = (
        labels.where("doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
    )
    sample = (
        valid_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    with scratch_scope():
        labeled_df = docs.select("doc_id", "text").join(
            materialize_lookup(sample.limit(max_examples)), "doc_id"
        )
        examples = materialize(
            labeled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        return _fit(examples, buckets_per_round)


def _fit(examples: DataFrame, buckets_per_round: int) -> ToxicityModel:
    ratios, priority = _log_count_ratios(examples)
    weights, intercept = np.zeros(1 << BITS), 0.0
    while True:
        candidates = np.flatnonzero(priority > 0)
        working_set = np.union1d(
            np.flatnonzero(weights),
            candidates[np.argsort(-priority[candidates])[:buckets_per_round]],
        )
        init_coef = np.append(weights[working_set], intercept)
        weights[working_set], intercept = _fit_logistic(
            *_build_feature_matrix(examples, working_set),
            ratios[working_set],
            init_coef,
        )
        active_buckets = np.flatnonzero(weights)
        model = ToxicityModel(
            active_buckets, weights[active_buckets] * ratios[active_buckets], intercept
        )
        abs_gradient = np.abs(ratios * _sum_residuals_by_bucket(examples, model))
        if np.delete(abs_gradient, working_set).max() <= _SPARSITY + _TOLERANCE:
            return model
        # Also include buckets close to the L1 threshold to reduce the number of rounds.
        priority = np.where(weights == 0, abs_gradient - _SPARSITY / 2, 0)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored by the intercept alone."""
    shared_model = share(spark, model)
    return make_block_udf(
        spark, lambda texts: shared_model.value.score(texts), "double"
    )(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = docs.withColumn(
        score_col, toxicity_score(docs.sparkSession, model, F.col("text"))
    )
    return scored_df.where(F.col(score_col) < threshold).drop(score_col)


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and feature indices for the given buckets present in each text, ignoring frequency."""
    bucket_mask = np.zeros(1 << BITS, bool)
    bucket_mask[buckets] = True
    ngrams = count_ngrams(texts, ORDERS, BITS, bucket_mask)
    return ngrams.rows, np.searchsorted(buckets, ngrams.buckets)


def _build_feature_matrix(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect each example's feature indices into `buckets`, and its label, to the driver."""

    def build_feature_lists(texts: pa.Array) -> pa.ListArray:
        rows, features = _extract_features(texts, buckets)
        return lists_by_row(features.astype(np.int32), rows, len(texts))

    features = make_block_udf(examples.sparkSession, build_feature_lists, "array<int>")(
        "text"
    )
    table = (
        examples.select("doc_id", "toxic", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["features"].combine_chunks(), table["toxic"].to_numpy()


def _sum_by_bucket(
    examples: DataFrame,
    metrics_fn: Callable[[NgramCounts, np.ndarray], list[np.ndarray]],
    n_metrics: int,
) -> np.ndarray:
    """Sum each per-example integer metric over the examples that contain each bucket."""
    sum_cols = [f"sum_{i}" for i in range(n_metrics)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_metrics, 1 << BITS), np.int64)
        for block in iter_text_blocks(batches):
            ngrams = count_ngrams(block["text"], ORDERS, BITS)
            for total, values in zip(
                sums, metrics_fn(ngrams, block["toxic"].to_numpy().astype(np.int64))
            ):
                np.add.at(total, ngrams.buckets, values[ngrams.rows])
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *sums[:, nonzero_buckets]], names=["bucket", *sum_cols]
        )

    partial_sums = examples.mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in ("bucket", *sum_cols))
    )
    buckets, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("bucket").sum(*sum_cols).toArrow().columns
    )
    sums = np.zeros((n_metrics, 1 << BITS))
    sums[:, buckets] = totals
    return sums


def _sum_residuals_by_bucket(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Sum the residuals (score minus label) of the examples containing each bucket, at a fixed precision of 1e-6."""

    def compute_residuals(ngrams: NgramCounts, labels: np.ndarray) -> list[np.ndarray]:
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.buckets] = model.weights
        scores = _sigmoid(
            ngrams.row_sums(weights.take(ngrams.buckets)) + model.intercept
        )
        return [np.rint(1e6 * (scores - labels)).astype(np.int64)]

    return _sum_by_bucket(examples, compute_residuals, 1)[0] / 1e6


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's log-count ratio and a score of how informative its presence is about the label."""
    clean, toxic = _sum_by_bucket(examples, lambda _, labels: [1 - labels, labels], 2)
    if not clean.any() or not toxic.any():
        return np.zeros(1 << BITS), np.zeros(1 << BITS)
    toxic_fraction = toxic.sum() / (toxic.sum() + clean.sum())
    # Class-proportional smoothing shrinks the log-count ratio of a rare n-gram toward 0.
    toxic_rate = toxic / toxic_fraction + _SMOOTHING
    clean_rate = clean / (1 - toxic_fraction) + _SMOOTHING
    total = toxic + clean + _SMOOTHING
    return np.log(toxic_rate / clean_rate), toxic * np.log(
        toxic_rate / total
    ) + clean * np.log(clean_rate / total)


def _fit_logistic(
    features: pa.ListArray,
    labels: np.ndarray,
    ratios: np.ndarray,
    init_coef: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression by accelerated proximal gradient. The last coefficient is the intercept."""
    batches = [
        (
            labels[rows],
            list_lengths(features[rows]),
            features[rows].flatten().to_numpy(),
        )
        for rows in blocks(features)
    ]
    penalty_mask = np.append(np.ones(len(ratios)), 0)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        # One pseudo-example per class keeps the intercept finite.
        loss = (
            np.logaddexp(0, params[-1])
            + np.logaddexp(0, -params[-1])
            + _SHRINKAGE * (penalty_mask @ params**2) / 2
        )
        gradient = _SHRINKAGE * penalty_mask * params + (1 - penalty_mask) * (
            2 * _sigmoid(params[-1]) - 1
        )
        for batch_labels, lengths, columns in batches:
            rows = np.repeat(np.arange(len(batch_labels)), lengths)
            logits = (
                np.bincount(rows, (params[:-1] * ratios)[columns], len(batch_labels))
                + params[-1]
            )
            residuals = _sigmoid(logits) - batch_labels
            loss += (np.logaddexp(0, logits) - batch_labels * logits).sum()
            gradient += np.append(
                np.bincount(columns, residuals[rows], len(ratios)) * ratios,
                residuals.sum(),
            )
        return loss, gradient

    # Diagonal preconditioning: each coefficient's step size is inversely proportional to its effect on the logits.
    doc_freq = sum(
        (np.bincount(columns, minlength=len(ratios)) for _, _, columns in batches),
        np.zeros(len(ratios)),
    )
    scales = np.append(doc_freq * ratios**2, len(labels)) + 1
    coef = lookahead = init_coef
    curvature = 1.0
    momentum = 0
    prox_grad_norm = np.inf
    while prox_grad_norm > _TOLERANCE:
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            step_sizes = 1 / (curvature * scales)
            new_coef = lookahead - step_sizes * gradient
            new_coef = np.sign(new_coef) * np.maximum(
                np.abs(new_coef) - step_sizes * _SPARSITY * penalty_mask, 0
            )
            step = new_coef - lookahead
            if (
                loss_and_gradient(new_coef)[0]
                <= loss + gradient @ step + (step**2 / step_sizes).sum() / 2 + 1e-9
            ):
                break
            curvature *= 2
        prox_grad_norm = np.abs(step / step_sizes).max()
        momentum = 0 if (step * scales) @ (new_coef - coef) < 0 else momentum + 1
        coef, lookahead, curvature = (
            new_coef,
            new_coef + momentum / (momentum + 3) * (new_coef - coef),
            max(0.9 * curvature, 1e-6),
        )
    return coef[:-1], float(coef[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
