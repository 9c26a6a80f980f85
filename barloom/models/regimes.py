"""Detection of calm, trending and turbulent regimes with one hidden Markov model shared by all symbols.

The model is fitted by expectation-maximisation (Rabiner 1989). In each iteration the tasks run the
forward-backward pass over their symbols' histories, and Spark sums the few dozen sufficient statistics
needed to update the parameters. Labels use a symbol's full history, so they are descriptive, not forecasts.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.analytics.closes import sessions, with_daily_return
from barloom.functions.measures import is_non_negative, is_positive
from barloom.functions.times import utc_date
from barloom.operators.moving import moving_means
from barloom.operators.series import Series
from barloom.operators.workers import (
    SeriesBatch,
    flatten_list_column,
    pickle_module_by_value,
    rebatch_by_length,
)
from barloom.sources.editions import VersionedOutput
from barloom.sources.files import Folder
from barloom.sources.scratch import materialize

log = logging.getLogger(__name__)

REGIMES = ("calm", "trending", "turbulent")

# Each feature is normalised by the symbol's own history, so that large and small symbols can share one model.
FEATURES = {
    "volatility": "ln(0.2 + sqrt(try_divide(square_5, usual_square)))",
    "trend": "try_divide(abs(move_10), sqrt(square_10 / 10))",
    "activity": "log_volume - usual_log_volume",
}

MODEL_FILE = "regimes.json"

_MIN_VARIANCE = 0.01
_SYMBOLS_PER_BATCH = 2_000


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: one entry or row per regime in `REGIMES` order; one column per feature in `means` and `variances`."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def save(model: RegimeModel, spark: SparkSession, location: str) -> None:
    parameters = {name: values.tolist() for name, values in asdict(model).items()}
    with VersionedOutput(spark, location).new() as version_path:
        Folder(spark, version_path).write_text(
            MODEL_FILE, json.dumps(parameters, indent=2)
        )


def load(spark: SparkSession, location: str) -> RegimeModel:
    parameters = json.loads(
        Folder(spark, VersionedOutput(spark, location).current()).read_text(MODEL_FILE)
    )
    return RegimeModel(
        **{name: np.array(values) for name, values in parameters.items()}
    )


def build_feature_histories(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Build one row per symbol: its trading `dates` with a close, and an array for each of `FEATURES`, NaN where missing."""
    valid_close_time = F.when(is_positive("close"), F.col("timestamp"))
    daily = bars.groupBy("symbol", utc_date().alias("session_date")).agg(
        F.max_by("close", valid_close_time).alias("close"),
        F.log1p(F.sum(F.when(is_non_negative("volume"), F.col("volume")))).alias(
            "log_volume"
        ),
    )
    daily = with_daily_return(
        daily.where("close IS NOT NULL").join(sessions(trading_days), "session_date")
    )
    daily = daily.selectExpr(
        "*",
        "coalesce(daily_return, 0) AS move",
        "pow(coalesce(daily_return, 0), 2) AS square",
    )
    symbol_window = Window.partitionBy("symbol")
    series = Series.whole(daily, ["symbol"], ["session"])
    series = moving_means(
        series,
        {
            "square_5": ("square", 5),
            "square_10": ("square", 10),
            "move_10": ("move", 10),
        },
    )
    series = series.with_columns(
        usual_square=F.avg("square").over(symbol_window),
        usual_log_volume=F.avg("log_volume").over(symbol_window),
    )
    features_sql = ", ".join(
        f"coalesce({sql}, DOUBLE('NaN')) AS {name}" for name, sql in FEATURES.items()
    )
    sequences = (
        series.to_frame()
        .groupBy("symbol")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(session_date, {features_sql}))) AS path"
            )
        )
    )
    return sequences.selectExpr(
        "symbol", "path.session_date AS dates", *(f"path.{name}" for name in FEATURES)
    )


def fit(
    histories: DataFrame, max_iterations: int = 15, tolerance: float = 2e-3
) -> RegimeModel:
    """Run EM from heuristic initial parameters until the log-likelihood per day improves by less than `tolerance`."""
    model = RegimeModel(
        start=np.full(3, 1 / 3),
        transitions=np.full((3, 3), 0.05) + 0.85 * np.eye(3),
        means=np.array([[-0.2, 0.5, -0.1], [0.0, 1.6, 0.0], [0.5, 0.7, 0.3]]),
        variances=np.tile([0.1, 0.2, 0.4], (3, 1)),
    )
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        partial_stats = histories.select(*FEATURES).mapInArrow(
            partial(_e_step, model), "place BIGINT, value DOUBLE"
        )
        stats = np.array(
            [
                value
                for _, value in sorted(
                    partial_stats.groupBy("place").sum("value").collect()
                )
            ]
        )
        if len(stats) == 0:
            break
        model, log_likelihood = _m_step(model, stats)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    else:
        log.warning("the regimes had not settled after %d iterations", max_iterations)
    # Correct for label switching: the most volatile state is turbulent; of the others, the higher-trend one is trending.
    turbulent = int(model.means[:, 0].argmax())
    order = [
        *sorted({0, 1, 2} - {turbulent}, key=lambda state: model.means[state, 1]),
        turbulent,
    ]
    return RegimeModel(
        model.start[order],
        model.transitions[np.ix_(order, order)],
        model.means[order],
        model.variances[order],
    )


def label(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the most likely `regime` for each symbol and day, with its posterior `probability`."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_length(batches, "dates", _SYMBOLS_PER_BATCH):
            sequences, observations = _extract_observations(batch)
            posterior, _, _ = _forward_backward(model, sequences, observations)
            yield pa.record_batch(
                [
                    batch["symbol"].take(sequences.rows),
                    batch["dates"].flatten(),
                    pa.array(REGIMES).take(posterior.argmax(axis=1)),
                    posterior.max(axis=1),
                ],
                names=["symbol", "session_date", "regime", "probability"],
            )

    return histories.mapInArrow(
        label_batches,
        "symbol STRING, session_date DATE, regime STRING, probability DOUBLE",
    )


def fit_and_label(bars: DataFrame, trading_days: DataFrame, location: str) -> DataFrame:
    """Fit the model to all symbols, save it, and label every symbol's trading days with the saved model."""
    histories = materialize(build_feature_histories(bars, trading_days))
    save(fit(histories), bars.sparkSession, location)
    return label(histories, load(bars.sparkSession, location))


def _extract_observations(batch: pa.RecordBatch) -> tuple[SeriesBatch, np.ndarray]:
    return SeriesBatch(batch["volatility"]), np.column_stack(
        [flatten_list_column(batch[name])[0] for name in FEATURES]
    )


def _forward_backward(
    model: RegimeModel, sequences: SeriesBatch, observations: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each day's posterior state probabilities, the expected transition counts, and the log-likelihood."""
    is_observed = ~np.isnan(observations)
    values = np.nan_to_num(observations)
    precision = 1 / model.variances
    constant = np.log(2 * np.pi * model.variances) + model.means**2 * precision
    log_density = (
        values @ (model.means * precision).T
        - (values**2 @ precision.T + is_observed @ constant.T) / 2
    )
    max_log_density = log_density.max(axis=1, keepdims=True)
    density = np.exp(log_density - max_log_density)

    steps = list(sequences.steps())
    forward = np.empty_like(density)
    scale = np.empty_like(max_log_density)
    prior = np.tile(model.start, (len(sequences.lengths), 1))
    for indices in steps:
        joint = prior[: len(indices)] * density[indices]
        scale[indices] = total = joint.sum(axis=1, keepdims=True)
        forward[indices] = filtered = joint / total
        prior = filtered @ model.transitions

    backward = np.ones_like(density)
    scaled_density = density / scale
    for indices in reversed(steps[1:]):
        backward[indices - 1] = (
            scaled_density[indices] * backward[indices]
        ) @ model.transitions.T
    next_indices = np.delete(np.arange(len(density)), steps[0])
    transition_counts = model.transitions * (
        forward[next_indices - 1].T @ (scaled_density * backward)[next_indices]
    )
    return (
        forward * backward,
        transition_counts,
        float((np.log(scale) + max_log_density).sum()),
    )


def _e_step(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's flattened sufficient statistics for `_m_step`."""
    for batch in rebatch_by_length(batches, "volatility", _SYMBOLS_PER_BATCH):
        sequences, observations = _extract_observations(batch)
        posterior, transition_counts, log_likelihood = _forward_backward(
            model, sequences, observations
        )
        is_observed, values = ~np.isnan(observations), np.nan_to_num(observations)
        moments = [posterior.T @ terms for terms in (is_observed, values, values**2)]
        stats = np.concatenate(
            [
                [log_likelihood, len(observations)],
                posterior[sequences.starts].sum(axis=0),
                transition_counts,
                *moments,
            ],
            axis=None,
        )
        yield pa.record_batch([np.arange(len(stats)), stats], names=["place", "value"])


def _m_step(model: RegimeModel, stats: np.ndarray) -> tuple[RegimeModel, float]:
    """Return the updated model and the previous model's log-likelihood per day.

    A pseudocount of one keeps the parameters defined for states with no observations.
    """
    (log_likelihood, num_days), start_counts, transition_counts, moments = np.split(
        stats, [2, 5, 14]
    )
    weight, weighted_sum, weighted_sum_sq = moments.reshape(3, *model.means.shape)
    means = (weighted_sum + model.means) / (weight + 1)
    variances = (weighted_sum_sq + model.variances + model.means**2) / (
        weight + 1
    ) - means**2
    start_counts = start_counts + 1
    transition_counts = transition_counts.reshape(3, 3) + 1
    fitted = RegimeModel(
        start_counts / start_counts.sum(),
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means,
        variances.clip(_MIN_VARIANCE),
    )
    return fitted, log_likelihood / num_days


pickle_module_by_value(__name__)
