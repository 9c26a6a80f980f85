"""GARCH(1,1) with variance targeting (Bollerslev 1986), fitted independently per symbol."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.analytics.closes import collect_return_histories
from barloom.operators.workers import (
    SeriesBatch,
    pickle_module_by_value,
    rebatch_by_length,
)
from barloom.session import get_shuffle_partitions

MAX_PERSISTENCE = 0.99

# Parameters are in hundredths. The likelihood can have several local maxima, so a coarse grid search
# covers the feasible region, then a fine one refines each symbol's best point.
_COARSE_GRID = np.array(
    [(alpha, beta) for alpha in range(0, 100, 5) for beta in range(0, 100 - alpha, 5)]
)
_FINE_GRID_OFFSETS = np.array(
    [(alpha, beta) for alpha in range(-3, 4) for beta in range(-3, 4)]
)

_SYMBOLS_PER_BATCH = 128
_SCHEMA = "symbol STRING, days BIGINT, base_variance DOUBLE, alpha DOUBLE, beta DOUBLE, score DOUBLE, next_variance DOUBLE"


def fit_garch(returns: DataFrame, min_days: int = 250) -> DataFrame:
    """Fit each symbol's `alpha` and `beta` by maximising the log-likelihood `score`, and forecast the next variance.

    The variance is initialised to the mean square v of the returns x, and updated at each step to
    `(1 - alpha - beta) * v + alpha * x^2 + beta * variance`.
    """
    histories = (
        collect_return_histories(returns, min_days)
        .where("exists(returns, x -> x != 0)")
        .drop("sessions")
    )
    # Fitting is CPU-heavy for its input size, so repartition explicitly to avoid coalescing into a few tasks.
    return histories.repartition(
        get_shuffle_partitions(returns.sparkSession), "symbol"
    ).mapInArrow(_fit_batches, _SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_length(batches, "returns", _SYMBOLS_PER_BATCH):
        histories = SeriesBatch(batch["returns"])
        squared_returns = histories.values**2
        base_variance = np.bincount(histories.rows, squared_returns) / histories.lengths
        scaled_squares = squared_returns / base_variance[histories.rows]

        coarse_grid = np.broadcast_to(_COARSE_GRID, (len(batch), *_COARSE_GRID.shape))
        coarse_best, _, _ = _best(histories, scaled_squares, coarse_grid)
        fine_grid = coarse_best[:, None] + _FINE_GRID_OFFSETS
        is_feasible = (fine_grid >= 0).all(axis=2) & (
            (fine_grid / 100).sum(axis=2) <= MAX_PERSISTENCE
        )
        best, deviance, variance = _best(
            histories,
            scaled_squares,
            np.where(is_feasible[..., None], fine_grid, coarse_best[:, None]),
        )

        score = -(deviance + histories.lengths * np.log(base_variance)) / 2
        yield pa.record_batch(
            [
                batch["symbol"],
                batch["days"],
                base_variance,
                best[:, 0] / 100,
                best[:, 1] / 100,
                score,
                variance * base_variance,
            ],
            names=[
                "symbol",
                "days",
                "base_variance",
                "alpha",
                "beta",
                "score",
                "next_variance",
            ],
        )


def _best(
    histories: SeriesBatch, scaled_squares: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evaluate all candidates for all symbols in one vectorised pass, in units of each symbol's base variance.

    Returns each symbol's best candidate, its sum of `ln(variance) + square / variance`, and its final variance.
    """
    alpha = candidates[..., 0] / 100
    beta = candidates[..., 1] / 100
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    deviance = np.zeros_like(alpha)
    for indices in histories.steps():
        active = slice(len(indices))
        square = scaled_squares[indices, None]
        deviance[active] += np.log(variance[active]) + square / variance[active]
        variance[active] = (
            omega[active] + alpha[active] * square + beta[active] * variance[active]
        )
    best_idx = np.arange(len(alpha)), deviance.argmin(axis=1)
    return candidates[best_idx], deviance[best_idx], variance[best_idx]


pickle_module_by_value(__name__)
