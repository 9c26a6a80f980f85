"""Long-only minimum-variance portfolio weights for each watchlist, based on daily returns.

The covariance matrix is shrunk towards its diagonal, giving `A @ A.T + diag(d)`, where A has a row per member and a
column per trading day. The optimal weights are then proportional to `max(1 - A @ u, 0) / d`, for the u that minimises
the convex, piecewise quadratic `|u|^2 / 2 + sum(max(1 - A @ u, 0)^2 / d) / 2`. Newton's method converges to it in a
finite number of steps (Mangasarian 2002).

Each step needs only sums over the members, whose size is bounded by the number of trading days. A typical watchlist is
solved in one task, and an arbitrarily large one in parallel blocks. No pairwise table is ever materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.closes import collect_return_histories
from barloom.operators.salting import salted_join
from barloom.operators.selection import filter_symbols, aggregate_by_symbol
from barloom.operators.workers import flatten_list_column, pickle_module_by_value
from barloom.sources.scratch import materialize

BLOCK_MEMBERS = 2048

# Newton's method stops when a step's expected decrease is below this fraction of the objective.
_TOLERANCE = 1e-12
# Armijo backtracking: a step is accepted if it achieves this fraction of its expected decrease, and is otherwise halved.
_SUFFICIENT_GAIN = 1e-4

_WEIGHTS_SCHEMA = "watchlist_id BIGINT, symbol STRING, days BIGINT, weight DOUBLE, volatility DOUBLE, equal_volatility DOUBLE"
_NEWTON_STATE_SCHEMA = (
    "watchlist_id BIGINT, point ARRAY<DOUBLE>, step ARRAY<DOUBLE>, objective DOUBLE, promised DOUBLE, "
    "equal_variance DOUBLE, is_done BOOLEAN"
)


class NewtonState(NamedTuple):
    """The next trial `point`, the `step` to it, the `objective` before that step, and the expected decrease (`promised`)."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    promised: float = 0.0
    equal_variance: float = np.nan
    is_done: bool = False


def min_variance_weights(
    returns: DataFrame,
    watchlists: DataFrame,
    min_days: int = 30,
    shrinkage: float = 0.1,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Compute each member's `weight` and return count (`days`), plus its watchlist's optimal and equal-weight volatility.

    A watchlist's members are its distinct symbols with at least `min_days` returns that aren't all equal. The covariance
    of two members is the sum of the products of their demeaned same-day returns, divided by the square root of the
    product of their return counts, and scaled by `1 - shrinkage`. Volatilities are daily.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError(
            "shrinkage must be above 0, or the best weights need not be unique, and at most 1"
        )
    histories = materialize(
        collect_return_histories(returns, min_days).where(
            "array_min(returns) < array_max(returns)"
        )
    )
    members = materialize(
        filter_symbols(
            watchlists.select("watchlist_id", "symbol").distinct(), histories
        )
    )
    num_blocks = F.expr(
        f"(count(*) + {block_members - 1}) DIV {block_members} AS blocks"
    )
    members_with_blocks = members.join(
        aggregate_by_symbol(members, num_blocks, key="watchlist_id"), "watchlist_id"
    )

    def with_histories(df: DataFrame) -> DataFrame:
        return salted_join(df, histories, "symbol", spread_by=["watchlist_id"])

    def solve(watchlist: pa.Table) -> pa.Table:
        return _solve(watchlist, shrinkage)

    weights = (
        with_histories(members_with_blocks.where("blocks = 1"))
        .groupBy("watchlist_id")
        .applyInArrow(solve, _WEIGHTS_SCHEMA)
    )
    large_watchlists = members_with_blocks.where("blocks > 1").withColumn(
        "block", F.pmod(F.xxhash64("symbol"), "blocks")
    )
    if large_watchlists.isEmpty():
        return weights
    days = histories.agg(F.max(F.array_max("sessions"))).first()[0] + 1
    return weights.unionByName(
        _solve_in_blocks(materialize(with_histories(large_watchlists)), days, shrinkage)
    )


def _solve(members: pa.Table, shrinkage: float) -> pa.Table:
    factors, diagonal = _covariance_factors(members, shrinkage)
    if len(factors) < factors.shape[1]:
        # Only the Gram matrix matters, so the factors can be reduced to as many columns as there are members.
        eigenvalues, eigenvectors = np.linalg.eigh(factors @ factors.T)
        factors = eigenvectors * np.sqrt(eigenvalues.clip(0))
    state = NewtonState(*np.zeros((2, factors.shape[1])))
    while not state.is_done:
        state = _take_newton_step(
            state, _compute_partial_sums(factors, diagonal, state.point)
        )
    return _compute_weights(members, factors, diagonal, state)


def _solve_in_blocks(members: DataFrame, days: int, shrinkage: float) -> DataFrame:
    """Solve all multi-block watchlists together, with one Spark job per Newton iteration."""
    compute_factors = partial(_covariance_factors, shrinkage=shrinkage, days=days)
    block_key = ["watchlist_id", "block"]
    blocks = materialize(members.select("watchlist_id", "block").distinct())

    def compute_block_sums(block: pa.Table, state: pa.Table) -> pa.Table:
        sums = _compute_partial_sums(
            *compute_factors(block), _read_newton_state(state).point
        )
        return state.select(["watchlist_id", *NewtonState._fields]).append_column(
            "sums", pa.array([sums.tobytes()])
        )

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(np.frombuffer(sums.as_buffer()) for sums in batch["sums"])
        state = _take_newton_step(_read_newton_state(batch), total)
        yield pa.RecordBatch.from_pylist(
            [{"watchlist_id": batch["watchlist_id"][0].as_py(), **state._asdict()}]
        )

    def compute_block_weights(block: pa.Table, state: pa.Table) -> pa.Table:
        return _compute_weights(
            block, *compute_factors(block), _read_newton_state(state)
        )

    zeros = F.array_repeat(F.lit(0.0), days)
    initial_state = {"point": zeros, "step": zeros} | {
        name: F.lit(value) for name, value in NewtonState._field_defaults.items()
    }
    states = materialize(
        blocks.select("watchlist_id").distinct().withColumns(initial_state)
    )
    while not (active_states := states.where("NOT is_done")).isEmpty():
        active_blocks = members.join(
            active_states, "watchlist_id", "left_semi"
        ).groupBy(*block_key)
        cogrouped = active_blocks.cogroup(
            materialize(blocks.join(active_states, "watchlist_id")).groupBy(*block_key)
        )
        grouped_sums = cogrouped.applyInArrow(
            compute_block_sums, f"{_NEWTON_STATE_SCHEMA}, sums BINARY"
        ).groupBy("watchlist_id")
        states = materialize(
            grouped_sums.applyInArrow(update_state, _NEWTON_STATE_SCHEMA).unionByName(
                states.where("is_done")
            )
        )
    solved_blocks = members.groupBy(*block_key).cogroup(
        blocks.join(states, "watchlist_id").groupBy(*block_key)
    )
    return solved_blocks.applyInArrow(compute_block_weights, _WEIGHTS_SCHEMA)


def _covariance_factors(
    members: pa.Table, shrinkage: float, days: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members' rows of the factor matrix A and their entries of the diagonal term d."""
    (returns, member_idx), (session_idx, _) = flatten_list_column(
        members["returns"]
    ), flatten_list_column(members["sessions"])
    counts = np.bincount(member_idx)
    scaled = (
        returns - (np.bincount(member_idx, returns) / counts)[member_idx]
    ) / np.sqrt(counts)[member_idx]
    factors = np.zeros((len(members), days or session_idx.max() + 1))
    factors[member_idx, session_idx] = np.sqrt(1 - shrinkage) * scaled
    return factors, shrinkage * np.bincount(member_idx, scaled**2)


def _compute_partial_sums(
    factors: np.ndarray, diagonal: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute these members' contributions to the objective, its gradient and Hessian, and the equal-weight variance."""
    raw_weights = (1 - factors @ point).clip(0) / diagonal
    active_factors = factors[raw_weights > 0] / np.sqrt(diagonal[raw_weights > 0, None])
    scalars = [raw_weights**2 @ diagonal / 2, diagonal.sum(), len(diagonal)]
    return np.concatenate(
        [
            scalars,
            factors.sum(axis=0),
            raw_weights @ factors,
            (active_factors.T @ active_factors).ravel(),
        ]
    )


def _take_newton_step(state: NewtonState, sums: np.ndarray) -> NewtonState:
    point, (loss, diagonal_sum, num_members), vector_sums = (
        state.point,
        sums[:3],
        sums[3:].reshape(-1, len(state.point)),
    )
    objective = point @ point / 2 + loss
    if objective > state.objective - _SUFFICIENT_GAIN * state.promised:
        return state._replace(
            point=point - state.step / 2,
            step=state.step / 2,
            promised=state.promised / 2,
        )
    neg_gradient = vector_sums[1] - point
    step = np.linalg.solve(vector_sums[2:] + np.eye(len(point)), neg_gradient)
    is_done = (
        not neg_gradient @ step > _TOLERANCE * objective or objective == state.objective
    )
    equal_variance = (vector_sums[0] @ vector_sums[0] + diagonal_sum) / num_members**2
    return NewtonState(
        point + step,
        step,
        objective,
        neg_gradient @ step,
        equal_variance,
        bool(is_done),
    )


def _compute_weights(
    members: pa.Table, factors: np.ndarray, diagonal: np.ndarray, state: NewtonState
) -> pa.Table:
    """Compute the normalised weights and portfolio volatilities from a converged state.

    At the optimum the raw weights sum to twice the objective, which is also the inverse of the minimum variance.
    """
    total_weight = 2 * state.objective
    return pa.table(
        {
            **{name: members[name] for name in ("watchlist_id", "symbol", "days")},
            "weight": (1 - factors @ state.point).clip(0) / diagonal / total_weight,
            "volatility": np.full(len(members), total_weight**-0.5),
            "equal_volatility": np.full(len(members), state.equal_variance**0.5),
        }
    )


def _read_newton_state(rows: pa.Table | pa.RecordBatch) -> NewtonState:
    point, step, *scalars = (rows[name][0].as_py() for name in NewtonState._fields)
    return NewtonState(np.array(point), np.array(step), *scalars)


pickle_module_by_value(__name__)
