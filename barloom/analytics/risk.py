"""Historical value at risk (VaR) estimation and backtesting."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barloom.analytics.closes import collect_return_histories
from barloom.operators.workers import pickle_module_by_value


def backtest_value_at_risk(
    returns: DataFrame, window: int = 250, rank: int = 3
) -> DataFrame:
    """Compute each symbol's current `value_at_risk` and backtest the estimate against its return history.

    VaR is the loss on the `rank`-th worst of the last `window` daily returns. Every day with a full
    lookback window is `tested`, and is a breach if its loss exceeds that window's VaR. For i.i.d. returns,
    the expected breach rate is `rank / (window + 1)`; `z_score` is the excess in binomial standard deviations.
    """
    histories = collect_return_histories(returns, window + 1).selectExpr(
        "symbol",
        f"days - {window} AS tested",
        f"-sort_array(slice(returns, -{window}, {window}))[{rank - 1}] AS value_at_risk",
        "returns",
    )
    breach_counts = histories.mapInArrow(
        partial(_count_breaches, window, rank),
        "symbol STRING, tested BIGINT, value_at_risk DOUBLE, breaches BIGINT",
    )
    breach_prob = rank / (window + 1)
    return breach_counts.selectExpr(
        "*",
        f"tested * {breach_prob}D AS expected_breaches",
        f"(breaches - tested * {breach_prob}D) / sqrt(tested * {breach_prob * (1 - breach_prob)}D) AS z_score",
    )


def _count_breaches(
    window: int, rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `returns` with its number of VaR `breaches`.

    A day is a breach if fewer than `rank` of the preceding `window` returns are at or below its
    return. Counting them avoids sorting each window.
    """

    def count_symbol_breaches(returns: np.ndarray) -> int:
        is_at_or_below = (
            sliding_window_view(returns[:-1], window) <= returns[window:, None]
        )
        return int((np.count_nonzero(is_at_or_below, axis=1) < rank).sum())

    for batch in batches:
        counts = pa.array(
            [
                count_symbol_breaches(history.values.to_numpy())
                for history in batch["returns"]
            ],
            pa.int64(),
        )
        yield batch.drop_columns("returns").append_column("breaches", counts)


pickle_module_by_value(__name__)
