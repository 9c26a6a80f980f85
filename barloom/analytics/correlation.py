"""Pairwise return correlations within watchlists, correlation clusters and market factor loadings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.closes import collect_return_histories
from barloom.operators.components import connected_components
from barloom.operators.salting import salted_join
from barloom.operators.selection import aggregate_by_symbol
from barloom.operators.workers import (
    flatten_list_column,
    matrix_to_list_array,
    pickle_module_by_value,
)
from barloom.sources.scratch import materialize

# Large watchlists are split into blocks of about this many symbols. A task processes one block pair (a tile) at a time.
SYMBOLS_PER_BLOCK = 256

# A sum of squared deviations this small relative to the sum of squares may be only rounding error.
_VARIANCE_TOLERANCE = 1e-4
_SYMBOL_BATCH_SIZE = 2_000


def compute_watchlist_correlations(
    returns: DataFrame,
    watchlists: DataFrame,
    min_days: int = 30,
    block_members: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair that shares a watchlist, over their overlapping `days`.

    Pairs are never joined to their returns. Each symbol's history is shuffled once to each tile it
    belongs to, where a few matrix products compute all of the tile's correlations. Only the output
    row count therefore grows with the number of pairs.
    """
    members = watchlists.where("symbol IS NOT NULL").distinct()
    watchlist_sizes = members.groupBy("watchlist_id").count().where("count > 1")
    block_counts = watchlist_sizes.selectExpr(
        "watchlist_id", f"(count + {block_members - 1}) DIV {block_members} AS blocks"
    )
    tile_assignments = (
        members.join(block_counts, "watchlist_id")
        .selectExpr(
            "*",
            "pmod(xxhash64(symbol), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "watchlist_id",
            "symbol",
            "block",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
        )
    )
    tile_key = ["watchlist_id", "first", "second"]
    tiles = salted_join(
        tile_assignments,
        collect_return_histories(returns, min_days).drop("days"),
        "symbol",
        spread_by=tile_key,
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, min_days)

    pairs = tiles.groupBy(*tile_key).applyInArrow(
        correlate, "one STRING, another STRING, days BIGINT, correlation DOUBLE"
    )
    pair_key = F.least("one", "another").alias("symbol_a"), F.greatest(
        "one", "another"
    ).alias("symbol_b")
    return pairs.groupBy(*pair_key).agg(
        F.count("*").alias("lists"),
        F.max("days").alias("days"),
        F.max("correlation").alias("correlation"),
    )


def find_correlation_clusters(
    returns: DataFrame,
    watchlists: DataFrame,
    threshold: float = 0.6,
    min_days: int = 60,
) -> DataFrame:
    """Find connected components of strongly correlated watchlist pairs, each labelled by its first symbol."""
    correlated_pairs = compute_watchlist_correlations(
        returns, watchlists, min_days
    ).where(F.col("correlation") >= threshold)
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"))
    members = connected_components(edges, "symbol_a", "symbol_b").selectExpr(
        "node AS symbol", "root AS cluster"
    )
    sizes = aggregate_by_symbol(
        members, F.count("*").alias("cluster_size"), key="cluster"
    )
    endpoints = edges.selectExpr("explode(array(symbol_a, symbol_b)) AS symbol")
    degrees = endpoints.groupBy("symbol").agg(F.count("*").alias("links"))
    return (
        members.join(degrees, "symbol")
        .join(sizes, "cluster")
        .select("symbol", "cluster", "cluster_size", "links")
    )


def compute_factor_loadings(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute symbol loadings and the explained variance ratio for the first principal component of centred returns.

    The returns matrix is tall and skinny, with one row per symbol and one column per session. Tasks
    therefore accumulate its session-by-session Gram matrix, whose size is independent of the number
    of symbols, and its leading eigenvector is projected back onto the symbols.
    """
    histories = materialize(collect_return_histories(returns, min_days))
    width = (histories.agg(F.max(F.array_max("sessions"))).first()[0] or 0) + 1
    partial_sums = histories.select("sessions", "returns").mapInArrow(
        partial(_compute_partial_gram_matrix, width), "line BIGINT, sums ARRAY<DOUBLE>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    summed_rows = partial_sums.groupBy("line").agg(vector_sum.alias("sums")).toArrow()
    gram_with_sums = np.zeros((width + 1, width))
    gram_with_sums[summed_rows["line"].to_numpy()] = flatten_list_column(
        summed_rows["sums"]
    )[0].reshape(-1, width)
    gram = gram_with_sums[:width]
    column_sums = gram_with_sums[width]

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalue = eigenvalues[-1]
    eigenvector = eigenvectors[:, -1]
    weights = (
        eigenvector * np.copysign(1, column_sums @ eigenvector) / np.sqrt(eigenvalue)
        if eigenvalue > 0
        else eigenvector * 0
    )

    def project_returns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, session_idx, centred = _centre_returns(batch)
            loading = np.bincount(
                row_idx, centred * weights[session_idx], minlength=len(batch)
            )
            yield batch.select(["symbol", "days"]).append_column(
                "loading", pa.array(loading, pa.float64())
            )

    explained_variance_ratio = (
        float(eigenvalue / np.trace(gram)) if eigenvalue > 0 else None
    )
    loadings = histories.mapInArrow(
        project_returns, "symbol STRING, days BIGINT, loading DOUBLE"
    )
    return loadings.withColumn(
        "explained_share", F.lit(explained_variance_ratio).cast("double")
    )


def _centre_returns(
    histories: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten histories into arrays of row indices, session indices and returns centred on their row's mean."""
    returns, row_idx = flatten_list_column(histories["returns"])
    means = np.bincount(row_idx, returns) / np.bincount(row_idx)
    return (
        row_idx,
        flatten_list_column(histories["sessions"])[0],
        returns - means[row_idx],
    )


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    row_idx, session_idx, centred = _centre_returns(tile)
    col_idx = session_idx - session_idx.min()
    x = np.zeros((len(tile), col_idx.max() + 1))
    observed = np.zeros_like(x)
    x[row_idx, col_idx], observed[row_idx, col_idx] = centred, 1

    overlap_days = observed @ observed.T
    sums = x @ observed.T
    sum_sq = (x * x) @ observed.T
    cross_products = x @ x.T
    pair_mask = np.triu(overlap_days >= min_days, 1)
    if tile["first"][0] != tile["second"][0]:
        block_ids = tile["block"].to_numpy()
        pair_mask &= block_ids[:, None] != block_ids
    a, b = np.nonzero(pair_mask)
    n = overlap_days[a, b]
    sum_sq_dev_a = sum_sq[a, b] - sums[a, b] ** 2 / n
    sum_sq_dev_b = sum_sq[b, a] - sums[b, a] ** 2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (cross_products[a, b] - sums[a, b] * sums[b, a] / n) / np.sqrt(
            sum_sq_dev_a * sum_sq_dev_b
        )
    is_unstable = (sum_sq_dev_a <= _VARIANCE_TOLERANCE * sum_sq[a, b]) | (
        sum_sq_dev_b <= _VARIANCE_TOLERANCE * sum_sq[b, a]
    )
    for pair_idx in np.flatnonzero(is_unstable):
        pair_returns = x[
            np.ix_(
                [a[pair_idx], b[pair_idx]],
                observed[a[pair_idx]] * observed[b[pair_idx]] > 0,
            )
        ]
        correlation[pair_idx] = (
            np.corrcoef(pair_returns)[0, 1]
            if np.ptp(pair_returns, axis=1).all()
            else np.nan
        )
    return pa.table(
        {
            "one": tile["symbol"].take(a),
            "another": tile["symbol"].take(b),
            "days": n.astype(np.int64),
            "correlation": pa.array(np.clip(correlation, -1, 1), from_pandas=True),
        }
    )


def _compute_partial_gram_matrix(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial Gram matrix followed by a row of column sums, omitting all-zero rows."""
    gram_with_sums = np.zeros((width + 1, width))
    for batch in batches:
        for start in range(0, len(batch), _SYMBOL_BATCH_SIZE):
            chunk = batch.slice(start, _SYMBOL_BATCH_SIZE)
            row_idx, session_idx, centred = _centre_returns(chunk)
            x = np.zeros((len(chunk), width))
            x[row_idx, session_idx] = centred
            gram_with_sums[:width] += x.T @ x
            gram_with_sums[width] += x.sum(axis=0)
    nonzero_rows = np.flatnonzero(gram_with_sums.any(axis=1))
    yield pa.record_batch(
        [pa.array(nonzero_rows), matrix_to_list_array(gram_with_sums[nonzero_rows])],
        names=["line", "sums"],
    )


pickle_module_by_value(__name__)
