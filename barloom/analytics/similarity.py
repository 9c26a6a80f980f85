"""Approximate nearest neighbour search over all symbols, without an all-pairs comparison.

Uses an inverted file (IVF) index: each symbol is assigned to the nearest of about sqrt(n) centroids
and probes only its nearest cells. The number of probes is tuned against an exact search on a sample
of symbols, and is increased, up to an exact search if necessary, until the sample is within tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.closes import collect_return_histories
from barloom.operators.workers import (
    flatten_list_column,
    matrix_to_list_array,
    pickle_module_by_value,
)
from barloom.sources.scratch import materialize

# Large cells are split into blocks of about this many members to bound the candidates per task.
SYMBOLS_PER_BLOCK = 2_048

# The centroids and the tuning sample are collected and sent to every task. Both are O(sqrt(n)) for n symbols.
AUDITED_SYMBOLS, AUDITED_PER_CENTRE = 256, 1

_KMEANS_ITERATIONS = 5
_QUERY_BATCH_SIZE = 1_024


def find_similar_symbols(
    returns: DataFrame,
    neighbours: int = 5,
    min_days: int = 60,
    tolerance: float = 0.02,
    block_members: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's top `neighbours` by cosine similarity of mean-centred returns, with missing days as 0.

    Similarities are exact. The search targets a mean similarity within `tolerance` of the true nearest neighbours'.
    """
    histories = materialize(
        collect_return_histories(returns, min_days).where(
            "array_min(returns) < array_max(returns)"
        )
    )
    stats = histories.selectExpr(
        "count(*)", "min(array_min(sessions))", "max(array_max(sessions))"
    )
    num_symbols, first, last = stats.first()
    hashed = histories.selectExpr(
        "symbol", "pmod(xxhash64(symbol), 2147483647) AS ticket", "sessions", "returns"
    )
    vectors = hashed.mapInArrow(
        partial(_build_unit_vectors, first or 0, last or 0),
        "symbol STRING, ticket BIGINT, vector ARRAY<DOUBLE>",
    )
    if not num_symbols:
        return histories.selectExpr(
            "symbol", "0 AS rank", "symbol AS neighbour", "0D AS similarity"
        )
    tiles = _build_search_tiles(
        materialize(vectors), num_symbols, neighbours, tolerance, block_members
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, neighbours)

    candidates = tiles.groupBy("tile").applyInArrow(
        search, "symbol STRING, neighbour STRING, similarity DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbour")
    )
    return candidates.select(
        "symbol", rank.alias("rank"), "neighbour", "similarity"
    ).where(F.col("rank") <= neighbours)


@dataclass
class _CellIndex:
    """IVF centroids and cell sizes. A symbol's hash (`ticket`) determines its block within a cell."""

    centres: np.ndarray
    sizes: np.ndarray
    block_members: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_members)

    def ranks(self, vectors: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of every cell for each vector, nearest first."""
        return np.argsort(
            np.argsort(-vectors @ self.centres.T, axis=1, kind="stable"), axis=1
        )


def _build_search_tiles(
    vectors: DataFrame,
    num_symbols: int,
    neighbours: int,
    tolerance: float,
    block_members: int,
) -> DataFrame:
    """Assign each symbol to tiles: as a member of its own block, and as a query in every block it probes."""
    centroids = _fit_centroids(vectors, math.isqrt(num_symbols) + 1)
    sample = (
        vectors.orderBy("ticket")
        .limit(AUDITED_SYMBOLS + AUDITED_PER_CENTRE * len(centroids))
        .toArrow()
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(np.argmax(_to_matrix(batch) @ centroids.T, axis=1))
            )

    assigned = materialize(
        vectors.mapInArrow(
            assign_cells,
            "symbol STRING, ticket BIGINT, vector ARRAY<DOUBLE>, cell BIGINT",
        )
    )
    cells = _CellIndex(centroids, np.zeros(len(centroids), np.int64), block_members)
    for cell, size in assigned.groupBy("cell").count().collect():
        cells.sizes[cell] = size

    effort = _tune_search_effort(assigned, cells, sample, neighbours, tolerance)
    routed = assigned.mapInArrow(
        partial(_route_queries, cells, effort, neighbours),
        "symbol STRING, vector ARRAY<DOUBLE>, ticket BIGINT, cell BIGINT, block BIGINT, searches BOOLEAN",
    )
    # Salt hot blocks to avoid skew: split their queries across tasks and replicate their members to each.
    block_key = ["cell", "block"]
    routed = materialize(routed)
    salt_counts = (
        routed.where("searches")
        .groupBy(*block_key)
        .agg(F.expr(f"count(*) DIV {4 * block_members} + 1 AS shares"))
    )
    salt_expr = "explode(IF(searches, array(pmod(xxhash64(ticket), shares)), sequence(0, shares - 1))) AS share"
    return (
        routed.join(materialize(salt_counts), block_key)
        .selectExpr("*", salt_expr)
        .selectExpr(
            "symbol",
            "vector",
            "xxhash64(cell, block, share) AS tile",
            "searches",
            "NOT searches AS is_member",
        )
    )


def _tune_search_effort(
    assigned: DataFrame,
    cells: _CellIndex,
    sample: pa.Table,
    neighbours: int,
    tolerance: float,
) -> int:
    """Return the lowest effort at which the sample's mean similarity is within `tolerance` of an exact search.

    At effort e, a query probes its e nearest cells and up to e blocks in each.
    """
    max_effort = max(len(cells.centres), cells.blocks.max())
    efforts = sorted(
        {
            min(max_effort, round(1.5**step))
            for step in range(int(np.log(max_effort) / np.log(1.5)) + 2)
        }
    )
    queries = _to_matrix(sample)
    ranks = cells.ranks(_to_matrix(sample))
    query_symbols = sample["symbol"].to_numpy()
    query_hashes = sample["ticket"].to_numpy()

    def compute_top_k_by_effort(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(efforts), len(queries), neighbours), -1.0)
        for batch in batches:
            cell = batch["cell"].to_numpy()
            similarity = queries @ _to_matrix(batch).T
            similarity[
                query_symbols[:, None] == batch["symbol"].to_numpy(zero_copy_only=False)
            ] = -1
            block_offsets = (
                batch["ticket"].to_numpy() - query_hashes[:, None]
            ) % cells.blocks[cell]
            required_effort = np.maximum(ranks[:, cell], block_offsets) + 1
            for effort_idx, effort in enumerate(efforts):
                scores = np.hstack(
                    [
                        top_k[effort_idx],
                        np.where(required_effort <= effort, similarity, -1),
                    ]
                )
                top_k[effort_idx] = np.partition(scores, -neighbours, axis=1)[
                    :, -neighbours:
                ]
        effort_idx, query_idx, _ = np.indices(top_k.shape).reshape(3, -1)
        yield pa.record_batch(
            [np.array(efforts)[effort_idx], query_idx, top_k.ravel()],
            names=["effort", "searcher", "similarity"],
        )

    candidates = assigned.mapInArrow(
        compute_top_k_by_effort, "effort BIGINT, searcher BIGINT, similarity DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("effort", "searcher").orderBy(F.desc("similarity"))
    )
    top_candidates = candidates.withColumn("rank", rank).where(
        F.col("rank") <= neighbours
    )
    means = dict(top_candidates.groupBy("effort").avg("similarity").collect())
    return min(
        effort
        for effort, mean in means.items()
        if mean >= means[max_effort] - tolerance
    )


def _route_queries(
    cells: _CellIndex, effort: int, neighbours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), _QUERY_BATCH_SIZE):
            batch = input_batch.slice(start, _QUERY_BATCH_SIZE)
            payload, hashes = (
                batch.select(["symbol", "vector", "ticket"]),
                batch["ticket"].to_numpy(),
            )

            def assign_blocks(
                row_idx: np.ndarray, cell: np.ndarray, block_offset: int, is_query: bool
            ) -> pa.RecordBatch:
                routing_columns = [
                    cell,
                    (hashes[row_idx] + block_offset) % cells.blocks[cell],
                    np.full(len(row_idx), is_query),
                ]
                return pa.record_batch(
                    [*payload.take(row_idx).columns, *routing_columns],
                    [*payload.schema.names, "cell", "block", "searches"],
                )

            yield assign_blocks(
                np.arange(len(batch)), batch["cell"].to_numpy(), 0, False
            )
            nearest_cells = np.argsort(
                -_to_matrix(batch) @ cells.centres.T, axis=1, kind="stable"
            )
            sizes = cells.sizes[nearest_cells]
            # In sparse regions, probe additional cells until there are enough candidates.
            probe_mask = (np.arange(nearest_cells.shape[1]) < effort) | (
                sizes.cumsum(axis=1) - sizes <= neighbours
            )
            for block_offset in range(min(effort, cells.blocks.max())):
                row_idx, cell_rank = np.nonzero(
                    probe_mask & (cells.blocks[nearest_cells] > block_offset)
                )
                yield assign_blocks(
                    row_idx, nearest_cells[row_idx, cell_rank], block_offset, True
                )


def _search_tile(tile: pa.Table, neighbours: int) -> pa.Table:
    """Return the most similar members for each query in a tile, excluding self-matches."""
    vectors = _to_matrix(tile)
    symbols = tile["symbol"].combine_chunks()
    symbol_ids = symbols.dictionary_encode().indices.to_numpy()
    queries, members = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("searches", "is_member")
    )
    k = min(neighbours, len(members))
    pair_batches = [np.empty((2, 0), np.int64)]
    for start in range(0, len(queries) if k else 0, _QUERY_BATCH_SIZE):
        rows = queries[start : start + _QUERY_BATCH_SIZE]
        similarity = vectors[rows] @ vectors[members].T
        similarity[symbol_ids[rows][:, None] == symbol_ids[members]] = -np.inf
        top_k = members[np.argpartition(similarity, -k, axis=1)[:, -k:]]
        pair_batches.append(np.stack([np.repeat(rows, k), top_k.ravel()]))
    pairs = np.hstack(pair_batches)
    query_idx, neighbour_idx = pairs[:, symbol_ids[pairs[0]] != symbol_ids[pairs[1]]]
    similarity = np.einsum("ij,ij->i", vectors[query_idx], vectors[neighbour_idx]).clip(
        -1, 1
    )
    return pa.table(
        {
            "symbol": symbols.take(query_idx),
            "neighbour": symbols.take(neighbour_idx),
            "similarity": similarity,
        }
    )


def _build_unit_vectors(
    first: int, last: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, row_idx = flatten_list_column(batch["returns"])
        vectors = np.zeros((len(batch), last - first + 1))
        means = np.bincount(row_idx, values) / np.bincount(row_idx)
        vectors[row_idx, flatten_list_column(batch["sessions"])[0] - first] = (
            values - means[row_idx]
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        yield batch.select(["symbol", "ticket"]).append_column(
            "vector", matrix_to_list_array(vectors)
        )


def _fit_centroids(vectors: DataFrame, num_clusters: int) -> np.ndarray:
    """Return L2-normalized k-means centroids. A rough fit is enough, since effort tuning compensates for it."""
    kmeans = KMeans(
        k=num_clusters, initMode="random", maxIter=_KMEANS_ITERATIONS, seed=0
    )
    centroids = np.array(
        kmeans.fit(
            vectors.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_list_column(rows["vector"])[0].reshape(len(rows), -1)


pickle_module_by_value(__name__)
