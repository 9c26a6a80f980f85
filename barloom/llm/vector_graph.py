"""Build and search a Vamana-style graph index (Subramanya et al. 2019) on a single shard of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    to_list_array,
    expand_ranges,
)

_ALPHA = 1.2
_NEAR_CANDIDATES, _NEAR_EDGES = 24, 12
_FAR_CANDIDATES, _FAR_EDGES = 12, 4

# The search also expands vertices within this margin below the threshold, since they can lead to other matches.
_MARGIN = 0.05
_QUERY_ROWS = 256
_PAIR_CELLS = 1 << 18


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows. Power-of-two scaling keeps squares finite without rounding."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def byte_codes(vectors: pa.ListArray) -> pa.ListArray:
    """Quantize each vector to int8 by scaling its maximum absolute value to 127 and rounding."""
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return to_list_array(np.rint(127 * values).astype(np.int8), offsets)


def quantized_cosine_lower_bound(codes: pa.ListArray, threshold: float) -> float:
    """Return a lower bound on the cosine similarity of two equal-length codes whose original vectors meet `threshold`.

    Rounding changes each component by at most 0.5, which bounds the angle between a vector and its quantized code.
    """
    matrix = codes.flatten().to_numpy().astype(np.float64).reshape(len(codes), -1)
    max_angle_error = np.arcsin(
        min(np.sqrt(matrix.shape[1]) / 2 / np.linalg.norm(matrix, axis=1).min(), 1)
    )
    return np.cos(min(np.arccos(threshold) + 2 * max_angle_error, np.pi)) - 1e-9


def cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs in batches."""
    result = np.empty(len(left_rows), left.dtype)
    batch_size = _PAIR_CELLS // left.shape[1] + 1
    for start in range(0, len(result), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return result


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges sorted by source: each point's nearest neighbors, plus a few long-range edges to shorten paths."""
    n_points = len(points)
    distances = np.sqrt(np.maximum(2 - 2 * (points @ points.T), 0))
    np.fill_diagonal(distances, np.inf)
    k = min(_NEAR_CANDIDATES, n_points)
    near = np.argpartition(distances, k - 1, axis=1)[:, :k]
    far = np.random.default_rng(n_points).integers(
        n_points, size=(n_points, _FAR_CANDIDATES)
    )
    targets = np.hstack(
        [
            _robust_prune(distances, near, _NEAR_EDGES),
            _robust_prune(distances, far, _FAR_EDGES),
        ]
    )
    return np.nonzero(targets >= 0)[0], targets[targets >= 0]


def _robust_prune(
    distances: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select candidates nearest first, pruning any at least alpha times closer to a selected one than to the source."""
    source_dist = np.take_along_axis(distances, candidates, axis=1)
    order = np.argsort(source_dist, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, axis=1)
    source_dist = np.take_along_axis(source_dist, order, axis=1)
    keep = np.isfinite(source_dist)
    degree = np.zeros(len(candidates), np.int64)
    for column in range(candidates.shape[1]):
        keep[:, column] &= degree < max_degree
        degree += keep[:, column]
        neighbor_dist = distances[
            candidates[:, column, None], candidates[:, column + 1 :]
        ]
        keep[:, column + 1 :] &= ~(
            keep[:, column, None]
            & (_ALPHA * neighbor_dist <= source_dist[:, column + 1 :])
        )
    return np.where(keep, candidates, -1)


class ShardGraph:
    """Undirected proximity graph over the points of a shard."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self.points = points.astype(np.float32)
        self.adjacent = np.zeros((len(points), len(points)), bool)
        self.adjacent[sources, targets] = self.adjacent[targets, sources] = True
        self.neighbours, self.bounds = np.nonzero(self.adjacent)[1], lengths_to_offsets(
            self.adjacent.sum(axis=1)
        )
        self.medoid = (self.points @ self.points.mean(axis=0)).argmax()

    def within(
        self,
        queries: np.ndarray,
        seed_vertices: np.ndarray | None,
        threshold: float,
        hops: int,
    ) -> np.ndarray:
        """Return a (queries, points) mask of candidate matches for the caller to verify in double precision."""
        mask = np.zeros((len(queries), len(self.points)), bool)
        for start in range(0, len(queries), _QUERY_ROWS):
            batch = slice(start, start + _QUERY_ROWS)
            seeds = None if seed_vertices is None else seed_vertices[batch]
            mask[batch] = (
                self._search(queries[batch].astype(np.float32), seeds, threshold, hops)
                >= threshold - 1e-3
            )
        return mask

    def _search(
        self,
        queries: np.ndarray,
        seed_vertices: np.ndarray | None,
        threshold: float,
        hops: int,
    ) -> np.ndarray:
        """Search greedily from the medoid, then expand the frontier until no new vertices are in range."""
        query_ids = np.arange(len(queries))
        scores = np.full((len(queries), len(self.points)), -np.inf, np.float32)
        pending_scores = scores.copy()

        def visit(rows: np.ndarray, vertices: np.ndarray) -> None:
            unvisited = np.isinf(scores[rows, vertices])
            rows = rows[unvisited]
            vertices = vertices[unvisited]
            scores[rows, vertices] = pending_scores[rows, vertices] = cosines(
                queries, rows, self.points, vertices
            )

        visit(query_ids, np.full(len(queries), self.medoid))
        for _ in range(hops):
            best = pending_scores.argmax(axis=1)
            pending_scores[query_ids, best] = -np.inf
            positions, offsets = expand_ranges(self.bounds[best], self.bounds[best + 1])
            visit(np.repeat(query_ids, np.diff(offsets)), self.neighbours[positions])
        if seed_vertices is not None:
            visit(query_ids, seed_vertices)
        while (frontier := pending_scores >= threshold - _MARGIN).any():
            pending_scores[frontier] = -np.inf
            rows, vertices = np.flatnonzero(frontier.any(axis=1)), np.flatnonzero(
                frontier.any(axis=0)
            )
            edge_counts = frontier[np.ix_(rows, vertices)].astype(
                np.float32
            ) @ self.adjacent[vertices].astype(np.float32)
            row_idx, neighbors = np.nonzero(edge_counts)
            visit(rows[row_idx], neighbors)
        return scores
