"""Partition vectors into overlapping shards. Each half is clustered separately, so k centroids give k * k shards."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import expand_runs, list_lengths, to_list_array

_KMEANS_ITERATIONS = 8
# Number of vector-centroid pairs compared per batch.
_PAIRS = 1 << 22


@dataclass(frozen=True)
class VectorPartitioner:
    halves: tuple[np.ndarray, np.ndarray]
    overlap: int

    @classmethod
    def fit(
        cls, sample: pa.ListArray, n_shards: int, overlap: int, threshold: float
    ) -> VectorPartitioner:
        """Fit k-means centroids for each half of the sampled vectors.

        Centroids as close together as the halves of linked vectors are pruned to avoid splitting a dense cluster.
        """
        dim = max(2, int(np.median(list_lengths(sample))))
        n_centroids = int(min(np.ceil(np.sqrt(n_shards)), len(sample)))
        halves = np.array_split(_normalize_to_width(sample, dim), 2, axis=1)
        first, second = (
            _prune_close_centroids(_k_means(half, n_centroids), 1 - threshold)
            for half in halves
        )
        return cls((first, second), min(overlap, len(first) * len(second)))

    @classmethod
    def single(cls) -> VectorPartitioner:
        """Return a partitioner that assigns all vectors of the same dimension to one shard."""
        return cls((np.zeros((1, 1)), np.zeros((1, 1))), 1)

    def widened(self, factor: int) -> VectorPartitioner:
        """Return a copy with `overlap` multiplied by `factor`, capped at the number of shards."""
        return VectorPartitioner(
            self.halves,
            min(factor * self.overlap, len(self.halves[0]) * len(self.halves[1])),
        )

    def assign(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return the `overlap` nearest shards of each vector. Vectors of different dimensions never share a shard."""
        batch_size = _PAIRS // max(map(len, self.halves)) + 1
        return pa.concat_arrays(
            [
                self._nearest(vectors[i : i + batch_size])
                for i in range(0, len(vectors), batch_size)
            ]
        )

    def _nearest(self, vectors: pa.ListArray) -> pa.ListArray:
        n_first, n_second = map(len, self.halves)
        subvectors = np.array_split(
            _normalize_to_width(vectors, sum(half.shape[1] for half in self.halves)),
            2,
            axis=1,
        )
        half_scores = [
            _centroid_scores(points, centroids)
            for points, centroids in zip(subvectors, self.halves)
        ]
        nearest = [
            np.argsort(-scores, axis=1, kind="stable")[:, : self.overlap]
            for scores in half_scores
        ]
        first, second = (
            np.take_along_axis(scores, top_idx, axis=1)
            for scores, top_idx in zip(half_scores, nearest)
        )
        cell_ids = (nearest[0][:, :, None] * n_second + nearest[1][:, None, :]).reshape(
            len(vectors), -1
        )
        order = np.argsort(
            -(first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1),
            axis=1,
            kind="stable",
        )
        shards = np.take_along_axis(cell_ids, order[:, : self.overlap], axis=1)
        shards += n_first * n_second * list_lengths(vectors).astype(np.int64)[:, None]
        return to_list_array(shards.ravel(), self.overlap * np.arange(len(vectors) + 1))


def _normalize_to_width(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return unit vectors of dimension `width`. Rare size mismatches are zero-padded or summed modulo `width`."""
    rows, columns = expand_runs(list_lengths(vectors))
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), np.flatnonzero(columns == 0))[rows]
    matrix = np.bincount(
        rows * width + columns % width, values, len(vectors) * width
    ).reshape(-1, width)
    return (
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first `k` points. Assumes the points are in random order."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(points, len(points) * k // _PAIRS + 1)
        labels = np.concatenate(
            [_centroid_scores(batch, centroids).argmax(axis=1) for batch in batches]
        )
        sizes = np.bincount(labels, minlength=k)
        sums = np.stack([np.bincount(labels, column, k) for column in points.T], axis=1)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _prune_close_centroids(
    centroids: np.ndarray, min_squared_distance: float
) -> np.ndarray:
    keep = np.zeros(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        keep[i] = (
            ((centroids[keep] - centroid) ** 2).sum(axis=1) > min_squared_distance
        ).all()
    return centroids[keep]
