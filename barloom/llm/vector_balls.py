"""Ball cover for large clusters of near-duplicate vectors, which need no pairwise similarity search.

Two vectors that are each within half the threshold angle of a centroid are within that angle of each other.
All members of such a ball are therefore neighbours, so a count replaces a quadratic number of comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import list_lengths
from barloom.llm.vector_graph import to_unit_vectors

NO_BALL = -1


@dataclass(frozen=True)
class BallCover:
    centres: np.ndarray
    least_cosine: float

    @classmethod
    def around_crowds(
        cls, sample: pa.ListArray, threshold: float, crowd: float
    ) -> BallCover:
        """Build a cover with one ball per dense cluster of more than `crowd` sampled vectors (at least two)."""
        min_cosine = np.sqrt((1 + threshold) / 2) + 1e-9
        lengths = list_lengths(sample)
        unit_vectors = to_unit_vectors(
            sample.filter(lengths == np.bincount(lengths).argmax())
        )
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        centroids = []
        neighbour_counts = adjacency.sum(axis=1)
        while neighbour_counts.max() > max(crowd, 1):
            member_mask = adjacency[neighbour_counts.argmax()].copy()
            centroids.append(unit_vectors[member_mask].sum(axis=0))
            neighbour_counts -= adjacency[:, member_mask].sum(axis=1)
            adjacency[:, member_mask], neighbour_counts[member_mask] = False, 0
        centroids = np.reshape(centroids, (len(centroids), unit_vectors.shape[1]))
        return cls(
            centroids / np.linalg.norm(centroids, axis=1, keepdims=True), min_cosine
        )

    def assign(self, vectors: pa.ListArray) -> pa.Array:
        ball_ids = np.full(len(vectors), NO_BALL)
        matches_dimension = list_lengths(vectors) == self.centres.shape[1]
        if len(self.centres) and matches_dimension.any():
            cosines = (
                to_unit_vectors(vectors.filter(matches_dimension)) @ self.centres.T
            )
            ball_ids[matches_dimension] = np.where(
                cosines.max(axis=1) >= self.least_cosine,
                cosines.argmax(axis=1),
                NO_BALL,
            )
        return pa.array(ball_ids)
