"""Per-task logic for the graph index: build a partition's edges, search a tile, or verify its candidate pairs.

A *tile* is a pair of partitions within a shard: the query side (`asking`) and the index side (`answering`).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    lengths_to_offsets,
    label_connected_components,
    list_lengths,
    lists_by_row,
)
from barloom.llm.vector_balls import NO_BALL
from barloom.llm.vector_graph import (
    ShardGraph,
    build_graph,
    cosines,
    quantized_cosine_lower_bound,
    to_scaled_matrix,
    to_unit_vectors,
)

EDGES_SCHEMA = "shard long, part long, points array<long>, sources array<short>, targets array<short>"
CANDIDATES_SCHEMA = (
    "shard long, asking long, answering long, point long, partners binary"
)
LINKS_SCHEMA = "point long, links long, root long"
TILE_KEY = ("shard", "asking", "answering")


def edges_by_home(part: pa.Table) -> pa.Table:
    """Build the partition's graph and group its edges by home partition.

    Returns one row per entry of `homes` that contains both endpoints of an edge. Endpoints are indices into `points`.
    """
    part = part.sort_by("point").combine_chunks()
    ids = part["point"].to_numpy()
    num_points = len(part)
    lower, higher = np.sort(
        build_graph(to_unit_vectors(part["code"].combine_chunks()).astype(np.float32)),
        axis=0,
    )
    endpoints = np.stack(np.divmod(np.unique(lower * num_points + higher), num_points))

    home_keys = np.stack(
        [
            field.to_numpy()
            for field in part["homes"].combine_chunks().flatten().flatten()
        ],
        axis=1,
    )
    homes, home_indices = np.unique(home_keys, axis=0, return_inverse=True)
    source_homes, target_homes = home_indices.reshape(num_points, -1)[endpoints]
    edge_idx, home_pos, _ = np.nonzero(
        source_homes[:, :, None] == target_homes[:, None, :]
    )
    order = np.argsort(source_homes[edge_idx, home_pos], kind="stable")
    home = source_homes[edge_idx, home_pos][order]
    endpoints = endpoints[:, edge_idx[order]]

    vertex_keys = np.unique(home * num_points + endpoints)
    sources, targets = (
        np.searchsorted(vertex_keys, home * num_points + endpoints)
        - np.searchsorted(vertex_keys, home * num_points)
    ).astype("i2")
    columns = {
        "shard": homes[:, 0],
        "part": homes[:, 1],
        "points": lists_by_row(
            ids[vertex_keys % num_points], vertex_keys // num_points, len(homes)
        ),
        "sources": lists_by_row(sources, home, len(homes)),
        "targets": lists_by_row(targets, home, len(homes)),
    }
    return pa.table(columns).take(np.unique(home))


def merge_partition_graphs(
    ids: np.ndarray, points: np.ndarray, edges: pa.Table
) -> ShardGraph:
    """Merge the edges that all partitions built between the given points into one graph. `ids` must be sorted."""
    point_lists, *endpoints = (
        edges[name].combine_chunks() for name in ("points", "sources", "targets")
    )
    vertices = np.searchsorted(ids, point_lists.flatten().to_numpy())
    row_start = np.repeat(
        lengths_to_offsets(list_lengths(point_lists))[:-1], list_lengths(endpoints[0])
    )
    return ShardGraph(
        points,
        *(
            vertices[row_start + endpoint.flatten().to_numpy()]
            for endpoint in endpoints
        ),
    )


@dataclass(frozen=True)
class TileSearch:
    """Cosine similarity search within a tile.

    A vector's home shards are the first `overlap` of its `shards`. If `hops` is None, the search is brute force.
    """

    threshold: float
    overlap: int
    hops: int | None

    def candidates(self, key: tuple, tile: pa.Table, edges: pa.Table) -> pa.Table:
        """Find candidate points from their quantized codes, each with a `partners` bitmap over all the candidates."""
        shard, query_part, index_part = key_values = [value.as_py() for value in key]
        tile = tile.sort_by("point").combine_chunks()
        ids = tile["point"].to_numpy()
        ball = tile["ball"].to_numpy()
        pairs = self._near_pairs(tile, query_part, index_part, edges)
        pairs = pairs[
            :, (ball[pairs[0]] != ball[pairs[1]]) | (ball[pairs[0]] == NO_BALL)
        ]
        shards = (
            tile["shards"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        pairs = self._first_met_in(shard, shards, pairs)

        candidate_idx = np.flatnonzero(np.bincount(pairs.ravel()))
        adjacency = np.zeros((len(candidate_idx), len(candidate_idx)), bool)
        adjacency[tuple(np.searchsorted(candidate_idx, pairs))] = True
        partners = pa.array(
            [row.tobytes() for row in np.packbits(adjacency, axis=1)], pa.binary()
        )
        key_columns = {
            name: np.full(len(candidate_idx), value)
            for name, value in zip(TILE_KEY, key_values)
        }
        return pa.table(
            {**key_columns, "point": ids[candidate_idx], "partners": partners}
        )

    def verified(self, tile: pa.Table) -> pa.Table:
        """Verify candidates against their full embeddings and return each linked point's link count and component root."""
        tile = tile.sort_by("point").combine_chunks()
        ids = tile["point"].to_numpy()
        copies = tile["copies"].to_numpy()
        bitmaps = np.frombuffer(
            b"".join(tile["partners"].to_pylist()), np.uint8
        ).reshape(len(ids), -1)
        left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
        vectors = to_scaled_matrix(tile["embedding"].combine_chunks())
        norms = np.linalg.norm(vectors, axis=1)
        is_match = (
            cosines(vectors, left, vectors, right) / (norms[left] * norms[right])
            >= self.threshold
        )
        left, right = left[is_match], right[is_match]
        link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        both_have_copies = (copies[left] > 0) & (copies[right] > 0)
        roots = ids[
            label_connected_components(
                left[both_have_copies], right[both_have_copies], len(ids)
            )
        ]
        return pa.table(
            {"point": ids, "links": link_counts.astype(np.int64), "root": roots}
        ).filter(link_counts > 0)

    def _near_pairs(
        self, tile: pa.Table, query_part: int, index_part: int, edges: pa.Table
    ) -> np.ndarray:
        queries, vertices = (
            np.flatnonzero(tile["part"].to_numpy() == part)
            for part in (query_part, index_part)
        )
        if not len(queries) or not len(vertices):
            return np.zeros((2, 0), np.int64)
        codes = tile["code"].combine_chunks()
        points = to_unit_vectors(codes)
        min_cosine = quantized_cosine_lower_bound(codes, self.threshold)
        self_idx = np.arange(len(queries)) if query_part == index_part else None
        if self.hops is None:
            matches = points[queries] @ points[vertices].T >= min_cosine
        else:
            graph = merge_partition_graphs(
                tile["point"].to_numpy()[vertices], points[vertices], edges
            )
            matches = graph.within(points[queries], self_idx, min_cosine, self.hops)
        query_idx, vertex_idx = np.nonzero(
            matches if self_idx is None else np.triu(matches | matches.T, 1)
        )
        return np.stack([queries[query_idx], vertices[vertex_idx]])

    def _first_met_in(
        self, shard: int, shards: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Deduplicate pairs across shards by keeping only those assigned to `shard`.

        A pair occurs in every home shard of one vector that the other also lists. It is assigned to the shard that
        minimises the larger of its two list positions, with ties broken by the lowest shard id.
        """
        rank = (shards == shard).argmax(axis=1)
        for left_rank, right_rank in product(range(shards.shape[1]), repeat=2):
            if min(left_rank, right_rank) < self.overlap:
                other_shard = shards[pairs[0], left_rank]
                has_priority = max(left_rank, right_rank) + (
                    other_shard >= shard
                ) <= rank[pairs].max(axis=0)
                pairs = pairs[
                    :, ~(has_priority & (other_shard == shards[pairs[1], right_rank]))
                ]
        return pairs
