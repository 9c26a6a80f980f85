"""Connected components using large-star/small-star (Kiveris et al. 2014), which needs few iterations even for long chains."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.workers import (
    to_record_batches,
    pickle_module_by_value,
    iter_tuples,
)
from barloom.sources.scratch import materialize, materialize_with_cleanup

# Maximum number of edges a task holds in memory during local contraction.
_LOCAL_EDGES = 1_000_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with the minimum node of its component as `root`. Self-loops are ignored."""
    links = edges.where(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract(links))


def _contract(links: DataFrame) -> DataFrame:
    links = _contract_within_partitions(links)
    while not _is_star_forest(links):
        links = _contract_within_partitions(_small_star(_large_star(links)))
    return links.unionByName(links.selectExpr("root AS node", "root").distinct())


def _min_root_per_node(links: DataFrame) -> DataFrame:
    """Materialize each node's minimum root, as Spark can't split a skewed join if either side ends in an aggregate."""
    return materialize(links.groupBy("node").agg(F.min("root").alias("_least")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node to the minimum neighbour of each of its smaller neighbours."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    updated_links = links.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(_least, root) AS root"
    )
    return materialize(updated_links.distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the minimum among them."""
    joined_df = links.join(_min_root_per_node(links), "node")
    return joined_df.selectExpr(
        "IF(root = _least, node, root) AS node", "_least AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (vertex, points_up)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("points_up").alias("roots"), F.count("*").alias("ends")
    )
    return degrees.where("roots > 0 AND ends > 1").isEmpty()


def _contract_within_partitions(links: DataFrame) -> DataFrame:
    """Contract the edges in each partition to one star per local component, using union-find.

    Larger partitions save more global iterations, so the edges are coalesced up to the in-memory limit first.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_tuples(batches)
        while chunk := list(islice(edges, _LOCAL_EDGES)):
            yield from to_record_batches(_union_find(chunk), ["node", "root"])

    links = materialize(links)
    return materialize(
        links.coalesce(links.count() // _LOCAL_EDGES + 1).mapInArrow(
            contract_partition, links.schema
        )
    )


def _union_find(edges: Iterable[tuple]) -> list[tuple]:
    parents: dict = {}

    def find_root(node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return [(node, find_root(node)) for node in parents]


pickle_module_by_value(__name__)
