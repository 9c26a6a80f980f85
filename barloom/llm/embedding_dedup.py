"""Cluster near-duplicate vectors using a robust-pruned flat graph, verifying matches in double precision.

Identical vectors are deduplicated first. The rest are added to a `GraphIndex`, which searches each vector's shards
from their medoids. Recall is measured against brute force; while it is low, links are kept and more shards searched.
If links are too rare to appear in a sample, recall is measured on synthetic neighbours just above the threshold.
If no attempt reaches the target recall, the search falls back to an exact, tiled all-pairs comparison.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import list_lengths, to_list_array
from barloom.llm.frames import (
    broadcast_if_small,
    configure_for_text,
    materialize_lookup,
    share,
)
from barloom.llm.vector_balls import NO_BALL, BallCover
from barloom.llm.vector_graph import to_unit_vectors
from barloom.llm.vector_index import GraphIndex
from barloom.llm.vector_shards import VectorPartitioner
from barloom.operators.components import connected_components
from barloom.sources.scratch import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

_VALID_EMBEDDING_FILTER = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf'))"""
_AUDIT_BLOCK_ROWS = 1024
_MIN_LINKED_PROBES = 100
_SYNTHETIC_NEIGHBOUR_SCHEMA = "point long, embedding array<float>"


@dataclass(frozen=True)
class GraphSearchConfig:
    """Shard centroids are fitted on at most `sample_values` values, and recall is audited on `audit_rows` vectors.

    If `attempts` graph searches miss the target recall, an exact search runs, which is quadratic in the vector count.
    """

    threshold: float = 0.9
    shard_rows: int = 768
    overlap: int = 4
    hops: int = 8
    sample_values: int = 4_000_000
    audit_rows: int = 2048
    target_recall: float = 0.95
    attempts: int = 3


def cluster_duplicate_embeddings(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, a `kept` flag and the run's overall `audited_recall` for each row.

    Vectors are linked if their cosine similarity is at least the threshold; a component's id is its smallest `vec_id`.
    Null, empty and zero vectors, and those containing a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. A row with a null id is kept and has a null component. Rows sharing an id count as
    one vector, the maximum of their valid embeddings. Other columns are ignored, and empty input returns no rows.
    """
    spark = configure_for_text(embeddings.sparkSession)
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return materialize_with_cleanup(spark, lambda: _assign_clusters(df, config))


def _assign_clusters(df: DataFrame, config: GraphSearchConfig) -> DataFrame:
    vectors = materialize(df.where(_VALID_EMBEDDING_FILTER))
    if not vectors.groupBy("vec_id").count().where("count > 1").isEmpty():
        vectors = materialize(
            vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        )
    points = materialize(
        vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("point"), F.count("*").alias("copies")
        )
    )
    links, recall = _find_audited_links(points, config)

    duplicates = broadcast_if_small(points.where("copies > 1"), 8 * F.size("embedding"))
    members = vectors.join(duplicates, "embedding", "left").selectExpr(
        "vec_id", "coalesce(point, vec_id) AS point", "coalesce(copies, 1) AS copies"
    )
    link_counts = materialize_lookup(
        links.groupBy("point").agg(F.sum("links").alias("links"))
    )
    labels = broadcast_if_small(
        connected_components(links, "point", "root").toDF("point", "root")
    )
    clusters = members.join(link_counts, "point", "left").join(labels, "point", "left")
    component_expr = "coalesce(root, point, vec_id)"
    return (
        df.select("vec_id")
        .join(clusters, "vec_id", "left")
        .select(
            "vec_id",
            F.expr("coalesce(links, 0) + coalesce(copies, 1) - 1").alias("n_links"),
            F.expr(component_expr).alias("component_id"),
            F.expr(f"vec_id <=> {component_expr}").alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
    )


def _find_audited_links(
    points: DataFrame, config: GraphSearchConfig
) -> tuple[DataFrame, float]:
    point_count, max_dim = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not point_count:
        return points.selectExpr("point", "copies AS links", "point AS root"), 1.0
    shuffled = points.select("point", "embedding").orderBy(F.xxhash64("point"), "point")
    sample = (
        shuffled.limit(config.sample_values // max_dim + 1).toArrow().combine_chunks()
    )
    probes = sample[: config.audit_rows]
    density_threshold = config.shard_rows * len(probes) / point_count
    balls = BallCover.around_crowds(
        probes["embedding"].combine_chunks(), config.threshold, density_threshold
    )
    search_points, audits = _build_recall_audits(
        points, point_count, sample, balls, config
    )
    shard_count = point_count * config.overlap // config.shard_rows + 1
    partitioner = VectorPartitioner.fit(
        sample["embedding"].combine_chunks(),
        shard_count,
        config.overlap,
        config.threshold,
    )
    index = GraphIndex(search_points, balls, config.threshold, 2 * config.shard_rows)
    for links in islice(
        index.widening_links(partitioner, config.hops), config.attempts
    ):
        recall = min(_compute_recall(links, exact_counts) for exact_counts in audits)
        if recall >= config.target_recall:
            return links, recall
    log.warning(
        "the graph searches missed the target recall, so all vectors are compared"
    )
    return index.exact_links(), 1.0


def _build_recall_audits(
    points: DataFrame,
    point_count: int,
    sample: pa.Table,
    balls: BallCover,
    config: GraphSearchConfig,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points to search and exact link counts per probe group: covered by a ball, uncovered and synthetic.

    Synthetic neighbours are added if few uncovered probes have links, unless every uncovered point is already a probe.
    """
    is_uncovered = _is_outside_balls(balls, sample)
    covered = sample[: config.audit_rows].filter(~is_uncovered[: config.audit_rows])
    uncovered = sample.filter(is_uncovered)[: config.audit_rows]
    exact_counts = _count_exact_links(
        points,
        pa.concat_tables([covered, uncovered]).combine_chunks(),
        config.threshold,
    )
    in_ball = F.col("point").isin(covered["point"].to_pylist())
    audits = [
        exact_counts.where(~in_ball),
        *([exact_counts.where(in_ball)] if len(covered) else []),
    ]
    all_probed = len(sample) == point_count and len(uncovered) == is_uncovered.sum()
    if all_probed or not len(uncovered) or audits[0].count() >= _MIN_LINKED_PROBES:
        return points, audits

    neighbours = _generate_synthetic_neighbours(
        uncovered.combine_chunks(), config.threshold
    )
    candidates = points.sparkSession.createDataFrame(
        neighbours.filter(_is_outside_balls(balls, neighbours)),
        _SYNTHETIC_NEIGHBOUR_SCHEMA,
    )
    synthetic_points = materialize(
        candidates.join(points.select("point"), "point", "left_anti")
    )
    if len(probes := synthetic_points.toArrow().combine_chunks()):
        audits.append(_count_exact_links(points, probes, config.threshold))
    # With `copies` set to 0, synthetic points act as queries without affecting other link counts or cluster membership.
    return points.unionByName(synthetic_points.withColumn("copies", F.lit(0))), audits


def _is_outside_balls(balls: BallCover, points: pa.Table) -> np.ndarray:
    return balls.assign(points["embedding"].combine_chunks()).to_numpy() == NO_BALL


def _generate_synthetic_neighbours(probes: pa.Table, threshold: float) -> pa.Table:
    """Generate one vector per probe, with a random id and direction and cosine similarity just above the threshold."""
    rng = np.random.default_rng(0)
    cosine = threshold + (1 - threshold) / 10
    neighbours = []
    for dim, (_, unit_vectors) in _group_by_dimension(probes.to_batches()[0]).items():
        orthogonal = rng.normal(size=unit_vectors.shape)
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30
        )
        values = (cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal).astype(
            np.float32
        )
        neighbours.append(
            to_list_array(values.ravel(), dim * np.arange(len(unit_vectors) + 1))
        )
    return pa.table(
        {
            "point": rng.integers(1 << 62, size=len(probes)),
            "embedding": pa.concat_arrays(neighbours),
        }
    )


def _count_exact_links(
    points: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Compute each probe's `exact` link count by blockwise comparison with all points, omitting unlinked probes."""
    probes_bc = share(points.sparkSession, _group_by_dimension(probes.to_batches()[0]))

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {
            dim: np.zeros(len(ids), np.int64)
            for dim, (ids, _) in probes_bc.value.items()
        }
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_ROWS):
                block = batch[start : start + _AUDIT_BLOCK_ROWS]
                copies = block["copies"].to_numpy()
                dims = list_lengths(block["embedding"])
                for dim, (ids, block_vectors) in _group_by_dimension(block).items():
                    if dim in totals:
                        probe_ids, probe_vectors = probes_bc.value[dim]
                        probe_indices, point_indices = np.nonzero(
                            (probe_vectors @ block_vectors.T >= threshold)
                            & (probe_ids[:, None] != ids)
                        )
                        np.add.at(
                            totals[dim],
                            probe_indices,
                            copies[dims == dim][point_indices],
                        )
        for dim, total in totals.items():
            yield pa.record_batch(
                {"point": probes_bc.value[dim][0], "links": total}
            ).filter(pa.array(total > 0))

    partial_counts = points.mapInArrow(count_partition_links, "point long, links long")
    return materialize(
        partial_counts.groupBy("point").agg(F.sum("links").alias("exact"))
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    dims = list_lengths(batch["embedding"])
    groups = {
        dim: batch.filter(pa.array(dims == dim)) for dim in np.unique(dims).tolist()
    }
    return {
        dim: (group["point"].to_numpy(), to_unit_vectors(group["embedding"]))
        for dim, group in groups.items()
    }


def _compute_recall(links: DataFrame, exact_counts: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged recall over the probes, so large clusters can't mask misses."""
    probe_counts = (
        links.join(F.broadcast(exact_counts), "point", "left_semi")
        .groupBy("point")
        .agg(F.sum("links").alias("links"))
    )
    joined = exact_counts.join(probe_counts, "point", "left").fillna(0)
    recall_expr = "least(sum(links) / sum(exact), avg(links / exact))"
    return min(joined.selectExpr(f"coalesce({recall_expr}, 1D)").first()[0], 1.0)
