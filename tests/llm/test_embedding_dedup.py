import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm.embedding_dedup import GraphSearchConfig, cluster_duplicate_embeddings
from barloom.llm.vector_balls import NO_BALL, BallCover
from barloom.llm.vector_graph import (
    build_graph,
    byte_codes,
    quantized_cosine_lower_bound,
    to_unit_vectors,
)
from barloom.llm.vector_index import GraphIndex
from barloom.llm.vector_shards import VectorPartitioner
from barloom.llm.vector_tiles import edges_by_home
from tests.llm.corpus import collect_by_id, find_connected_components


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return df.selectExpr("*", "1 AS point", "2 AS copies", "3 AS kept")


def generate_clustered_vectors(rng, spread):
    """Generate isolated vectors, small clusters, exact duplicates and one cluster with a third of all rows."""
    centroids = rng.normal(size=(900, 48))
    cluster_ids = np.concatenate(
        [np.arange(900), rng.integers(1, 120, 400), np.zeros(650, int)]
    )
    vectors = centroids[cluster_ids] + spread * rng.normal(size=(len(cluster_ids), 48))
    return rng.permutation(np.vstack([vectors, vectors[:30], vectors[-20:]])).astype(
        np.float32
    )


def exact_links(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_dense_clusters_have_full_recall_across_split_shards(spark, no_broadcasts):
    vectors = generate_clustered_vectors(np.random.default_rng(1), 0.05)
    adjacency = exact_links(vectors)
    result = collect_by_id(
        cluster_duplicate_embeddings(
            embeddings(spark, enumerate(vectors.tolist())),
            GraphSearchConfig(shard_rows=128),
        ),
        "vec_id",
    )
    assert [
        result[vec_id]["n_links"] for vec_id in range(len(vectors))
    ] == adjacency.sum(axis=1).tolist()
    assert {
        vec_id: row["component_id"] for vec_id, row in result.items()
    } == find_connected_components(result, zip(*np.nonzero(adjacency)))


@pytest.mark.parametrize("overlap", [4, 1])
def test_meets_recall_target_near_threshold_without_false_positives(spark, overlap):
    vectors = generate_clustered_vectors(np.random.default_rng(2), 0.31)
    exact_degrees = exact_links(vectors).sum(axis=1)
    config = GraphSearchConfig(shard_rows=128, overlap=overlap)
    result = collect_by_id(
        cluster_duplicate_embeddings(
            embeddings(spark, enumerate(vectors.tolist())), config
        ),
        "vec_id",
    )
    degrees = np.array([result[vec_id]["n_links"] for vec_id in range(len(vectors))])
    recall = min(
        degrees.sum() / exact_degrees.sum(),
        (degrees[exact_degrees > 0] / exact_degrees[exact_degrees > 0]).mean(),
    )
    assert (degrees <= exact_degrees).all() and recall >= 0.95
    assert result[0]["audited_recall"] == pytest.approx(recall, abs=0.02)


def make_rare_similar_pairs(spark):
    """Generate isolated vectors plus 100 pairs just above the threshold that are sampled last as probes."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    unsampled_ids = [
        row.id for row in spark.range(len(vectors)).orderBy(F.xxhash64("id")).tail(200)
    ]
    for left_id, right_id in zip(unsampled_ids[::2], unsampled_ids[1::2]):
        orthogonal = (
            vectors[right_id]
            - (vectors[right_id] @ vectors[left_id]) * vectors[left_id]
        )
        vectors[right_id] = 0.91 * vectors[left_id] + math.sqrt(
            1 - 0.91**2
        ) * orthogonal / np.linalg.norm(orthogonal)
    return vectors


def test_finds_similar_pairs_outside_probe_sample(spark):
    vectors = make_rare_similar_pairs(spark)
    exact_degrees = exact_links(vectors).sum(axis=1)
    config = GraphSearchConfig(shard_rows=128, overlap=1, audit_rows=256)
    result = collect_by_id(
        cluster_duplicate_embeddings(
            embeddings(spark, enumerate(vectors.tolist())), config
        ),
        "vec_id",
    )
    degrees = np.array([result[vec_id]["n_links"] for vec_id in range(len(vectors))])
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() / exact_degrees.sum() >= 0.95
    assert result[0]["audited_recall"] == pytest.approx(
        degrees.sum() / exact_degrees.sum(), abs=0.05
    )
    assert (
        len(result) == len(vectors)
        and sum(not row["kept"] for row in result.values()) == degrees.sum() / 2
    )


def test_falls_back_to_exact_search_when_recall_target_is_missed(spark, caplog):
    vectors = make_rare_similar_pairs(spark)
    adjacency = exact_links(vectors)
    config = GraphSearchConfig(shard_rows=128, overlap=1, attempts=1)
    result = collect_by_id(
        cluster_duplicate_embeddings(
            embeddings(spark, enumerate(vectors.tolist())), config
        ),
        "vec_id",
    )
    assert "all vectors are compared" in caplog.text
    assert [
        result[vec_id]["n_links"] for vec_id in range(len(vectors))
    ] == adjacency.sum(axis=1).tolist()
    assert {
        vec_id: row["component_id"] for vec_id, row in result.items()
    } == find_connected_components(result, zip(*np.nonzero(adjacency)))


@pytest.mark.parametrize("spread", [0.31, 0.25])
def test_widening_search_accumulates_links_without_double_counting(spark, spread):
    vectors = np.unique(
        generate_clustered_vectors(np.random.default_rng(5), spread), axis=0
    )
    sample = pa.array(np.random.default_rng(5).permutation(vectors).tolist())
    exact_degrees = exact_links(vectors).sum(axis=1)
    points_df = embeddings(spark, enumerate(vectors.tolist())).selectExpr(
        "vec_id AS point", "embedding", "1L AS copies"
    )
    index = GraphIndex(
        points_df, BallCover.around_crowds(sample, 0.9, crowd=64), 0.9, part_rows=128
    )
    recalls = []
    for links_df in islice(
        index.widening_links(VectorPartitioner.fit(sample, 36, 2, 0.9), hops=8), 3
    ):
        links_table = links_df.toArrow()
        degrees = np.bincount(links_table["point"], links_table["links"], len(vectors))
        assert (degrees <= exact_degrees).all()
        recalls.append(
            (degrees[exact_degrees > 0] / exact_degrees[exact_degrees > 0]).mean()
        )
    assert recalls[0] < recalls[1] <= recalls[2] and recalls[2] > 0.99


def test_routes_edge_to_every_partition_containing_both_endpoints():
    rng = np.random.default_rng(6)
    codes = byte_codes(pa.array(rng.normal(size=(60, 8)).tolist()))
    partitions = [
        [(0, 0), (int(rng.integers(1, 4)), int(rng.integers(2)))] for _ in codes
    ]
    partitions_array = pa.array(
        partitions, pa.list_(pa.struct({"shard": pa.int64(), "part": pa.int64()}))
    )
    rows = edges_by_home(
        pa.table({"point": np.arange(60), "code": codes, "homes": partitions_array})
    ).to_pylist()
    routed_edges = [
        ((row["shard"], row["part"]), row["points"][source], row["points"][target])
        for row in rows
        for source, target in zip(row["sources"], row["targets"])
    ]
    graph_edges = zip(*build_graph(to_unit_vectors(codes).astype(np.float32)))
    assert routed_edges == sorted(
        {
            (partition, *sorted((a, b)))
            for a, b in graph_edges
            for partition in partitions[a]
            if partition in partitions[b]
        }
    )


@pytest.mark.parametrize("length", [2, 64, 4096])
def test_quantization_does_not_cause_false_negatives(length):
    rng = np.random.default_rng(length)
    for _ in range(200):
        base_vector = rng.standard_cauchy(length)
        pair = pa.array(
            [base_vector.tolist(), (base_vector * rng.normal(1, 0.5, length)).tolist()]
        )
        (left, right), (left_quantized, right_quantized) = to_unit_vectors(
            pair
        ), to_unit_vectors(byte_codes(pair))
        assert left_quantized @ right_quantized >= quantized_cosine_lower_bound(
            byte_codes(pair), np.clip(left @ right, -1, 1)
        )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
    ]
    result = collect_by_id(
        cluster_duplicate_embeddings(embeddings(spark, rows)), "vec_id"
    )
    assert [result[vec_id]["component_id"] for vec_id in (1, 2, 3)] == [1, 1, 3]


def test_ball_cover_captures_dense_cluster_without_pairwise_search():
    vectors = generate_clustered_vectors(np.random.default_rng(3), 0.05)
    arrow_vectors = pa.array(vectors.tolist())
    in_ball = (
        BallCover.around_crowds(arrow_vectors[:500], 0.9, crowd=30)
        .assign(arrow_vectors)
        .to_numpy()
        != NO_BALL
    )
    assert (
        in_ball.sum() > 650
        and (exact_links(vectors[in_ball]).sum(axis=1) == in_ball.sum() - 1).all()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [3e38, 1e37]),
        (4, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = embeddings(
        spark,
        [
            *rows,
            (5, [1.0, 0.0, 0.0]),
            (6, [2.0, 0.1, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result_df = cluster_duplicate_embeddings(embeddings_df)
    actual = {
        vec_id: (row["n_links"], row["component_id"], row["kept"])
        for vec_id, row in collect_by_id(result_df, "vec_id").items()
    }
    expected_linked = {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        5: (1, 5, True),
        6: (1, 5, False),
    }
    assert actual == expected_linked | {
        vec_id: (0, vec_id, True) for vec_id in (None, 4, *range(10, 18))
    }
    assert result_df.count() == embeddings_df.count()
    assert cluster_duplicate_embeddings(embeddings_df.limit(0)).count() == 0
