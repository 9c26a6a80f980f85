"""Test sharding against a brute-force search over all split points."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.minimax_cuts import BoundaryIndex, find_shard_starts
from barloom.llm.sharding import assign_shards, write_shards
from tests.build import create_df
from tests.compare import to_records
from tests.llm.corpus import assert_columns_preserved, documents


def brute_force_minimax_load(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def minimize_max_load(num_groups: int, num_partitions: int) -> int:
        if num_partitions == 1:
            return prefix_sums[num_groups]
        return min(
            max(
                minimize_max_load(split, num_partitions - 1),
                prefix_sums[num_groups] - prefix_sums[split],
            )
            for split in range(num_groups + 1)
        )

    return minimize_max_load(len(sizes), num_shards)


def build_outline(spark, sizes: list[int], detail_bits: int) -> BoundaryIndex:
    return BoundaryIndex(
        create_df(spark, "end long", [(end,) for end in accumulate(sizes)]).coalesce(1),
        detail_bits,
    )


def assert_is_minimax(rows: list[dict], num_shards: int) -> Counter:
    """Assert contiguous slots, co-located duplicates and a minimal max load for this order. Return shard loads."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        slots = [row["slot"] for row in shard_rows]
        assert slots == list(range(len(slots))) and 0 <= shard < num_shards
    groups = [
        (key, len(list(group_rows)))
        for key, group_rows in groupby(
            rows, lambda row: (row["shard"], row["text"] or "")
        )
    ]
    assert len(groups) == len({row["text"] or "" for row in rows})
    loads = Counter()
    sizes = [(len(text.encode()) + 1) * row_count for (_, text), row_count in groups]
    for ((shard, _), _), size in zip(groups, sizes):
        loads[shard] += size
    assert max(loads.values()) == brute_force_minimax_load(sizes, num_shards)
    return loads


@pytest.mark.parametrize("seed", range(6))
def test_coarse_boundary_index_finds_optimal_split_points(spark, seed):
    rng = random.Random(seed)
    sizes = [
        int(rng.paretovariate(0.9) * 5) for _ in range([1, 3, 40, 200, 200, 300][seed])
    ]
    num_shards = [4, 7, 1, 5, 9, 3][seed]
    bounds = [
        *find_shard_starts(build_outline(spark, sizes, detail_bits=4), num_shards),
        sum(sizes),
    ]
    assert (
        len(bounds) == num_shards + 1
        and bounds == sorted(bounds)
        and {*bounds} <= {0, *accumulate(sizes)}
    )
    assert max(
        end - start for start, end in pairwise(bounds)
    ) == brute_force_minimax_load(sizes, num_shards)


def test_collects_only_boundaries_near_split_points(spark):
    boundary_index = BoundaryIndex(
        spark.range(1, 2_000_001).selectExpr("1000 * id + pmod(hash(id), 999) AS end"),
        detail_bits=10,
    )
    loads = [
        end - start
        for start, end in pairwise(
            [*find_shard_starts(boundary_index, 16), boundary_index.total]
        )
    ]
    assert max(loads) - min(loads) < 4000 and len(boundary_index.stretches) < 10_000


def test_distributes_spare_capacity_evenly_across_shards(spark):
    bounds = [
        *find_shard_starts(build_outline(spark, [5] * 161, detail_bits=14), 16),
        805,
    ]
    assert {end - start for start, end in pairwise(bounds)} == {50, 55}


def test_handles_edge_case_rows_and_skewed_group(spark, tiny_slices):
    rng = random.Random(7)
    texts = ["é" * rng.randint(1, 30) + str(i) for i in range(300)] + [
        None,
        "",
        None,
        "x" * 700,
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (None, "no id"),
            *[(5, "a text that is copied very often")] * 200,
        ],
    )
    sharded_df = assign_shards(
        docs_df.withColumns({"Shard": F.lit("old"), "end.of row": F.lit(1)}), 8
    )
    assert_columns_preserved(sharded_df.drop("shard", "slot", "end.of row"), docs_df)
    assert sharded_df.count() == docs_df.count() and "end.of row" in sharded_df.columns
    loads = assert_is_minimax(to_records(sharded_df), 8)
    assert len(loads) == 8 and max(loads.values()) == 200 * 33


def test_supports_custom_group_and_size_expressions(spark):
    docs_df = documents(spark, ["a"] * 6)
    sharded_df = assign_shards(
        docs_df,
        3,
        group=F.col("doc_id"),
        size=F.expr("array(9, 1, NULL, 7, 4, 4)[INT(doc_id)]"),
    )
    assert [row.shard for row in sharded_df.orderBy("doc_id").collect()] == [
        0,
        1,
        1,
        1,
        2,
        2,
    ]


def test_handles_empty_input_and_fewer_groups_than_shards(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    assert_is_minimax(
        to_records(assign_shards(documents(spark, ["a", "b" * 3_000_000, "a"]))), 16
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [f"text {i % 90}" for i in range(120)]),
        str(tmp_path / "shards"),
        4,
    )
    assert (
        len(
            assert_is_minimax(
                to_records(spark.read.parquet(str(tmp_path / "shards"))), 4
            )
        )
        == 4
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_builds_manifest_for_sample_corpus(spark, sample_corpus):
    texts_by_id = dict(
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = [
        row | {"text": texts_by_id[row["doc_id"]]}
        for row in to_records(queries.shard_manifest(spark, sample_corpus))
    ]
    assert len(rows) == len(texts_by_id) and len(assert_is_minimax(rows, 16)) == 16
    for row in rows:
        text_bytes = row["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
        )
