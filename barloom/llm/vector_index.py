"""A single-layer graph index over overlapping cluster shards, built once and probed in progressively more shards.

Each vector is indexed in a few home shards, where it is a *host*. Each shard builds a graph and replicates every edge
to all shards containing both endpoints, which merges their adjacency lists. The first search matches hosts within each
shard. Later searches send vectors as queries (*guests*) to their next nearest shards only, and find only new pairs.

Building and searching shuffle int8-quantized vectors. Full vectors are shuffled only to verify candidates, and tasks
return counts and spanning links rather than all pairs. An oversized shard is split into parts that are compared
pairwise; only comparisons within its largest ball are skipped, since those members are known to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import to_struct_array
from barloom.llm.frames import make_block_udf, materialize_lookup, share
from barloom.llm.vector_balls import NO_BALL, BallCover
from barloom.llm.vector_graph import byte_codes
from barloom.llm.vector_shards import VectorPartitioner
from barloom.llm.vector_tiles import (
    CANDIDATES_SCHEMA,
    EDGES_SCHEMA,
    LINKS_SCHEMA,
    TILE_KEY,
    TileSearch,
    edges_by_home,
)
from barloom.sources.scratch import materialize

# Edge endpoints are stored as two-byte indices local to their part.
MAX_PART_ROWS = 1 << 14


@dataclass(frozen=True)
class GraphIndex:
    """Index over `points`, a materialized table with a unique `point`, its `embedding` and its number of `copies`.

    Results have a `point`, its number of `links` and a linked `root`, with one row for each tile or ball in which the
    point has links.
    """

    points: DataFrame
    balls: BallCover
    threshold: float
    part_rows: int

    def __post_init__(self):
        if not 0 < self.part_rows <= MAX_PART_ROWS:
            raise ValueError(
                f"a part of a shard must hold between 1 and {MAX_PART_ROWS} rows"
            )

    def widening_links(
        self, partitioner: VectorPartitioner, hops: int
    ) -> Iterator[DataFrame]:
        """Yield the cumulative links after each search round, until every vector has probed every shard."""
        assignments = self._placed(partitioner)
        overlap = partitioner.overlap
        hosts, plans = self._in_parts(assignments, overlap, overlap)
        edges = _build_partition_edges(assignments, hosts)
        links = self._links(
            hosts, edges, plans, TileSearch(self.threshold, overlap, hops)
        )
        links = materialize(links.union(_link_within_balls(assignments)))
        yield links
        while (
            next_partitioner := partitioner.widened(3)
        ).overlap > partitioner.overlap:
            assignments = _append_shards(assignments, next_partitioner)
            hops = 2 * hops
            parts_df, plans = self._in_parts(assignments, overlap, partitioner.overlap)
            new_links = self._links(
                parts_df,
                edges,
                plans,
                TileSearch(self.threshold, overlap, hops),
                has_guests=True,
            )
            links = links.union(materialize(new_links))
            partitioner = next_partitioner
            yield links

    def exact_links(self) -> DataFrame:
        """Find all links by brute-force comparison of every pair of parts. Quadratic in the number of points."""
        assignments = self._placed(VectorPartitioner.single())
        hosts, plans = self._in_parts(assignments, 1, 1)
        empty_edges = self.points.sparkSession.createDataFrame([], EDGES_SCHEMA)
        links = self._links(
            hosts, empty_edges, plans, TileSearch(self.threshold, 1, None)
        )
        return materialize(links.union(_link_within_balls(assignments)))

    def _placed(self, partitioner: VectorPartitioner) -> DataFrame:
        spark = self.points.sparkSession
        shared_fns = share(
            spark,
            {
                "shards": partitioner.assign,
                "ball": self.balls.assign,
                "code": byte_codes,
            },
        )

        def assign(vectors: pa.ListArray) -> pa.StructArray:
            return to_struct_array(
                **{name: fn(vectors) for name, fn in shared_fns.value.items()}
            )

        assignment = make_block_udf(
            spark, assign, "shards array<long>, ball long, code array<byte>"
        )("embedding")
        return materialize(
            self.points.withColumn("place", assignment).select(
                "point", "copies", "place.*"
            )
        )

    def _in_parts(
        self, assignments: DataFrame, overlap: int, n_probed: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each point's `part` in its home shards and in those after the first `n_probed`, plus the shard plans.

        A plan holds part counts for `hosts` and `guests`. Parts outside the largest ball (`loose`) are numbered
        first, followed by those inside it (`ball`).
        """
        ranked_df = assignments.select(
            "*", F.posexplode("shards").alias("rank", "shard")
        )
        routed_df = ranked_df.where(
            f"rank < {overlap} OR rank >= {n_probed}"
        ).withColumn("is_guest", F.col("rank") >= overlap)
        counts = F.expr("count_if(NOT is_guest) AS hosts"), F.expr(
            "count_if(is_guest) AS guests"
        )
        largest_ball = F.expr(
            f"max(IF(ball != {NO_BALL} AND hosts > 0, struct(hosts, ball, guests), NULL)) AS main"
        )
        sums = (F.sum(side).alias(side) for side in ("hosts", "guests"))
        shard_sizes = (
            routed_df.groupBy("shard", "ball")
            .agg(*counts)
            .groupBy("shard")
            .agg(largest_ball, *sums)
        )

        def count_parts(side: str) -> str:
            ball_size = f"coalesce(main.{side}, 0)"
            part_rows = self.part_rows
            return f"struct(ceil(({side} - {ball_size}) / {part_rows}) AS loose, ceil({ball_size} / {part_rows}) AS ball) AS {side}"

        plans = shard_sizes.selectExpr(
            "shard",
            "main.ball AS main_ball",
            count_parts("hosts"),
            count_parts("guests"),
        )
        plans = materialize_lookup(plans, F.lit(64))
        joined_df = routed_df.join(plans, "shard").withColumn(
            "own", F.expr("IF(is_guest, guests, hosts)")
        )
        part_expr = "IF(ball = main_ball, own.loose + pmod(xxhash64(point), own.ball), pmod(xxhash64(point), own.loose))"
        return joined_df.withColumn("part", F.expr(part_expr)), plans

    def _links(
        self,
        parts_df: DataFrame,
        edges: DataFrame,
        plans: DataFrame,
        search: TileSearch,
        has_guests: bool = False,
    ) -> DataFrame:
        codes = _replicate_to_tiles(parts_df, has_guests).select(
            *TILE_KEY, "part", "point", "ball", "shards", "code"
        )
        edges = edges.join(plans, "shard").selectExpr(
            "*", "false AS is_guest", "hosts AS own"
        )
        graphs = (
            _replicate_to_tiles(edges, has_guests)
            .where("part = answering")
            .select(*TILE_KEY, "points", "sources", "targets")
        )
        tiles = codes.groupBy(*TILE_KEY).cogroup(graphs.groupBy(*TILE_KEY))
        candidates = tiles.applyInArrow(
            lambda key, tile, graph: search.candidates(key, tile, graph),
            CANDIDATES_SCHEMA,
        )
        full_vectors = self.points.join(
            materialize_lookup(candidates, F.octet_length("partners") + 24), "point"
        )
        return full_vectors.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: search.verified(tile), LINKS_SCHEMA
        )


def _build_partition_edges(assignments: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build the graph of each part and route each edge to every part that contains both endpoints."""
    home_parts = hosts.groupBy("point").agg(
        F.collect_list(F.struct("shard", "part")).alias("homes")
    )
    members = (
        assignments.select("point", "code")
        .join(home_parts, "point")
        .select("*", F.inline("homes"))
    )
    return materialize(
        members.groupBy("shard", "part").applyInArrow(edges_by_home, EDGES_SCHEMA)
    )


def _append_shards(assignments: DataFrame, partitioner: VectorPartitioner) -> DataFrame:
    """Append the next nearest shards. Preserve the existing order, which determines where a pair is counted."""
    shared = share(assignments.sparkSession, partitioner)
    nearest = make_block_udf(
        assignments.sparkSession,
        lambda codes: shared.value.assign(codes),
        "array<long>",
    )("code")
    return materialize(
        assignments.withColumn(
            "shards", F.slice(F.array_union("shards", nearest), 1, partitioner.overlap)
        )
    )


def _replicate_to_tiles(df: DataFrame, has_guests: bool) -> DataFrame:
    """Replicate each row once for every part it is compared with.

    Hosts are paired with guests if `has_guests`, and with each other otherwise. Guest parts get negative ids.
    """
    pairs_with_guests = f"{has_guests} AND NOT is_guest"
    df = df.withColumn("other", F.expr(f"IF({pairs_with_guests}, guests, hosts)"))
    df = df.withColumn(
        "met", F.expr("other.loose + IF(part < own.loose, other.ball, 0)")
    ).where("met > 0")
    df = df.withColumn("partner", F.expr("explode(sequence(0, met - 1))")).withColumns(
        {
            "part": F.expr("IF(is_guest, ~part, part)"),
            "partner": F.expr(f"IF({pairs_with_guests}, ~partner, partner)"),
        }
    )
    return df.selectExpr(
        "*", "least(part, partner) AS asking", "greatest(part, partner) AS answering"
    )


def _link_within_balls(assignments: DataFrame) -> DataFrame:
    members = assignments.where(F.col("ball") != NO_BALL)
    totals = members.groupBy("ball").agg(
        F.sum("copies").alias("total"), F.min("point").alias("root")
    )
    return members.join(F.broadcast(totals), "ball").selectExpr(
        "point", "total - copies AS links", "root"
    )
