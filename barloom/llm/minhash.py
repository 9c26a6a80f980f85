"""Cluster near-duplicate documents with MinHash LSH, verifying every edge against the full shingle sets.

Buckets are never capped or expanded into all pairs. Texts with identical shingle sets are deduplicated first. Each
bucket member is then compared with the bucket's *pivot* (its smallest id), which resolves a group of near-duplicates
of any size in linear time. Only if a bucket still spans several clusters are members outside its largest cluster
compared with the rest. This runs in *tiles* of bounded size, which emit just enough edges to connect their matches.

Before any full set is shuffled, set sizes and parity bitmaps prune nearly all non-matching pairs, with no false
negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    label_connected_components,
    list_lengths,
    to_list_array,
    mix64,
    to_struct_array,
)
from barloom.llm.frames import (
    make_block_udf,
    broadcast_if_small,
    materialize_lookup,
    build_semi_join_keys,
    with_findings,
)
from barloom.llm.parities import (
    fold_bitmaps,
    intersection_upper_bound,
    compute_parity_bitmaps,
    bitmap_word_counts,
)
from barloom.llm.sketches import hash_bands, compute_similarity_sketches, hash_shingles
from barloom.operators.components import connected_components
from barloom.sources.scratch import materialize, materialize_with_cleanup

# Fixed per-member overhead, added to the shingle count when sizing tiles.
_MEMBER_LOAD = 500


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. With the defaults, a pair exactly at the threshold is missed with probability ~5e-6."""

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    tile_shingles: int = 250_000

    def links(self, intersection_size, first_size, second_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.threshold_percent * (
            first_size + second_size - intersection_size
        )

    def describe(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        band_keys = hash_bands(
            compute_similarity_sketches(shingles, offsets, self.bands * self.band_rows),
            self.bands,
        )
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        np.cumsum(
            np.stack([shingles, mix64(shingles)], axis=1), axis=0, out=prefix_sums[1:]
        )
        row_offsets = np.arange(len(texts) + 1)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=to_binary_array(
                np.diff(prefix_sums[offsets], axis=0).ravel(), 2 * row_offsets
            ),
            bands=to_list_array(
                band_keys.ravel().view(np.int64), self.bands * row_offsets
            ),
        )

    def full_sets(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        return to_struct_array(
            shingles=to_list_array(shingles.view(np.int64), offsets),
            set_size=np.diff(offsets),
            parities=compute_parity_bitmaps(shingles, offsets),
        )

    def may_link(
        self,
        first: pa.Array,
        second: pa.Array,
        first_sizes: pa.Array,
        second_sizes: pa.Array,
    ) -> pa.Array:
        """Return False for each pair whose parity bitmaps and set sizes prove it cannot meet the threshold."""
        word_counts = np.minimum(bitmap_word_counts(first), bitmap_word_counts(second))
        is_candidate = np.zeros(len(first), bool)
        for n_words in np.unique(word_counts):
            pairs = np.flatnonzero(word_counts == n_words)
            sizes = first_sizes.to_numpy()[pairs], second_sizes.to_numpy()[pairs]
            max_intersection = intersection_upper_bound(
                fold_bitmaps(first.take(pairs), n_words),
                fold_bitmaps(second.take(pairs), n_words),
                *sizes,
            )
            is_candidate[pairs] = self.links(max_intersection, *sizes)
        return pa.array(is_candidate)

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Return the tile members whose parity bitmaps allow a match with a member of another cluster."""
        member_cluster = np.unique(tile["class"].to_numpy(), return_inverse=True)[1]
        is_outside_largest = member_cluster != np.bincount(member_cluster).argmax()
        bitmaps = tile["parities"].combine_chunks()
        sizes = tile["set_size"].to_numpy()
        word_counts = bitmap_word_counts(bitmaps)
        is_candidate = np.zeros(len(tile), bool)
        for n_words in np.unique(word_counts):
            max_size = sizes[word_counts == n_words].max()
            group = np.flatnonzero(
                (word_counts >= n_words)
                & (self.threshold_percent * sizes <= 100 * max_size)
            )
            folded = fold_bitmaps(bitmaps.take(group), n_words)
            set_sizes = sizes[group]
            is_shortest = word_counts[group] == n_words
            for i in np.flatnonzero(is_outside_largest[group]):
                may_match = self.links(
                    intersection_upper_bound(
                        folded[i], folded, set_sizes[i], set_sizes
                    ),
                    set_sizes[i],
                    set_sizes,
                )
                may_match &= (member_cluster[group] != member_cluster[group[i]]) & (
                    is_shortest | is_shortest[i]
                )
                is_candidate[group[may_match]] = True
                is_candidate[group[i]] |= may_match.any()
        return tile.select(["doc_id", "class", "tile"]).filter(is_candidate)

    def connect(self, tile: pa.Table) -> pa.Table:
        """Return edges between a tile's clusters that give the same connectivity as all of its matching pairs."""
        clusters, member_cluster = np.unique(
            tile["class"].to_numpy(), return_inverse=True
        )
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = list_lengths(shingle_sets).astype(np.int64)
        _, shingle_ids, doc_freqs = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        member_ids = np.repeat(np.arange(len(sizes)), sizes)
        shared_counts = np.bincount(member_ids, doc_freqs[shingle_ids] > 1, len(sizes))
        is_candidate = self.links(shared_counts, sizes, shared_counts)
        keep_mask = is_candidate[member_ids] & (doc_freqs[shingle_ids] > 1)
        shingle_ids = shingle_ids[keep_mask]
        member_ids = member_ids[keep_mask]
        offsets = lengths_to_offsets(np.bincount(member_ids, minlength=len(sizes)))

        roots = np.arange(len(clusters))
        largest_cluster = np.bincount(member_cluster).argmax()
        for member in np.flatnonzero(
            is_candidate & (member_cluster != largest_cluster)
        ):
            has_shingle = np.zeros(len(doc_freqs), bool)
            has_shingle[shingle_ids[offsets[member] : offsets[member + 1]]] = True
            intersection_sizes = np.diff(
                np.searchsorted(np.flatnonzero(has_shingle[shingle_ids]), offsets)
            )
            matched_roots = roots[
                member_cluster[self.links(intersection_sizes, sizes[member], sizes)]
            ]
            roots = label_connected_components(
                matched_roots,
                np.full(len(matched_roots), roots[member_cluster[member]]),
                len(clusters),
            )[roots]
        is_merged = roots != np.arange(len(clusters))
        return pa.table(
            {"node": clusters[is_merged], "root": clusters[roots[is_merged]]}
        )


def cluster_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and a `kept` flag for each row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A pair exactly at the threshold matches.
    Null texts and texts without words never match. Rows with a null id never match either; they are kept and have a
    null component. Duplicate rows get the same result. Different texts with the same id are compared separately but
    count as one node. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    return _materialize_clusters(docs, config).drop("version")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` marks as kept, preserving all columns."""
    duplicates = materialize_lookup(
        _materialize_clusters(docs, config)
        .where("NOT kept")
        .select("doc_id", "version", "kept")
        .distinct()
    )
    annotated_docs, findings_col = with_findings(docs, duplicates, ["kept"])
    return annotated_docs.where(F.col(findings_col).isNull()).drop(findings_col)


def _materialize_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_classes(texts, config)
    )


def _assign_classes(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    spark = texts.sparkSession
    sketch_udf = make_block_udf(
        spark, config.describe, "n_shingles long, digest binary, bands array<long>"
    )
    features = texts.select(
        "doc_id", F.hash("text").alias("version"), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(features.select("doc_id", "version", "sketch.*"))
    is_matchable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        sketches.where(is_matchable)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
    )

    members = materialize(_get_bucket_members(distinct_sets))
    candidates = texts.join(
        build_semi_join_keys(members, "doc_id"), "doc_id", "left_semi"
    )
    shingle_set_udf = make_block_udf(
        spark, config.full_sets, "shingles array<long>, set_size long, parities binary"
    )
    features = candidates.select("doc_id", shingle_set_udf("text").alias("set"))
    shingle_sets = materialize(features.select("doc_id", "set.*").where("set_size > 0"))
    labels = connected_components(
        _find_pivot_edges(members, shingle_sets, config), "doc_id", "pivot"
    )
    cross_edges = materialize(
        _find_cross_component_edges(members, shingle_sets, labels, config)
    )
    if not cross_edges.isEmpty():
        labels = connected_components(labels.union(cross_edges), "node", "root")

    duplicate_sets = distinct_sets.where("copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    nodes = sketches.join(
        broadcast_if_small(duplicate_sets, F.lit(32)), "digest", "left"
    ).withColumn("node", F.coalesce("original", "doc_id"))
    component_id = F.when(is_matchable, F.coalesce("root", "node")).otherwise(
        F.col("doc_id")
    )
    clusters = nodes.join(broadcast_if_small(labels), "node", "left").withColumn(
        "component_id", component_id
    )
    return clusters.selectExpr(
        "doc_id",
        "version",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def _get_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of each non-singleton LSH `bucket`, deduplicating buckets with identical members."""
    assignments = distinct_sets.select(
        F.explode("bands").alias("bucket"), "doc_id", "n_shingles", "digest"
    )
    buckets = assignments.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        F.bit_xor(F.xxhash64("digest")).alias("roster"),
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("roster", "size", "pivot")
        .agg(F.min("bucket").alias("bucket"))
    )
    return assignments.drop("digest").join(
        materialize_lookup(distinct_buckets.drop("roster")), "bucket"
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return an edge for each member that matches its bucket's pivot.

    The pivot's shingles are joined last, when rows are large enough for Spark to detect and split a skewed pivot.
    """
    pairs = members.where("doc_id != pivot").select("doc_id", "pivot").distinct()
    bitmaps = _select_parity_bitmaps(shingle_sets)
    bitmap_pairs = pairs.join(bitmaps, "doc_id").join(
        bitmaps.toDF("pivot", "pivot_parities", "pivot_size"), "pivot"
    )
    prefilter_udf = make_block_udf(
        shingle_sets.sparkSession, config.may_link, "boolean"
    )
    candidate_pairs = bitmap_pairs.where(
        prefilter_udf("parities", "pivot_parities", "set_size", "pivot_size")
    )
    pairs = materialize(candidate_pairs.select("doc_id", "pivot"))
    pivot_sets = _select_shingle_sets(
        pairs.selectExpr("pivot AS doc_id"), shingle_sets
    ).toDF("pivot", "pivot_shingles")
    set_pairs = pairs.join(_select_shingle_sets(pairs, shingle_sets), "doc_id").join(
        pivot_sets, "pivot"
    )
    intersection = F.array_intersect("shingles", "pivot_shingles")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (intersection, "shingles", "pivot_shingles")
    )
    return set_pairs.where(config.links(*sizes)).select("doc_id", "pivot")


def _select_parity_bitmaps(shingle_sets: DataFrame) -> DataFrame:
    return broadcast_if_small(
        shingle_sets.select("doc_id", "parities", "set_size"),
        F.octet_length("parities"),
    )


def _select_shingle_sets(doc_ids: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Filter shingle sets to the documents in the materialized `doc_ids` table before they are shuffled."""
    return shingle_sets.select("doc_id", "shingles").join(
        build_semi_join_keys(doc_ids, "doc_id"), "doc_id", "left_semi"
    )


def _find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    labels: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Find edges between clusters that share a bucket. The pivot comparison already covers two-member buckets."""
    labeled_members = members.where("size > 2").join(
        broadcast_if_small(labels), F.col("doc_id") == F.col("node"), "left"
    )
    candidates = materialize(
        labeled_members.selectExpr(
            "bucket",
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS class",
            f"n_shingles + {_MEMBER_LOAD} AS load",
        )
    )
    plans = _plan_tiles(candidates, config)
    oversized_buckets = plans.where("main_blocks > 0").select("bucket")
    if not oversized_buckets.isEmpty():
        candidates = _prune_unmatchable_members(
            candidates, oversized_buckets, shingle_sets, config
        )
        plans = _plan_tiles(candidates, config)

    # Blocks of the bucket's largest cluster are numbered last and never paired with each other. A tile compares
    # all of its members, so a block is paired with itself only if it is the bucket's only block.
    block_expr = """IF(main_blocks > 0 AND class = main_class,
        other_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), other_blocks))"""
    partner_expr = "explode(sequence(0, other_blocks + IF(block < other_blocks, main_blocks, 0) - 1)) AS partner"
    block_members = candidates.join(broadcast_if_small(plans), "bucket").withColumn(
        "block", F.expr(block_expr)
    )
    tile_expr = (
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile"
    )
    replicated_members = block_members.selectExpr("*", partner_expr).where(
        "partner != block OR main_blocks = 0"
    )
    bitmap_tiles = (
        replicated_members.selectExpr("doc_id", "class", tile_expr)
        .join(_select_parity_bitmaps(shingle_sets), "doc_id")
        .groupBy("tile")
    )
    shortlisted = bitmap_tiles.applyInArrow(
        lambda tile: config.shortlist(tile), "doc_id long, class long, tile long"
    )
    shortlisted = materialize(shortlisted)

    # The same candidates co-occur in many buckets, so deduplicate tiles with identical shortlists.
    tile_members = shortlisted.groupBy("tile").agg(
        F.sort_array(F.collect_set(F.struct("doc_id", "class"))).alias("roster")
    )
    distinct_tiles = (
        tile_members.groupBy("roster")
        .agg(F.min("tile").alias("tile"))
        .select("tile", F.inline("roster"))
    )
    tiles = distinct_tiles.join(
        _select_shingle_sets(shortlisted, shingle_sets), "doc_id"
    ).groupBy("tile")
    return tiles.applyInArrow(lambda tile: config.connect(tile), "node long, root long")


def _plan_tiles(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """For each multi-cluster bucket, compute the number of blocks for its largest cluster and for the rest."""
    cluster_loads = candidates.groupBy("bucket", "class").agg(
        F.sum("load").alias("load")
    )
    buckets = cluster_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "class")).alias("main"), F.sum("load").alias("total")
    )
    fits_one_tile = f"total <= 2 * {config.tile_shingles}"
    return materialize(
        buckets.where("total > main.load").selectExpr(
            "bucket",
            "main.class AS main_class",
            f"IF({fits_one_tile}, 0, ceil(main.load / {config.tile_shingles})) AS main_blocks",
            f"IF({fits_one_tile}, 1, ceil((total - main.load) / {config.tile_shingles})) AS other_blocks",
        )
    )


def _prune_unmatchable_members(
    candidates: DataFrame,
    oversized_buckets: DataFrame,
    shingle_sets: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Drop members of oversized buckets that have too many unique shingles to match any other member.

    This never loses a match, and it empties buckets of unrelated documents that only share a common passage.
    """
    oversized_buckets = broadcast_if_small(oversized_buckets)
    members_to_check = candidates.join(oversized_buckets, "bucket", "left_semi")
    member_sets = shingle_sets.join(
        build_semi_join_keys(members_to_check, "doc_id"), "doc_id", "left_semi"
    )
    sets_with_sizes = member_sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )
    shingles = sets_with_sizes.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unique_counts = (
        doc_freqs.where("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("own"))
    )
    shared_count = F.col("n_shingles") - F.col("own")
    unmatchable = materialize_lookup(
        unique_counts.where(
            ~config.links(shared_count, F.col("n_shingles"), shared_count)
        ).drop("own")
    )
    other_members = candidates.join(oversized_buckets, "bucket", "left_anti")
    return materialize(
        other_members.unionByName(
            members_to_check.join(unmatchable, ["doc_id", "n_shingles"], "left_anti")
        )
    )
