"""Partition a corpus into a fixed number of size-balanced shards, keeping each group's documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.minimax_cuts import BoundaryIndex, find_shard_starts
from barloom.operators.series import Series, total
from barloom.sources.scratch import materialize, materialize_with_cleanup

SHARDS = 16


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def stored_size() -> Column:
    """Return the byte length of `text` plus one separator byte."""
    return F.octet_length(text_bytes()).cast("long") + 1


def text_group_key() -> Column:
    """Hash `text` into a grouping key, treating null as empty. Sorting by this key also mixes the sources well."""
    return F.xxhash64(text_bytes())


def assign_shards(
    docs: DataFrame,
    n_shards: int = SHARDS,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign each document a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Documents are sorted by `group` (default: `text_group_key`) and then `doc_id`, both nulls first, and split at group
    boundaries to minimize the largest shard's total `size` (default: `stored_size`). Sizes that are null or below 1
    count as 1. Shards may be empty if a few very large texts or groups skew the data. Duplicate rows each get their
    own slot, and empty input returns no rows. Existing `shard` and `slot` columns are replaced, and all other columns
    are preserved. No task holds an entire shard or an entire large group.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = docs.select(
        F.lit(0).alias("corpus"),
        (text_group_key() if group is None else group).alias("unit"),
        "doc_id",
        F.monotonically_increasing_id().alias("copy"),
        F.greatest(
            (stored_size() if size is None else size).cast("long"), F.lit(1)
        ).alias("size"),
        F.struct("*").alias("doc"),
    )
    indexed = materialize_with_cleanup(
        docs.sparkSession, lambda: _add_cumulative_offsets(materialize(keyed_docs))
    )
    group_ends = indexed.where("ends_group")
    starts = find_shard_starts(BoundaryIndex(group_ends.select("end")), n_shards)
    rows_before = dict(
        group_ends.where(F.col("end").isin(starts)).select("end", "position").collect()
    )
    first_pos = _long_array_literal(
        [rows_before.get(start, 0) + 1 for start in starts]
    )[F.col("shard")]
    doc_cols = [
        F.col("doc")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return _add_shard_column(indexed, starts).select(
        *doc_cols, "shard", (F.col("position") - first_pos).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    output_path: str,
    n_shards: int = SHARDS,
    group: Column | None = None,
) -> None:
    """Shard the documents and write them to a new Parquet directory, partitioned by `shard`, files sorted by `slot`."""
    sharded = assign_shards(docs, n_shards, group)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _add_cumulative_offsets(keyed_docs: DataFrame) -> DataFrame:
    """Return each document with its one-based `position`, cumulative size `end`, and an `ends_group` flag."""
    series = Series.split(keyed_docs, ["corpus"], ["unit", "doc_id", "copy"], after=1)
    series = series.with_columns(
        ends_group=~F.lead(F.struct("unit"))
        .over(series.window)
        .eqNullSafe(F.struct("unit"))
    )
    totals = series.running(end=total("size"), position=total(F.lit(1)))
    return totals.to_frame().select("doc", "position", "end", "ends_group")


def _add_shard_column(docs: DataFrame, starts: list[int]) -> DataFrame:
    """Assign each document to the last shard that starts before its end offset, using a bitwise binary search."""
    docs = docs.withColumn("shard", F.lit(0))
    starts_array = _long_array_literal(starts)
    for bit in reversed(range((len(starts) - 1).bit_length())):
        candidate = F.col("shard") + (1 << bit)
        starts_before_end = F.get(starts_array, candidate) < F.col("end")
        docs = docs.withColumn(
            "shard", F.when(starts_before_end, candidate).otherwise(F.col("shard"))
        )
    return docs


def _long_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<long>")
