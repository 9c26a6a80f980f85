"""Range partitioning of long series into slices of roughly equal size, to avoid data skew.

A window partitioned by symbol puts the market index, which may be a third of all bars, into one task.
Slice boundaries come from a fixed-size random sample, so they adapt to the data distribution.
Each slice also gets the overlap rows that a window frame needs. The overlap is guaranteed to be
sufficient: it extends back over `before` sampled rows, and therefore at least that many input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
OWNED_COLUMN = "_own"
TASK_COLUMN = "_task"

SLICE_ROWS_SETTING = "spark.barloom.sliceRows"
MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 256
# Approximate ratio of a slice's own rows to its overlap rows.
SLICE_TO_CONTEXT_RATIO = 8
# Maximum number of ranges a row is compared with at each level of the slice lookup.
FAN_OUT = 32


def slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per slice: a fraction of a partition, so the slice count scales with the cluster, not the data."""
    if configured_rows := spark.conf.get(SLICE_ROWS_SETTING, None):
        return int(configured_rows)
    return max(
        MIN_SLICE_ROWS,
        total_rows // (SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )


class SlicePlan(NamedTuple):
    """The slice `bounds` (null if unbounded), the maximum slice count of any series, and the number of tasks."""

    bounds: DataFrame
    most_slices: int
    tasks: int


def plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], before: int, after: int
) -> SlicePlan | None:
    """Compute slice boundaries for long series, or return None if no series needs slicing."""
    spark, total_rows = df.sparkSession, df.count()
    slice_size = slice_rows(spark, total_rows)
    if total_rows <= slice_size:
        return None
    samples_per_slice = min(
        slice_size, max(SAMPLES_PER_SLICE, SLICE_TO_CONTEXT_RATIO * (before + after))
    )
    window = Window.partitionBy(*keys).orderBy("_at")
    sample_df = df.selectExpr(*keys, f"{_sort_key_expr(order)} AS _at").sample(
        samples_per_slice / slice_size, seed=0
    )
    ranked_df = sample_df.withColumns(
        {
            "_rank": F.row_number().over(window) - 1,
            "_from": F.lag("_at", before).over(window),
            "_own_to": F.lead("_at", samples_per_slice).over(window),
            "_to": F.lead("_at", samples_per_slice + after).over(window),
        }
    )
    slices = ranked_df.where(
        f"_rank % {samples_per_slice} = 0 AND (_rank > 0 OR _own_to IS NOT NULL)"
    ).selectExpr(
        *keys,
        f"INT(_rank DIV {samples_per_slice}) AS _number",
        "IF(_rank > 0, _from, NULL) AS _from",
        "IF(_rank > 0, _at, NULL) AS _own_from",
        "_own_to",
        "_to",
    )
    # Collect the bounds so that every plan branch and retry uses the same ones. At most two slices per `slice_size` rows.
    schema = slices.schema.toNullable()
    collected_bounds = (
        slices.select(F.struct("*").cast(schema).alias("bounds"))
        .select("bounds.*")
        .toArrow()
    )
    if collected_bounds.num_rows == 0:
        return None
    num_tasks = min(get_shuffle_partitions(spark), math.ceil(total_rows / slice_size))
    return SlicePlan(
        spark.createDataFrame(collected_bounds, schema),
        max(collected_bounds["_number"].to_pylist()) + 1,
        num_tasks,
    )


def assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], plan: SlicePlan
) -> DataFrame:
    """Add `SLICE_COLUMN` (null for unsliced series), `OWNED_COLUMN` (false for overlap rows) and `TASK_COLUMN`.

    The slices of a series are assigned to tasks round-robin, because hashing would overload some tasks.
    """
    sort_key = _sort_key_expr(order)
    columns = df.columns
    group_sizes = [1]
    while group_sizes[0] * FAN_OUT < plan.most_slices:
        group_sizes.insert(0, group_sizes[0] * FAN_OUT)
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for group_size in group_sizes:
        ranges = (
            plan.bounds
            if group_size == 1
            else _slice_group_bounds(plan.bounds, keys, group_size)
        )
        in_range = F.expr(
            f"{SLICE_COLUMN} = _number DIV {FAN_OUT} AND {_range_predicate(sort_key, '_from', '_to')}"
        )
        is_owned = (
            _range_predicate(sort_key, "_own_from", "_own_to")
            if group_size == 1
            else "true"
        )
        df = broadcast_left_join(df, ranges, keys, in_range).selectExpr(
            *columns, f"_number AS {SLICE_COLUMN}", f"{is_owned} AS {OWNED_COLUMN}"
        )
    round_robin_index = f"BIGINT(hash({', '.join(keys)})) + coalesce({SLICE_COLUMN}, 0)"
    return df.withColumn(
        TASK_COLUMN, F.expr(f"INT(pmod({round_robin_index}, {plan.tasks}))")
    )


def broadcast_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left-join on null-safe keys to a lookup table with at most one row per slice, small enough to broadcast."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    broadcast_df = F.broadcast(lookup_df.withColumnsRenamed(key_aliases))
    return df.join(
        broadcast_df,
        keys_match if condition is None else keys_match & condition,
        "left",
    ).drop(*key_aliases.values())


def _sort_key_expr(order: Sequence[str]) -> str:
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _slice_group_bounds(
    slices: DataFrame, keys: Sequence[str], group_size: int
) -> DataFrame:
    """Return the outer bounds of each group of `group_size` consecutive slices."""
    groups = slices.groupBy(*keys, F.expr(f"INT(_number DIV {group_size}) AS _run"))
    bounds = groups.agg(
        F.min_by("_from", "_number").alias("_from"),
        F.max_by("_to", "_number").alias("_to"),
    )
    return bounds.withColumnRenamed("_run", "_number")


def _range_predicate(sort_key: str, lower: str, upper: str) -> str:
    return f"(({lower} IS NULL OR {sort_key} >= {lower}) AND ({upper} IS NULL OR {sort_key} < {upper}))"
