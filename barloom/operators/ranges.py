"""Bucketed aggregation of a series over many time ranges at once, such as for chart requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.series import Fold, Series
from barloom.sources.scratch import materialize

BUCKET_KEY = ("request_id", "bucket")

PAIR_BUDGET_SETTING = "spark.barloom.rangePairBudget"
# Maximum number of request-point comparisons per symbol for a direct join.
PAIR_BUDGET = 4_000_000


def aggregate_range_buckets(
    points: DataFrame, requests: DataFrame, max_buckets: int, folds: Mapping[str, Fold]
) -> DataFrame:
    """Split each request's range into at most `max_buckets` equal-width buckets and aggregate its symbol's points in each.

    `points` has `symbol` and `timestamp`, and is read several times. `requests` has a unique
    `request_id`, `symbol`, and the inclusive bounds `range_from` and `range_to`. Empty buckets are
    omitted. Low-volume symbols are joined directly. Hot symbols, with many points and many requests,
    use block aggregation, which costs O(points + requests) instead of O(points * requests).
    """
    ranges = requests.where("symbol IS NOT NULL AND range_from <= range_to").selectExpr(
        "request_id",
        "symbol",
        "unix_micros(range_from) AS _from",
        "unix_micros(range_to) + 1 AS _to",
        f"(unix_micros(range_to) - unix_micros(range_from)) DIV {max_buckets} + 1 AS _width",
    )
    values = points.select(
        "symbol",
        F.unix_micros("timestamp").alias("_at"),
        *(fold.column.alias(name) for name, fold in folds.items()),
    )
    folds = {name: fold.over(name) for name, fold in folds.items()}

    max_pairs = int(points.sparkSession.conf.get(PAIR_BUDGET_SETTING, str(PAIR_BUDGET)))
    point_counts = values.groupBy("symbol").agg(F.count("*").alias("_points"))
    request_counts = ranges.groupBy("symbol").agg(F.count("*").alias("_requests"))
    hot_symbols = (
        point_counts.join(request_counts, "symbol")
        .where(f"DOUBLE(_points) * _requests > {max_pairs}")
        .select("symbol")
    )
    if hot_symbols.isEmpty():
        partials = _join_points_to_buckets(values, ranges, list(folds))
    else:
        hot_symbols = materialize(hot_symbols)
        partials = _join_points_to_buckets(
            values.join(hot_symbols, "symbol", "left_anti"),
            ranges.join(hot_symbols, "symbol", "left_anti"),
            list(folds),
        ).unionByName(
            _aggregate_blocks(
                values, ranges.join(hot_symbols, "symbol", "left_semi"), folds
            ),
            allowMissingColumns=True,
        )
    return partials.groupBy(*BUCKET_KEY).agg(
        *(fold.reduce(name).alias(name) for name, fold in folds.items())
    )


def _join_points_to_buckets(
    values: DataFrame, ranges: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Join each request to the points in its range and assign each point a bucket."""
    in_range_df = values.join(ranges, "symbol").where("_at >= _from AND _at < _to")
    return in_range_df.selectExpr(
        "request_id", "INT((_at - _from) DIV _width) AS bucket", *names
    )


def _aggregate_blocks(
    values: DataFrame, ranges: DataFrame, folds: Mapping[str, Fold]
) -> DataFrame:
    """Compute up to three partial aggregates per bucket without joining it to individual points.

    Time is divided into blocks sized to the largest power of two that fits in the bucket. A bucket then
    covers a suffix of one block, possibly one full block, and a prefix of another. Forward and backward
    running aggregates over each block provide all prefixes and suffixes in two passes.
    """
    buckets = (
        ranges.selectExpr(
            "*", "explode(sequence(0, INT((_to - 1 - _from) DIV _width))) AS bucket"
        )
        .selectExpr(
            *BUCKET_KEY,
            "symbol",
            "_from + bucket * _width AS _from",
            "least(_from + (bucket + 1) * _width, _to) AS _to",
        )
        .selectExpr("*", "length(bin(_to - _from)) - 1 AS _level")
    )
    probes = (
        buckets.selectExpr(
            "*",
            "explode(sequence(shiftright(_from, _level), shiftright(_to - 1, _level))) AS _block",
        )
        .selectExpr("*", "_block = shiftright(_to, _level) AS _looks_back")
        .selectExpr(
            *BUCKET_KEY,
            "symbol",
            "_level",
            "_block",
            "_looks_back",
            "IF(_looks_back, _to, greatest(_from, shiftleft(_block, _level))) AS _at",
            "0 AS _turn",
        )
    )
    block_keys = ["symbol", "_level", "_block"]
    requested_blocks = probes.select(*block_keys).distinct()
    block_points = (
        values.join(
            materialize(requested_blocks.select("symbol", "_level").distinct()),
            "symbol",
        )
        .selectExpr("*", "shiftright(_at, _level) AS _block", "1 AS _turn")
        .join(requested_blocks, block_keys, "left_semi")
    )
    combined_df = materialize(
        probes.unionByName(block_points, allowMissingColumns=True)
    )
    running_folds = {f"_before_{name}": fold for name, fold in folds.items()}
    running_folds |= {
        f"_after_{name}": fold.from_the_end() for name, fold in folds.items()
    }
    running_df = (
        Series.split(combined_df, block_keys, ["_at", "_turn", "request_id"])
        .running(**running_folds)
        .to_frame()
    )
    partials = running_df.where("_turn = 0").selectExpr(
        *BUCKET_KEY,
        *(
            f"IF(_looks_back, _before_{name}, _after_{name}) AS {name}"
            for name in folds
        ),
    )
    return partials.dropna("all", subset=list(folds))
