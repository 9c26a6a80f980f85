"""Detect structural faults in conversations and repair them with minimum-cost edits.

A valid conversation is either empty or an optional system prompt followed by user/assistant exchanges. Roles are
identified by their first letter. The input has one row per turn: `conv_id`, `turn`, `role` and `text`; other columns
are ignored. Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty, and all
rows with a null `conv_id` form one conversation. Each row is assigned at most one fault, the first that applies:

* `blank`: the text contains only whitespace;
* `duplicate`: an earlier row has the same role and text, which includes exact duplicate rows;
* `truncated`: ignoring trailing whitespace, the text doesn't end in one of `.!?`.

Blank and duplicate rows must be deleted. Any other row can be kept, deleted or reassigned to the user or assistant,
and an empty turn can be inserted anywhere. The *audit* string lists the first letter of each edit in order; cost ties
are broken by the smallest audit in ASCII order. The search uses a two-character code per row, so its runtime is
independent of text length.

Long conversations are split into pieces that are processed in parallel, without affecting the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from barloom.llm.frames import make_block_udf, broadcast_if_small, materialize_lookup
from barloom.llm.repair_paths import (
    DONE,
    SOUND,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    Edge,
    EditGraph,
    collapse_layers,
    trace_best_path,
)
from barloom.operators.series import Series
from barloom.sources.scratch import materialize

PIECE_ROWS = 512

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("turn", "role", "text", "copy")
_LAYER_TYPE = "array<array<long>>"
_EDITS_TYPE = "struct<cost:long,audit:string,turns:array<struct<row:int,role:string>>>"


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Repair conversations, returning one row per `conv_id` and zero-based `piece` of up to `piece_rows` input rows.

    Each row has the piece's `COUNT_COLUMNS`, `audit` and repaired `turns`, plus `is_whole`, which is true if the
    conversation has only one piece. `gaps` counts skipped turn numbers, and `illegal` counts invalid role transitions.
    Each repaired turn has a `role`, a `text` and its source `turn` number, if any. An empty DataFrame yields no rows.
    """
    if piece_rows < 2:
        raise ValueError("a piece must hold at least two rows")
    graph = EditGraph(costs)
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    lengths_df = normalized_df.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations_df = materialize(lengths_df.where(F.col("length") > piece_rows))
    if long_conversations_df.isEmpty():
        return _repair_short(normalized_df, graph)
    long_conversations_df = broadcast_if_small(long_conversations_df)
    short_repairs_df = _repair_short(
        normalized_df.join(long_conversations_df, "conversation", "left_anti"), graph
    )
    return short_repairs_df.unionByName(
        _repair_long(
            normalized_df.join(long_conversations_df, "conversation"), graph, piece_rows
        )
    )


def build_repair_report(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_conversations` output per `conv_id`, with `COUNT_COLUMNS`, `audit` and `repaired_sha256`.

    The digest covers the repaired turns, formatted as `role:text` and joined with newlines. A `conv_id` in
    `expected_df` that has no turns gets zero counts, an empty audit and the digest of the empty string. SHA-256 must
    be computed sequentially, so a long conversation's pieces stream through one task, which buffers only their audit.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text)), "\n"
    )
    digest = F.sha2(lines, 256).alias("repaired_sha256")
    report_df = repairs_df.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    pieces_df = (
        repairs_df.where("NOT is_whole")
        .withColumn("lines", lines.cast("binary"))
        .drop("turns")
    )
    sorted_df = pieces_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    schema = report_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    report_df = report_df.unionByName(
        sorted_df.mapInArrow(
            lambda batches: _join_pieces(batches, arrow_schema), schema
        )
    )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.select(
        F.col("conv_id").alias("expected_id")
    ).distinct()
    joined_df = report_df.join(
        expected_ids_df, F.expr("conv_id <=> expected_id"), "full"
    )
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined_df.withColumn("conv_id", F.coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def _repair_short(df: DataFrame, graph: EditGraph) -> DataFrame:
    """Repair conversations that fit in one piece, using a single shuffle."""
    occurrence = F.row_number().over(
        Window.partitionBy("conversation", "role", "text").orderBy("turn")
    )
    df = (
        df.repartition("conversation")
        .withColumn("copy", occurrence)
        .withColumn("is_repeat", F.col("copy") > 1)
    )
    pieces_df = _aggregate_pieces(
        _with_faults(Series.whole(df, ["conversation"], _SORT_COLUMNS)).to_frame(),
        F.lit(0).cast("long"),
    )
    return _apply_edits(_with_terminal_states(pieces_df), graph).withColumn(
        "is_whole", F.lit(True)
    )


def _repair_long(df: DataFrame, graph: EditGraph, piece_rows: int) -> DataFrame:
    """Repair conversations that span multiple pieces.

    To avoid skew, no step sends all rows of a conversation, turn number or duplicated text to a single task.
    """
    dedup_key = F.struct(
        "conversation", "role", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    df = materialize(
        df.withColumns({"said": dedup_key, "copy": F.monotonically_increasing_id()})
    )
    occurrences_df = df.groupBy("said").agg(
        F.min(F.struct("turn", "copy")).alias("first"), F.count("*").alias("times")
    )
    first_occurrences_df = occurrences_df.where("times > 1").selectExpr(
        "said", "first.copy AS first_copy"
    )
    df = df.join(
        materialize_lookup(
            first_occurrences_df, F.octet_length("said.role") + F.lit(96)
        ),
        "said",
        "left",
    )
    df = df.withColumn("is_repeat", F.expr("coalesce(copy != first_copy, false)")).drop(
        "said", "first_copy"
    )
    flagged_df = (
        _with_faults(Series.split(df, ["conversation"], _SORT_COLUMNS, before=1))
        .numbered()
        .to_frame()
    )
    is_last = F.bool_or(F.col("position") == F.col("length")).alias("is_last")
    pieces_df = materialize(
        _aggregate_pieces(
            flagged_df, F.expr(f"(position - 1) DIV {piece_rows}"), is_last
        )
    )
    collapse_udf = _make_row_udf(
        df.sparkSession, lambda *args: collapse_layers(graph.layers(*args)), _LAYER_TYPE
    )
    boundaries_df = _find_boundary_states(
        pieces_df.select(
            "conversation", "piece", collapse_udf("shapes", "is_last").alias("layer")
        ),
        piece_rows,
    )
    pieces_with_states_df = pieces_df.join(
        materialize_lookup(boundaries_df), ["conversation", "piece"]
    )
    return _apply_edits(pieces_with_states_df, graph).withColumn(
        "is_whole", F.lit(False)
    )


def _with_faults(series: Series) -> Series:
    """Add `fault`, `skipped` (missing turn numbers before the row) and `is_illegal` (invalid role transition)."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    role_initial = F.left("role", F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return series.with_columns(
        fault=fault,
        skipped=F.greatest(
            F.col("turn") - F.lag("turn").over(series.window) - 1, F.lit(0)
        ),
        is_illegal=~F.concat(
            F.lag(role_initial).over(series.window), role_initial
        ).isin("su", "ua", "au"),
    )


def _aggregate_pieces(
    df: DataFrame, piece_idx: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each piece into fault counts, sorted `rows` and a `shapes` string of two-character row codes."""
    role_initial = F.expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?')")
    status = F.expr(
        f"CASE WHEN fault IS NULL THEN '{SOUND}' WHEN fault = 'truncated' THEN '{TRUNCATED}' END"
    )
    row_code = F.concat(role_initial, F.coalesce(status, F.lit(UNUSABLE))).alias(
        "shape"
    )
    pieces_df = df.groupBy("conversation", piece_idx.alias("piece")).agg(
        F.sum("skipped").alias("gaps"),
        *(
            F.count_if(F.col("fault") == fault).alias(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
        F.count_if("is_illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS, row_code))).alias("rows"),
        *extra_aggs,
    )
    return pieces_df.withColumn("shapes", F.array_join("rows.shape", ""))


def _with_terminal_states(pieces_df: DataFrame) -> DataFrame:
    return pieces_df.withColumns({"source": F.lit(START), "target": F.lit(DONE)})


def _find_boundary_states(pieces_df: DataFrame, fan_in: int) -> DataFrame:
    """Find each piece's `source` and `target` states on the minimum-cost path, given its collapsed `layer`.

    Groups of `fan_in` consecutive pieces are collapsed recursively until one group covers the whole conversation.
    """

    def parse_layers(parts: list[dict]) -> list[list[Edge]]:
        return [[Edge(*edge) for edge in part["layer"]] for part in parts]

    def trace_boundaries(parts: list[dict], source: int, target: int) -> list[tuple]:
        path = trace_best_path(parse_layers(parts), source, target)
        return [
            (part["piece"], edge.source, edge.target) for part, edge in zip(parts, path)
        ]

    spark = pieces_df.sparkSession
    groups = pieces_df.groupBy(
        "conversation", F.expr(f"piece DIV {fan_in}").alias("piece")
    )
    groups = materialize(
        groups.agg(
            F.sort_array(F.collect_list(F.struct("piece", "layer"))).alias("parts")
        )
    )
    if groups.where("piece > 0").isEmpty():
        groups = _with_terminal_states(groups)
    else:
        collapse_udf = _make_row_udf(
            spark, lambda parts: collapse_layers(parse_layers(parts)), _LAYER_TYPE
        )
        group_boundaries_df = _find_boundary_states(
            groups.select(
                "conversation", "piece", collapse_udf("parts").alias("layer")
            ),
            fan_in,
        )
        groups = groups.join(group_boundaries_df, ["conversation", "piece"])
    trace_udf = _make_row_udf(
        spark, trace_boundaries, "array<struct<piece:long,source:int,target:int>>"
    )
    boundaries_df = groups.select(
        "conversation", trace_udf("parts", "source", "target").alias("ends")
    )
    return boundaries_df.select("conversation", F.inline("ends"))


def _apply_edits(pieces_df: DataFrame, graph: EditGraph) -> DataFrame:
    def build_repaired_turn(turn: Column) -> Column:
        row = F.get("rows", turn.row)
        role = F.coalesce(turn.role, row.role)
        text = F.coalesce(row.text, F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"), row.turn.alias("turn"))

    find_edits_udf = _make_row_udf(
        pieces_df.sparkSession, graph.edits, _EDITS_TYPE, often_equal=True
    )
    return pieces_df.withColumn(
        "edits", find_edits_udf("shapes", "source", "target")
    ).select(
        "conversation.conv_id",
        "piece",
        *COUNT_COLUMNS[:-1],
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", build_repaired_turn).alias("turns"),
    )


def _make_row_udf(
    spark: SparkSession, func: Callable, result_type: str, often_equal: bool = False
) -> Callable[..., Column]:
    """Create a UDF that calls `func` on each row, or once per distinct row in a block if `often_equal` is set."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        if not often_equal:
            return pa.array([func(*row) for row in rows], arrow_type)
        distinct_rows: dict[tuple, int] = {}
        indices = [distinct_rows.setdefault(row, len(distinct_rows)) for row in rows]
        return pa.array([func(*row) for row in distinct_rows], arrow_type).take(indices)

    return make_block_udf(spark, map_rows, result_type)


def _join_pieces(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_report_row(conv_id: object, pieces: Iterable[dict]) -> dict:
        totals, audit, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for piece in pieces:
            totals = {name: totals[name] + piece[name] for name in COUNT_COLUMNS}
            audit.append(piece["audit"])
            if piece["lines"]:
                digest.update(separator + piece["lines"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }

    pieces = chain.from_iterable(batch.to_pylist() for batch in batches)
    report_rows = (
        build_report_row(*conversation)
        for conversation in groupby(pieces, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(report_rows, 64)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
