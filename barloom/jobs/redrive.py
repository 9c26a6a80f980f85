"""Repair and reprocess quarantined messages that were rejected only for formatting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.wire import (
    body_text,
    decode_messages,
    symbol_text,
    select_valid_messages,
    with_json_object,
)
from barloom.schemas import BAR_KEY, MEASURES, MESSAGE_ORDER
from barloom.sources.footprint import ScanScope
from barloom.sources.scratch import materialize, scratch_scope
from barloom.sources.warehouse import Warehouse

_DAY_FIRST_DATE = r"^(\d\d)/(\d\d)/(\d{4})\z"
_GROUPED_NUMBER = r"^-?\d{1,3}(,\d{3})+(\.\d+)?\z"


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Fix known formatting errors in quarantined message bodies, preserving each message's log position.

    A top-level `Symbol` is used if `symbol` is absent, but not if it is null. Dates in dd/MM/yyyy format are
    converted to ISO. Thousands separators are removed from measures such as "1,200.5". Other errors are left as is.
    """
    symbol_sql = f"IF(map_contains_key(fields, 'symbol'), {symbol_text('symbol')}, {symbol_text('Symbol')})"
    measure_exprs = (
        f"IF(fields.{name} RLIKE r'{_GROUPED_NUMBER}', replace(fields.{name}, ',', ''), fields.{name}) AS {name}"
        for name in MEASURES
    )
    ts = F.regexp_replace("fields.timestamp", _DAY_FIRST_DATE, "$3-$2-$1")
    body = F.to_json(
        F.struct(
            F.expr(symbol_sql).alias("symbol"),
            ts.alias("timestamp"),
            *map(F.expr, measure_exprs),
        )
    )
    return with_json_object(
        rejected, "fields", body_text(), "MAP<STRING, STRING>"
    ).select(
        "partition",
        "offset",
        F.col("recorded_at").alias("timestamp"),
        F.when(F.col("fields").isNotNull(), body.cast("binary")).alias("value"),
    )


def redrive(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined messages that have no outcome yet, upsert their bars, and return all outcomes.

    A repaired message keeps its original log position: it is 'applied' if it is the latest for its bar and
    'superseded' otherwise. Messages that are still invalid are 'rejected'. All raw bodies remain in quarantine.
    Outcomes are written last, so an interrupted run can be retried and rerunning a completed one is a no-op.
    """
    outcomes = warehouse.redrive_outcomes.create()
    pending = (
        warehouse.rejected_messages.create()
        .read()
        .join(outcomes.read(), outcomes.key, "left_anti")
    )
    with scratch_scope():
        decoded = materialize(decode_messages(repair_messages(pending)).drop("value"))
        if not decoded.isEmpty():
            rejected = decoded.where("reason IS NOT NULL").select(
                *outcomes.key, F.lit("rejected").alias("outcome")
            )
            repaired = _upsert_repaired_messages(
                select_valid_messages(decoded), warehouse
            )
            outcomes.upsert(repaired.unionByName(rejected, allowMissingColumns=True))
    return outcomes.read()


def with_final_bars(outcomes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each outcome to the current bar for its key. Rejected messages have null bar columns."""
    repaired = outcomes.where("outcome != 'rejected'")
    bars = warehouse.bars.read(near=ScanScope.of(repaired)).select(*BAR_KEY, *MEASURES)
    joined = repaired.join(bars, list(BAR_KEY), "left").select(
        *outcomes.columns, *MEASURES
    )
    return joined.unionByName(
        outcomes.where("outcome = 'rejected'"), allowMissingColumns=True
    )


def _upsert_repaired_messages(repaired: DataFrame, warehouse: Warehouse) -> DataFrame:
    min_recorded_micros = repaired.agg(F.unix_micros(F.min("recorded_at"))).first()[0]
    upserted = repaired
    if min_recorded_micros is not None:
        upserted = warehouse.bars.create().upsert_messages(
            repaired, min_recorded_micros
        )
    applied = upserted.select(*MESSAGE_ORDER, F.lit("applied").alias("outcome"))
    outcomes = repaired.select(*MESSAGE_ORDER, *BAR_KEY).join(
        applied, list(MESSAGE_ORDER), "left"
    )
    return outcomes.fillna({"outcome": "superseded"}).drop("recorded_at")
