"""Streams that monitor prices: a board of the latest quotes, and alerts on large price moves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.closes import last_closes_by_day
from barloom.functions.times import truncate_to_day
from barloom.functions.wire import decode_valid_bars
from barloom.operators.asof import asof_join
from barloom.operators.latest import latest_per_key
from barloom.operators.selection import Symbols, filter_symbols
from barloom.schemas import BAR_KEY, MESSAGE_ORDER
from barloom.sources.footprint import ScanScope
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.scratch import materialize
from barloom.sources.topic import Topic
from barloom.sources.warehouse import MESSAGE_POSITION_SCHEMA, BarsTable, Warehouse
from barloom.streaming.runner import StreamRun, run_batches

_QUOTE = ("timestamp", *MESSAGE_ORDER, "close", "volume")
_BOARD = (
    "symbol STRING, timestamp TIMESTAMP, close DOUBLE, volume DOUBLE, updated_at TIMESTAMP, "
    "previous_timestamp TIMESTAMP, previous_close DOUBLE, change DOUBLE, "
    f"quotes ARRAY<STRUCT<timestamp TIMESTAMP, {MESSAGE_POSITION_SCHEMA}, close DOUBLE, volume DOUBLE>>"
)
_ALERTS = (
    "partition BIGINT, offset BIGINT, symbol STRING, timestamp TIMESTAMP, close DOUBLE, "
    "reference_at TIMESTAMP, reference_close DOUBLE, change DOUBLE"
)


def maintain_quote_board(
    topic: Topic, warehouse: Warehouse, run: StreamRun = StreamRun()
) -> DataFrame:
    """Upsert each symbol's latest bar and its change from the previous bar into `quote_board`, and return the board.

    The only state needed is the latest two bars per symbol, stored in the `quotes` column, because
    an older bar can never become one of the latest two again.
    """
    board = warehouse.table("quote_board", _BOARD, ["symbol"]).create()

    def upsert_quotes(batch_df: DataFrame) -> None:
        latest_df = batch_df = _get_latest_two_quotes(batch_df)
        if not board.is_new():
            batch_df = materialize(batch_df)
            pruned_df = board.read(near=ScanScope.of_symbols(batch_df))
            existing_df = filter_symbols(pruned_df, batch_df).selectExpr(
                "symbol", "inline(quotes)"
            )
            latest_df = _get_latest_two_quotes(batch_df.unionByName(existing_df))
        board.upsert(_build_quote_rows(latest_df))

    run_batches(
        decode_valid_bars(topic.stream()).select("symbol", *_QUOTE),
        upsert_quotes,
        "quote_board",
        warehouse,
        run,
    )
    return board.read().drop("quotes")


def raise_price_alerts(
    topic: Topic,
    stored_bars: DataFrame | BarsTable,
    symbols: Symbols,
    warehouse: Warehouse,
    run: StreamRun = StreamRun(),
    threshold: float = 0.05,
) -> KeyedTable:
    """Write an alert to `price_alerts` for each message whose relative price change exceeds `threshold`.

    The reference price is the last stored close from an earlier day. Alerts are keyed by partition and offset, so
    batch retries are idempotent. If `stored_bars` is a table, it is re-read for each batch; a DataFrame is
    snapshotted at startup. In both cases, a batch only reads the daily closes for its own symbols.
    """
    alerts = warehouse.table("price_alerts", _ALERTS, ["partition", "offset"]).create()
    get_daily_closes = (
        stored_bars.daily_closes
        if isinstance(stored_bars, BarsTable)
        else _build_static_close_lookup(stored_bars)
    )

    def upsert_alerts(batch_df: DataFrame) -> None:
        batch_df = materialize(
            filter_symbols(batch_df.where("close IS NOT NULL"), symbols)
        )
        reference_df = get_daily_closes(batch_df).select(*BAR_KEY, "close")
        joined_df = asof_join(
            batch_df,
            reference_df,
            at="day",
            distinct_by=alerts.key,
            strictly_before=True,
        )
        alerts.upsert(
            joined_df.where(
                f"{1 / threshold}D * abs(close - found.close) > found.close"
            ).selectExpr(
                "*",
                "found.timestamp AS reference_at",
                "found.close AS reference_close",
                "close / found.close - 1 AS change",
            )
        )

    closes_df = decode_valid_bars(topic.stream()).select(
        *alerts.key, *BAR_KEY, "close", truncate_to_day().alias("day")
    )
    run_batches(closes_df, upsert_alerts, "price_alerts", warehouse, run)
    return alerts


def _build_static_close_lookup(bars: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a lookup function equivalent to `BarsTable.daily_closes` from a static DataFrame."""
    closes_df = last_closes_by_day(bars)
    table = Warehouse.scratch(bars.sparkSession).table(
        "daily_closes", closes_df.schema.toDDL(), ["symbol", "day"]
    )
    table.create().upsert(closes_df)
    return lambda symbols: table.read(near=ScanScope.of_symbols(symbols))


def _build_quote_rows(latest_two_df: DataFrame) -> DataFrame:
    pairs_df = latest_two_df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*_QUOTE)), asc=False).alias("quotes")
    )
    return pairs_df.selectExpr(
        "*", "quotes[0] AS last", "get(quotes, 1) AS before"
    ).selectExpr(
        "symbol",
        "last.timestamp",
        "last.close",
        "last.volume",
        "last.recorded_at AS updated_at",
        "before.timestamp AS previous_timestamp",
        "before.close AS previous_close",
        "IF(before.close > 0, last.close / before.close - 1, NULL) AS change",
        "quotes",
    )


def _get_latest_two_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest message for each symbol's two most recent bars.

    Each task keeps only its top two rows per symbol before the final shuffle.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    )
    return (
        latest_per_key(quotes, BAR_KEY, MESSAGE_ORDER)
        .withColumn("age", recency_rank)
        .where("age <= 2")
        .drop("age")
    )
