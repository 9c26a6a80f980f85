"""Tests for purging, redriving, symbol retirement and delivery tracing, including failures and reruns.

All rows and messages are synthetic.
"""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from barloom import cli, schemas
from barloom.analytics.averages import build_sma_rows
from barloom.analytics.log import trace_deliveries
from barloom.jobs.purge import purge_bars
from barloom.jobs.symbol_list import apply_symbol_list
from barloom.sources import files
from barloom.sources.serving import ServingStore
from barloom.sources.warehouse import Warehouse
from tests.build import closes, day, create_df, message, messages
from tests.compare import assert_results_equal
from tests.stops import fail_next_call

DIRTY_CLOSES = {
    "A": [1.0, 2.0, 3.0, 99.0, 4.0, 0.0, 5.0, 6.0, 7.0],
    "B": [float("nan"), None],
    "C": [8.0],
}


def calendar(spark):
    """Return a trading calendar covering the first ten days except the fourth."""
    return create_df(
        spark,
        schemas.TRADING_DAYS_SCHEMA,
        [(day(n).date(),) for n in range(10) if n != 3],
    )


def commits(root_dir: str) -> list[str]:
    return sorted(
        str(path.relative_to(root_dir)) for path in Path(root_dir).glob("*/*/commit=*")
    )


def test_purge_lists_superseded_directories_from_earlier_runs_without_deleting_them(
    spark, tmp_path, warehouse, capsys, monkeypatch
):
    warehouse.bars.seed(closes(spark, **DIRTY_CLOSES))
    monkeypatch.setattr(files, "_made", set())
    calendar(spark).write.parquet(str(tmp_path / "calendar"))
    cli.main(
        [
            "purge",
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--calendar",
            str(tmp_path / "calendar"),
        ]
    )
    [superseded_dir] = capsys.readouterr().out.split()
    assert (
        superseded_dir.endswith("bars/kind=base/commit=1")
        and spark.read.parquet(superseded_dir).count() == 12
    )
    assert warehouse.bars.bars().count() == 8


def test_purge_propagates_deletes_to_downstream_tables(spark, tmp_path, warehouse):
    bars = warehouse.bars.seed(closes(spark, **DIRTY_CLOSES))
    store = ServingStore(spark, str(tmp_path / "store"))

    def sync_and_count_downstream() -> tuple[int, ...]:
        store.catch_up(warehouse.create())
        monthly_count = (
            bars.monthly_counts(bars.bars()).where("symbol = 'A'").first().bars
        )
        return (
            monthly_count,
            bars.daily_closes(bars.bars()).count(),
            store.bars.read().count(),
        )

    assert sync_and_count_downstream() == (9, 9, 12)
    purge_bars(warehouse, calendar(spark))
    assert sync_and_count_downstream() == (7, 8, 8)


@pytest.mark.parametrize(
    "stopping",
    ["retired_bars.upsert", "bars.delete", "averages.delete", "served.delete"],
)
def test_apply_symbol_list_recovers_from_failure_at_any_step(
    spark, tmp_path, warehouse, monkeypatch, stopping
):
    vendor_path = str(tmp_path / "vendor")
    store = ServingStore(spark, str(tmp_path / "store"))
    vendor_rows = [("NEW", n, 3.0) for n in range(-2, 8)] + [
        ("NEW", 7, 10.0),
        ("KEPT", 0, 9.0),
        ("", 0, 9.0),
    ]
    downloads = [
        {"fetch_seq": seq, "symbol": symbol, "bar_time": day(n), "close": close}
        for seq, (symbol, n, close) in enumerate(vendor_rows)
    ]
    create_df(spark, schemas.VENDOR_BARS_SCHEMA, downloads).write.parquet(vendor_path)
    warehouse.bars.seed(closes(spark, KEPT=[1.0] * 7, OLD=[2.0, float("nan")]))
    symbols = ["KEPT", "NEW", "NEW", "UNKNOWN", ""]
    table_name, method_name = stopping.split(".")
    fail_next_call(
        monkeypatch,
        store.averages if table_name == "served" else getattr(warehouse, table_name),
        method_name,
    )
    with pytest.raises(
        (InterruptedError, StreamingQueryException), match="made-up stop"
    ):
        symbols_df = create_df(spark, "symbol STRING", zip(symbols))
        apply_symbol_list(
            warehouse, store, symbols_df, spark.read.parquet(vendor_path), day(0)
        )

    path_args = [
        str(tmp_path / "store"),
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--vendor",
        vendor_path,
    ]
    cli.main(["track", *path_args, "--start", "2024-01-01", "--symbols", *symbols])
    expected = closes(spark, KEPT=[1.0] * 7, NEW=[3.0] * 7 + [10.0])
    for bars, averages in (
        (warehouse.bars.bars(), warehouse.averages),
        (store.bars.read(), store.averages),
    ):
        assert_results_equal(bars, expected)
        assert_results_equal(averages.read(), build_sma_rows(expected))
    assert_results_equal(
        warehouse.retired_bars.read().select(*schemas.BAR_COLUMNS),
        closes(spark, OLD=[2.0, float("nan")]),
    )


def test_only_added_symbols_are_fetched_from_live_vendor(spark, tmp_path, warehouse):
    def fake_client(symbol, start, end):
        if (symbol, start.isoformat()) != ("NEW", "2024-01-01"):
            raise ValueError(f"asked for {symbol} from {start}")
        return pd.DataFrame({"Close": 3.0}, pd.date_range(start, periods=2))

    store = ServingStore(spark, str(tmp_path / "store"))
    symbols_df = create_df(spark, "symbol STRING", [("KEPT",), ("NEW",)])
    warehouse.bars.seed(closes(spark, KEPT=[1.0]))
    statuses = apply_symbol_list(warehouse, store, symbols_df, fake_client, day(0))
    assert dict(statuses.collect()) == {"KEPT": "kept", "NEW": "added"}
    assert_results_equal(store.bars.read(), closes(spark, KEPT=[1.0], NEW=[3.0, 3.0]))


def test_catalog_table_reflects_writes_and_purge(spark, tmp_path, warehouse):
    reader_session = spark.newSession()
    warehouse.register("desk", bars_name="data")
    assert reader_session.sql("SELECT * FROM desk.data").columns == list(
        schemas.BAR_COLUMNS
    )
    assert reader_session.sql("SELECT * FROM desk.sma").columns == [
        "timestamp",
        "symbol",
        "sma_7",
        "sma_30",
        "sma_60",
    ]
    warehouse.bars.seed(closes(spark, **DIRTY_CLOSES))
    Warehouse(spark, str(tmp_path / "warehouse")).register("desk", bars_name="data")
    assert reader_session.sql("SELECT * FROM desk.data").count() == 12
    purge_bars(warehouse, calendar(spark))
    assert reader_session.sql("SELECT * FROM desk.data").count() == 8


def test_trace_deliveries_detects_duplicate_mismatched_and_orphaned_reports(spark):
    messages_df = messages(
        spark,
        [
            message(n, {"symbol": symbol, "timestamp": "2024-01-01"})
            for n, symbol in enumerate("AAB")
        ],
    )
    outcomes = [
        (0, None),
        (0, None),
        (1, None),
        (2, None),
        (3, None),
        (None, "timed out"),
    ]
    reports = create_df(
        spark,
        schemas.DELIVERY_REPORTS_SCHEMA,
        [(day(0), "recent", "A", 0, *outcome) for outcome in outcomes],
    )
    assert trace_deliveries(reports, messages_df).select(
        "symbol", "delivered", "traced", "bars"
    ).collect() == [("A", 5, 2, 1)]
