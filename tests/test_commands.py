"""Tests for the command-line interface."""

import pytest

from barloom import cli, schemas
from barloom.plans import charts_sql, feeds_sql
from barloom.plans.defaults import CHART_FROM, CHART_TO, INDEX_SYMBOL
from barloom.sources.market_data import MarketData
from barloom.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, run_sql

PANELS = {"ma": charts_sql.MA_CHART_SERIES, "candles": charts_sql.CANDLE_CHART_SERIES}


def test_commands_build_averages_table_from_vendor_bars(
    spark, tmp_path, awkward_market, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    topic_args = ["--topic", str(tmp_path / "topic")]
    symbol_args = ["--symbol-table", f"{awkward_market}/tracked_symbols.parquet"]
    vendor_args = [
        "--vendor",
        f"{awkward_market}/vendor_bars.parquet",
        "--run-date",
        "2024-08-22",
    ]

    def build_mirror_args(name: str) -> list[str]:
        return ["--mirror", "orc", "--mirror-option", f"path={tmp_path / name}"]

    for feed in ("history", "recent"):
        cli.main(["publish", feed, *vendor_args, *topic_args, *symbol_args])
    cli.main(
        ["ingest", *topic_args, *warehouse_args, *build_mirror_args("served_bars")]
    )
    cli.main(["ingest", "--replay", *topic_args, *warehouse_args])
    cli.main(["compact", *warehouse_args])
    cli.main(
        [
            "averages",
            "--run-time",
            "2024-08-23",
            *warehouse_args,
            *symbol_args,
            *build_mirror_args("served_sma"),
        ]
    )
    cli.main(
        [
            "sql",
            "SELECT * FROM sma",
            "--output",
            str(tmp_path / "selected"),
            *warehouse_args,
        ]
    )

    warehouse = Warehouse(spark, str(tmp_path))
    expected = run_sql(feeds_sql.FEEDS_TO_SMA_TABLE, awkward_market)
    assert_results_equal(warehouse.averages.read(), expected)
    assert_results_equal(spark.read.parquet(str(tmp_path / "selected")), expected)
    assert_results_equal(
        spark.read.schema(schemas.AVERAGES_SCHEMA).orc(str(tmp_path / "served_sma")),
        expected,
    )
    assert (
        spark.read.orc(str(tmp_path / "served_bars")).count()
        == warehouse.bars.bars().count()
    )
    stdout = capsys.readouterr().out
    assert stdout.count("messages delivered") == 2 and "rows_written" in stdout


@pytest.mark.parametrize("panel", PANELS)
def test_chart_command_reads_warehouse(spark, tmp_path, awkward_market, panel):
    warehouse_args = ["--warehouse", str(tmp_path)]
    output_path = str(tmp_path / "panel")
    Warehouse(spark, str(tmp_path)).bars.seed(MarketData(spark, awkward_market).bars)
    cli.main(["averages", "--symbols", INDEX_SYMBOL, *warehouse_args])
    cli.main(
        [
            "chart",
            panel,
            INDEX_SYMBOL,
            "--since",
            CHART_FROM,
            "--until",
            CHART_TO,
            "--output",
            output_path,
            *warehouse_args,
        ]
    )
    assert_results_equal(
        spark.read.parquet(output_path), run_sql(PANELS[panel], awkward_market)
    )


def test_patch_command_reads_csv(spark, tmp_path):
    patches_path = tmp_path / "patches.csv"
    patches_path.write_text(
        "patch_id,symbol,timestamp,open,high,low,close,volume\n1,A,2024-08-16 00:00:00,,,,103.5,\n"
    )
    cli.main(
        [
            "--format",
            "csv",
            "patch",
            str(patches_path),
            "--repair-averages",
            "--warehouse",
            str(tmp_path),
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert (warehouse.bars.bars().first().close, warehouse.averages.read().count()) == (
        103.5,
        1,
    )


def test_query_command_accepts_parameters(spark, tmp_path, awkward_market):
    def run_query(name: str, *parameters: str):
        set_args = [arg for parameter in parameters for arg in ("--set", parameter)]
        cli.main(
            [
                "query",
                name,
                "--data",
                awkward_market,
                "--output",
                str(tmp_path / name),
                *set_args,
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    candles_df = run_query(
        "candle_chart_series", "symbol=BBB.XZ", "start=2023-06-01", "end=2023-06-30"
    )
    assert candles_df.selectExpr("symbol", "month(timestamp)").distinct().collect() == [
        ("BBB.XZ", 6)
    ]
    assert run_query("moving_average_custom", 'lengths={"high": [3]}').columns == [
        "symbol",
        "timestamp",
        "high_ma_3",
    ]
    with pytest.raises(SystemExit, match="takes symbol, start, end, not colour"):
        run_query("ma_chart_series", "colour=red")
