"""Tests for downstream reads: mirrors, catalog tables, delivery reports and a running alert stream. All data is synthetic."""

from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from barloom import cli, schemas
from barloom.analytics.log import summarize_deliveries
from barloom.jobs import feeds
from barloom.jobs.feeds import Feed, get_feed_bars, publish
from barloom.jobs.loads import apply_patches
from barloom.jobs.purge import purge_bars
from barloom.session import configure
from barloom.sources import catalog
from barloom.sources.external import ExternalTable
from barloom.sources.market_data import MarketData
from barloom.sources.topic import FolderTopic, KafkaTopic
from barloom.sources.warehouse import Warehouse
from barloom.streaming import quotes
from tests.build import closes, day, create_df, message, messages
from tests.stops import crash_after_next_batch, fail_next_call

FEED = Feed.history(date(2024, 8, 22))


def patch(spark, close: float, day_offset: int = 0):
    return create_df(
        spark,
        schemas.PATCHES_SCHEMA,
        [{"patch_id": 1, "symbol": "A", "timestamp": day(day_offset), "close": close}],
    )


def test_patch_command_mirrors_bars_and_averages(spark, tmp_path):
    patch(spark, 103.5).write.parquet(str(tmp_path / "patches"))
    command = [
        "patch",
        str(tmp_path / "patches"),
        "--repair-averages",
        "--warehouse",
        str(tmp_path),
        "--mirror",
        "orc",
    ]
    with pytest.raises(SystemExit, match="must contain {table}"):
        cli.main([*command, "--mirror-option", f"path={tmp_path}/served"])
    cli.main([*command, "--mirror-option", f"path={tmp_path}/served_{{table}}"])
    assert [
        row.close for row in spark.read.orc(str(tmp_path / "served_bars")).collect()
    ] == [103.5]
    assert [
        row.sma_7 for row in spark.read.orc(str(tmp_path / "served_sma")).collect()
    ] == [0]


@pytest.mark.parametrize("database", [None, "shop"])
def test_existing_session_sees_catalog_table_updates_from_any_writer(
    spark, tmp_path, warehouse, database
):
    reader_session = spark.newSession()
    table_name = f"{database or 'market'}.bars"
    Warehouse(spark, str(tmp_path / "warehouse")).register(database)

    def read_closes() -> list[float]:
        return [
            row.close
            for row in reader_session.sql(
                f"SELECT close FROM {table_name} ORDER BY timestamp"
            ).collect()
        ]

    assert read_closes() == []
    warehouse.bars.seed(closes(spark, A=[1.0, 2.0]))
    for close in (3.0, 4.0):
        apply_patches(patch(spark, close), warehouse)
        assert read_closes() == [close, 2.0]
    apply_patches(patch(spark, 5.0).limit(0), warehouse)
    assert read_closes() == [4.0, 2.0]
    warehouse.bars.compact()
    assert read_closes() == [4.0, 2.0]
    warehouse.bars.delete(closes(spark, A=[None]))
    assert read_closes() == [2.0]


def test_reregistering_picks_up_writes_made_outside_the_catalog(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a folder"), "elsewhere"
    ).register()
    warehouse.bars.seed(closes(spark, A=[1.0, 2.0]))
    with monkeypatch.context() as scoped_monkeypatch:
        scoped_monkeypatch.setattr(type(spark.catalog), "tableExists", lambda *_: False)
        apply_patches(patch(spark, 3.0), warehouse)
        warehouse.bars.compact()
    warehouse.register()
    assert sorted(row.close for row in spark.table("elsewhere.bars").collect()) == [
        2.0,
        3.0,
    ]
    assert spark.catalog.getTable("elsewhere.bars_versions").tableType == "EXTERNAL"
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, str(tmp_path / "other"), "elsewhere").register()


def test_purge_after_interrupted_catalog_update_leaves_no_stale_partitions(
    spark, warehouse, monkeypatch
):
    bars = warehouse.register("stopped").bars.seed(closes(spark, A=[1.0, -2.0]))
    bars.delete(closes(spark, A=[1.0, -2.0]).where("close < 0"))
    fail_next_call(monkeypatch, catalog, "set_partitions")
    with pytest.raises(InterruptedError):
        bars.compact()
    assert (
        purge_bars(
            warehouse, create_df(spark, schemas.TRADING_DAYS_SCHEMA, [(day(0).date(),)])
        )
        == []
    )
    assert [
        row.close for row in spark.newSession().table("stopped.bars").collect()
    ] == [1.0]


def test_catalog_table_supports_predicate_pushdown_and_column_pruning(
    spark, warehouse, settings, capsys
):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    warehouse.register("filtered").bars.seed(closes(spark, A=[1.0], B=[2.0]))
    apply_patches(patch(spark, 3.0), warehouse)
    spark.sql("SELECT close FROM filtered.bars WHERE symbol = 'B'").explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert len(scans) == 3 and all(
        "EqualTo(symbol,B)" in scan and "volume" not in scan for scan in scans
    )


def test_mirror_syncs_changes_from_other_writers_and_purge(spark, tmp_path, warehouse):
    warehouse.bars.seed(closes(spark, A=[1.0, -2.0]))
    create_df(
        spark, schemas.TRADING_DAYS_SCHEMA, [(day(0).date(),), (day(1).date(),)]
    ).write.parquet(str(tmp_path / "days"))
    warehouse.mirror("bars", ExternalTable("orc", {"path": f"{tmp_path}/served_bars"}))
    apply_patches(patch(spark, 3.0), warehouse)
    mirror_args = [
        "--mirror",
        "orc",
        "--mirror-option",
        f"path={tmp_path}/served_{{table}}",
    ]
    cli.main(
        [
            "purge",
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--calendar",
            str(tmp_path / "days"),
            *mirror_args,
        ]
    )
    mirrored_rows = {
        (row.timestamp.day, row.close)
        for row in spark.read.orc(str(tmp_path / "served_bars")).collect()
    }
    assert mirrored_rows == {(1, 1.0), (2, -2.0), (1, 3.0), (2, None)}


def test_mirror_with_deleter_propagates_deletes_on_retry(spark, tmp_path, warehouse):
    def record_deletes(options, keys):
        for key in keys:
            (
                tmp_path
                / options["log"]
                / f"{key['symbol']} {key['timestamp'].isoformat()}"
            ).touch()

    store = ExternalTable(
        "orc", {"path": f"{tmp_path}/served", "log": "deleted"}, record_deletes
    )
    warehouse.bars.seed(closes(spark, A=[1.0, 2.0]))
    warehouse.mirror("bars", store)
    warehouse.bars.delete(closes(spark, A=[None]))
    with pytest.raises(StreamingQueryException, match="FileNotFoundError"):
        warehouse.mirror("bars", store)
    (tmp_path / "deleted").mkdir()
    warehouse.mirror("bars", store)
    assert [marker.name for marker in (tmp_path / "deleted").iterdir()] == [
        "A 2024-01-01T00:00:00+00:00"
    ]
    assert sorted(
        row.close for row in spark.read.orc(store.options["path"]).collect()
    ) == [1.0, 2.0]


def test_running_alert_stream_picks_up_patches(spark, tmp_path, warehouse, monkeypatch):
    warehouse.bars.seed(closes(spark, A=[100.0, 200.0]))
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
    for offset in range(2):
        topic.append(
            messages(
                spark,
                [
                    message(
                        offset, {"symbol": "A", "timestamp": "2024-01-03", "close": 150}
                    )
                ],
            ).coalesce(1)
        )
    run_batches = quotes.run_batches

    def patch_after_each_batch(stream, handler, *args):
        run_batches(
            stream,
            lambda batch: (
                handler(batch),
                apply_patches(patch(spark, None, 1), warehouse),
            ),
            *args,
        )

    monkeypatch.setattr(quotes, "run_batches", patch_after_each_batch)
    alerts = quotes.raise_price_alerts(topic, warehouse.bars, None, warehouse).read()
    assert [row.reference_close for row in alerts.orderBy("offset").collect()] == [
        200.0,
        100.0,
    ]


def test_feed_reports_successful_and_failed_deliveries(spark, tmp_path, awkward_market):
    vendor_bars = MarketData(spark, awkward_market).vendor_bars
    reports_dir = str(tmp_path / "reports")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    failing_topic = MagicMock()
    failing_topic.publish.side_effect = OSError("no route\nto the broker")
    with pytest.raises(OSError):
        publish(FEED, vendor_bars, None, failing_topic, reports_dir)
    sent_count = publish(FEED, vendor_bars, None, topic, reports_dir)
    reports = spark.read.schema(schemas.DELIVERY_REPORTS_SCHEMA).parquet(reports_dir)
    totals = summarize_deliveries(reports).selectExpr(
        "sum(delivered)", "sum(failed)", "max(top_error)", "max(feed)"
    )
    assert totals.first() == (sent_count, sent_count, "OSError: no route", "history")
    assert (
        reports.join(topic.read(), ["partition", "offset"])
        .where("symbol = STRING(key)")
        .count()
        == sent_count
        > 0
    )


def test_each_message_is_reported_exactly_once_after_feed_failures(
    spark, tmp_path, awkward_market, monkeypatch
):
    vendor_bars = MarketData(spark, awkward_market).vendor_bars
    reports_dir = str(tmp_path / "reports")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    fail_next_call(monkeypatch, feeds, "report_deliveries")
    with pytest.raises(InterruptedError):
        publish(FEED, vendor_bars, None, topic, reports_dir)
    with monkeypatch.context() as scoped_monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        crash_after_next_batch(scoped_monkeypatch)
        publish(FEED._replace(name="second"), vendor_bars, None, topic, reports_dir)
    sent_count = publish(
        FEED._replace(name="third"), vendor_bars, None, topic, reports_dir
    )

    reports = spark.read.parquet(reports_dir)
    assert (
        reports.dtypes
        == spark.createDataFrame([], schemas.DELIVERY_REPORTS_SCHEMA).dtypes
    )
    assert dict(
        reports.where("error IS NULL").groupBy("feed").count().collect()
    ) == dict.fromkeys(("history", "second", "third"), sent_count)
    message_offsets = topic.read().selectExpr(
        "STRING(key) AS symbol", "partition", "offset"
    )
    assert sorted(reports.select(*message_offsets.columns).collect()) == sorted(
        message_offsets.collect()
    )


def test_kafka_receipts_are_derived_from_message_headers(spark):
    columns = "partition INT, offset BIGINT, timestamp TIMESTAMP, topic STRING, key BINARY, value BINARY"
    header_cases = [
        [{"key": "trace", "value": b"1"}, {"key": "feed", "value": b"recent"}],
        [],
        None,
    ]
    records = [
        {"partition": 2, "offset": n, "key": b"A", "headers": headers}
        for n, headers in enumerate(header_cases, 7)
    ]
    session = MagicMock()
    session.readStream.options().format().options().load.return_value = create_df(
        spark, f"{columns}, headers ARRAY<STRUCT<key STRING, value BINARY>>", records
    )
    assert KafkaTopic(session, "broker.invalid:9092", "bars").receipts().collect() == [
        ("recent", "A", 2, 7, None)
    ]


def test_feed_pushes_down_symbol_filter(spark, awkward_market, settings, capsys):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    get_feed_bars(
        FEED, MarketData(spark, awkward_market).vendor_bars, ["BBB.XZ"]
    ).explain()
    assert "EqualTo(symbol,BBB.XZ)" in capsys.readouterr().out.split("PushedFilters")[1]


def test_configure_enables_rocksdb_state_store_on_external_session(spark):
    external_session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" not in external_session.conf.get(provider_key)
    assert "RocksDB" in configure(external_session).conf.get(provider_key)


def test_kafka_stream_limits_offsets_per_trigger():
    session = MagicMock()
    KafkaTopic(session, "broker.invalid:9092", "bars").stream()
    assert session.readStream.option.call_args.args[0] == "maxOffsetsPerTrigger"
