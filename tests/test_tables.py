"""Tests for keyed table upserts, failure handling and compaction, and for jobs that write to the tables directly."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barloom import schemas
from barloom.functions.wire import decode_valid_bars
from barloom.jobs.exports import export_bars, export_candles
from barloom.jobs.loads import apply_patches, load_vendor_bars
from barloom.sources import keyed_table
from barloom.sources.editions import VersionedOutput
from barloom.sources.market_data import MarketData
from barloom.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from tests.awkward_market import at
from tests.build import closes, day, create_df, message, messages
from tests.compare import assert_results_equal, to_records


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers", "id INT, value INT", ["id"]).create()


def numbers(spark, values_by_id: dict):
    return create_df(spark, "id INT, value INT", values_by_id.items())


def read_as_dict(table) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upsert_replaces_entire_row(spark, table):
    assert read_as_dict(table) == {}
    table.upsert(numbers(spark, {1: 10, 2: 20, 3: 30}))
    table.upsert(numbers(spark, {2: None, 4: 40}))
    table.upsert(numbers(spark, {}))
    upserted_df = table.upsert(numbers(spark, {4: 41}))
    assert dict(upserted_df.collect()) == {4: 41}
    assert read_as_dict(table.create()) == {1: 10, 2: None, 3: 30, 4: 41}


def test_missing_table_or_changed_key_raises(warehouse, table):
    with pytest.raises(FileNotFoundError):
        warehouse.bars.read()
    with pytest.raises(ValueError, match="keyed by"):
        warehouse.table("numbers", "id INT, value INT", ["value"]).create()


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.upsert(numbers(spark, {1: 10}))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "IF(id = 3, raise_error('made-up failure'), 0) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert read_as_dict(table) == {1: 10}
    table.upsert(numbers(spark, {1: 11}))
    assert read_as_dict(table) == {1: 11}


def test_commit_without_success_marker_is_ignored(spark, table):
    table.upsert(numbers(spark, {1: 10}))
    no_marker_writer = numbers(spark, {1: -1}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.folder.location}/kind=changes/commit=2")
    table.upsert(numbers(spark, {2: 20}))
    assert read_as_dict(table) == {1: 10, 2: 20}


@pytest.mark.parametrize(("base_rows", "kind"), [(3, "base"), (50_000, "merged")])
def test_many_small_writes_trigger_compaction(
    spark, table, monkeypatch, base_rows, kind
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_COMMITS", 2)
    expected = {n: n * 7919 % 65_521 for n in range(base_rows)}
    table.upsert(numbers(spark, expected))
    snapshot_df = table.read()
    for step in range(5):
        expected |= {step % 2: -step}
        table.upsert(numbers(spark, {step % 2: -step}))
        assert read_as_dict(table) == expected
    assert len(table.folder.matches(f"kind={kind}/commit=*")) > 1
    assert len(table.folder.matches("*/commit=*")) - len(table.superseded()) <= 3
    assert snapshot_df.count() == base_rows


@pytest.mark.parametrize("base_rows", [3, 50_000])
def test_deleted_row_stays_deleted_after_compaction_and_can_be_reinserted(
    spark, table, monkeypatch, base_rows
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_COMMITS", 2)
    table.delete(numbers(spark, {0: None}))
    expected = {n: n * 7919 % 65_521 for n in range(base_rows)}
    table.upsert(numbers(spark, expected))
    for key in (0, 1):
        table.delete(numbers(spark, {key: None, -1: None}))
        del expected[key]
        assert read_as_dict(table) == expected
    table.upsert(numbers(spark, {1: 5}))
    assert read_as_dict(table) == expected | {1: 5}


def test_compaction_rewrites_only_changed_year_partitions_even_if_one_is_emptied(
    spark, warehouse
):
    bars = warehouse.bars.seed(closes(spark, A=[1.0] * 800))
    bars.upsert_bars(closes(spark, A=[2.0]))
    bars.delete(bars.bars().where("year(timestamp) = 2026"))
    expected = to_records(bars.bars())
    bars.compact()
    assert_results_equal(bars.bars(), expected)
    assert len(expected) == 731
    input_dirs = {
        "/".join(Path(file).parts[-4:-1]) for file in bars.bars().inputFiles()
    }
    assert input_dirs == {
        "kind=base/commit=4/_year=2024",
        "kind=base/commit=1/_year=2025",
    }
    superseded_dirs = [
        path.removeprefix(f"{bars.folder.location}/kind=") for path in bars.superseded()
    ]
    assert superseded_dirs == [
        "changes/commit=2",
        "base/commit=1/_year=2024",
        "base/commit=1/_year=2026",
    ]


def test_time_range_read_prunes_year_partitions(spark, warehouse):
    bars = warehouse.bars.seed(closes(spark, A=[1.0] * 800))
    filtered_df = bars.bars(day(366), day(370))
    assert filtered_df.count() == 5
    assert {
        name.split("_year=")[1][:4]
        for (name,) in filtered_df.select(F.input_file_name()).collect()
    } == {"2025"}


@pytest.mark.parametrize("compact", [False, True])
def test_patch_is_overwritten_by_replay_but_not_by_stale_message(
    spark, warehouse, compact
):
    bars = warehouse.create().bars

    def upsert_and_get_close(offset: int) -> float:
        record = message(
            offset, {"symbol": "A", "timestamp": "2024-01-01", "close": offset}
        )
        bars.upsert_messages(decode_valid_bars(messages(spark, [record])))
        return bars.bars().first().close

    assert upsert_and_get_close(5) == 5
    bars.upsert_bars(closes(spark, A=[99.0]))
    if compact:
        bars.compact()
    assert upsert_and_get_close(4) == 99
    assert upsert_and_get_close(5) == 5
    assert upsert_and_get_close(6) == 6


def test_apply_patches_is_idempotent_and_rejects_missing_keys(spark, warehouse):
    warehouse.bars.seed(closes(spark, A=[1.0, 2.0]))
    rows = [
        ("A", day(1), 5.0),
        ("A", day(1), math.nan),
        (None, day(0), 7.0),
        ("", day(0), 7.0),
        ("A", None, 7.0),
    ]
    patches = [
        {"patch_id": n, "symbol": symbol, "timestamp": timestamp, "close": close}
        for n, (symbol, timestamp, close) in enumerate(rows)
    ]
    for _ in range(2):
        apply_patches(create_df(spark, schemas.PATCHES_SCHEMA, patches), warehouse)
        assert_results_equal(warehouse.bars.bars(), closes(spark, A=[1.0, math.nan]))
        reasons = dict(
            warehouse.rejected_patches.read().select("patch_id", "reason").collect()
        )
        assert reasons == {2: "no_symbol", 3: "no_symbol", 4: "no_timestamp"}


def test_vendor_load_is_idempotent_and_rejects_missing_keys(
    spark, warehouse, awkward_market
):
    vendor_df = MarketData(spark, awkward_market).vendor_bars
    first_load = to_records(load_vendor_bars(vendor_df, warehouse))
    load_vendor_bars(vendor_df, warehouse)
    assert_results_equal(warehouse.bars.read(), first_load)
    assert_results_equal(
        warehouse.rejected_vendor_bars.read(),
        vendor_df.where("symbol = '' OR bar_time IS NULL").distinct(),
    )


def test_export_is_sorted_within_year_partitions_and_replaced_on_rerun(
    spark, tmp_path, awkward_market, tiny_slices
):
    location = tmp_path / "export"
    export_bars(
        create_df(
            spark, schemas.BARS_SCHEMA, [{"symbol": "OLD", "timestamp": at(1999, 1, 1)}]
        ),
        str(location),
    )
    bars = MarketData(spark, awkward_market).bars
    assert export_bars(bars, str(location)).count() == bars.count()
    files = list(
        Path(VersionedOutput(spark, str(location)).current()).glob("year=*/*.parquet")
    )
    assert sum(pq.ParquetFile(file).metadata.num_rows for file in files) == bars.count()
    for file in files:
        keys = [
            (row["symbol"], row["timestamp"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)
        assert {f"year={timestamp.year}" for _, timestamp in keys} == {file.parent.name}


def test_failed_export_keeps_previous_version_current(spark, tmp_path):
    bars = closes(spark, A=[1.0, 2.0])
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    export_bars(bars, str(tmp_path))
    first_version_path = output.current()
    with pytest.raises(PySparkException):
        export_bars(
            bars.withColumn("close", F.expr("DOUBLE(raise_error('made-up failure'))")),
            str(tmp_path),
        )
    assert (
        output.current() == first_version_path
        and spark.read.parquet(first_version_path).count() == 2
    )
    export_bars(bars.where("close = 2"), str(tmp_path))
    assert spark.read.parquet(output.current()).count() == 1


def test_candle_export_is_partitioned_by_grain(spark, tmp_path):
    export_candles(closes(spark, A=[1.0] * 40), str(tmp_path))
    export_path = VersionedOutput(spark, str(tmp_path)).current()
    counts = {
        grain: spark.read.parquet(f"{export_path}/grain={grain}").count()
        for grain in ("day", "week", "month")
    }
    assert counts == {"day": 40, "week": 6, "month": 2}


def test_materialized_results_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert (
            file.startswith(get_checkpoint_root(spark).removeprefix("file:"))
            and Path(file).exists()
        )
    assert not Path(file).exists()
    assert outer_df.count() == 3
