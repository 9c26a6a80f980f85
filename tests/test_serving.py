"""Test failure recovery at each stage of the streaming pipeline from sources to serving store. All data is synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barloom import schemas
from barloom.analytics.averages import build_sma_rows
from barloom.jobs.serving import refresh_serving_data, sync_serving_store
from barloom.sources.changes import IncompleteWriteError
from barloom.sources.landed import LandedFiles
from barloom.sources.serving import ServingStore
from barloom.sources.topic import FolderTopic
from tests.build import closes, day, create_df, message, messages
from tests.compare import assert_results_equal
from tests.stops import crash_after_next_batch


@pytest.fixture
def store(spark, tmp_path) -> ServingStore:
    return ServingStore(spark, str(tmp_path / "served"))


@pytest.fixture
def downloads(spark, tmp_path) -> LandedFiles:
    return LandedFiles(spark, str(tmp_path / "vendor"), schemas.VENDOR_BARS_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    """Return a topic with one message that corrects the 2024-01-07 close to 20."""
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.append(
        messages(
            spark, [message(0, {"symbol": "A", "timestamp": "2024-01-07", "close": 20})]
        )
    )
    return topic


def append_vendor_bars(downloads: LandedFiles, *rows: tuple[int, int, float]) -> None:
    records = [
        {"fetch_seq": seq, "symbol": "A", "bar_time": day(n), "close": close}
        for seq, n, close in rows
    ]
    create_df(downloads.spark, schemas.VENDOR_BARS_SCHEMA, records).write.parquet(
        downloads.location, mode="append"
    )


def test_no_data_loss_when_each_stream_crashes_before_checkpointing(
    spark, tmp_path, warehouse, store, downloads, monkeypatch
):
    append_vendor_bars(downloads, (1, 6, 1.0))
    patches = LandedFiles(spark, str(tmp_path / "patches"), schemas.PATCHES_SCHEMA)
    correction = {"patch_id": 1, "symbol": "A", "timestamp": day(6), "close": 8.0}
    create_df(spark, schemas.PATCHES_SCHEMA, [correction]).write.parquet(
        patches.location
    )
    warehouse.bars.seed(closes(spark, A=[1.0] * 6))
    refresh_serving_data(warehouse, store, None)

    # One stream each for downloads, monthly counts, averages and patches, plus two for the serving tables.
    num_streams = 6
    crashed_streams = crash_after_next_batch(monkeypatch)
    for _ in range(num_streams):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            sync_serving_store(warehouse, store, None, downloads, patches=patches)
    sync_serving_store(warehouse, store, None, downloads, patches=patches)
    assert len(crashed_streams) == num_streams
    expected = closes(spark, A=[1.0] * 6 + [8.0])
    assert_results_equal(store.bars.read(), expected)
    assert_results_equal(store.averages.read(), build_sma_rows(expected))


def test_late_arriving_download_does_not_overwrite_newer_data(
    spark, warehouse, store, downloads
):
    for rows in ([(5, 0, 2.0)], [(3, 0, 1.0), (4, 1, 7.0)]):
        append_vendor_bars(downloads, *rows)
        sync_serving_store(warehouse, store, [], downloads)
    assert_results_equal(store.bars.read(), closes(spark, A=[2.0, 7.0]))


def test_new_files_with_old_modification_times_are_ingested(
    spark, warehouse, store, downloads, topic
):
    def list_source_files() -> set[Path]:
        return {
            path
            for source in (downloads, topic)
            for path in Path(source.location).glob("*.parquet")
        }

    append_vendor_bars(downloads, (1, 0, 1.0))
    sync_serving_store(warehouse, store, [], downloads, topic)
    processed_files = list_source_files()
    append_vendor_bars(downloads, (2, 1, 2.0))
    topic.append(
        messages(
            spark, [message(1, {"symbol": "A", "timestamp": "2024-01-08", "close": 30})]
        )
    )
    for path in list_source_files() - processed_files:
        os.utime(path, (1e9, 1e9))
    sync_serving_store(warehouse, store, [], downloads, topic)
    assert sorted(row.close for row in store.bars.read().collect()) == [
        1.0,
        2.0,
        20.0,
        30.0,
    ]


def test_sync_applies_latest_change_per_key(spark, warehouse, store):
    bars = warehouse.create().bars.seed(closes(spark, A=[1.0], B=[1.0], C=[1.0]))
    store.catch_up(warehouse)
    bars.upsert_bars(closes(spark, A=[2.0], D=[2.0]))
    bars.delete(closes(spark, A=[None], B=[None]))
    bars.upsert_bars(closes(spark, B=[3.0]))
    store.catch_up(warehouse)
    assert_results_equal(store.bars.read(), closes(spark, B=[3.0], C=[1.0], D=[2.0]))


@pytest.mark.parametrize("finishes", [True, False])
def test_in_progress_write_is_served_only_after_commit(
    spark, warehouse, store, finishes
):
    bars = warehouse.create().bars.seed(closes(spark, A=[1.0]))
    store.catch_up(warehouse)
    uncommitted_dir = Path(bars.folder.location, "kind=changes/commit=2")
    closes(spark, A=[2.0]).write.parquet(str(uncommitted_dir / "_year=2024"))
    with pytest.raises(IncompleteWriteError):
        store.catch_up(warehouse)
    if finishes:
        (uncommitted_dir / "_SUCCESS").touch()
    else:
        bars.upsert_bars(closes(spark, B=[3.0]))
    store.catch_up(warehouse)
    assert_results_equal(
        store.bars.read(),
        closes(spark, A=[2.0]) if finishes else closes(spark, A=[1.0], B=[3.0]),
    )
