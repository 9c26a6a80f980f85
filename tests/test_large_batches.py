"""Tests that large writes are propagated and merged without redundant table scans. All data is synthetic."""

from datetime import timedelta

from barloom import schemas
from barloom.analytics.averages import build_sma_rows, join_averages
from barloom.jobs.serving import refresh_serving_data
from barloom.sources import keyed_table
from barloom.sources.serving import ServingStore
from tests.build import closes, day, create_df
from tests.compare import assert_results_equal


def create_daily_bars_df(spark, days, close=1.0):
    return create_df(
        spark,
        schemas.BARS_SCHEMA,
        [{"symbol": "A", "timestamp": day(n), "close": close} for n in days],
    )


def test_upserts_are_counted_without_reading_stored_bars(spark, warehouse, monkeypatch):
    bars_table = warehouse.bars.seed(create_daily_bars_df(spark, [10, 11, 13]))

    def get_monthly_counts() -> dict[int, int]:
        return {
            row.month.month: row.bars
            for row in bars_table.monthly_counts(
                create_daily_bars_df(spark, [0])
            ).collect()
        }

    assert get_monthly_counts() == {1: 3}
    monkeypatch.delattr(type(bars_table), "_bars_in")
    for days, expected in [
        ([14, 15, 40], {1: 5, 2: 1}),
        ([14, 15, 40], {1: 5, 2: 1}),
        ([9, 11, 16], {1: 7, 2: 1}),
        ([12, 39, 40, 41, 42], {1: 7, 2: 4}),
    ]:
        bars_table.upsert_bars(create_daily_bars_df(spark, days))
        assert get_monthly_counts() == expected


def test_large_merge_returns_same_rows_with_single_shuffle(
    spark, warehouse, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    null_symbol_df = create_df(
        spark, schemas.BARS_SCHEMA, [{"timestamp": day(0), "close": 5.0}]
    )
    bars_table = warehouse.bars.seed(
        closes(spark, A=[1.0, 1.0], B=[1.0], C=[1.0], D=[1.0]).union(null_symbol_df)
    )
    bars_table.upsert(closes(spark, A=[2.0], E=[2.0]).union(null_symbol_df))
    bars_table.delete(closes(spark, B=[None], C=[None], E=[None]))
    bars_table.upsert(closes(spark, A=[None], B=[3.0]))
    expected_df = (
        closes(spark, A=[None, 1.0], B=[3.0], D=[1.0])
        .union(null_symbol_df)
        .union(null_symbol_df)
    )
    assert_results_equal(bars_table.bars(), expected_df)

    monkeypatch.setattr(keyed_table, "MAX_JOINED_CHANGE_BYTES", 0)
    assert_results_equal(bars_table.bars(), expected_df)
    assert (
        bars_table.bars()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_serving_refresh_after_large_writes_matches_full_recomputation(
    spark, tmp_path, warehouse, tiny_slices, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_JOINED_CHANGE_BYTES", 0)
    store = ServingStore(spark, str(tmp_path / "served"))
    latest_closes = {}
    warehouse.create()
    for batch_index, days in enumerate(
        [range(0, 400, 2), [-3, 51, 52, 399], range(101, 141, 2), [120, 300]]
    ):
        batch_closes = {
            day(n) + timedelta(microseconds=n % 3): float(n + batch_index) for n in days
        }
        latest_closes.update(batch_closes)
        warehouse.bars.upsert_bars(
            create_df(
                spark,
                "symbol STRING, timestamp TIMESTAMP, close DOUBLE",
                to_bar_records(batch_closes),
            )
        )
        refresh_serving_data(warehouse, store, None)
    expected_df = create_df(spark, schemas.BARS_SCHEMA, to_bar_records(latest_closes))
    served_df = join_averages(store.bars.read(), store.averages.read())
    assert_results_equal(
        served_df, join_averages(expected_df, build_sma_rows(expected_df))
    )


def to_bar_records(closes_by_time: dict) -> list[dict]:
    return [
        {"symbol": "A", "timestamp": ts, "close": close}
        for ts, close in closes_by_time.items()
    ]
