"""Tests that the change feed emits every change but skips rows only rewritten by compaction. All data is synthetic."""

import pytest

from barloom.sources import keyed_table
from barloom.sources.changes import follow
from barloom.sources.files import remove_if_owned
from tests.build import closes


@pytest.fixture
def news(spark, tmp_path, warehouse):
    """Seed and consume symbols A to D, then return a function that polls for new changes.

    Each poll maps the changed symbols to their close, or to None if deleted.
    """

    def poll_changes() -> dict[str, float | None]:
        closes_by_symbol = {}

        def collect_changes(changes):
            for df in (changes.rows, changes.gone):
                if df is not None:
                    closes_by_symbol.update(
                        (row.symbol, row.asDict().get("close")) for row in df.collect()
                    )

        follow(warehouse.bars, str(tmp_path / "progress"), collect_changes)
        return closes_by_symbol

    warehouse.bars.seed(closes(spark, A=[1.0], B=[1.0], C=[1.0], D=[1.0]))
    assert poll_changes() == dict.fromkeys("ABCD", 1.0)
    return poll_changes


def remove_superseded_files(table) -> None:
    assert all(
        [remove_if_owned(table.spark, location) for location in table.superseded()]
    )


def test_compaction_does_not_redeliver_rows(spark, warehouse, news):
    bars_table = warehouse.bars
    bars_table.upsert(closes(spark, A=[2.0]))
    assert news() == {"A": 2.0}
    bars_table.compact()
    assert news() == {}
    remove_superseded_files(bars_table)
    bars_table.upsert(closes(spark, B=[3.0]))
    bars_table.delete(closes(spark, C=[None]))
    bars_table.compact()
    assert news() == {"B": 3.0, "C": None}


def test_merging_small_commits_does_not_redeliver_rows(
    spark, warehouse, news, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_COMMITS", 2)
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SHARE", 100)
    for symbol in "ABC":
        warehouse.bars.upsert(closes(spark, **{symbol: [2.0]}))
        assert news() == {symbol: 2.0}
    assert warehouse.bars.commits()[-1].kind == keyed_table.MERGED


def test_expired_unread_commits_are_recovered_from_compaction(spark, warehouse, news):
    bars_table = warehouse.bars
    bars_table.upsert(closes(spark, A=[2.0]))
    bars_table.delete(closes(spark, B=[None]))
    bars_table.compact()
    bars_table.upsert(closes(spark, C=[3.0]))
    remove_superseded_files(bars_table)
    assert news() == {"A": 2.0, "B": None, "C": 3.0, "D": 1.0}
    assert news() == {}
