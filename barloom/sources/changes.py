"""Change data capture between tables: files written to the source table feed a stream that updates the target.

Progress is tracked only in the stream's Spark checkpoint, so writers need no knowledge of downstream consumers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.operators.latest import latest_per_key
from barloom.sources.keyed_table import BASE, DELETIONS, MERGED, KeyedTable, TablePart
from barloom.sources.landed import process_available_batches


class IncompleteWriteError(RuntimeError):
    """Raised when a stream finds files from an in-progress or failed write. The next run retries the batch."""


class ChangeBatch(NamedTuple):
    """A batch of upserted rows (`rows`) and deleted keys (`gone`); either is None if there are none.

    The first batch is a full table snapshot and has `is_snapshot` set. Rows rewritten by a compaction are
    redelivered only if the folder of one of the compacted commits has expired.
    """

    rows: DataFrame | None
    gone: DataFrame | None = None
    is_snapshot: bool = False

    def keys(self, *names: str) -> DataFrame:
        first, *rest = (
            df.select(*names) for df in (self.rows, self.gone) if df is not None
        )
        return first.unionByName(*rest) if rest else first

    def apply_to(self, table: KeyedTable) -> None:
        if self.rows is not None:
            table.upsert(self.rows)
        if self.gone is not None:
            table.delete(self.gone)


def follow(
    table: KeyedTable, checkpoint: str, handler: Callable[[ChangeBatch], object]
) -> None:
    """Pass all changes to the table since the last run to `handler`. If it fails, the batch is redelivered."""
    has_incomplete_write = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_incomplete_write
        if has_incomplete_write := table.is_being_written():
            raise IncompleteWriteError(table.folder.location)
        if batch_id == 0:
            handler(ChangeBatch(table.read(), is_snapshot=True))
        elif changes := _compute_net_changes(table, batch_df):
            handler(changes)

    # Declare only metadata columns: a batch just identifies new commits, and Spark would read every declared column.
    metadata_fields = [
        field
        for field in StructType.fromDDL(table.stored_ddl)
        if field.name not in table.schema.names
    ]
    reader = table.spark.readStream.schema(StructType(metadata_fields)).option(
        "ignoreMissingFiles", True
    )
    try:
        process_available_batches(
            reader.parquet(table.folder.location), checkpoint, process_batch
        )
    except StreamingQueryException as exc:
        if has_incomplete_write:
            raise IncompleteWriteError(table.folder.location) from exc
        raise


def stream_changes_into(
    source: KeyedTable, target: KeyedTable, handler: Callable[[ChangeBatch], object]
) -> KeyedTable:
    """Run `follow` with the checkpoint inside `target` (created if missing), so neither is lost without the other."""
    follow(source, f"{target.create().folder.location}/_checkpoint", handler)
    return target


def _compute_net_changes(table: KeyedTable, batch_df: DataFrame) -> ChangeBatch | None:
    """Return the latest change for each key, or None if there are no commits to read."""
    parts = _get_parts_to_read(
        table, {commit for (commit,) in batch_df.select("commit").distinct().collect()}
    )
    if not parts:
        return None
    kinds = {part.kind for part in parts}
    changes = table.scan(parts)
    if len(parts) > 1:
        changes = latest_per_key(changes, table.key, ["commit"])
    return ChangeBatch(
        (
            changes.where("_deleted IS NULL").select(*table.schema.names)
            if kinds != {DELETIONS}
            else None
        ),
        changes.where("_deleted").select(*table.key) if DELETIONS in kinds else None,
    )


def _get_parts_to_read(table: KeyedTable, batch_commits: set[int]) -> list[TablePart]:
    """Return the committed parts that a consumer must read after receiving files from `batch_commits`.

    A compaction only repeats the writes since the previous one. If all of those still exist, the consumer reads them
    instead, so its work scales with change volume rather than table size. Otherwise it reads every part from this
    batch onwards.
    """
    committed_parts = table.commits()
    new_parts = [part for part in committed_parts if part.commit in batch_commits]
    change_parts = [part for part in new_parts if part.kind not in (BASE, MERGED)]
    if change_parts == new_parts:
        return change_parts
    previous_snapshot = [
        part
        for part in committed_parts
        if part < new_parts[0] and part.kind in (BASE, MERGED)
    ][-1:]
    available_commits = {part.commit for part in committed_parts}
    if (
        previous_snapshot
        and available_commits.issuperset(
            range(previous_snapshot[0].commit, new_parts[-1].commit)
        )
        and not table.scan(previous_snapshot).isEmpty()
    ):
        return change_parts
    return committed_parts[committed_parts.index(new_parts[0]) :]
