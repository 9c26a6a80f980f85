"""Sink that replicates changes to an external store, such as the database behind the dashboards."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.sources.changes import ChangeBatch
from barloom.sources.files import short_digest

# Takes the connector options and a bounded list of keys. Each key is a dict of column values, with timestamps in UTC.
Deleter = Callable[[Mapping[str, str], list[dict]], object]


class ExternalTable(NamedTuple):
    """A table accessed through a Spark connector. `options` are passed to the connector unchanged.

    The store must treat appends as upserts by primary key, as Cassandra does with the format
    `org.apache.spark.sql.cassandra`. This makes batch writes idempotent.

    Connectors have no common delete API, so the executors call `deleter`, possibly more than once for the same key.
    Without a deleter, deleted rows are overwritten with nulls, which the charts ignore.
    """

    format: str
    options: Mapping[str, str]
    deleter: Deleter | None = None

    @property
    def identity(self) -> str:
        return short_digest(repr((self.format, sorted(self.options.items()))))

    def upsert(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def apply(self, changes: ChangeBatch, schema: StructType) -> None:
        if changes.rows is not None:
            self.upsert(changes.rows.to(schema))
        if changes.gone is None:
            return
        if self.deleter:
            _delete(changes.gone, self.deleter, dict(self.options))
        else:
            self.upsert(changes.gone.to(schema))


def _delete(keys: DataFrame, deleter: Deleter, options: dict[str, str]) -> None:
    def delete_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deleter(options, batch.to_pylist())
            yield batch[:0]

    keys.mapInArrow(delete_batches, keys.schema).write.format("noop").mode(
        "append"
    ).save()
