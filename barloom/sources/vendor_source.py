"""Spark data source for the price vendor, with filter pushdown to limit the data requested.

    register_vendor_source(spark)
    spark.read.format("vendor").load().where("symbol IN ('FPT.VN', 'HPG.VN') AND bar_time >= '2024-07-01'")

Rows follow `schemas.VENDOR_BARS_SCHEMA`. Comparisons on `symbol` and `bar_time` are used for partition pruning.

* By default, the source queries the live vendor. Each partition covers a group of symbols over at most one calendar
  year. The options are `client` (`module:function`), `symbols` (a JSON list, optional if the query filters on symbol),
  `start` and `end` (default dates for bounds the query omits) and `connections` (the number of symbol groups).
* Given a path, it reads the vendor's bulk Parquet archive through PyArrow, with one partition per row group.

Spark caches the most recently planned partitions on the loaded DataFrame, so reusing one `load()` with different
filters returns incorrect rows. `read_live_vendor` and `read_vendor_archive` pin the pushed filters, so their results
are safe to reuse.
"""

from __future__ import annotations

import json
import pkgutil
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.workers import pickle_module_by_value
from barloom.schemas import VENDOR_BARS_SCHEMA
from barloom.sources.files import Folder
from barloom.sources.vendor_client import to_vendor_rows, yahoo_finance

_TICK = timedelta(microseconds=1)
_DAY = timedelta(days=1)

# Hadoop file system schemes that PyArrow also supports, mapped to their PyArrow path prefixes.
_ARROW_PREFIXES = {"file": "", "hdfs": "hdfs:", "s3": "s3:", "s3a": "s3:", "gs": "gs:"}


def register_vendor_source(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(VendorSource)
    return spark


def read_live_vendor(
    spark: SparkSession,
    symbols: Collection[str],
    predicate: Column | str,
    client: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read the vendor rows for `symbols` that match `predicate`. Each evaluation queries the vendor again."""
    return _scan(
        spark,
        predicate,
        symbols=json.dumps(list(symbols)),
        client=client or "",
        connections=connections,
    )


def read_vendor_archive(
    spark: SparkSession, location: str, predicate: Column | str
) -> DataFrame:
    """Read the archive rows that match `predicate` from any file system Spark supports.

    Falls back to Spark's Parquet reader if PyArrow doesn't support the file system. That reader skips the same
    row groups, but only after launching their tasks.
    """
    scheme, _, path = Folder(spark, location).qualified().partition(":")
    if scheme not in _ARROW_PREFIXES:
        return spark.read.schema(VENDOR_BARS_SCHEMA).parquet(location).where(predicate)
    return _scan(spark, predicate, path=_ARROW_PREFIXES[scheme] + path)


def count_vendor_scans(df: DataFrame) -> int:
    """Count the vendor source scans in the optimized query plan."""
    return (
        df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("RelationV2[fetch_seq")
    )


def _scan(spark: SparkSession, predicate: Column | str, **options: object) -> DataFrame:
    df = (
        register_vendor_source(spark)
        .read.load(format=VendorSource.name(), **options)
        .where(predicate)
    )
    # Pushdown barrier: always true, but nondeterministic, so Spark can't push later filters past it.
    return df.where(F.monotonically_increasing_id() >= 0)


class VendorSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "vendor"

    def schema(self) -> str:
        return VENDOR_BARS_SCHEMA

    def reader(self, schema: StructType) -> VendorReader:
        return (ArchiveReader if "path" in self.options else LiveReader)(
            dict(self.options), to_arrow_schema(schema)
        )


class VendorReader(source.DataSourceReader):
    """Base reader that tracks the requested `symbols` and time range [`start`, `end`). None means unrestricted."""

    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        self.options = options
        self.schema = schema
        self.symbols: set[str] | None = (
            set(json.loads(options["symbols"])) if "symbols" in options else None
        )
        self.start: datetime | None = None
        self.end: datetime | None = None

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Push down the supported filters and return the rest for Spark to evaluate."""
        return [predicate for predicate in filters if not self._narrow(predicate)]

    def wanted(self) -> ds.Expression:
        """Combine the pushed filters into a single PyArrow predicate."""
        predicate = ds.scalar(True)
        bar_time = ds.field("bar_time")
        if self.symbols is not None:
            predicate &= ds.field("symbol").isin(
                pa.array(sorted(self.symbols), pa.string())
            )
        if self.start:
            predicate &= bar_time >= self.start
        return predicate & (bar_time < self.end) if self.end else predicate

    def _narrow(self, predicate: source.Filter) -> bool:
        match predicate:
            case source.EqualTo(("symbol",), symbol):
                self._among([symbol])
            case source.In(("symbol",), symbols):
                self._among(symbols)
            case source.GreaterThanOrEqual(("bar_time",), bound):
                self._from(bound)
            case source.GreaterThan(("bar_time",), bound):
                self._from(bound + _TICK)
            case source.LessThan(("bar_time",), bound):
                self._before(bound)
            case source.LessThanOrEqual(("bar_time",), bound):
                self._before(bound + _TICK)
            case source.EqualTo(("bar_time",), bound):
                self._from(bound)
                self._before(bound + _TICK)
            case _:
                return False
        return True

    def _among(self, symbols: Collection[str | None]) -> None:
        non_null_symbols = {symbol for symbol in symbols if symbol is not None}
        self.symbols = (
            non_null_symbols
            if self.symbols is None
            else self.symbols & non_null_symbols
        )

    def _from(self, bound: datetime) -> None:
        self.start = max(bound, self.start or bound).astimezone(UTC)

    def _before(self, bound: datetime) -> None:
        self.end = min(bound, self.end or bound).astimezone(UTC)


class LiveReader(VendorReader):
    """Calls the vendor client once per symbol and year. A request that raises fails its task, which Spark retries."""

    def partitions(self) -> Sequence[source.InputPartition]:
        if self.symbols is None:
            raise ValueError("name the symbols, in the option `symbols` or in a filter")
        symbols = sorted(self.symbols - {""})
        connections = int(self.options.get("connections", 8))
        symbol_groups = [
            symbols[i::connections] for i in range(min(connections, len(symbols)))
        ]
        requests = [
            (group, *date_range)
            for date_range in self._years()
            for group in symbol_groups
        ]
        return [
            source.InputPartition((partition_id, *request))
            for partition_id, request in enumerate(requests)
        ]

    def read(self, partition: source.InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        partition_id, symbols, start, end = partition.value
        client = (
            pkgutil.resolve_name(self.options["client"])
            if self.options.get("client")
            else yahoo_finance
        )
        next_seq = partition_id << 32
        for symbol in symbols:
            pdf = to_vendor_rows(symbol, client(symbol, start, end))
            volume = (
                pdf["volume"]
                .where(pdf["volume"].abs() < 2**63)
                .floordiv(1)
                .astype("Int64")
            )
            seq_numbers = range(next_seq, next_seq + len(pdf))
            next_seq = next_seq + len(pdf)
            pdf = pdf.assign(
                fetch_seq=seq_numbers, fetched_at=datetime.now(UTC), volume=volume
            )
            table = pa.Table.from_pandas(
                pdf, self.schema, preserve_index=False, safe=False
            )
            yield from table.filter(self.wanted()).to_batches()

    def _years(self) -> list[tuple[date, date]]:
        """Split the requested date range by calendar year.

        Vendor dates are in the exchange's time zone, so pushed bounds are padded by a day here and the exact
        bounds are applied to the fetched rows.
        """
        start = date.fromisoformat(self.options.get("start", "2020-01-01"))
        end = (
            date.fromisoformat(self.options["end"])
            if "end" in self.options
            else datetime.now(UTC).date() + 2 * _DAY
        )
        start = self.start.date() - _DAY if self.start else start
        end = (self.end - _TICK).date() + 2 * _DAY if self.end else end
        year_starts = (
            date(year, 1, 1)
            for year in range((start + _DAY).year + 1, (end - 2 * _DAY).year + 1)
        )
        is_empty = start >= end or (self.start and self.end and self.start >= self.end)
        return [] if is_empty else list(pairwise([start, *year_starts, end]))


class ArchiveReader(VendorReader):
    """Reads the Parquet row groups whose min/max statistics for symbol and time overlap the pushed filters."""

    def partitions(self) -> Sequence[source.InputPartition]:
        files = ds.dataset(self.options["path"], self.schema).get_fragments()
        row_groups = (
            row_group
            for file in files
            for row_group in file.split_by_row_group(self.wanted(), self.schema)
        )
        return [source.InputPartition(row_group) for row_group in row_groups]

    def read(self, partition: source.InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from partition.value.to_batches(
                self.schema, filter=self.wanted(), use_threads=False
            )


pickle_module_by_value(__name__)
