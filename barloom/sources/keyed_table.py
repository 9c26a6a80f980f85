"""Merge-on-read upserts on partitioned Parquet: append changed rows and resolve the latest row per key at read time.

Late-arriving bars can be years old, so rewriting the partitions that a batch touches would rewrite most
of the table for every batch. Instead, a write appends only its own rows. A read scans the large base
once, without a shuffle, as long as the changes are small enough for Spark to broadcast their keys.
Otherwise it shuffles all versions once, by key.

Each write adds the partitions `kind=<kind>/commit=<n>/_year=<year>`, which become visible once Spark writes
the `_SUCCESS` marker. Existing files are never modified or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.functions.times import Moment, utc_year, within, year_of
from barloom.operators.latest import latest_per_key
from barloom.sources import catalog
from barloom.sources.files import Folder, NewFolder
from barloom.sources.footprint import FULL_SCAN, PAGE_OPTIONS, ScanScope

# For the years it covers, a base commit supersedes all earlier commits. A merged commit supersedes all but the base.
BASE = "base"
MERGED = "merged"
CHANGES = "changes"
DELETIONS = "deletions"

DEFINITION = "_definition"

MAX_CHANGE_COMMITS = 32
MAX_CHANGE_SHARE = 0.25
# Above this size, the changes have too many keys to broadcast.
MAX_JOINED_CHANGE_BYTES = 24 << 20

KeyFilter = Callable[[DataFrame], DataFrame]


class TablePart(NamedTuple):
    """A whole commit, or one of its year partitions."""

    commit: int
    kind: str
    year: int | None = None

    @property
    def whole(self) -> TablePart:
        return TablePart(self.commit, self.kind)

    @property
    def folder(self) -> str:
        return f"kind={self.kind}/commit={self.commit}" + (
            "" if self.year is None else f"/_year={self.year}"
        )


class KeyedTable:
    """A table with one current row per `key`, partitioned by the year of the key column `time` if given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        time: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.ddl = schema
        self.key = list(key)
        self.time = time
        self.stored_ddl = f"{schema}, _deleted BOOLEAN, kind STRING, commit BIGINT" + (
            ", _year INT" if time else ""
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def create(self) -> KeyedTable:
        """Create the table if it doesn't exist. An existing table keeps its rows and must have the same schema and key."""
        definition = f"{StructType.fromDDL(self.stored_ddl).simpleString()} keyed by {', '.join(self.key)}"
        existing = self.folder.read_text(DEFINITION)
        if not existing:
            self.folder.write_text(DEFINITION, definition)
        elif existing != definition:
            raise ValueError(
                f"{self.folder.location} holds {existing}, not {definition}"
            )
        return self

    def register(self, name: str, columns: Sequence[str]) -> None:
        """Register the table in the catalog as `<name>_versions`, and its current rows as the view `name`. Requires `time`."""
        versions_table = f"{name}_versions"
        catalog.create_table(
            self.create().folder, versions_table, f"{self.ddl}, _deleted BOOLEAN"
        )
        self._update_catalog()
        base, changes = (
            f"(SELECT * FROM {versions_table} WHERE commit {op} 0)" for op in "=>"
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS {self._current_rows(columns, base, changes)}"
        )

    def is_new(self) -> bool:
        """Return whether the table has no completed commits."""
        return not self.commits()

    def commits(self) -> list[TablePart]:
        """Return the completed commits, oldest first."""
        return self._list("_SUCCESS")

    def is_being_written(self) -> bool:
        """Return whether the latest commit has data files but no `_SUCCESS` marker."""
        latest = self._list()[-1:]
        file_pattern = "*/part-*" if self.time else "part-*"
        return latest != self.commits()[-1:] and bool(
            self.folder.matches(f"{latest[0].folder}/{file_pattern}")
        )

    def read(
        self,
        start: Moment | None = None,
        end: Moment | None = None,
        narrow: KeyFilter = lambda rows: rows,
        near: ScanScope = FULL_SCAN,
    ) -> DataFrame:
        """Return the current rows, pruning the scan to the inclusive time range and the scope `near`.

        `narrow` filters rows by key before versions are merged, since Spark won't push a join down that far.
        """
        return self._current(
            self._live(), lambda rows: narrow(self._pruned(rows, start, end, near))
        )

    def versions(self, near: ScanScope = FULL_SCAN) -> DataFrame:
        """Return the current rows and those replaced or deleted since the last compaction, as a plain scan."""
        return (
            self._pruned(self.scan(self._live()), near=near)
            .where("_deleted IS NULL")
            .select(*self.schema.names)
        )

    def scan(self, parts: Collection[TablePart]) -> DataFrame:
        """Read the raw rows of `parts`, including the `commit` column and the `_deleted` tombstone flag."""
        if not parts and not self.folder.exists():
            raise FileNotFoundError(f"no table at {self.folder.location}")
        reader = self.spark.read.schema(self.stored_ddl).option(
            "basePath", self.folder.location
        )
        return reader.parquet(*map(self._location, parts))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or fully replace rows, which must have unique keys, and return them as written.

        Columns missing from `rows` are stored as null.
        """
        return self.scan([self._change(rows.drop("_deleted"), CHANGES)]).select(
            *self.schema.names
        )

    def delete(self, keys: DataFrame) -> None:
        """Write tombstones for `keys`, which must be unique. The next compaction drops any matching rows from the base."""
        if self._live():
            self._change(
                keys.select(*self.key, F.lit(True).alias("_deleted")), DELETIONS
            )

    def compact(self) -> None:
        """Rewrite only the years that have changes, clustered by key so that key filters can skip files."""
        live_parts = self._live()
        if changed_years := {part.year for part in live_parts if part.kind != BASE}:
            rows = self._current(
                [part for part in live_parts if part.year in changed_years]
            )
            cluster_cols = [utc_year(self.time), *self.key] if self.time else self.key
            self._write(rows.repartitionByRange(*cluster_cols), BASE, changed_years)

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer use, which a storage retention policy can expire.

        Deletion commits are excluded, since they are a lagging stream's only record of the deleted keys.
        The catalog is updated first, in case a writer stopped while it still pointed to these folders.
        """
        self._update_catalog()
        live_parts = set(self._live())
        live_commits = {part.whole for part in live_parts}
        unused_parts = [
            commit
            for commit in self.commits()
            if commit not in live_commits and commit.kind != DELETIONS
        ]
        unused_parts += [
            part
            for part in self._parts()
            if part.whole in live_commits and part not in live_parts
        ]
        return [self._location(part) for part in unused_parts]

    def _change(self, rows: DataFrame, kind: str) -> TablePart:
        """Commit `rows`, and merge the change commits once there are too many, to keep reads cheap.

        If the changes are large relative to the base, compact them into the base instead.
        """
        live_parts = self._live()
        new_commit = self._write(rows, kind if live_parts else BASE)
        change_commits = {
            new_commit,
            *(part.whole for part in live_parts if part.kind != BASE),
        }
        if len(change_commits) >= MAX_CHANGE_COMMITS:
            if self._size(change_commits) > MAX_CHANGE_SHARE * self._size(
                [part for part in live_parts if part.kind == BASE]
            ):
                self.compact()
            else:
                self._write(
                    latest_per_key(self.scan(change_commits), self.key, ["commit"]),
                    MERGED,
                )
        return new_commit

    def _write(
        self, rows: DataFrame, kind: str, years: Collection[int | None] = ()
    ) -> TablePart:
        """Write `rows` as a new commit, creating a partition for each of `years` even if it is empty."""
        new_commit = TablePart(
            max((part.commit for part in self._list()), default=0) + 1, kind
        )
        folder = NewFolder(self.spark, self._location(new_commit))
        output_df = self._conform(rows)
        partition_cols = []
        for year in years:
            Folder(self.spark, self._location(new_commit._replace(year=year))).create()
        if self.time:
            year_col = F.coalesce(
                utc_year(self.time),
                F.raise_error(f"a row's {self.time} must not be null"),
            )
            output_df = output_df.withColumn("_year", year_col)
            partition_cols = ["_year"]
        writer = output_df.sortWithinPartitions(
            *partition_cols, *self.key
        ).write.partitionBy(*partition_cols)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.options(**PAGE_OPTIONS).parquet(folder.location, mode="append")
        self._update_catalog()
        return new_commit

    def _update_catalog(self) -> None:
        """Sync the catalog partitions. Each year's base is registered as commit 0, so one statement can replace it."""
        for table_name in catalog.list_tables_at(self.folder):
            locations = {
                (0 if part.kind == BASE else part.commit, part.year): self._location(
                    part
                )
                for part in self._live()
            }
            catalog.set_partitions(self.spark, table_name, locations)

    def _current(
        self, parts: list[TablePart], narrow: KeyFilter = lambda rows: rows
    ) -> DataFrame:
        base_df = narrow(self.scan([part for part in parts if part.kind == BASE]))
        if not (change_commits := {part.whole for part in parts if part.kind != BASE}):
            return base_df.select(*self.schema.names)
        if self._size(change_commits) > MAX_JOINED_CHANGE_BYTES:
            return self._newest_versions(base_df, narrow(self.scan(change_commits)))
        query = self._current_rows(
            self.schema.names, "{base}", "{changes}", may_repeat=len(change_commits) > 1
        )
        return self.spark.sql(
            query, base=base_df, changes=narrow(self.scan(change_commits))
        )

    def _newest_versions(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the current row per key, partitioned and sorted by key so that a join on it needs no further shuffle."""
        versions_df = base.withColumn("commit", F.lit(0)).unionByName(changes)
        windowed_df = versions_df.withColumn(
            "_newest", F.max("commit").over(Window.partitionBy(*self.key))
        )
        # Follow join semantics: a base row with a null key column never matches a change.
        is_null_key_base = (
            f"commit = 0 AND ({' OR '.join(f'{name} IS NULL' for name in self.key)})"
        )
        return windowed_df.where(
            f"(commit = _newest OR {is_null_key_base}) AND _deleted IS NULL"
        ).select(*self.schema.names)

    def _current_rows(
        self, columns: Sequence[str], base: str, changes: str, may_repeat: bool = True
    ) -> str:
        select_list = ", ".join(columns)
        key_list = ", ".join(self.key)
        rank_expr = (
            f"row_number() OVER (PARTITION BY {key_list} ORDER BY commit DESC)"
            if may_repeat
            else "1"
        )
        return f"""
            SELECT {select_list} FROM (SELECT *, {rank_expr} AS _age FROM {changes}) WHERE _age = 1 AND _deleted IS NULL
            UNION ALL SELECT {select_list} FROM {base} LEFT ANTI JOIN {changes} USING ({key_list})"""

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        col_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        } | {"_deleted": "boolean"}
        return rows.selectExpr(
            *(
                f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in col_types.items()
            )
        )

    def _list(self, inside: str = "") -> list[TablePart]:
        parts = []
        for path in self.folder.matches(f"kind=*/commit=*/{inside}".rstrip("/")):
            kind, commit, *year = (
                segment.split("=")[1] for segment in path.split("/") if "=" in segment
            )
            parts.append(TablePart(int(commit), kind, *map(int, year)))
        return sorted(parts)

    def _parts(self) -> list[TablePart]:
        committed = set(self.commits())
        return (
            [part for part in self._list("_year=*") if part.whole in committed]
            if self.time
            else sorted(committed)
        )

    def _live(self) -> list[TablePart]:
        """Return each year's latest base and the change parts that still apply to it."""
        parts_by_year: dict[int | None, list[TablePart]] = {}
        for part in self._parts():
            earlier_parts = parts_by_year.get(part.year, [])
            retained_parts = {
                BASE: [],
                MERGED: [p for p in earlier_parts if p.kind == BASE],
            }.get(part.kind, earlier_parts)
            parts_by_year[part.year] = [*retained_parts, part]
        return [part for parts in parts_by_year.values() for part in parts]

    def _location(self, part: TablePart) -> str:
        return f"{self.folder.location}/{part.folder}"

    def _size(self, parts: Collection[TablePart]) -> int:
        return sum(Folder(self.spark, self._location(part)).size() for part in parts)

    def _pruned(
        self,
        rows: DataFrame,
        start: Moment | None = None,
        end: Moment | None = None,
        near: ScanScope = FULL_SCAN,
    ) -> DataFrame:
        if start is not None:
            rows = rows.where(F.col("_year") >= year_of(start))
        if end is not None:
            rows = rows.where(F.col("_year") <= year_of(end))
        if start is not None or end is not None:
            rows = rows.where(within(start, end, self.time))
        if near.months is not None:
            rows = rows.where(near.has_year("_year") & near.has_time(self.time))
        return rows if near.symbols is None else rows.where(near.has_symbol())
