"""Warehouse tables written by the jobs, stored under a single root folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.analytics.closes import last_closes_by_day
from barloom.functions.times import (
    Moment,
    truncate_to_day,
    timestamp_literal,
    utc_month,
    utc_week,
)
from barloom.operators.latest import latest_per_key
from barloom.schemas import BAR_COLUMNS, BAR_KEY, MESSAGE_ORDER
from barloom.session import configure
from barloom.sources import catalog
from barloom.sources.changes import ChangeBatch, stream_changes_into, follow
from barloom.sources.external import ExternalTable
from barloom.sources.files import Folder
from barloom.sources.footprint import FULL_SCAN, ScanScope
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.scratch import materialize, create_scratch_folder

MESSAGE_POSITION_SCHEMA = "recorded_at TIMESTAMP, partition BIGINT, offset BIGINT"


class BarsTable(KeyedTable):
    """Stores the current bar for each symbol and timestamp.

    In addition to its measures, each bar carries lineage metadata: either the position of its latest message,
    which stops late-arriving older messages from overwriting it, or its number of vendor versions.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            f"{schemas.BARS_SCHEMA}, {MESSAGE_POSITION_SCHEMA}, versions BIGINT",
            BAR_KEY,
            time="timestamp",
        )

    def bars(self, start: Moment | None = None, end: Moment | None = None) -> DataFrame:
        return self.read(start, end).select(*BAR_COLUMNS)

    def monthly_counts(self, symbols: DataFrame) -> DataFrame:
        """Return a lower bound on the number of `bars` per symbol and `month`. May include additional symbols.

        The counts come from a summary table maintained from this table's change stream. Upserts are counted
        incrementally without reading stored bars, while deletes trigger a recount of the affected months.
        """
        columns_ddl = "month DATE, bars BIGINT, earliest TIMESTAMP, latest TIMESTAMP"
        table = self._summary(
            "month_spans",
            columns_ddl,
            utc_month(),
            _compute_month_spans,
            _extend_month_spans,
        )
        return (
            table.read(near=ScanScope.of_symbols(symbols))
            .select("symbol", "month", "bars")
            .fillna({"bars": 0})
        )

    def daily_closes(self, symbols: DataFrame) -> DataFrame:
        """Return the last usable close per symbol and day. May include additional symbols.

        Backed by a summary table, like `monthly_counts`.
        """
        columns_ddl = "day TIMESTAMP, timestamp TIMESTAMP, close DOUBLE"
        table = self._summary(
            "daily_closes", columns_ddl, truncate_to_day(), last_closes_by_day
        )
        return table.read(near=ScanScope.of_symbols(symbols)).where("close IS NOT NULL")

    def bars_of_months(
        self, months: DataFrame, start: Moment | None = None
    ) -> DataFrame:
        """Return the bars at or after `start` for the given (`symbol`, `month`) pairs."""
        return self._bars_in(
            months, "month", utc_month(), ScanScope.of(months, F.col("month")), start
        )

    def bars_of_weeks(self, weeks: DataFrame) -> DataFrame:
        """Return the bars for the given (`symbol`, `week_start`) pairs."""
        months = F.expr(
            "explode(array(trunc(week_start, 'month'), trunc(week_start + 6, 'month')))"
        )
        return self._bars_in(
            weeks, "week_start", utc_week(), ScanScope.of(weeks, months)
        )

    def seed(self, bars: DataFrame) -> BarsTable:
        """Load bars with unique keys into a new table. Does nothing if the table has ever been written to."""
        if self.create().is_new():
            self.upsert(bars)
        return self

    def upsert_messages(
        self, bars: DataFrame, recorded_since: Moment | None = None
    ) -> DataFrame:
        """Upsert the latest message per key, unless a newer one is already stored, and return the written rows.

        A message does overwrite a row with the same position, so a replay reverts patches. The lookup uses Parquet
        statistics to skip stored bars outside the messages' scan scope or recorded before `recorded_since`.
        """
        latest_df = latest_per_key(bars, BAR_KEY, MESSAGE_ORDER)
        if not self.is_new():
            positions_df = self._places(recorded_since, ScanScope.of(bars)).selectExpr(
                "symbol AS _symbol",
                "timestamp AS _timestamp",
                "struct(recorded_at, partition, offset) AS _place",
            )
            is_stale = "symbol = _symbol AND timestamp = _timestamp AND struct(recorded_at, partition, offset) < _place"
            latest_df = latest_df.join(positions_df, F.expr(is_stale), "left_anti")
        return self.upsert(latest_df)

    def upsert_bars(self, bars: DataFrame) -> DataFrame:
        """Unconditionally upsert bars with unique keys and return the written rows.

        Each bar inherits the message position of the row it replaces, so a newer message or a replay
        can overwrite it, but a message that was already stale cannot.
        """
        if not self.is_new() and not (positions_df := self._places(None)).isEmpty():
            matched_df = positions_df.join(
                bars.select(*BAR_KEY), list(BAR_KEY), "left_semi"
            )
            bars = bars.join(
                latest_per_key(matched_df, BAR_KEY, MESSAGE_ORDER),
                list(BAR_KEY),
                "left",
            )
        return self.upsert(bars)

    def _places(self, since: Moment | None, scope: ScanScope = FULL_SCAN) -> DataFrame:
        predicate = (
            F.col("recorded_at").isNotNull()
            if since is None
            else F.col("recorded_at") >= timestamp_literal(since)
        )
        return self.versions(scope).where(predicate).select(*BAR_KEY, *MESSAGE_ORDER)

    def _bars_in(
        self,
        periods: DataFrame,
        period_col: str,
        period_expr: Column,
        scope: ScanScope,
        start: Moment | None = None,
    ) -> DataFrame:
        def filter_to_periods(df: DataFrame) -> DataFrame:
            return df.withColumn(period_col, period_expr).join(
                periods, ["symbol", period_col], "left_semi"
            )

        return self.read(start, narrow=filter_to_periods, near=scope).select(
            *BAR_COLUMNS
        )

    def _summary(
        self,
        name: str,
        columns_ddl: str,
        period_expr: Column,
        aggregate: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> KeyedTable:
        """Refresh and return a summary table keyed by symbol and period (the first column of `columns_ddl`).

        If given, `merge` combines existing summary rows with the aggregated upserts, so no other bars are read.
        """
        key = ["symbol", columns_ddl.split()[0]]
        table = KeyedTable(
            self.spark,
            f"{self.folder.location}/_derived/{name}",
            f"symbol STRING, {columns_ddl}",
            key,
        )

        def apply_changes(changes: ChangeBatch) -> None:
            if changes.is_snapshot:
                table.upsert(aggregate(changes.rows))
                return
            if merge and changes.gone is None:
                table.upsert(
                    merge(
                        table.read(near=ScanScope.of_symbols(changes.rows)),
                        aggregate(changes.rows),
                    )
                )
                return
            affected_df = changes.keys(*BAR_KEY).select(
                "symbol", period_expr.alias(key[1]), utc_month().alias("_month")
            )
            affected_df = materialize(affected_df.distinct())
            bars = self._bars_in(
                affected_df,
                key[1],
                period_expr,
                ScanScope.of(affected_df, F.col("_month")),
            )
            table.upsert(affected_df.join(aggregate(bars), key, "left"))

        return stream_changes_into(self, table, apply_changes)


def _compute_month_spans(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", utc_month().alias("month")).agg(
        F.count("*").alias("bars"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


def _extend_month_spans(known: DataFrame, written: DataFrame) -> DataFrame:
    """Merge the `written` month spans into the `known` ones and return the months whose count increased.

    Counts are lower bounds: only bars guaranteed to be new are added, which makes the merge idempotent. Disjoint
    spans share no bars, so their counts are summed. For overlapping spans, each count is increased by the number
    of the other span's endpoints that fall outside it, and the larger result is used.
    """
    known = known.selectExpr(
        "symbol", "month", "bars AS _bars", "earliest AS _earliest", "latest AS _latest"
    )
    lower_bound_sql = """CASE
        WHEN _bars IS NULL THEN bars
        WHEN earliest > _latest OR latest < _earliest THEN bars + _bars
        ELSE greatest(
            _bars + INT(earliest < _earliest) + INT(latest > _latest),
            bars + INT(_earliest < earliest) + INT(_latest > latest)
        ) END"""
    merged_df = written.join(known, ["symbol", "month"], "left").withColumn(
        "bars", F.expr(lower_bound_sql)
    )
    return merged_df.where("_bars IS NULL OR bars > _bars").selectExpr(
        "symbol",
        "month",
        "bars",
        "least(earliest, _earliest) AS earliest",
        "greatest(latest, _latest) AS latest",
    )


class Warehouse:
    """A namespace of tables, each in its own folder under `<root>/<namespace>`, plus the streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "market"):
        self.spark = configure(spark)
        self.name = namespace
        self.namespace = Folder(spark, f"{str(root).rstrip('/')}/{namespace}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse on shared storage for the lifetime of this process."""
        return cls(spark, create_scratch_folder(spark))

    @cached_property
    def bars(self) -> BarsTable:
        return BarsTable(self.spark, self.location("bars"))

    @cached_property
    def averages(self) -> KeyedTable:
        return self.table("sma", schemas.AVERAGES_SCHEMA, BAR_KEY, time="timestamp")

    @cached_property
    def rejected_messages(self) -> KeyedTable:
        """Invalid messages, with the rejection reason and the raw payload."""
        return self.table(
            "rejected_messages",
            f"{MESSAGE_POSITION_SCHEMA}, reason STRING, value BINARY",
            ["partition", "offset"],
        )

    @cached_property
    def redrive_outcomes(self) -> KeyedTable:
        """The redrive outcome of each quarantined message, with its bar key if it has one."""
        schema = "partition BIGINT, offset BIGINT, outcome STRING, symbol STRING, timestamp TIMESTAMP"
        return self.table("redrive_outcomes", schema, ["partition", "offset"])

    @cached_property
    def purged_bars(self) -> KeyedTable:
        """Full copies of purged bars, with the purge reason."""
        return self.table(
            "purged_bars", f"{self.bars.ddl}, reason STRING", BAR_KEY, time="timestamp"
        )

    @cached_property
    def retired_bars(self) -> KeyedTable:
        """Full copies of the bars for symbols removed from the symbol list."""
        return self.table("retired_bars", self.bars.ddl, BAR_KEY, time="timestamp")

    @cached_property
    def rejected_patches(self) -> KeyedTable:
        return self.table(
            "rejected_patches", f"{schemas.PATCHES_SCHEMA}, reason STRING", ["patch_id"]
        )

    @cached_property
    def rejected_vendor_bars(self) -> KeyedTable:
        return self.table(
            "rejected_vendor_bars", schemas.VENDOR_BARS_SCHEMA, ["fetch_seq"]
        )

    def create(self) -> Warehouse:
        """Create the namespace, the bars table and the averages table if they don't exist."""
        self.namespace.create()
        self.bars.create()
        self.averages.create()
        return self

    def register(
        self, database: str | None = None, bars_name: str = "bars"
    ) -> Warehouse:
        """Register the core tables in the Spark catalog, if absent, as `<database>.<bars_name>` and `<database>.sma`.

        The database name defaults to the namespace. Once registered, writes from any session that shares the
        catalog are visible to all such sessions under these names.
        """
        database = database or self.name
        catalog.create_database(Folder(self.spark, self.location("_catalog")), database)
        for name, (table, public_schema) in zip(
            (bars_name, "sma"), self._core_tables().values()
        ):
            table.register(f"{database}.{name}", public_schema.names)
        return self

    def mirror(self, name: str, target: ExternalTable) -> None:
        """Replicate `bars` or `sma` to an external table: a full snapshot first, then incremental changes from any job."""
        table, public_schema = self._core_tables()[name]
        checkpoint = self.progress(f"mirror-{name}-{target.identity}")
        follow(
            table.create(),
            checkpoint,
            lambda changes: target.apply(changes, public_schema),
        )

    def _core_tables(self) -> dict[str, tuple[KeyedTable, StructType]]:
        return {
            "bars": (self.bars, StructType.fromDDL(schemas.BARS_SCHEMA)),
            "sma": (self.averages, self.averages.schema),
        }

    def table(
        self, name: str, schema: str, key: Sequence[str], time: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.location(name), schema, key, time)

    def location(self, name: str) -> str:
        return f"{self.namespace.location}/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the default checkpoint location for a stream."""
        return self.location(f"_progress/{stream_name}")
