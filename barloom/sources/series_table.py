"""Bucketed and sorted bar storage, so that window functions over a series need no shuffle or sort."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import schemas
from barloom.analytics.averages import SMA_LOOKBACK_BARS
from barloom.operators.series import Series
from barloom.operators.slicing import OWNED_COLUMN, SLICE_COLUMN, TASK_COLUMN
from barloom.schemas import BAR_COLUMNS
from barloom.session import get_shuffle_partitions
from barloom.sources.catalog import location_clause
from barloom.sources.editions import VersionedOutput
from barloom.sources.files import Folder, short_digest
from barloom.sources.footprint import PAGE_OPTIONS

_LAYOUT = "_layout"
_BUCKET_KEY = ("symbol", SLICE_COLUMN)
_SORT_KEY = ("symbol", SLICE_COLUMN, TASK_COLUMN, "timestamp")


class SeriesTable:
    """A bucketed, sorted catalog table of bars. Each write creates a new version under `location`.

    Bucketing by symbol alone would cause skew, since the market index may account for a third of all bars. The bucket
    key is therefore (symbol, slice): a short series is a single slice, and a long one is split into many, each with
    copies of the neighbouring bars that its windows need.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.editions = VersionedOutput(spark, str(location))

    def write(
        self,
        bars: DataFrame,
        before: int = SMA_LOOKBACK_BARS,
        after: int = 1,
        buckets: int | None = None,
    ) -> SeriesTable:
        """Write bars with unique keys, supporting windows of up to `before` preceding and `after` following bars."""
        buckets = buckets or get_shuffle_partitions(self.spark)
        series = Series.split(bars.select(*BAR_COLUMNS), before=before, after=after)
        slice_defaults = {
            SLICE_COLUMN: F.lit(None).cast("int"),
            OWNED_COLUMN: F.lit(True),
            TASK_COLUMN: F.lit(0),
        }
        df = series.rows if series.sliced else series.rows.withColumns(slice_defaults)
        with self.editions.new() as version_path:
            # One task per bucket produces one file per bucket, which Spark requires to rely on the sort order.
            writer = (
                df.repartition(buckets, *_BUCKET_KEY)
                .write.bucketBy(buckets, *_BUCKET_KEY)
                .sortBy(*_SORT_KEY)
            )
            folder = Folder(self.spark, version_path)
            writer.saveAsTable(
                _version_table_name(folder),
                "parquet",
                path=folder.qualified(),
                **PAGE_OPTIONS,
            )
            folder.write_text(
                _LAYOUT,
                json.dumps({"buckets": buckets, "before": before, "after": after}),
            )
        return self

    def series(self, before: int = 0, after: int = 0) -> Series:
        """Return the equivalent of `Series.split`, without its planning scan or a shuffle."""
        folder = Folder(self.spark, self.editions.current())
        layout = json.loads(folder.read_text(_LAYOUT))
        if before > layout["before"] or after > layout["after"]:
            raise ValueError(
                f"{folder.location} has only {layout['before']} bars before and {layout['after']} after"
            )
        self.spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_version_table_name(folder)} ({schemas.BARS_SCHEMA}, {SLICE_COLUMN} INT, {OWNED_COLUMN} BOOLEAN, {TASK_COLUMN} INT) "
            f"USING parquet CLUSTERED BY ({', '.join(_BUCKET_KEY)}) SORTED BY ({', '.join(_SORT_KEY)}) "
            f"INTO {layout['buckets']} BUCKETS {location_clause(folder)}"
        )
        return Series.stored(self.spark.table(_version_table_name(folder)))

    def bars(self) -> DataFrame:
        """Return all bars, excluding the copies in overlapping slices."""
        return self.series().to_frame()


def _version_table_name(version_folder: Folder) -> str:
    return f"default.bar_series_{short_digest(version_folder.qualified())}"
