"""The input tables, read with declared schemas from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.session import configure
from barloom.sources.landed import LandedFiles
from barloom.sources.topic import FolderTopic, stream_files


class MarketData:
    """Reader for a folder of `<table>.parquet` datasets, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def bars(self) -> DataFrame:
        """Stored bars, one row per symbol and timestamp."""
        return self._read("stored_bars", schemas.BARS_SCHEMA)

    @property
    def topic(self) -> FolderTopic:
        """The retained message log that all feeds publish to."""
        return FolderTopic(self.spark, self._location("bar_messages"))

    @property
    def messages(self) -> DataFrame:
        return self.topic.read()

    @property
    def vendor_bars(self) -> DataFrame:
        """Raw vendor downloads, including every version of each bar."""
        return self.vendor_files.read()

    @property
    def vendor_files(self) -> LandedFiles:
        return LandedFiles(
            self.spark, self._location("vendor_bars"), schemas.VENDOR_BARS_SCHEMA
        )

    @property
    def patches(self) -> DataFrame:
        """Typed corrections that bypass the topic."""
        return self.patch_files.read()

    @property
    def patch_files(self) -> LandedFiles:
        return LandedFiles(
            self.spark, self._location("bar_patches"), schemas.PATCHES_SCHEMA
        )

    @property
    def delivery_reports(self) -> DataFrame:
        """The producers' log of every publish attempt."""
        return self._read("delivery_reports", schemas.DELIVERY_REPORTS_SCHEMA)

    @property
    def tracked_symbols(self) -> DataFrame:
        return self._read("tracked_symbols", schemas.TRACKED_SYMBOLS_SCHEMA)

    @property
    def watchlists(self) -> DataFrame:
        return self._read("watchlists", schemas.WATCHLISTS_SCHEMA)

    @property
    def chart_requests(self) -> DataFrame:
        return self._read("chart_requests", schemas.CHART_REQUESTS_SCHEMA)

    @property
    def trading_days(self) -> DataFrame:
        return self._read("trading_days", schemas.TRADING_DAYS_SCHEMA)

    def stream_delivery_reports(self) -> DataFrame:
        return stream_files(
            self.spark,
            self._location("delivery_reports"),
            schemas.DELIVERY_REPORTS_SCHEMA,
        )

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(table))
