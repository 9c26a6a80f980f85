"""Serving layer for the charts: a replica of the bars and averages, stored separately from the warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from barloom import schemas
from barloom.schemas import BAR_KEY
from barloom.sources.changes import stream_changes_into
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.warehouse import Warehouse


class ServingStore:
    """Two keyed tables under `location`, each fed by the change stream of its source table in a single warehouse."""

    def __init__(self, spark: SparkSession, location: str):
        root = str(location).rstrip("/")
        self.bars = KeyedTable(
            spark, f"{root}/bars", schemas.BARS_SCHEMA, BAR_KEY, time="timestamp"
        )
        self.averages = KeyedTable(
            spark, f"{root}/sma", schemas.AVERAGES_SCHEMA, BAR_KEY, time="timestamp"
        )

    def catch_up(self, warehouse: Warehouse) -> None:
        """Create and backfill the tables if they don't exist, then apply all upserts and deletes since the last sync."""
        stream_changes_into(
            warehouse.bars, self.bars, lambda changes: changes.apply_to(self.bars)
        )
        stream_changes_into(
            warehouse.averages,
            self.averages,
            lambda changes: changes.apply_to(self.averages),
        )
