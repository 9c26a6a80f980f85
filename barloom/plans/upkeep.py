"""Queries for table maintenance and for keeping downstream consumers in sync."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.analytics.averages import SMA_WINDOWS, join_averages, compute_symbol_totals
from barloom.jobs.averages import catch_up_averages, refresh_averages
from barloom.jobs.loads import apply_patches
from barloom.jobs.purge import purge_bars
from barloom.jobs.redrive import redrive, with_final_bars
from barloom.jobs.serving import refresh_serving_data, sync_serving_store
from barloom.jobs.symbol_list import apply_symbol_list
from barloom.schemas import BAR_KEY
from barloom.sources.market_data import MarketData
from barloom.sources.scratch import materialize, create_scratch_folder
from barloom.sources.serving import ServingStore
from barloom.sources.warehouse import Warehouse
from barloom.streaming.ingest import ingest

# Per-symbol totals, as queried by a consumer that knows only the namespace and the two table names.
_SYMBOL_TOTALS = """
SELECT :stage AS stage, symbol, bars, coalesce(averages, 0) AS averages, last_bar, close_sum,
       sma_7_sum, sma_30_sum, sma_60_sum
FROM (
    SELECT symbol, count(*) AS bars, max(timestamp) AS last_bar,
           sum(close) FILTER (WHERE abs(close) < DOUBLE('Infinity')) AS close_sum
    FROM IDENTIFIER(:namespace || '.data') GROUP BY symbol
) LEFT JOIN (
    SELECT symbol, count(*) AS averages, sum(sma_7) AS sma_7_sum, sum(sma_30) AS sma_30_sum, sum(sma_60) AS sma_60_sum
    FROM IDENTIFIER(:namespace || '.sma') GROUP BY symbol
) USING (symbol)"""


def bad_bar_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge invalid bars from a copy of the table and repair its averages; return each bar's outcome and averages."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.bars.seed(data.bars)
    refresh_averages(data.bars, warehouse, data.tracked_symbols)
    purge_bars(warehouse, data.trading_days)
    valid_bars = warehouse.bars.read().select(
        *BAR_KEY, "close", F.lit("kept").alias("outcome")
    )
    purged_bars = warehouse.purged_bars.read().select(
        *BAR_KEY, "close", F.col("reason").alias("outcome")
    )
    return join_averages(valid_bars.unionByName(purged_bars), warehouse.averages.read())


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, then repair and reprocess quarantined messages; return each one's outcome and final bar."""
    warehouse = Warehouse.scratch(spark)
    ingest(MarketData(spark, data_dir).topic, warehouse)
    return with_final_bars(redrive(warehouse), warehouse)


def serving_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a serving store with a vendor load, the message log and the patches; return its bars and their averages."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store = ServingStore(spark, create_scratch_folder(spark))
    warehouse.bars.seed(data.bars)
    sync_serving_store(
        warehouse,
        store,
        data.tracked_symbols,
        data.vendor_files,
        data.topic,
        data.patch_files,
    )
    return join_averages(store.bars.read(), store.averages.read())


def symbol_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the symbol list to a serving copy of the stored bars; return per-symbol row counts before and after."""
    data = MarketData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store = ServingStore(spark, create_scratch_folder(spark))

    def compute_serving_totals(suffix: str) -> DataFrame:
        totals = compute_symbol_totals(store.bars.read(), store.averages.read())
        return totals.withColumnsRenamed(
            {table: f"{table}_{suffix}" for table in ("bars", "averages")}
        )

    warehouse.bars.seed(data.bars)
    refresh_serving_data(warehouse, store, None)
    counts_before = materialize(
        compute_serving_totals("before").select(
            "symbol", "bars_before", "averages_before"
        )
    )
    statuses = apply_symbol_list(
        warehouse, store, data.tracked_symbols, data.vendor_bars
    )
    count_columns = ["bars_before", "bars_after", "averages_before", "averages_after"]
    comparison = (
        statuses.join(counts_before, "symbol", "left")
        .join(compute_serving_totals("after"), "symbol", "left")
        .fillna(0, count_columns)
    )
    return comparison.select(
        "symbol",
        "status",
        *count_columns,
        *(f"{name}_sum" for name in ("close", *SMA_WINDOWS)),
    )


def named_tables_publish(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load and patch catalog tables `data` and `sma`; return symbol totals read by another session after each stage."""
    data = MarketData(spark, data_dir)
    reader_session = spark.newSession()
    totals_path = create_scratch_folder(spark)
    namespace = namespace or f"market_{uuid.uuid4().hex}"
    warehouse = Warehouse(
        spark, location or create_scratch_folder(spark), namespace
    ).register(bars_name="data")
    stages = {
        "loaded": lambda: warehouse.bars.upsert_bars(data.bars),
        "patched": lambda: apply_patches(data.patches, warehouse),
    }
    for stage, write in stages.items():
        write()
        catch_up_averages(warehouse, data.tracked_symbols)
        reader_session.sql(
            _SYMBOL_TOTALS, {"stage": stage, "namespace": namespace}
        ).write.parquet(totals_path, mode="append")
    return spark.read.parquet(totals_path)
