"""Jobs that write bars to the warehouse directly, bypassing the topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.vendor import get_latest_versions
from barloom.functions.measures import has_key
from barloom.operators.latest import latest_per_key
from barloom.schemas import BAR_COLUMNS, BAR_KEY
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_vendor_bars(vendor_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest version of each vendor bar and return the rows written. Rows without a key are quarantined."""
    has_valid_key = has_key(time="bar_time")
    rejected = warehouse.rejected_vendor_bars.create().upsert(
        vendor_bars.where(~has_valid_key).distinct()
    )
    _log_rejected_rows(
        "vendor rows", rejected, warehouse.rejected_vendor_bars.folder.location
    )
    latest_bars = get_latest_versions(vendor_bars.where(has_valid_key)).select(
        *BAR_COLUMNS, "versions"
    )
    return warehouse.bars.create().upsert_bars(latest_bars)


def apply_patches(patches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest patch for each key as is, replacing the entire row, and return the rows written.

    Patches without a key are quarantined in `rejected_patches` and don't block the rest. Applying a
    batch is idempotent.
    """
    reason = F.expr("IF(symbol IS NULL OR symbol = '', 'no_symbol', 'no_timestamp')")
    rejected = warehouse.rejected_patches.create().upsert(
        patches.where(~has_key()).withColumn("reason", reason)
    )
    _log_rejected_rows("patches", rejected, warehouse.rejected_patches.folder.location)
    latest_patches = latest_per_key(
        patches.where(has_key()), BAR_KEY, ["patch_id"]
    ).drop("patch_id")
    return warehouse.bars.create().upsert_bars(latest_patches)


def _log_rejected_rows(record_type: str, rejected: DataFrame, location: str) -> None:
    if count := rejected.count():
        log.warning(
            "%d %s have no usable key and were set aside in %s",
            count,
            record_type,
            location,
        )
