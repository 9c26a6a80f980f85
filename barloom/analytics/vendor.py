"""Normalization, deduplication and split adjustment of vendor bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.measures import finite_or_null, is_positive
from barloom.functions.times import utc_date
from barloom.schemas import BAR_KEY, MEASURES

# Steps below the first threshold are rounding noise. From the second up they are splits, as no dividend is that large.
MIN_ADJUSTMENT_STEP = 1.005
MIN_SPLIT_RATIO = 1.25


def normalize(vendor_bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert vendor rows to the bars schema plus `extra_cols`, replacing non-finite measures with null."""
    measures = (finite_or_null(name).alias(name) for name in MEASURES)
    return vendor_bars.select(
        "symbol", F.col("bar_time").alias("timestamp"), *measures, *extra_cols
    )


def get_latest_versions(vendor_bars: DataFrame) -> DataFrame:
    """Return the row with the highest `fetch_seq` per symbol and timestamp, with a count of its `versions`."""
    normalized = normalize(
        vendor_bars.where("bar_time IS NOT NULL"), "adj_close", "fetch_seq"
    )
    # Rows with the same fetch_seq are duplicates, so a per-column max_by never mixes versions.
    latest_values = (
        F.expr(f"max_by({name}, fetch_seq) AS {name}")
        for name in (*MEASURES, "adj_close")
    )
    return normalized.groupBy(*BAR_KEY).agg(
        *latest_values, F.count_distinct("fetch_seq").alias("versions")
    )


def adjust_for_splits(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar with prices scaled by `factor` (`adj_close / close`).

    Bars without two valid closes are dropped, with no fallback to an older version. Volume is not adjusted.
    """
    valid_bars = get_latest_versions(vendor_bars).where(
        is_positive("close") & is_positive("adj_close")
    )
    return valid_bars.withColumn("factor", F.expr("adj_close / close")).selectExpr(
        *BAR_KEY,
        *(f"{name} * factor AS {name}" for name in ("open", "high", "low")),
        "adj_close AS close",
        "volume",
        "factor",
    )


def find_adjustment_steps(vendor_bars: DataFrame) -> DataFrame:
    """Return the dates on which a symbol's adjustment factor changes from its previous date with bars.

    `step` is the new factor divided by the old: 2 for a two-for-one 'split', slightly above 1 for a
    'dividend' and well below 1 for a 'reverse_split'. A small decrease is not a corporate action. It means
    the two dates come from downloads with different adjustments, so it is labelled 'inconsistent'.
    """
    end_of_day_values = (
        F.max_by(name, "timestamp").alias(name) for name in ("factor", "close")
    )
    daily = (
        adjust_for_splits(vendor_bars)
        .groupBy("symbol", utc_date().alias("effective_date"))
        .agg(*end_of_day_values)
    )
    date_window = Window.partitionBy("symbol").orderBy("effective_date")
    steps = daily.select(
        "symbol",
        "effective_date",
        F.lag("effective_date").over(date_window).alias("previous_date"),
        (F.col("factor") / F.lag("factor").over(date_window)).alias("step"),
        (F.col("close") / F.lag("close").over(date_window) - 1).alias(
            "adjusted_return"
        ),
    )
    step = F.col("step")
    kind = (
        F.when(step >= MIN_SPLIT_RATIO, "split")
        .when(step >= MIN_ADJUSTMENT_STEP, "dividend")
        .when(step <= 1 / MIN_SPLIT_RATIO, "reverse_split")
        .when(step <= 1 / MIN_ADJUSTMENT_STEP, "inconsistent")
    )
    return steps.withColumn("kind", kind).where("kind IS NOT NULL")
