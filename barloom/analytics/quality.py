"""Data quality checks on bars: coverage, rule violations, gaps, stale prices, outliers and vendor reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.closes import sessions, get_valid_closes
from barloom.analytics.vendor import get_latest_versions
from barloom.functions.measures import (
    finite_or_null,
    finite_columns,
    is_finite,
    is_positive,
)
from barloom.functions.times import utc_date
from barloom.operators.runs import label_runs
from barloom.operators.selection import aggregate_by_symbol
from barloom.operators.series import Series
from barloom.schemas import BAR_KEY, MEASURES, PRICES


def check_symbol_coverage(bars: DataFrame, tracked_symbols: DataFrame) -> DataFrame:
    """Classify each tracked or stored symbol as 'covered', 'no_bars' or 'untracked', with listing and bar stats."""
    listing_counts = tracked_symbols.groupBy("symbol").agg(
        F.count("*").alias("listings")
    )
    bar_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count(finite_or_null("close")).alias("finite_closes"),
        F.min("timestamp").alias("first_bar"),
        F.max("timestamp").alias("last_bar"),
    )
    return listing_counts.join(bar_stats, "symbol", "full").selectExpr(
        "symbol",
        "CASE WHEN bars IS NULL THEN 'no_bars' WHEN listings IS NULL THEN 'untracked' ELSE 'covered' END AS status",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("listings", "bars", "finite_closes")
        ),
        "first_bar",
        "last_bar",
    )


def count_rule_violations(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count violations of each validation rule and `clean` bars per symbol. A bar may violate several rules."""
    has_prices_sql = " AND ".join(f"{name} IS NOT NULL" for name in PRICES)
    rules = {
        "missing_values": f"NOT ({has_prices_sql} AND volume IS NOT NULL)",
        "bad_prices": f"least({', '.join(PRICES)}) <= 0",
        "negative_volume": "volume < 0",
        "bad_range": f"{has_prices_sql} AND (high < greatest(open, low, close) OR low > least(open, close))",
        "off_calendar": "session_date IS NULL",
    }
    cleaned = bars.withColumns(finite_columns())
    with_calendar = cleaned.join(
        F.broadcast(trading_days), utc_date() == F.col("session_date"), "left"
    )
    flagged = with_calendar.selectExpr(
        "symbol",
        *(f"coalesce({rule}, false) AS {name}" for name, rule in rules.items()),
    )
    return flagged.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        *(F.expr(f"count_if({name}) AS {name}") for name in rules),
        F.expr(f"count_if(NOT ({' OR '.join(rules)})) AS clean"),
    )


def find_missing_sessions(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find each symbol's ranges of trading days with no bars, excluding leading and trailing gaps."""
    calendar_window = Window.partitionBy(F.lit(0)).orderBy("session_date")
    calendar = sessions(trading_days).withColumns(
        {
            "day_before": F.lag("session_date").over(calendar_window),
            "day_after": F.lead("session_date").over(calendar_window),
        }
    )
    symbol_dates = bars.select("symbol", utc_date().alias("session_date")).distinct()
    observed_sessions = symbol_dates.join(F.broadcast(calendar), "session_date")
    window = Window.partitionBy("symbol").orderBy("session")
    return observed_sessions.select(
        "symbol",
        F.lag("day_after").over(window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("session") - F.lag("session").over(window) - 1).alias("missing_days"),
    ).where("missing_days > 0")


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive bars with the same finite close.

    `traded_bars` counts the bars with positive volume. `min_bars` must be at least 2.
    """
    closes = bars.select(
        *BAR_KEY,
        finite_or_null("close").alias("close"),
        is_positive("volume").alias("traded"),
    )
    runs = label_runs(closes, "close").groupBy("symbol", "run_start")
    return runs.agg(
        F.max("timestamp").alias("run_end"),
        F.max("close").alias("close"),
        F.count("*").alias("bars"),
        F.count_if("traded").alias("traded_bars"),
    ).where(F.col("bars") >= min_bars)


def find_close_outliers(
    bars: DataFrame, radius: int = 5, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Find bars that close below `min_ratio` or above `max_ratio` times the centered rolling median.

    The window covers the current bar and `radius` bars on each side. It must contain more than
    `radius` bars and have a positive median.
    """
    series = Series.split(
        bars.where(is_finite("close")).select(*BAR_KEY, "close"),
        before=radius,
        after=radius,
    )
    shifted_closes = {
        f"_close_{offset + radius}": F.lag("close", offset).over(series.window)
        for offset in range(-radius, radius + 1)
    }
    closes_sql = ", ".join(shifted_closes)
    # The median lies between the window's min and max, so this prefilter drops most bars without sorting.
    candidates = (
        series.with_columns(**shifted_closes)
        .to_frame()
        .where(
            f"close > {max_ratio}D * least({closes_sql}) OR close < {min_ratio}D * greatest({closes_sql})"
        )
    )
    with_sorted_closes = candidates.selectExpr(
        *BAR_KEY, "close", f"sort_array(array_compact(array({closes_sql}))) AS around"
    )
    medians = with_sorted_closes.selectExpr(
        *BAR_KEY,
        "close",
        "size(around) AS bars",
        "(around[INT((size(around) - 1) / 2)] + around[INT(size(around) / 2)]) / 2 AS median_close",
    )
    is_outlier_sql = (
        f"close > {max_ratio}D * median_close OR close < {min_ratio}D * median_close"
    )
    return medians.where(
        f"bars > {radius} AND median_close > 0 AND ({is_outlier_sql})"
    ).selectExpr(*BAR_KEY, "close", "median_close", "close / median_close AS ratio")


def check_freshness(
    bars: DataFrame,
    trading_days: DataFrame,
    tracked_symbols: DataFrame,
    as_of_date: date,
    grace_days: int = 5,
) -> DataFrame:
    """Return each tracked symbol's last session with a valid close up to `as_of_date`, and its lag in trading days.

    `status` is 'current' with no lag, 'late' up to `grace_days`, 'dormant' beyond that, and 'never'
    if there is no such session.
    """
    newest_first = Window.partitionBy(F.lit(0)).orderBy(F.desc("session_date"))
    calendar = trading_days.where(F.col("session_date") <= as_of_date)
    calendar = calendar.withColumn("behind", F.row_number().over(newest_first) - 1)
    with_calendar = get_valid_closes(bars).join(
        F.broadcast(calendar), utc_date() == F.col("session_date")
    )
    last_sessions = with_calendar.groupBy("symbol").agg(
        F.max("session_date").alias("last_session"),
        F.min("behind").alias("sessions_behind"),
    )
    lag = F.col("sessions_behind")
    status = (
        F.when(lag == 0, "current")
        .when(lag <= grace_days, "late")
        .when(lag > grace_days, "dormant")
    )
    distinct_symbols = tracked_symbols.select("symbol").distinct()
    return distinct_symbols.join(last_sessions, "symbol", "left").withColumn(
        "status", status.otherwise("never")
    )


def reconcile(bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Return mismatches between stored bars and the latest vendor data, within each symbol's vendor time range.

    `status` is 'missing_in_store', 'missing_at_vendor' or 'different'. For 'different' rows,
    `differing` lists the mismatched measures.
    """
    differing_sql = ", ".join(
        f"IF(stored.{name} <=> vendor.{name}, NULL, '{name}')" for name in MEASURES
    )
    return _find_mismatches(bars, vendor_bars).selectExpr(
        *BAR_KEY,
        "CASE WHEN stored IS NULL THEN 'missing_in_store' WHEN vendor IS NULL THEN 'missing_at_vendor' "
        "ELSE 'different' END AS status",
        f"IF(stored IS NULL OR vendor IS NULL, NULL, concat_ws(',', {differing_sql})) AS differing",
        "stored.close AS stored_close",
        "vendor.close AS vendor_close",
    )


def find_bars_to_repair(bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Return the latest vendor version of each bar that `reconcile` reports as 'missing_in_store' or 'different'."""
    return (
        _find_mismatches(bars, vendor_bars)
        .where("vendor IS NOT NULL")
        .select(*BAR_KEY, "vendor.*")
    )


def _find_mismatches(bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Return the key and the `stored` and `vendor` measure structs of bars that differ or are missing on one side."""
    vendor_ranges = aggregate_by_symbol(
        vendor_bars, F.min("bar_time").alias("first"), F.max("bar_time").alias("last")
    )
    bars_in_range = (
        bars.join(vendor_ranges, "symbol")
        .where("timestamp BETWEEN first AND last")
        .withColumns(finite_columns())
    )
    measures_sql = f"struct({', '.join(MEASURES)})"
    joined = bars_in_range.selectExpr(*BAR_KEY, f"{measures_sql} AS stored").join(
        get_latest_versions(vendor_bars).selectExpr(
            *BAR_KEY, f"{measures_sql} AS vendor"
        ),
        list(BAR_KEY),
        "full",
    )
    all_equal_sql = " AND ".join(
        f"stored.{name} <=> vendor.{name}" for name in MEASURES
    )
    return joined.where(f"stored IS NULL OR vendor IS NULL OR NOT ({all_equal_sql})")
