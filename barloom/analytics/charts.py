"""Queries that supply data to the chart panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.averages import HISTORY_START, SMA_WINDOWS, compute_bar_smas
from barloom.analytics.closes import daily_closes, get_monthly_closes, get_valid_closes
from barloom.functions.measures import (
    direction,
    finite_or_null,
    finite_columns,
    is_finite,
    is_positive,
)
from barloom.functions.times import (
    MICROS_PER_DAY,
    Moment,
    timestamp_literal,
    to_epoch_micros,
    utc_date,
    within,
)
from barloom.operators.asof import asof_join
from barloom.operators.ranges import BUCKET_KEY, aggregate_range_buckets
from barloom.operators.salting import salted_join
from barloom.operators.selection import filter_symbols, aggregate_by_symbol
from barloom.operators.series import Series, max_fold, min_fold, total
from barloom.schemas import BAR_KEY
from barloom.sources.scratch import materialize

# Chart width is limited, so each response is downsampled to at most this many points.
CHART_POINTS = 100
PANELS = ("ma", "candles")


def get_panel_series(
    df: DataFrame, symbol: str, start: Moment, end: Moment
) -> DataFrame:
    """Return one symbol's rows from `start` to `end` inclusive, ordered by timestamp and numbered by `position`.

    Pass the averages table to get the moving-average panel.
    """
    filtered = filter_symbols(df, [symbol]).where(within(start, end))
    return Series.split(filtered).numbered().to_frame().orderBy("timestamp")


def get_candle_series(
    bars: DataFrame, symbol: str, start: Moment, end: Moment
) -> DataFrame:
    """Return the candlestick panel via `get_panel_series`, with non-finite measures nulled and `direction` added."""
    return get_panel_series(
        bars.withColumns(finite_columns()).withColumn("direction", direction()),
        symbol,
        start,
        end,
    )


def serve_candle_requests(
    bars: DataFrame, requests: DataFrame, points: int = CHART_POINTS
) -> DataFrame:
    """Return one candle per non-empty time bucket for each 'candles' request."""

    def pair_with_timestamp(name: str):
        return F.when(is_finite(name), F.struct("timestamp", name))

    aggregates = {
        "first_bar": min_fold("timestamp"),
        "open": min_fold(pair_with_timestamp("open")),
        "high": max_fold(finite_or_null("high")),
        "low": min_fold(finite_or_null("low")),
        "close": max_fold(pair_with_timestamp("close")),
        "volume": total(finite_or_null("volume")),
        "bars": total(F.lit(1).cast("long")),
    }
    candles = aggregate_range_buckets(
        bars, _filter_panel_requests(requests, "candles"), points, aggregates
    )
    return candles.withColumns(
        {"open": F.col("open.open"), "close": F.col("close.close")}
    )


def serve_average_requests(
    bars: DataFrame, requests: DataFrame, points: int = CHART_POINTS
) -> DataFrame:
    """Return the SMAs at the last bar of each non-empty time bucket for each 'ma' request."""
    ma_requests = _filter_panel_requests(requests, "ma")
    symbol_ranges = aggregate_by_symbol(
        ma_requests, F.min("range_from").alias("first"), F.max("range_to").alias("last")
    )
    averages = (
        compute_bar_smas(bars, symbol_ranges)
        .join(symbol_ranges, "symbol")
        .where("timestamp BETWEEN first AND last")
    )
    aggregates = {"point": max_fold(F.struct("timestamp", *SMA_WINDOWS))}
    downsampled = aggregate_range_buckets(
        materialize(averages.drop("first", "last")), ma_requests, points, aggregates
    )
    return downsampled.select(*BUCKET_KEY, "point.*")


def summarize_request_outcomes(
    bars: DataFrame, requests: DataFrame, averages_start: Moment = HISTORY_START
) -> DataFrame:
    """Count requests and the bars in their ranges by day, panel and outcome.

    The outcome is 'served', or the first applicable reason for a blank chart: 'unknown_panel',
    'incomplete' (missing symbol or bound), 'reversed', 'unknown_symbol' or 'empty_range'. The 'ma' panel
    excludes bars before `averages_start`.
    """
    unique_requests = requests.distinct()
    is_known_panel = F.coalesce(F.col("panel").isin(*PANELS), F.lit(False))
    clamped_start = F.when(
        F.col("panel") == "ma",
        F.greatest("range_from", timestamp_literal(averages_start)),
    )
    ranges = unique_requests.where(
        is_known_panel & F.col("range_from").isNotNull()
    ).withColumn("range_from", clamped_start.otherwise(F.col("range_from")))
    bar_counts = aggregate_range_buckets(
        bars, ranges, 1, {"bars": total(F.lit(1).cast("long"))}
    )
    known_symbols = aggregate_by_symbol(bars).withColumn("is_known", F.lit(True))
    outcome = F.when(~is_known_panel, "unknown_panel").otherwise(
        F.expr(
            "CASE WHEN symbol IS NULL OR range_from IS NULL OR range_to IS NULL THEN 'incomplete' "
            "WHEN range_from > range_to THEN 'reversed' WHEN is_known IS NULL THEN 'unknown_symbol' "
            "WHEN bars IS NULL THEN 'empty_range' ELSE 'served' END"
        )
    )
    joined = unique_requests.join(known_symbols, "symbol", "left").join(
        bar_counts, "request_id", "left"
    )
    return joined.groupBy(
        utc_date("requested_at").alias("request_date"),
        "panel",
        outcome.alias("outcome"),
    ).agg(F.count("*").alias("requests"), F.expr("coalesce(sum(bars), 0) AS bars"))


def get_price_as_of_request(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest finite close for each request's symbol as of the request time, or null if there is none."""
    unique_requests = requests.select("request_id", "symbol", "requested_at").distinct()
    closes = bars.where(is_finite("close")).select(*BAR_KEY, "close")
    joined = asof_join(
        unique_requests, closes, at="requested_at", distinct_by=["request_id"]
    )
    return joined.selectExpr(
        *unique_requests.columns, "found.timestamp AS bar_timestamp", "found.close"
    )


def compute_volume_profile(bars: DataFrame, num_bins: int = 20) -> DataFrame:
    """Sum each symbol's volume into `num_bins` equal-width price bins. `is_peak` flags the highest-volume bin."""
    valid_bars = get_valid_closes(bars, "volume").where(is_positive("volume"))
    price_bounds = aggregate_by_symbol(
        valid_bars, F.min("close").alias("lo"), F.max("close").alias("hi")
    )
    bin_index = F.expr(
        f"IF(hi = lo, 0, INT(least(floor(({num_bins} * (close - lo)) / (hi - lo)), {num_bins - 1}))) AS bin"
    )
    binned = valid_bars.join(price_bounds, "symbol").groupBy("symbol", bin_index)
    profile = binned.agg(
        F.count("*").alias("bars"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.sum("volume").alias("volume"),
    )
    volume_rank_window = Window.partitionBy("symbol").orderBy(F.desc("volume"), "bin")
    return profile.withColumns(
        {
            "share": F.col("volume")
            / F.sum("volume").over(Window.partitionBy("symbol")),
            "is_peak": F.row_number().over(volume_rank_window) == 1,
        }
    )


def rebase_watchlists(
    bars: DataFrame,
    trading_days: DataFrame,
    watchlists: DataFrame,
    first_day: Moment,
    last_day: Moment,
) -> DataFrame:
    """Rebase each symbol's closes to start at 100, then return the mean, min and max per watchlist and trading day."""
    closes = daily_closes(
        bars.where(within(first_day, to_epoch_micros(last_day) + MICROS_PER_DAY - 1)),
        trading_days,
    )
    base_close = F.first("close").over(Window.partitionBy("symbol").orderBy("session"))
    rebased = closes.select(
        "symbol", "session_date", (100 * F.col("close") / base_close).alias("value")
    )
    members = salted_join(
        watchlists.distinct(), rebased, "symbol", spread_by=["watchlist_id"]
    )
    return members.groupBy("watchlist_id", "session_date").agg(
        F.count("*").alias("members"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def pivot_monthly_returns(bars: DataFrame) -> DataFrame:
    """Pivot month-over-month returns into `m01` to `m12` per symbol and year, and add the year-over-year return."""
    month_window = Window.partitionBy("symbol").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    month_return = F.when(
        is_consecutive, F.col("close") / F.lag("close").over(month_window) - 1
    )
    monthly = get_monthly_closes(bars).withColumn("change", month_return)
    yearly = monthly.groupBy("symbol", F.year("month").alias("year")).agg(
        *(
            F.expr(f"max(IF(month(month) = {month}, change, NULL)) AS m{month:02}")
            for month in range(1, 13)
        ),
        F.max_by("close", "month").alias("close"),
    )
    year_window = Window.partitionBy("symbol").orderBy("year")
    is_consecutive = F.lag("year").over(year_window) + 1 == F.col("year")
    year_return = F.when(
        is_consecutive, F.col("close") / F.lag("close").over(year_window) - 1
    )
    return yearly.withColumn("year_return", year_return).drop("close")


def _filter_panel_requests(requests: DataFrame, panel: str) -> DataFrame:
    return (
        requests.where(F.col("panel") == panel)
        .select("request_id", "symbol", "range_from", "range_to")
        .distinct()
    )
