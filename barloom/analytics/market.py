"""Daily and monthly market-wide analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.closes import (
    daily_closes,
    compute_daily_returns,
    get_monthly_closes,
    previous_close,
    sessions,
    get_valid_closes,
)
from barloom.functions.measures import exceeds, is_non_negative
from barloom.functions.times import utc_month
from barloom.operators.moving import moving_means
from barloom.operators.selection import Symbols, filter_symbols
from barloom.operators.series import Series
from barloom.sources.scratch import materialize

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def forward_fill(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close over every trading day between its first and last close."""
    next_session = F.lead("session").over(
        Window.partitionBy("symbol").orderBy("session")
    )
    fill_ranges = daily_closes(bars, trading_days).withColumn(
        "until", F.coalesce(next_session - 1, "session")
    )
    filled = fill_ranges.selectExpr(
        "symbol",
        "close",
        "session_date AS source_date",
        "posexplode(sequence(session, until)) AS (stale_days, session)",
    )
    with_calendar = filled.join(sessions(trading_days), "session")
    return with_calendar.select(
        "symbol", "session_date", "close", "source_date", "stale_days"
    )


def find_top_movers(
    bars: DataFrame, trading_days: DataFrame, symbols: Symbols = None, top_n: int = 10
) -> DataFrame:
    """Find the `top_n` gainers and losers per trading day. Tasks keep only a local top N before the final shuffle."""
    closes = filter_symbols(daily_closes(bars, trading_days), symbols)
    returns = closes.withColumn("change", F.col("close") / previous_close() - 1).where(
        "change != 0"
    )
    rank_window = Window.partitionBy("session_date", "side").orderBy(
        F.abs("change").desc(), "symbol"
    )
    with_side = returns.withColumn("side", F.expr("IF(change > 0, 'gainer', 'loser')"))
    ranked = with_side.select(
        "session_date",
        "side",
        F.row_number().over(rank_window).alias("rank"),
        "symbol",
        "close",
        "change",
    )
    return ranked.where(F.col("rank") <= top_n)


def compute_market_breadth(
    bars: DataFrame, trading_days: DataFrame, sma_days: int = 60
) -> DataFrame:
    """Compute daily advancers, decliners, symbols above their `sma_days`-day SMA, and the advance-decline line."""
    closes = daily_closes(bars, trading_days)
    series = Series.whole(closes, ["symbol"], ["session"]).with_columns(
        previous=previous_close()
    )
    by_day = (
        moving_means(series, {"mean": ("close", sma_days)})
        .to_frame()
        .groupBy("session_date")
    )
    counts = by_day.agg(
        F.count("*").alias("quoted"),
        F.expr("count_if(close > previous) AS advancers"),
        F.expr("count_if(close < previous) AS decliners"),
        F.expr("count_if(close = previous) AS unchanged"),
        F.count_if(exceeds("close", "mean")).alias(f"above_sma_{sma_days}"),
    )
    all_days = trading_days.join(counts, "session_date", "left").fillna(0)
    return all_days.withColumn(
        "ad_line",
        F.sum(F.expr("advancers - decliners")).over(_cumulative_daily_window()),
    )


def compute_equal_weighted_index(
    bars: DataFrame, trading_days: DataFrame, symbols: Symbols = None
) -> DataFrame:
    """Compute the constituents' mean return per trading day and compound it into an index with base 100."""
    by_day = filter_symbols(compute_daily_returns(bars, trading_days), symbols).groupBy(
        "session_date"
    )
    mean_returns = by_day.agg(
        F.count("*").alias("members"), F.avg("daily_return").alias("mean_return")
    )
    all_days = trading_days.join(mean_returns, "session_date", "left").fillna(
        0, ["members"]
    )
    growth = F.product(F.expr("1 + coalesce(mean_return, 0)")).over(
        _cumulative_daily_window()
    )
    return all_days.withColumn("level", 100 * growth)


def compute_betas(
    bars: DataFrame, trading_days: DataFrame, benchmark: str, min_days: int = 30
) -> DataFrame:
    """Regress each non-benchmark symbol's daily returns on the benchmark's and return OLS beta, alpha and R-squared."""
    is_benchmark = F.col("symbol") == benchmark
    benchmark_returns = compute_daily_returns(
        bars.where(is_benchmark), trading_days
    ).selectExpr("session", "daily_return AS market")
    # Safe to broadcast: the benchmark has at most one row per trading day.
    joined = compute_daily_returns(bars.where(~is_benchmark), trading_days).join(
        F.broadcast(benchmark_returns), "session"
    )
    moments = joined.groupBy("symbol").agg(
        F.count("*").alias("days"),
        F.expr("avg(daily_return) AS mean"),
        F.expr("avg(market) AS market_mean"),
        F.expr("covar_pop(daily_return, market) AS covariance"),
        F.expr(
            "IF(min(daily_return) < max(daily_return), var_pop(daily_return), NULL) AS variance"
        ),
        F.expr(
            "IF(min(market) < max(market), var_pop(market), NULL) AS market_variance"
        ),
    )
    eligible = moments.where(f"days >= {min_days} AND market_variance > 0")
    return eligible.withColumn(
        "beta", F.expr("covariance / market_variance")
    ).selectExpr(
        "symbol",
        "days",
        "beta",
        "mean - beta * market_mean AS alpha",
        "try_divide(beta * covariance, variance) AS r_squared",
    )


def compute_momentum_quantiles(
    bars: DataFrame, lookback_months: int = 3, num_quantiles: int = 5
) -> DataFrame:
    """Bucket each month's symbols into quantiles by trailing return and compute each one's mean next-month return."""
    month_window = Window.partitionBy("symbol").orderBy(
        F.expr("12 * year(month) + month(month)")
    )
    close = F.col("close")
    returns = get_monthly_closes(bars).select(
        "symbol",
        "month",
        (
            close
            / F.max(close).over(
                month_window.rangeBetween(-lookback_months, -lookback_months)
            )
            - 1
        ).alias("momentum"),
        (F.max(close).over(month_window.rangeBetween(1, 1)) / close - 1).alias(
            "next_return"
        ),
    )
    ranked = Series.split(
        materialize(returns.where("momentum IS NOT NULL")),
        ["month"],
        ["momentum", "symbol"],
    )
    quantile = F.expr(
        f"INT({num_quantiles} * (position - 1) DIV (position + remaining - 1) + 1) AS quintile"
    )
    return (
        ranked.numbered_from_both_ends()
        .to_frame()
        .groupBy("month", quantile)
        .agg(
            F.count("*").alias("symbols"),
            F.avg("momentum").alias("mean_momentum"),
            F.count("next_return").alias("followed"),
            F.avg("next_return").alias("mean_next_return"),
        )
    )


def compute_turnover_by_exchange(bars: DataFrame) -> DataFrame:
    """Roll up volume and turnover by exchange and month, with year and exchange subtotals and a grand total."""
    valid_bars = get_valid_closes(bars, "volume").where(is_non_negative("volume"))
    # Pre-aggregate by symbol and month so the four rollup levels expand these rows instead of every bar.
    monthly_totals = valid_bars.groupBy("symbol", utc_month().alias("first_day")).agg(
        F.count("*").alias("bars"),
        F.sum("volume").alias("volume"),
        F.expr("sum(close * volume) AS turnover"),
    )
    with_dimensions = monthly_totals.selectExpr(
        "*",
        "IF(contains(symbol, '.'), substring_index(symbol, '.', -1), '') AS exchange",
        "year(first_day) AS year",
        "month(first_day) AS month",
    )
    totals = with_dimensions.rollup("exchange", "year", "month").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'exchange' ELSE 'total' END AS level"
        ),
        F.sum("bars").alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )
    return totals.select(
        "level", "exchange", "year", "month", "bars", "symbols", "volume", "turnover"
    )


def compute_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute the monthly count and approximate percentiles (`p01`, `p05`, ...) of bar returns across all symbols."""
    series = Series.split(get_valid_closes(bars), before=1)
    returns = series.with_columns(
        change=F.col("close") / F.lag("close").over(series.window) - 1
    ).to_frame()
    by_month = returns.where("change IS NOT NULL").groupBy(utc_month().alias("month"))
    quantiles = F.percentile_approx(
        "change", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return by_month.agg(
        F.count("*").alias("returns"), quantiles.alias("found")
    ).selectExpr(
        "month",
        "returns",
        *(
            f"found[{i}] AS p{percentile:02}"
            for i, percentile in enumerate(percentiles)
        ),
    )


def _cumulative_daily_window():
    """Return a single-partition cumulative window for a table with one row per trading day."""
    return (
        Window.partitionBy(F.lit(0))
        .orderBy("session_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
