"""Moving average trading signals and backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.averages import SMA_WINDOWS
from barloom.analytics.closes import get_valid_closes
from barloom.functions.measures import RELATIVE_TOLERANCE, exceeds, finite_or_null
from barloom.functions.times import Moment, timestamp_literal, utc_year
from barloom.operators.moving import moving_means
from barloom.operators.selection import Symbols, filter_symbols
from barloom.operators.series import Series, max_fold, total
from barloom.schemas import BAR_KEY
from barloom.sources.scratch import materialize

# Window lengths in bars, as (fast, slow).
WindowPair = tuple[int, int]


def find_crossovers(
    bars: DataFrame, pairs: Sequence[WindowPair] = ((7, 30), (30, 60))
) -> DataFrame:
    """Find bars where the fast SMA crosses above ('golden') or below ('death') the slow SMA. Ties are not crossovers."""
    signals = _with_signals(_with_means(bars, pairs), pairs).to_frame()
    stack_args = ", ".join(
        f"{fast}, {slow}, signal_{fast}_{slow}, mean_{fast}, mean_{slow}"
        for fast, slow in pairs
    )
    return signals.selectExpr(
        *BAR_KEY,
        f"stack({len(pairs)}, {stack_args}) AS (fast, slow, signal, fast_mean, slow_mean)",
        "close",
    ).where("signal IS NOT NULL")


def compute_post_crossover_returns(
    bars: DataFrame, pair: WindowPair = (7, 30), horizons: Sequence[int] = (7, 30, 60)
) -> DataFrame:
    """Compute the mean and exact median forward return and the share of gains per signal, year and horizon in bars."""
    series = _with_means(bars, [pair], after=max(horizons))
    series = series.with_columns(
        **{
            f"close_{horizon}": F.lead("close", horizon).over(series.window)
            for horizon in horizons
        }
    )
    signals = (
        _with_signals(series, [pair])
        .to_frame()
        .withColumnRenamed("signal_{}_{}".format(*pair), "signal")
    )
    stack_args = ", ".join(
        f"{horizon}, close_{horizon} / close - 1" for horizon in horizons
    )
    events = (
        signals.where("signal IS NOT NULL")
        .withColumn("year", utc_year())
        .selectExpr(
            *BAR_KEY,
            "signal",
            "year",
            f"stack({len(horizons)}, {stack_args}) AS (horizon, change)",
        )
        .where("change IS NOT NULL")
    )
    # Spark's exact percentile would hold a whole group in one task, so the events are ranked instead.
    group_keys = ["signal", "year", "horizon"]
    ranked = (
        Series.split(materialize(events), group_keys, ["change", *BAR_KEY])
        .numbered_from_both_ends()
        .to_frame()
    )
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("events"),
        F.avg("change").alias("mean_return"),
        F.expr(
            "avg(IF(abs(position - remaining) <= 1, change, NULL)) AS median_return"
        ),
        F.expr("count_if(change > 0) / count(*) AS gain_share"),
    )


def backtest(bars: DataFrame, pair: WindowPair = (7, 30)) -> DataFrame:
    """Backtest a long-only SMA crossover strategy against buy-and-hold for each symbol.

    The strategy is long while the fast SMA is above the slow SMA. Transaction costs are ignored.
    """
    series = _with_means(bars, [pair], before=1, after=1).with_columns(
        held=_is_fast_above_slow(pair)
    )
    series = series.with_columns(
        next_close=F.lead("close").over(series.window),
        held_before=F.lag("held").over(series.window),
    )
    periods = series.to_frame().where("held IS NOT NULL AND next_close IS NOT NULL")
    return periods.groupBy("symbol").agg(
        F.count("*").alias("steps"),
        F.count_if("held").alias("held_steps"),
        F.expr("count_if(held AND held_before IS NOT TRUE) AS trades"),
        _compound_growth(F.col("held")).alias("strategy_growth"),
        F.expr(
            "max_by(next_close, timestamp) / min_by(close, timestamp) AS hold_growth"
        ),
    )


def tune_windows(
    bars: DataFrame,
    test_start: Moment,
    candidates: Sequence[WindowPair] = ((7, 30), (7, 60), (30, 60)),
) -> DataFrame:
    """Select each symbol's window pair with the highest growth before `test_start`, with its train and test growth.

    Ties are broken by the order of `candidates`.
    """
    series = _with_means(bars, candidates, after=1)
    series = series.with_columns(
        next_close=F.lead("close").over(series.window),
        training=F.lead("timestamp").over(series.window)
        < timestamp_literal(test_start),
    )
    periods = series.to_frame().where(
        f"mean_{max(map(max, candidates))} IS NOT NULL AND next_close IS NOT NULL"
    )
    is_training = F.col("training")
    candidate_metrics = [
        F.struct(
            F.lit(pair[0]).alias("fast"),
            F.lit(pair[1]).alias("slow"),
            _compound_growth(_is_fast_above_slow(pair) & is_training).alias(
                "train_growth"
            ),
            _compound_growth(_is_fast_above_slow(pair) & ~is_training).alias(
                "test_growth"
            ),
        )
        for pair in candidates
    ]
    results = periods.groupBy("symbol").agg(
        F.array(*candidate_metrics).alias("tried"),
        F.expr("bool_or(training) AND NOT bool_and(training) AS has_both"),
    )
    best_candidate_sql = f"filter(tried, one -> one.train_growth >= array_max(tried.train_growth) * (1 - {RELATIVE_TOLERANCE}))[0] AS best"
    return (
        results.where("has_both")
        .selectExpr("symbol", best_candidate_sql)
        .select("symbol", "best.*")
    )


def screen_symbols(bars: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Return each symbol's latest bar with its SMAs, `trend` and `rank` by descending `stretch`.

    `stretch` is the close's relative deviation from the 60-bar SMA. Each task keeps only a symbol's
    latest 60 bars before the shuffle, so symbols with many bars do not cause skew.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    ranked_bars = filter_symbols(bars, symbols).select(
        *BAR_KEY,
        finite_or_null("close").alias("close"),
        F.row_number().over(newest_first).alias("age"),
    )
    sma_exprs = (
        F.expr(
            f"IF(count_if(age <= {n} AND close IS NOT NULL) = {n}, sum(IF(age <= {n}, close, 0)) / {n}, 0) AS {name}"
        )
        for name, n in SMA_WINDOWS.items()
    )
    latest = (
        ranked_bars.where(F.col("age") <= max(SMA_WINDOWS.values()))
        .groupBy("symbol")
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.min_by("close", "age").alias("close"),
            *sma_exprs,
        )
    )
    is_rising = exceeds("sma_7", "sma_30", "sma_60") & exceeds(
        "sma_30", "sma_60", "sma_60"
    )
    is_falling = exceeds("sma_30", "sma_7", "sma_60") & exceeds(
        "sma_60", "sma_30", "sma_60"
    )
    screened = latest.where("sma_60 > 0").withColumns(
        {
            "stretch": F.expr("close / sma_60 - 1"),
            "trend": F.when(is_rising, "rising")
            .when(is_falling, "falling")
            .otherwise("mixed"),
        }
    )
    screened = materialize(screened.withColumn("_level", F.round("stretch", 6) + 0.0))
    level_counts = screened.groupBy(F.lit(0).alias("_market"), "_level").agg(
        F.count("*").alias("_symbols")
    )
    count_above = total("_symbols").from_the_end().excluding_current()
    ranks = (
        Series.split(level_counts, ["_market"], ["_level"])
        .running(_above=count_above)
        .to_frame()
    )
    return screened.join(
        ranks.selectExpr("_level", "coalesce(_above, 0) + 1 AS rank"), "_level"
    ).drop("_level")


def _with_means(
    bars: DataFrame, pairs: Sequence[WindowPair], before: int = 0, after: int = 0
) -> Series:
    """Return valid closes with a `mean_<n>` SMA per window length, safe to lag by up to `before` bars."""
    lengths = sorted({length for pair in pairs for length in pair})
    series = Series.split(
        get_valid_closes(bars), before=lengths[-1] - 1 + before, after=after
    )
    return moving_means(series, {f"mean_{n}": ("close", n) for n in lengths})


def _with_signals(series: Series, pairs: Sequence[WindowPair]) -> Series:
    """Add `signal_<fast>_<slow>` where the fast SMA minus the slow SMA changes sign, skipping ties."""
    side_cols = {}
    last_side_aggs = {}
    signal_cols = {}
    for fast, slow in pairs:
        side_name = f"side_{fast}_{slow}"
        is_below = exceeds(f"mean_{slow}", f"mean_{fast}", f"mean_{slow}")
        side_cols[side_name] = F.when(_is_fast_above_slow((fast, slow)), 1).when(
            is_below, -1
        )
        timestamped_side = F.expr(
            f"IF({side_name} IS NULL, NULL, struct(timestamp, {side_name} AS side))"
        )
        last_side_aggs[f"last_{side_name}"] = max_fold(
            timestamped_side
        ).excluding_current()
        signal_cols[f"signal_{fast}_{slow}"] = F.expr(
            f"IF({side_name} != last_{side_name}.side, IF({side_name} > 0, 'golden', 'death'), NULL)"
        )
    return (
        series.with_columns(**side_cols)
        .running(**last_side_aggs)
        .with_columns(**signal_cols)
    )


def _is_fast_above_slow(pair: WindowPair) -> Column:
    return exceeds(f"mean_{pair[0]}", f"mean_{pair[1]}")


def _compound_growth(is_long: Column) -> Column:
    return F.product(F.when(is_long, F.expr("next_close / close")).otherwise(1.0))
