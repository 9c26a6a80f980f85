"""Simple moving averages (SMAs) for the averages table's three windows and for custom window lengths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.measures import finite_or_null, finite_columns
from barloom.functions.times import (
    MICROS_PER_SECOND,
    Moment,
    timestamp_literal,
    to_epoch_micros,
    utc_month,
    truncate_to_second,
    within,
)
from barloom.operators.moving import moving_means, moving_sums
from barloom.operators.selection import Symbols, filter_symbols
from barloom.operators.series import Series, max_fold
from barloom.schemas import BAR_KEY
from barloom.sources.scratch import materialize

# Earliest date covered by the feeds, and therefore by the averages.
HISTORY_START = "2020-01-01"

SMA_WINDOWS = {"sma_7": 7, "sma_30": 30, "sma_60": 60}
SMA_COLUMNS = ("timestamp", "symbol", *SMA_WINDOWS)

# A bar contributes to its own SMAs and to those of this many subsequent bars.
SMA_LOOKBACK_BARS = max(SMA_WINDOWS.values()) - 1


def compute_moving_averages(
    bars: DataFrame, lengths_by_measure: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute `<measure>_ma_<n>`, the mean over the current and previous n - 1 bars, for each measure and length n.

    Windows are measured in bars, not days. A mean is null unless all n bars exist and have a finite value.
    """
    windows = {
        f"{measure}_ma_{n}": (measure, n)
        for measure, lengths in lengths_by_measure.items()
        for n in lengths
    }
    values = bars.select(*BAR_KEY, *lengths_by_measure).withColumns(
        finite_columns(lengths_by_measure)
    )
    series = Series.split(values, before=max(n for _, n in windows.values()) - 1)
    return moving_means(series, windows).to_frame().select(*BAR_KEY, *windows)


def compute_bar_smas(bars: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Compute the 7-, 30- and 60-bar SMAs of the close for every bar, keeping its original timestamp."""
    return (
        _with_averages(_build_close_series(bars, symbols))
        .to_frame()
        .select(*SMA_COLUMNS)
    )


def build_sma_rows(bars: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Build the averages table rows for the given bars.

    An SMA is 0 unless its window is full of finite closes. The table is keyed by whole seconds,
    so rows are deduplicated to the latest bar per symbol and second.
    """
    return _deduplicate_by_second(_with_averages(_build_close_series(bars, symbols)))


def build_sma_rows_from_series(series: Series) -> DataFrame:
    """Build SMA rows from a series already split with an overlap of `SMA_LOOKBACK_BARS` bars before and one after."""
    return _deduplicate_by_second(
        _with_averages(series.with_columns(close=finite_or_null("close")))
    )


def build_sma_rows_between(bars: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Build SMA rows for one symbol's bars from `start` to `end`, reading only the required history."""
    start_micros = to_epoch_micros(start) - to_epoch_micros(start) % MICROS_PER_SECOND
    warm_up = (
        bars.where(F.col("timestamp") < timestamp_literal(start_micros))
        .orderBy(F.desc("timestamp"))
        .limit(SMA_LOOKBACK_BARS)
    )
    warm_up_start = warm_up.agg(F.unix_micros(F.min("timestamp"))).first()[0]
    input_bars = bars.where(
        within(
            start_micros if warm_up_start is None else warm_up_start,
            to_epoch_micros(end) + MICROS_PER_SECOND,
        )
    )
    return build_sma_rows(input_bars).where(within(start, end))


def join_averages(bars: DataFrame, averages: DataFrame) -> DataFrame:
    """Left join bars to the averages table on symbol and whole second. Unmatched bars get null SMAs."""
    keyed_bars = bars.withColumn("_second", truncate_to_second())
    joined = keyed_bars.join(
        averages.withColumnRenamed("timestamp", "_second"),
        ["symbol", "_second"],
        "left",
    )
    return joined.select(*bars.columns, *SMA_WINDOWS)


def compute_symbol_totals(bars: DataFrame, averages: DataFrame) -> DataFrame:
    """Compute per-symbol row counts for `bars` and `averages`, plus the sums of finite closes and of each SMA."""
    closes = bars.select(
        "symbol", F.lit(True).alias("is_bar"), finite_or_null("close").alias("close")
    )
    return (
        closes.unionByName(averages.drop("timestamp"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.count("is_bar").alias("bars"),
            F.expr("count_if(is_bar IS NULL) AS averages"),
            *(F.sum(name).alias(f"{name}_sum") for name in ("close", *SMA_WINDOWS)),
        )
    )


def find_zeroed_sma_ranges(bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive bars whose longest SMA is 0 because a close in its window is missing.

    Excludes the warm-up period, where that SMA is always 0. `holes` counts the range's bars without a finite close.
    """
    series = Series.split(
        bars.select(*BAR_KEY, finite_or_null("close").isNull().alias("is_hole")),
        before=SMA_LOOKBACK_BARS + 1,
    )
    last_missing_row = F.max(F.when(F.col("is_hole"), F.col("_row")))
    series = series.with_columns(_row=F.row_number().over(series.window))
    series = series.with_columns(
        _since=F.col("_row")
        - last_missing_row.over(
            series.window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    is_range_start = f"_row = {SMA_LOOKBACK_BARS + 1} OR is_hole AND coalesce(_since > {SMA_LOOKBACK_BARS + 1}, true)"
    zeroed = series.where(
        f"_row > {SMA_LOOKBACK_BARS} AND (is_hole OR _since <= {SMA_LOOKBACK_BARS})"
    )
    labelled = zeroed.running(
        span_start=max_fold(F.expr(f"IF({is_range_start}, timestamp, NULL)"))
    ).to_frame()
    return labelled.groupBy("symbol", "span_start").agg(
        F.max("timestamp").alias("span_end"),
        F.count("*").alias("bars"),
        F.count_if("is_hole").alias("holes"),
    )


def build_affected_sma_rows(bars: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Build SMA rows for only the changed bars and the `SMA_LOOKBACK_BARS` bars after each.

    `bars` must already include the changes, and only needs to cover the months from `find_affected_months`.
    """
    changed_keys = changed_bars.select(*BAR_KEY, F.lit(1).alias("_changed"))
    series = _build_close_series(
        materialize(
            bars.select(*BAR_KEY, "close").join(changed_keys, list(BAR_KEY), "left")
        )
    )
    running_window = series.window.rowsBetween(Window.unboundedPreceding, 0)
    series = _with_averages(
        series.with_columns(_changes=F.count("_changed").over(running_window))
    )
    series = series.with_columns(
        _affected=F.col("_changes")
        > F.lag("_changes", SMA_LOOKBACK_BARS + 1, 0).over(series.window)
    )
    return _deduplicate_by_second(series, "_affected")


def find_adjacent_bar_keys(bars: DataFrame, deleted_bars: DataFrame) -> DataFrame:
    """Return the keys of the remaining bars immediately before and after each deleted bar."""
    keys = bars.selectExpr(*BAR_KEY, "false AS _gone").unionByName(
        deleted_bars.selectExpr(*BAR_KEY, "true AS _gone")
    )
    series = Series.split(keys, before=1, after=1)
    series = series.with_columns(
        _beside=F.lag("_gone").over(series.window) | F.lead("_gone").over(series.window)
    )
    return series.to_frame().where("_beside AND NOT _gone").select(*BAR_KEY)


def find_affected_months(
    monthly_counts: DataFrame,
    changed_bars: DataFrame,
    lookback: int = SMA_LOOKBACK_BARS,
) -> DataFrame:
    """Find each symbol's months that contain a changed bar, or a bar within `lookback` bars of such a month.

    `monthly_counts` holds the `bars` count per `symbol` and `month`. Undercounting only adds unnecessary months.
    """
    changed_months = changed_bars.select(
        "symbol", utc_month().alias("month"), F.lit(True).alias("touched")
    ).distinct()
    asc_window = (
        Window.partitionBy("symbol")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    desc_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_counts = monthly_counts.join(
        changed_months, ["symbol", "month"], "left"
    ).withColumn("last", F.sum("bars").over(asc_window))
    distances = running_counts.withColumns(
        {
            "after_change": F.expr("last - bars")
            - F.max(F.expr("IF(touched, last, NULL)")).over(asc_window),
            "before_change": F.min(F.expr("IF(touched, last - bars, NULL)")).over(
                desc_window
            )
            - F.col("last"),
        }
    )
    return distances.where(f"least(after_change, before_change) < {lookback}").select(
        "symbol", "month"
    )


def _build_close_series(bars: DataFrame, symbols: Symbols = None) -> Series:
    closes = bars.withColumn("close", finite_or_null("close"))
    return Series.split(
        filter_symbols(closes, symbols), before=SMA_LOOKBACK_BARS, after=1, like=closes
    )


def _with_averages(series: Series) -> Series:
    series = series.with_columns(_next=F.lead("timestamp").over(series.window))
    sums = moving_sums(series, {name: ("close", n) for name, n in SMA_WINDOWS.items()})
    return sums.with_columns(
        **{
            name: F.expr(f"coalesce({name} / {n}, 0D)")
            for name, n in SMA_WINDOWS.items()
        }
    )


def _deduplicate_by_second(series: Series, predicate: str = "true") -> DataFrame:
    is_last_in_second = ~truncate_to_second("_next").eqNullSafe(truncate_to_second())
    deduplicated = series.to_frame().where(is_last_in_second).where(predicate)
    return deduplicated.withColumn("timestamp", truncate_to_second()).select(
        *SMA_COLUMNS
    )
