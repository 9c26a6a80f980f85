"""Pushdown filters that limit the Parquet scan of a large table to the symbols and months in a small DataFrame."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import timestamp_literal, utc_month

# Above these numbers of symbols or contiguous month ranges, a filter prunes too little data to be worthwhile.
MAX_SYMBOLS = 500
MAX_TIME_RANGES = 64

# Files are sorted by key, so small pages let a key filter skip nearly all of a file.
PAGE_OPTIONS = {"parquet.page.row.count.limit": "4096"}


class ScanScope(NamedTuple):
    """The symbols and months (as start dates) to scan, where None means all. May cover more data than is needed."""

    symbols: list[str] | None = None
    months: list[date] | None = None

    @classmethod
    def of(cls, df: DataFrame, month_col: Column | None = None) -> ScanScope:
        """Build a scope from the symbols in `df` and the months in `month_col`, by default those of its timestamps.

        `df` is evaluated more than once, so it should be cheap to read.
        """
        months_df = df.select(
            (utc_month() if month_col is None else month_col).alias("month")
        ).distinct()
        # Python dates only support this year range. The collect is bounded by the number of calendar months.
        months = [
            month
            for (month,) in months_df.selectExpr(
                "IF(year(month) BETWEEN 1 AND 9998, month, NULL)"
            ).collect()
        ]
        return cls(
            cls.of_symbols(df).symbols, None if None in months else sorted(months)
        )

    @classmethod
    def of_symbols(cls, df: DataFrame) -> ScanScope:
        symbols = [
            symbol
            for (symbol,) in df.select("symbol")
            .distinct()
            .limit(MAX_SYMBOLS + 1)
            .collect()
        ]
        return cls(symbols if len(symbols) <= MAX_SYMBOLS else None)

    def has_symbol(self) -> Column:
        return (
            F.lit(True) if self.symbols is None else F.col("symbol").isin(self.symbols)
        )

    def has_year(self, col_name: str) -> Column:
        return (
            F.lit(True)
            if self.months is None
            else F.col(col_name).isin(sorted({month.year for month in self.months}))
        )

    def has_time(self, col_name: str) -> Column:
        month_starts = set(self.months or ())
        month_ends = {
            date(month.year + month.month // 12, month.month % 12 + 1, 1)
            for month in month_starts
        }
        time_ranges = list(
            zip(sorted(month_starts - month_ends), sorted(month_ends - month_starts))
        )
        if self.months is None or len(time_ranges) > MAX_TIME_RANGES:
            return F.lit(True)
        predicates = (
            (F.col(col_name) >= timestamp_literal(start))
            & (F.col(col_name) < timestamp_literal(end))
            for start, end in time_ranges
        )
        return reduce(or_, predicates, F.lit(False))


FULL_SCAN = ScanScope()
