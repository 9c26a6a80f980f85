"""Validation predicates and cleaning expressions for prices and volumes.

Spark sorts NaN above infinity, so one comparison with infinity excludes both, and unlike `isnan`
it can be pushed down to a Parquet scan. The numeric predicates return null for null input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.schemas import MEASURES

# Two means must differ by more than this fraction of the base, so floating-point error never triggers a signal.
RELATIVE_TOLERANCE = 1e-9

_INFINITY = "DOUBLE('Infinity')"


def is_finite(name: str) -> Column:
    return F.expr(f"{name} > -{_INFINITY} AND {name} < {_INFINITY}")


def is_positive(name: str) -> Column:
    """Check whether the column is finite and greater than zero."""
    return F.expr(f"{name} > 0 AND {name} < {_INFINITY}")


def is_non_negative(name: str) -> Column:
    """Check whether the column is finite and at least zero."""
    return F.expr(f"{name} >= 0 AND {name} < {_INFINITY}")


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(f"IF(abs(DOUBLE({name})) < {_INFINITY}, DOUBLE({name}), NULL)")


def finite_columns(names: Iterable[str] = MEASURES) -> dict[str, Column]:
    """Return a `withColumns` mapping that applies `finite_or_null` to each named column."""
    return {name: finite_or_null(name) for name in names}


def exceeds(value: str, other: str, base: str | None = None) -> Column:
    """Check whether `value` exceeds `other` by more than the tolerance, relative to `base` (default: `other`)."""
    return F.expr(f"{value} - {other} > {RELATIVE_TOLERANCE} * {base or other}")


def direction() -> Column:
    """Return the candle direction: 'up' if close >= open, otherwise 'down'. Null unless both are finite."""
    return F.when(
        is_finite("open") & is_finite("close"),
        F.expr("IF(close >= open, 'up', 'down')"),
    )


def has_key(symbol: str = "symbol", time: str = "timestamp") -> Column:
    """Check whether a row has a valid bar key: a non-empty symbol and a non-null timestamp. Never null."""
    return F.expr(f"{symbol} IS NOT NULL AND {symbol} != '' AND {time} IS NOT NULL")
