"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# Integers are interpreted as microseconds since the epoch.
Moment = datetime | date | str | int

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: Moment) -> datetime:
    """Convert an ISO string, date, datetime or epoch microseconds to a UTC datetime. Naive values are assumed UTC."""
    if isinstance(moment, int):
        return _EPOCH + timedelta(microseconds=moment)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_epoch_micros(moment: Moment) -> int:
    return (
        moment
        if isinstance(moment, int)
        else (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)
    )


def timestamp_literal(moment: Moment) -> Column:
    """Return `moment` as a timestamp literal."""
    return F.expr(f"timestamp_micros({to_epoch_micros(moment)}L)")


def year_of(moment: Moment) -> Column:
    return utc_year(f"timestamp_micros({to_epoch_micros(moment)}L)")


def within(
    start: Moment | None, end: Moment | None, col_name: str = "timestamp"
) -> Column:
    """Return a predicate for timestamps between `start` and `end`, inclusive. None leaves that side unbounded."""
    condition = (
        F.col(col_name).isNotNull()
        if start is None
        else F.col(col_name) >= timestamp_literal(start)
    )
    return (
        condition
        if end is None
        else condition & (F.col(col_name) <= timestamp_literal(end))
    )


def _period_number_sql(col_name: str, period_micros: int) -> str:
    """Build SQL for the number of whole periods since the epoch, rounding down even before 1970."""
    return f"((unix_micros({col_name}) - pmod(unix_micros({col_name}), {period_micros}L)) DIV {period_micros}L)"


def _utc_date_sql(col_name: str) -> str:
    return f"date_from_unix_date(INT({_period_number_sql(col_name, MICROS_PER_DAY)}))"


def period_number(col_name: str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period that contains the timestamp."""
    return F.expr(_period_number_sql(col_name, period_micros))


def truncate_to_second(col_name: str = "timestamp") -> Column:
    return F.expr(
        f"timestamp_micros({_period_number_sql(col_name, MICROS_PER_SECOND)} * {MICROS_PER_SECOND}L)"
    )


def truncate_to_day(col_name: str = "timestamp") -> Column:
    return F.expr(
        f"timestamp_micros({_period_number_sql(col_name, MICROS_PER_DAY)} * {MICROS_PER_DAY}L)"
    )


def utc_date(col_name: str = "timestamp") -> Column:
    return F.expr(_utc_date_sql(col_name))


def utc_week(col_name: str = "timestamp") -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.expr(f"trunc({_utc_date_sql(col_name)}, 'week')")


def utc_month(col_name: str = "timestamp") -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.expr(f"trunc({_utc_date_sql(col_name)}, 'month')")


def utc_year(col_name: str = "timestamp") -> Column:
    return F.expr(f"year({_utc_date_sql(col_name)})")


def format_timestamp(col_name: str = "timestamp") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, adding six fractional digits if the fraction is nonzero."""
    string_sql = f"STRING(timestampadd(MICROSECOND, unix_micros({col_name}), TIMESTAMP_NTZ'1970-01-01'))"
    return F.expr(
        f"IF(pmod(unix_micros({col_name}), {MICROS_PER_SECOND}) = 0, {string_sql}, rpad({string_sql}, 26, '0'))"
    )
