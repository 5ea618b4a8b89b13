"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(dt, datetime):
        return datetime(dt.year, dt.month, dt.day, tzinfo=UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: date | datetime) -> int:
    """Convert a date or datetime to microseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def instant(dt: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return F.expr(f"timestamp_micros({epoch_micros(dt)}L)")


def parse_utc(col_name: str) -> Column:
    """Parse a string, date or ``timestamp_ntz`` column as a timestamp, or null if invalid.

    Values without a time zone are treated as UTC.
    """
    string_expr = f"string({col_name})"
    has_timezone = rf"{string_expr} RLIKE r':\d\d(\.\d+)? ?[-+A-Z]'"
    utc_expr = f"string(try_cast({string_expr} AS timestamp_ntz)) || 'Z'"
    return F.expr(
        f"try_cast(if({has_timezone}, {string_expr}, {utc_expr}) AS timestamp)"
    )


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the start month to the end month, inclusive."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def period_index(col_name: str, boundaries: Iterable[date | datetime]) -> Column:
    """Return the zero-based period index: the number of boundaries at or before the timestamp."""
    comparisons = (
        f"int(unix_micros({col_name}) >= {epoch_micros(dt)}L)" for dt in boundaries
    )
    return F.expr(" + ".join(comparisons))


def period_filters(
    col_name: str, boundaries: Iterable[date | datetime]
) -> list[Column]:
    """Return one range predicate per ``period_index`` that Spark can push down to the scan."""
    lower_bounds = [
        F.lit(True),
        *(F.col(col_name) >= instant(dt) for dt in boundaries),
        F.lit(False),
    ]
    return [start & ~end for start, end in pairwise(lower_bounds)]


def _floor_div(micros: str, unit: int) -> str:
    return f"(({micros}) - pmod({micros}, {unit}L)) DIV {unit}L"


def elapsed_days(start_col: str, end_col: str) -> Column:
    """Count 24-hour days between two timestamp columns, rounding down (-12 hours gives -1)."""
    return F.expr(
        _floor_div(f"unix_micros({end_col}) - unix_micros({start_col})", DAY_MICROS)
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int({_floor_div(f'unix_micros({col_name})', DAY_MICROS)}))"
    )


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the hour in UTC."""
    hours = _floor_div(f"unix_micros({col_name})", HOUR_MICROS)
    return F.expr(f"timestamp_micros(({hours}) * {HOUR_MICROS}L)")
