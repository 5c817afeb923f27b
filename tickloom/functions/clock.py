"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    extract,
    lit,
    make_dt_interval,
    pmod,
    substring,
    translate,
    unix_micros,
    when,
)

from tickloom.functions.columns import ColumnLike, as_column

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS

# Log timestamp format, e.g. 2025-03-09T05:39:10.1300894Z.
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSS'Z'"
LOG_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{7}Z\z"


def to_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def utc_literal(time: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{to_utc(time).isoformat()}'")


def interval(**duration: float) -> Column:
    """Build a fixed-length interval literal from ``timedelta`` keyword arguments."""
    return expr(f"INTERVAL '{timedelta(**duration).total_seconds():.6f}' SECOND")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), interval(microseconds=1)
    )


def epoch_micros(time: ColumnLike) -> Column:
    return micros_between(utc_literal(datetime(1970, 1, 1)), time)


def from_epoch_micros(micros: Column) -> Column:
    return utc_literal(datetime(1970, 1, 1)) + interval(microseconds=1) * micros


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute integer floor division, exact for any ``bigint``."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_minutes(time: ColumnLike) -> Column:
    return floor_div(epoch_micros(time), MINUTE_MICROS)


def minute_of(time: ColumnLike) -> Column:
    """Truncate a timestamp to the minute."""
    return as_column(time) - make_dt_interval(
        secs=extract(lit("SECOND"), as_column(time))
    )


def time_bucket(time: ColumnLike, width_minutes: Column | int) -> Column:
    """Floor a timestamp to its bucket. Widths that evenly divide a day align with midnight."""
    width_micros = lit(width_minutes).cast("bigint") * MINUTE_MICROS
    return as_column(time) - interval(microseconds=1) * pmod(
        epoch_micros(time), width_micros
    )


def to_day(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def session_stamp(time: ColumnLike) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return translate(substring(as_column(time).cast("string"), 1, 19), " -:", "_")


def cast_log_time(text: Column) -> Column:
    """Cast a log timestamp whose format is already validated, truncating to microseconds.

    Returns null if it is not a valid date and time.
    """
    return substring(text, 1, 26).try_cast("timestamp_ntz")


def parse_log_time(text: Column) -> Column:
    """Parse a log timestamp, truncating to microseconds. Returns null if malformed or invalid."""
    return when(text.rlike(LOG_TIME_PATTERN), cast_log_time(text))


def instant_to_utc(instant: ColumnLike) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))
