"""Time arithmetic in UTC, independent of the session time zone."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglantern.schema import EVENT_TIME

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
BIN_WIDTH = 5 * MINUTE


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``5 minutes`` or ``1 day``."""
    match = re.fullmatch(r"([1-9]\d*) (second|minute|hour|day|week)s?", text)
    if not match:
        raise ValueError(
            f"expected a length such as '5 minutes' or '1 day', got {text!r}"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def floor_time(timestamp: datetime, width: timedelta = BIN_WIDTH) -> datetime:
    """Round ``timestamp`` down to an epoch-aligned bin boundary."""
    return EPOCH + (to_utc(timestamp) - EPOCH) // width * width


def ceil_time(timestamp: datetime, width: timedelta = BIN_WIDTH) -> datetime:
    """Round ``timestamp`` up to an epoch-aligned bin boundary."""
    return floor_time(to_utc(timestamp) + width - MICROSECOND, width)


def micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return length // MICROSECOND


def format_path_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a UTC string that is safe to use in a directory name."""
    return to_utc(timestamp).strftime("%Y%m%dT%H%M%S%f")


def timestamp_literal_sql(timestamp: datetime) -> str:
    """Return a timestamp literal as a SQL string."""
    return f"TIMESTAMP '{to_utc(timestamp).isoformat()}'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal as a column."""
    return F.expr(timestamp_literal_sql(timestamp))


def add_duration(time_col: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Interval arithmetic would add calendar days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(time_col) + micros(duration))


def bin_start(time_col: str = EVENT_TIME, width: timedelta = BIN_WIDTH) -> Column:
    """Return the start of the epoch-aligned bin containing ``time_col``."""
    return F.expr(
        f"timestamp_micros(unix_micros({time_col}) - pmod(unix_micros({time_col}), {micros(width)}))"
    )


def ceil_to_bin(time_col: str = EVENT_TIME, width: timedelta = BIN_WIDTH) -> Column:
    """Round ``time_col`` up to an epoch-aligned bin boundary, the first schedule tick that includes it."""
    return F.expr(
        f"timestamp_micros(unix_micros({time_col}) + pmod(-unix_micros({time_col}), {micros(width)}))"
    )


def utc_date(time_col: str) -> Column:
    """Return the UTC calendar date of ``time_col``."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({time_col}) / {int(DAY.total_seconds())})))"
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes between two timestamps, after truncating each to epoch seconds."""
    return F.floor((F.unix_seconds(end) - F.unix_seconds(start)) / 60).cast("int")


def format_utc_timestamp(time_col: Column | str) -> Column:
    """Format a timestamp in UTC without trailing fractional zeros, e.g. ``2025-01-02 03:04:05.6``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time_col), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def format_iso_timestamp(time_col: Column | str, zone: str = "Z") -> Column:
    """Format a timestamp as ISO 8601 in UTC, with six fractional digits unless they are all zero."""
    text = F.translate(format_utc_timestamp(time_col), " ", "T")
    padded = F.rpad(text, len("2025-01-02T03:04:05.600000"), "0")
    return F.concat(F.when(text.contains("."), padded).otherwise(text), F.lit(zone))
