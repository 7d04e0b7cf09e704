"""Time filters that also prune date partitions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    EPOCH,
    MICROSECOND,
    to_utc,
    timestamp_literal,
    timestamp_literal_sql,
)
from loglantern.schema import EVENT_TIME


def filter_until(logs: DataFrame, end: datetime) -> DataFrame:
    """Return log rows at or before ``end``."""
    return logs.filter(
        f"{EVENT_TIME} <= {timestamp_literal_sql(end)} AND log_date <= DATE '{to_utc(end).date()}'"
    )


def between(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return log rows between ``start`` and ``end``, inclusive."""
    return filter_until(logs, end).filter(
        f"{EVENT_TIME} >= {timestamp_literal_sql(start)} AND log_date >= DATE '{to_utc(start).date()}'"
    )


def filter_lookback(logs: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Return log rows in the ``lookback`` ending at ``as_of``. Later rows are excluded so history can be replayed."""
    return between(logs, to_utc(as_of) - lookback, as_of)


def filter_recent_windows(
    windows: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return profile, drift or feature rows whose window starts in the ``lookback`` ending at ``as_of``."""
    return windows.filter(
        F.col("window_start_time").between(
            timestamp_literal(to_utc(as_of) - lookback), timestamp_literal(as_of)
        )
    )


def get_time_range(
    df: DataFrame, column: str = EVENT_TIME
) -> tuple[datetime | None, datetime | None]:
    """Return a column's min and max timestamps, or (None, None) if it has none. Triggers a Spark job."""
    bounds = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return tuple(
        None if bound is None else EPOCH + bound * MICROSECOND for bound in bounds
    )


def get_log_dates(logs: DataFrame, column: str = "log_date") -> list[date]:
    """Return the sorted distinct dates. Triggers a Spark job that collects one row per day."""
    return sorted(day for (day,) in logs.select(column).dropna().distinct().collect())


def filter_by_dates(logs: DataFrame, dates: list[date]) -> DataFrame:
    """Return log rows for the given dates."""
    return logs.filter(F.col("log_date").isin(dates))
