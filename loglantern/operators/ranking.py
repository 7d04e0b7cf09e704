"""Top-k queries that use a total ordering for deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import DAY, bin_start, micros
from loglantern.schema import EVENT_TIME


def newest_first(columns: Sequence[str]) -> list[Column | str]:
    """Return sort keys for descending event time, with the other ``columns`` as tie-breakers."""
    return [F.desc(EVENT_TIME), *(column for column in columns if column != EVENT_TIME)]


def get_latest_rows(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return the event time and ``columns`` of the latest ``limit`` rows.

    The first scan reads only timestamps to find a cutoff. The cutoff is pushed down to the second scan,
    which skips older date partitions and the wide columns of older row groups.
    """
    candidates = _filter_since_nth_latest(df, df.select(EVENT_TIME), limit)
    return (
        candidates.select(EVENT_TIME, *columns)
        .orderBy(*newest_first(columns))
        .limit(limit)
    )


def filter_latest_bins(logs: DataFrame, num_bins: int) -> DataFrame:
    """Keep the latest non-empty five-minute bins, enough to profile for ``get_latest_windows`` with the same limit."""
    return _filter_since_nth_latest(
        logs, logs.select(bin_start().alias(EVENT_TIME)).distinct(), num_bins
    )


def count_by(
    df: DataFrame, keys: Sequence[str], count_column: str, *extra_aggregates: Column
) -> DataFrame:
    """Count rows by ``keys``, along with any extra aggregates, and sort by descending count."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_column), *extra_aggregates)
        .orderBy(F.desc(count_column), *keys)
    )


def get_latest_windows(
    windows: DataFrame, tie_breakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` profile or drift rows with the latest window start times."""
    return windows.orderBy(F.desc("window_start_time"), *tie_breakers).limit(limit)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group sends at
    most ``limit`` rows per partition to its task.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def _filter_since_nth_latest(df: DataFrame, timestamps: DataFrame, n: int) -> DataFrame:
    cutoff = (
        timestamps.orderBy(F.desc(EVENT_TIME)).limit(n).agg(F.min(EVENT_TIME)).scalar()
    )
    cutoff_date = F.date_from_unix_date(
        F.floor(F.unix_micros(cutoff) / micros(DAY)).cast("int")
    )
    return df.filter((F.col(EVENT_TIME) >= cutoff) & (F.col("log_date") >= cutoff_date))
