"""Health reports for the log forwarder, which every other report depends on for its data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    BIN_WIDTH,
    DAY,
    MINUTE,
    bin_start,
    minutes_between,
)
from loglantern.functions.predicates import (
    is_error,
    is_forwarding_failure,
    is_heartbeat,
)
from loglantern.operators.periods import filter_lookback
from loglantern.operators.ranking import get_latest_rows
from loglantern.operators.views import forwarder_health
from loglantern.schema import EVENT_TIME
from loglantern.settings import FORWARDER

EVENT_COLUMNS = ("severity", "event_type", "error_message")
STALE_AFTER_MINUTES = 10


def recent_forwarder_events(
    logs: DataFrame, limit: int = 50, forwarder: str = FORWARDER
) -> DataFrame:
    """Return the forwarder's latest events, including the raw envelopes of skipped messages."""
    return get_latest_rows(
        forwarder_health(logs, forwarder), [*EVENT_COLUMNS, "raw_envelope"], limit
    )


def forwarder_heartbeats(
    logs: DataFrame, limit: int = 25, forwarder: str = FORWARDER
) -> DataFrame:
    """Return the forwarder's latest heartbeats."""
    return get_latest_rows(
        forwarder_health(logs, forwarder).filter(is_heartbeat()), EVENT_COLUMNS, limit
    )


def forwarder_failures(
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = DAY,
    limit: int = 50,
    forwarder: str = FORWARDER,
) -> DataFrame:
    """Return the forwarder's latest skips, retries and failures."""
    return recent_forwarder_events(
        filter_lookback(logs, as_of, span).filter(is_forwarding_failure()),
        limit,
        forwarder,
    )


def forwarder_skip_series(
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = DAY,
    width: timedelta = 15 * MINUTE,
    forwarder: str = FORWARDER,
) -> DataFrame:
    """Count sent batches, skipped messages and errors per time bin, newest first."""
    return (
        filter_lookback(forwarder_health(logs, forwarder), as_of, span)
        .groupBy(bin_start(width=width).alias("time_bin"))
        .agg(
            F.count_if(F.col("event_type") == "batch_sent").alias("batches_sent"),
            F.count_if(F.col("event_type") == "message_skipped").alias(
                "messages_skipped"
            ),
            F.count_if(is_error()).alias("errors"),
        )
        .orderBy(F.desc("time_bin"))
    )


def heartbeat_bins(logs: DataFrame, forwarder: str = FORWARDER) -> DataFrame:
    """Return the first and last heartbeat times and the latest time of any event per five-minute bin.

    Supports batch and streaming input.
    """
    heartbeat_time = F.when(
        (F.col("service") == forwarder) & is_heartbeat(), F.col(EVENT_TIME)
    )
    return logs.groupBy(bin_start().alias("time_bin")).agg(
        F.min(heartbeat_time).alias("first_heartbeat"),
        F.max(heartbeat_time).alias("last_heartbeat"),
        F.max(EVENT_TIME).alias("last_row"),
    )


def forwarder_outages(
    bins: DataFrame, stale_after_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Find the gaps in ``heartbeat_bins`` that are long enough to trigger the stale alert.

    An ongoing gap is measured up to the latest event of any type and has a null ``resumed_at``. The
    unpartitioned window processes at most 288 rows per day of history, regardless of log volume.
    """
    if stale_after_minutes * MINUTE < BIN_WIDTH:
        raise ValueError("silences shorter than a bin cannot be seen in heartbeat bins")
    descending_window = Window.orderBy(F.desc("time_bin"))
    gaps = bins.select(
        F.col("last_heartbeat").alias("last_seen"),
        F.min("first_heartbeat")
        .over(descending_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("resumed_at"),
        F.max("last_row").over(descending_window).alias("horizon"),
    )
    gap_minutes = minutes_between("last_seen", F.coalesce("resumed_at", "horizon"))
    gap_durations = gaps.select(
        "last_seen", "resumed_at", gap_minutes.alias("silent_minutes")
    )
    return gap_durations.filter(F.col("silent_minutes") > stale_after_minutes)
