"""Streaming aggregations that maintain the alert, outage and incident tables.

They use no watermark, so late rows always update the stored results. Their state has one small row per
window or incident and does not grow with log volume.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.predicates import is_request
from loglantern.operators.alerts import aggregate_request_failures
from loglantern.operators.forwarder import (
    STALE_AFTER_MINUTES,
    forwarder_outages,
    heartbeat_bins,
)
from loglantern.operators.incidents import DEFAULT_POLICY, IncidentPolicy, merge_reports
from loglantern.schema import EVENT_TIME
from loglantern.settings import FORWARDER
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.runner import run_stateful_stream


def watch_http_errors(
    logs: DataFrame,
    warehouse: Warehouse,
    min_requests: int = 20,
    min_rate: float = 0.1,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each service and sliding ten-minute window that reaches ``min_requests`` and ``min_rate``.

    The alert is retracted if later rows bring the window's error rate back below the threshold.
    """
    windowed = logs.filter(is_request()).withColumn(
        "window", F.window(EVENT_TIME, "10 minutes", "5 minutes")
    )
    window_bounds = {
        "window_start": F.col("window.start"),
        "window_end": F.col("window.end"),
    }
    window_stats = aggregate_request_failures(
        windowed.withColumns(window_bounds), *window_bounds, "service"
    )
    eligible_windows = window_stats.filter(F.col("requests") >= min_requests)
    table = warehouse.http_alerts
    write_batch = partial(table.upsert, withdraw_if=F.col("error_rate") < min_rate)
    return run_stateful_stream(
        eligible_windows,
        warehouse.checkpoint("http_alerts"),
        table,
        write_batch,
        every,
        "update",
    )


def watch_forwarder(
    logs: DataFrame,
    warehouse: Warehouse,
    stale_after_minutes: int = STALE_AFTER_MINUTES,
    forwarder: str = FORWARDER,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the forwarder outage table, closing, splitting or retracting outages as heartbeats arrive."""
    bins = heartbeat_bins(logs, forwarder)
    table = warehouse.outages

    def write_batch(all_bins: DataFrame, load_id: str) -> None:
        table.replace(forwarder_outages(all_bins, stale_after_minutes), load_id)

    return run_stateful_stream(
        bins, warehouse.checkpoint("outages"), table, write_batch, every, "complete"
    )


def track_incidents(
    inbox: DataFrame,
    warehouse: Warehouse,
    policy: IncidentPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one incident per signal, updating it when a later run reports the same bin again."""
    incidents = merge_reports(inbox, policy)
    table = warehouse.incidents
    return run_stateful_stream(
        incidents,
        warehouse.checkpoint("incidents"),
        table,
        table.upsert,
        every,
        "update",
    )
