"""Log filtering and pre-aggregation, so that the detectors can share a single scan."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import bin_start, to_utc, timestamp_literal
from loglantern.functions.predicates import is_5xx, is_deployment, is_error, is_request
from loglantern.functions.values import get_row_weight
from loglantern.schema import EVENT_TIME
from loglantern.settings import DEFAULTS, Settings

DETECTOR_COLUMNS = (
    EVENT_TIME,
    "log_date",
    "service",
    "deployment_sha",
    "severity",
    "event_type",
    "route",
    "status_code",
    "duration_ms",
    "error_type",
    "error_signature",
    "weight",
)


def select_detector_input(logs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select the rows and columns used by the detectors from a batch or streaming DataFrame."""
    relevant_logs = logs.filter(
        is_request()
        | is_error()
        | is_deployment()
        | (F.col("service") == settings.forwarder)
    )
    return relevant_logs.select(
        *(column for column in logs.columns if column in DETECTOR_COLUMNS)
    )


def preaggregate_logs(
    logs: DataFrame, settings: Settings = DEFAULTS, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate log rows that are equivalent for detection into one row with a ``weight``.

    The result is valid for detection at any bin boundary. It has a few rows per route and bin regardless of
    request volume, but cannot be used for latency detection. If ``as_of`` is given, it is valid only for that
    timestamp, and routes, error types and signatures are set to null on rows older than the lookback window.
    """
    in_lookback = (
        F.lit(True)
        if as_of is None
        else F.col(EVENT_TIME) >= timestamp_literal(to_utc(as_of) - settings.lookback)
    )
    retain_conditions = {
        "route": in_lookback,
        "severity": is_error(),
        "error_type": is_error() & in_lookback,
        "error_signature": is_error() & in_lookback,
        "status_code": is_5xx(),
        "deployment_sha": is_deployment(),
    }
    dimensions = [
        F.when(condition, F.col(column)).alias(column)
        for column, condition in retain_conditions.items()
    ]

    # Rows must not be aggregated across any time boundary that a detector uses.
    event_time = F.col(EVENT_TIME)
    boundary_columns = {"time_bin": bin_start(), "on_edge": event_time == bin_start()}
    if as_of is not None:
        spans = (settings.detection, settings.lookback, settings.deployment_lookback)
        boundary_columns |= {
            f"in_span_{index}": event_time >= timestamp_literal(to_utc(as_of) - span)
            for index, span in enumerate(spans)
        }
        boundary_columns["in_future"] = event_time > timestamp_literal(as_of)

    relevant_logs = select_detector_input(logs, settings)
    grouped = relevant_logs.withColumns(boundary_columns).groupBy(
        "log_date", "service", "event_type", *dimensions, *boundary_columns
    )
    # Detectors need the earliest start of a revision, but the latest heartbeat.
    representative_time = F.when(is_deployment(), F.min(event_time)).otherwise(
        F.max(event_time)
    )
    return grouped.agg(
        representative_time.alias(EVENT_TIME),
        F.sum(get_row_weight(logs)).alias("weight"),
    ).drop(*boundary_columns)
