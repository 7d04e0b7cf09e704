"""Error reports for backend services and the frontend."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import DAY, bin_start
from loglantern.functions.predicates import is_error
from loglantern.operators.periods import filter_lookback
from loglantern.operators.ranking import count_by, get_latest_rows
from loglantern.operators.views import application_errors, frontend_telemetry
from loglantern.schema import EVENT_TIME
from loglantern.settings import FRONTEND


def recent_errors(logs: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest error and critical events."""
    error_columns = [
        "error_type",
        "error_message",
        "error_signature",
        "route",
        "trace_id",
        "request_id",
    ]
    columns = [
        "service",
        "environment",
        "severity",
        "event_type",
        *error_columns,
        "deployment_sha",
    ]
    return get_latest_rows(application_errors(logs), columns, limit)


def service_error_rate_series(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY
) -> DataFrame:
    """Compute the error rate per service and five-minute bin, newest first."""
    return (
        filter_lookback(logs, as_of, span)
        .groupBy(bin_start().alias("time_bin"), "service")
        .agg(F.count_if(is_error()).alias("errors"), F.count("*").alias("total"))
        .withColumn("error_rate", F.col("errors") / F.col("total"))
        .orderBy(F.desc("time_bin"), "service")
    )


def _count_signatures(logs: DataFrame, keys: list[str]) -> DataFrame:
    errors_with_signature = application_errors(logs).filter(
        F.col("error_signature").isNotNull()
    )
    return count_by(
        errors_with_signature, keys, "cnt", F.max(EVENT_TIME).alias("last_seen")
    )


def signature_frequency(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY, limit: int = 25
) -> DataFrame:
    """Return the most frequent (error signature, service) pairs and when each was last seen."""
    return _count_signatures(
        filter_lookback(logs, as_of, span), ["error_signature", "service"]
    ).limit(limit)


def errors_by_signature(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY, limit: int = 25
) -> DataFrame:
    """Return the most frequent errors by signature, error type and service."""
    keys = ["error_signature", "error_type", "service"]
    return _count_signatures(filter_lookback(logs, as_of, span), keys).limit(limit)


def recent_frontend_events(
    logs: DataFrame, limit: int = 25, frontend: str = FRONTEND
) -> DataFrame:
    """Return the latest frontend events."""
    columns = [
        "severity",
        "event_type",
        "page",
        "api_status",
        "error_type",
        "error_message",
        "source",
    ]
    return get_latest_rows(frontend_telemetry(logs, frontend), columns, limit)


def frontend_api_errors(
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = DAY,
    limit: int = 25,
    frontend: str = FRONTEND,
) -> DataFrame:
    """Return the most frequent frontend errors by page, error type and API status."""
    errors = filter_lookback(frontend_telemetry(logs, frontend), as_of, span).filter(
        is_error()
    )
    return count_by(errors, ["page", "error_type", "api_status"], "errors").limit(limit)


def frontend_errors_by_page(
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = DAY,
    limit: int = 25,
    frontend: str = FRONTEND,
) -> DataFrame:
    """Return the most frequent frontend errors by page, error type and event type."""
    errors = filter_lookback(frontend_telemetry(logs, frontend), as_of, span).filter(
        is_error()
    )
    return count_by(errors, ["page", "error_type", "event_type"], "errors").limit(limit)
