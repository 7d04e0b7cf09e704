"""Filter predicates for log rows. Reports define "error" differently, so each definition has its own predicate."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglantern.settings import (
    ERROR_SEVERITIES,
    FORWARDER_FAILURE_EVENTS,
    HEARTBEAT_EVENTS,
)

REQUEST_FILTER = "event_type = 'http_request'"
DEPLOYMENT_FILTER = "event_type = 'deployment'"
ERROR_SEVERITY_FILTER = f"severity IN {ERROR_SEVERITIES}"


def all_not_null(columns: Sequence[str]) -> Column:
    """Match rows where all given columns are non-null, in a form that supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_request() -> Column:
    """Match HTTP request events."""
    return F.expr(REQUEST_FILTER)


def is_deployment() -> Column:
    """Match deployment events, which record a container start."""
    return F.expr(DEPLOYMENT_FILTER)


def is_error() -> Column:
    """Match rows logged with an error severity."""
    return F.expr(ERROR_SEVERITY_FILTER)


def is_5xx() -> Column:
    """Match HTTP server errors."""
    return F.expr("status_code >= 500")


def is_4xx() -> Column:
    """Match HTTP client errors."""
    return F.expr("status_code >= 400 AND status_code < 500")


def is_failure() -> Column:
    """Match rows with a server error status or an error severity."""
    return F.expr(f"status_code >= 500 OR {ERROR_SEVERITY_FILTER}")


def is_failure_or_4xx() -> Column:
    """Match rows with a client or server error status, or an error severity."""
    return F.expr(f"status_code >= 400 OR {ERROR_SEVERITY_FILTER}")


def has_valid_duration() -> Column:
    """Match rows with a non-negative duration. Clock errors can produce negative values."""
    return F.expr("duration_ms >= 0")


def is_browser_error() -> Column:
    """Match browser-reported API failures and rows with an error severity."""
    return F.expr(f"event_type = 'api_error' OR {ERROR_SEVERITY_FILTER}")


def is_heartbeat() -> Column:
    """Match forwarder heartbeat events."""
    return F.expr(f"event_type IN {HEARTBEAT_EVENTS}")


def is_forwarding_failure() -> Column:
    """Match forwarder events for skipped, retried or lost messages, and rows with an error severity."""
    return F.expr(
        f"event_type IN {FORWARDER_FAILURE_EVENTS} OR {ERROR_SEVERITY_FILTER}"
    )
