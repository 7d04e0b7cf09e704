"""Five overlapping views of the log table, each with the columns relevant to its event category."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loglantern.functions.predicates import (
    DEPLOYMENT_FILTER,
    ERROR_SEVERITY_FILTER,
    REQUEST_FILTER,
)
from loglantern.settings import DEFAULTS, FORWARDER, FRONTEND, Settings

LOG_RELATION = "raw_logs"

# The log rows with one boolean flag column per view, named after the view. The SQL views filter on these flags.
FLAGGED_RELATION = "flagged_logs"


@dataclass(frozen=True)
class View:
    """A view definition: a SQL filter on log rows and the columns selected in addition to the common ones."""

    condition: str
    own_columns: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All output columns, in order."""
        leading_columns = (
            "ingest_timestamp",
            "source_timestamp",
            "service",
            "environment",
        )
        return (
            *leading_columns,
            *self.own_columns,
            "insert_id",
            "pubsub_message_id",
            "log_date",
        )

    def flag(self, name: str) -> str:
        """Return the condition as a SQL expression aliased to ``name``."""
        return f"({self.condition}) AS {name}"

    def statement(self, name: str) -> str:
        """Return the view's SELECT statement, which filters on its ``flag`` column."""
        return f"SELECT {', '.join(self.columns)} FROM {FLAGGED_RELATION} WHERE {name}"

    def of(self, logs: DataFrame) -> DataFrame:
        """Apply the view's filter and projection to ``logs``."""
        return logs.filter(self.condition).select(*self.columns)


def log_views(settings: Settings = DEFAULTS) -> dict[str, View]:
    """Return the view definitions, keyed by SQL view name."""

    def build_service_filter(name: str) -> str:
        escaped = name.replace("\\", "\\\\").replace("'", "\\'")
        return f"service = '{escaped}'"

    request_columns = (
        "method",
        "route",
        "status_code",
        "duration_ms",
        "trace_id",
        "request_id",
    )
    error_columns = (
        "error_type",
        "error_message",
        "error_signature",
        "route",
        "trace_id",
        "request_id",
    )
    frontend_columns = ("page", "api_status", "error_type", "error_message", "source")
    forwarder_columns = ("error_message", "raw_envelope")
    return {
        "http_requests": View(
            REQUEST_FILTER, ("deployment_sha", "severity", *request_columns)
        ),
        "application_errors": View(
            ERROR_SEVERITY_FILTER,
            ("deployment_sha", "severity", "event_type", *error_columns),
        ),
        "frontend_telemetry": View(
            build_service_filter(settings.frontend),
            ("severity", "event_type", *frontend_columns),
        ),
        "deployments": View(DEPLOYMENT_FILTER, ("deployment_sha", "severity")),
        "forwarder_health": View(
            build_service_filter(settings.forwarder),
            ("severity", "event_type", *forwarder_columns),
        ),
    }


def http_requests(logs: DataFrame) -> DataFrame:
    """Return HTTP requests from all services."""
    return log_views()["http_requests"].of(logs)


def application_errors(logs: DataFrame) -> DataFrame:
    """Return error and critical events from all services."""
    return log_views()["application_errors"].of(logs)


def frontend_telemetry(logs: DataFrame, frontend: str = FRONTEND) -> DataFrame:
    """Return all events reported by browsers."""
    return log_views(Settings(frontend=frontend))["frontend_telemetry"].of(logs)


def deployments(logs: DataFrame) -> DataFrame:
    """Return deployment events, one per container start."""
    return log_views()["deployments"].of(logs)


def forwarder_health(logs: DataFrame, forwarder: str = FORWARDER) -> DataFrame:
    """Return the log forwarder's own health events."""
    return log_views(Settings(forwarder=forwarder))["forwarder_health"].of(logs)
