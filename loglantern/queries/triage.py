"""Views, triage queries and dashboard datasets over a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import errors, forwarder, releases, traffic, views
from loglantern.plans.dashboard import refresh_dashboard
from loglantern.sources.snapshot import SNAPSHOT_TIME, read_logs
from loglantern.sources.warehouse import Warehouse


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def http_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HTTP request events and register them as the ``http_requests`` temp view."""
    return _register_view(
        "http_requests", views.http_requests(read_logs(spark, data_dir))
    )


def application_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERROR and CRITICAL events and register them as the ``application_errors`` temp view."""
    return _register_view(
        "application_errors", views.application_errors(read_logs(spark, data_dir))
    )


def frontend_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frontend events and register them as the ``frontend_telemetry`` temp view."""
    return _register_view(
        "frontend_telemetry", views.frontend_telemetry(read_logs(spark, data_dir))
    )


def deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deployment events (container starts) and register them as the ``deployments`` temp view."""
    return _register_view("deployments", views.deployments(read_logs(spark, data_dir)))


def forwarder_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forwarder events and register them as the ``forwarder_health`` temp view."""
    return _register_view(
        "forwarder_health", views.forwarder_health(read_logs(spark, data_dir))
    )


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by service, event type and severity."""
    return traffic.event_summary(read_logs(spark, data_dir))


def recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest HTTP requests."""
    return traffic.recent_requests(read_logs(spark, data_dir))


def http_5xx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 5xx responses per service and five-minute bin over the full history."""
    return traffic.http_5xx_series(read_logs(spark, data_dir))


def http_error_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error counts and the 5xx rate per service and five-minute bin over the full history."""
    return traffic.http_error_rate_series(read_logs(spark, data_dir))


def request_volume_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count requests per service and five-minute bin over the last six hours."""
    return traffic.request_volume_series(read_logs(spark, data_dir), as_of)


def http_status_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count 4xx and 5xx responses per service and five-minute bin over the last six hours."""
    return traffic.http_status_series(read_logs(spark, data_dir), as_of)


def slowest_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 25 routes by p95 latency over the last 24 hours."""
    return traffic.slowest_routes(read_logs(spark, data_dir), as_of)


def busiest_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 25 routes by request count over the last 24 hours."""
    return traffic.busiest_routes(read_logs(spark, data_dir), as_of)


def top_error_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 20 (route, status code) pairs by error count over the last 24 hours."""
    return traffic.top_error_routes(read_logs(spark, data_dir), as_of)


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest ERROR and CRITICAL events."""
    return errors.recent_errors(read_logs(spark, data_dir))


def service_error_rate_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the event error rate per service and five-minute bin over the last 24 hours."""
    return errors.service_error_rate_series(read_logs(spark, data_dir), as_of)


def signature_frequency(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 25 most frequent error signatures in the last 24 hours."""
    return errors.signature_frequency(read_logs(spark, data_dir), as_of)


def errors_by_signature(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 25 most frequent errors in the last 24 hours, grouped by signature, error type and service."""
    return errors.errors_by_signature(read_logs(spark, data_dir), as_of)


def recent_frontend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest frontend events."""
    return errors.recent_frontend_events(read_logs(spark, data_dir))


def frontend_api_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 25 most frequent frontend errors in the last 24 hours, grouped by page, error type and API status."""
    return errors.frontend_api_errors(read_logs(spark, data_dir), as_of)


def frontend_errors_by_page(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 25 most frequent frontend errors in the last 24 hours, grouped by page, error type and event type."""
    return errors.frontend_errors_by_page(read_logs(spark, data_dir), as_of)


def recent_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest deployment events."""
    return releases.recent_deployments(read_logs(spark, data_dir))


def deployment_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all deployment events in the last 30 days."""
    return releases.deployment_timeline(read_logs(spark, data_dir), as_of)


def errors_by_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 deployment SHAs by error count."""
    return releases.errors_by_deployment(read_logs(spark, data_dir))


def post_deploy_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest deployments with the error count for each deployment SHA."""
    return releases.post_deploy_errors(read_logs(spark, data_dir))


def deployment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total errors, frontend errors and distinct error types for the 20 latest deployments."""
    return releases.deployment_scorecard(read_logs(spark, data_dir))


def deployment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rates in the two hours before and after each deployment, and count new error signatures."""
    return releases.deployment_impact(read_logs(spark, data_dir))


def recent_forwarder_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest forwarder events."""
    return forwarder.recent_forwarder_events(read_logs(spark, data_dir))


def forwarder_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 latest forwarder heartbeats."""
    return forwarder.forwarder_heartbeats(read_logs(spark, data_dir))


def forwarder_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 50 latest forwarder skip, retry and failure events in the last 24 hours."""
    return forwarder.forwarder_failures(read_logs(spark, data_dir), as_of)


def forwarder_skip_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the forwarder's sent batches, skipped messages and errors per 15-minute bin over the last 24 hours."""
    return forwarder.forwarder_skip_series(read_logs(spark, data_dir), as_of)


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the datasets for all 14 dashboard tiles and return their row counts."""
    return refresh_dashboard(
        read_logs(spark, data_dir), Warehouse.scratch(spark), as_of
    )
