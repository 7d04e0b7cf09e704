"""Alert rule queries evaluated on a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import alerts, drift
from loglantern.operators.baselines import Schedule
from loglantern.operators.signals import recent_anomaly_signals
from loglantern.plans.detection import evaluate_alerts, run_alert_schedule
from loglantern.sources.snapshot import SNAPSHOT_DAY, SNAPSHOT_TIME, read_logs
from loglantern.sources.warehouse import Warehouse


def alert_http_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return services with a request error rate of at least 10% in the last 10 minutes."""
    return alerts.alert_http_errors(read_logs(spark, data_dir), as_of)


def alert_frontend_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return pages with at least 5 browser errors of the same type in the last 10 minutes."""
    return alerts.alert_frontend_errors(read_logs(spark, data_dir), as_of)


def alert_repeated_signature(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return error signatures with at least 3 occurrences in the last 15 minutes."""
    return alerts.alert_repeated_signature(read_logs(spark, data_dir), as_of)


def alert_deployment_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return deployed revisions with at least 3 error events in the last 30 minutes."""
    return alerts.alert_deployment_errors(read_logs(spark, data_dir), as_of)


def alert_forwarder_stale(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return a row if the forwarder's latest heartbeat is more than 10 minutes old."""
    return alerts.alert_forwarder_stale(read_logs(spark, data_dir), as_of)


def alert_forwarder_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count forwarder skips, retries and failures in the last 15 minutes."""
    return alerts.alert_forwarder_failures(read_logs(spark, data_dir), as_of)


def alert_any_signal(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 10 signals by anomaly score."""
    return alerts.alert_any_signal(
        recent_anomaly_signals(read_logs(spark, data_dir), as_of)
    )


def alert_error_rate_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return windows with error-rate drift in the last 2 hours."""
    return drift.alert_error_rate_drift(read_logs(spark, data_dir), as_of)


def alert_any_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return windows with drift in any monitored metric in the last 2 hours."""
    return drift.alert_any_drift(read_logs(spark, data_dir), as_of)


def alert_evaluation_job(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Record the state of all eight rules and prepare notifications for those that fire."""
    return evaluate_alerts(read_logs(spark, data_dir), Warehouse.scratch(spark), as_of)


def alert_schedule_job(
    spark: SparkSession, data_dir: str, schedule: Schedule = SNAPSHOT_DAY
) -> DataFrame:
    """Evaluate all eight rules over the schedule, each at its own interval, and return the alert state history."""
    states = run_alert_schedule(
        read_logs(spark, data_dir), Warehouse.scratch(spark), schedule
    )
    return states.select("alert_name", "evaluated_at", "fired", "row_count")
