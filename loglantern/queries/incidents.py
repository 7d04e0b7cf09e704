"""Incident evidence, routing and report queries for the signals in a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.clock import HOUR
from loglantern.operators import correlation, diagnosis, evidence, incidents
from loglantern.operators.baselines import Schedule
from loglantern.plans.incidents import (
    publish_inbox_payloads,
    publish_inbox_reports,
    run_files_to_incident,
    run_incident_schedule,
    run_incident_workflow,
)
from loglantern.sources.snapshot import (
    SNAPSHOT_DAY,
    SNAPSHOT_TIME,
    read_logs,
    read_table,
    stream_table,
)
from loglantern.sources.warehouse import Warehouse


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_inbox")


def _read_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_repos")


def evidence_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest 10 matching log rows for each signal."""
    return evidence.evidence_rows(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )


def evidence_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return five summary metrics for each signal's service over the last hour."""
    summaries = evidence.evidence_summary(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )
    return summaries.select("signal_id", *evidence.SUMMARY_FIGURES)


def evidence_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest 20 errors in the last hour for each service with a signal."""
    return evidence.evidence_errors(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )


def evidence_text(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Render each signal's evidence as Markdown."""
    rendered = evidence.evidence_text(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )
    return rendered.select("signal_id", "evidence_table", "evidence_text")


def latency_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the recent p95, spike start time and deployed revision for each latency signal."""
    return diagnosis.latency_evidence(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )


def deployment_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the before/after failure rates and top error signatures for each post-deployment signal."""
    return diagnosis.deployment_evidence(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )


def error_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return recent error rates and top routes and signatures for all but latency and post-deployment signals."""
    return diagnosis.error_evidence(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )


def diagnosis_text(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Render each signal's latency, deployment or error evidence as Markdown, based on its anomaly type."""
    return diagnosis.diagnosis_text(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )


def correlated_signal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group signals that are close in time and share a service, error type or revision."""
    return correlation.correlated_signal_groups(_read_inbox(spark, data_dir))


def select_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 50 of the highest-scoring signals for each 5-minute run."""
    signal_cols = [
        "signal_id",
        "signal_name",
        "anomaly_type",
        "service",
        "severity",
        "anomaly_score",
    ]
    return incidents.select_signals(_read_inbox(spark, data_dir)).select(
        "run_time", "signal_rank", *signal_cols
    )


def route_incidents(
    spark: SparkSession, data_dir: str, fallback_repo: str | None = None
) -> DataFrame:
    """Resolve the target repository for each signal's incident."""
    routed = incidents.route_incidents(
        _read_inbox(spark, data_dir), _read_repos(spark, data_dir), fallback_repo
    )
    return routed.select("signal_id", "target_repo", "matched_by")


def classify_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each incident's eligibility for automatic remediation and any failed checks."""
    flagged_signals = evidence.with_evidence_flag(
        _read_inbox(spark, data_dir), read_logs(spark, data_dir), as_of
    )
    classified = incidents.classify_incidents(
        incidents.route_incidents(flagged_signals, _read_repos(spark, data_dir))
    )
    return classified.select(
        "signal_id", "target_repo", "safe_to_automate", "action", "failed_gates"
    )


def incident_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident title and labels for each signal."""
    return incidents.incident_titles(_read_inbox(spark, data_dir)).select(
        "signal_id", "title", "labels"
    )


def incident_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal count, high-severity count and top signal for each run."""
    return incidents.incident_run_metrics(
        incidents.select_signals(_read_inbox(spark, data_dir))
    )


def incident_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish a Markdown report for each run's top signal and return the outbox."""
    inbox = _read_inbox(spark, data_dir)
    logs = read_logs(spark, data_dir)
    repos = _read_repos(spark, data_dir)
    return publish_inbox_reports(
        inbox, logs, repos, Warehouse.scratch(spark), as_of
    ).drop("labels")


def incident_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON notification payload for each run and return the outbox."""
    return publish_inbox_payloads(
        _read_inbox(spark, data_dir), Warehouse.scratch(spark)
    )


def incident_workflow_job(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect signals in the logs, publish a report for the top signal and return that incident."""
    run = run_incident_workflow(
        read_logs(spark, data_dir),
        _read_repos(spark, data_dir),
        Warehouse.scratch(spark),
        as_of,
    )
    signal_cols = [
        "signal_name",
        "anomaly_type",
        "service",
        "severity",
        "time_window_start",
        "dimensions",
    ]
    metric_cols = [
        "max_anomaly_score",
        "anomaly_count",
        "critical_count",
        "evidence_count",
        "total",
        "error_5xx",
    ]
    return run.incident.select(
        *signal_cols,
        *metric_cols,
        "target_repo",
        "action",
        "failed_gates",
        "title",
        "body"
    )


def incident_schedule_job(
    spark: SparkSession, data_dir: str, schedule: Schedule = SNAPSHOT_DAY
) -> DataFrame:
    """Execute the scheduled 5-minute runs, file deduplicated incidents and return each run's outcome or skip reason."""
    logs = read_logs(spark, data_dir)
    repos = _read_repos(spark, data_dir)
    runs = run_incident_schedule(logs, repos, Warehouse.scratch(spark), schedule)
    metric_cols = ["anomaly_count", "critical_count", "max_anomaly_score"]
    signal_cols = [
        "top_signal AS signal_name",
        "top_service AS service",
        "time_window_start",
        "dimensions",
    ]
    return runs.selectExpr(
        "run_time",
        *metric_cols,
        *signal_cols,
        "target_repo",
        "action",
        "outcome",
        "filed_at",
        "handed_off"
    )


def files_to_incident_job(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME + 2 * HOUR
) -> DataFrame:
    """Append the exported lines to the logs, run detection, file the top incident and return the run's signals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.logs.append(read_logs(spark, data_dir))
    run = run_files_to_incident(
        stream_table(spark, data_dir, "log_lines"),
        _read_repos(spark, data_dir),
        warehouse,
        as_of,
    )
    signal_cols = [
        "signal_name",
        "service",
        "severity",
        "time_window_start",
        "dimensions",
    ]
    signals = run.selected.select(
        "signal_rank", *signal_cols, "anomaly_score", "baseline", "actual"
    )
    decision = run.incident.select("signal_rank", "target_repo", "action")
    return signals.join(decision, "signal_rank", "left").orderBy("signal_rank")
