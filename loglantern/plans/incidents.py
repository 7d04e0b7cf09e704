"""Jobs that publish incident reports. They write to outbox tables and call no external services."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import timestamp_literal, format_path_timestamp
from loglantern.operators.baselines import Schedule, explode_bins
from loglantern.operators.evidence import evidence_text_of_one
from loglantern.operators.incidents import (
    DEFAULT_POLICY,
    IncidentPolicy,
    incident_run_metrics,
    is_usable_repo,
    select_detected_signals,
    select_signals,
)
from loglantern.operators.matching import semi_join, anti_join
from loglantern.operators.periods import get_time_range
from loglantern.operators.ranking import top_n_per_group
from loglantern.operators.reports import incident_payloads, incident_reports
from loglantern.operators.signals import recent_anomaly_signals
from loglantern.schema import INBOX_SCHEMA, LOG_SCHEMA
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.keyed_tables import KeyedTable
from loglantern.sources.scratch import materialize
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.ingestion import ingest_logs

OUTBOX_COLUMNS = (
    "run_time",
    "signal_id",
    "signal_count",
    "title",
    "labels",
    "target_repo",
    "action",
    "handoff_status",
    "body",
)
RUN_METRIC_COLUMNS = (
    "anomaly_count",
    "critical_count",
    "max_anomaly_score",
    "top_signal",
    "top_service",
    "top_anomaly_type",
    "time_window_start",
    "dimensions",
    "target_repo",
    "action",
    "handoff_status",
)


@dataclass(frozen=True)
class IncidentRun:
    """A run's ``selected`` signals and the ``incident`` built from the top-ranked one (at most one row)."""

    selected: DataFrame
    incident: DataFrame


def run_incident_workflow(
    logs: DataFrame,
    repos: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    policy: IncidentPolicy = DEFAULT_POLICY,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
    signals: DataFrame | None = None,
) -> IncidentRun:
    """Detect signals for ``as_of`` unless provided, publish a report on the top-ranked one, and record the run.

    Nothing is published in a dry run or without a usable repository. At most one report is published per
    ``as_of``, and a bin that ranks highest in several runs is reported only by the first of them.
    """
    signals = (
        recent_anomaly_signals(logs, as_of, settings) if signals is None else signals
    )
    # The selected signals and repository settings are only a few rows. Coalesce to one partition to avoid shuffles.
    selected = materialize(select_detected_signals(signals, as_of, policy)).coalesce(1)
    reports = incident_reports(
        selected, logs, repos.coalesce(1), as_of, policy, evidence_text_of_one
    )
    incident = materialize(reports.join(incident_run_metrics(selected), "run_time"))

    to_publish = incident.filter(is_usable_repo("target_repo")).select(*OUTBOX_COLUMNS)
    if not dry_run and not to_publish.isEmpty():
        warehouse.incident_outbox.append(
            _filter_unpublished_reports(to_publish, warehouse),
            format_path_timestamp(as_of),
        )
    run = warehouse.spark.range(0, 1, 1, 1).select(
        timestamp_literal(as_of).alias("run_time")
    )
    _record_runs(
        run.withColumns(_build_parameter_columns(policy, dry_run)), incident, warehouse
    )
    return IncidentRun(selected, incident)


def run_incident_schedule(
    logs: DataFrame,
    repos: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    policy: IncidentPolicy = DEFAULT_POLICY,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the incident workflow at every schedule tick, on the logs up to that tick, and return the run records.

    Log scans are shared across ticks. Runs that are already recorded keep their outcome and publish nothing.
    """
    if policy.diagnose:
        raise ValueError(
            "a diagnosis is made for one instant; run the incident job at that instant"
        )
    run_parameters = (
        warehouse.spark.range(0, 1, 1, 1)
        .drop("id")
        .withColumns(_build_parameter_columns(policy, dry_run))
    )
    runs = explode_bins(
        run_parameters,
        "run_time",
        timestamp_literal(schedule.start),
        timestamp_literal(schedule.end),
    )
    runs_table = warehouse.incident_runs
    pending_runs = (
        anti_join(runs, runs_table.read(), runs.columns)
        if runs_table.exists()
        else runs
    )
    start, end = get_time_range(pending_runs, "run_time")
    if start:
        ticks = Schedule(start, end)
        signals = select_detected_signals(
            recent_anomaly_signals(logs, ticks, settings), ticks, policy
        )
        selected = materialize(signals.join(pending_runs, "run_time", "left_semi"))
        reports = incident_reports(selected, logs, repos, ticks, policy)
        incidents = materialize(
            reports.join(incident_run_metrics(selected), "run_time")
        )
        if not dry_run:
            publishable = incidents.filter(is_usable_repo("target_repo"))
            to_publish = top_n_per_group(
                publishable, ["signal_id"], ["run_time"], 1
            ).select(*OUTBOX_COLUMNS)
            warehouse.incident_outbox.append(
                _filter_unpublished_reports(to_publish, warehouse)
            )
        _record_runs(pending_runs, incidents, warehouse)
    return semi_join(runs_table.read(), runs, runs.columns)


def run_files_to_incident(
    lines: DataFrame,
    repos: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    policy: IncidentPolicy = DEFAULT_POLICY,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
) -> IncidentRun:
    """Ingest the exported log lines, then run the incident workflow on the stored log table."""
    warehouse.logs.create(LOG_SCHEMA)
    ingest_logs(lines, warehouse)
    return run_incident_workflow(
        warehouse.logs.read(), repos, warehouse, as_of, policy, dry_run, settings
    )


def publish_inbox_reports(
    inbox: DataFrame,
    logs: DataFrame,
    repos: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    policy: IncidentPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish a report for each run in the inbox, updating it if later signals change it, and return the outbox."""

    def build_reports(selected: DataFrame) -> DataFrame:
        return incident_reports(selected, logs, repos, as_of, policy).select(
            *OUTBOX_COLUMNS
        )

    return _publish_changed_runs(
        select_signals(inbox, policy), warehouse.report_outbox, build_reports
    )


def publish_inbox_payloads(
    inbox: DataFrame, warehouse: Warehouse, policy: IncidentPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Like ``publish_inbox_reports``, but publish each run's JSON notification payload."""
    return _publish_changed_runs(
        select_signals(inbox, policy), warehouse.payload_outbox, incident_payloads
    )


def _publish_changed_runs(
    selected: DataFrame,
    outbox: KeyedTable,
    build_messages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert messages for new or changed runs, using the stored ``selection`` hash to skip unchanged runs."""
    selected = materialize(selected)
    runs = selected.groupBy("run_time").agg(
        F.bit_xor(F.xxhash64(*INBOX_SCHEMA.names)).alias("selection")
    )
    if outbox.exists():
        runs = materialize(anti_join(runs, outbox.read(), runs.columns))
        selected = selected.join(runs, "run_time", "left_semi")
    if not outbox.exists() or not runs.isEmpty():
        outbox.upsert(build_messages(selected).join(runs, "run_time"))
    return outbox.read().drop("selection")


def _filter_unpublished_reports(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Drop reports whose ``signal_id`` or ``run_time`` is already in the outbox."""
    if not warehouse.incident_outbox.exists():
        return reports
    published = warehouse.incident_outbox.read()
    return anti_join(
        anti_join(reports, published, ["signal_id"]), published, ["run_time"]
    )


def _build_parameter_columns(
    policy: IncidentPolicy, dry_run: bool
) -> dict[str, Column]:
    return {
        "score_threshold": F.lit(float(policy.score_threshold)),
        "fallback_repo": F.lit(policy.fallback_repo).cast("string"),
        "handoff": F.lit(policy.handoff),
        "dry_run": F.lit(dry_run),
    }


def _record_runs(runs: DataFrame, incidents: DataFrame, warehouse: Warehouse) -> None:
    """Record each run's metrics and ``outcome``. The outcome is derived from the outbox, so restarts reproduce it."""
    outbox = (
        warehouse.incident_outbox.read()
        if warehouse.incident_outbox.exists()
        else incidents.limit(0)
    )
    published = outbox.select("signal_id", F.col("run_time").alias("filed_at"))
    metrics = incidents.select("run_time", "signal_id", *RUN_METRIC_COLUMNS).join(
        published, "signal_id", "left"
    )
    outcome = (
        F.when(F.isnull("signal_id"), "no_anomalies")
        .when(~is_usable_repo("target_repo"), "no_repo")
        .when(F.col("filed_at") != F.col("run_time"), "repeat")
        .when(F.col("dry_run"), "dry_run")
        .otherwise("filed")
    )
    is_filed = outcome == "filed"
    outcome_columns = {
        "outcome": outcome,
        "filed": is_filed,
        "handed_off": is_filed & (F.col("handoff_status") == "pending"),
    }
    records = (
        runs.join(metrics, "run_time", "left")
        .withColumns(outcome_columns)
        .fillna(0, ["anomaly_count", "critical_count"])
    )
    warehouse.incident_runs.append_new(records, runs.columns)
