"""CLI command handlers. Each reads its inputs and runs one job. Handler docstrings are used as the help text."""

import re
from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglantern.cli.reports import run_report
from loglantern.functions.clock import parse_duration
from loglantern.operators.baselines import Schedule
from loglantern.operators.forest import ForestParameters
from loglantern.operators.incidents import IncidentPolicy
from loglantern.operators.quality import DEFAULT_RULES, Rule
from loglantern.operators.slicing import Slicing
from loglantern.plans import detection, incidents, log_table
from loglantern.plans.dashboard import refresh_dashboard
from loglantern.plans.model import (
    retrain_with_feedback,
    run_model_job,
    score_recent_logs,
)
from loglantern.plans.monitor import (
    MonitorConfig,
    refresh_column_profiles,
    refresh_drift,
    refresh_monitor,
    update_profile,
)
from loglantern.schema import INBOX_SCHEMA, LOG_SCHEMA, REPO_SCHEMA, REVIEW_SCHEMA
from loglantern.settings import Settings
from loglantern.sources.files import stream_export_files, stream_parquet
from loglantern.sources.log_stream import stream_log_table
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming import ingestion, watches
from loglantern.streaming.deduplication import store_unique_logs
from loglantern.streaming.detection import SignalTracker, detect_signals_from_bins
from loglantern.streaming.metrics import store_metric_bins

STREAMING_JOBS = {
    "unique_logs": store_unique_logs,
    "metric_bins": store_metric_bins,
    "http_alerts": watches.watch_http_errors,
    "outages": watches.watch_forwarder,
}


def setup(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create the log table unless it exists, and optionally load typed rows."""
    batch = warehouse.spark.read.parquet(args.load) if args.load else None
    return log_table.set_up_log_table(
        warehouse.logs, batch, args.load_id, args.dry_run, _build_settings(args)
    )


def ingest(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Load new export files into the landing table and the log table."""
    lines = stream_export_files(warehouse.spark, args.exports, args.files_per_batch)
    rules = [
        *DEFAULT_RULES,
        *(Rule(*rule) for rule in args.expect),
        *(Rule(*rule, "drop") for rule in args.require),
    ]
    return ingestion.ingest_logs(
        lines, warehouse, rules, args.require_time, args.full_refresh, args.every
    )


def merge(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Load from new export files only the events that the log table does not hold yet."""
    lines = stream_export_files(warehouse.spark, args.exports, args.files_per_batch)
    return ingestion.merge_new_logs(lines, warehouse, args.every)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small files of all tables, and cluster those of the log tables."""
    for table in warehouse.tables().values():
        if table in (warehouse.logs, warehouse.unique_logs):
            log_table.compact_days(table, args.days)
        else:
            table.compact(args.days)


def purge(warehouse: Warehouse, args: Namespace) -> None:
    """Remove the log rows that meet a condition."""
    for day in log_table.purge_logs(warehouse.logs, args.condition):
        print(f"rewrote {day}")


def superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no current table reads any more."""
    for table in warehouse.tables().values():
        for folder in table.superseded_folders():
            print(folder)


def detect(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the six anomaly detectors and publish their signals."""
    if args.from_bins:
        signals = detect_signals_from_bins(warehouse, args.as_of, _build_settings(args))
        return detection.publish_detected_signals(
            signals, warehouse, args.as_of, _build_settings(args)
        )
    return detection.publish_signals(
        warehouse.logs.read(), warehouse, args.as_of, _build_settings(args)
    )


def alerts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Evaluate the alert rules and put those that fire in the outbox."""
    signals = (
        _get_signals(warehouse, args) if "alert_any_signal" in args.rules else None
    )
    return detection.evaluate_alerts(
        warehouse.logs.read(),
        warehouse,
        args.as_of,
        _build_settings(args),
        args.rules,
        signals,
    )


def alert_schedule(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Evaluate the alert rules at every time between two ticks at which they are due."""
    all_intervals = detection.ALERT_INTERVALS | {
        name: parse_duration(duration) for name, duration in args.interval
    }
    schedule = Schedule(args.start, args.end)
    intervals = {name: all_intervals[name] for name in args.rules}
    return detection.run_alert_schedule(
        warehouse.logs.read(), warehouse, schedule, intervals, _build_settings(args)
    )


def dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Refresh the datasets behind the dashboard."""
    logs = warehouse.logs.read()
    signals = _get_signals(warehouse, args)
    return refresh_dashboard(
        logs,
        _get_output_warehouse(warehouse, args),
        args.as_of,
        _build_settings(args),
        signals,
    )


def incident(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Detect signals and file a report on the strongest."""
    options = (
        _create_repos_df(warehouse, args),
        warehouse,
        args.as_of,
        _build_incident_policy(args),
        args.dry_run,
        _build_settings(args),
    )
    if args.exports:
        run = incidents.run_files_to_incident(
            stream_export_files(warehouse.spark, args.exports), *options
        )
    else:
        run = incidents.run_incident_workflow(
            warehouse.logs.read(), *options, _get_signals(warehouse, args)
        )
    return run.incident.select(
        "title",
        "anomaly_count",
        "max_anomaly_score",
        "target_repo",
        "action",
        "failed_gates",
    )


def incident_schedule(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Work through the incident runs between two ticks, and record what each did."""
    options = (
        Schedule(args.start, args.end),
        _build_incident_policy(args),
        args.dry_run,
        _build_settings(args),
    )
    runs = incidents.run_incident_schedule(
        warehouse.logs.read(), _create_repos_df(warehouse, args), warehouse, *options
    )
    return runs.select(
        "run_time", "outcome", "top_signal", "top_service", "filed_at"
    ).orderBy("run_time")


def inbox(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """File a report and a JSON notification for each run of reported signals."""
    signals = _read(warehouse, args.inbox, INBOX_SCHEMA)
    repos = _create_repos_df(warehouse, args)
    policy = _build_incident_policy(args)
    incidents.publish_inbox_payloads(signals, warehouse, policy)
    reports = incidents.publish_inbox_reports(
        signals, warehouse.logs.read(), repos, warehouse, args.as_of, policy
    )
    return reports.drop("body").orderBy("run_time", ascending=False)


def monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Store the profile of the log table and its drift."""
    slicing = Slicing(tuple(args.granularities), tuple(args.slices))
    config = MonitorConfig(slicing, dict(args.metric), tuple(args.baseline_metrics))
    baseline = _read(warehouse, args.baseline, LOG_SCHEMA) if args.baseline else None
    if args.incremental:
        update_profile(warehouse, config)
        refresh_drift(warehouse, config, baseline)
    else:
        refresh_monitor(warehouse.logs.read(), warehouse, config, baseline)
    if args.columns:
        refresh_column_profiles(
            warehouse.logs.read(), warehouse, config.slicing, baseline
        )


def model(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train and store a new version of the anomaly model, and score the last hour with it."""
    logs = warehouse.logs.read()
    parameters = ForestParameters(args.trees, args.contamination, args.seed)
    if args.reviews:
        retrain_with_feedback(
            logs, _read(warehouse, args.reviews, REVIEW_SCHEMA), warehouse, parameters
        )
        return score(warehouse, args)
    return run_model_job(logs, warehouse, args.as_of, parameters).orderBy(
        "anomaly_score"
    )


def score(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Score the last hour with the latest stored model."""
    return score_recent_logs(warehouse.logs.read(), warehouse, args.as_of).orderBy(
        "anomaly_score"
    )


def watch(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Follow the log table as a stream and keep a derived table current."""
    options = (
        {"forwarder": _build_settings(args).forwarder}
        if args.table == "outages"
        else {}
    )
    output = _get_output_warehouse(warehouse, args)
    logs = stream_log_table(
        warehouse.logs, output.checkpoint(args.table), args.files_per_batch
    )
    return STREAMING_JOBS[args.table](logs, output, every=args.every, **options)


def watch_signals(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Follow the log table, run the detectors every five minutes and store each signal once."""
    output = _get_output_warehouse(warehouse, args)
    logs = stream_log_table(
        warehouse.logs, output.checkpoint("signal_history"), args.files_per_batch
    )
    return SignalTracker(
        output, Schedule(args.start, args.end), _build_settings(args)
    ).run(logs, args.every)


def watch_inbox(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Follow reported signals and keep one incident for each."""
    signals = stream_parquet(
        warehouse.spark, args.inbox, INBOX_SCHEMA, args.files_per_batch
    )
    return watches.track_incidents(signals, warehouse, every=args.every)


def report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Print one triage report on the log table."""
    return run_report(
        args.name, warehouse.logs.read(), args.as_of, _build_settings(args)
    )


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, the log views and the detector views."""
    # Register only the views the query references: reading a table lists its files, and detector views trigger jobs.
    referenced_names = set(re.findall(r"\w+", args.statement.lower()))
    for name, table in warehouse.tables().items():
        if name in referenced_names:
            table.read().createOrReplaceTempView(name)
    if "landing_columns" in referenced_names:
        ingestion.read_landing(
            warehouse, sorted(referenced_names)
        ).createOrReplaceTempView("landing_columns")
    if warehouse.logs.exists():
        log_table.define_log_views(warehouse.logs, _build_settings(args))
        if referenced_names.intersection(detection.SIGNAL_VIEWS):
            detection.define_signal_views(
                warehouse.logs.read(), args.as_of, _build_settings(args)
            )
    return warehouse.spark.sql(args.statement)


def _build_settings(args: Namespace) -> Settings:
    return Settings(**dict(args.set))


def _get_signals(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return detection.get_or_detect_signals(warehouse, args.as_of, _build_settings(args))


def _get_output_warehouse(warehouse: Warehouse, args: Namespace) -> Warehouse:
    return Warehouse(warehouse.spark, args.output or warehouse.root)


def _build_incident_policy(args: Namespace) -> IncidentPolicy:
    return IncidentPolicy(
        args.score_threshold,
        fallback_repo=args.fallback_repo,
        handoff=not args.no_handoff,
        diagnose=args.diagnose,
    )


def _create_repos_df(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.repos:
        return _read(warehouse, args.repos, REPO_SCHEMA)
    return warehouse.spark.createDataFrame(
        [(entry_id, *entry) for entry_id, entry in enumerate(args.repo)], REPO_SCHEMA
    )


def _read(warehouse: Warehouse, path: str, schema: StructType) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)
