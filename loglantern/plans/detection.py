"""Anomaly detection and alerting jobs."""

import uuid
import zlib
from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    BIN_WIDTH,
    HOUR,
    to_utc,
    timestamp_literal,
    format_path_timestamp,
)
from loglantern.operators import alerts
from loglantern.operators.baselines import AsOf, Schedule
from loglantern.operators.drift import (
    alert_error_rate_drift,
    scheduled_error_rate_drift,
)
from loglantern.operators.signals import (
    DETECTORS,
    combine_findings,
    run_detectors,
    recent_anomaly_signals,
    signal_order,
)
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.warehouse import Warehouse

COMBINED_VIEW = "recent_anomaly_signals"
SIGNAL_VIEWS = (*(detector.view_name for detector in DETECTORS), COMBINED_VIEW)

# The standard alert rules and their scheduled evaluation intervals.
ALERT_INTERVALS = {
    "alert_http_errors": BIN_WIDTH,
    "alert_frontend_errors": BIN_WIDTH,
    "alert_repeated_signature": BIN_WIDTH,
    "alert_deployment_errors": 2 * BIN_WIDTH,
    "alert_forwarder_stale": BIN_WIDTH,
    "alert_forwarder_failures": BIN_WIDTH,
    "alert_any_signal": BIN_WIDTH,
    "alert_error_rate_drift": HOUR,
}
EVALUATION_KEYS = ("alert_name", "evaluated_at")


def define_signal_views(
    logs: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register a temp view per detector and the combined ``recent_anomaly_signals`` view, and return the latter."""
    findings = run_detectors(logs, as_of, settings)
    for detector, detector_findings in findings.items():
        detector_findings.drop("as_of").createOrReplaceTempView(detector.view_name)
    signals = combine_findings(findings).drop("as_of")
    signals.createOrReplaceTempView(COMBINED_VIEW)
    return signals


def get_or_detect_signals(
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    detected_signals: DataFrame | None = None,
) -> DataFrame:
    """Return the signals for the warehouse's logs at ``as_of``. The first job computes them; later jobs reuse them.

    If given, ``detected_signals`` supersede the stored signals, for example after late-arriving data.
    """
    table = warehouse.detections
    run_prefix = f"{_build_run_id(as_of, settings)}-"
    run_date = to_utc(as_of).date()
    attempt_ids = table.load_ids(run_prefix)
    if detected_signals is not None or not attempt_ids:
        # Concurrent jobs may each run detection. Unique attempt IDs keep their rows separate.
        attempt_ids.append(f"{run_prefix}{len(attempt_ids):06d}-{uuid.uuid4().hex}")
        signals = (
            recent_anomaly_signals(warehouse.logs.read(), as_of, settings)
            if detected_signals is None
            else detected_signals
        )
        table.append(
            signals.withColumns(
                {"run_id": F.lit(attempt_ids[-1]), "run_date": F.lit(run_date)}
            ),
            attempt_ids[-1],
        )
    stored = table.read().filter(
        (F.col("run_date") == run_date) & (F.col("run_id") == attempt_ids[-1])
    )
    return stored.drop("run_id", "run_date")


def publish_signals(
    logs: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all detectors at ``as_of``, overwrite the signal table, and return its rows, highest-ranked first."""
    return publish_detected_signals(
        define_signal_views(logs, as_of, settings), warehouse, as_of, settings
    )


def publish_detected_signals(
    detected_signals: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings,
) -> DataFrame:
    """Overwrite the signal table with the given signals and store them for reuse by other jobs at ``as_of``."""
    warehouse.signals.replace(
        get_or_detect_signals(warehouse, as_of, settings, detected_signals)
    )
    published = warehouse.signals.read()
    published.createOrReplaceTempView(COMBINED_VIEW)
    return published.orderBy(*signal_order())


def evaluate_alerts(
    logs: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    rules: Collection[str] = tuple(ALERT_INTERVALS),
    signals: DataFrame | None = None,
) -> DataFrame:
    """Record the given rules' states at ``as_of``, write fired alerts to the outbox, and return the states.

    Each rule is evaluated once per timestamp; a rerun only completes the steps an earlier run did not finish.
    Pass ``signals`` to reuse signals already detected for ``as_of``.
    """
    run_id = _build_run_id(as_of, sorted(rules))
    if not warehouse.alert_states.has_load(run_id):
        rule_results = {
            name: _evaluate_rule(name, logs, as_of, settings, signals) for name in rules
        }
        warehouse.alert_states.append_new(
            alerts.alert_states(rule_results, as_of), EVALUATION_KEYS, run_id
        )
    return _enqueue_notifications(warehouse, rules, as_of, as_of, run_id)


def run_alert_schedule(
    logs: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    intervals: Mapping[str, timedelta] = ALERT_INTERVALS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``evaluate_alerts``, but evaluate each rule at every epoch-aligned tick of its interval in a schedule.

    Each evaluation sees only the rows up to its timestamp. Logs are binned once per rule, not read once per tick.
    """
    if any(
        interval % BIN_WIDTH or interval < BIN_WIDTH for interval in intervals.values()
    ):
        raise ValueError("a rule's interval is a multiple of five minutes")
    run_id = _build_run_id(
        schedule.start, (format_path_timestamp(schedule.end), sorted(intervals.items()))
    )
    if not warehouse.alert_states.has_load(run_id):
        rule_results = {
            name: _evaluate_rule(
                name, logs, schedule, settings, interval=intervals[name]
            )
            for name in intervals
        }
        warehouse.alert_states.append_new(
            alerts.compute_scheduled_alert_states(rule_results, schedule, intervals),
            EVALUATION_KEYS,
            run_id,
        )
    return _enqueue_notifications(
        warehouse, intervals, schedule.start, schedule.end, run_id
    )


def _evaluate_rule(
    name: str,
    logs: DataFrame,
    as_of: AsOf,
    settings: Settings,
    signals: DataFrame | None = None,
    interval: timedelta = BIN_WIDTH,
) -> DataFrame:
    match name:
        case "alert_http_errors":
            return alerts.alert_http_errors(logs, as_of)
        case "alert_frontend_errors":
            return alerts.alert_frontend_errors(logs, as_of, frontend=settings.frontend)
        case "alert_repeated_signature":
            return alerts.alert_repeated_signature(logs, as_of)
        case "alert_deployment_errors":
            return alerts.alert_deployment_errors(logs, as_of)
        case "alert_forwarder_stale":
            return alerts.alert_forwarder_stale(
                logs, as_of, forwarder=settings.forwarder
            )
        case "alert_forwarder_failures":
            return alerts.alert_forwarder_failures(
                logs, as_of, forwarder=settings.forwarder
            )
        case "alert_any_signal" if signals is None:
            return alerts.alert_any_signal(
                recent_anomaly_signals(logs, as_of, settings)
            )
        case "alert_any_signal":
            return alerts.alert_any_signal(signals)
        case "alert_error_rate_drift" if isinstance(as_of, Schedule):
            return scheduled_error_rate_drift(logs, as_of, interval)
        case "alert_error_rate_drift":
            return alert_error_rate_drift(logs, as_of)
    raise ValueError(f"{name!r} is not one of {', '.join(ALERT_INTERVALS)}")


def _enqueue_notifications(
    warehouse: Warehouse,
    rules: Collection[str],
    start: datetime,
    end: datetime,
    run_id: str,
) -> DataFrame:
    in_run = F.col("alert_name").isin(*rules) & F.col("evaluated_at").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    states = warehouse.alert_states.read().filter(in_run)
    warehouse.alert_outbox.append_new(
        states.filter("fired").drop("fired", "row_count"), EVALUATION_KEYS, run_id
    )
    return states


def _build_run_id(as_of: datetime, parameters: object) -> str:
    return f"{format_path_timestamp(as_of)}-{zlib.crc32(repr(parameters).encode()):08x}"
