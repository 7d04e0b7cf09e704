"""Normalize the findings of all detectors into a common signal schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import BIN_WIDTH, add_duration, format_utc_timestamp
from loglantern.operators import detectors
from loglantern.operators.baselines import AsOf, Schedule, filter_to_lookback
from loglantern.operators.condensing import preaggregate_logs
from loglantern.operators.matching import union_all
from loglantern.session import run_concurrently
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.scratch import materialize

SCOPE_COLUMNS = ("service", "route", "error_type", "error_signature", "deployment_sha")
LABEL_COLUMNS = ("alert_name", "severity", "anomaly_type", "signal_name")
SCORE_COLUMNS = ("anomaly_score", "baseline", "actual")
SIGNAL_KEYS = (
    "signal_name",
    "time_bin",
    "service",
    "route",
    "error_type",
    "error_signature",
    "event_type",
    "deployment_sha",
)


@dataclass(frozen=True)
class Detector:
    """A detection function, its signal labels, and the dimensions that scope its signals in addition to service."""

    find: Callable[[DataFrame, AsOf, Settings], DataFrame]
    signal_name: str
    anomaly_type: str
    alert_name: str
    dimensions: tuple[str, ...]
    needs_durations: bool = False

    @property
    def view_name(self) -> str:
        """The name of the detector's SQL view."""
        return self.find.__name__


# Downstream consumers match on these signal names and anomaly types.
DETECTORS = (
    Detector(
        detectors.http_error_rate_anomalies,
        signal_name="backend_http_error_rate",
        anomaly_type="APPLICATION_ERROR",
        alert_name="Requests fail unusually often",
        dimensions=("route",),
    ),
    Detector(
        detectors.route_latency_anomalies,
        signal_name="route_latency_p95",
        anomaly_type="HIGH_LATENCY",
        alert_name="Route answers unusually slowly",
        dimensions=("route", "metric"),
        needs_durations=True,
    ),
    Detector(
        detectors.signature_spike_anomalies,
        signal_name="error_signature_spike",
        anomaly_type="APPLICATION_ERROR",
        alert_name="One error repeats unusually often",
        dimensions=("route", "error_type", "error_signature"),
    ),
    Detector(
        detectors.forwarder_freshness_anomalies,
        signal_name="forwarder_freshness_drop",
        anomaly_type="FORWARDER_STALE",
        alert_name="Forwarder is unusually quiet",
        dimensions=("last_seen",),
    ),
    Detector(
        detectors.forwarder_failure_anomalies,
        signal_name="forwarder_drop_failure_spike",
        anomaly_type="FORWARDER_FAILURE",
        alert_name="Forwarder loses or delays messages",
        dimensions=("event_type",),
    ),
    Detector(
        detectors.post_deployment_anomalies,
        signal_name="post_deployment_regression",
        anomaly_type="POST_DEPLOYMENT_ERROR",
        alert_name="Failures rose after a deployment",
        dimensions=("deployment_sha", "deployed_at"),
    ),
)


def signal_order() -> list[Column | str]:
    """Return signal sort keys: highest score first, then newest, then deterministic tie-breakers."""
    return [
        F.desc("anomaly_score"),
        F.desc("ingest_timestamp"),
        "signal_name",
        "dimensions",
    ]


def run_detectors(
    logs: DataFrame,
    as_of: AsOf,
    settings: Settings = DEFAULTS,
    timed_requests: DataFrame | None = None,
) -> dict[Detector, DataFrame]:
    """Return each detector's findings in its own schema. The five count-based detectors share one scan.

    If the logs are already pre-aggregated, ``timed_requests`` supplies the durations.
    """
    timed_requests = logs if timed_requests is None else timed_requests

    def run_count_detectors() -> dict[Detector, DataFrame]:
        as_of_time = None if isinstance(as_of, Schedule) else as_of
        counts = materialize(
            preaggregate_logs(
                filter_to_lookback(logs, as_of, settings.history), settings, as_of_time
            )
        )
        return {
            detector: detector.find(counts, as_of, settings)
            for detector in DETECTORS
            if not detector.needs_durations
        }

    def run_duration_detectors() -> dict[Detector, DataFrame]:
        return {
            detector: detector.find(timed_requests, as_of, settings)
            for detector in DETECTORS
            if detector.needs_durations
        }

    count_findings, duration_findings = run_concurrently(
        logs.sparkSession, [run_count_detectors, run_duration_detectors]
    )
    return count_findings | duration_findings


def combine_findings(
    findings: dict[Detector, DataFrame], keep_route: bool = False
) -> DataFrame:
    """Union the output of ``run_detectors`` into unordered signals with their ``as_of`` timestamp.

    By default, error-rate signals include their route only in ``dimensions``, which excludes them from
    automatic remediation. Set ``keep_route`` to populate their ``route`` column as well.
    """
    signals = union_all(
        _with_detector_labels(df, detector) for detector, df in findings.items()
    )
    if not keep_route:
        include_route = F.col("signal_name") != "backend_http_error_rate"
        signals = signals.withColumn("route", F.when(include_route, F.col("route")))
    return signals.select(
        F.col("time_bin").alias("ingest_timestamp"),
        *LABEL_COLUMNS,
        *SCOPE_COLUMNS,
        "deployed_at",
        *SCORE_COLUMNS,
        F.col("baseline").alias("expected"),
        "total",
        "errors",
        F.col("time_bin").alias("time_window_start"),
        add_duration("time_bin", BIN_WIDTH).alias("time_window_end"),
        "dimensions",
        "sql_view",
        "sql_query_ref",
        "as_of",
    )


def recent_anomaly_signals(
    logs: DataFrame,
    as_of: AsOf,
    settings: Settings = DEFAULTS,
    keep_route: bool = False,
) -> DataFrame:
    """Return unordered signals from all six detectors. For a schedule, ``as_of`` holds each signal's run time."""
    signals = combine_findings(run_detectors(logs, as_of, settings), keep_route)
    return signals if isinstance(as_of, Schedule) else signals.drop("as_of")


def strongest(signals: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` signals, sorted by ``signal_order``."""
    return signals.orderBy(*signal_order()).limit(limit)


def active_signals(signals: DataFrame, limit: int = 50) -> DataFrame:
    """Return the highest-scoring signals for the dashboard feed."""
    columns = [
        "ingest_timestamp",
        *LABEL_COLUMNS,
        *SCOPE_COLUMNS,
        *SCORE_COLUMNS,
        "expected",
        "sql_view",
    ]
    return strongest(signals, limit).select(*columns)


def first_detections(findings: dict[Detector, DataFrame]) -> DataFrame:
    """Deduplicate the ``run_detectors`` output for a schedule, keeping the metrics of each signal's first detection."""
    detections = union_all(
        df.withColumn("signal_name", F.lit(detector.signal_name))
        for detector, df in findings.items()
    )
    earliest = F.min(
        F.struct(F.col("as_of").alias("first_detected_at"), "severity", *SCORE_COLUMNS)
    )
    return (
        detections.groupBy(*SIGNAL_KEYS)
        .agg(earliest.alias("first"))
        .select(*SIGNAL_KEYS, "first.*")
    )


def _with_detector_labels(df: DataFrame, detector: Detector) -> DataFrame:
    dimensions = F.struct(
        "service",
        *(_format_dimension(name).alias(name) for name in detector.dimensions),
    )
    return df.withColumns(
        {
            "alert_name": F.lit(detector.alert_name),
            "anomaly_type": F.lit(detector.anomaly_type),
            "signal_name": F.lit(detector.signal_name),
            "dimensions": F.to_json(dimensions, {"ignoreNullFields": "true"}),
            "sql_view": F.lit(detector.view_name),
            "sql_query_ref": F.lit(f"{detector.find.__module__}.{detector.view_name}"),
        }
    )


def _format_dimension(name: str) -> Column:
    if name == "metric":
        return F.lit("p95_duration_ms")
    return (
        format_utc_timestamp(name)
        if name in ("last_seen", "deployed_at")
        else F.col(name)
    )
