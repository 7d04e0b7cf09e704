"""DuckDB reference queries for the final output tables of the streaming jobs."""

from loglantern.operators.signals import DETECTORS
from loglantern.queries.anomalies_sql import build_detector_queries
from loglantern.queries.fragments_sql import (
    AS_OF,
    FAILED,
    HEARTBEAT,
    REQUEST,
    TIME_BIN,
    bin_start_sql,
    minutes_between,
)

_ERROR_METRICS = f"count(*) AS requests, count(*) FILTER ({FAILED}) AS errors, errors / requests AS error_rate"

STREAM_METRIC_BINS = f"""
    SELECT {TIME_BIN}, service, route, {_ERROR_METRICS}, count(*) FILTER (duration_ms >= 0) AS timed_requests,
           quantile_cont(duration_ms, 0.95) FILTER (duration_ms >= 0) AS p95_ms
    FROM raw_logs WHERE {REQUEST} GROUP BY 1, 2, 3"""

STREAM_HTTP_ERROR_ALERTS = f"""
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, service, {_ERROR_METRICS}
    FROM (SELECT *, {bin_start_sql(300)} - to_minutes(unnest([0, 5])) AS window_start FROM raw_logs WHERE {REQUEST})
    GROUP BY 1, 2, 3 HAVING requests >= 20 AND errors * 10 >= requests"""

STREAM_FORWARDER_OUTAGES = f"""
    SELECT last_seen, resumed_at, {minutes_between("last_seen", "coalesce(resumed_at, horizon)")} AS silent_minutes
    FROM (SELECT ingest_timestamp AS last_seen, lead(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS resumed_at
          FROM raw_logs WHERE {HEARTBEAT}),
         (SELECT max(ingest_timestamp) AS horizon FROM raw_logs)
    WHERE silent_minutes > 10"""

INCIDENT_OUTBOX_UPSERT = """
    SELECT signal_name, service, time_window_start, dimensions, count(*) OVER incident AS report_count,
           min(detected_at) OVER incident AS first_detected_at, detected_at AS last_detected_at,
           max(anomaly_score) OVER incident AS max_anomaly_score, signal_id, severity, anomaly_score
    FROM signal_inbox WHERE anomaly_score >= 1.5
    WINDOW incident AS (PARTITION BY signal_name, service, time_window_start, dimensions)
    QUALIFY row_number() OVER (incident ORDER BY detected_at DESC, signal_id DESC) = 1"""

_TICKS = [f"({AS_OF} - INTERVAL {minutes} MINUTE)" for minutes in range(0, 35, 5)]
_DETECTIONS = " UNION ALL BY NAME ".join(
    f"""SELECT *, '{detector.signal_name}' AS signal_name, {tick} AS first_detected_at
        FROM ({build_detector_queries(tick)[detector.view_name]})"""
    for tick in _TICKS
    for detector in DETECTORS
)
_SIGNAL_KEYS = "signal_name, time_bin, service, route, error_type, error_signature, event_type, deployment_sha"
STREAM_SIGNALS = f"""
    SELECT {_SIGNAL_KEYS}, first_detected_at, severity, anomaly_score, baseline, actual FROM ({_DETECTIONS})
    QUALIFY row_number() OVER (PARTITION BY {_SIGNAL_KEYS} ORDER BY first_detected_at) = 1"""
