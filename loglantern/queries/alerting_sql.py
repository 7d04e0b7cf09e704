"""DuckDB reference SQL for the alert rules."""

from loglantern.queries.anomalies_sql import RECENT_ANOMALY_SIGNALS, SIGNAL_ORDER
from loglantern.queries.fragments_sql import (
    AS_OF,
    ERROR,
    FAILED,
    FORWARDING_FAILURE,
    HEARTBEAT,
    REQUEST,
    last,
    minutes_between,
)
from loglantern.queries.monitoring_sql import ERROR_RATE_DRIFT_SERIES, METRIC_DRIFT

ALERT_HTTP_ERRORS = f"""
    SELECT service, count(*) AS requests, count(*) FILTER ({FAILED}) AS errors, errors / requests AS error_rate
    FROM raw_logs WHERE {REQUEST} AND {last("10 minutes")}
    GROUP BY service HAVING requests >= 20 AND errors * 10 >= requests"""

ALERT_FRONTEND_ERRORS = f"""
    SELECT page, error_type, count(*) FILTER (event_type = 'api_error' OR {ERROR}) AS errors
    FROM raw_logs WHERE service = 'frontend' AND {last("10 minutes")} GROUP BY ALL HAVING errors >= 5"""

ALERT_REPEATED_SIGNATURE = f"""
    SELECT service, error_type, error_signature, count(error_signature) AS occurrences
    FROM raw_logs WHERE {ERROR} AND {last("15 minutes")} GROUP BY ALL HAVING occurrences >= 3"""

ALERT_DEPLOYMENT_ERRORS = f"""
    SELECT deployment_sha, service, count(*) AS total, count(deployment_sha) FILTER ({ERROR}) AS errors
    FROM raw_logs WHERE {last("30 minutes")} GROUP BY ALL HAVING errors >= 3"""

ALERT_FORWARDER_STALE = f"""
    SELECT *, {minutes_between("last_seen", AS_OF)} AS minutes_since_last_seen
    FROM (SELECT service, max(ingest_timestamp) AS last_seen
          FROM raw_logs WHERE {HEARTBEAT} AND ingest_timestamp <= {AS_OF} GROUP BY ALL)
    WHERE minutes_since_last_seen > 10"""

ALERT_FORWARDER_FAILURES = f"""
    SELECT event_type, severity, count(*) AS cnt
    FROM raw_logs WHERE {FORWARDING_FAILURE} AND {last("15 minutes")} GROUP BY ALL"""

ALERT_ANY_SIGNAL = f"""
    SELECT alert_name, severity, anomaly_type, signal_name, service, anomaly_score, actual, baseline, sql_view
    FROM ({RECENT_ANOMALY_SIGNALS}) ORDER BY {SIGNAL_ORDER} LIMIT 10"""

_RECENT_DRIFT = (
    f"drift_type IS NOT NULL AND {last('2 hours', time='window_start_time')}"
)

ALERT_ERROR_RATE_DRIFT = f"FROM ({ERROR_RATE_DRIFT_SERIES}) WHERE {_RECENT_DRIFT}"

ALERT_ANY_DRIFT = f"""
    SELECT * EXCLUDE (baseline_metric_value, delta, drift_type) FROM ({METRIC_DRIFT}) WHERE {_RECENT_DRIFT}"""

_RULES = {
    "alert_http_errors": ALERT_HTTP_ERRORS,
    "alert_frontend_errors": ALERT_FRONTEND_ERRORS,
    "alert_repeated_signature": ALERT_REPEATED_SIGNATURE,
    "alert_deployment_errors": ALERT_DEPLOYMENT_ERRORS,
    "alert_forwarder_stale": ALERT_FORWARDER_STALE,
    "alert_forwarder_failures": ALERT_FORWARDER_FAILURES,
    "alert_any_signal": ALERT_ANY_SIGNAL,
    "alert_error_rate_drift": ALERT_ERROR_RATE_DRIFT,
}
_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS alert_name, count(*) AS row_count FROM ({query})"
    for name, query in _RULES.items()
)
ALERT_EVALUATION_JOB = f"""
    SELECT alert_name, row_count > 0 AS fired, row_count, {AS_OF} AS evaluated_at,
           json_object('alertName', alert_name, 'alertState', if(fired, 'TRIGGERED', 'OK'), 'severity', 'ERROR',
                       'query', alert_name, 'value', row_count,
                       'timestamp', strftime(evaluated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'))::VARCHAR AS payload
    FROM ({_RULE_COUNTS})"""
