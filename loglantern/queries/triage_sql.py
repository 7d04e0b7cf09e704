"""DuckDB reference queries for triage."""

from loglantern.queries.anomalies_sql import ACTIVE_SIGNALS
from loglantern.queries.fragments_sql import (
    ERROR,
    FAILED,
    FORWARDING_FAILURE,
    HEARTBEAT,
    REQUEST,
    TIME_BIN,
    bin_start_sql,
    round_half_up_sql,
    last,
)
from loglantern.queries.monitoring_sql import ERROR_RATE_DRIFT_SERIES

_LAST_DAY = last("24 hours")


def _build_view_query(condition: str, columns: str) -> str:
    return f"""
        SELECT ingest_timestamp, source_timestamp, service, environment, {columns},
               insert_id, pubsub_message_id, log_date
        FROM raw_logs WHERE {condition}"""


def _order_nulls_first(columns: str) -> str:
    return ", ".join(f"{column} NULLS FIRST" for column in columns.split(","))


def _build_recent_events_query(condition: str, columns: str, limit: int) -> str:
    return f"""
        SELECT ingest_timestamp, {columns} FROM raw_logs WHERE {condition}
        ORDER BY ingest_timestamp DESC, {_order_nulls_first(columns)} LIMIT {limit}"""


def _build_top_n_query(
    condition: str,
    group_keys: str,
    count_alias: str,
    limit: int,
    extra_agg_exprs: str = "",
) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS {count_alias} {extra_agg_exprs} FROM raw_logs WHERE {_LAST_DAY} AND {condition}
        GROUP BY ALL ORDER BY {count_alias} DESC, {_order_nulls_first(group_keys)} LIMIT {limit}"""


HTTP_REQUESTS = _build_view_query(
    REQUEST,
    "deployment_sha, severity, method, route, status_code, duration_ms, trace_id, request_id",
)
APPLICATION_ERRORS = _build_view_query(
    ERROR,
    "deployment_sha, severity, event_type, error_type, error_message, error_signature, route, trace_id, request_id",
)
_BROWSER_COLUMNS = (
    "severity, event_type, page, api_status, error_type, error_message, source"
)
FRONTEND_TELEMETRY = _build_view_query("service = 'frontend'", _BROWSER_COLUMNS)
DEPLOYMENTS = _build_view_query("event_type = 'deployment'", "deployment_sha, severity")
_FORWARDER_COLUMNS = "severity, event_type, error_message, raw_envelope"
FORWARDER_HEALTH = _build_view_query("service = 'forwarder'", _FORWARDER_COLUMNS)

RECENT_REQUESTS = _build_recent_events_query(
    REQUEST,
    "service, environment, severity, method, route, status_code, duration_ms, trace_id, request_id, deployment_sha",
    100,
)
RECENT_ERRORS = _build_recent_events_query(
    ERROR,
    """service, environment, severity, event_type, error_type, error_message, error_signature, route,
       trace_id, request_id, deployment_sha""",
    50,
)
RECENT_FRONTEND_EVENTS = _build_recent_events_query(
    "service = 'frontend'", _BROWSER_COLUMNS, 25
)
RECENT_DEPLOYMENTS = _build_recent_events_query(
    "event_type = 'deployment'", "service, environment, deployment_sha, severity", 25
)
RECENT_FORWARDER_EVENTS = _build_recent_events_query(
    "service = 'forwarder'", _FORWARDER_COLUMNS, 50
)
FORWARDER_HEARTBEATS = _build_recent_events_query(
    HEARTBEAT, "severity, event_type, error_message", 25
)
FORWARDER_FAILURES = _build_recent_events_query(
    f"{FORWARDING_FAILURE} AND {_LAST_DAY}", _FORWARDER_COLUMNS, 50
)

_ERROR_WITH_SIGNATURE = f"{ERROR} AND error_signature IS NOT NULL"
_BROWSER_ERROR = f"{ERROR} AND service = 'frontend'"
_LAST_SEEN = ", max(ingest_timestamp) AS last_seen"
BUSIEST_ROUTES = _build_top_n_query(REQUEST, "route, method, service", "requests", 25)
TOP_ERROR_ROUTES = _build_top_n_query(
    f"{REQUEST} AND (status_code >= 400 OR {ERROR})",
    "route, status_code, service",
    "error_count",
    20,
)
SIGNATURE_FREQUENCY = _build_top_n_query(
    _ERROR_WITH_SIGNATURE, "error_signature, service", "cnt", 25, _LAST_SEEN
)
ERRORS_BY_SIGNATURE = _build_top_n_query(
    _ERROR_WITH_SIGNATURE, "error_signature, error_type, service", "cnt", 25, _LAST_SEEN
)
FRONTEND_API_ERRORS = _build_top_n_query(
    _BROWSER_ERROR, "page, error_type, api_status", "errors", 25
)
FRONTEND_ERRORS_BY_PAGE = _build_top_n_query(
    _BROWSER_ERROR, "page, error_type, event_type", "errors", 25
)

EVENT_SUMMARY = (
    "SELECT service, event_type, severity, count(*) AS cnt FROM raw_logs GROUP BY ALL"
)

HTTP_ERROR_RATE_SERIES = f"""
    SELECT {TIME_BIN}, service, count(*) AS requests, count(*) FILTER (status_code >= 500) AS errors_5xx,
           count(*) FILTER (status_code BETWEEN 400 AND 499) AS errors_4xx, errors_5xx / requests AS error_rate
    FROM raw_logs WHERE {REQUEST} GROUP BY 1, 2"""

HTTP_5XX_SERIES = f"""
    SELECT time_bin, service, errors_5xx AS error_count FROM ({HTTP_ERROR_RATE_SERIES}) WHERE errors_5xx > 0"""

HTTP_STATUS_SERIES = f"""
    SELECT {TIME_BIN}, service, count(*) AS requests, count(*) FILTER (status_code BETWEEN 400 AND 499) AS errors_4xx,
           count(*) FILTER (status_code >= 500) AS errors_5xx
    FROM raw_logs WHERE {REQUEST} AND {last("6 hours")} GROUP BY ALL"""

REQUEST_VOLUME_SERIES = (
    f"SELECT time_bin, service, requests FROM ({HTTP_STATUS_SERIES})"
)

SLOWEST_ROUTES = f"""
    SELECT route, service, quantile_cont(duration_ms, 0.95) AS p95_ms, count(duration_ms) AS request_count
    FROM raw_logs WHERE {REQUEST} AND {_LAST_DAY} GROUP BY ALL HAVING request_count > 0
    ORDER BY p95_ms DESC, {_order_nulls_first("route, service")} LIMIT 25"""

SERVICE_ERROR_RATE_SERIES = f"""
    SELECT {TIME_BIN}, service, count(*) FILTER ({ERROR}) AS errors, count(*) AS total, errors / total AS error_rate
    FROM raw_logs WHERE {_LAST_DAY} GROUP BY 1, 2"""

FORWARDER_SKIP_SERIES = f"""
    SELECT {bin_start_sql(900)} AS time_bin, count(*) FILTER (event_type = 'batch_sent') AS batches_sent,
           count(*) FILTER (event_type = 'message_skipped') AS messages_skipped, count(*) FILTER ({ERROR}) AS errors
    FROM raw_logs WHERE service = 'forwarder' AND {_LAST_DAY} GROUP BY ALL"""

DEPLOYMENT_TIMELINE = f"""
    SELECT ingest_timestamp, service, environment, deployment_sha, severity
    FROM raw_logs WHERE event_type = 'deployment' AND {last("720 hours")}"""

ERRORS_BY_DEPLOYMENT = f"""
    SELECT deployment_sha, service, count(*) AS total, count(*) FILTER ({ERROR}) AS errors,
           {round_half_up_sql("errors / total", 4)} AS error_rate
    FROM raw_logs WHERE deployment_sha IS NOT NULL GROUP BY 1, 2
    ORDER BY errors DESC, total DESC, deployment_sha, service NULLS FIRST LIMIT 25"""

DEPLOYMENT_SCORECARD = f"""
    WITH latest AS (
        SELECT min(ingest_timestamp) AS deployed_at, service, deployment_sha
        FROM raw_logs WHERE event_type = 'deployment' GROUP BY ALL
        ORDER BY deployed_at DESC, {_order_nulls_first("service, deployment_sha")} LIMIT 20)
    SELECT deployed_at, service, deployment_sha, count(severity) AS total_errors,
           count(severity) FILTER (service = 'frontend') AS frontend_errors,
           count(DISTINCT error_type) AS distinct_error_types
    FROM latest LEFT JOIN (FROM raw_logs WHERE {ERROR}) USING (service, deployment_sha) GROUP BY ALL"""

POST_DEPLOY_ERRORS = f"""
    SELECT deployed_at, service, deployment_sha, total_errors AS post_deploy_errors FROM ({DEPLOYMENT_SCORECARD})"""

DEPLOYMENT_IMPACT = f"""
    WITH starts AS (
        SELECT service, deployment_sha, min(ingest_timestamp) AS deployed_at FROM raw_logs
        WHERE event_type = 'deployment' AND service IS NOT NULL AND deployment_sha IS NOT NULL GROUP BY ALL),
    nearby AS (
        SELECT starts.*, ingest_timestamp >= deployed_at AS later, coalesce({FAILED}, false) AS failed,
               CASE WHEN {FAILED} THEN error_signature END AS signature
        FROM starts LEFT JOIN raw_logs ON starts.service = raw_logs.service AND {REQUEST}
            AND ingest_timestamp BETWEEN deployed_at - INTERVAL 2 HOUR AND deployed_at + INTERVAL 2 HOUR)
    SELECT service, deployment_sha, deployed_at,
           count(*) FILTER (NOT later) AS requests_before, count(*) FILTER (later) AS requests_after,
           avg(failed::INTEGER) FILTER (NOT later) AS rate_before, avg(failed::INTEGER) FILTER (later) AS rate_after,
           count(DISTINCT signature) - count(DISTINCT signature) FILTER (NOT later) AS new_signatures
    FROM nearby GROUP BY ALL"""

_TILE_QUERIES = {
    "event_summary": EVENT_SUMMARY,
    "request_volume_series": REQUEST_VOLUME_SERIES,
    "http_status_series": HTTP_STATUS_SERIES,
    "top_error_routes": TOP_ERROR_ROUTES,
    "recent_errors": RECENT_ERRORS,
    "errors_by_signature": ERRORS_BY_SIGNATURE,
    "frontend_errors_by_page": FRONTEND_ERRORS_BY_PAGE,
    "recent_frontend_events": _build_recent_events_query(
        "service = 'frontend'", _BROWSER_COLUMNS, 50
    ),
    "deployment_timeline": DEPLOYMENT_TIMELINE,
    "deployment_scorecard": DEPLOYMENT_SCORECARD,
    "forwarder_heartbeats": FORWARDER_HEARTBEATS,
    "forwarder_failures": FORWARDER_FAILURES,
    "active_signals": ACTIVE_SIGNALS,
    "error_rate_drift_series": ERROR_RATE_DRIFT_SERIES,
}
DASHBOARD_REFRESH_JOB = " UNION ALL ".join(
    f"SELECT {tile_no} AS tile_no, '{dataset}' AS dataset, count(*) AS row_count FROM ({query})"
    for tile_no, (dataset, query) in enumerate(_TILE_QUERIES.items(), start=1)
)
