"""DuckDB reference SQL for the detectors and their signals, parameterized by evaluation time and log table."""

from loglantern.operators.signals import DETECTORS
from loglantern.queries.fragments_sql import (
    AS_OF,
    ERROR,
    FAILED,
    FORWARDING_FAILURE,
    HEARTBEAT,
    REQUEST,
    TIME_BIN,
    round_half_up_sql,
    last,
    minutes_between,
)

SIGNAL_ORDER = "anomaly_score DESC, ingest_timestamp DESC, signal_name, dimensions"

_FAILURE_RATE = (
    f"count(*) AS total, count(*) FILTER ({FAILED}) AS errors, errors / total AS metric"
)
_FAILURE_SEVERITY = (
    "if(metric >= 0.25 OR errors >= 10, 'critical', 'error') AS severity"
)
_MOMENTS = "avg(metric) AS mean, if(min(metric) < max(metric), stddev_samp(metric), NULL) AS deviation"
_ROUTED_REQUEST = f"{REQUEST} AND service IS NOT NULL AND route IS NOT NULL"


def _score_columns_sql(digits: int) -> str:
    rounded_columns = f"{round_half_up_sql('mean', digits)} AS baseline, {round_half_up_sql('metric', digits)} AS actual"
    return f"{round_half_up_sql('z', 3)} AS anomaly_score, {rounded_columns}"


def build_detector_queries(
    as_of: str = AS_OF, log_table: str = "raw_logs"
) -> dict[str, str]:
    """Return the SQL query for each detector, keyed by view name."""

    def series_sql(
        keys: str, aggregates: str, condition: str, lookback: str = "48 hours"
    ) -> str:
        return f"""
            SELECT {TIME_BIN}, {keys}, {aggregates} FROM {log_table}
            WHERE {condition} AND {last(lookback, as_of)} GROUP BY time_bin, {keys}"""

    def outliers_sql(
        series_query: str, keys: str, recent_minutes: int = 15, sign: int = 1
    ) -> str:
        cutoff = f"{as_of} - INTERVAL {recent_minutes} MINUTE"
        return f"""(
            WITH bins AS ({series_query}), usual AS (SELECT {keys}, {_MOMENTS} FROM bins WHERE time_bin < {cutoff} GROUP BY ALL)
            SELECT *, {sign} * (metric - mean) / deviation AS z FROM bins JOIN usual USING ({keys})
            WHERE time_bin >= {cutoff} AND z > 1.5 + 1e-9)"""

    route_keys = "service, route"
    signature_keys = "service, error_type, error_signature"
    count_agg = "count(*) AS metric"
    p95_agg = "count(*) AS total, quantile_cont(duration_ms, 0.95) AS metric"
    return {
        "http_error_rate_anomalies": f"""
            SELECT time_bin, {route_keys}, {_FAILURE_SEVERITY}, {_score_columns_sql(4)}, total, errors
            FROM {outliers_sql(series_sql(route_keys, _FAILURE_RATE, REQUEST), route_keys)} WHERE total >= 20""",
        "route_latency_anomalies": f"""
            SELECT time_bin, {route_keys}, if(metric >= 5000, 'critical', 'warning') AS severity, {_score_columns_sql(2)}, total
            FROM {outliers_sql(series_sql(route_keys, p95_agg, REQUEST + " AND duration_ms >= 0"), route_keys)}
            WHERE total >= 20 AND metric >= 1000""",
        "signature_spike_anomalies": f"""
            SELECT time_bin, {route_keys}, error_type, error_signature, if(metric >= 10, 'critical', 'error') AS severity,
                   {_score_columns_sql(2)}
            FROM {outliers_sql(series_sql(signature_keys + ", route", count_agg, ERROR), signature_keys)} WHERE metric >= 3""",
        "forwarder_freshness_anomalies": f"""
            SELECT time_bin, service, 'warning' AS severity, {_score_columns_sql(2)}, last_seen,
                   {minutes_between("last_seen", as_of)} AS minutes_since_last_seen
            FROM {outliers_sql(series_sql("service", count_agg, HEARTBEAT), "service", sign=-1)}
            JOIN (SELECT service, max(ingest_timestamp) AS last_seen FROM {log_table}
                  WHERE {HEARTBEAT} AND ingest_timestamp <= {as_of} GROUP BY ALL) USING (service)""",
        "forwarder_failure_anomalies": f"""
            SELECT time_bin, service, event_type, if(metric >= 5, 'error', 'warning') AS severity, {_score_columns_sql(2)}
            FROM {outliers_sql(series_sql("service, event_type", count_agg, FORWARDING_FAILURE), "service, event_type")}""",
        "post_deployment_anomalies": f"""
            SELECT time_bin, service, deployment_sha, deployed_at, {_FAILURE_SEVERITY}, {_score_columns_sql(4)}, total, errors
            FROM {outliers_sql(series_sql("service", _FAILURE_RATE, REQUEST, "168 hours"), "service", recent_minutes=30)}
            JOIN (SELECT service, deployment_sha, min(ingest_timestamp) AS deployed_at FROM {log_table}
                  WHERE event_type = 'deployment' AND {last("168 hours", as_of)} GROUP BY ALL) USING (service)
            WHERE total >= 20 AND deployment_sha IS NOT NULL AND {last("2 hours", "time_bin", "deployed_at")}""",
    }


def _dimension_sql(name: str) -> str:
    value = name
    if name == "metric":
        value = "'p95_duration_ms'"
    elif name in ("last_seen", "deployed_at"):
        value = f"({name} AT TIME ZONE 'UTC')::VARCHAR"
    return f"""'"{name}":' || to_json({value})"""


def build_signals_query(as_of: str = AS_OF, log_table: str = "raw_logs") -> str:
    """Build a query that unions the signals from all detectors."""
    detector_queries = build_detector_queries(as_of, log_table)
    union_query = " UNION ALL BY NAME ".join(
        f"""SELECT *, '{detector.alert_name}' AS alert_name, '{detector.anomaly_type}' AS anomaly_type,
                '{detector.signal_name}' AS signal_name, '{detector.view_name}' AS sql_view,
                concat_ws(',', {", ".join(map(_dimension_sql, ("service", *detector.dimensions)))}) AS members
            FROM ({detector_queries[detector.view_name]})"""
        for detector in DETECTORS
    )
    return f"""
        SELECT time_bin AS ingest_timestamp, alert_name, severity, anomaly_type, signal_name, service,
               if(signal_name = 'backend_http_error_rate', NULL, route) AS route, error_type, error_signature,
               deployment_sha, deployed_at, anomaly_score, baseline, actual, baseline AS expected, total, errors,
               time_bin AS time_window_start, time_bin + INTERVAL 5 MINUTE AS time_window_end,
               '{{' || members || '}}' AS dimensions, sql_view,
               'loglantern.operators.detectors.' || sql_view AS sql_query_ref
        FROM ({union_query})"""


_SNAPSHOT_QUERIES = build_detector_queries()
HTTP_ERROR_RATE_ANOMALIES = _SNAPSHOT_QUERIES["http_error_rate_anomalies"]
ROUTE_LATENCY_ANOMALIES = _SNAPSHOT_QUERIES["route_latency_anomalies"]
SIGNATURE_SPIKE_ANOMALIES = _SNAPSHOT_QUERIES["signature_spike_anomalies"]
FORWARDER_FRESHNESS_ANOMALIES = _SNAPSHOT_QUERIES["forwarder_freshness_anomalies"]
FORWARDER_FAILURE_ANOMALIES = _SNAPSHOT_QUERIES["forwarder_failure_anomalies"]
POST_DEPLOYMENT_ANOMALIES = _SNAPSHOT_QUERIES["post_deployment_anomalies"]

RECENT_ANOMALY_SIGNALS = build_signals_query()

ACTIVE_SIGNALS = f"""
    SELECT * EXCLUDE (deployed_at, total, errors, time_window_start, time_window_end, dimensions, sql_query_ref)
    FROM ({RECENT_ANOMALY_SIGNALS}) ORDER BY {SIGNAL_ORDER} LIMIT 50"""

FORWARDER_GAP_FILLED_SERIES = f"""
    WITH seen AS (SELECT {TIME_BIN}, count(*) AS n FROM raw_logs WHERE {HEARTBEAT} AND {last("48 hours")} GROUP BY ALL),
    grid AS (SELECT unnest(range(min(time_bin), {AS_OF}, INTERVAL 5 MINUTE)) AS time_bin FROM seen),
    bins AS (
        SELECT time_bin, coalesce(n, 0) AS metric, time_bin >= {AS_OF} - INTERVAL 15 MINUTE AS recent
        FROM grid LEFT JOIN seen USING (time_bin)),
    scored AS (SELECT *, (mean - metric) / deviation AS z FROM bins, (SELECT {_MOMENTS} FROM bins WHERE NOT recent))
    SELECT time_bin, metric AS event_count,
           coalesce(recent AND (z > 1.5 + 1e-9 OR metric = 0 AND mean >= 1), false) AS is_drop,
           if(is_drop, {round_half_up_sql("z", 3)}, NULL) AS anomaly_score
    FROM scored"""

ERROR_RATE_BACKTEST = f"""
    WITH bins AS (
        SELECT {TIME_BIN}, service, route, {_FAILURE_RATE} FROM raw_logs WHERE {_ROUTED_REQUEST} GROUP BY 1, 2, 3)
    SELECT time_bin, service, route, {_FAILURE_SEVERITY}, (metric - mean) / deviation AS anomaly_score,
           mean AS baseline, metric AS actual, total, errors
    FROM (FROM bins WHERE total >= 20) judged, LATERAL (
        SELECT {_MOMENTS} FROM bins WHERE service = judged.service AND route = judged.route
            AND time_bin BETWEEN judged.time_bin - INTERVAL 2875 MINUTE AND judged.time_bin - INTERVAL 15 MINUTE)
    WHERE anomaly_score > 1.5 + 1e-9"""

THRESHOLD_SWEEP = f"""
    SELECT service, z_threshold, count(*) AS firing_bins, count(*) FILTER (severity = 'critical') AS critical_bins,
           count(DISTINCT route) AS routes
    FROM ({ERROR_RATE_BACKTEST}) JOIN (SELECT unnest([1.5, 2, 3, 5])::DOUBLE AS z_threshold)
        ON anomaly_score > z_threshold + 1e-9
    GROUP BY ALL"""

ERROR_RATE_RECOVERY = f"""
    WITH bins AS (
        SELECT {TIME_BIN}, service, route, {_FAILURE_RATE} FROM raw_logs WHERE {_ROUTED_REQUEST} GROUP BY 1, 2, 3),
    ended AS (
        SELECT time_bin, service, route, baseline, actual, (
            SELECT min(time_bin) FROM bins WHERE service = fired.service AND route = fired.route
                AND time_bin > fired.time_bin AND total >= 20 AND metric <= fired.baseline + 1e-9) AS recovered_at
        FROM ({ERROR_RATE_BACKTEST}) fired)
    SELECT ended.*, {minutes_between("ended.time_bin", "recovered_at")}::BIGINT AS minutes_to_recover,
           sum(total)::BIGINT AS requests, sum(errors)::BIGINT AS failed_requests
    FROM ended JOIN bins ON bins.service = ended.service AND bins.route = ended.route
        AND bins.time_bin >= ended.time_bin AND (bins.time_bin < recovered_at) IS NOT FALSE
    GROUP BY ALL"""
