"""DuckDB reference SQL for evidence and incident decisions, excluding free-form text output."""

from loglantern.queries.anomalies_sql import SIGNAL_ORDER, build_signals_query
from loglantern.queries.fragments_sql import (
    AS_OF,
    ERROR,
    FAILED,
    REQUEST,
    TIME_BIN,
    bin_start_sql,
    round_half_up_sql,
    last,
)
from loglantern.queries.ingestion_sql import LOGS_AFTER_LOADING

_TIE_BREAKERS = """service, severity, event_type, method, route, status_code, duration_ms, deployment_sha,
    error_type, error_message, error_signature, trace_id"""


def _scope_join_sql(
    signal_table: str,
    scope_columns: tuple[str, ...],
    condition: str,
    log_table: str = "raw_logs",
) -> str:
    """Build a subquery joining signals to logs on service and each scope column that is non-empty on the signal."""
    predicates = "".join(
        f" AND (coalesce(s.{column}, '') = '' OR s.{column} = l.{column})"
        for column in scope_columns
    )
    return f"""(
        SELECT s.signal_id, l.* FROM {signal_table} s
        JOIN (FROM {log_table} WHERE {condition}) l ON s.service = l.service {predicates})"""


def _newest_first_sql(columns: str) -> str:
    return "ingest_timestamp DESC, " + ", ".join(
        f"{column} NULLS FIRST" for column in columns.split(",")
    )


def _top_five_sql(relation: str, column: str) -> str:
    return f"""(
        SELECT signal_id, list({column} ORDER BY n DESC, {column})[:5] AS top_{column}, count(*) AS {column}s
        FROM (SELECT signal_id, {column}, count(*) AS n FROM {relation} WHERE {column} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)"""


def _evidence_rows_sql(
    signal_table: str = "signal_inbox", log_table: str = "raw_logs", as_of: str = AS_OF
) -> str:
    scope_columns = ("route", "error_signature", "deployment_sha", "error_type")
    return f"""
        SELECT signal_id,
               row_number() OVER (PARTITION BY signal_id ORDER BY {_newest_first_sql(_TIE_BREAKERS)})::INTEGER AS row_rank,
               ingest_timestamp, {_TIE_BREAKERS}
        FROM {_scope_join_sql(signal_table, scope_columns, last("336 hours", as_of), log_table)} QUALIFY row_rank <= 10"""


def _evidence_summary_sql(signal_table: str = "signal_inbox") -> str:
    return f"""
        SELECT signal_id, coalesce(n, 0) AS total, error_5xx, {round_half_up_sql("error_5xx / n", 4)} AS error_rate,
               avg_ms, latest_sha
        FROM {signal_table} LEFT JOIN (
            SELECT service, count(*) AS n, count(*) FILTER (status_code >= 500) AS error_5xx,
                   {round_half_up_sql("avg(duration_ms)", 1)} AS avg_ms, max(deployment_sha) AS latest_sha
            FROM raw_logs WHERE {last("1 hour")} GROUP BY ALL) USING (service)"""


def _route_incidents_sql(signal_table: str = "signal_inbox") -> str:
    return f"""
        WITH usable AS (
            FROM (SELECT service, last(repo ORDER BY entry_id) AS repo, min(entry_id) AS place
                  FROM service_repos GROUP BY service)
            WHERE repo <> '' AND repo NOT LIKE '<%')
        SELECT signal_id, coalesce(repo, first_repo) AS target_repo,
               CASE WHEN repo IS NOT NULL THEN 'service' WHEN first_repo IS NOT NULL THEN 'first_entry' END
                   AS matched_by
        FROM {signal_table} s LEFT JOIN usable ON nullif(s.service, '') = usable.service,
             (SELECT arg_min(repo, place) AS first_repo FROM usable)"""


def _classify_incidents_sql(
    signal_table: str = "signal_inbox", log_table: str = "raw_logs", as_of: str = AS_OF
) -> str:
    return f"""
        SELECT signal_id, target_repo, len(failed_gates) = 0 AS safe_to_automate,
               if(safe_to_automate, 'auto_candidate', 'issue_only') AS action, failed_gates
        FROM (SELECT signal_id, target_repo, flatten([
                if(target_repo NOT LIKE '<%', [], ['repo']),
                if(upper(anomaly_type) IN
                    ('APPLICATION_ERROR', 'FRONTEND_API_ERROR_SPIKE', 'POST_DEPLOYMENT_ERROR', 'HIGH_LATENCY'),
                   [], ['type']),
                if(route <> '' OR error_signature <> '' OR deployment_sha <> '', [], ['scope']),
                if(signal_id IN (SELECT signal_id FROM ({_evidence_rows_sql(signal_table, log_table, as_of)}))
                   OR regexp_matches(concat_ws(' ', alert_name, signal_name, error_type, error_signature, service),
                                     'route|file|stack|exception|deployment|regression|api|component', 'i'),
                   [], ['hint']),
                if(lower(severity) IN ('error', 'critical'), [], ['severity'])]) AS failed_gates
              FROM {signal_table} JOIN ({_route_incidents_sql(signal_table)}) USING (signal_id))"""


EVIDENCE_ROWS = _evidence_rows_sql()
EVIDENCE_SUMMARY = _evidence_summary_sql()
ROUTE_INCIDENTS = _route_incidents_sql()
CLASSIFY_INCIDENTS = _classify_incidents_sql()

_ERROR_COLUMNS = "error_type, error_message, error_signature, route, deployment_sha"
EVIDENCE_ERRORS = f"""
    SELECT service,
           row_number() OVER (PARTITION BY service ORDER BY {_newest_first_sql(_ERROR_COLUMNS)})::INTEGER AS row_rank,
           ingest_timestamp, {_ERROR_COLUMNS}
    FROM raw_logs SEMI JOIN signal_inbox USING (service) WHERE {ERROR} AND {last("1 hour")} QUALIFY row_rank <= 20"""

_TIMED_REQUEST = f"{REQUEST} AND duration_ms >= 0 AND {last('2 hours')}"
LATENCY_EVIDENCE = f"""
    WITH asked AS (FROM signal_inbox WHERE anomaly_type = 'HIGH_LATENCY'),
    requests AS (
        SELECT signal_id, duration_ms, {TIME_BIN}, {last("30 minutes")} AS fresh
        FROM {_scope_join_sql("asked", ("route", "error_signature", "deployment_sha"), _TIMED_REQUEST)}),
    bins AS (SELECT signal_id, time_bin, fresh, quantile_cont(duration_ms, 0.95) AS p95 FROM requests GROUP BY ALL),
    limits AS (
        SELECT signal_id, avg(p95) + 1.5 * stddev_samp(p95) AS upper_limit FROM bins WHERE NOT fresh
        GROUP BY ALL HAVING min(p95) < max(p95)),
    onsets AS (
        SELECT signal_id, min(time_bin) AS spike_start FROM bins JOIN limits USING (signal_id)
        WHERE fresh AND p95 > upper_limit GROUP BY ALL),
    running AS (
        SELECT service, last(deployment_sha ORDER BY ingest_timestamp, deployment_sha) AS running_sha
        FROM raw_logs WHERE deployment_sha IS NOT NULL AND {last("2 hours")} GROUP BY ALL)
    SELECT signal_id, count(*) FILTER (fresh) AS requests_30m,
           quantile_cont(duration_ms, 0.95) FILTER (fresh) AS p95_30m,
           count(duration_ms) AS requests_2h, quantile_cont(duration_ms, 0.95) AS p95_2h, spike_start, running_sha
    FROM asked LEFT JOIN requests USING (signal_id) LEFT JOIN onsets USING (signal_id) LEFT JOIN running USING (service)
    GROUP BY ALL"""

_PAST_DEPLOYMENT = f"event_type = 'deployment' AND deployment_sha IS NOT NULL AND ingest_timestamp <= {AS_OF}"
DEPLOYMENT_EVIDENCE = f"""
    WITH asked AS (FROM signal_inbox WHERE anomaly_type = 'POST_DEPLOYMENT_ERROR'),
    starts AS (
        SELECT signal_id, deployment_sha, min(ingest_timestamp) AS started_at
        FROM {_scope_join_sql("asked", ("deployment_sha",), _PAST_DEPLOYMENT)} GROUP BY ALL),
    releases AS (SELECT signal_id, max(started_at) AS deployed_at FROM starts GROUP BY ALL),
    earlier AS (
        SELECT signal_id, count(*) AS n_before, count(*) FILTER ({FAILED}) / count(*) AS rate_before
        FROM {_scope_join_sql("asked", ("route",), REQUEST)} JOIN releases USING (signal_id)
        WHERE ingest_timestamp >= deployed_at - INTERVAL 2 HOUR AND ingest_timestamp < deployed_at GROUP BY ALL),
    since AS (
        FROM {_scope_join_sql("asked", ("route", "deployment_sha"), REQUEST)} JOIN releases USING (signal_id)
        WHERE ingest_timestamp BETWEEN deployed_at AND {AS_OF}),
    later AS (
        SELECT signal_id, count(*) AS n_after, count(*) FILTER ({FAILED}) / count(*) AS rate_after
        FROM since GROUP BY ALL)
    SELECT signal_id, deployed_at, coalesce(n_before, 0) AS requests_before, rate_before,
           coalesce(n_after, 0) AS requests_after, rate_after, coalesce(top_error_signature, []) AS top_signatures
    FROM asked LEFT JOIN releases USING (signal_id) LEFT JOIN earlier USING (signal_id)
    LEFT JOIN later USING (signal_id)
    LEFT JOIN {_top_five_sql(f"(FROM since WHERE {FAILED})", "error_signature")} USING (signal_id)"""

_RECENT_ERROR = f"{ERROR} AND {last('2 hours')}"
ERROR_EVIDENCE = f"""
    WITH asked AS (FROM signal_inbox WHERE coalesce(anomaly_type, '') NOT IN ('HIGH_LATENCY', 'POST_DEPLOYMENT_ERROR')),
    traffic AS (
        SELECT signal_id, count(*) AS n_2h, count(*) FILTER ({last("30 minutes")}) AS n_30m
        FROM {_scope_join_sql("asked", ("route", "deployment_sha"), last("2 hours"))} GROUP BY ALL),
    errors AS (FROM {_scope_join_sql("asked", ("route", "deployment_sha", "error_signature"), _RECENT_ERROR)}),
    fresh AS (FROM errors WHERE {last("30 minutes")}),
    counts AS (
        SELECT signal_id, count(*) AS e_2h, count(*) FILTER ({last("30 minutes")}) AS e_30m FROM errors GROUP BY ALL)
    SELECT signal_id, coalesce(n_30m, 0) AS total_30m, coalesce(e_30m, 0) AS errors_30m,
           errors_30m / nullif(total_30m, 0) AS error_rate_30m, coalesce(e_2h, 0) / n_2h AS error_rate_2h,
           coalesce(routes, 0) AS route_count, coalesce(top_route, []) AS top_routes,
           coalesce(top_error_signature, []) AS top_signatures
    FROM asked LEFT JOIN traffic USING (signal_id) LEFT JOIN counts USING (signal_id)
    LEFT JOIN {_top_five_sql("fresh", "route")} USING (signal_id)
    LEFT JOIN {_top_five_sql("fresh", "error_signature")} USING (signal_id)"""

CORRELATED_SIGNAL_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT a.signal_id AS here, b.signal_id AS there FROM signal_inbox a JOIN signal_inbox b
            ON b.time_window_start BETWEEN a.time_window_start - INTERVAL 5 MINUTE
                                       AND a.time_window_start + INTERVAL 5 MINUTE
        WHERE nullif(a.service, '') = b.service OR nullif(a.error_type, '') = b.error_type
            OR nullif(a.deployment_sha, '') = b.deployment_sha),
    reached AS (
        SELECT signal_id, signal_id AS origin FROM signal_inbox
        WHERE signal_id NOT IN (SELECT here FROM links WHERE there < here)
        UNION SELECT there, origin FROM reached JOIN links ON signal_id = here),
    members AS (
        SELECT signal_id, service, min(origin) AS group_id FROM reached JOIN signal_inbox USING (signal_id)
        GROUP BY ALL)
    SELECT signal_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           count(DISTINCT nullif(service, '')) OVER (PARTITION BY group_id) AS service_count
    FROM members"""

SELECT_SIGNALS = f"""
    SELECT {bin_start_sql(300, "detected_at")} AS run_time,
           row_number() OVER (PARTITION BY run_time
               ORDER BY anomaly_score DESC, time_window_start DESC NULLS LAST, signal_id)::INTEGER AS signal_rank,
           signal_id, signal_name, anomaly_type, service, severity, anomaly_score
    FROM signal_inbox WHERE anomaly_score >= 1.5 QUALIFY signal_rank <= 50"""

INCIDENT_RUN_METRICS = f"""
    SELECT run_time, count(*) OVER run AS anomaly_count,
           count(*) FILTER (lower(severity) IN ('error', 'critical')) OVER run AS critical_count,
           anomaly_score AS max_anomaly_score, signal_name AS top_signal, service AS top_service,
           anomaly_type AS top_anomaly_type
    FROM ({SELECT_SIGNALS}) WINDOW run AS (PARTITION BY run_time) QUALIFY signal_rank = 1"""

_TITLE = """'[Anomaly] ' || coalesce(alert_name, 'Anomaly Signal') || ' ('
    || coalesce(nullif(route, ''), nullif(error_signature, ''), nullif(service, ''), 'unknown scope') || ')' AS title"""
INCIDENT_TITLES = f"""
    SELECT signal_id, {_TITLE}, ['anomaly', 'observability', coalesce(lower(nullif(severity, '')), 'error')] AS labels
    FROM signal_inbox"""

INCIDENT_REPORTS_WITHOUT_BODY = f"""
    SELECT run_time, signal_id, signal_count, title, target_repo, action,
           if(safe_to_automate, 'pending', 'skipped') AS handoff_status
    FROM (SELECT run_time, arg_min(signal_id, signal_rank) AS signal_id, count(*) AS signal_count
          FROM ({SELECT_SIGNALS}) GROUP BY run_time)
    JOIN ({INCIDENT_TITLES}) USING (signal_id) JOIN ({CLASSIFY_INCIDENTS}) USING (signal_id)"""


def _selected_signals_cte(log_table: str, as_of: str) -> str:
    return f"""
        selected AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY {SIGNAL_ORDER}) AS signal_id
            FROM ({build_signals_query(as_of, log_table)}) WHERE anomaly_score >= 1.5 QUALIFY signal_id <= 50),
        strongest AS (FROM selected WHERE signal_id = 1),
        verdict AS ({_classify_incidents_sql("strongest", log_table, as_of)})"""


INCIDENT_WORKFLOW_WITHOUT_BODY = f"""
    WITH {_selected_signals_cte("raw_logs", AS_OF)}
    SELECT signal_name, anomaly_type, service, severity, time_window_start, dimensions,
           anomaly_score AS max_anomaly_score, (SELECT count(*) FROM selected) AS anomaly_count,
           (SELECT count(*) FROM selected WHERE severity <> 'warning') AS critical_count,
           (SELECT count(*) FROM ({_evidence_rows_sql("strongest")})) AS evidence_count,
           figures.total, error_5xx, target_repo, action, failed_gates, {_TITLE}
    FROM strongest JOIN verdict USING (signal_id) JOIN ({_evidence_summary_sql("strongest")}) figures USING (signal_id)"""

FILES_TO_INCIDENT_JOB = f"""
    WITH loaded AS MATERIALIZED ({LOGS_AFTER_LOADING}), {_selected_signals_cte("loaded", f"({AS_OF} + INTERVAL 2 HOUR)")}
    SELECT signal_id::INTEGER AS signal_rank, signal_name, service, severity, time_window_start, dimensions,
           anomaly_score, baseline, actual, target_repo, action
    FROM selected LEFT JOIN verdict USING (signal_id)"""


def build_incident_runs_query(run_times: list[str]) -> str:
    """Build a query for the history of sequential incident runs at ``run_times``, starting with an empty outbox."""
    incidents_query = " UNION ALL ".join(
        f"""(WITH {_selected_signals_cte("raw_logs", run_time)}
            SELECT {run_time} AS run_time, (SELECT count(*) FROM selected) AS selected,
                   (SELECT count(*) FROM selected WHERE severity <> 'warning') AS grave, *
            FROM strongest JOIN verdict USING (signal_id))""" for run_time in run_times
    )
    return f"""
        WITH incidents AS (
            SELECT *, min(run_time) FILTER (target_repo IS NOT NULL) OVER (
                PARTITION BY signal_name, time_window_start, service, dimensions ->> 'route', error_type,
                    error_signature, dimensions ->> 'event_type', deployment_sha) AS filed_at
            FROM ({incidents_query}))
        SELECT run_time, coalesce(selected, 0) AS anomaly_count, coalesce(grave, 0) AS critical_count,
               anomaly_score AS max_anomaly_score, signal_name, service, time_window_start, dimensions, target_repo,
               action, CASE WHEN selected IS NULL THEN 'no_anomalies' WHEN target_repo IS NULL THEN 'no_repo'
                            WHEN filed_at < run_time THEN 'repeat' ELSE 'filed' END AS outcome,
               filed_at, outcome = 'filed' AND action = 'auto_candidate' AS handed_off
        FROM (SELECT unnest([{", ".join(run_times)}]) AS run_time) LEFT JOIN incidents USING (run_time)"""
