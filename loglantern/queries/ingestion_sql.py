"""DuckDB reference queries for log table ingestion and maintenance.

DuckDB's JSON parser is more lenient than this library's about duplicate keys, NaN and trailing commas.
The parsing tests validate those cases against Python's ``json`` module.
"""

from loglantern.queries.fragments_sql import ERROR, REQUEST
from loglantern.schema import LOG_COLUMNS, camel_case

_IS_JSON_OBJECT = "coalesce(json_type(try_cast(line_text AS JSON)) = 'OBJECT', false)"
_JSON_OBJECT_LINES = f"(SELECT *, try_cast(line_text AS JSON) AS event FROM log_lines WHERE {_IS_JSON_OBJECT})"
_COLUMNS = ", ".join(LOG_COLUMNS)


def _parse_timestamp(expr: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    tz_aware_pattern = naive_pattern + r"(Z|[+-]\d\d:\d\d)"
    return f"""CASE WHEN regexp_full_match({expr}, '{naive_pattern}') THEN try_cast({expr} || 'Z' AS TIMESTAMPTZ)
                    WHEN regexp_full_match({expr}, '{tz_aware_pattern}') THEN try_cast({expr} AS TIMESTAMPTZ) END"""


_TEXT_FIELDS = ", ".join(
    f"event ->> '{camel_case(column)}' AS {column}" for column in LOG_COLUMNS[:-1]
)
_TYPED_LINES = f"""
    SELECT *, (ingest_timestamp AT TIME ZONE 'UTC')::DATE AS log_date FROM (
        SELECT * REPLACE (
            coalesce({_parse_timestamp("ingest_timestamp")}, file_time) AS ingest_timestamp,
            {_parse_timestamp("source_timestamp")} AS source_timestamp,
            if(regexp_full_match(status_code, '[+-]?[0-9]+'), try_cast(status_code AS INTEGER), NULL) AS status_code,
            if(regexp_full_match(duration_ms, '[-+.eE0-9]+'), try_cast(duration_ms AS DOUBLE), NULL) AS duration_ms)
        FROM (SELECT file_name, line_no, file_time, {_TEXT_FIELDS} FROM {_JSON_OBJECT_LINES}))"""

NORMALIZE_LOGS = f"SELECT {_COLUMNS} FROM ({_TYPED_LINES})"
LOG_INGESTION_JOB = NORMALIZE_LOGS
LOGS_AFTER_LOADING = f"SELECT {_COLUMNS} FROM raw_logs UNION ALL {NORMALIZE_LOGS}"

QUARANTINE_BAD_LINES = f"""
    SELECT file_name, line_no,
           CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                WHEN NOT {_IS_JSON_OBJECT} THEN 'malformed'
                WHEN {_parse_timestamp("(try_cast(line_text AS JSON) ->> 'ingestTimestamp')")} IS NULL THEN 'no_ingest_timestamp'
           END AS reason, line_text
    FROM log_lines WHERE reason IS NOT NULL"""

EVOLVE_LANDING_SCHEMA = f"""
    WITH fields AS (SELECT file_time, event, unnest(json_keys(event)) AS field_name FROM {_JSON_OBJECT_LINES}),
    kinds AS (SELECT *, nullif(json_type(event -> field_name), 'NULL') AS kind FROM fields)
    SELECT field_name,
           CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'long'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                ELSE 'string' END AS inferred_type,
           count(kind) AS value_count, min(file_time) AS first_seen
    FROM kinds GROUP BY ALL"""

MERGE_NEW_LOGS = f"""
    SELECT {_COLUMNS} FROM raw_logs UNION ALL
    SELECT {_COLUMNS} FROM ({_TYPED_LINES}) ANTI JOIN raw_logs USING (insert_id)
    QUALIFY insert_id IS NULL
        OR row_number() OVER (PARTITION BY insert_id ORDER BY file_time, file_name, line_no) = 1"""

_DAILY_VIEW_STATS = f"""
    SELECT relation_name, log_date, count(*) AS row_count,
           min(ingest_timestamp) AS first_seen, max(ingest_timestamp) AS last_seen
    FROM (SELECT *, unnest([
            'raw_logs', if({REQUEST}, 'http_requests', NULL), if({ERROR}, 'application_errors', NULL),
            if(service = 'frontend', 'frontend_telemetry', NULL), if(event_type = 'deployment', 'deployments', NULL),
            if(service = 'forwarder', 'forwarder_health', NULL)]) AS relation_name
          FROM stored)
    WHERE relation_name IS NOT NULL GROUP BY ALL"""

LOG_TABLE_SETUP_JOB = f"WITH stored AS (FROM raw_logs) {_DAILY_VIEW_STATS}"

EXPECTATION_REPORT = """
    SELECT log_date, rule_name, on_failure, count(*) FILTER (holds) AS passed, count(*) - passed AS failed
    FROM raw_logs, LATERAL (VALUES
        ('valid_service', 'keep', service IS NOT NULL),
        ('valid_severity', 'keep', severity IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')),
        ('valid_ingest_timestamp', 'drop', ingest_timestamp IS NOT NULL)) rules (rule_name, on_failure, holds)
    GROUP BY 1, 2, 3"""

DEDUPLICATE_LOGS = f"""
    FROM raw_logs QUALIFY insert_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY insert_id ORDER BY ingest_timestamp, pubsub_message_id NULLS FIRST,
            {", ".join(column + " NULLS FIRST" for column in LOG_COLUMNS)})"""

DROP_INVALID_LOGS = """
    FROM raw_logs WHERE service IS NOT NULL AND severity IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')"""

COMPACT_LOGS = "FROM raw_logs"

_EXCLUDE_DRILL_LOGS = "(deployment_sha IN ('drill-a', 'drill-b') AND error_signature = 'DrillFault:/api/search') IS NOT TRUE"

PURGE_LOGS = f"FROM raw_logs WHERE {_EXCLUDE_DRILL_LOGS}"

_PURGED = f"FROM ({LOGS_AFTER_LOADING}) WHERE {_EXCLUDE_DRILL_LOGS}"
_STAGES = {
    "loaded": "FROM raw_logs",
    "appended": LOGS_AFTER_LOADING,
    "purged": _PURGED,
    "compacted": _PURGED,
}
LOG_TABLE_MAINTENANCE_JOB = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM (WITH stored AS ({query}) {_DAILY_VIEW_STATS})"
    for stage, query in _STAGES.items()
)
