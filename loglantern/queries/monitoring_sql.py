"""DuckDB reference queries for data profiling and drift detection."""

from loglantern.queries.fragments_sql import ERROR, bin_start_sql, last
from loglantern.queries.ingestion_sql import NORMALIZE_LOGS
from loglantern.schema import LOG_COLUMNS

_GRANULARITIES = "(VALUES ('5 minutes', 300), ('1 hour', 3600), ('1 day', 86400)) widths (granularity, seconds)"
_WINDOW_KEYS = "window_start_time, slice_key, slice_value"
_GROUP_KEYS = f"granularity, {_WINDOW_KEYS}"
_LATEST_FIRST_ORDER = (
    "window_start_time DESC, granularity, slice_key, slice_value NULLS FIRST"
)
_SLICE_JOIN_CONDITION = "now.slice_key = base.slice_key AND now.slice_value IS NOT DISTINCT FROM base.slice_value"

PROFILE_METRICS = f"""
    count(*) AS num_rows, count(*) FILTER ({ERROR}) / count(*) AS error_rate,
    count(*) FILTER (status_code >= 500) / count(*) AS http_5xx_rate,
    quantile_cont(duration_ms, 0.95) AS p95_duration_ms, quantile_cont(duration_ms, 0.99) AS p99_duration_ms,
    count(DISTINCT deployment_sha) AS deployment_sha_count"""


def explode_slices(relation: str) -> str:
    """Build a subquery that explodes each row into one row per slice."""
    return f"""(
        SELECT *, unnest(['service', 'environment', 'severity', 'all']) AS slice_key,
               unnest([service, environment, severity, NULL]) AS slice_value FROM {relation})"""


def explode_slice_windows(relation: str = "raw_logs", granularity: str = "%") -> str:
    """Build a subquery that explodes each row into one row per slice and granularity."""
    return f"""(
        SELECT *, {bin_start_sql("seconds")} AS window_start_time FROM {explode_slices(relation)}, {_GRANULARITIES}
        WHERE granularity LIKE '{granularity}')"""


def unpivot_columns(
    relation: str, columns: tuple[str, ...], data_type: str = "VARCHAR"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``column_value``."""
    value_exprs = ", ".join(f"{column}::{data_type}" for column in columns)
    return f"(SELECT *, unnest({list(columns)}) AS column_name, unnest([{value_exprs}]) AS column_value FROM {relation})"


_DAILY_SLICED_LOGS = explode_slice_windows(granularity="1 day")
_NUMERIC_COLUMNS = ("duration_ms", "status_code")
_CATEGORICAL_COLUMNS = (
    "event_type",
    "route",
    "error_type",
    "error_signature",
    "page",
    "deployment_sha",
)
_DRIFT_METRICS = ("error_rate", "http_5xx_rate", "p95_duration_ms")

MONITOR_REFRESH_JOB = f"SELECT {_GROUP_KEYS}, {PROFILE_METRICS} FROM {explode_slice_windows()} GROUP BY ALL"

_EXISTING_AND_NEW_LOGS = f"(SELECT *, false AS is_new FROM raw_logs UNION ALL SELECT *, true FROM ({NORMALIZE_LOGS}))"
INCREMENTAL_PROFILE_REFRESH = f"""
    SELECT {_GROUP_KEYS}, {PROFILE_METRICS},
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
               AS change_kind
    FROM {explode_slice_windows(_EXISTING_AND_NEW_LOGS)} GROUP BY ALL"""

_DELIVERY_METRICS = """
    count(*) AS num_rows,
    count(*) FILTER (ingest_timestamp > source_timestamp + INTERVAL 5 MINUTE) / count(*) AS late_row_rate,
    count(*) FILTER (status_code // 100 = 4) / count(*) AS http_4xx_rate, max(duration_ms) AS max_duration_ms"""

CUSTOM_METRIC_PROFILE = f"SELECT {_GROUP_KEYS}, {_DELIVERY_METRICS} FROM {explode_slice_windows()} GROUP BY ALL"

SERVICE_ERROR_PROFILE = f"""
    SELECT {_GROUP_KEYS}, error_rate, num_rows FROM ({MONITOR_REFRESH_JOB}) WHERE slice_key = 'service'
    ORDER BY {_LATEST_FIRST_ORDER} LIMIT 50"""


def _build_completeness_query(granularity: str) -> str:
    return f"""
        SELECT {_WINDOW_KEYS}, column_name, count(*) AS num_rows, count(*) - count(column_value) AS null_count,
               100 * null_count / num_rows AS percent_null
        FROM {unpivot_columns(explode_slice_windows(granularity=granularity), LOG_COLUMNS[1:-1])} GROUP BY 1, 2, 3, 4"""


PROFILE_COLUMN_COMPLETENESS = _build_completeness_query("1 day")

PROFILE_SNAPSHOT = f"""
    SELECT * EXCLUDE (null_count) FROM ({_build_completeness_query("5 minutes")})
    ORDER BY window_start_time DESC, slice_key, slice_value NULLS FIRST, column_name LIMIT 50"""

PROFILE_NUMERIC_COLUMNS = f"""
    SELECT {_GROUP_KEYS}, column_name, count(*) AS value_count, min(column_value) AS min_value,
           max(column_value) AS max_value, avg(column_value) AS mean_value, quantile_cont(column_value, 0.25) AS p25,
           quantile_cont(column_value, 0.5) AS p50, quantile_cont(column_value, 0.75) AS p75
    FROM {unpivot_columns(explode_slice_windows(), _NUMERIC_COLUMNS, "DOUBLE")} WHERE column_value IS NOT NULL GROUP BY ALL"""

PROFILE_FREQUENT_VALUES = f"""
    SELECT {_WINDOW_KEYS}, column_name,
           row_number() OVER (PARTITION BY {_WINDOW_KEYS}, column_name ORDER BY count(*) DESC, column_value)::INTEGER
               AS value_rank,
           column_value, count(*) AS value_count
    FROM {unpivot_columns(_DAILY_SLICED_LOGS, _CATEGORICAL_COLUMNS)} WHERE column_value IS NOT NULL
    GROUP BY {_WINDOW_KEYS}, column_name, column_value QUALIFY value_rank <= 5"""

EXACT_COLUMN_CARDINALITY = f"""
    SELECT {_WINDOW_KEYS}, column_name, count(DISTINCT column_value) AS distinct_count
    FROM {unpivot_columns(_DAILY_SLICED_LOGS, _CATEGORICAL_COLUMNS)} GROUP BY ALL"""


def _build_drift_query(
    drift_type: str,
    agg_exprs: str = PROFILE_METRICS,
    metrics: tuple[str, ...] = _DRIFT_METRICS,
) -> str:
    baseline = f"(SELECT slice_key, slice_value, {agg_exprs} FROM {explode_slices('baseline_logs')} GROUP BY ALL)"
    window_join_condition = "true"
    if drift_type == "CONSECUTIVE":
        baseline = "profile"
        window_join_condition = """now.granularity = base.granularity
            AND epoch(now.window_start_time) - seconds = epoch(base.window_start_time)"""
    return f"""
        WITH profile AS (SELECT {_GROUP_KEYS}, {agg_exprs} FROM {explode_slice_windows()} GROUP BY ALL)
        SELECT now.granularity, now.window_start_time, now.slice_key, now.slice_value, now.column_name,
               now.column_value AS metric_value, base.column_value AS baseline_metric_value,
               metric_value - baseline_metric_value AS delta,
               100 * delta / nullif(abs(baseline_metric_value), 0) AS delta_pct,
               if(round(abs(delta_pct), 6) >= 50 OR baseline_metric_value = 0 AND delta <> 0, '{drift_type}', NULL)
                   AS drift_type
        FROM {unpivot_columns(f"profile JOIN {_GRANULARITIES} USING (granularity)", metrics, "DOUBLE")} now
        JOIN {unpivot_columns(baseline, metrics, "DOUBLE")} base
            ON {_SLICE_JOIN_CONDITION} AND now.column_name = base.column_name AND {window_join_condition}"""


METRIC_DRIFT = _build_drift_query("CONSECUTIVE")

BASELINE_METRIC_DRIFT = _build_drift_query("BASELINE")

_DELIVERY_RATES = ("late_rate", "http_4xx_rate")
_METRICS_BY_COMPARISON = {
    "CONSECUTIVE": (*_DELIVERY_RATES, "num_rows", "max_duration_ms"),
    "BASELINE": _DELIVERY_RATES,
}
CUSTOM_METRIC_DRIFT = " UNION ALL ".join(
    f"""SELECT {_GROUP_KEYS}, column_name, '{comparison}' AS comparison,
               metric_value, baseline_metric_value, delta, delta_pct, drift_type
        FROM ({_build_drift_query(comparison, _DELIVERY_METRICS + ", late_row_rate AS late_rate", metrics)})"""
    for comparison, metrics in _METRICS_BY_COMPARISON.items()
)

DETECTED_DRIFT = f"""
    SELECT * EXCLUDE (delta) FROM ({METRIC_DRIFT}) WHERE drift_type IS NOT NULL
    ORDER BY {_LATEST_FIRST_ORDER}, column_name LIMIT 50"""

_ERROR_RATE_CHANGES = f"""
    SELECT {_GROUP_KEYS}, metric_value AS error_rate, delta AS error_rate_delta, drift_type
    FROM ({METRIC_DRIFT}) WHERE column_name = 'error_rate'"""

RECENT_ERROR_RATE_DRIFT = (
    f"{_ERROR_RATE_CHANGES} ORDER BY {_LATEST_FIRST_ORDER} LIMIT 50"
)

ERROR_RATE_DRIFT_SERIES = (
    f"{_ERROR_RATE_CHANGES} AND {last('24 hours', time='window_start_time')}"
)


def build_contingency_query(columns: tuple[str, ...], data_type: str) -> str:
    """Build a query for observed (``seen``) and baseline (``usual``) counts per day, slice, column and value."""
    return f"""
        WITH days AS (
            SELECT {_WINDOW_KEYS}, column_name, column_value, count(*) AS seen, 0 AS usual
            FROM {unpivot_columns(_DAILY_SLICED_LOGS, columns, data_type)} GROUP BY ALL),
        base AS (
            SELECT slice_key, slice_value, column_name, column_value, 0 AS seen, count(*) AS usual
            FROM {unpivot_columns(explode_slices("baseline_logs"), columns, data_type)} GROUP BY ALL),
        both_sides AS (
            FROM days UNION ALL
            SELECT now.window_start_time, base.* FROM (SELECT DISTINCT {_WINDOW_KEYS} FROM days) now
            JOIN base ON {_SLICE_JOIN_CONDITION})
        SELECT {_WINDOW_KEYS}, column_name, column_value, sum(seen) AS seen, sum(usual) AS usual
        FROM both_sides GROUP BY ALL"""


NUMERIC_DISTRIBUTION_DRIFT = f"""
    SELECT {_WINDOW_KEYS}, column_name, n_current, n_baseline,
           max(abs(seen_so_far / n_current - usual_so_far / n_baseline)) AS ks_statistic,
           ks_statistic > 1.358 * sqrt(1 / n_current + 1 / n_baseline) AS drifted
    FROM (SELECT *, (sum(seen) OVER whole)::BIGINT AS n_current, (sum(usual) OVER whole)::BIGINT AS n_baseline,
                 sum(seen) OVER rising AS seen_so_far, sum(usual) OVER rising AS usual_so_far
          FROM ({build_contingency_query(_NUMERIC_COLUMNS, "DOUBLE")}) WHERE column_value IS NOT NULL
          WINDOW whole AS (PARTITION BY {_WINDOW_KEYS}, column_name),
                 rising AS (PARTITION BY {_WINDOW_KEYS}, column_name ORDER BY column_value))
    WHERE n_current > 0 AND n_baseline > 0 GROUP BY 1, 2, 3, 4, 5, 6"""
