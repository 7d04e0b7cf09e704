"""DuckDB reference queries for the model features. The isolation forest has no SQL equivalent."""

from loglantern.operators.features import FEATURES
from loglantern.queries.fragments_sql import bin_start_sql
from loglantern.queries.monitoring_sql import PROFILE_METRICS

MODEL_FEATURES = f"""
    SELECT {bin_start_sql(300)} AS window_start_time, service, {PROFILE_METRICS}
    FROM raw_logs GROUP BY ALL HAVING count(duration_ms) > 0"""

_SCALED_FEATURES = ", ".join(
    f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_pop({feature}) OVER (), 0), 0) AS {feature}"
    for feature in FEATURES
)
STANDARDIZE_FEATURES = (
    f"SELECT window_start_time, service, {_SCALED_FEATURES} FROM ({MODEL_FEATURES})"
)

INCIDENT_WINDOWS = f"""
    SELECT window_start_time, service, EXISTS (
        FROM incident_reviews WHERE service = windows.service AND verdict = 'confirmed' AND started_at < ended_at
            AND started_at < window_start_time + INTERVAL 5 MINUTE AND ended_at > window_start_time) AS in_incident
    FROM ({MODEL_FEATURES}) windows"""
