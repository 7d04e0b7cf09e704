"""Threshold alerts. A rule fires when it returns at least one row.

Each rule accepts a single timestamp or a ``Schedule``. With a schedule, the ``as_of`` column holds each row's tick.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    BIN_WIDTH,
    DAY,
    EPOCH,
    MINUTE,
    ceil_time,
    to_utc,
    timestamp_literal,
    format_iso_timestamp,
    micros,
    ceil_to_bin,
    add_duration,
    minutes_between,
)
from loglantern.functions.predicates import (
    is_browser_error,
    is_error,
    is_failure,
    is_forwarding_failure,
    is_heartbeat,
)
from loglantern.operators.baselines import (
    AsOf,
    Schedule,
    explode_bins,
    compute_trailing_totals,
)
from loglantern.operators.forwarder import STALE_AFTER_MINUTES
from loglantern.operators.matching import union_all
from loglantern.operators.periods import filter_lookback, filter_until
from loglantern.operators.ranking import top_n_per_group
from loglantern.operators.signals import LABEL_COLUMNS, signal_order, strongest
from loglantern.operators.views import (
    application_errors,
    forwarder_health,
    frontend_telemetry,
    http_requests,
)
from loglantern.schema import EVENT_TIME
from loglantern.settings import FORWARDER, FRONTEND


def aggregate_request_failures(requests: DataFrame, *keys: str) -> DataFrame:
    """Compute ``requests``, ``errors`` and ``error_rate`` per group of a batch or streaming DataFrame."""
    counts = requests.groupBy(*keys).agg(
        F.count("*").alias("requests"), F.count_if(is_failure()).alias("errors")
    )
    return counts.withColumn("error_rate", F.col("errors") / F.col("requests"))


def alert_http_errors(
    logs: DataFrame,
    as_of: AsOf,
    span: timedelta = 10 * MINUTE,
    min_requests: int = 20,
    min_rate: float = 0.1,
) -> DataFrame:
    """Return services that reach both the request count and error rate thresholds."""
    count_exprs = {"requests": F.count("*"), "errors": F.count_if(is_failure())}
    services = compute_trailing_totals(
        http_requests(logs), as_of, span, ["service"], count_exprs
    )
    services = services.withColumn("error_rate", F.col("errors") / F.col("requests"))
    failing_services = services.filter(
        (F.col("requests") >= min_requests) & (F.col("error_rate") >= min_rate)
    )
    return failing_services.orderBy(F.desc("error_rate"), "service")


def alert_frontend_errors(
    logs: DataFrame,
    as_of: AsOf,
    span: timedelta = 10 * MINUTE,
    min_errors: int = 5,
    frontend: str = FRONTEND,
) -> DataFrame:
    """Return pages with at least ``min_errors`` browser errors of the same type."""
    errors = frontend_telemetry(logs, frontend).filter(is_browser_error())
    return _find_frequent_groups(
        errors, as_of, span, ["page", "error_type"], "errors", min_errors
    )


def alert_repeated_signature(
    logs: DataFrame,
    as_of: AsOf,
    span: timedelta = 15 * MINUTE,
    min_occurrences: int = 3,
) -> DataFrame:
    """Return repeated error signatures. No baseline is needed, so this also catches previously unseen errors."""
    errors = application_errors(logs).filter(F.col("error_signature").isNotNull())
    return _find_frequent_groups(
        errors,
        as_of,
        span,
        ["service", "error_type", "error_signature"],
        "occurrences",
        min_occurrences,
    )


def alert_deployment_errors(
    logs: DataFrame, as_of: AsOf, span: timedelta = 30 * MINUTE, min_errors: int = 3
) -> DataFrame:
    """Return service deployments that logged at least ``min_errors`` errors."""
    keys = ["deployment_sha", "service"]
    count_exprs = {"total": F.count("*"), "errors": F.count_if(is_error())}
    deployments = compute_trailing_totals(
        logs.filter(F.col("deployment_sha").isNotNull()), as_of, span, keys, count_exprs
    )
    return deployments.filter(F.col("errors") >= min_errors).orderBy(
        F.desc("errors"), *keys
    )


def alert_forwarder_stale(
    logs: DataFrame,
    as_of: AsOf,
    stale_after_minutes: int = STALE_AFTER_MINUTES,
    forwarder: str = FORWARDER,
) -> DataFrame:
    """Return the forwarder if its latest heartbeat is stale. A forwarder with no heartbeats never triggers an alert.

    For a single timestamp, the full history is scanned only if the last day has no heartbeat.
    """
    heartbeats = forwarder_health(logs, forwarder).filter(is_heartbeat())
    last_seen = F.max(EVENT_TIME).alias("last_seen")
    if isinstance(as_of, Schedule):
        first_tick = F.greatest(ceil_to_bin(), timestamp_literal(as_of.start)).alias(
            "first_tick"
        )
        latest_per_tick = (
            filter_until(heartbeats, as_of.end)
            .groupBy("service", first_tick)
            .agg(last_seen)
        )
        next_tick = F.lead("first_tick").over(
            Window.partitionBy("service").orderBy("first_tick")
        )
        tick_ranges = latest_per_tick.withColumn(
            "last_tick",
            F.coalesce(
                add_duration(next_tick, -BIN_WIDTH), timestamp_literal(as_of.end)
            ),
        )
        latest_heartbeats = explode_bins(
            tick_ranges, "as_of", F.col("first_tick"), F.col("last_tick")
        ).drop("first_tick", "last_tick")
        age_minutes = minutes_between("last_seen", "as_of")
    else:
        recent = filter_lookback(heartbeats, as_of, DAY)
        latest_heartbeats = (
            (filter_until(heartbeats, as_of) if recent.isEmpty() else recent)
            .groupBy("service")
            .agg(last_seen)
        )
        age_minutes = minutes_between("last_seen", timestamp_literal(as_of))
    return latest_heartbeats.withColumn("minutes_since_last_seen", age_minutes).filter(
        age_minutes > stale_after_minutes
    )


def alert_forwarder_failures(
    logs: DataFrame,
    as_of: AsOf,
    span: timedelta = 15 * MINUTE,
    forwarder: str = FORWARDER,
) -> DataFrame:
    """Count forwarder skips, retries and failures by event type and severity. Any occurrence fires the alert."""
    failures = forwarder_health(logs, forwarder).filter(is_forwarding_failure())
    return _find_frequent_groups(
        failures, as_of, span, ["event_type", "severity"], "cnt", 1
    )


def alert_any_signal(signals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-ranked anomaly signals as a catch-all alert."""
    columns = [
        *LABEL_COLUMNS,
        "service",
        "anomaly_score",
        "actual",
        "baseline",
        "sql_view",
    ]
    if "as_of" in signals.columns:
        return top_n_per_group(signals, ["as_of"], signal_order(), limit).select(
            "as_of", *columns
        )
    return strongest(signals, limit).select(*columns)


def alert_states(alerts: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return one row per rule with its firing state, row count and JSON notification payload."""
    counts = union_all(
        df.agg(F.lit(name).alias("alert_name"), F.count("*").alias("row_count"))
        for name, df in alerts.items()
    )
    return _build_alert_states(
        counts.withColumn("evaluated_at", timestamp_literal(as_of))
    )


def compute_scheduled_alert_states(
    alerts: Mapping[str, DataFrame],
    schedule: Schedule,
    intervals: Mapping[str, timedelta],
) -> DataFrame:
    """Compute ``alert_states`` at each tick where a rule is due, i.e. at multiples of its interval since the epoch."""
    count_dfs = []
    end_micros = micros(to_utc(schedule.end) - EPOCH)
    for name, df in alerts.items():
        start_micros = micros(ceil_time(schedule.start, intervals[name]) - EPOCH)
        step_micros = micros(intervals[name])
        ticks = df.sparkSession.range(
            start_micros, end_micros + 1, step_micros, 1
        ).select(F.timestamp_micros("id").alias("as_of"))
        counts = ticks.join(df.groupBy("as_of").count(), "as_of", "left").fillna(
            {"count": 0}
        )
        count_dfs.append(
            counts.toDF("evaluated_at", "row_count").withColumn(
                "alert_name", F.lit(name)
            )
        )
    return _build_alert_states(union_all(count_dfs))


def _find_frequent_groups(
    events: DataFrame,
    as_of: AsOf,
    span: timedelta,
    keys: list[str],
    count_col: str,
    min_count: int,
) -> DataFrame:
    counts = compute_trailing_totals(
        events, as_of, span, keys, {count_col: F.count("*")}
    )
    return counts.filter(F.col(count_col) >= min_count).orderBy(
        F.desc(count_col), *keys
    )


def _build_alert_states(counts: DataFrame) -> DataFrame:
    fired = F.col("row_count") > 0
    # Notification consumers depend on these field names.
    payload = F.struct(
        F.col("alert_name").alias("alertName"),
        F.when(fired, "TRIGGERED").otherwise("OK").alias("alertState"),
        F.lit("ERROR").alias("severity"),
        F.col("alert_name").alias("query"),
        F.col("row_count").alias("value"),
        format_iso_timestamp("evaluated_at").alias("timestamp"),
    )
    columns = ["alert_name", fired.alias("fired"), "row_count", "evaluated_at"]
    return counts.select(*columns, F.to_json(payload).alias("payload"))
