"""Diagnostic evidence for triaging signals, computed from the logs according to each signal's anomaly type."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions import markdown
from loglantern.functions.clock import (
    HOUR,
    MINUTE,
    bin_start,
    to_utc,
    timestamp_literal,
    add_duration,
)
from loglantern.functions.predicates import (
    is_error,
    is_failure,
    is_request,
    has_valid_duration,
)
from loglantern.functions.values import collect_list_by_rank, stack_rows
from loglantern.operators.baselines import exceeds, is_recent, with_baseline, z_score
from loglantern.operators.matching import broadcast_if_small, union_all
from loglantern.operators.percentiles import Grouping, exact_percentiles
from loglantern.operators.periods import (
    between,
    get_time_range,
    filter_lookback,
    filter_until,
)
from loglantern.operators.ranking import top_n_per_group
from loglantern.operators.releases import revision_starts
from loglantern.operators.running_totals import with_prior_totals
from loglantern.operators.scopes import (
    attach,
    distinct_scopes,
    join_to_scopes,
    build_scope_key,
    with_scopes,
)
from loglantern.schema import EVENT_TIME
from loglantern.session import run_concurrently
from loglantern.settings import DEFAULTS
from loglantern.sources.scratch import materialize

LATENCY_TYPE = "HIGH_LATENCY"
DEPLOYMENT_TYPE = "POST_DEPLOYMENT_ERROR"
RECENT_LOOKBACK = 30 * MINUTE
CONTEXT_LOOKBACK = 2 * HOUR


def latency_evidence(
    signals: DataFrame,
    logs: DataFrame,
    as_of: datetime,
    z_threshold: float = DEFAULTS.z_threshold,
) -> DataFrame:
    """Return the 30-minute and two-hour p95, spike start time and running revision for each latency signal."""
    scope_columns = ["route", "error_signature", "deployment_sha"]
    latency_signals = signals.filter(F.col("anomaly_type") == LATENCY_TYPE)
    context_logs = filter_lookback(logs, as_of, CONTEXT_LOOKBACK).withColumns(
        {"time_bin": bin_start(), "fresh": _is_recent(as_of)}
    )
    scopes = distinct_scopes(latency_signals, scope_columns)
    period = F.col("period")

    def explode_periods(cells: DataFrame) -> DataFrame:
        """Assign each duration to its own bin, the two-hour period and, if recent, the 30-minute period."""
        periods = F.expr(
            "explode(if(fresh, array('bin', '2h', '30m'), array('bin', '2h')))"
        )
        exploded = join_to_scopes(cells, scopes).withColumn("period", periods)
        return exploded.withColumn(
            "time_bin", F.when(period == "bin", F.col("time_bin"))
        )

    grouping = Grouping(
        ["scope", "period", "time_bin"],
        ["service", *scope_columns, "time_bin", "fresh"],
        explode_periods,
    )
    latency = exact_percentiles(
        context_logs.filter(is_request() & has_valid_duration()),
        grouping,
        "duration_ms",
        {"actual": 0.95},
    )

    is_spike = is_recent(RECENT_LOOKBACK) & exceeds(z_score(), z_threshold)
    aggregations = [
        F.max(F.when(period == span, F.col(column))).alias(f"{name}_{span}")
        for span in ("30m", "2h")
        for name, column in (("requests", "value_count"), ("p95", "actual"))
    ]
    scope_stats = (
        with_baseline(
            latency.withColumn("as_of", timestamp_literal(as_of)),
            ["scope"],
            RECENT_LOOKBACK,
        )
        .groupBy("scope")
        .agg(
            *aggregations,
            F.min(F.when(is_spike, F.col("time_bin"))).alias("spike_start"),
        )
    )
    evidence = attach(latency_signals, scope_stats, scope_columns).join(
        _get_running_revisions(context_logs), "service", "left"
    )
    columns = [
        "requests_30m",
        "p95_30m",
        "requests_2h",
        "p95_2h",
        "spike_start",
        "running_sha",
    ]
    return evidence.select("signal_id", *columns).fillna(
        0, ["requests_30m", "requests_2h"]
    )


def deployment_evidence(
    signals: DataFrame, logs: DataFrame, as_of: datetime, limit: int = 5
) -> DataFrame:
    """Compare failures since the deployment with the two hours before it, for each post-deployment signal."""
    scope_columns = ["route", "deployment_sha"]
    deployment_signals = signals.filter(
        F.col("anomaly_type") == DEPLOYMENT_TYPE
    ).select("signal_id", "service", *scope_columns)
    starts = with_scopes(revision_starts(filter_until(logs, as_of)), ["deployment_sha"])
    latest_start = starts.groupBy("scope").agg(
        F.max("deployed_at").alias("deployed_at")
    )
    scopes = (
        deployment_signals.select(build_scope_key(scope_columns))
        .distinct()
        .select("scope.*")
    )
    releases = materialize(attach(scopes, latest_start, ["deployment_sha"], "inner"))

    earliest_deployment, _ = get_time_range(releases, "deployed_at")
    requests = between(
        logs, (earliest_deployment or to_utc(as_of)) - CONTEXT_LOOKBACK, as_of
    ).filter(is_request())
    deployment_times = broadcast_if_small(
        releases.select(build_scope_key(scope_columns), "deployed_at")
    )
    post_release_requests = (
        with_scopes(requests, scope_columns)
        .join(deployment_times, "scope")
        .filter(F.col(EVENT_TIME) >= F.col("deployed_at"))
    )
    by_signature = post_release_requests.groupBy(
        "scope", F.when(is_failure(), F.col("error_signature")).alias("signature")
    )
    signature_counts = materialize(
        by_signature.agg(
            F.count("*").alias("requests"), F.count_if(is_failure()).alias("failures")
        )
    )
    post_release_stats = signature_counts.groupBy("scope").agg(
        F.sum("requests").alias("requests_after"),
        (F.sum("failures") / F.sum("requests")).alias("rate_after"),
    )
    scope_stats = (
        _count_pre_release_requests(releases, requests, build_scope_key(scope_columns))
        .join(post_release_stats, "scope", "left")
        .join(
            _collect_top_values(
                signature_counts, "signature", "failures", limit, "top_signatures"
            ),
            "scope",
            "left",
        )
    )
    columns = [
        "deployed_at",
        "requests_before",
        "rate_before",
        "requests_after",
        "rate_after",
    ]
    evidence = attach(deployment_signals, scope_stats, scope_columns).select(
        "signal_id", *columns, _coalesce_to_empty_array("top_signatures")
    )
    return evidence.fillna(0, ["requests_before", "requests_after"])


def error_evidence(
    signals: DataFrame, logs: DataFrame, as_of: datetime, limit: int = 5
) -> DataFrame:
    """Return the top signatures and routes, and the 30-minute and two-hour error rates, per signal.

    Applies to all signals except latency and post-deployment signals.
    """
    traffic_scope_columns = ["route", "deployment_sha"]
    error_scope_columns = [*traffic_scope_columns, "error_signature"]
    anomaly_type = F.col("anomaly_type")
    error_signals = signals.filter(
        anomaly_type.isNull() | ~anomaly_type.isin(LATENCY_TYPE, DEPLOYMENT_TYPE)
    )
    context_logs = filter_lookback(logs, as_of, CONTEXT_LOOKBACK)

    def count_scoped_events(df: DataFrame, scope_columns: list[str]) -> DataFrame:
        grouped = df.groupBy("service", *scope_columns)
        counts = grouped.agg(
            F.count_if(_is_recent(as_of)).alias("fresh"), F.count("*").alias("all")
        )
        return join_to_scopes(counts, distinct_scopes(error_signals, scope_columns))

    def sum_by_scope(counts: DataFrame, prefix: str) -> DataFrame:
        return counts.groupBy("scope").agg(
            F.sum("fresh").alias(f"{prefix}_30m"), F.sum("all").alias(f"{prefix}_2h")
        )

    error_counts = materialize(
        count_scoped_events(context_logs.filter(is_error()), error_scope_columns)
    )
    recent_errors = error_counts.filter(F.col("fresh") > 0)
    scope_stats = (
        sum_by_scope(error_counts, "errors")
        .join(
            recent_errors.groupBy("scope").agg(
                F.count_distinct("route").alias("route_count")
            ),
            "scope",
            "left",
        )
        .join(
            _collect_top_values(recent_errors, "route", "fresh", limit, "top_routes"),
            "scope",
            "left",
        )
        .join(
            _collect_top_values(
                recent_errors, "error_signature", "fresh", limit, "top_signatures"
            ),
            "scope",
            "left",
        )
    )
    with_traffic = attach(
        error_signals,
        sum_by_scope(count_scoped_events(context_logs, traffic_scope_columns), "total"),
        traffic_scope_columns,
    )
    evidence = attach(with_traffic, scope_stats, error_scope_columns)
    return evidence.fillna(
        0, ["total_30m", "errors_30m", "errors_2h", "route_count"]
    ).select(
        "signal_id",
        "total_30m",
        "errors_30m",
        F.try_divide("errors_30m", "total_30m").alias("error_rate_30m"),
        F.try_divide("errors_2h", "total_2h").alias("error_rate_2h"),
        "route_count",
        _coalesce_to_empty_array("top_routes"),
        _coalesce_to_empty_array("top_signatures"),
    )


def diagnosis_text(signals: DataFrame, logs: DataFrame, as_of: datetime) -> DataFrame:
    """Render each signal's evidence as a Markdown list in the ``diagnosis`` column."""

    def format_evidence(evidence: DataFrame) -> DataFrame:
        bullets = (
            markdown.format_bullet(field.name, markdown.format_column(field))
            for field in evidence.drop("signal_id").schema
        )
        return evidence.select(
            "signal_id", F.concat_ws("\n", *bullets).alias("diagnosis")
        )

    analyses = [
        partial(evidence_fn, signals, logs, as_of)
        for evidence_fn in (latency_evidence, deployment_evidence, error_evidence)
    ]
    return union_all(
        map(format_evidence, run_concurrently(logs.sparkSession, analyses))
    )


def _is_recent(as_of: datetime) -> Column:
    return F.col(EVENT_TIME) >= timestamp_literal(to_utc(as_of) - RECENT_LOOKBACK)


def _get_running_revisions(logs: DataFrame) -> DataFrame:
    logs_with_sha = logs.filter(F.col("deployment_sha").isNotNull())
    last_seen = logs_with_sha.groupBy("service", "deployment_sha").agg(
        F.max(EVENT_TIME).alias("last_seen")
    )
    latest_sha = F.max(F.struct("last_seen", "deployment_sha"))["deployment_sha"]
    return last_seen.groupBy("service").agg(latest_sha.alias("running_sha"))


def _count_pre_release_requests(
    releases: DataFrame, requests: DataFrame, release_scope: Column
) -> DataFrame:
    """Count requests across all revisions in the two hours before each release by subtracting running totals."""
    events = join_to_scopes(requests, distinct_scopes(releases, ["route"])).select(
        F.col("scope").alias("route_scope"),
        F.col(EVENT_TIME).alias("time"),
        F.lit(1).alias("requests"),
        is_failure().cast("int").alias("failures"),
    )
    boundaries = stack_rows(
        [
            (add_duration("deployed_at", -CONTEXT_LOOKBACK), F.lit(-1)),
            (F.col("deployed_at"), F.lit(1)),
        ]
    )
    route_scope = build_scope_key(["route"]).alias("route_scope")
    query_points = releases.select(
        release_scope, route_scope, "deployed_at", boundaries.alias("time", "sign")
    )
    running_totals = with_prior_totals(
        events, query_points, "route_scope", ["requests", "failures"]
    )
    total, failures = (
        F.sum(F.col("sign") * F.col(measure)) for measure in ("requests", "failures")
    )
    return running_totals.groupBy("scope", "deployed_at").agg(
        total.alias("requests_before"),
        F.try_divide(failures, total).alias("rate_before"),
    )


def _collect_top_values(
    counts: DataFrame,
    value_column: str,
    count_column: str,
    limit: int,
    output_column: str,
) -> DataFrame:
    """Collect the top non-null values of ``value_column`` per scope, ranked by the sum of ``count_column``."""
    value_counts = (
        counts.filter(F.col(value_column).isNotNull())
        .groupBy("scope", value_column)
        .agg(F.sum(count_column).alias(count_column))
    )
    top_values = top_n_per_group(
        value_counts, ["scope"], [F.desc(count_column), value_column], limit
    )
    return top_values.groupBy("scope").agg(
        collect_list_by_rank("rank", F.col(value_column)).alias(output_column)
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array()).alias(column)
