"""Six z-score anomaly detectors.

Each takes a timestamp or a ``Schedule`` as ``as_of`` and returns the anomalous bins, with the evaluation
time in the ``as_of`` column. They accept raw logs or, except for the latency detector, the much smaller
output of ``preaggregate_logs``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import timestamp_literal, add_duration, minutes_between
from loglantern.functions.predicates import (
    all_not_null,
    is_deployment,
    is_error,
    is_failure,
    is_forwarding_failure,
    is_heartbeat,
    is_request,
    has_valid_duration,
)
from loglantern.functions.values import round_half_up, get_row_weight
from loglantern.operators.baselines import (
    AsOf,
    aggregate_by_bin,
    exceeds,
    fill_gaps,
    is_recent,
    get_recent_bins,
    with_baseline,
    z_score,
)
from loglantern.operators.matching import materialize_lookup
from loglantern.operators.percentiles import exact_percentiles
from loglantern.schema import EVENT_TIME
from loglantern.settings import DEFAULTS, Settings


def http_error_rate_anomalies(
    logs: DataFrame, as_of: AsOf, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect routes whose request failure rate is significantly above their baseline."""
    keys = ["service", "route"]
    spikes = _detect_failure_spikes(
        logs, as_of, keys, settings.lookback, settings.detection, settings
    )
    return _format_anomalies(
        spikes, keys, failure_severity(settings), digits=4, extras=["total", "errors"]
    )


def route_latency_anomalies(
    logs: DataFrame, as_of: AsOf, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect routes whose p95 latency is both high and significantly above their baseline.

    Percentiles are the expensive part of detection, so baselines are computed only for currently slow routes.
    """
    keys = ["service", "route"]
    timed_requests = logs.filter(
        is_request() & has_valid_duration() & all_not_null(keys)
    )
    candidate_routes = materialize_lookup(
        _find_high_latency_candidates(timed_requests, as_of, keys, settings)
    )
    candidate_requests = timed_requests.join(candidate_routes, keys, "left_semi")
    series = get_recent_bins(
        candidate_requests,
        as_of,
        settings.lookback,
        settings.detection,
        keys,
        _compute_p95_latency,
    )
    spikes = _apply_score_threshold(series, z_score(), settings)
    slow_bins = spikes.filter(
        (F.col("total") >= settings.min_requests)
        & (F.col("actual") >= settings.min_latency_ms)
    )
    severity = F.when(
        F.col("actual") >= settings.critical_latency_ms, "critical"
    ).otherwise("warning")
    return _format_anomalies(slow_bins, keys, severity, digits=2, extras=["total"])


def signature_spike_anomalies(
    logs: DataFrame, as_of: AsOf, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect error signatures whose count on a route is significantly above their cross-route baseline.

    A signature can span any number of routes, so its baseline is aggregated across routes and then joined back.
    """
    signature_keys = ["service", "error_type", "error_signature"]
    keys = ["service", "route", "error_type", "error_signature"]
    errors = logs.filter(is_error() & all_not_null(signature_keys))

    baselines = _compute_cross_route_baselines(errors, as_of, signature_keys, settings)
    recent_bins = aggregate_by_bin(
        errors, as_of, min(settings.detection, settings.lookback), keys, _count_events
    )
    candidate_bins = recent_bins.filter(F.col("actual") >= settings.min_occurrences)

    spikes = _apply_score_threshold(
        candidate_bins.join(baselines, ["as_of", "time_bin", *signature_keys]),
        z_score(),
        settings,
    )
    severity = F.when(
        F.col("actual") >= settings.critical_errors, "critical"
    ).otherwise("error")
    return _format_anomalies(spikes, keys, severity, digits=2)


def forwarder_freshness_anomalies(
    logs: DataFrame, as_of: AsOf, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect bins with unusually few heartbeats. For empty bins, see ``forwarder_gap_filled_series``."""
    heartbeats = _filter_heartbeats(logs, settings)
    series = get_recent_bins(
        heartbeats,
        as_of,
        settings.lookback,
        settings.detection,
        ["service"],
        _count_events,
    )
    with_last_seen = series.withColumn(
        "last_seen", F.max("latest").over(Window.partitionBy("as_of", "service"))
    )
    drops = _apply_score_threshold(with_last_seen, -z_score(), settings)
    minutes_since_last_seen = minutes_between("last_seen", "as_of").alias(
        "minutes_since_last_seen"
    )
    return _format_anomalies(
        drops,
        ["service"],
        F.lit("warning"),
        digits=2,
        extras=["last_seen", minutes_since_last_seen],
    )


def forwarder_failure_anomalies(
    logs: DataFrame, as_of: AsOf, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spikes in forwarder skips, retries and failures, per event type."""
    keys = ["service", "event_type"]
    failures = logs.filter(
        (F.col("service") == settings.forwarder)
        & is_forwarding_failure()
        & all_not_null(keys)
    )
    series = get_recent_bins(
        failures, as_of, settings.lookback, settings.detection, keys, _count_events
    )
    spikes = _apply_score_threshold(series, z_score(), settings)
    severity = F.when(
        F.col("actual") >= settings.grave_forwarder_failures, "error"
    ).otherwise("warning")
    return _format_anomalies(spikes, keys, severity, digits=2)


def post_deployment_anomalies(
    logs: DataFrame, as_of: AsOf, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spikes in a service's failure rate, with one row per revision deployed shortly before each spike.

    A service has only a few recent bins, so the join produces at most a few rows per deployment.
    """
    lookback = settings.deployment_lookback
    revision_keys = ["service", "deployment_sha"]
    spikes = _detect_failure_spikes(
        logs, as_of, ["service"], lookback, settings.deployment_detection, settings
    )
    deployment_bins = aggregate_by_bin(
        logs.filter(is_deployment() & all_not_null(revision_keys)),
        as_of,
        lookback,
        revision_keys,
        _count_events,
    )
    releases = deployment_bins.groupBy("as_of", *revision_keys).agg(
        F.min("earliest").alias("deployed_at")
    )

    in_deployment_window = F.col("time_bin").between(
        F.col("deployed_at"), add_duration("deployed_at", settings.deployment_reach)
    )
    deployment_spikes = spikes.join(releases, ["as_of", "service"]).filter(
        in_deployment_window
    )
    keys = [*revision_keys, "deployed_at"]
    return _format_anomalies(
        deployment_spikes,
        keys,
        failure_severity(settings),
        digits=4,
        extras=["total", "errors"],
    )


def forwarder_gap_filled_series(
    logs: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count heartbeats per bin, zero-filling empty bins so that a total outage also counts as a drop."""
    heartbeats = aggregate_by_bin(
        _filter_heartbeats(logs, settings),
        as_of,
        settings.lookback,
        ["service"],
        _count_events,
    )
    filled = fill_gaps(heartbeats, ["service"], "actual", as_of)
    series = with_baseline(
        filled.withColumn("as_of", timestamp_literal(as_of)),
        ["service"],
        settings.detection,
    )
    drop_score = -z_score()
    is_outage = (F.col("actual") == 0) & (F.col("mean") >= 1)
    is_drop = is_recent(settings.detection) & (
        exceeds(drop_score, settings.z_threshold) | is_outage
    )
    return series.select(
        "time_bin",
        F.col("actual").alias("event_count"),
        F.coalesce(is_drop, F.lit(False)).alias("is_drop"),
        F.when(is_drop, round_half_up(drop_score, 3)).alias("anomaly_score"),
    )


def failure_rate(requests: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the request count (``total``), failure count (``errors``) and failure rate (``actual``) per group."""
    weight = get_row_weight(requests)
    failure_weight = F.when(is_failure(), weight).otherwise(0)
    counts = requests.groupBy(*keys).agg(
        F.sum(weight).alias("total"), F.sum(failure_weight).alias("errors")
    )
    return counts.withColumn("actual", F.col("errors") / F.col("total"))


def filter_keys_by_min_requests(
    series: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Filter a ``failure_rate`` series to keys that reach ``min_requests`` in any bin. Most routes never do."""
    peak_requests = F.max("total").over(Window.partitionBy(*keys))
    return (
        series.withColumn("peak", peak_requests)
        .filter(f"peak >= {settings.min_requests}")
        .drop("peak")
    )


def failure_severity(settings: Settings) -> Column:
    """Return the severity of an anomalous ``failure_rate`` bin."""
    is_critical = (F.col("actual") >= settings.critical_rate) | (
        F.col("errors") >= settings.critical_errors
    )
    return F.when(is_critical, "critical").otherwise("error")


def _count_events(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.sum(get_row_weight(events)).alias("actual"),
        F.min(EVENT_TIME).alias("earliest"),
        F.max(EVENT_TIME).alias("latest"),
    )


def _compute_p95_latency(requests: DataFrame, keys: list[str]) -> DataFrame:
    return exact_percentiles(
        requests, keys, "duration_ms", {"actual": 0.95}
    ).withColumnRenamed("value_count", "total")


def _find_high_latency_candidates(
    requests: DataFrame, as_of: AsOf, keys: list[str], settings: Settings
) -> DataFrame:
    """Return keys with a recent bin that has enough requests and whose p95 could reach the latency threshold.

    Reaching the threshold requires about one in twenty requests to be slow.
    """

    def count_slow_requests(df: DataFrame, bin_keys: list[str]) -> DataFrame:
        slow_weight = F.when(
            F.col("duration_ms") >= settings.min_latency_ms, get_row_weight(df)
        )
        return df.groupBy(*bin_keys).agg(
            F.sum(get_row_weight(df)).alias("total"), F.sum(slow_weight).alias("slow")
        )

    recent_bins = aggregate_by_bin(
        requests,
        as_of,
        min(settings.detection, settings.lookback),
        keys,
        count_slow_requests,
    )
    return (
        recent_bins.filter(
            f"total >= {settings.min_requests} AND 20 * slow >= total - 1"
        )
        .select(*keys)
        .distinct()
    )


def _compute_cross_route_baselines(
    events: DataFrame, as_of: AsOf, keys: list[str], settings: Settings
) -> DataFrame:
    """For each key and recent bin, compute the ``mean`` and ``deviation`` of earlier counts per route and bin.

    The sums are exact integer-valued decimals, which avoids catastrophic cancellation in the variance.
    """

    def aggregate_across_routes(df: DataFrame, bin_keys: list[str]) -> DataFrame:
        count = F.col("actual").cast("decimal(19, 0)")
        sums = (
            F.count("*").alias("routes"),
            F.sum(count).alias("events"),
            F.sum(count * count).alias("squares"),
        )
        return _count_events(df, [*bin_keys, "route"]).groupBy(*bin_keys).agg(*sums)

    aggregations = {
        "n": (F.sum, "routes"),
        "all_events": (F.sum, "events"),
        "all_squares": (F.sum, "squares"),
    }
    pooled_stats = get_recent_bins(
        events,
        as_of,
        settings.lookback,
        settings.detection,
        keys,
        aggregate_across_routes,
        aggregations,
    )
    mean = F.expr("double(all_events) / n")
    variance = F.expr(
        "try_divide(double(n * all_squares - all_events * all_events) / n, n - 1)"
    )
    return pooled_stats.select(
        "as_of",
        "time_bin",
        *keys,
        mean.alias("mean"),
        F.sqrt(variance).alias("deviation"),
    )


def _filter_heartbeats(logs: DataFrame, settings: Settings) -> DataFrame:
    return logs.filter((F.col("service") == settings.forwarder) & is_heartbeat())


def _detect_failure_spikes(
    logs: DataFrame,
    as_of: AsOf,
    keys: list[str],
    lookback: timedelta,
    detection_window: timedelta,
    settings: Settings,
) -> DataFrame:
    def compute_failure_rates(requests: DataFrame, bin_keys: list[str]) -> DataFrame:
        return filter_keys_by_min_requests(
            failure_rate(requests, bin_keys), keys, settings
        )

    series = get_recent_bins(
        logs.filter(is_request() & all_not_null(keys)),
        as_of,
        lookback,
        detection_window,
        keys,
        compute_failure_rates,
    )
    spikes = _apply_score_threshold(series, z_score(), settings)
    return spikes.filter(F.col("total") >= settings.min_requests)


def _apply_score_threshold(
    recent_bins: DataFrame, score: Column, settings: Settings
) -> DataFrame:
    return recent_bins.withColumn("score", score).filter(
        exceeds(F.col("score"), settings.z_threshold)
    )


def _format_anomalies(
    anomalies: DataFrame,
    keys: list[str],
    severity: Column,
    digits: int,
    extras: Sequence[Column | str] = (),
) -> DataFrame:
    return anomalies.select(
        "as_of",
        "time_bin",
        *keys,
        severity.alias("severity"),
        round_half_up("score", 3).alias("anomaly_score"),
        round_half_up("mean", digits).alias("baseline"),
        round_half_up(F.col("actual").cast("double"), digits).alias("actual"),
        *extras,
    )
