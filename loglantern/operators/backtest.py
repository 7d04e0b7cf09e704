"""Backtest the error-rate detector over the full history to tune its threshold and measure recovery times."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    BIN_WIDTH,
    DAY,
    bin_start,
    micros,
    minutes_between,
)
from loglantern.functions.predicates import all_not_null, is_request
from loglantern.operators.baselines import exceeds, z_score
from loglantern.operators.detectors import (
    filter_keys_by_min_requests,
    failure_rate,
    failure_severity,
)
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.scratch import materialize

ROUTE_KEY = ("service", "route")

# Prevents floating-point error from making a rate appear higher than an equal baseline.
RATE_TOLERANCE = 1e-9


def error_rate_backtest(logs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every bin that would have fired if evaluated at its end, with unrounded metrics.

    The time series is built in one pass over the logs; a sliding window then computes each bin's baseline.
    """
    return _find_firing_bins(_build_high_traffic_series(logs, settings), settings)


def error_rate_recovery(logs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For each firing bin, find when its route returned to that bin's baseline and count the requests until then.

    Only bins with at least ``settings.min_requests`` requests count as a recovery. To avoid a bin-level self-join,
    daily minimum rates identify the first later day with a recovery; only that day and the firing day are searched.
    """
    cumulative_window = Window.partitionBy(*ROUTE_KEY).orderBy("time_bin")
    remaining_counts = {
        f"{count_col}_left": F.sum(count_col).over(Window.partitionBy(*ROUTE_KEY))
        - F.sum(count_col).over(cumulative_window)
        + F.col(count_col)
        for count_col in ("total", "errors")
    }
    series = materialize(
        _build_high_traffic_series(logs, settings).withColumns(
            remaining_counts | {"day": bin_start("time_bin", DAY)}
        )
    )
    daily_bins = series.filter(F.col("total") >= settings.min_requests).groupBy(
        *ROUTE_KEY, "day"
    )
    daily_bins = daily_bins.agg(
        F.sort_array(
            F.collect_list(F.struct("time_bin", "actual", *remaining_counts))
        ).alias("bins")
    )
    daily_min = F.struct("day", F.array_min("bins.actual").alias("low"))
    daily_min_rates = daily_bins.groupBy(*ROUTE_KEY).agg(
        F.collect_list(daily_min).alias("lows")
    )

    firing_bins = _find_firing_bins(series, settings, "day", *remaining_counts).join(
        daily_min_rates, list(ROUTE_KEY)
    )
    recovery_threshold = F.col("baseline") + RATE_TOLERANCE
    recovery_days = F.filter(
        "lows", lambda x: (x["day"] > F.col("day")) & (x["low"] <= recovery_threshold)
    )["day"]
    candidate_days = firing_bins.withColumn(
        "day", F.explode(F.array("day", F.array_min(recovery_days)))
    ).drop("lows")
    recovery_bins = F.filter(
        "bins",
        lambda x: (x["time_bin"] > F.col("time_bin"))
        & (x["actual"] <= recovery_threshold),
    )
    anomaly_cols = ["time_bin", *ROUTE_KEY, "baseline", "actual"]
    by_anomaly = candidate_days.join(daily_bins, [*ROUTE_KEY, "day"]).groupBy(
        *anomaly_cols, *remaining_counts
    )

    def count_until_recovery(count_col: str) -> Column:
        return F.col(f"{count_col}_left") - F.coalesce(
            f"recovery.{count_col}_left", F.lit(0)
        )

    return by_anomaly.agg(F.min(F.get(recovery_bins, 0)).alias("recovery")).select(
        *anomaly_cols,
        F.col("recovery.time_bin").alias("recovered_at"),
        minutes_between("time_bin", "recovery.time_bin")
        .cast("long")
        .alias("minutes_to_recover"),
        count_until_recovery("total").alias("requests"),
        count_until_recovery("errors").alias("failed_requests"),
    )


def threshold_sweep(
    logs: DataFrame,
    thresholds: Sequence[float] = (1.5, 2.0, 3.0, 5.0),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count firing bins, critical bins and affected routes per service and candidate threshold."""
    firing_bins = error_rate_backtest(
        logs, replace(settings, z_threshold=min(thresholds))
    )
    exceeded_thresholds = [
        F.when(exceeds(F.col("anomaly_score"), threshold), float(threshold))
        for threshold in set(thresholds)
    ]
    return (
        firing_bins.withColumn(
            "z_threshold", F.explode(F.array_compact(F.array(*exceeded_thresholds)))
        )
        .groupBy("service", "z_threshold")
        .agg(
            F.count("*").alias("firing_bins"),
            F.count_if(F.col("severity") == "critical").alias("critical_bins"),
            F.count_distinct("route").alias("routes"),
        )
    )


def _build_high_traffic_series(logs: DataFrame, settings: Settings) -> DataFrame:
    requests = logs.filter(is_request() & all_not_null(ROUTE_KEY)).withColumn(
        "time_bin", bin_start()
    )
    return filter_keys_by_min_requests(
        failure_rate(requests, ["time_bin", *ROUTE_KEY]), ROUTE_KEY, settings
    )


def _find_firing_bins(
    series: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy(F.unix_micros("time_bin"))
    baseline_window = route_window.rangeBetween(
        micros(BIN_WIDTH - settings.lookback),
        micros(BIN_WIDTH - settings.detection) - 1,
    )
    bins_with_baseline = series.withColumns(
        {
            "mean": F.avg("actual").over(baseline_window),
            "deviation": F.stddev_samp("actual").over(baseline_window),
        }
    )
    firing_bins = bins_with_baseline.filter(
        (F.col("total") >= settings.min_requests)
        & exceeds(z_score(), settings.z_threshold)
    )
    return firing_bins.select(
        "time_bin",
        *ROUTE_KEY,
        failure_severity(settings).alias("severity"),
        z_score().alias("anomaly_score"),
        F.col("mean").alias("baseline"),
        "actual",
        "total",
        "errors",
        *extra_cols,
    )
