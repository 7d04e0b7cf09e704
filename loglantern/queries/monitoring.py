"""Data profiling and drift detection queries over a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.operators import column_profiles, distribution_drift, drift, profiles
from loglantern.operators.matching import union_all
from loglantern.operators.ranking import filter_latest_bins
from loglantern.operators.slicing import PROFILE_KEYS, Slicing
from loglantern.plans.monitor import refresh_monitor, update_profile
from loglantern.sources.scratch import materialize
from loglantern.sources.snapshot import (
    SNAPSHOT_TIME,
    read_logs,
    read_table,
    stream_table,
)
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.ingestion import ingest_logs

# Example custom profile metrics, defined as SQL aggregate expressions.
DELIVERY_METRICS = {
    "late_row_rate": "count_if(unix_micros(ingest_timestamp) - unix_micros(source_timestamp) > 300e6) / count(*)",
    "http_4xx_rate": "count_if(status_code BETWEEN 400 AND 499) / count(*)",
    "max_duration_ms": "max(duration_ms)",
}


def monitor_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log profile and drift tables, and return the profile."""
    return refresh_monitor(read_logs(spark, data_dir), Warehouse.scratch(spark))


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the logs, ingest the exported log lines, and update only the affected windows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.logs.append(read_logs(spark, data_dir))
    update_profile(warehouse)
    ingest_logs(stream_table(spark, data_dir, "log_lines"), warehouse)
    return update_profile(warehouse)


def custom_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the logs with custom metrics: late-arrival rate, 4xx rate and maximum request duration."""
    return profiles.profile_windows(
        read_logs(spark, data_dir), metrics=[], custom_metrics=DELIVERY_METRICS
    )


def custom_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window-over-window drift for the custom profile's four metrics and baseline drift for its two rates."""
    rate_metrics = {
        "late_rate": DELIVERY_METRICS["late_row_rate"],
        "http_4xx_rate": DELIVERY_METRICS["http_4xx_rate"],
    }
    metrics = rate_metrics | {"max_duration_ms": DELIVERY_METRICS["max_duration_ms"]}
    profile = materialize(
        profiles.profile_windows(
            read_logs(spark, data_dir), metrics=[], custom_metrics=metrics
        )
    )
    baseline = read_table(spark, data_dir, "baseline_logs")
    comparisons = {
        "CONSECUTIVE": drift.metric_drift(profile, metrics=["num_rows", *metrics]),
        "BASELINE": drift.baseline_metric_drift(
            profile, baseline, metrics=[], custom_metrics=rate_metrics
        ),
    }
    combined_drift = union_all(
        df.withColumn("comparison", F.lit(name)) for name, df in comparisons.items()
    )
    drift_columns = [
        "metric_value",
        "baseline_metric_value",
        "delta",
        "delta_pct",
        "drift_type",
    ]
    return combined_drift.select(
        *PROFILE_KEYS, "column_name", "comparison", *drift_columns
    )


def service_error_profile(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest per-service error rates."""
    logs = filter_latest_bins(read_logs(spark, data_dir), limit)
    service_slicing = Slicing(slices=("service",), overall=False)
    return profiles.service_error_profile(
        profiles.profile_windows(logs, service_slicing, ["error_rate"]), limit
    )


def profile_column_completeness(
    spark: SparkSession, data_dir: str, window: str = "1 day"
) -> DataFrame:
    """Compute the null count and percentage of each column, per window and slice."""
    profile = column_profiles.profile_column_completeness(
        read_logs(spark, data_dir), Slicing((window,))
    )
    return profile.drop("granularity")


def profile_frequent_values(
    spark: SparkSession, data_dir: str, window: str = "1 day"
) -> DataFrame:
    """Return the five most frequent values of each categorical column, per window and slice."""
    profile = column_profiles.profile_frequent_values(
        read_logs(spark, data_dir), Slicing((window,))
    )
    return profile.drop("granularity")


def exact_column_cardinality(
    spark: SparkSession, data_dir: str, window: str = "1 day"
) -> DataFrame:
    """Compute the exact distinct count of each categorical column, per window and slice."""
    profile = column_profiles.exact_column_cardinality(
        read_logs(spark, data_dir), Slicing((window,))
    )
    return profile.drop("granularity")


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, window: str = "1 day"
) -> DataFrame:
    """Estimate distinct counts of routes, error signatures, deployment SHAs and IDs, per window and slice."""
    profile = column_profiles.approx_column_cardinality(
        read_logs(spark, data_dir), Slicing((window,))
    )
    return profile.drop("granularity")


def profile_snapshot(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return column completeness metrics for the latest five-minute windows."""
    logs = filter_latest_bins(read_logs(spark, data_dir), limit)
    completeness = column_profiles.profile_column_completeness(
        logs, Slicing(("5 minutes",))
    )
    return column_profiles.profile_snapshot(completeness, limit)


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for duration and status code, per window and slice."""
    return column_profiles.profile_numeric_columns(read_logs(spark, data_dir))


def approx_profile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily tail latency percentiles per slice."""
    return column_profiles.approx_profile_percentiles(read_logs(spark, data_dir))


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's error rates and tail latency with the previous window."""
    return drift.metric_drift(
        profiles.profile_windows(
            read_logs(spark, data_dir), metrics=drift.DRIFT_METRICS
        )
    )


def baseline_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's error rates and tail latency with the baseline logs."""
    profile = profiles.profile_windows(
        read_logs(spark, data_dir), metrics=drift.DRIFT_METRICS
    )
    return drift.baseline_metric_drift(
        profile, read_table(spark, data_dir, "baseline_logs")
    )


def detected_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest changes flagged as drift across all monitored metrics."""
    return drift.detected_drift(metric_drift(spark, data_dir))


def recent_error_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest window-over-window error rate deltas."""
    profile = profiles.profile_windows(
        read_logs(spark, data_dir), metrics=["error_rate"]
    )
    return drift.recent_error_rate_drift(
        drift.metric_drift(profile, metrics=["error_rate"])
    )


def error_rate_drift_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the error rate and its window-over-window delta for the last 24 hours."""
    return drift.error_rate_drift_series(read_logs(spark, data_dir), as_of)


def numeric_distribution_drift(
    spark: SparkSession, data_dir: str, window: str = "1 day"
) -> DataFrame:
    """Run Kolmogorov-Smirnov tests on durations and status codes against the baseline logs."""
    logs = read_logs(spark, data_dir)
    baseline = read_table(spark, data_dir, "baseline_logs")
    return distribution_drift.numeric_distribution_drift(
        logs, baseline, Slicing((window,))
    ).drop("granularity")


def category_distribution_drift(
    spark: SparkSession, data_dir: str, window: str = "1 day"
) -> DataFrame:
    """Run chi-square tests on event types, severities, methods and error types against the baseline logs."""
    logs = read_logs(spark, data_dir)
    baseline = read_table(spark, data_dir, "baseline_logs")
    return distribution_drift.category_distribution_drift(
        logs, baseline, Slicing((window,))
    ).drop("granularity")
