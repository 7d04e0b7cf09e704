"""Drift detection for profile metrics, relative to the preceding window or a baseline."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    ceil_time,
    floor_time,
    to_utc,
    timestamp_literal,
    ceil_to_bin,
    add_duration,
)
from loglantern.functions.predicates import is_error
from loglantern.functions.values import stack_rows
from loglantern.operators.baselines import Schedule, explode_bins
from loglantern.operators.matching import join_groups
from loglantern.operators.periods import between, filter_recent_windows
from loglantern.operators.profiles import profile_windows
from loglantern.operators.ranking import get_latest_windows
from loglantern.operators.slicing import (
    DEFAULT_SLICING,
    PROFILE_KEYS,
    SLICE_KEYS,
    Slicing,
)

DRIFT_METRICS = ("error_rate", "http_5xx_rate", "p95_duration_ms")
DRIFT_PERCENT = 50.0
SERIES_KEYS = ("granularity", *SLICE_KEYS)


def metric_drift(
    profile: DataFrame,
    slicing: Slicing = DEFAULT_SLICING,
    metrics: Sequence[str] = DRIFT_METRICS,
    drift_percent: float = DRIFT_PERCENT,
) -> DataFrame:
    """Return one drift row per metric and window whose slice also has rows in the immediately preceding window.

    A profile with an ``as_of`` column holds one snapshot per evaluation time; windows are compared within a snapshot.
    """
    series_keys = [*SERIES_KEYS, *{"as_of"}.intersection(profile.columns)]
    window_spec = Window.partitionBy(*series_keys).orderBy("window_start_time")
    lag_columns = {
        f"earlier_{name}": F.lag(name).over(window_spec)
        for name in ["window_start_time", *metrics]
    }
    preceding_start = F.coalesce(
        *(
            F.when(
                F.col("granularity") == granularity,
                add_duration("window_start_time", -width),
            )
            for granularity, width in slicing.widths.items()
        )
    )
    window_pairs = profile.withColumns(lag_columns).filter(
        F.col("earlier_window_start_time") == preceding_start
    )
    return _compute_metric_changes(window_pairs, metrics, "CONSECUTIVE", drift_percent)


def baseline_metric_drift(
    profile: DataFrame,
    baseline_logs: DataFrame,
    slicing: Slicing = DEFAULT_SLICING,
    metrics: Sequence[str] = DRIFT_METRICS,
    drift_percent: float = DRIFT_PERCENT,
    custom_metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one drift row per built-in or custom metric and window whose slice occurs in a stable baseline period."""
    baseline = profile_windows(
        baseline_logs, slicing.over_all_time(), metrics, custom_metrics
    )
    metrics = [*metrics, *(custom_metrics or ())]
    baseline_metrics = baseline.select(
        *SLICE_KEYS, *(F.col(name).alias(f"earlier_{name}") for name in metrics)
    )
    return _compute_metric_changes(
        join_groups(profile, baseline_metrics, SLICE_KEYS),
        metrics,
        "BASELINE",
        drift_percent,
    )


def recent_drift(
    logs: DataFrame,
    as_of: datetime,
    span: timedelta,
    slicing: Slicing = DEFAULT_SLICING,
    metrics: Sequence[str] = DRIFT_METRICS,
) -> DataFrame:
    """Compute ``metric_drift`` for windows that start in the last ``span``, reading only the required logs."""
    start = end = as_of = to_utc(as_of)
    for width in slicing.widths.values():
        first_start = ceil_time(as_of - span, width)
        last_start = floor_time(as_of, width)
        if first_start <= last_start:
            start = min(start, first_start - width)
            end = max(end, last_start + width - MICROSECOND)
    profile = profile_windows(between(logs, start, end), slicing, metrics)
    return filter_recent_windows(metric_drift(profile, slicing, metrics), as_of, span)


def select_error_rate_drift(drift: DataFrame) -> DataFrame:
    """Select the error rate rows of a drift table, naming the value and delta columns after the metric."""
    return drift.filter(F.col("column_name") == "error_rate").select(
        *PROFILE_KEYS,
        F.col("metric_value").alias("error_rate"),
        F.col("delta").alias("error_rate_delta"),
        "drift_type",
    )


def recent_error_rate_drift(drift: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest error rate changes, whether or not they are flagged as drift."""
    return get_latest_windows(select_error_rate_drift(drift), SERIES_KEYS, limit)


def detected_drift(drift: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest changes flagged as drift, across all metrics."""
    drifted = drift.filter(F.col("drift_type").isNotNull()).drop("delta")
    return get_latest_windows(drifted, [*SERIES_KEYS, "column_name"], limit)


def error_rate_drift_series(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY
) -> DataFrame:
    """Return each recent window's error rate and its change from the preceding window, oldest first."""
    changes = select_error_rate_drift(
        recent_drift(logs, as_of, span, metrics=["error_rate"])
    )
    return changes.orderBy("window_start_time", *SERIES_KEYS)


def alert_error_rate_drift(
    logs: DataFrame, as_of: datetime, span: timedelta = 2 * HOUR
) -> DataFrame:
    """Return recent windows whose error rate drifted."""
    changes = select_error_rate_drift(
        recent_drift(logs, as_of, span, metrics=["error_rate"])
    )
    return changes.filter(F.col("drift_type").isNotNull())


def scheduled_error_rate_drift(
    logs: DataFrame,
    schedule: Schedule,
    interval: timedelta,
    span: timedelta = 2 * HOUR,
    slicing: Slicing = DEFAULT_SLICING,
) -> DataFrame:
    """Return recent windows with drift at each ``as_of`` multiple of ``interval``, using only rows up to that time.

    Logs are counted once, by cell and by the first evaluation time that includes them; only the counts are replicated.
    """
    first_as_of = ceil_time(schedule.start, interval)
    end = timestamp_literal(schedule.end)
    scan_start = min(
        ceil_time(first_as_of - span, width) - width
        for width in slicing.widths.values()
    )
    visible_from = F.greatest(
        ceil_to_bin(slicing.time_column, interval), timestamp_literal(first_as_of)
    ).alias("seen_from")
    cells = slicing.with_cells(between(logs, scan_start, schedule.end)).groupBy(
        *slicing.cell_keys, visible_from
    )
    counts = slicing.spread(
        cells.agg(F.count("*").alias("rows"), F.count_if(is_error()).alias("errors"))
    )

    # A window is needed as long as either it or the following window is recent.
    last_as_of = F.least(end, add_duration(slicing.window_end(), span))
    snapshots = explode_bins(
        counts, "as_of", F.col("seen_from"), last_as_of, interval
    ).groupBy("as_of", *slicing.keys)
    drift = metric_drift(
        snapshots.agg((F.sum("errors") / F.sum("rows")).alias("error_rate")),
        slicing,
        ["error_rate"],
    )
    return drift.filter(
        F.col("drift_type").isNotNull()
        & (F.col("window_start_time") >= add_duration("as_of", -span))
    )


def alert_any_drift(
    logs: DataFrame, as_of: datetime, span: timedelta = 2 * HOUR
) -> DataFrame:
    """Return recent windows in which any monitored metric drifted."""
    drifted = recent_drift(logs, as_of, span).filter(F.col("drift_type").isNotNull())
    return drifted.select(*PROFILE_KEYS, "column_name", "metric_value", "delta_pct")


def _compute_metric_changes(
    metric_pairs: DataFrame,
    metrics: Sequence[str],
    drift_type: str,
    drift_percent: float,
) -> DataFrame:
    """Compute metric deltas, flagging drift on a change of at least ``drift_percent`` or from zero to nonzero."""
    stacked_metrics = stack_rows(
        [
            (
                F.lit(name),
                F.col(name).cast("double"),
                F.col(f"earlier_{name}").cast("double"),
            )
            for name in metrics
        ]
    )
    keys = [*{"as_of"}.intersection(metric_pairs.columns), *PROFILE_KEYS]
    unpivoted = metric_pairs.select(
        *keys,
        stacked_metrics.alias("column_name", "metric_value", "baseline_metric_value"),
    )

    value = F.col("metric_value")
    baseline_value = F.col("baseline_metric_value")
    delta_pct = F.try_divide(100 * (value - baseline_value), F.abs(baseline_value))
    has_drifted = (F.round(F.abs(delta_pct), 6) >= drift_percent) | (
        (baseline_value == 0) & (value != 0)
    )
    return unpivoted.withColumns(
        {
            "delta": value - baseline_value,
            "delta_pct": delta_pct,
            "drift_type": F.when(has_drifted, drift_type),
        }
    )
