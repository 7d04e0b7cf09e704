"""Jobs that compute and store profile and drift metrics for the log table."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loglantern.functions.clock import (
    DAY,
    EPOCH,
    MICROSECOND,
    ceil_time,
    floor_time,
    micros,
)
from loglantern.operators import column_profiles
from loglantern.operators.distribution_drift import (
    category_distribution_drift,
    numeric_distribution_drift,
)
from loglantern.operators.drift import (
    DRIFT_METRICS,
    baseline_metric_drift,
    metric_drift,
)
from loglantern.operators.matching import join_groups
from loglantern.operators.periods import filter_by_dates
from loglantern.operators.profiles import profile_windows
from loglantern.operators.slicing import DAILY_SLICING, DEFAULT_SLICING, Slicing
from loglantern.sources.scratch import materialize
from loglantern.sources.warehouse import Warehouse

PROGRESS_SCHEMA = "definition string, log_date date, fingerprint string"


@dataclass(frozen=True)
class MonitorConfig:
    """What to profile: windows and slices, and custom metrics as named SQL aggregates.

    Every numeric custom metric is compared from window to window, and those in ``baseline_metrics`` with the
    baseline too. That suits rates; a count or a maximum over a whole calm week is no yardstick for five minutes.
    """

    slicing: Slicing = DEFAULT_SLICING
    custom_metrics: Mapping[str, str] = field(default_factory=dict)
    baseline_metrics: tuple[str, ...] = ()

    def profile(self, logs: DataFrame) -> DataFrame:
        """Compute the built-in and custom metrics for ``logs``."""
        return profile_windows(logs, self.slicing, custom_metrics=self.custom_metrics)


DEFAULT_MONITOR_CONFIG = MonitorConfig()


def refresh_monitor(
    logs: DataFrame,
    warehouse: Warehouse,
    config: MonitorConfig = DEFAULT_MONITOR_CONFIG,
    baseline_logs: DataFrame | None = None,
) -> DataFrame:
    """Profile all logs, overwrite the profile and drift tables, and return the stored profile."""
    warehouse.profile.replace(config.profile(logs))
    refresh_drift(warehouse, config, baseline_logs)
    return warehouse.profile.read()


def refresh_drift(
    warehouse: Warehouse,
    config: MonitorConfig = DEFAULT_MONITOR_CONFIG,
    baseline_logs: DataFrame | None = None,
) -> None:
    """Derive the drift tables from the stored profile, without reading the logs again."""
    profile = warehouse.profile.read()
    numeric_metrics = [
        name
        for name in config.custom_metrics
        if isinstance(profile.schema[name].dataType, NumericType)
    ]
    warehouse.drift.replace(
        metric_drift(profile, config.slicing, [*DRIFT_METRICS, *numeric_metrics])
    )
    if baseline_logs is not None:
        custom_metrics = {
            name: config.custom_metrics[name] for name in config.baseline_metrics
        }
        drift = baseline_metric_drift(
            profile, baseline_logs, config.slicing, custom_metrics=custom_metrics
        )
        warehouse.baseline_drift.replace(drift)


def refresh_column_profiles(
    logs: DataFrame,
    warehouse: Warehouse,
    slicing: Slicing = DAILY_SLICING,
    baseline_logs: DataFrame | None = None,
) -> None:
    """Overwrite the column profile tables and, if a baseline is given, the distribution drift tables."""
    warehouse.completeness.replace(
        column_profiles.profile_column_completeness(logs, slicing)
    )
    warehouse.numeric_profile.replace(
        column_profiles.profile_numeric_columns(logs, slicing)
    )
    warehouse.frequent_values.replace(
        column_profiles.profile_frequent_values(logs, slicing)
    )
    warehouse.cardinality.replace(
        column_profiles.approx_column_cardinality(logs, slicing)
    )
    if baseline_logs is not None:
        warehouse.numeric_drift.replace(
            numeric_distribution_drift(logs, baseline_logs, slicing)
        )
        warehouse.category_drift.replace(
            category_distribution_drift(logs, baseline_logs, slicing)
        )


def update_profile(
    warehouse: Warehouse, config: MonitorConfig = DEFAULT_MONITOR_CONFIG
) -> DataFrame:
    """Incrementally update the profile from the log table and return it.

    Progress is tracked with a fingerprint of each date partition's file names. Only windows overlapping changed
    partitions are recomputed, in full, since exact percentiles and distinct counts cannot be merged.
    ``change_kind`` records whether a row is unchanged since the initial build, or was last inserted or updated.
    """
    profile = warehouse.profile
    progress = warehouse.profiled_days
    files = warehouse.logs.files()
    logs = warehouse.logs.read(files)
    current_fingerprints = _compute_partition_fingerprints(files, config)
    stored_fingerprints = (
        set(map(tuple, progress.read().collect())) if progress.exists() else set()
    )
    if {definition for definition, _, _ in stored_fingerprints} != {
        repr(config)
    } or "change_kind" not in profile.read().columns:
        if stored_fingerprints:
            progress.replace(progress.read().limit(0))
        profile.replace(
            config.profile(logs).withColumn("change_kind", F.lit("unchanged"))
        )
    elif changed_dates := sorted(
        {day for _, day, _ in current_fingerprints ^ stored_fingerprints}
    ):
        scan_dates = _expand_to_window_dates(changed_dates, config.slicing)
        is_affected = _overlaps_dates(changed_dates, config.slicing)
        stored = profile.read(
            since=datetime.combine(scan_dates[0], time(), UTC)
        ).filter(is_affected)
        recomputed = config.profile(filter_by_dates(logs, scan_dates)).filter(
            is_affected
        )
        profile.replace_part(
            stored, materialize(_with_change_kind(recomputed, stored, config.slicing))
        )
    else:
        return profile.read()
    progress.replace(
        warehouse.spark.createDataFrame(
            sorted(current_fingerprints), PROGRESS_SCHEMA
        ).coalesce(1)
    )
    return profile.read()


def _compute_partition_fingerprints(
    files: list[str], config: MonitorConfig
) -> set[tuple[str, date, str]]:
    files_by_date = groupby(
        files,
        lambda file: date.fromisoformat(file.split("/")[0].removeprefix("log_date=")),
    )
    return {
        (repr(config), day, hashlib.sha256(" ".join(names).encode()).hexdigest())
        for day, names in files_by_date
    }


def _with_change_kind(
    recomputed: DataFrame, stored: DataFrame, slicing: Slicing
) -> DataFrame:
    row_struct = F.struct(*recomputed.columns)
    previous = stored.select(*slicing.keys, row_struct.alias("was"), "change_kind")
    joined = join_groups(recomputed, previous, slicing.keys, "left")
    change_kind = (
        F.when(F.isnull("was"), "inserted")
        .when(F.col("was") != row_struct, "updated")
        .otherwise(F.col("change_kind"))
    )
    return joined.withColumn("change_kind", change_kind).drop("was")


def _overlaps_dates(dates: list[date], slicing: Slicing) -> Column:
    """Return a predicate that is true when a profile row's window overlaps any of ``dates``."""
    start = F.unix_micros("window_start_time")
    end = F.unix_micros(slicing.window_end())
    day_starts = F.lit([micros(day - EPOCH.date()) for day in dates])
    return F.exists(
        day_starts,
        lambda day_start: (start - micros(DAY) < day_start) & (day_start < end),
    )


def _expand_to_window_dates(dates: list[date], slicing: Slicing) -> list[date]:
    """Expand ``dates`` to cover overlapping windows, which can cross midnight unless their width divides a day."""
    ordinals = set()
    for day in dates:
        day_start = datetime.combine(day, time(), UTC)
        for width in slicing.widths.values():
            start = floor_time(day_start, width)
            end = ceil_time(day_start + DAY, width) - MICROSECOND
            ordinals.update(range(start.toordinal(), end.toordinal() + 1))
    return [date.fromordinal(ordinal) for ordinal in sorted(ordinals)]
