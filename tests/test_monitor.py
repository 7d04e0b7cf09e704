import math
from collections import Counter, defaultdict

import pytest

from loglantern.functions.clock import DAY, HOUR, floor_time
from loglantern.operators.column_profiles import HIGH_CARDINALITY_COLUMNS
from loglantern.operators.distribution_drift import CATEGORICAL_COLUMNS
from loglantern.operators.drift import metric_drift
from loglantern.operators.profiles import profile_windows
from loglantern.operators.slicing import Slicing
from loglantern.plans.log_table import compact_days, purge_logs
from loglantern.plans.monitor import MonitorConfig, refresh_monitor, update_profile
from loglantern.queries import monitoring, monitoring_sql
from loglantern.sources.snapshot import read_table
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_request,
    requests,
    collect_rows,
    stopping,
    values,
    write_snapshot,
)

DAILY_KEYS = ("window_start_time", "slice_key", "slice_value", "column_name")
SERVICE_MONITOR = MonitorConfig(Slicing(("1 day",), ("service",), overall=False))


def groups(spark, data_dir, window_size=DAY, table="raw_logs"):
    """Group a table's rows by window, slice key and slice value."""
    grouped = defaultdict(list)
    for row in collect_rows(read_table(spark, data_dir, table)):
        for key in ("service", "environment", "severity", "all"):
            grouped[
                window_size and floor_time(row["ingest_timestamp"], window_size),
                key,
                row.get(key),
            ].append(row)
    return grouped


def index_by_key(df, keys):
    rows = collect_rows(df)
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_chi_square_matches_full_contingency_table(spark, data_dir):
    actual = index_by_key(
        monitoring.category_distribution_drift(spark, data_dir), DAILY_KEYS
    )
    baseline = groups(spark, data_dir, None, "baseline_logs")
    for (day, *slice_id), rows in groups(spark, data_dir).items():
        baseline_rows = baseline[None, *slice_id]
        for column in CATEGORICAL_COLUMNS if baseline_rows else ():
            freqs = [
                Counter(row[column] for row in sample)
                for sample in (rows, baseline_rows)
            ]
            pooled = freqs[0] + freqs[1]
            cells = [
                (freq[value], freq.total() * pooled[value] / pooled.total())
                for freq in freqs
                for value in pooled
            ]
            row = actual.pop((day, *slice_id, column))
            assert row["chi_square"] == pytest.approx(
                sum((obs - exp) ** 2 / exp for obs, exp in cells), abs=1e-9
            )
            assert (row["n_current"], row["n_baseline"]) == (
                len(rows),
                len(baseline_rows),
            )
            assert row["degrees_of_freedom"] == len(pooled) - 1
            if len(pooled) in (1, 3):
                assert row["p_value"] == round(math.exp(-row["chi_square"] / 2), 4)
    assert not actual


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    actual = index_by_key(
        monitoring.approx_column_cardinality(spark, data_dir), DAILY_KEYS
    )
    for group, rows in groups(spark, data_dir).items():
        for column in HIGH_CARDINALITY_COLUMNS:
            non_null_values = [row[column] for row in rows if row[column] is not None]
            row = actual.pop((*group, column))
            assert row["value_count"] == len(non_null_values)
            assert row["approx_distinct"] == pytest.approx(
                len(set(non_null_values)), rel=0.05
            )
    assert not actual


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    actual = index_by_key(
        monitoring.approx_profile_percentiles(spark, data_dir),
        ["granularity", *DAILY_KEYS[:3]],
    )
    for granularity, window_size in (("1 hour", HOUR), ("1 day", DAY)):
        for group, rows in groups(spark, data_dir, window_size).items():
            if durations := sorted(
                row["duration_ms"] for row in rows if row["duration_ms"] is not None
            ):
                row, count = actual.pop((granularity, *group)), len(durations)
                assert row["value_count"] == count
                for name, q in (("p95_duration_ms", 0.95), ("p99_duration_ms", 0.99)):
                    assert (
                        durations[int((q - 0.004) * count)]
                        <= row[name]
                        <= durations[int((q + 0.004) * count)]
                    )
    assert not actual


def test_drift_requires_adjacent_windows_and_50_percent_change_or_change_from_zero(
    spark,
):
    failures = {0: 0, 5: 2, 10: 3, 15: 4, 25: 0}
    rows = [
        row
        for minute, failed in failures.items()
        for row in requests(ago(minutes=30 - minute), 10, failed)
    ]
    slicing = Slicing(("5 minutes",), ())
    metrics = ["http_5xx_rate"]
    drift = metric_drift(
        profile_windows(make_df(spark, rows), slicing, metrics), slicing, metrics
    )
    assert values(drift.orderBy("window_start_time"), "metric_value", "drift_type") == [
        (0.2, "CONSECUTIVE"),
        (0.3, "CONSECUTIVE"),
        (0.4, None),
    ]


def test_custom_monitor_writes_each_window_once(spark, warehouse):
    logs = make_df(
        spark,
        [
            make_request(ago(hours=1), duration_ms=10.0),
            make_request(NOW, duration_ms=30.0),
        ],
    )
    metrics = {"slowest": "max(duration_ms)", "last_route": "max(route)"}
    monitor = MonitorConfig(
        Slicing(("1 hour",), ("status_code >= 500",), overall=False),
        metrics,
        ("slowest",),
    )
    baseline = make_df(spark, [make_request(duration_ms=10.0)])
    with stopping(warehouse.drift):
        refresh_monitor(logs, warehouse, monitor, baseline)
    profile = refresh_monitor(logs, warehouse, monitor, baseline)

    assert sorted(values(profile, "slice_value", "slowest")) == [
        ("false", 10.0),
        ("false", 30.0),
    ]
    for table, drift_type in (
        (warehouse.drift, "CONSECUTIVE"),
        (warehouse.baseline_drift, "BASELINE"),
    ):
        drifted = table.read().filter("drift_type IS NOT NULL")
        expected = [
            ("p95_duration_ms", 200.0, drift_type),
            ("slowest", 200.0, drift_type),
        ]
        assert (
            sorted(values(drifted, "column_name", "delta_pct", "drift_type"))
            == expected
        )


def test_update_writes_only_affected_windows_after_compaction_and_failure(
    spark, warehouse
):
    initial_rows = [
        make_request(ago(days=days), duration_ms=10.0, service=None) for days in (1, 2)
    ]
    warehouse.logs.append(make_df(spark, initial_rows))
    update_profile(warehouse, SERVICE_MONITOR)
    unaffected_files = warehouse.profile.files([ago(days=2).date()])
    warehouse.logs.append(
        make_df(
            spark,
            [
                make_request(ago(days=1), duration_ms=30.0, service=None),
                make_request(NOW),
            ],
        )
    )
    compact_days(warehouse.logs, [ago(days=1).date()])
    with stopping(warehouse.profile, too_late=True):
        update_profile(warehouse, SERVICE_MONITOR)

    profile = update_profile(warehouse, SERVICE_MONITOR).orderBy("window_start_time")
    assert values(profile, "num_rows", "change_kind") == [
        (1, "unchanged"),
        (2, "updated"),
        (1, "inserted"),
    ]
    assert_same_rows(
        collect_rows(profile.drop("change_kind")),
        collect_rows(SERVICE_MONITOR.profile(warehouse.logs.read())),
    )
    assert unaffected_files and set(unaffected_files) <= set(warehouse.profile.files())


def test_update_runs_full_refresh_after_purge_or_config_change(spark, warehouse):
    warehouse.logs.append(
        make_df(spark, [make_request(), make_request(service="drill")])
    )
    update_profile(warehouse, SERVICE_MONITOR)
    purge_logs(warehouse.logs, "service = 'drill'")
    assert values(update_profile(warehouse, SERVICE_MONITOR), "slice_value") == [
        "backend"
    ]
    route_monitor = MonitorConfig(Slicing(("1 day",), ("route",), overall=False))
    assert values(update_profile(warehouse, route_monitor), "slice_value") == ["/cart"]


@pytest.mark.parametrize(
    "last",
    [ago(minutes=25), ago(minutes=20)],
    ids=["cut on the hour", "cut within an hour"],
)
def test_latest_windows_are_complete_when_older_bins_are_pruned(spark, tmp_path, last):
    rows = [
        make_request(last - step * HOUR / 12, severity=["INFO", "ERROR"][step > 48])
        for step in range(70)
    ]
    snapshot_dir = write_snapshot(tmp_path, raw_logs=rows)
    profile = monitoring.service_error_profile(spark, snapshot_dir)
    assert (
        assert_matches_sql(profile, snapshot_dir, monitoring_sql.SERVICE_ERROR_PROFILE)
        == 50
    )
