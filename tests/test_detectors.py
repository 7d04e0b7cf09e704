"""Tests for the anomaly detectors, using series with hand-computable means and standard deviations."""

from dataclasses import replace
from datetime import timedelta

import pytest

from loglantern.functions.clock import BIN_WIDTH, MICROSECOND
from loglantern.operators import detectors
from loglantern.operators.backtest import error_rate_backtest
from loglantern.operators.baselines import Schedule
from loglantern.operators.condensing import preaggregate_logs
from loglantern.operators.signals import recent_anomaly_signals
from loglantern.plans.detection import SIGNAL_VIEWS, publish_signals
from loglantern.queries.anomalies_sql import build_signals_query
from loglantern.settings import DEFAULTS
from loglantern.sources.snapshot import read_logs
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    deployment,
    make_df,
    heartbeat,
    make_log,
    make_outage_logs,
    requests,
    values,
)

BASELINE_TIMES = [ago(minutes=90), ago(minutes=75), ago(minutes=60)]
CURRENT_BIN_TIME = ago(minutes=5)
METRIC_COLUMNS = ("anomaly_score", "baseline", "actual", "severity")


def repeated(row, baseline_counts, current_count):
    """Return the given number of copies of a row for each baseline bin and for the current bin."""
    counts = [
        *zip(BASELINE_TIMES, baseline_counts, strict=False),
        (CURRENT_BIN_TIME, current_count),
    ]
    return [
        row | {"ingest_timestamp": timestamp}
        for timestamp, count in counts
        for _ in range(count)
    ]


def error(signature, **columns):
    return make_log(
        **{
            "severity": "ERROR",
            "error_type": "Timeout",
            "error_signature": signature,
            **columns,
        }
    )


def test_error_rate_detector_requires_twenty_requests_per_bin(spark):
    rows = (
        make_outage_logs(route="/grave")
        + make_outage_logs(20, 2, route="/mild")
        + make_outage_logs(19, 19, route="/thin")
        + make_outage_logs(route=None)
    )
    anomalies = detectors.http_error_rate_anomalies(make_df(spark, rows), NOW)
    assert sorted(values(anomalies, "route", *METRIC_COLUMNS)) == [
        ("/grave", 28.0, 0.04, 0.6, "critical"),
        ("/mild", 3.0, 0.04, 0.1, "error"),
    ]


def test_latency_detector_requires_p95_of_at_least_one_second(spark):
    durations_by_route = {
        "/fast": [999.0] * 20,
        "/slow": [1000.0] * 20,
        "/stuck": [5000.0] * 20,
        "/one-straggler": [0.0] * 19 + [24000.0],
        "/thin": [9000.0] * 19 + [-1.0, None],
    }
    rows = []
    for route, durations in durations_by_route.items():
        for timestamp, duration in zip(
            BASELINE_TIMES, (100.0, 200.0, 300.0), strict=True
        ):
            rows += requests(timestamp, 20, route=route, duration_ms=duration)
        for duration in durations:
            rows += requests(CURRENT_BIN_TIME, 1, route=route, duration_ms=duration)
    assert sorted(
        values(
            detectors.route_latency_anomalies(make_df(spark, rows), NOW),
            "route",
            *METRIC_COLUMNS,
        )
    ) == [
        ("/one-straggler", 10.0, 200.0, 1200.0, "warning"),
        ("/slow", 8.0, 200.0, 1000.0, "warning"),
        ("/stuck", 48.0, 200.0, 5000.0, "critical"),
    ]


def test_signature_spike_requires_baseline_variance_and_score_above_threshold(spark):
    rows = [
        *repeated(error("spike"), (1, 2, 3), 15),
        *repeated(error("exactly on the threshold"), (2, 4, 6), 7),
        *repeated(error("flat"), (2, 2, 2), 50),
        *repeated(error("one bin"), (2,), 50),
        *repeated(error("new"), (), 50),
        *repeated(error("untyped", error_type=None), (1, 2, 3), 50),
        *repeated(error("moved", route="/old"), (1, 2, 3), 0),
        *repeated(error("moved", route="/new"), (), 4),
    ]
    anomalies = detectors.signature_spike_anomalies(make_df(spark, rows), NOW)
    assert sorted(values(anomalies, "error_signature", *METRIC_COLUMNS)) == [
        ("moved", 2.0, 2.0, 4.0, "error"),
        ("spike", 13.0, 2.0, 15.0, "critical"),
    ]


def test_constant_error_rate_has_zero_variance_despite_rounding(spark):
    baseline_rows = [
        row
        for minutes in range(20, 200, 5)
        for row in requests(ago(minutes=minutes), 10, 1)
    ]
    assert detectors.http_error_rate_anomalies(
        make_df(spark, baseline_rows + requests(CURRENT_BIN_TIME, 20, 20)), NOW
    ).isEmpty()


def test_forwarder_detectors_use_configured_service_name(spark):
    retry = make_log(service="relay", event_type="batch_retry")
    logs = make_df(
        spark,
        repeated(heartbeat(NOW) | {"service": "relay"}, (9, 10, 11), 2)
        + repeated(retry, (1, 2, 3), 5),
    )
    settings = replace(DEFAULTS, forwarder="relay")
    freshness_anomalies = detectors.forwarder_freshness_anomalies(logs, NOW, settings)
    assert values(
        freshness_anomalies, *METRIC_COLUMNS, "last_seen", "minutes_since_last_seen"
    ) == [(8.0, 10.0, 2.0, "warning", CURRENT_BIN_TIME, 5)]
    assert values(
        detectors.forwarder_failure_anomalies(logs, NOW, settings), *METRIC_COLUMNS
    ) == [(3.0, 2.0, 5.0, "error")]


def test_only_gap_filled_series_detects_total_outage(spark):
    logs = make_df(
        spark, [heartbeat(ago(minutes=minutes)) for minutes in (30, 25, 20, 15)]
    )
    assert detectors.forwarder_freshness_anomalies(logs, NOW).isEmpty()
    series = detectors.forwarder_gap_filled_series(logs, NOW).orderBy("time_bin")
    assert (
        values(series, "event_count", "is_drop") == [(1, False)] * 4 + [(0, True)] * 2
    )


def test_post_deployment_detector_reports_all_revisions_first_started_within_two_hours(
    spark,
):
    two_hours = timedelta(hours=2)
    deployments = [
        deployment(CURRENT_BIN_TIME, "at the bin"),
        deployment(CURRENT_BIN_TIME - two_hours, "at the limit"),
        deployment(CURRENT_BIN_TIME - two_hours - MICROSECOND, "too early"),
        deployment(CURRENT_BIN_TIME - BIN_WIDTH, "too early"),
        deployment(CURRENT_BIN_TIME + MICROSECOND, "inside the bin"),
        deployment(CURRENT_BIN_TIME, "elsewhere", service="billing"),
        deployment(CURRENT_BIN_TIME, None),
    ]
    anomalies = detectors.post_deployment_anomalies(
        make_df(spark, make_outage_logs() + deployments), NOW
    )
    assert sorted(values(anomalies, "deployment_sha", "anomaly_score")) == [
        ("at the bin", 28.0),
        ("at the limit", 28.0),
    ]


def test_published_signals_are_ordered_and_readable_from_sql(spark, warehouse):
    logs = make_df(
        spark,
        [
            *make_outage_logs(route='/ä"'),
            deployment(ago(minutes=20, milliseconds=400), "r2"),
        ],
    )
    assert values(publish_signals(logs, warehouse, NOW), "route", "dimensions") == [
        (None, '{"service":"backend","route":"/ä\\""}'),
        (
            None,
            '{"service":"backend","deployment_sha":"r2","deployed_at":"2025-03-31 22:09:59.6"}',
        ),
    ]
    assert [spark.table(view).count() for view in SIGNAL_VIEWS] == [1, 0, 0, 0, 0, 1, 2]


def test_keep_route_preserves_route_on_error_rate_signals(spark):
    assert values(
        recent_anomaly_signals(
            make_df(spark, make_outage_logs()), NOW, keep_route=True
        ),
        "route",
    ) == ["/cart"]


def test_signals_match_sql_for_mid_bin_timestamp(spark, sample_dir):
    as_of = ago(seconds=97)
    signals = recent_anomaly_signals(read_logs(spark, sample_dir), as_of)
    assert assert_matches_sql(
        signals, sample_dir, build_signals_query(f"TIMESTAMPTZ '{as_of}'")
    )


def test_preaggregated_row_count_does_not_grow_with_traffic(spark):
    rows = [
        row
        for second in range(1, 300)
        for row in requests(ago(seconds=second), 4, 1, duration_ms=float(second))
    ]
    assert sorted(values(preaggregate_logs(make_df(spark, rows)), "weight")) == [
        299,
        3 * 299,
    ]


def test_backtest_scores_each_bin_against_preceding_bins(spark):
    anomalies = error_rate_backtest(
        make_df(spark, make_outage_logs() + requests(NOW + BIN_WIDTH, 19, 19))
    ).orderBy("time_bin")
    # The third bin (error rate 0.06) is also flagged: its baseline of 0.02 and 0.04 has a variance of 0.0002.
    expected = [
        (BASELINE_TIMES[2], pytest.approx(0.03 / 0.0002**0.5)),
        (CURRENT_BIN_TIME, pytest.approx(28.0)),
    ]
    assert values(anomalies, "time_bin", "anomaly_score") == expected


@pytest.mark.parametrize("start", [ago(minutes=7), NOW + BIN_WIDTH])
def test_schedule_rejects_unaligned_or_reversed_range(start):
    with pytest.raises(ValueError):
        Schedule(start, NOW)
