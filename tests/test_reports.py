"""Check report values and row order against hand-computed results for small datasets."""

import pytest

from loglantern.functions.clock import BIN_WIDTH
from loglantern.operators import (
    alerts,
    backtest,
    errors,
    evidence,
    forwarder,
    releases,
    traffic,
)
from loglantern.operators.drift import error_rate_drift_series
from loglantern.schema import INBOX_SCHEMA
from tests.support import (
    NOW,
    ago,
    deployment,
    make_df,
    heartbeat,
    make_log,
    make_outage_logs,
    make_request,
    requests,
    make_signal,
    values,
)

A, B = ago(minutes=10), ago(minutes=5)
TIMEOUT_ERROR_FIELDS = {
    "severity": "ERROR",
    "error_type": "Timeout",
    "error_signature": "Timeout:/pay",
    "deployment_sha": "r2",
}
BROWSER_ERROR_FIELDS = {
    "service": "frontend",
    "severity": "ERROR",
    "event_type": "api_error",
    "error_type": "Fetch",
}
ROWS = [
    deployment(ago(hours=3), "r1"),
    deployment(ago(minutes=7), "r2"),
    *(
        make_request(A, duration_ms=duration, deployment_sha="r1")
        for duration in (10.0, 20.0, 30.0)
    ),
    make_request(A, status_code=404),
    make_request(A, status_code=500),
    *[
        make_request(
            B, route="/pay", status_code=503, duration_ms=900.0, **TIMEOUT_ERROR_FIELDS
        )
    ]
    * 3,
    make_log(A, page="/home", error_signature="Fetch:/home", **BROWSER_ERROR_FIELDS),
    *[make_log(B, page="/shop", **BROWSER_ERROR_FIELDS)] * 2,
    heartbeat(ago(minutes=20)),
    heartbeat(A),
    make_log(A, service="forwarder", event_type="batch_retry"),
    *[make_log(B, service="forwarder", event_type="message_skipped")] * 2,
]
AS_OF_NOW = {"as_of": NOW}

CASES = [
    (traffic.event_summary, {}, "cnt", [5, 3, 3, 2, 2, 2, 1]),
    (traffic.recent_requests, {}, "ingest_timestamp", [B] * 3 + [A] * 5),
    (traffic.http_5xx_series, {}, "time_bin error_count", [(B, 3), (A, 1)]),
    (
        traffic.http_error_rate_series,
        {},
        "time_bin errors_4xx error_rate",
        [(B, 0, 1.0), (A, 1, 0.2)],
    ),
    (traffic.request_volume_series, AS_OF_NOW, "time_bin requests", [(A, 5), (B, 3)]),
    (
        traffic.http_status_series,
        AS_OF_NOW,
        "time_bin errors_4xx errors_5xx",
        [(A, 1, 1), (B, 0, 3)],
    ),
    (
        traffic.slowest_routes,
        AS_OF_NOW,
        "route p95_ms",
        [("/pay", 900.0), ("/cart", pytest.approx(29.0))],
    ),
    (traffic.busiest_routes, AS_OF_NOW, "route requests", [("/cart", 5), ("/pay", 3)]),
    (
        traffic.top_error_routes,
        AS_OF_NOW,
        "status_code error_count",
        [(503, 3), (404, 1), (500, 1)],
    ),
    (errors.recent_errors, {}, "ingest_timestamp", [B] * 5 + [A]),
    (errors.signature_frequency, AS_OF_NOW, "cnt last_seen", [(3, B), (1, A)]),
    (
        errors.errors_by_signature,
        AS_OF_NOW,
        "error_type cnt",
        [("Timeout", 3), ("Fetch", 1)],
    ),
    (errors.service_error_rate_series, AS_OF_NOW, "errors", [3, 0, 2, 0, 0, 1, 0, 0]),
    (errors.recent_frontend_events, {}, "page", ["/shop", "/shop", "/home"]),
    (
        errors.frontend_api_errors,
        AS_OF_NOW,
        "page errors",
        [("/shop", 2), ("/home", 1)],
    ),
    (
        errors.frontend_errors_by_page,
        AS_OF_NOW,
        "page errors",
        [("/shop", 2), ("/home", 1)],
    ),
    (releases.recent_deployments, {}, "deployment_sha", ["r2", "r1"]),
    (releases.deployment_timeline, AS_OF_NOW, "deployment_sha", ["r2", "r1"]),
    (
        releases.errors_by_deployment,
        {},
        "deployment_sha total error_rate",
        [("r2", 4, 0.75), ("r1", 4, 0.0)],
    ),
    (
        releases.post_deploy_errors,
        {},
        "deployment_sha post_deploy_errors",
        [("r2", 3), ("r1", 0)],
    ),
    (
        releases.deployment_scorecard,
        {},
        "total_errors distinct_error_types",
        [(3, 1), (0, 0)],
    ),
    (
        forwarder.recent_forwarder_events,
        {},
        "ingest_timestamp",
        [B, B, A, A, ago(minutes=20)],
    ),
    (forwarder.forwarder_heartbeats, {}, "ingest_timestamp", [A, ago(minutes=20)]),
    (forwarder.forwarder_failures, AS_OF_NOW, "ingest_timestamp", [B, B, A]),
    (
        forwarder.forwarder_skip_series,
        AS_OF_NOW,
        "batches_sent messages_skipped",
        [(1, 2), (1, 0)],
    ),
    (
        alerts.alert_frontend_errors,
        AS_OF_NOW | {"min_errors": 1},
        "page errors",
        [("/shop", 2), ("/home", 1)],
    ),
    (
        alerts.alert_repeated_signature,
        AS_OF_NOW | {"min_occurrences": 1},
        "occurrences",
        [3, 1],
    ),
    (
        alerts.alert_deployment_errors,
        AS_OF_NOW | {"min_errors": 0},
        "deployment_sha errors",
        [("r2", 3), ("r1", 0)],
    ),
    (
        alerts.alert_forwarder_failures,
        AS_OF_NOW,
        "event_type cnt",
        [("message_skipped", 2), ("batch_retry", 1)],
    ),
]


@pytest.mark.parametrize(
    ("report", "options", "columns", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_report_values_and_sort_order(spark, report, options, columns, expected):
    result = report(make_df(spark, ROWS), **options)
    assert values(result, *columns.split()) == expected
    # Check the plan for a sort, since a result this small could be in order by chance.
    assert "Sort [" in result._jdf.queryExecution().optimizedPlan().toString()


def test_alerts_sort_by_highest_error_rate_and_drift_by_oldest_window(spark):
    rows = [
        row
        for failed in range(2, 9)
        for row in requests(NOW, 20, failed, service=f"s{failed}")
    ]
    assert values(
        alerts.alert_http_errors(make_df(spark, rows), NOW), "errors"
    ) == list(range(8, 1, -1))
    steady_logs = make_df(
        spark, [make_log(NOW - step * BIN_WIDTH) for step in range(9)]
    )
    window_starts = values(
        error_rate_drift_series(steady_logs, NOW), "window_start_time"
    )
    assert len(set(window_starts)) == 8 and window_starts == sorted(window_starts)


def test_deployment_impact_compares_two_hours_before_and_after(spark):
    impact = releases.deployment_impact(make_df(spark, ROWS)).orderBy("deployed_at")
    metric_columns = [
        "requests_before",
        "requests_after",
        "rate_before",
        "rate_after",
        "new_signatures",
    ]
    assert values(impact, *metric_columns) == [
        (0, 0, None, None, 0),
        (5, 3, 0.2, 1.0, 1),
    ]


def test_threshold_sweep_counts_bins_above_each_threshold(spark):
    # The outage's two firing bins have z-scores of 2.12 and 28.
    sweep = backtest.threshold_sweep(
        make_df(spark, make_outage_logs()), (2.0, 3.0, 30.0)
    )
    assert sorted(values(sweep, "z_threshold", "firing_bins", "critical_bins")) == [
        (2.0, 2, 1),
        (3.0, 1, 1),
    ]


def test_route_recovers_in_first_bin_with_enough_requests_at_baseline_rate(spark):
    recovery = ago(days=-3)
    later_rows = [
        *requests(NOW, 19),
        *requests(ago(days=-1), 20, 1),
        *requests(recovery, 25, 1),
        *requests(recovery + BIN_WIDTH, 5),
    ]
    result = backtest.error_rate_recovery(
        make_df(spark, make_outage_logs() + later_rows)
    ).orderBy("time_bin")
    # The baseline error rates are 0.03 (never reached again) and 0.04.
    assert values(
        result, "recovered_at", "minutes_to_recover", "requests", "failed_requests"
    ) == [
        (None, None, 50 + 25 + 19 + 20 + 25 + 5, 3 + 15 + 1 + 1),
        (recovery, 3 * 1440 + 5, 25 + 19 + 20, 15 + 1),
    ]


def test_evidence_returns_latest_errors_only_for_services_with_signals(spark):
    inbox = make_df(
        spark,
        [make_signal(1, service="frontend"), make_signal(2, service="frontend")],
        INBOX_SCHEMA,
    )
    result = evidence.evidence_errors(
        inbox,
        make_df(spark, [*ROWS, make_log(ago(hours=2), **BROWSER_ERROR_FIELDS)]),
        NOW,
    )
    assert sorted(values(result, "row_rank", "ingest_timestamp")) == [
        (1, B),
        (2, B),
        (3, A),
    ]
