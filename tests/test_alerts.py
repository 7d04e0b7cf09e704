import json

from loglantern.functions.clock import MICROSECOND
from loglantern.operators import alerts
from loglantern.plans.dashboard import refresh_dashboard
from loglantern.plans.detection import evaluate_alerts
from tests.support import (
    NOW,
    ago,
    make_df,
    heartbeat,
    make_log,
    make_outage_logs,
    requests,
    stopping,
    values,
)


def test_http_error_alert_fires_at_exact_thresholds(spark):
    rows = [
        *requests(ago(minutes=10), 20, 2, service="on every limit"),
        *requests(NOW, 21, 2, service="too healthy"),
        *requests(NOW, 19, 19, service="too quiet"),
        *requests(ago(minutes=10) - MICROSECOND, 20, 20, service="too early"),
        *requests(NOW + MICROSECOND, 20, 20, service="too late"),
    ]
    assert values(alerts.alert_http_errors(make_df(spark, rows), NOW), "service") == [
        "on every limit"
    ]


def test_forwarder_is_stale_at_660_seconds_or_more(spark):
    for seconds, expected_minutes in ((659, []), (660, [11]), (600_000, [10_000])):
        stale_df = alerts.alert_forwarder_stale(
            make_df(spark, [heartbeat(ago(seconds=seconds))]), NOW
        )
        assert values(stale_df, "minutes_since_last_seen") == expected_minutes


def test_alert_evaluation_is_idempotent_after_failure(spark, warehouse):
    logs_df = make_df(spark, requests(NOW, 20, 20))
    with stopping(warehouse.alert_outbox):
        evaluate_alerts(logs_df, warehouse, NOW)
    for _ in range(2):
        assert evaluate_alerts(logs_df, warehouse, NOW).count() == 8

    assert warehouse.alert_states.read().count() == 8
    assert list(map(json.loads, values(warehouse.alert_outbox.read(), "payload"))) == [
        {
            "alertName": "alert_http_errors",
            "alertState": "TRIGGERED",
            "severity": "ERROR",
            "query": "alert_http_errors",
            "value": 1,
            "timestamp": "2025-03-31T22:30:00Z",
        }
    ]


def test_dashboard_refresh_overwrites_all_tiles_even_with_empty_results(
    spark, warehouse
):
    first_counts = dict(
        values(
            refresh_dashboard(make_df(spark, make_outage_logs()), warehouse, NOW),
            "dataset",
            "row_count",
        )
    )
    second_counts = dict(
        values(
            refresh_dashboard(make_df(spark, [make_log()]), warehouse, NOW),
            "dataset",
            "row_count",
        )
    )
    assert (
        first_counts["active_signals"],
        first_counts["request_volume_series"],
        len(first_counts),
    ) == (1, 4, 14)
    assert second_counts == dict.fromkeys(first_counts, 0) | {"event_summary": 1}
    assert "anomaly_score" in warehouse.tile("active_signals").read().columns
