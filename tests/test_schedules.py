"""Check that evaluating a schedule in a single pass matches executing each run individually."""

import json
from unittest import mock

import pytest

from loglantern.functions.clock import BIN_WIDTH, HOUR, MICROSECOND, MINUTE
from loglantern.operators import detectors, evidence
from loglantern.operators.baselines import (
    Schedule,
    aggregate_by_bin,
    is_recent,
    get_recent_bins,
    with_baseline,
)
from loglantern.operators.signals import DETECTORS
from loglantern.plans.detection import ALERT_INTERVALS, run_alert_schedule
from loglantern.plans.incidents import run_incident_schedule, run_incident_workflow
from loglantern.queries.alerting import alert_schedule_job
from loglantern.queries.alerting_sql import ALERT_EVALUATION_JOB
from loglantern.queries.fragments_sql import AS_OF
from loglantern.queries.incidents import incident_schedule_job
from loglantern.queries.incidents_sql import build_incident_runs_query
from loglantern.schema import INBOX_SCHEMA, REPO_SCHEMA
from loglantern.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    assert_same_rows,
    deployment,
    make_df,
    heartbeat,
    make_log,
    make_outage_logs,
    make_request,
    requests,
    collect_rows,
    get_sort_input_counts,
    run_sql,
    make_signal,
    stopping,
    values,
)


def test_scheduled_evaluations_match_point_in_time_results(spark, sample_dir):
    history = values(
        alert_schedule_job(spark, sample_dir), "evaluated_at", "alert_name", "row_count"
    )
    assert len(history) == len({row[:2] for row in history}) == 6 * 271 + 136 + 23
    for time, rule_count in (
        (ago(minutes=30), 8),
        (ago(minutes=5), 6),
        (ago(hours=21, minutes=30), 8),
    ):
        tick = f"TIMESTAMPTZ '{time}'"
        as_of_subquery = f"(FROM raw_logs WHERE ingest_timestamp <= {tick})"
        expected = run_sql(
            sample_dir,
            ALERT_EVALUATION_JOB.replace(AS_OF, tick).replace(
                "raw_logs", as_of_subquery
            ),
        )
        actual = {row for row in history if row[0] == time}
        assert len(actual) == rule_count and actual <= set(
            values(expected, "evaluated_at", "alert_name", "row_count")
        )


def test_resumed_single_rule_alert_schedule_writes_no_duplicates(spark, warehouse):
    logs = make_df(spark, requests(ago(minutes=20), 20, 20))
    intervals = {"alert_http_errors": 2 * BIN_WIDTH}
    with stopping(warehouse.alert_outbox):
        run_alert_schedule(
            logs, warehouse, Schedule(ago(minutes=35), ago(minutes=15)), intervals
        )
    states = run_alert_schedule(
        logs, warehouse, Schedule(ago(minutes=35), NOW), intervals
    )

    firing_times = [ago(minutes=20), ago(minutes=10)]
    assert sorted(values(states, "evaluated_at")) == [
        ago(minutes=30),
        *firing_times,
        NOW,
    ]
    outbox = sorted(values(warehouse.alert_outbox.read(), "evaluated_at", "payload"))
    assert [time for time, _ in outbox] == firing_times and json.loads(outbox[0][1])[
        "timestamp"
    ] == "2025-03-31T22:10:00Z"
    with pytest.raises(ValueError, match="five minutes"):
        run_alert_schedule(
            logs,
            warehouse,
            Schedule(NOW, NOW),
            ALERT_INTERVALS | {"alert_any_signal": HOUR / 7},
        )


def test_incident_schedule_matches_individual_runs(spark, sample_dir):
    ticks = [f"TIMESTAMPTZ '{NOW - step * BIN_WIDTH}'" for step in range(6)]
    runs = incident_schedule_job(spark, sample_dir, Schedule(NOW - 5 * BIN_WIDTH, NOW))
    assert assert_matches_sql(runs, sample_dir, build_incident_runs_query(ticks)) == 6


def test_resumed_schedule_files_incident_once_with_point_in_time_evidence(
    spark, warehouse, tmp_path
):
    logs = make_df(
        spark,
        [
            *make_outage_logs(),
            make_request(NOW - BIN_WIDTH + MICROSECOND, duration_ms=7.0),
        ],
    )
    repos = make_df(
        spark, [{"entry_id": 1, "service": "backend", "repo": "shop/api"}], REPO_SCHEMA
    )
    schedule = Schedule(NOW - 2 * BIN_WIDTH, NOW)
    with stopping(warehouse.incident_runs):
        run_incident_schedule(logs, repos, warehouse, schedule)
    for _ in range(2):
        runs = run_incident_schedule(logs, repos, warehouse, schedule).orderBy(
            "run_time"
        )
    assert values(runs, "outcome", "filed_at") == [
        ("no_anomalies", None),
        ("filed", NOW - BIN_WIDTH),
        ("repeat", NOW - BIN_WIDTH),
    ]

    expected = run_incident_workflow(
        logs, repos, Warehouse(spark, tmp_path / "alone"), NOW - BIN_WIDTH
    ).incident
    assert values(warehouse.incident_outbox.read(), "signal_id", "body") == values(
        expected, "signal_id", "body"
    )


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.view_name)
def test_baseline_is_not_sorted_per_tick(spark, detector):
    bin_count = 100
    rows = [deployment(ago(hours=1), "r1")]
    for step in range(bin_count):
        time = NOW - step * BIN_WIDTH - MINUTE
        rows += requests(time, 20, step % 3, duration_ms=2000.0 + step)
        rows += [
            heartbeat(time),
            make_log(time, service="forwarder", event_type="batch_retry"),
        ]
        rows += [
            make_log(
                time,
                severity="ERROR",
                error_type="Timeout",
                error_signature="Timeout:/cart",
            )
        ] * 3
    result = detector.find(make_df(spark, rows), Schedule(NOW - 50 * BIN_WIDTH, NOW))
    assert bin_count <= max(get_sort_input_counts(result)) <= 5 * bin_count


@pytest.mark.parametrize(
    "detection", [0 * BIN_WIDTH, 7 * MINUTE, 3 * BIN_WIDTH, HOUR, 2 * HOUR]
)
def test_sliding_baseline_matches_per_tick_baseline(spark, detection):
    times = [
        NOW - step * BIN_WIDTH + offset * MICROSECOND
        for step in range(-2, 40)
        if step % 7
        for offset in (-1, 0, 1)
    ]
    rows = [
        row
        for n, time in enumerate(times)
        for row in requests(time, 5, n * n % 5, route=f"/{n % 2}")
    ]
    logs = make_df(spark, rows)
    schedule = Schedule(NOW - 20 * BIN_WIDTH, NOW - BIN_WIDTH)
    keys = ["route"]
    per_tick = with_baseline(
        aggregate_by_bin(logs, schedule, HOUR, keys, detectors.failure_rate),
        keys,
        detection,
    )
    expected = collect_rows(per_tick.filter(is_recent(detection)))
    assert expected
    assert_same_rows(
        collect_rows(
            get_recent_bins(
                logs, schedule, HOUR, detection, keys, detectors.failure_rate
            )
        ),
        expected,
    )


def test_evidence_sorts_only_latest_rows_before_each_tick(spark):
    ties = [make_request(NOW - BIN_WIDTH, duration_ms=float(-n)) for n in range(30)]
    logs = make_df(
        spark, [*(make_request(ago(seconds=n / 2)) for n in range(3000)), *ties]
    )
    ticks = [NOW - BIN_WIDTH, NOW, NOW + BIN_WIDTH]
    inbox = make_df(
        spark,
        [make_signal(n, detected_at=tick) for n, tick in enumerate(ticks)],
        INBOX_SCHEMA,
    )
    with mock.patch.object(evidence, "attach", wraps=evidence.attach) as attach_spy:
        runs = inbox.selectExpr("*", "detected_at AS run_time")
        result = evidence.evidence_text(runs, logs, Schedule(ticks[0], ticks[-1]))
    assert max(get_sort_input_counts(attach_spy.call_args.args[1])) < 100

    tables = dict(values(result, "run_time", "evidence_table"))
    for tick in ticks:
        assert [tables[tick]] == values(
            evidence.evidence_text_of_one(inbox.limit(1), logs, tick), "evidence_table"
        )
