import json
import re
from collections import defaultdict
from datetime import datetime

import pytest

from loglantern.functions.clock import BIN_WIDTH
from loglantern.operators.diagnosis import diagnosis_text
from loglantern.operators.evidence import (
    SUMMARY_FIGURES,
    evidence_text,
    evidence_text_of_one,
    prefilter_evidence_logs,
    with_evidence_flag,
)
from loglantern.operators.incidents import (
    IncidentPolicy,
    classify_incidents,
    route_incidents,
)
from loglantern.plans.incidents import (
    publish_inbox_payloads,
    publish_inbox_reports,
    run_incident_workflow,
)
from loglantern.queries import incidents, incidents_sql
from loglantern.schema import INBOX_SCHEMA, REPO_SCHEMA, camel_case
from loglantern.sources.snapshot import read_table
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    deployment,
    make_df,
    make_outage_logs,
    make_request,
    collect_rows,
    run_sql,
    make_signal,
    stopping,
    values,
)

DISPLAY_COLUMNS = "ingest_timestamp service severity route status_code duration_ms deployment_sha error_type error_signature"
FIXABLE_SIGNAL_FIELDS = {
    "anomaly_type": "high_latency",
    "severity": "Critical",
    "route": "/cart",
}


def repos(spark, **repo_by_service):
    entries = [
        {"entry_id": i, "service": service, "repo": repo_by_service[service]}
        for i, service in enumerate(repo_by_service)
    ]
    return make_df(spark, entries, REPO_SCHEMA)


def group_rows_by(table, key):
    groups = defaultdict(list)
    for row in collect_rows(table):
        groups[row[key]].append(row)
    return groups


def test_each_policy_gate_fails_independently(spark):
    overrides_by_gate = {
        "none": {},
        "repo": {"service": "api-gateway"},
        "type": {"anomaly_type": "FORWARDER_STALE"},
        "scope": {"route": ""},
        "hint": {"route": "/never-logged"},
        "severity": {"severity": "warning"},
    }
    inbox = make_df(
        spark,
        [
            make_signal(i, **FIXABLE_SIGNAL_FIELDS | overrides)
            for i, overrides in enumerate(overrides_by_gate.values())
        ],
        INBOX_SCHEMA,
    )
    flagged_signals = with_evidence_flag(inbox, make_df(spark, [make_request()]), NOW)
    classified = classify_incidents(
        route_incidents(flagged_signals, repos(spark, backend="shop/api"), "<unset>")
    )
    assert values(classified.orderBy("signal_id"), "failed_gates", "action") == [
        ([], "auto_candidate"),
        *(([gate], "issue_only") for gate in list(overrides_by_gate)[1:]),
    ]


def test_routing_prefers_fallback_repo_over_first_entry(spark):
    inbox = make_df(spark, [make_signal(1)], INBOX_SCHEMA)
    repo_mapping = repos(spark, backend="<todo>", web="shop/web", b="shop/b")
    assert values(
        route_incidents(inbox, repo_mapping), "target_repo", "matched_by"
    ) == [("shop/web", "first_entry")]
    assert values(
        route_incidents(inbox, repo_mapping, "shop/ops"), "target_repo", "matched_by"
    ) == [("shop/ops", "fallback")]
    assert values(
        route_incidents(inbox, repos(spark)), "target_repo", "matched_by"
    ) == [(None, None)]


def test_evidence_text_matches_python_reference(spark, data_dir):
    def format_cell(value):
        text = (
            value.replace(tzinfo=None).isoformat()
            if isinstance(value, datetime)
            else str(value)
        )
        return "N/A" if value is None else text.replace("|", "\\|")[:100]

    evidence_by_signal = group_rows_by(
        run_sql(data_dir, f"FROM ({incidents_sql.EVIDENCE_ROWS}) ORDER BY row_rank"),
        "signal_id",
    )
    summaries = group_rows_by(
        run_sql(data_dir, incidents_sql.EVIDENCE_SUMMARY), "signal_id"
    )
    for actual in collect_rows(incidents.evidence_text(spark, data_dir)):
        body = [
            [format_cell(row[column]) for column in DISPLAY_COLUMNS.split()]
            for row in evidence_by_signal[actual["signal_id"]]
        ]
        table = "\n".join(
            f"| {' | '.join(line)} |"
            for line in [DISPLAY_COLUMNS.split(), ["---"] * 9, *body]
        )
        assert actual["evidence_table"] == (table if body else None)
        assert (table if body else "No matching log rows") in actual["evidence_text"]
        (summary,) = summaries.pop(actual["signal_id"])
        summary_lines = [
            f"- {name}: {format_cell(summary[name])}" for name in SUMMARY_FIGURES
        ]
        assert actual["evidence_text"].splitlines()[-5:] == summary_lines
    assert not summaries


@pytest.mark.parametrize(("recent_matches", "rows_read"), [(10, 11), (9, 12)])
def test_single_signal_prefilter_prunes_logs_without_changing_evidence(
    spark, recent_matches, rows_read
):
    older_rows = [
        make_request(ago(days=3)),
        make_request(ago(hours=1, microseconds=1)),
        make_request(ago(days=2), route="/other"),
    ]
    recent_rows = [
        make_request(route="/other"),
        make_request(service="other"),
        *[make_request(ago(hours=1))] * recent_matches,
    ]
    inbox = make_df(spark, [make_signal(1, route="/cart", error_type="")], INBOX_SCHEMA)
    logs = make_df(spark, older_rows + recent_rows)
    filtered_logs = prefilter_evidence_logs(inbox.first(), logs, NOW)
    assert filtered_logs.count() == rows_read
    assert collect_rows(evidence_text_of_one(inbox, logs, NOW)) == collect_rows(
        evidence_text(inbox, logs, NOW)
    )


def test_cells_are_escaped_then_truncated_by_code_points(spark):
    logs = make_df(spark, [make_request(route="😀" * 99 + "|tail")])
    (table,) = values(
        evidence_text(make_df(spark, [make_signal(1)], INBOX_SCHEMA), logs, NOW),
        "evidence_table",
    )
    assert f"| {'😀' * 99}\\ | 200 |" in table


def test_diagnosis_matches_anomaly_type(spark):
    anomaly_types = ["HIGH_LATENCY", "POST_DEPLOYMENT_ERROR", None]
    inbox = make_df(
        spark,
        [
            make_signal(i, anomaly_type=anomaly_type)
            for i, anomaly_type in enumerate(anomaly_types)
        ],
        INBOX_SCHEMA,
    )
    failed_request = make_request(
        duration_ms=2e7, severity="ERROR", error_signature="E"
    )
    logs = make_df(spark, [deployment(ago(hours=1), "r2"), failed_request])
    latency_text, deployment_text, error_text = values(
        diagnosis_text(inbox, logs, NOW).orderBy("signal_id"), "diagnosis"
    )
    assert {"- p95_30m: 20000000.0", "- spike_start: N/A", "- running_sha: r2"} <= set(
        latency_text.splitlines()
    )
    assert {"- deployed_at: 2025-03-31T21:30:00Z", "- rate_after: 1.0"} <= set(
        deployment_text.splitlines()
    )
    assert {"- error_rate_2h: 0.5", "- top_signatures: [E]"} <= set(
        error_text.splitlines()
    )


def test_payloads_round_trip_selected_signals(spark, warehouse, odd_dir):
    def deserialize_signal(fields):
        timestamp_columns = ("detected_at", "time_window_start", "time_window_end")
        row = {name: fields[camel_case(name)] for name in INBOX_SCHEMA.names[1:]}
        return row | {
            name: row[name] and datetime.fromisoformat(row[name])
            for name in timestamp_columns
        }

    ranking_query = (
        f"SELECT signal_id, run_time, signal_rank FROM ({incidents_sql.SELECT_SIGNALS})"
    )
    selected_signals = run_sql(
        odd_dir,
        f"FROM ({ranking_query}) JOIN signal_inbox USING (signal_id) ORDER BY signal_rank",
    )
    signals_by_run = group_rows_by(selected_signals, "run_time")
    publish_inbox_payloads(read_table(spark, odd_dir, "signal_inbox"), warehouse)
    for actual in collect_rows(
        publish_inbox_payloads(read_table(spark, odd_dir, "signal_inbox"), warehouse)
    ):
        payload = json.loads(actual["payload"])
        signals = signals_by_run.pop(actual["run_time"])
        assert (actual["signal_id"], actual["signal_count"]) == (
            signals[0]["signal_id"],
            len(signals),
        )
        for fields, row in zip(
            [payload, *payload["allSignals"]], [signals[0], *signals], strict=True
        ):
            expected_dimensions = (
                {"service": "backend"}
                if row["dimensions"] == '{"service":"backend"}'
                else None
            )
            assert (
                deserialize_signal(fields).items()
                <= (row | {"dimensions": expected_dimensions}).items()
            )
    assert not signals_by_run


def test_report_selection_titles_and_policy_match_sql(spark, data_dir):
    reports = incidents.incident_reports(spark, data_dir).drop("body")
    assert assert_matches_sql(
        reports, data_dir, incidents_sql.INCIDENT_REPORTS_WITHOUT_BODY
    )


def test_workflow_reports_top_ranked_signal(spark, data_dir):
    incident = incidents.incident_workflow_job(spark, data_dir).drop("body")
    assert (
        assert_matches_sql(
            incident, data_dir, incidents_sql.INCIDENT_WORKFLOW_WITHOUT_BODY
        )
        == 1
    )


def test_report_sections_are_ordered_and_publishing_is_idempotent(spark, warehouse):
    long_fields = {
        name: "x" * 300
        for name in ("severity", "deployment_sha", "error_type", "error_signature")
    }
    logs = make_df(
        spark, [make_request(route="/" * 200, service="s" * 200, **long_fields)] * 10
    )
    signal_fields = FIXABLE_SIGNAL_FIELDS | {
        "alert_name": "Slow | page",
        "signal_name": "",
        "route": "/" * 200,
        "service": "s" * 200,
    }
    inbox = make_df(
        spark,
        [make_signal(i, anomaly_score=20.0 - i, **signal_fields) for i in range(12)],
        INBOX_SCHEMA,
    )
    repo_mapping = repos(spark, backend="shop/api")
    for _ in range(2):
        reports = publish_inbox_reports(
            inbox, logs, repo_mapping, warehouse, NOW, IncidentPolicy(handoff=False)
        )

    (body,) = values(reports, "body")
    expected_fragments = [
        "| alert_name | Slow \\| page |",
        "| signal_name | N/A |",
        "- signal_count: 12",
        "| 11.0 |",
        "## Evidence",
    ]
    expected_fragments += [
        "- action: auto_candidate",
        "- target_repo: shop/api",
        "- handoff_status: disabled",
        "- [ ]",
    ]
    assert sorted(expected_fragments, key=body.index) == expected_fragments
    assert "| 10.0 |" not in body
    assert (
        len(re.search("## Evidence\n\n(.*)\n\n## Decision", body, re.DOTALL)[1]) == 6000
    )


def test_workflow_deduplicates_incident_across_restart_and_next_run(spark, warehouse):
    logs = make_df(spark, make_outage_logs())
    repo_mapping = repos(spark, backend="shop/api")
    with stopping(warehouse.incident_runs):
        run_incident_workflow(logs, repo_mapping, warehouse, NOW)
    for as_of in (NOW, NOW + BIN_WIDTH):
        run = run_incident_workflow(logs, repo_mapping, warehouse, as_of)
        assert values(
            run.incident, "max_anomaly_score", "evidence_count", "failed_gates"
        ) == [(28.0, 10, ["scope"])]

    outbox_rows = values(
        warehouse.incident_outbox.read(), "run_time", "target_repo", "labels"
    )
    assert outbox_rows == [(NOW, "shop/api", ["anomaly", "observability", "critical"])]
    run_history = values(
        warehouse.incident_runs.read(),
        "run_time",
        "anomaly_count",
        "action",
        "filed",
        "outcome",
    )
    assert sorted(run_history) == [
        (NOW, 1, "issue_only", True, "filed"),
        (NOW + BIN_WIDTH, 1, "issue_only", False, "repeat"),
    ]


@pytest.mark.parametrize(
    ("repo", "options", "signals"),
    [
        ("shop/api", {"dry_run": True}, 1),
        ("<todo>", {}, 1),
        ("shop/api", {"policy": IncidentPolicy(28.5)}, 0),
    ],
    ids=["dry run", "no usable repository", "no signal"],
)
def test_run_is_recorded_when_no_incident_is_filed(
    spark, warehouse, repo, options, signals
):
    run = run_incident_workflow(
        make_df(spark, make_outage_logs()),
        repos(spark, backend=repo),
        warehouse,
        NOW,
        **options,
    )
    assert run.incident.count() == signals
    assert not warehouse.incident_outbox.exists()
    run_history = values(
        warehouse.incident_runs.read(), "anomaly_count", "dry_run", "filed"
    )
    assert run_history == [(signals, "dry_run" in options, False)]
