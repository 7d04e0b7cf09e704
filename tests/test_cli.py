"""End-to-end tests of the operator CLI, from ingesting an outage's log exports to filing an incident."""

import shlex

import pytest

from loglantern.cli import main
from loglantern.cli.reports import REPORTS, run_report
from loglantern.schema import INBOX_SCHEMA, REVIEW_SCHEMA
from loglantern.settings import DEFAULTS
from loglantern.sources.warehouse import Warehouse
from tests.odd_rows import as_json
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
    write_parquet,
)

AS_OF = f"--as-of {NOW.isoformat()}"


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command):
        main(["--warehouse", warehouse.root, *shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_outage_drill_is_ingested_detected_filed_and_purged(run, warehouse, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    rows = [
        *make_outage_logs(route=None, deployment_sha="drill"),
        deployment(ago(minutes=20), "drill"),
        make_request(ago(days=9)),
    ]
    (exports_dir / "1.jsonl").write_text("\n".join(map(as_json, rows)))

    output = run(
        f"incident --exports {exports_dir} {AS_OF} --repo backend=shop/api --diagnose"
    )
    assert "auto_candidate" in output
    ((handoff_status, body),) = values(
        warehouse.incident_outbox.read(), "handoff_status", "body"
    )
    assert handoff_status == "pending"
    assert "- rate_after: 0.6" in body
    assert "|28.0 " in run(
        f"sql 'SELECT anomaly_score FROM post_deployment_anomalies' {AS_OF}"
    )
    assert "shop/api" in run("sql 'SELECT target_repo FROM incident_outbox'")
    assert "drill" not in run(f"--set 'deployment_reach=10 minutes' detect {AS_OF}")

    assert run("""purge 'deployment_sha = "drill"'""") == "rewrote 2025-03-31\n"
    run("compact")
    assert warehouse.logs.read().count() == 1
    superseded = run("superseded").splitlines()
    assert all("/_retired/" in line for line in superseded)
    assert sum(line.startswith(warehouse.logs.root.path) for line in superseded) == 2


def test_rows_failing_validation_remain_in_landing_table(run, warehouse, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "1.jsonl").write_text(
        "\n".join(map(as_json, [make_request(), make_request(route=None)]))
    )
    run(f"ingest {tmp_path}/exports --require 'routed=route IS NOT NULL'")
    assert values(warehouse.logs.read(), "route") == ["/cart"]
    assert "|400 " in run("sql 'SELECT sum(statusCode) FROM landing_columns'")


def test_batch_and_streaming_jobs_populate_output_tables(run, warehouse, tmp_path):
    write_parquet(tmp_path / "logs.parquet", make_outage_logs(duration_ms=5.0))
    write_parquet(tmp_path / "inbox" / "1.parquet", [make_signal(1)], INBOX_SCHEMA)
    for command in (
        f"setup --load {tmp_path}/logs.parquet",
        "monitor --incremental --granularities '1 hour' --slices route --metric 'slowest=max(duration_ms)'",
        f"model --trees 5 {AS_OF}",
        f"inbox {tmp_path}/inbox {AS_OF}",
        f"watch-inbox {tmp_path}/inbox",
        "watch metric_bins",
    ):
        run(command)
    populated_tables = {
        name for name, table in warehouse.tables().items() if not table.read().isEmpty()
    }
    assert populated_tables == {
        *(
            "logs",
            "profile",
            "drift",
            "model_scores",
            "report_outbox",
            "payload_outbox",
        ),
        *("incidents", "request_durations", "metric_bins", "profiled_days"),
    }


def test_streaming_jobs_read_merged_files_and_preserve_output_after_compaction(
    run, warehouse, tmp_path
):
    rows = [
        *make_outage_logs(),
        heartbeat(ago(hours=1)),
        *[make_request(ago(days=1), insert_id="twice")] * 2,
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "1.jsonl").write_text("\n".join(map(as_json, rows)))
    run(f"merge {tmp_path}/exports")
    run(f"watch-signals {NOW.isoformat()} {NOW.isoformat()}")
    for _ in range(2):
        for table in ("unique_logs", "http_alerts", "outages"):
            run(f"watch {table}")
        run("compact")
    output_tables = [
        warehouse.unique_logs,
        warehouse.http_alerts,
        warehouse.outages,
        warehouse.signal_history,
    ]
    assert [table.read().count() for table in output_tables] == [len(rows) - 1, 2, 1, 1]


def test_alerts_dashboard_and_retraining(spark, run, warehouse, tmp_path):
    warehouse.logs.append(make_df(spark, make_outage_logs(duration_ms=5.0)))
    review = {
        "service": "backend",
        "started_at": ago(minutes=5),
        "ended_at": NOW,
        "verdict": "confirmed",
    }
    write_parquet(tmp_path / "reviews.parquet", [review], REVIEW_SCHEMA)

    assert "TRIGGERED" not in run(f"alerts {AS_OF} --rules alert_forwarder_stale")
    assert "TRIGGERED" in run(f"alerts {AS_OF}")
    assert warehouse.alert_states.read().count() == 8
    run(f"dashboard {AS_OF} --output {tmp_path}/tiles")
    assert len(Warehouse(spark, f"{tmp_path}/tiles").tables()) == 14
    assert "28.0" in run(f"incident {AS_OF} --dry-run")
    assert (
        len(warehouse.detections.load_ids("")) == 1
    ), "the three jobs share one detection"
    run(f"model --trees 5 --reviews {tmp_path}/reviews.parquet {AS_OF}")
    assert values(warehouse.models.history(), "training_rows") == [3]
    assert warehouse.model_scores.read().count() == 2


def test_columns_flag_writes_column_profiles(run, warehouse, tmp_path):
    write_parquet(tmp_path / "logs.parquet", requests(NOW, 30, 30))
    write_parquet(tmp_path / "calm.parquet", requests(ago(days=40), 30))
    run(f"setup --load {tmp_path}/logs.parquet")
    run(
        f"monitor --columns --baseline {tmp_path}/calm.parquet --granularities '1 hour' --slices"
    )
    assert values(warehouse.numeric_drift.read(), "column_name", "ks_statistic") == [
        ("status_code", 1.0)
    ]
    assert {
        "completeness",
        "numeric_profile",
        "frequent_values",
        "cardinality",
    } < warehouse.tables().keys()


def test_reports_use_configured_service_names(spark, run, warehouse):
    warehouse.logs.append(
        make_df(spark, [make_log(service="web", severity="ERROR", page="/broken")])
    )
    assert "/broken" in run(f"--set frontend=web report frontend_api_errors {AS_OF}")
    assert "/broken" not in run(f"report frontend_api_errors {AS_OF}")
    assert all(
        run_report(name, warehouse.logs.read(), NOW, DEFAULTS).columns
        for name in REPORTS
    )


def test_rejects_unknown_setting(run):
    with pytest.raises(SystemExit):
        run("--set treshold=2 detect")
