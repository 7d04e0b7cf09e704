"""Incident outputs for each run: a human-readable Markdown report and a machine-readable JSON payload."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from loglantern.functions import markdown
from loglantern.functions.clock import format_iso_timestamp
from loglantern.functions.json_text import parse_strict_object, append_raw_field
from loglantern.functions.values import collect_list_by_rank
from loglantern.operators.baselines import AsOf
from loglantern.operators.diagnosis import diagnosis_text
from loglantern.operators.evidence import evidence_text
from loglantern.operators.incidents import (
    DEFAULT_POLICY,
    IncidentPolicy,
    classify_incidents,
    incident_titles,
    route_incidents,
)
from loglantern.schema import INBOX_SCHEMA, camel_case

# Fields of the report's two tables, in display order.
SIGNAL_DETAIL_COLUMNS = (
    "alert_name",
    "severity",
    "anomaly_type",
    "signal_name",
    "service",
    "route",
    "error_type",
    "error_signature",
    "deployment_sha",
    "anomaly_score",
    "baseline",
    "actual",
    "time_window",
    "sql_view",
    "detected_at",
)
OVERVIEW_COLUMNS = (
    "signal_name",
    "service",
    "route",
    "anomaly_score",
    "actual",
    "baseline",
    "severity",
)
MAX_OVERVIEW_ROWS = 10
MAX_EVIDENCE_CHARS = 6000

GATE_REASONS = {
    "repo": "no usable repository is configured for this service",
    "type": "a code change is unlikely to cure this type of anomaly",
    "scope": "the signal names no route, error signature or revision",
    "hint": "neither the signal nor the logs point at code",
    "severity": "the signal is milder than an error",
}
CHECKLIST = """\
- [ ] See whether the signal is still active.
- [ ] Read the service's logs of the time window.
- [ ] Compare the running revision with the one before it.
- [ ] After a fix, watch the figure return to its baseline."""

PAYLOAD_SOURCE = "loglantern"


def incident_reports(
    selected: DataFrame,
    logs: DataFrame,
    repos: DataFrame,
    as_of: AsOf,
    policy: IncidentPolicy = DEFAULT_POLICY,
    gather_evidence: Callable[..., DataFrame] = evidence_text,
) -> DataFrame:
    """Build one row per run: its top signal with evidence, repository, policy decision, ``title`` and ``body``."""
    overview_row = markdown.format_table_row(
        [markdown.format_cell(_as_text(column)) for column in OVERVIEW_COLUMNS]
    )
    top_rows = F.slice(
        collect_list_by_rank("signal_rank", overview_row), 1, MAX_OVERVIEW_ROWS
    )
    runs = selected.groupBy("run_time").agg(
        F.count("*").alias("signal_count"),
        markdown.table(OVERVIEW_COLUMNS, top_rows).alias("overview"),
    )
    top_signals = selected.filter(F.col("signal_rank") == 1)
    with_evidence = gather_evidence(top_signals, logs, as_of)
    incidents = incident_titles(
        classify_incidents(route_incidents(with_evidence, repos, policy.fallback_repo))
    )
    handoff_status = F.when(
        F.col("safe_to_automate"), "pending" if policy.handoff else "disabled"
    ).otherwise("skipped")
    reports = incidents.join(runs, "run_time").withColumn(
        "handoff_status", handoff_status
    )
    if policy.diagnose:
        reports = reports.join(
            diagnosis_text(top_signals, logs, as_of), "signal_id", "left"
        )
    return reports.withColumn("body", _render_body(policy))


def incident_payloads(selected: DataFrame) -> DataFrame:
    """Build one JSON notification per run: its top signal, with all selected signals nested in it."""
    runs = selected.groupBy("run_time").agg(
        F.min_by("signal_id", "signal_rank").alias("signal_id"),
        F.count("*").alias("signal_count"),
        collect_list_by_rank("signal_rank", _signal_json()).alias("signals"),
    )
    top_signal_json = append_raw_field(
        F.col("signals")[0], "source", F.lit(f'"{PAYLOAD_SOURCE}"')
    )
    payload = append_raw_field(
        top_signal_json,
        "allSignals",
        F.format_string("[%s]", F.array_join("signals", ",")),
    )
    return runs.withColumn("payload", payload).drop("signals")


def _signal_json() -> Column:
    fields = [
        (
            format_iso_timestamp(field.name)
            if field.dataType == TimestampType()
            else F.col(field.name)
        ).alias(camel_case(field.name))
        for field in INBOX_SCHEMA
        if field.name not in ("signal_id", "dimensions")
    ]
    dimensions = F.col("dimensions")
    dimensions_json = F.when(
        parse_strict_object(dimensions).isNotNull(), dimensions
    ).otherwise("null")
    return append_raw_field(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}),
        "dimensions",
        dimensions_json,
    )


def _as_text(column: str) -> Column:
    if column == "time_window":
        return F.concat_ws(
            " to ",
            *(
                markdown.format_cell(format_iso_timestamp(f"time_window_{bound}"))
                for bound in ("start", "end")
            ),
        )
    return markdown.format_column(INBOX_SCHEMA[column])


def _render_body(policy: IncidentPolicy) -> Column:
    detail_rows = [
        markdown.format_table_row(
            [F.lit(column), markdown.format_cell(_as_text(column))]
        )
        for column in SIGNAL_DETAIL_COLUMNS
    ]
    decision_bullets = [
        markdown.format_bullet(column, F.col(column))
        for column in ("action", "target_repo")
    ]
    reasons = [
        F.when(
            F.array_contains("failed_gates", gate), f"- failed gate `{gate}`: {reason}"
        )
        for gate, reason in GATE_REASONS.items()
    ]
    return markdown.join_paragraphs(
        "## Signal",
        markdown.table(["field", "value"], F.array(*detail_rows)),
        "## Signals of this run",
        markdown.format_bullet("signal_count", F.col("signal_count")),
        F.col("overview"),
        "## Evidence",
        F.left("evidence_text", F.lit(MAX_EVIDENCE_CHARS)),
        *(["## Diagnosis", F.col("diagnosis")] if policy.diagnose else []),
        "## Decision",
        F.concat_ws(
            "\n",
            *decision_bullets,
            *reasons,
            markdown.format_bullet("handoff_status", F.col("handoff_status")),
        ),
        "## Checklist",
        CHECKLIST,
    )
