"""Select signals as incidents, route them to repositories and check eligibility for automatic remediation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import bin_start, timestamp_literal
from loglantern.functions.values import non_empty
from loglantern.operators.baselines import AsOf, Schedule
from loglantern.operators.matching import broadcast_if_small
from loglantern.operators.ranking import top_n_per_group
from loglantern.operators.signals import SCOPE_COLUMNS, signal_order, strongest

# Remediation policy: anomaly types that a code change can fix, keywords that suggest a code defect, and
# the signal severities that qualify.
ACTIONABLE_TYPES = (
    "APPLICATION_ERROR",
    "FRONTEND_API_ERROR_SPIKE",
    "POST_DEPLOYMENT_ERROR",
    "HIGH_LATENCY",
)
CODE_HINTS = (
    "route",
    "file",
    "stack",
    "exception",
    "deployment",
    "regression",
    "api",
    "component",
)
HIGH_SEVERITIES = ("error", "critical")

INCIDENT_KEYS = ("signal_name", "service", "time_window_start", "dimensions")


@dataclass(frozen=True)
class IncidentPolicy:
    """Settings for per-run signal selection and incident handling.

    ``handoff`` allows automatic remediation. ``diagnose`` adds ``diagnosis_text`` to the reports.
    """

    score_threshold: float = 1.5
    signals_per_run: int = 50
    fallback_repo: str | None = None
    handoff: bool = True
    diagnose: bool = False


DEFAULT_POLICY = IncidentPolicy()


def select_signals(
    inbox: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select the highest-scoring reported signals per five-minute run, adding ``run_time`` and ``signal_rank``."""
    eligible = inbox.filter(F.col("anomaly_score") >= policy.score_threshold)
    order = [
        F.desc("anomaly_score"),
        F.desc_nulls_last("time_window_start"),
        "signal_id",
    ]
    with_run_time = eligible.withColumn("run_time", bin_start("detected_at"))
    return top_n_per_group(
        with_run_time, ["run_time"], order, policy.signals_per_run, "signal_rank"
    )


def select_detected_signals(
    signals: DataFrame, as_of: AsOf, policy: IncidentPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select from detector output as ``select_signals`` does, at a point in time or on a schedule.

    ``signal_id`` is stable across runs, even if the timestamps in ``dimensions`` change.
    """
    eligible = signals.filter(F.col("anomaly_score") >= policy.score_threshold)
    limit = policy.signals_per_run
    if not isinstance(as_of, Schedule):
        eligible = strongest(eligible, limit).withColumn(
            "as_of", timestamp_literal(as_of)
        )
    scope = F.from_json(
        "dimensions",
        ", ".join(f"{name} string" for name in (*SCOPE_COLUMNS, "event_type")),
    )
    metadata_columns = {
        "signal_id": F.xxhash64("signal_name", "time_window_start", F.to_json(scope)),
        "detected_at": F.col("as_of"),
        "run_time": F.col("as_of"),
    }
    return (
        top_n_per_group(eligible, ["as_of"], signal_order(), limit, "signal_rank")
        .withColumns(metadata_columns)
        .drop("as_of")
    )


def incident_run_metrics(selected_signals: DataFrame) -> DataFrame:
    """Summarize each run with its signal count, high-severity count and top-ranked signal."""

    def get_top_signal_value(column: str) -> Column:
        return F.min_by(column, "signal_rank")

    return selected_signals.groupBy("run_time").agg(
        F.count("*").alias("anomaly_count"),
        F.count_if(_is_high_severity()).alias("critical_count"),
        get_top_signal_value("anomaly_score").alias("max_anomaly_score"),
        get_top_signal_value("signal_name").alias("top_signal"),
        get_top_signal_value("service").alias("top_service"),
        get_top_signal_value("anomaly_type").alias("top_anomaly_type"),
    )


def is_usable_repo(column: str) -> Column:
    """Check that the repository name is not null, empty or a ``<placeholder>``."""
    return F.coalesce(~non_empty(column).startswith("<"), F.lit(False))


def route_incidents(
    signals: DataFrame, repos: DataFrame, fallback_repo: str | None = None
) -> DataFrame:
    """Add ``target_repo`` and ``matched_by``, trying the service's repository, the fallback, then the first mapping.

    A later entry in ``repos`` overrides a service's repository but keeps its original position in the mapping.
    """
    mappings = repos.groupBy("service").agg(
        F.max_by("repo", "entry_id").alias("repo"), F.min("entry_id").alias("place")
    )
    valid_mappings = mappings.filter(is_usable_repo("repo"))
    service_repos = valid_mappings.filter(F.col("service") != "").select(
        "service", F.col("repo").alias("own_repo")
    )
    first_repo = valid_mappings.agg(F.min_by("repo", "place")).scalar()

    repo_by_source = {
        "service": F.col("own_repo"),
        "fallback": F.lit(fallback_repo or None),
        "first_entry": F.col("first_repo"),
    }
    routing_columns = {
        "target_repo": F.coalesce(*repo_by_source.values()),
        "matched_by": F.coalesce(
            *(
                F.when(repo.isNotNull(), source)
                for source, repo in repo_by_source.items()
            )
        ),
    }
    candidates = signals.join(
        broadcast_if_small(service_repos), "service", "left"
    ).withColumn("first_repo", first_repo)
    return candidates.withColumns(routing_columns).drop("own_repo", "first_repo")


def classify_incidents(incidents: DataFrame) -> DataFrame:
    """Add ``failed_gates``, ``safe_to_automate`` and ``action`` to routed signals with a ``has_evidence`` column."""
    description = F.concat_ws(
        " ", "alert_name", "signal_name", "error_type", "error_signature", "service"
    )
    checks = {
        "repo": is_usable_repo("target_repo"),
        "type": F.upper("anomaly_type").isin(*ACTIONABLE_TYPES),
        "scope": F.concat_ws("", "route", "error_signature", "deployment_sha") != "",
        "hint": F.col("has_evidence")
        | F.lower(description).rlike("|".join(CODE_HINTS)),
        "severity": _is_high_severity(),
    }
    failed_checks = F.array_compact(
        F.array(
            *(
                F.when(condition, None).otherwise(name)
                for name, condition in checks.items()
            )
        )
    )
    is_safe = F.size("failed_gates") == 0
    return incidents.withColumn("failed_gates", failed_checks).withColumns(
        {
            "safe_to_automate": is_safe,
            "action": F.when(is_safe, "auto_candidate").otherwise("issue_only"),
        }
    )


def incident_titles(signals: DataFrame) -> DataFrame:
    """Add the issue ``title`` and ``labels`` for each incident."""
    name = F.coalesce("alert_name", F.lit("Anomaly Signal"))
    scope = F.coalesce(
        *map(non_empty, ("route", "error_signature", "service")), F.lit("unknown scope")
    )
    severity = F.lower(F.coalesce(non_empty("severity"), F.lit("error")))
    return signals.withColumns(
        {
            "title": F.format_string("[Anomaly] %s (%s)", name, scope),
            "labels": F.array(F.lit("anomaly"), F.lit("observability"), severity),
        }
    )


def merge_reports(
    inbox: DataFrame, policy: IncidentPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate reports into one incident per signal and time bin, using the latest report's details.

    Supports batch and streaming input.
    """
    latest_report = F.max(
        F.struct("detected_at", "signal_id", "severity", "anomaly_score")
    )
    return (
        inbox.filter(F.col("anomaly_score") >= policy.score_threshold)
        .groupBy(*INCIDENT_KEYS)
        .agg(
            F.count("*").alias("report_count"),
            F.min("detected_at").alias("first_detected_at"),
            F.max("detected_at").alias("last_detected_at"),
            F.max("anomaly_score").alias("max_anomaly_score"),
            *(
                latest_report[column].alias(column)
                for column in ("signal_id", "severity", "anomaly_score")
            ),
        )
    )


def _is_high_severity() -> Column:
    return F.lower("severity").isin(*HIGH_SEVERITIES)
