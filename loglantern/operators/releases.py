"""Reports that attribute errors to deployments."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import DAY, HOUR, MICROSECOND, bin_start, add_duration
from loglantern.functions.predicates import (
    is_deployment,
    is_error,
    is_failure,
    is_request,
)
from loglantern.functions.values import stack_rows
from loglantern.operators.periods import filter_lookback
from loglantern.operators.ranking import get_latest_rows, newest_first
from loglantern.operators.running_totals import with_prior_totals
from loglantern.operators.views import deployments
from loglantern.schema import EVENT_TIME
from loglantern.settings import FRONTEND
from loglantern.sources.scratch import materialize

REVISION_KEYS = ("service", "deployment_sha")
EVENT_COLUMNS = ("service", "environment", "deployment_sha", "severity")


def recent_deployments(logs: DataFrame, limit: int = 25) -> DataFrame:
    """Return the latest deployment events."""
    return get_latest_rows(deployments(logs), EVENT_COLUMNS, limit)


def deployment_timeline(
    logs: DataFrame, as_of: datetime, span: timedelta = 30 * DAY
) -> DataFrame:
    """Return all deployment events in the lookback period, newest first."""
    events = filter_lookback(deployments(logs), as_of, span).select(
        EVENT_TIME, *EVENT_COLUMNS
    )
    return events.orderBy(*newest_first(EVENT_COLUMNS))


def revision_starts(logs: DataFrame) -> DataFrame:
    """Return the first deployment time per non-null service and revision as ``deployed_at``."""
    valid_deployments = deployments(logs).dropna(subset=REVISION_KEYS)
    return valid_deployments.groupBy(*REVISION_KEYS).agg(
        F.min(EVENT_TIME).alias("deployed_at")
    )


def revision_error_counts(logs: DataFrame) -> DataFrame:
    """Count total and error events per revision and service."""
    return (
        logs.filter(F.col("deployment_sha").isNotNull())
        .groupBy("deployment_sha", "service")
        .agg(F.count("*").alias("total"), F.count_if(is_error()).alias("errors"))
    )


def errors_by_deployment(logs: DataFrame, limit: int = 25) -> DataFrame:
    """Return the revisions with the most error events, along with their error rates."""
    return (
        revision_error_counts(logs)
        .withColumn("error_rate", F.round(F.col("errors") / F.col("total"), 4))
        .orderBy(F.desc("errors"), F.desc("total"), "deployment_sha", "service")
        .limit(limit)
    )


def _get_latest_deployments(
    logs: DataFrame, limit: int, **metrics: Column
) -> DataFrame:
    """Return the latest deployments with their error metrics, computed in a single pass to avoid a join."""
    deployed_at = F.min(F.when(is_deployment(), F.col(EVENT_TIME))).alias("deployed_at")
    return (
        logs.filter(is_deployment() | is_error())
        .groupBy(*REVISION_KEYS)
        .agg(deployed_at, *(metric.alias(name) for name, metric in metrics.items()))
        .filter(F.col("deployed_at").isNotNull())
        .select("deployed_at", *REVISION_KEYS, *metrics)
        .orderBy(F.desc("deployed_at"), *REVISION_KEYS)
        .limit(limit)
    )


def _is_attributable_error() -> Column:
    return (
        is_error() & F.col("service").isNotNull() & F.col("deployment_sha").isNotNull()
    )


def post_deploy_errors(logs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest deployments with the all-time error count of each revision."""
    return _get_latest_deployments(
        logs, limit, post_deploy_errors=F.count_if(_is_attributable_error())
    )


def deployment_scorecard(
    logs: DataFrame, limit: int = 20, frontend: str = FRONTEND
) -> DataFrame:
    """Return the latest deployments with counts of total errors, frontend errors and distinct error types."""
    error_condition = _is_attributable_error()
    return _get_latest_deployments(
        logs,
        limit,
        total_errors=F.count_if(error_condition),
        frontend_errors=F.count_if(error_condition & (F.col("service") == frontend)),
        distinct_error_types=F.count_distinct(
            F.when(error_condition, F.col("error_type"))
        ),
    )


def deployment_impact(logs: DataFrame, reach: timedelta = 2 * HOUR) -> DataFrame:
    """Compute request counts and failure rates within ``reach`` before and after every deployment in the logs.

    ``new_signatures`` counts failed-request error signatures seen in the period after but not the period before.
    """
    requests = logs.filter(is_request() & F.col("service").isNotNull())
    traffic = requests.select(
        "service",
        F.col(EVENT_TIME).alias("time"),
        F.lit(1).alias("requests"),
        is_failure().cast("int").alias("failures"),
    )
    events = traffic.unionByName(
        _compute_new_signature_deltas(requests, reach), allowMissingColumns=True
    )

    start_index, deploy_index, end_index = range(3)
    boundaries = F.array(
        add_duration("deployed_at", -reach),
        "deployed_at",
        add_duration("deployed_at", reach + MICROSECOND),
    )
    probes = materialize(revision_starts(logs)).select(
        "*", F.posexplode(boundaries).alias("edge", "time")
    )
    totals = with_prior_totals(
        events, probes, "service", ["requests", "failures", "novelty"]
    )

    def get_total_at(measure: str, boundary_index: int) -> Column:
        return F.max(F.when(F.col("edge") == boundary_index, F.col(measure)))

    def sum_before(measure: str) -> Column:
        return get_total_at(measure, deploy_index) - get_total_at(measure, start_index)

    def sum_after(measure: str) -> Column:
        return get_total_at(measure, end_index) - get_total_at(measure, deploy_index)

    return totals.groupBy(*REVISION_KEYS, "deployed_at").agg(
        sum_before("requests").alias("requests_before"),
        sum_after("requests").alias("requests_after"),
        F.try_divide(sum_before("failures"), sum_before("requests")).alias(
            "rate_before"
        ),
        F.try_divide(sum_after("failures"), sum_after("requests")).alias("rate_after"),
        get_total_at("novelty", deploy_index).alias("new_signatures"),
    )


def _compute_new_signature_deltas(requests: DataFrame, reach: timedelta) -> DataFrame:
    """Emit +1/-1 deltas whose running total is the number of new signatures for a deployment at that time.

    An occurrence counts as new for deployments at most ``reach`` before it and more than ``reach``
    after the previous occurrence. Only the first occurrence in a bin of that width can qualify.
    """
    failures = requests.filter(is_failure() & F.col("error_signature").isNotNull())
    signature_bins = failures.groupBy(
        "service", "error_signature", bin_start(width=reach)
    ).agg(F.min(EVENT_TIME).alias("first"), F.max(EVENT_TIME).alias("last"))
    previous_time = F.lag("last").over(
        Window.partitionBy("service", "error_signature").orderBy("first")
    )
    new_after = F.greatest(
        add_duration(previous_time, reach), add_duration("first", -reach - MICROSECOND)
    )
    intervals = signature_bins.withColumn("new_after", new_after).filter(
        F.col("new_after") < F.col("first")
    )
    deltas = stack_rows([(F.col("new_after"), F.lit(1)), (F.col("first"), F.lit(-1))])
    return intervals.select("service", deltas.alias("time", "novelty"))
