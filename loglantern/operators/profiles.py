"""Monitoring profile metrics: volume, error rates, tail latency and revisions per window and slice."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.predicates import is_5xx, is_error
from loglantern.operators.matching import union_all
from loglantern.operators.percentiles import exact_percentiles
from loglantern.operators.ranking import get_latest_windows
from loglantern.operators.slicing import DEFAULT_SLICING, PROFILE_KEYS, Slicing

# Built-in metrics. Both rates use all rows in the group as the denominator, not just HTTP requests.
RATE_PREDICATES = {"error_rate": is_error, "http_5xx_rate": is_5xx}
DURATION_PERCENTILES = {"p95_duration_ms": 0.95, "p99_duration_ms": 0.99}
REVISION_COUNT = "deployment_sha_count"
METRICS = (*RATE_PREDICATES, *DURATION_PERCENTILES, REVISION_COUNT)


def profile_windows(
    df: DataFrame,
    slicing: Slicing = DEFAULT_SLICING,
    metrics: Sequence[str] = METRICS,
    custom_metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``num_rows``, the selected built-in metrics and any custom SQL aggregates per non-empty group.

    Each metric type uses the strategy that best handles skewed groups and reads only the columns it needs.
    """
    if unknown := set(metrics) - set(METRICS):
        raise ValueError(f"not built-in metrics: {sorted(unknown)}")
    custom_metrics = custom_metrics or {}
    metric_dfs = [_compute_count_metrics(df, slicing, metrics)]
    if fractions := {
        name: fraction
        for name, fraction in DURATION_PERCENTILES.items()
        if name in metrics
    }:
        metric_dfs.append(_compute_duration_percentiles(df, slicing, fractions))
    if custom_metrics:
        metric_dfs.append(_compute_custom_metrics(df, slicing, custom_metrics))

    columns = ["num_rows", *metrics, *custom_metrics]
    if len(metric_dfs) == 1:
        return metric_dfs[0].select(*slicing.keys, *columns)
    merge_aggregates = [
        F.first(column, ignorenulls=True).alias(column) for column in columns
    ]
    return union_all(metric_dfs).groupBy(*slicing.keys).agg(*merge_aggregates)


def service_error_profile(profile: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest per-service error rates from a profile."""
    services = profile.filter(F.col("slice_key") == "service").select(
        *PROFILE_KEYS, "error_rate", "num_rows"
    )
    return get_latest_windows(services, ["granularity", "slice_value"], limit)


def _compute_count_metrics(
    df: DataFrame, slicing: Slicing, metrics: Sequence[str]
) -> DataFrame:
    rate_numerators = {
        name: F.count_if(predicate())
        for name, predicate in RATE_PREDICATES.items()
        if name in metrics
    }
    distinct_columns = (
        {REVISION_COUNT: "deployment_sha"} if REVISION_COUNT in metrics else {}
    )
    counts = slicing.add_up(
        df, {"num_rows": F.count("*")} | rate_numerators, distinct_columns
    )
    return counts.withColumns(
        {name: F.col(name) / F.col("num_rows") for name in rate_numerators}
    )


def _compute_duration_percentiles(
    df: DataFrame, slicing: Slicing, fractions: Mapping[str, float]
) -> DataFrame:
    with_cell_keys = slicing.with_cells(df)
    return exact_percentiles(
        with_cell_keys, slicing.grouping(), "duration_ms", fractions, read_once=True
    ).drop("value_count")


def _compute_custom_metrics(
    df: DataFrame, slicing: Slicing, definitions: Mapping[str, str]
) -> DataFrame:
    """Aggregate each group's raw rows, since arbitrary aggregates cannot be rolled up from cells."""
    groups = slicing.spread(slicing.with_cells(df)).groupBy(*slicing.keys)
    return groups.agg(
        *(F.expr(definition).alias(name) for name, definition in definitions.items())
    )
