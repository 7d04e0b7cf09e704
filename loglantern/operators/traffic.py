"""Reports on event volume, HTTP status and latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import DAY, HOUR, bin_start
from loglantern.functions.predicates import is_4xx, is_5xx, is_failure_or_4xx
from loglantern.operators.percentiles import exact_percentiles
from loglantern.operators.periods import filter_lookback
from loglantern.operators.ranking import count_by, get_latest_rows
from loglantern.operators.views import http_requests


def event_summary(logs: DataFrame) -> DataFrame:
    """Count events per service, type and severity, to confirm that every source is being ingested."""
    return count_by(logs, ["service", "event_type", "severity"], "cnt")


def recent_requests(logs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest HTTP requests."""
    request_columns = [
        "method",
        "route",
        "status_code",
        "duration_ms",
        "trace_id",
        "request_id",
    ]
    columns = ["service", "environment", "severity", *request_columns, "deployment_sha"]
    return get_latest_rows(http_requests(logs), columns, limit)


def _count_by_status(requests: DataFrame) -> DataFrame:
    return requests.groupBy(bin_start().alias("time_bin"), "service").agg(
        F.count("*").alias("requests"),
        F.count_if(is_5xx()).alias("errors_5xx"),
        F.count_if(is_4xx()).alias("errors_4xx"),
    )


def http_5xx_series(logs: DataFrame) -> DataFrame:
    """Count server errors per service and five-minute bin, newest first."""
    counts = _count_by_status(http_requests(logs).filter(is_5xx()))
    series = counts.select(
        "time_bin", "service", F.col("requests").alias("error_count")
    )
    return series.orderBy(F.desc("time_bin"), "service")


def http_error_rate_series(logs: DataFrame) -> DataFrame:
    """Return request counts, error counts and the 5xx rate per service and five-minute bin, newest first."""
    counts = _count_by_status(http_requests(logs))
    series = counts.withColumn("error_rate", F.col("errors_5xx") / F.col("requests"))
    return series.orderBy(F.desc("time_bin"), "service")


def http_status_series(
    logs: DataFrame, as_of: datetime, span: timedelta = 6 * HOUR
) -> DataFrame:
    """Count recent requests, client errors and server errors per service and five-minute bin, oldest first."""
    counts = _count_by_status(filter_lookback(http_requests(logs), as_of, span))
    series = counts.select(
        "time_bin", "service", "requests", "errors_4xx", "errors_5xx"
    )
    return series.orderBy("time_bin", "service")


def request_volume_series(
    logs: DataFrame, as_of: datetime, span: timedelta = 6 * HOUR
) -> DataFrame:
    """Count recent requests per service and five-minute bin, oldest first."""
    return http_status_series(logs, as_of, span).select(
        "time_bin", "service", "requests"
    )


def slowest_routes(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY, limit: int = 25
) -> DataFrame:
    """Return the routes with the highest exact 95th-percentile latency."""
    keys = ["route", "service"]
    latency = exact_percentiles(
        filter_lookback(http_requests(logs), as_of, span),
        keys,
        "duration_ms",
        {"p95_ms": 0.95},
    )
    routes = latency.select(
        *keys, "p95_ms", F.col("value_count").alias("request_count")
    )
    return routes.orderBy(F.desc("p95_ms"), *keys).limit(limit)


def busiest_routes(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY, limit: int = 25
) -> DataFrame:
    """Return the routes with the most requests."""
    requests = filter_lookback(http_requests(logs), as_of, span)
    return count_by(requests, ["route", "method", "service"], "requests").limit(limit)


def top_error_routes(
    logs: DataFrame, as_of: datetime, span: timedelta = DAY, limit: int = 20
) -> DataFrame:
    """Return the route and status code pairs with the most failed or 4xx requests."""
    error_requests = filter_lookback(http_requests(logs), as_of, span).filter(
        is_failure_or_4xx()
    )
    return count_by(
        error_requests, ["route", "status_code", "service"], "error_count"
    ).limit(limit)
