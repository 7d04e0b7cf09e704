"""Five-minute request metrics, updated incrementally from the log stream."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.clock import (
    EPOCH,
    HOUR,
    bin_start,
    to_utc,
    timestamp_literal,
    micros,
    utc_date,
)
from loglantern.functions.predicates import is_failure, is_request, has_valid_duration
from loglantern.operators.matching import broadcast_if_small, join_groups, semi_join
from loglantern.operators.percentiles import exact_percentiles
from loglantern.operators.periods import filter_by_dates
from loglantern.schema import EVENT_TIME
from loglantern.sources.keyed_tables import KeyedTable
from loglantern.sources.scratch import materialize
from loglantern.sources.tables import Table
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.runner import MicroBatch, run_stream


@dataclass(frozen=True)
class RequestMetrics:
    """Request count, error rate and exact p95 latency per time bin and route.

    Counts are additive, so each batch's counts are added to the stored ``bins``. An exact percentile needs every
    duration in its bin. As streaming state, the durations would grow without bound in a single task, so they are
    stored in a table sorted by hour, and each batch reads only the affected hours.
    """

    bins: KeyedTable
    durations: Table

    def add(self, requests: DataFrame, load_id: str) -> None:
        """Upsert the metrics of every bin affected by these requests, however late they arrive."""
        if self.bins.has_load(load_id):
            return
        keys = self.bins.keys
        hour = F.floor(F.unix_micros(EVENT_TIME) / micros(HOUR)).alias("hour")
        new_durations = requests.filter(has_valid_duration()).select(
            hour, EVENT_TIME, "service", "route", "duration_ms", "log_date"
        )
        self.durations.append(
            new_durations.sortWithinPartitions("log_date", "hour"),
            load_id,
            keep_layout=True,
        )

        grouped = requests.withColumn("time_bin", bin_start()).groupBy(*keys, hour)
        counts = grouped.agg(
            F.count("*").alias("requests"), F.count_if(is_failure()).alias("errors")
        )
        durations = self.durations.read().withColumn("time_bin", bin_start())
        if self.bins.exists():
            counts = materialize(counts)
            affected_hours = [
                hour for (hour,) in counts.select("hour").distinct().collect()
            ]
            durations = semi_join(
                filter_by_hours(durations, affected_hours),
                broadcast_if_small(counts.select(*keys)),
                keys,
            )
            combined = counts.unionByName(
                self.bins.lookup(counts), allowMissingColumns=True
            )
            counts = combined.groupBy(*keys).agg(
                F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
            )

        rates = counts.drop("hour").withColumn(
            "error_rate", F.col("errors") / F.col("requests")
        )
        latency = exact_percentiles(durations, keys, "duration_ms", {"p95_ms": 0.95})
        metrics = join_groups(
            rates,
            latency.withColumnRenamed("value_count", "timed_requests"),
            keys,
            "left",
        )
        self.bins.upsert(metrics.fillna({"timed_requests": 0}), load_id)

    def timed_requests(self, since: datetime, detailed_since: datetime) -> DataFrame:
        """Return weighted request durations for the latency detector.

        Before the bin boundary ``detailed_since``, each bin is summarized as one row with its p95.
        """
        earlier_bins = self.bins.read(since=since).filter(
            F.col("time_bin") < timestamp_literal(detailed_since)
        )
        summaries = earlier_bins.select(
            "time_bin",
            utc_date("time_bin"),
            "service",
            "route",
            "p95_ms",
            "timed_requests",
        )
        summaries = summaries.toDF(
            EVENT_TIME, "log_date", "service", "route", "duration_ms", "weight"
        )
        recent_durations = self.durations.read().filter(
            (F.col("log_date") >= to_utc(detailed_since).date())
            & (F.col("hour") >= (to_utc(detailed_since) - EPOCH) // HOUR)
            & (F.col(EVENT_TIME) >= timestamp_literal(detailed_since))
        )
        requests = summaries.unionByName(
            recent_durations.drop("hour").withColumn("weight", F.lit(1))
        )
        return requests.withColumn("event_type", F.lit("http_request"))


def filter_by_hours(durations: DataFrame, epoch_hours: list[int]) -> DataFrame:
    """Filter stored durations to the given epoch hours, using partition pruning and row group skipping."""
    dates = sorted({(EPOCH + hour * HOUR).date() for hour in epoch_hours})
    return filter_by_dates(durations, dates).filter(F.col("hour").isin(epoch_hours))


def store_metric_bins(
    logs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``RequestMetrics`` tables from the log stream."""
    metrics = RequestMetrics(warehouse.metric_bins, warehouse.request_durations)

    def process_batch(batch: MicroBatch) -> None:
        metrics.add(batch.rows, batch.load_id)

    columns = [
        EVENT_TIME,
        "log_date",
        "service",
        "route",
        "status_code",
        "severity",
        "duration_ms",
    ]
    return run_stream(
        logs.filter(is_request()).select(*columns),
        warehouse.checkpoint("metric_bins"),
        process_batch,
        every,
    )
