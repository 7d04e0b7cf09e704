"""Queries that run a streaming job to completion on a snapshot and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.clock import MINUTE
from loglantern.operators.baselines import Schedule
from loglantern.sources.snapshot import SNAPSHOT_TIME, stream_table
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.deduplication import store_unique_logs
from loglantern.streaming.detection import SignalTracker
from loglantern.streaming.metrics import store_metric_bins
from loglantern.streaming.watches import (
    track_incidents,
    watch_forwarder,
    watch_http_errors,
)

LAST_HALF_HOUR = Schedule(SNAPSHOT_TIME - 30 * MINUTE, SNAPSHOT_TIME)


def stream_deduplicate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log stream by ``insert_id``."""
    warehouse = Warehouse.scratch(spark)
    store_unique_logs(stream_table(spark, data_dir, "raw_logs"), warehouse)
    return warehouse.unique_logs.read()


def stream_metric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error counts and exact p95 latency per five-minute bin, service and route."""
    warehouse = Warehouse.scratch(spark)
    store_metric_bins(stream_table(spark, data_dir, "raw_logs"), warehouse)
    return warehouse.metric_bins.read()


def stream_signals(
    spark: SparkSession, data_dir: str, schedule: Schedule = LAST_HALF_HOUR
) -> DataFrame:
    """Run the detectors at each scheduled evaluation time and return the first detection of each signal."""
    warehouse = Warehouse.scratch(spark)
    SignalTracker(warehouse, schedule, clock=lambda: schedule.end).run(
        stream_table(spark, data_dir, "raw_logs")
    )
    return warehouse.signal_history.read()


def stream_http_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute sliding windows in which a service's request error rate is at least 10%."""
    warehouse = Warehouse.scratch(spark)
    watch_http_errors(stream_table(spark, data_dir, "raw_logs"), warehouse)
    return warehouse.http_alerts.read()


def stream_forwarder_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect forwarder heartbeat gaps longer than ten minutes."""
    warehouse = Warehouse.scratch(spark)
    watch_forwarder(stream_table(spark, data_dir, "raw_logs"), warehouse)
    return warehouse.outages.read()


def incident_outbox_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one incident per signal, merging repeated reports."""
    warehouse = Warehouse.scratch(spark)
    track_incidents(stream_table(spark, data_dir, "signal_inbox"), warehouse)
    return warehouse.incidents.read()
