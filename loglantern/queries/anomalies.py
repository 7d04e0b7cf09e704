"""Z-score anomaly detector and signal queries evaluated on a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import backtest, detectors, signals
from loglantern.plans.detection import publish_signals
from loglantern.sources.snapshot import SNAPSHOT_TIME, read_logs
from loglantern.sources.warehouse import Warehouse


def http_error_rate_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect error-rate spikes per route against the 48-hour baseline."""
    return detectors.http_error_rate_anomalies(read_logs(spark, data_dir), as_of).drop(
        "as_of"
    )


def route_latency_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect latency spikes per route against the 48-hour baseline."""
    return detectors.route_latency_anomalies(read_logs(spark, data_dir), as_of).drop(
        "as_of"
    )


def signature_spike_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect spikes in error signature counts against the 48-hour baseline."""
    return detectors.signature_spike_anomalies(read_logs(spark, data_dir), as_of).drop(
        "as_of"
    )


def forwarder_freshness_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect recent bins with heartbeat counts well below the 48-hour baseline."""
    return detectors.forwarder_freshness_anomalies(
        read_logs(spark, data_dir), as_of
    ).drop("as_of")


def forwarder_failure_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect recent spikes in forwarder skips, retries and failures."""
    return detectors.forwarder_failure_anomalies(
        read_logs(spark, data_dir), as_of
    ).drop("as_of")


def post_deployment_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Detect services whose failure rate spiked within 2 hours after a deployment."""
    return detectors.post_deployment_anomalies(read_logs(spark, data_dir), as_of).drop(
        "as_of"
    )


def forwarder_gap_filled_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count heartbeats per bin, zero-fill missing bins and flag recent drops."""
    return detectors.forwarder_gap_filled_series(read_logs(spark, data_dir), as_of)


def recent_anomaly_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the output of all six detectors to a single signal table and register their SQL views."""
    return publish_signals(read_logs(spark, data_dir), Warehouse.scratch(spark), as_of)


def active_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 50 signals by anomaly score."""
    return signals.active_signals(
        signals.recent_anomaly_signals(read_logs(spark, data_dir), as_of)
    )


def error_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical bin in which the error-rate detector would have fired."""
    return backtest.error_rate_backtest(read_logs(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the error-rate detector would have fired, per service and z-score threshold."""
    return backtest.threshold_sweep(read_logs(spark, data_dir))


def error_rate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery time and failed request count until recovery for each historical error-rate anomaly."""
    return backtest.error_rate_recovery(read_logs(spark, data_dir))
