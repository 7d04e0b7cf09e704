"""Readers for snapshots: directories with one ``NAME.parquet`` file or subdirectory per input table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.clock import DAY, floor_time
from loglantern.operators.baselines import Schedule
from loglantern.schema import (
    EXPORT_LINE_SCHEMA,
    INBOX_SCHEMA,
    LOG_SCHEMA,
    REPO_SCHEMA,
    REVIEW_SCHEMA,
)
from loglantern.sources.files import stream_parquet

# Default as-of time for predefined queries against a snapshot.
SNAPSHOT_TIME = datetime(2025, 3, 31, 22, 30, tzinfo=UTC)
SNAPSHOT_DAY = Schedule(floor_time(SNAPSHOT_TIME, DAY), SNAPSHOT_TIME)

SCHEMAS = {
    "raw_logs": LOG_SCHEMA,
    "baseline_logs": LOG_SCHEMA,
    "log_lines": EXPORT_LINE_SCHEMA,
    "signal_inbox": INBOX_SCHEMA,
    "service_repos": REPO_SCHEMA,
    "incident_reviews": REVIEW_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the snapshot."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's typed log table."""
    return read_table(spark, data_dir, "raw_logs")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the snapshot as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
