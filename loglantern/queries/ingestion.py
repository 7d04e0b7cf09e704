"""Log ingestion, validation and table maintenance on a snapshot. Results are written to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.operators import deduplication, parsing, quality
from loglantern.operators.matching import union_all
from loglantern.operators.quality import STRICT_RULES
from loglantern.plans import log_table
from loglantern.schema import LOG_SCHEMA
from loglantern.sources.scratch import materialize
from loglantern.sources.snapshot import read_logs, read_table, stream_table
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming import ingestion

DRILL_TRAFFIC = "deployment_sha IN ('drill-a', 'drill-b') AND error_signature = 'DrillFault:/api/search'"


def log_table_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the log table and its views, load the logs and return daily row counts per view."""
    return log_table.set_up_log_table(
        Warehouse.scratch(spark).logs, read_logs(spark, data_dir)
    )


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exported lines into typed log rows in a single batch, without writing them."""
    return parsing.normalize_logs(
        parsing.parse_lines(read_table(spark, data_dir, "log_lines"))
    )


def log_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exported lines through the ingestion job and return the typed log table."""
    warehouse = Warehouse.scratch(spark)
    ingestion.ingest_logs(stream_table(spark, data_dir, "log_lines"), warehouse)
    return warehouse.logs.read()


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the exported lines that have a timestamp and return the quarantined lines."""
    warehouse = Warehouse.scratch(spark)
    ingestion.ingest_logs(
        stream_table(spark, data_dir, "log_lines"), warehouse, require_time=True
    )
    return warehouse.quarantine.read()


def evolve_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported lines into the landing table and return the fields and types of its evolved schema."""
    warehouse = Warehouse.scratch(spark)
    ingestion.land_lines(stream_table(spark, data_dir, "log_lines"), warehouse)
    return ingestion.get_landing_schema(warehouse)


def landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported lines into the landing table and return typed standard columns plus a map of all fields."""
    warehouse = Warehouse.scratch(spark)
    ingestion.land_lines(stream_table(spark, data_dir, "log_lines"), warehouse)
    return ingestion.read_landing(warehouse, list(parsing.JSON_NAMES.values()))


def merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exported lines into the log table on insert ID and return the full table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.logs.append(read_logs(spark, data_dir))
    ingestion.merge_new_logs(stream_table(spark, data_dir, "log_lines"), warehouse)
    return warehouse.logs.read()


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pass and fail counts for each data-quality rule."""
    return quality.expectation_report(read_logs(spark, data_dir))


def drop_invalid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that pass every data-quality rule."""
    return quality.drop_invalid(read_logs(spark, data_dir), STRICT_RULES)


def deduplicate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logs, keeping the first delivery of each event."""
    return deduplication.deduplicate_logs(read_logs(spark, data_dir))


def compact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the logs as a compacted, clustered table and return it."""
    compacted = Warehouse.scratch(spark).logs
    log_table.compact_logs(read_logs(spark, data_dir), compacted)
    return compacted.read()


def purge_logs(
    spark: SparkSession, data_dir: str, condition: str = DRILL_TRAFFIC
) -> DataFrame:
    """Write the logs to a table, delete rows matching ``condition`` and return the remaining rows."""
    table = Warehouse.scratch(spark).logs
    table.append(read_logs(spark, data_dir))
    log_table.purge_logs(table, condition)
    return table.read()


def log_table_maintenance_job(
    spark: SparkSession, data_dir: str, condition: str = DRILL_TRAFFIC
) -> DataFrame:
    """Load, append to, purge and compact a log table, returning daily row counts per view after each stage.

    The views are registered once and reused across all stages.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.logs.create(LOG_SCHEMA)
    log_table.define_log_views(warehouse.logs)

    def capture_view_counts(stage: str) -> DataFrame:
        return materialize(
            log_table.count_daily_view_rows(spark).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    warehouse.logs.append(read_logs(spark, data_dir), load_id="snapshot")
    counts_after_load = capture_view_counts("loaded")
    ingestion.ingest_logs(stream_table(spark, data_dir, "log_lines"), warehouse)
    counts_after_append = capture_view_counts("appended")
    log_table.purge_logs(warehouse.logs, condition)
    counts_after_purge = capture_view_counts("purged")
    log_table.compact_days(warehouse.logs)
    return union_all(
        [
            counts_after_load,
            counts_after_append,
            counts_after_purge,
            capture_view_counts("compacted"),
        ]
    )
