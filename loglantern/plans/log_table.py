"""Log table setup and maintenance."""

import uuid
from collections.abc import Sequence
from datetime import date
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loglantern.functions.values import stack_rows
from loglantern.operators.periods import get_log_dates
from loglantern.operators.sizing import estimate_sort_size
from loglantern.operators.views import FLAGGED_RELATION, LOG_RELATION, log_views
from loglantern.schema import EVENT_TIME, LOG_COLUMNS, LOG_SCHEMA
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.tables import APPEND, COMPACT, Table, validate_schema

CLUSTER_BY = ("service", "event_type", "severity")

# Compaction targets the maximum file size, but goes as low as the minimum to increase parallelism.
MAX_ROWS_PER_FILE = 2_000_000
MIN_ROWS_PER_FILE = 50_000


def set_up_log_table(
    table: Table,
    batch: DataFrame | None = None,
    load_id: str | None = None,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create the table if it does not exist, append a batch of typed rows and register the SQL views.

    Returns daily row counts for the table and each view, to verify ingestion. A dry run writes and registers
    nothing; it validates the batch's schema and returns the same counts for the batch alone.
    """
    spark = table.spark
    if dry_run:
        logs = spark.createDataFrame([], LOG_SCHEMA) if batch is None else batch
        validate_schema(logs.schema, LOG_SCHEMA)
        return _aggregate_daily_counts(
            logs.selectExpr(
                "*", *(view.flag(name) for name, view in log_views(settings).items())
            )
        )
    table.create(LOG_SCHEMA)
    define_log_views(table, settings)
    if batch is not None:
        table.append(batch, load_id)
    return count_daily_view_rows(spark)


def define_log_views(table: Table, settings: Settings = DEFAULTS) -> None:
    """Register the log table and its five views as temp views in the session.

    They are stored as SQL text over the table's directory, so each query sees the latest rows from any writer.
    An empty Parquet file lets Spark and other readers infer the schema of an empty table.
    """
    schema_file = table.root / "log_date=1970-01-01" / f"columns.{APPEND}.parquet"
    if not schema_file.exists():
        buffer = pa.BufferOutputStream()
        pq.write_table(
            to_arrow_schema(LOG_SCHEMA).empty_table().drop_columns("log_date"), buffer
        )
        staging_file = table.root / "_pending" / uuid.uuid4().hex
        staging_file.write_bytes(buffer.getvalue().to_pybytes())
        staging_file.move(schema_file)
    base_query = f"SELECT {', '.join(LOG_COLUMNS)} FROM parquet.`{table.root.path.replace('`', '``')}`"
    views = log_views(settings)
    flags = ", ".join(view.flag(name) for name, view in views.items())
    statements = {
        LOG_RELATION: base_query,
        FLAGGED_RELATION: f"SELECT *, {flags} FROM {LOG_RELATION}",
    }
    statements |= {name: view.statement(name) for name, view in views.items()}
    for name, statement in statements.items():
        table.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")


def count_daily_view_rows(spark: SparkSession) -> DataFrame:
    """Return the current daily row counts for the log table and each of its SQL views.

    All views are counted together using their flag columns, so the table is scanned only once.
    """
    return _aggregate_daily_counts(spark.table(FLAGGED_RELATION))


def compact_logs(
    logs: DataFrame, target: Table, rows_per_file: int | None = None
) -> None:
    """Overwrite ``target`` with a compacted copy of the logs, clustered for data skipping on detector filters."""
    target.replace(_cluster_logs(logs, rows_per_file), keep_layout=True)


def compact_days(
    table: Table, days: Sequence[date] | None = None, rows_per_file: int | None = None
) -> None:
    """Like ``compact_logs``, but in place, for the given date partitions (default: all). Concurrent loads are safe."""
    files = table.files(days)
    table.rewrite(files, _cluster_logs(table.read(files), rows_per_file), kind=COMPACT)


def purge_logs(table: Table, condition: Column | str) -> list[date]:
    """Delete the rows matching the condition and return the affected dates.

    Only those partitions are rewritten, atomically. Rows loaded concurrently are preserved.
    """
    should_delete = F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )
    affected_dates = get_log_dates(table.read().where(should_delete))
    if files := table.files(affected_dates):
        table.rewrite(files, table.read(files).where(~should_delete))
    return affected_dates


def _cluster_logs(logs: DataFrame, rows_per_file: int | None) -> DataFrame:
    """Range-partition and sort the logs. The input partition ID is the last range key, to spread identical rows.

    Each range is sorted by a single task, so wider rows mean fewer rows per range.
    """
    sort_keys = ["log_date", *CLUSTER_BY, EVENT_TIME]
    estimate = estimate_sort_size(logs)
    rows_per_core = estimate.rows // logs.sparkSession.sparkContext.defaultParallelism
    rows_per_file = rows_per_file or min(
        max(rows_per_core, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
    )
    num_partitions = max(ceil(estimate.rows / rows_per_file), estimate.tasks)
    partitioned = logs.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        num_partitions, *sort_keys, "origin"
    )
    return partitioned.drop("origin").sortWithinPartitions(*sort_keys)


def _aggregate_daily_counts(flagged_logs: DataFrame) -> DataFrame:
    """Compute daily metrics for all relations in one aggregation, then unpivot to one row per relation and day."""
    relation_filters = {LOG_RELATION: F.lit(True)} | {
        name: F.col(name) for name in log_views()
    }
    aggregates, relation_rows = [], []
    for name, in_relation in relation_filters.items():
        event_time = F.when(in_relation, F.col(EVENT_TIME))
        metrics = {
            f"{name}_rows": F.count_if(in_relation),
            f"{name}_first": F.min(event_time),
            f"{name}_last": F.max(event_time),
        }
        aggregates += [metric.alias(column) for column, metric in metrics.items()]
        relation_rows.append([F.lit(name), F.col("log_date"), *map(F.col, metrics)])
    daily_metrics = flagged_logs.groupBy("log_date").agg(*aggregates)
    unpivot_expr = stack_rows(relation_rows).alias(
        "relation_name", "log_date", "row_count", "first_seen", "last_seen"
    )
    return daily_metrics.select(unpivot_expr).where("row_count > 0")
