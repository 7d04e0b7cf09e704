"""Schemas of the library's input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_TIME = "ingest_timestamp"


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOG_SCHEMA = _table(
    ingest_timestamp=TimestampType(),
    source_timestamp=TimestampType(),
    service=StringType(),
    environment=StringType(),
    deployment_sha=StringType(),
    severity=StringType(),
    event_type=StringType(),
    method=StringType(),
    route=StringType(),
    status_code=IntegerType(),
    duration_ms=DoubleType(),
    trace_id=StringType(),
    request_id=StringType(),
    error_type=StringType(),
    error_message=StringType(),
    error_signature=StringType(),
    page=StringType(),
    api_status=StringType(),
    source=StringType(),
    raw_envelope=StringType(),
    insert_id=StringType(),
    pubsub_message_id=StringType(),
    log_date=DateType(),
)
LOG_COLUMNS = tuple(LOG_SCHEMA.fieldNames())

EXPORT_LINE_SCHEMA = _table(
    file_name=StringType(),
    line_no=LongType(),
    file_time=TimestampType(),
    line_text=StringType(),
)

INBOX_SCHEMA = _table(
    signal_id=LongType(),
    detected_at=TimestampType(),
    alert_name=StringType(),
    severity=StringType(),
    anomaly_type=StringType(),
    signal_name=StringType(),
    service=StringType(),
    route=StringType(),
    error_type=StringType(),
    error_signature=StringType(),
    deployment_sha=StringType(),
    anomaly_score=DoubleType(),
    baseline=DoubleType(),
    actual=DoubleType(),
    expected=DoubleType(),
    time_window_start=TimestampType(),
    time_window_end=TimestampType(),
    dimensions=StringType(),
    sql_view=StringType(),
    sql_query_ref=StringType(),
)

REPO_SCHEMA = _table(entry_id=LongType(), service=StringType(), repo=StringType())

REVIEW_SCHEMA = _table(
    review_id=LongType(),
    service=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    verdict=StringType(),
)


def camel_case(column: str) -> str:
    """Convert a column name to its camelCase JSON key: ``status_code`` becomes ``statusCode``."""
    head, *rest = column.split("_")
    return head + "".join(word.capitalize() for word in rest)
