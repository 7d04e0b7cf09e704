"""Parse exported JSON lines into typed log rows, for both batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampType

from loglantern.functions.clock import utc_date
from loglantern.functions.json_text import (
    read_double,
    read_integer,
    read_timestamp,
    parse_strict_object,
)
from loglantern.schema import EVENT_TIME, LOG_COLUMNS, LOG_SCHEMA, camel_case

JSON_NAMES = {
    column: camel_case(column) for column in LOG_COLUMNS if column != "log_date"
}
TYPE_PARSERS = {
    TimestampType(): read_timestamp,
    IntegerType(): read_integer,
    DoubleType(): read_double,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``event`` with each line's known fields as strings, or null if the line is not a JSON object."""
    # Predicates cannot be pushed below a generator, so explode keeps downstream filters from parsing a line twice.
    return lines.withColumn(
        "event",
        F.explode(
            F.array(parse_strict_object(F.col("line_text"), [*JSON_NAMES.values()]))
        ),
    )


def normalize_logs(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert parsed JSON objects to the log schema, followed by ``extra_columns``. Other lines are dropped.

    Unparseable values become null. A missing or invalid event timestamp falls back to ``file_time``.
    """
    typed_columns = {column: _parse_column(column) for column in JSON_NAMES}
    typed_columns[EVENT_TIME] = F.coalesce(typed_columns[EVENT_TIME], "file_time")
    logs = parsed.filter(F.isnotnull("event")).withColumns(typed_columns)
    return logs.withColumn("log_date", utc_date(EVENT_TIME)).select(
        *LOG_COLUMNS, *extra_columns
    )


def split_valid_and_rejected(
    parsed: DataFrame, require_time: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into typed log rows and rejected lines, each with a ``reason`` to help repair it.

    With ``require_time``, lines with a missing or invalid event timestamp are also rejected.
    """
    is_blank = F.col("line_text").rlike(r"^[ \t]*\z")
    reason = F.when(F.isnull("event"), F.when(is_blank, "blank").otherwise("malformed"))
    if require_time:
        reason = reason.when(_parse_column(EVENT_TIME).isNull(), "no_ingest_timestamp")
    validated = parsed.withColumn("reason", reason)
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )
    return normalize_logs(validated.filter(F.col("reason").isNull())), rejected


def _parse_column(column: str) -> Column:
    raw_value = F.col(f"event.{JSON_NAMES[column]}")
    parser = TYPE_PARSERS.get(LOG_SCHEMA[column].dataType)
    return parser(raw_value) if parser else raw_value
