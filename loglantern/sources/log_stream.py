"""Streaming reads of the log table using Spark's file source."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglantern.functions.clock import utc_date
from loglantern.schema import EVENT_TIME, LOG_SCHEMA
from loglantern.sources.files import create_file_stream_reader
from loglantern.sources.locations import Location
from loglantern.sources.tables import APPEND, CHANGE, COMPACT, Table

REBUILD_REQUIRED_MESSAGE = "the log table was purged or replaced since this stream began; rebuild its tables in a new folder"


class SourceChangedError(RuntimeError):
    """Raised when rows that a stream has already emitted may no longer exist in the source table."""


def stream_log_table(
    table: Table, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's initial snapshot for this checkpoint and all later appends, emitting each row once.

    Compaction is safe: the stream skips newly compacted files and reads any unprocessed originals from
    ``_retired``, so expire retired files only after all streams have caught up. The stream cannot recover
    from a purge or an overwrite, and fails in those cases.
    """
    rewrites = (table.root / "_retired").glob("*") if table.exists() else []
    initial_rewrites_file = Location(table.spark, checkpoint) / "rewrites_at_start.json"
    if not initial_rewrites_file.exists():
        initial_rewrites_file.write_text(json.dumps(rewrites))
    initial_rewrites = json.loads(initial_rewrites_file.read_text())
    if any(label.endswith(CHANGE) for label in set(rewrites) - set(initial_rewrites)):
        raise SourceChangedError(REBUILD_REQUIRED_MESSAGE)

    reader = create_file_stream_reader(table.spark, files_per_batch).options(
        fileNameOnly=True, recursiveFileLookup=True
    )
    reader = reader.schema(
        StructType([field for field in LOG_SCHEMA if field.name != "log_date"])
    )
    logs = reader.parquet(f"{table.root.path}/{{log_date=*,_retired/*.{COMPACT}}}")
    written_by = F.regexp_extract("_metadata.file_name", r"^[^.]+\.[a-z]+", 0)
    retired_by = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -4), "/", 1
    )
    should_include = (
        F.when(retired_by.isin(initial_rewrites), False)
        .when(written_by.endswith(APPEND) | written_by.isin(initial_rewrites), True)
        .when(written_by.endswith(COMPACT), False)
        .otherwise(F.raise_error(REBUILD_REQUIRED_MESSAGE))
    )
    return logs.filter(should_include).withColumn("log_date", utc_date(EVENT_TIME))
