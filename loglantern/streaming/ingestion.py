"""Streaming ingestion of exported log lines into the log table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.operators.deduplication import (
    deduplicate_logs,
    find_existing_ids,
    exclude_ids,
)
from loglantern.operators.landing import (
    evolve_landing_schema,
    landing_columns,
    profile_field_types,
)
from loglantern.operators.parsing import (
    normalize_logs,
    parse_lines,
    split_valid_and_rejected,
)
from loglantern.operators.quality import (
    DEFAULT_RULES,
    Rule,
    drop_invalid,
    expectation_report,
)
from loglantern.session import run_concurrently
from loglantern.sources.files import add_line_numbers
from loglantern.sources.locations import Location
from loglantern.sources.scratch import materialize
from loglantern.sources.tables import Table
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.runner import MicroBatch, run_stream

ARRIVAL_ORDER = ("file_time", "file_name", "line_no")
LINES_PER_CHUNK = 1000


def ingest_logs(
    lines: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule] = DEFAULT_RULES,
    require_time: bool = False,
    full_refresh: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Parse, cast and validate exported lines, appending valid rows to the log table and quarantining bad lines.

    Each batch is parsed into the landing table, which feeds four downstream tables. If the job stops between
    writes, the restart writes only to the remaining tables. ``full_refresh`` reprocesses all files from a new
    checkpoint, whose first batch overwrites the tables.
    """
    checkpoint_root = Location(warehouse.spark, warehouse.checkpoint("ingestion"))
    refresh_count = len(checkpoint_root.glob("refresh-*")) + full_refresh
    checkpoint = checkpoint_root / (
        f"refresh-{refresh_count}" if refresh_count else "initial"
    )

    def process_batch(batch: MicroBatch) -> None:
        write = Table.replace if refresh_count and batch.number == 0 else Table.append
        landing_df = _land_batch(batch, warehouse.landing, write)
        logs, rejected = split_valid_and_rejected(landing_df, require_time)
        outputs = {
            warehouse.logs: drop_invalid(logs, rules),
            warehouse.landing_fields: profile_field_types(landing_df),
            warehouse.expectations: expectation_report(logs, rules),
            warehouse.quarantine: rejected,
        }
        run_concurrently(
            warehouse.spark,
            [partial(write, table, df, batch.load_id) for table, df in outputs.items()],
        )

    return run_stream(lines, checkpoint.path, process_batch, every)


def land_lines(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run only the landing step of ``ingest_logs``, to profile a new producer's fields in a separate warehouse."""

    def process_batch(batch: MicroBatch) -> None:
        warehouse.landing_fields.append(
            profile_field_types(_land_batch(batch, warehouse.landing, Table.append)),
            batch.load_id,
        )

    return run_stream(lines, warehouse.checkpoint("landing"), process_batch, every)


def merge_new_logs(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, keeping the earliest arrival, and append those not already in the log table."""

    def process_batch(batch: MicroBatch) -> None:
        incoming_logs = materialize(normalize_logs(_parse_batch(batch), *ARRIVAL_ORDER))
        deduplicated = deduplicate_logs(incoming_logs, ARRIVAL_ORDER).drop(
            *ARRIVAL_ORDER
        )
        if warehouse.logs.exists():
            deduplicated = exclude_ids(
                deduplicated, find_existing_ids(incoming_logs, warehouse.logs.read())
            )
        warehouse.logs.append(deduplicated, batch.load_id)

    return run_stream(lines, warehouse.checkpoint("merge"), process_batch, every)


def get_landing_schema(warehouse: Warehouse) -> DataFrame:
    """Return all fields seen in the landing table so far, with their inferred types."""
    return evolve_landing_schema(warehouse.landing_fields.read())


def read_landing(warehouse: Warehouse, fields: Sequence[str] = ()) -> DataFrame:
    """Read the landing table with all fields in one map, plus a typed column for each of ``fields`` seen so far."""
    return landing_columns(
        warehouse.landing.read(), get_landing_schema(warehouse), fields
    )


def _land_batch(batch: MicroBatch, landing_table: Table, write: Callable) -> DataFrame:
    """Write the parsed batch and return its rows. A replay is re-parsed, as its files may have been compacted."""
    parsed = _parse_batch(batch)
    written_files = write(landing_table, parsed, batch.load_id)
    return (
        materialize(parsed)
        if written_files is None
        else landing_table.read(written_files)
    )


def _parse_batch(batch: MicroBatch) -> DataFrame:
    """Rebalance the batch in chunks of lines, then parse it.

    Parsing costs far more than a shuffle, so it pays to spread a large unsplittable file across partitions.
    """
    lines = add_line_numbers(batch.rows).withColumn(
        "run", F.floor(F.col("line_no") / LINES_PER_CHUNK)
    )
    return parse_lines(lines.hint("rebalance", "file_name", "run").drop("run"))
