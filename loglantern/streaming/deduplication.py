"""Deduplication of redelivered events in the log stream."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.runner import run_stateful_stream


def deduplicate_events(logs: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``insert_id``, no matter how late events arrive. Rows with a null ID are all kept."""
    has_id = F.col("insert_id").isNotNull()
    return (
        _deduplicate_map_side(logs.filter(has_id))
        .dropDuplicates(["insert_id"])
        .unionByName(logs.filter(~has_id))
    )


def store_unique_logs(
    logs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply ``deduplicate_events`` to the stream and append the result to the ``unique_logs`` table."""
    deduplicated_logs = deduplicate_events(logs)
    table = warehouse.unique_logs
    # A retried task may keep a different duplicate with another date, so rebalancing by date could lose or repeat an ID.
    write_batch = partial(table.append, keep_layout=True)
    return run_stateful_stream(
        deduplicated_logs,
        warehouse.checkpoint("unique_logs"),
        table,
        write_batch,
        every,
    )


def _deduplicate_map_side(logs: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so an ID that a faulty producer repeats endlessly
    would otherwise cause skew by sending all of its rows to one task. Only the IDs pass through Python.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, value_set=ids), np.arange(len(ids)))

    return logs.filter(is_first_occurrence.asNondeterministic()("insert_id"))
