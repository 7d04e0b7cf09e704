"""Deduplication of redelivered events by ``insert_id``. Rows with a null ID are always retained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.operators.matching import broadcast_if_small, union_all
from loglantern.operators.ranking import top_n_per_group
from loglantern.operators.sizing import estimate_sort_size
from loglantern.schema import EVENT_TIME, LOG_COLUMNS

DEDUPLICATION_ORDER = tuple(
    dict.fromkeys([EVENT_TIME, "pubsub_message_id", *LOG_COLUMNS])
)

# An ID is a hot key if its duplicates would make up this fraction of a task's rows.
# The minimum is the lowest support that Spark's freqItems accepts.
HOT_KEY_TASK_FRACTION = 0.25
MIN_HOT_KEY_FRACTION = 1e-4


def deduplicate_logs(
    logs: DataFrame, order_by: Sequence[str] = DEDUPLICATION_ORDER
) -> DataFrame:
    """Keep the first row per ``insert_id``. Null IDs bypass the shuffle. Profiling the input triggers Spark jobs."""
    has_id = F.col("insert_id").isNotNull()
    subsets = _partition_for_deduplication(logs.filter(has_id))
    deduplicated = union_all(
        top_n_per_group(subset, ["insert_id"], order_by, 1, "copy").drop("copy")
        for subset in subsets
    )
    return deduplicated.unionByName(logs.filter(~has_id))


def find_existing_ids(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming IDs that already exist in the stored table.

    The IDs of a typical batch are broadcast, so only one column of the large table is scanned and
    only matching rows are shuffled. For a larger batch, both sides are deduplicated before the join.
    """
    incoming_ids, stored_ids = (
        df.select("insert_id").dropna().distinct() for df in (incoming, stored)
    )
    return stored_ids.join(broadcast_if_small(incoming_ids), "insert_id", "left_semi")


def exclude_ids(logs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``insert_id`` is in ``ids``. Rows with a null ID bypass the anti join."""
    has_id = F.col("insert_id").isNotNull()
    return logs.filter(~has_id).unionByName(
        logs.filter(has_id).join(ids, "insert_id", "left_anti")
    )


def _partition_for_deduplication(events: DataFrame) -> list[DataFrame]:
    """Split events into subsets with disjoint IDs, partitioned to limit the sort size per task.

    Map-side deduplication sorts entire input partitions. Unless all events fit in one task, it is used only for hot
    keys, which would otherwise skew the shuffle. The rest is repartitioned, unsorted, across as many tasks as needed.
    """
    spark = events.sparkSession
    required_tasks = estimate_sort_size(events).tasks
    if required_tasks == 1:
        return [events]
    num_partitions = max(required_tasks, spark.sparkContext.defaultParallelism)
    (hot_ids,) = events.freqItems(
        ["insert_id"], max(HOT_KEY_TASK_FRACTION / num_partitions, MIN_HOT_KEY_FRACTION)
    ).first()
    is_hot_key = F.col("insert_id").isin(hot_ids)
    return [
        events.filter(is_hot_key),
        events.filter(~is_hot_key).repartition(num_partitions, "insert_id"),
    ]
