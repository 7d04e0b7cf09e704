"""Helpers for running streaming queries with exactly-once writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglantern.sources.scratch import temporary_stages
from loglantern.sources.tables import Table

STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark replays an uncommitted batch with the same batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        """The idempotency key that tables use to detect a replay of this batch."""
        return f"{self.stream_id}-{self.number}"


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch.

    Filter and project ``stream_df`` first: Spark does not push filters or projections down from ``foreachBatch``.

    Without ``every``, process the available data and block until done. With a trigger interval such as
    ``"1 minute"``, return immediately and leave the query running.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_stages():
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.foreachBatch(on_batch).trigger(**trigger).start()
    if not every:
        query.awaitTermination()
    return query


def run_stateful_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run a stateful query with ``run_stream``, using ``write_batch`` to write each batch to ``table`` by load id."""

    def process_batch(batch: MicroBatch) -> None:
        if table.has_load(batch.load_id):
            # State is committed only when a batch is evaluated, so a replayed batch cannot simply be skipped.
            batch.rows.write.format("noop").mode("append").save()
        else:
            write_batch(batch.rows, batch.load_id)

    with _use_rocksdb_state_store(stream_df.sparkSession):
        return run_stream(stream_df, checkpoint_path, process_batch, every, output_mode)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the user has configured a provider.

    Late rows are always accepted, so state is never evicted and must be kept off-heap.
    A query copies the session config when it starts, so the setting can be unset afterwards.
    """
    if spark.conf.get(STATE_STORE_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_SETTING)
