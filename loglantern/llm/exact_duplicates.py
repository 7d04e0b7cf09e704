"""Exact deduplication with stateful streaming, using only Spark SQL functions.

Rows from new files are hashed into the ``ledger`` table. A streaming aggregation over it tracks each digest's
count and canonical record: the smallest id and its locator (file path and row index). State is stored on disk
and never expires. Partial aggregation reduces large duplicate groups before the shuffle. The state holds no
text; when a row matches a known digest, both texts are fetched by locator and compared byte for byte.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loglantern.llm.stages import (
    STAGE_SPARK_CONF,
    default_settings,
    hint_shuffle_hash,
    store,
    stores_result,
)
from loglantern.llm.text import document_id, document_text, collapse_whitespace
from loglantern.sources.files import stream_parquet
from loglantern.sources.locations import Location
from loglantern.sources.scratch import new_staging_path, temporary_stages

SOURCE_SCHEMA = "doc_id long, text string"
LOCATOR_TYPE = "struct<file: string, row: long>"
TABLE_SCHEMAS = {
    "ledger": f"doc_id long, digest string, locator {LOCATOR_TYPE}",
    "keepers": f"digest string, group_size long, keep_id long, keep_locator {LOCATOR_TYPE}",
    "checks": f"digest string, locator {LOCATOR_TYPE}, same_bytes boolean",
}

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint each micro-batch's changelog instead of a full state snapshot.
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across an executor's partitions, and disable disk preallocation.
    f"{STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash in lowercase hexadecimal. This is the default digest."""
    return F.sha2(text, 256)


class ExactDeduplicator:
    """Incrementally deduplicates a Parquet directory or single file, storing its state in ``state_dir``.

    Texts are duplicates if they are identical after collapsing each whitespace run to one space. Null is treated as
    empty, and texts are never truncated. Each group keeps the row with the smallest id, with nulls last and ties
    broken by file order. Other columns are ignored, and an empty source returns no rows. Source files must be
    immutable.

    Stored rows are never invalidated, so an interrupted update is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = str(source)
        self.digest = digest
        self.folder = Location(spark, state_dir)
        for table in TABLE_SCHEMAS:
            (self.folder / table).make_folder()

    def update(self, files_per_batch: int | None = None) -> "ExactDeduplicator":
        """Ingest the files added since the last update and verify their digest matches."""
        new_docs = stream_parquet(
            self.spark, self.source, SOURCE_SCHEMA, files_per_batch
        )
        entries = new_docs.select(
            document_id(),
            self.digest(_normalised_text()).alias("digest"),
            _row_locator(),
        )
        self._drain(
            entries.writeStream.format("parquet").option("path", self._path("ledger")),
            "ledger",
        )

        ledger = stream_parquet(
            self.spark, self._path("ledger"), TABLE_SCHEMAS["ledger"]
        )
        writer = _select_canonical_records(ledger, "digest").writeStream.outputMode(
            "update"
        )
        with default_settings(self.spark, STATE_STORE_CONF):
            self._drain(
                writer.foreachBatch(
                    lambda batch_df, _: self._append(batch_df, "keepers")
                ),
                "state",
            )

        with temporary_stages():
            self._check_hits()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per ingested row.

        Rows affected by a hash collision are regrouped by their full text.
        """
        ledger = self._read("ledger")
        resolved = ledger.join(self._current_keepers(), "digest")
        collisions = (
            self._read("checks").filter("NOT same_bytes").select("digest").distinct()
        )
        if not collisions.isEmpty():
            colliding_rows = ledger.join(collisions, "digest", "left_semi")
            fetched = colliding_rows.join(
                self._fetch(colliding_rows.select("locator")), "locator"
            )
            regrouped = fetched.join(
                store(_select_canonical_records(fetched, "content")), "content"
            ).drop("content")
            resolved = resolved.join(collisions, "digest", "left_anti").unionByName(
                regrouped
            )
        is_canonical = (F.col("locator") == F.col("keep_locator")).alias("kept")
        return resolved.select(
            "doc_id", "keep_id", "group_size", is_canonical, "digest", "locator"
        )

    def _check_hits(self) -> None:
        """Compare each unverified duplicate with its digest's canonical record to detect hash collisions.

        A superseded canonical record becomes a duplicate itself, so a digest's comparisons always form a tree.
        """
        matched = self._read("ledger").join(
            self._current_keepers().filter("group_size > 1"), "digest"
        )
        pending = store(
            matched.filter("locator != keep_locator").join(
                self._read("checks"), "locator", "left_anti"
            )
        )
        texts = self._fetch(
            pending.select(
                F.explode(F.array("locator", "keep_locator")).alias("locator")
            ).distinct()
        )
        canonical_texts = texts.toDF("keep_locator", "keep_content")
        pairs = pending.join(texts, "locator").join(canonical_texts, "keep_locator")
        same_bytes = (
            F.col("content").cast("binary") == F.col("keep_content").cast("binary")
        ).alias("same_bytes")
        self._append(pairs.select("digest", "locator", same_bytes), "checks")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised text at each locator as ``content``, reading only the referenced files."""
        files = [
            file for (file,) in locators.select("locator.file").distinct().collect()
        ]
        source_df = self.spark.read.schema(SOURCE_SCHEMA).parquet(self.source)
        pruned = source_df.filter(F.col("_metadata.file_path").isin(files)).select(
            _row_locator(), "text"
        )
        matched = pruned.join(hint_shuffle_hash(locators), "locator", "left_semi")
        return store(matched.select("locator", _normalised_text().alias("content")))

    def _current_keepers(self) -> DataFrame:
        """Return the latest canonical record for each digest, which is the one with the highest count."""
        latest = F.max(F.struct("group_size", "keep_id", "keep_locator")).alias(
            "latest"
        )
        return store(
            self._read("keepers")
            .groupBy("digest")
            .agg(latest)
            .select("digest", "latest.*")
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        checkpointed = writer.option(
            "checkpointLocation", self._path(f"checkpoints/{checkpoint_name}")
        )
        checkpointed.trigger(availableNow=True).start().awaitTermination()

    def _append(self, df: DataFrame, table: str) -> None:
        with default_settings(self.spark, STAGE_SPARK_CONF):
            df.write.mode("append").parquet(self._path(table))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def _path(self, name: str) -> str:
        return (self.folder / name).path


@stores_result
def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Run ``ExactDeduplicator`` once over Parquet files with temporary state and return its decisions."""
    return (
        ExactDeduplicator(spark, source, new_staging_path(spark)).update().decisions()
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the canonical row for each text, unchanged. The input is staged first because the stream reads files."""
    spark = docs.sparkSession
    staging_dir = new_staging_path(docs.sparkSession)
    columns = docs.columns
    renamed = docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"other_{i}"
            for i, name in enumerate(columns)
        )
    )
    renamed.write.parquet(staging_dir)
    duplicates = (
        exact_duplicate_groups(spark, staging_dir).filter("NOT kept").select("locator")
    )
    staged = (
        spark.read.schema(renamed.schema)
        .parquet(staging_dir)
        .select("*", _row_locator())
    )
    return (
        staged.join(hint_shuffle_hash(duplicates), "locator", "left_anti")
        .drop("locator")
        .toDF(*columns)
    )


def _normalised_text() -> Column:
    return collapse_whitespace(document_text())


def _row_locator() -> Column:
    return F.expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    ).alias("locator")


def _select_canonical_records(entries: DataFrame, key: str) -> DataFrame:
    canonical = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "locator")
    )
    groups = entries.groupBy(key).agg(
        F.count("*").alias("group_size"), canonical.alias("first")
    )
    return groups.selectExpr(
        key, "group_size", "first.doc_id AS keep_id", "first.locator AS keep_locator"
    )
