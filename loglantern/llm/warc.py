"""Read and write WARC files, and archive web pages with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.llm.batches import distribute_library
from loglantern.llm.stages import STAGE_SPARK_CONF, default_settings, store
from loglantern.llm.warc_source import COLUMNS, WarcDataSource
from loglantern.sources.locations import Location
from loglantern.sources.scratch import temporary_stages

PAGE_ID_FIELD = "Page-ID"
# WARC 1.1 profile for a revisit record whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` in this session and enable filter pushdown for Python data sources."""
    distribute_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    ignore_damage: bool = False,
) -> DataFrame:
    """Read one row per record from a WARC file or all WARC files under a directory. An empty directory has no rows.

    ``columns`` selects from ``COLUMNS``; missing or malformed headers are null. Predicates on header columns in
    ``where`` are pushed down, and a block is decoded only if its record matches and a block column is selected. A
    corrupt file fails the read unless ``ignore_damage`` is set, which returns the records before the corruption.
    """
    register_warc(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        partitionBytes=partition_bytes, ignoreDamage=ignore_damage
    )
    if columns:
        reader = reader.schema(", ".join(f"{name} {COLUMNS[name]}" for name in columns))
    # Spark reuses a Python source's pushed filters in all later queries on the same DataFrame, so filters added by
    # the caller must not be pushed down. The non-deterministic predicate acts as a pushdown barrier.
    return (
        reader.load(Location(spark, path).uri())
        .filter(where)
        .filter(F.spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, archive_dir: str, file_bytes: int = 10**9) -> None:
    """Append ``headers`` and ``block`` rows to a directory as WARC records, in files of up to about ``file_bytes``."""
    spark = records.sparkSession
    register_warc(spark)
    writer = (
        records.select("headers", "block")
        .write.format("warc")
        .option("fileBytes", file_bytes)
    )
    with default_settings(spark, STAGE_SPARK_CONF):
        writer.mode("append").save(Location(spark, archive_dir).uri())


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the full UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and
    the others get revisit records. Null html becomes an empty payload, and a null url becomes ``about:blank``.
    Duplicate rows each get a record of the same type. A row with a null id is a response that is never referenced.
    Other columns are ignored, and empty input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    dedup_groups = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    id_ranges = dedup_groups.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )

    is_revisit = F.col("page_id") > F.col("first_id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_header = F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    with temporary_stages():
        joined = captures.join(
            store(id_ranges.filter("first_id < last_id")), "digest", "left"
        )
        header_map = F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))
        write_warc(
            joined.select(header_map.alias("headers"), block.alias("block")),
            archive_dir,
        )


def read_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the output of ``archive_pages`` and resolve each revisit record to its original response.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (computed from the stored payload), ``record_type``,
    ``refers_to`` (the response's page id), ``url``, and the ``archive`` and ``offset`` where the payload is stored.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark,
            archive_dir,
            ["record_type", "target_uri", "headers", *columns],
            f"record_type = '{record_type}'",
        )
        page_id = F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("long")
        return records.select(
            page_id.alias("page_id"),
            "record_type",
            F.col("target_uri").alias("url"),
            *columns,
        )

    payload_metadata = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    raw_responses = read_records(
        "response", "record_id", "archive", "offset", "payload"
    )
    responses = store(raw_responses.withColumns(payload_metadata).drop("payload"))
    originals = responses.drop("record_type", "url").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisit_refs = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits = revisit_refs.join(
        store(originals.dropDuplicates(["record_id"])), "record_id", "left"
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select(
        "page_id",
        *payload_metadata,
        "record_type",
        "refers_to",
        "url",
        "archive",
        "offset",
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a UUIDv8 from the page id and payload digest, so a revisit can reference its response without a lookup."""
    record_hash = F.sha2(F.concat_ws(":", page_id_col, "digest"), 256)
    return F.regexp_replace(
        record_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
