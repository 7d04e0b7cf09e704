"""Streaming file sources for JSON Lines exports and Parquet tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loglantern.operators.matching import broadcast_if_small
from loglantern.schema import EXPORT_LINE_SCHEMA
from loglantern.sources.locations import Location
from loglantern.sources.scratch import materialize


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once. By default Spark would skip files that arrive a week late."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so pass a single file as a glob pattern.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def stream_export_files(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the JSON Lines files in a directory and its subdirectories.

    A file's modification time is used as its arrival time. Large files are split into blocks across tasks,
    so line numbers can only be computed per micro-batch, using ``add_line_numbers``.
    """
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(directory, recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("value").alias("line_text"),
        )
    )


def add_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to a batch of export lines, unless the source already provides them.

    One pass counts the lines in each block. A batch is a fixed list of blocks, so later passes and
    task retries read the same lines at the same positions.
    """
    if "line_no" in batch_df.columns:
        return batch_df
    block_keys = ["file_path", "block_start"]
    indexed = batch_df.withColumn("place", F.monotonically_increasing_id())
    block_stats = indexed.groupBy(*block_keys).agg(
        F.max("place").alias("last_place"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = materialize(
        block_stats.select(
            *block_keys, (last_line_no - F.col("last_place")).alias("offset")
        )
    )
    numbered = indexed.join(broadcast_if_small(offsets), block_keys).withColumn(
        "line_no", F.col("place") + F.col("offset")
    )
    return numbered.select(*EXPORT_LINE_SCHEMA.names)
