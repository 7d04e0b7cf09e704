"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loglantern.sources.locations import Location

_active_staging_locations: ContextVar[list[Location]] = ContextVar("made_in_block")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path, registered for cleanup by the enclosing ``temporary_stages``, if any."""
    location = Location(spark, new_scratch_path(spark, "stage"))
    _active_staging_locations.get([]).append(location)
    return location.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. The result has no lineage and survives executor loss."""
    staging_path = new_staging_path(df.sparkSession)
    df.write.mode("errorifexists").parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning. Use this before a step that multiplies the row count.

    A file scan would pack several small files into one task, which would then need several times the memory.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _active_staging_locations.get([]).append(Location(spark, checkpoint_path))
    return checkpointed_df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete only the staging directories created within this context."""
    staging_locations: list[Location] = []
    token = _active_staging_locations.set(staging_locations)
    try:
        yield
    finally:
        _active_staging_locations.reset(token)
        for location in staging_locations:
            file_system, path = location.resolve()
            file_system.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="loglantern-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
