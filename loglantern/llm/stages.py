"""Materialize intermediate results of corpus operators to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from loglantern.sources.scratch import materialize, temporary_stages

STAGE_SPARK_CONF = {
    # Shuffle files are not needed once a result is written, and text shuffles are as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The session retains every plan description and regenerates it after each stage. Simple mode saves memory.
    "spark.sql.ui.explainMode": "simple",
}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def store(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back to truncate its lineage."""
    with default_settings(rows.sparkSession, STAGE_SPARK_CONF):
        return materialize(rows)


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on narrow document metadata to avoid sorting the text side of the join.

    The build side grows with the corpus, so it is never broadcast, regardless of its compressed file size.
    """
    return build_side.hint("shuffle_hash")


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then clean up its intermediate stages."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_stages():
            return caller_context.run(store, operator(*args, **kwargs))

    return wrapper
