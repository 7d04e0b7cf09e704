"""Join, broadcast and union helpers. Joins are null-safe: null keys match each other, as in ``groupBy``."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.sources.scratch import materialize

# Session config key and default for the maximum broadcast size, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.loglantern.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
ROW_OVERHEAD = 48


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is below the limit.

    Broadcasting avoids shuffling the other side of the join, so its key skew is harmless. Larger inputs fall
    back to a shuffle join, where adaptive query execution splits skewed partitions. ``df`` is evaluated
    twice, so materialize it first if it is expensive to compute.
    """
    return (
        F.broadcast(df) if _estimate_size_bytes(df) < _get_broadcast_limit(df) else df
    )


def broadcast_stored_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized DataFrame, like ``broadcast_if_small``.

    Size estimation is skipped if the files are too large or there are none; otherwise it runs in a single task.
    """
    file_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    limit = _get_broadcast_limit(df)
    return (
        F.broadcast(df)
        if 0 < file_bytes < limit and _estimate_size_bytes(df.coalesce(1)) < limit
        else df
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for a join on skewed keys, and broadcast it if it is small.

    Adaptive query execution cannot split skewed partitions when a join reuses the aggregate's partitioning.
    """
    return broadcast_stored_if_small(materialize(df))


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, which appear once in the result."""
    value_columns = [column for column in right.columns if column not in keys]
    keyed_right = right.select(F.struct(*keys).alias("right_key"), *value_columns)
    return left.join(keyed_right, F.struct(*keys) == F.col("right_key"), how).drop(
        "right_key"
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` have a match in ``right``."""
    return join_groups(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` have no match in ``right``."""
    return join_groups(left, right, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.selectExpr(
        f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD}), 0)"
    ).first()[0]
