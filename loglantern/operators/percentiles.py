"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, regardless of cardinality. This
module sorts only the value ranges that contain a target rank. Each group starts as a single range. Oversized
ranges are repeatedly split into histogram buckets between their own min and max, and buckets without a target
rank are pruned. This also handles tightly clustered values, such as a burst of timeouts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.values import get_row_weight
from loglantern.operators.matching import broadcast_stored_if_small, join_groups
from loglantern.sources.scratch import checkpoint_partitions, materialize

# Session config key and default (8 MB) for the maximum number of values to sort per range.
SORT_LIMIT_SETTING = "spark.loglantern.maxSortedValues"
DEFAULT_SORT_LIMIT = 1_000_000

BUCKETS_PER_SPLIT = 4096
RANGE_STATS_COLUMNS = ("weight", "low", "high")

# Look up a group's value by sorted index. Constant ranges are resolved without collecting their values.
VALUE_AT_INDEX_SQL = """if(size(ranges) = 0, sorted[int({index})], coalesce(
    get(filter(ranges, r -> r.low = r.high AND {index} - r.below >= 0 AND {index} - r.below < r.weight), 0).low,
    sorted[int(aggregate(filter(ranges, r -> r.low < r.high), 0L,
        (place, r) -> place + least(greatest({index} - r.below, 0), r.weight)))]))"""


@dataclass(frozen=True)
class Grouping:
    """Specification for overlapping groups, such as hourly and daily windows.

    Rows are pre-aggregated by ``cell_keys``. ``spread`` then replicates each cell for every
    group it belongs to and adds that group's ``keys``.
    """

    keys: Sequence[str]
    cell_keys: Sequence[str]
    spread: Callable[[DataFrame], DataFrame]


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str] | Grouping,
    column: str,
    fractions: Mapping[str, float],
    read_once: bool = False,
) -> DataFrame:
    """Compute each group's ``value_count`` and one linearly interpolated percentile of ``column`` per named fraction.

    Nulls are ignored and all other values must be finite. An optional ``weight`` column gives each row's frequency.

    Group statistics, each split and the final sort all require a separate pass. With ``read_once``, these passes
    read a checkpoint of the values instead of rescanning ``df``, which is faster for large inputs.
    """
    grouping = (
        group_by
        if isinstance(group_by, Grouping)
        else Grouping(group_by, group_by, lambda cells: cells)
    )
    candidates = collect_percentile_candidates(
        df, grouping, column, fractions, read_once
    )
    percentiles = (
        _interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return candidates.select(*grouping.keys, "value_count", *percentiles)


def overall_percentile(df: DataFrame, column: str, fraction: float) -> float:
    """Return an exact percentile of an entire column, which must have at least one non-null value."""
    single_group = df.select(F.lit(column).alias("column_name"), column)
    return (
        exact_percentiles(
            single_group, ["column_name"], column, {"percentile": fraction}
        )
        .first()
        .percentile
    )


def collect_percentile_candidates(
    df: DataFrame,
    grouping: Grouping,
    column: str,
    fractions: Mapping[str, float],
    read_once: bool = False,
) -> DataFrame:
    """Return each group's ``value_count``, candidate ``ranges`` (if any) and ``sorted`` candidate values."""
    keys = grouping.keys
    sort_limit = int(
        df.sparkSession.conf.get(SORT_LIMIT_SETTING, str(DEFAULT_SORT_LIMIT))
    )
    values = df.filter(F.isnotnull(column)).withColumn(
        "value", F.col(column).cast("double")
    )
    cell_arrays = _collect_partition_arrays(values, grouping.cell_keys)
    if read_once:
        cell_arrays = checkpoint_partitions(cell_arrays)
        cell_stats = cell_arrays.select(*grouping.cell_keys, *RANGE_STATS_COLUMNS)
    else:
        cell_stats = _compute_range_stats(values, grouping.cell_keys)
    value_arrays = grouping.spread(cell_arrays.drop(*RANGE_STATS_COLUMNS))

    group_stats = _compute_range_stats(grouping.spread(cell_stats), keys, "low", "high")
    ranges = materialize(
        group_stats.filter(f"weight > {sort_limit}").selectExpr(
            "*", "0L AS below", "weight AS value_count"
        )
    )
    if ranges.isEmpty():
        # limit(0) tells the optimizer the relation is empty, so it can prune the steps that use it.
        ranges = ranges.limit(0)
    needs_split = F.expr(f"weight > {sort_limit} AND low < high")
    while not ranges.filter(needs_split).isEmpty():
        ranges = materialize(
            ranges.filter(~needs_split).unionByName(
                _refine_ranges(
                    ranges.filter(needs_split), value_arrays, keys, fractions
                )
            )
        )

    candidate_ranges = ranges.select(
        *keys, F.struct("low", "high", "below", "weight", "value_count").alias("range")
    )
    is_candidate = "range IS NULL OR (range.low < range.high AND v >= range.low AND v <= range.high)"
    if "weights" in value_arrays.columns:
        # Coalesce makes the element type non-nullable, which lets Spark sort the array much faster.
        candidates_sql = f"flatten(zip_with(run, weights, (v, n) -> array_repeat(coalesce(v, 0), int(if({is_candidate}, n, 0)))))"
    else:
        candidates_sql = f"if(range IS NULL, run, filter(run, v -> {is_candidate}))"
    joined = join_groups(
        value_arrays, broadcast_stored_if_small(candidate_ranges), keys, "left"
    ).withColumn("kept", F.expr(candidates_sql))
    return joined.groupBy(*keys).agg(
        F.coalesce(F.max("range.value_count"), F.sum(F.size("kept"))).alias(
            "value_count"
        ),
        F.collect_set("range").alias("ranges"),
        F.sort_array(F.flatten(F.collect_list("kept"))).alias("sorted"),
    )


def _collect_partition_arrays(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect one ``run`` array and its range statistics per cell and input partition, to bound task memory."""
    by_partition = values.withColumn("task", F.spark_partition_id()).groupBy(
        *keys, "task"
    )
    if "weight" not in values.columns:
        return by_partition.agg(
            F.collect_list("value").alias("run"), *_range_stats_aggregates(values)
        ).drop("task")
    pairs = by_partition.agg(
        F.collect_list(F.struct("value", "weight")).alias("pairs"),
        *_range_stats_aggregates(values),
    )
    return pairs.select(
        *keys,
        F.col("pairs.value").alias("run"),
        F.col("pairs.weight").alias("weights"),
        *RANGE_STATS_COLUMNS,
    )


def _compute_range_stats(
    df: DataFrame,
    keys: Sequence[Column | str],
    low_column: str = "value",
    high_column: str = "value",
) -> DataFrame:
    return df.groupBy(*keys).agg(*_range_stats_aggregates(df, low_column, high_column))


def _range_stats_aggregates(
    df: DataFrame, low_column: str = "value", high_column: str = "value"
) -> list[Column]:
    return [
        F.sum(get_row_weight(df)).alias("weight"),
        F.min(low_column).alias("low"),
        F.max(high_column).alias("high"),
    ]


def _refine_ranges(
    ranges: DataFrame,
    value_arrays: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Split ranges into buckets and keep those with a target rank. ``below`` counts the group's smaller values.

    A range's maximum gets its own bucket, so every split makes progress. Operands are halved to avoid overflow.
    """
    joined = join_groups(
        value_arrays, broadcast_stored_if_small(ranges.drop("weight")), keys
    )
    if "weights" in value_arrays.columns:
        values = joined.select(
            "*", F.inline(F.arrays_zip("run", "weights")).alias("value", "weight")
        )
    else:
        values = joined.withColumn("value", F.explode("run"))
    normalized_value = (
        "coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), 0)"
    )
    bucket = F.expr(
        f"floor(if(value = high, 2, {normalized_value}) * {BUCKETS_PER_SPLIT})"
    ).alias("part")
    buckets = _compute_range_stats(
        values.filter("value >= low AND value <= high"),
        [*keys, "value_count", "below", bucket],
    )

    range_window = Window.partitionBy(*keys, "below").orderBy("part")
    with_offsets = buckets.withColumn(
        "below", F.col("below") + F.sum("weight").over(range_window) - F.col("weight")
    )
    rank_conditions = [
        f"(below <= ceil({position}) AND below + weight > floor({position}))"
        for position in map(_percentile_position_sql, fractions.values())
    ]
    return with_offsets.filter(" OR ".join(rank_conditions)).drop("part")


def _percentile_position_sql(fraction: float) -> str:
    return f"((value_count - 1) * double({fraction!r}))"


def _interpolate_percentile(fraction: float) -> Column:
    position = _percentile_position_sql(fraction)
    lower, upper = (
        VALUE_AT_INDEX_SQL.format(index=f"{round_fn}({position})")
        for round_fn in ("floor", "ceil")
    )
    upper_weight = f"({position} - floor({position}))"
    interpolation_sql = f"if(ends[0] = ends[1], ends[0], ends[0] * (1 - {upper_weight}) + ends[1] * {upper_weight})"
    return F.expr(
        f"transform(array(array({lower}, {upper})), ends -> {interpolation_sql})[0]"
    )
