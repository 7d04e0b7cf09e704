"""Column-level data quality profiles, per window and slice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.values import stack_rows
from loglantern.operators.matching import join_groups
from loglantern.operators.percentiles import exact_percentiles
from loglantern.operators.profiles import DURATION_PERCENTILES
from loglantern.operators.ranking import top_n_per_group, get_latest_windows
from loglantern.operators.slicing import (
    DAILY_SLICING,
    DEFAULT_SLICING,
    SLICE_KEYS,
    Slicing,
)
from loglantern.schema import EVENT_TIME, LOG_COLUMNS

OPTIONAL_COLUMNS = tuple(
    column for column in LOG_COLUMNS if column not in (EVENT_TIME, "log_date")
)
NUMERIC_COLUMNS = ("duration_ms", "status_code")
CATEGORICAL_COLUMNS = (
    "event_type",
    "route",
    "error_type",
    "error_signature",
    "page",
    "deployment_sha",
)
HIGH_CARDINALITY_COLUMNS = (
    "route",
    "error_signature",
    "deployment_sha",
    "trace_id",
    "request_id",
    "insert_id",
)

HOURLY_AND_DAILY = Slicing(granularities=("1 hour", "1 day"))


def profile_column_completeness(
    logs: DataFrame,
    slicing: Slicing = DAILY_SLICING,
    columns: Sequence[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Compute the null count and percentage for each column. Empty strings do not count as null."""
    non_null_counts = {f"filled_{column}": F.count(column) for column in columns}
    counts = slicing.add_up(logs, {"num_rows": F.count("*")} | non_null_counts)
    null_counts = stack_rows(
        [
            (F.lit(column), F.col("num_rows") - F.col(f"filled_{column}"))
            for column in columns
        ]
    )
    per_column = counts.select(
        *slicing.keys, "num_rows", null_counts.alias("column_name", "null_count")
    )
    percent_null = (100 * F.col("null_count") / F.col("num_rows")).alias("percent_null")
    return per_column.select(
        *slicing.keys, "column_name", "num_rows", "null_count", percent_null
    )


def profile_snapshot(completeness: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest metrics from ``profile_column_completeness``."""
    metrics = completeness.select(
        "window_start_time", *SLICE_KEYS, "column_name", "num_rows", "percent_null"
    )
    return get_latest_windows(metrics, [*SLICE_KEYS, "column_name"], limit)


def unpivot_columns(
    logs: DataFrame, slicing: Slicing, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot to one row per log record and column, with the cell keys, ``column_name`` and ``column_value``."""
    values = stack_rows(
        [(F.lit(column), F.col(column).cast(data_type)) for column in columns]
    )
    return slicing.with_cells(logs).select(
        *slicing.cell_keys, values.alias("column_name", "column_value")
    )


def count_column_values(
    logs: DataFrame, slicing: Slicing, columns: Sequence[str], data_type: str = "string"
) -> DataFrame:
    """Compute the ``value_count`` of each ``column_value``, including null, per group and ``column_name``."""
    value_cols = ["column_name", "column_value"]
    cell_counts = (
        unpivot_columns(logs, slicing, columns, data_type)
        .groupBy(*slicing.cell_keys, *value_cols)
        .count()
    )
    return (
        slicing.spread(cell_counts)
        .groupBy(*slicing.keys, *value_cols)
        .agg(F.sum("count").alias("value_count"))
    )


def profile_numeric_columns(
    logs: DataFrame,
    slicing: Slicing = DEFAULT_SLICING,
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Compute the count, min, max, mean and exact quartiles of each numeric column."""
    grouping = slicing.grouping("column_name")
    quantiles = {
        "min_value": 0.0,
        "max_value": 1.0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
    }
    percentiles = exact_percentiles(
        unpivot_columns(logs, slicing, columns, "double"),
        grouping,
        "column_value",
        quantiles,
    )

    sums = slicing.add_up(
        logs, {column: F.sum(F.col(column).cast("double")) for column in columns}
    )
    totals = sums.unpivot(list(slicing.keys), list(columns), "column_name", "total")
    mean = (F.col("total") / F.col("value_count")).alias("mean_value")
    metric_cols = ["value_count", "min_value", "max_value", mean, "p25", "p50", "p75"]
    return join_groups(percentiles, totals, grouping.keys).select(
        *grouping.keys, *metric_cols
    )


def profile_frequent_values(
    logs: DataFrame,
    slicing: Slicing = DAILY_SLICING,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    limit: int = 5,
) -> DataFrame:
    """Return the most frequent non-null values of each categorical column, with exact counts."""
    keys = [*slicing.keys, "column_name"]
    counts = count_column_values(logs, slicing, columns).filter(
        F.col("column_value").isNotNull()
    )
    top_values = top_n_per_group(
        counts, keys, [F.desc("value_count"), "column_value"], limit, "value_rank"
    )
    return top_values.select(*keys, "value_rank", "column_value", "value_count")


def exact_column_cardinality(
    logs: DataFrame,
    slicing: Slicing = DAILY_SLICING,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute the exact number of distinct non-null values in each categorical column."""
    groups = count_column_values(logs, slicing, columns).groupBy(
        *slicing.keys, "column_name"
    )
    return groups.agg(F.count("column_value").alias("distinct_count"))


def approx_column_cardinality(
    logs: DataFrame,
    slicing: Slicing = DAILY_SLICING,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    sketch_bits: int = 13,
) -> DataFrame:
    """Estimate distinct counts of high-cardinality columns, such as IDs, by merging per-cell HyperLogLog sketches.

    At 13 bits the standard error is about 1.2%. Values are hashed first because the sketch ignores empty strings.
    """
    cell_aggs, group_aggs, metrics = [], [], []
    for column in columns:
        count_col = f"filled_{column}"
        sketch_col = f"sketch_{column}"
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        cell_aggs += [
            F.count(column).alias(count_col),
            F.hll_sketch_agg(hashed, sketch_bits).alias(sketch_col),
        ]
        group_aggs += [
            F.sum(count_col).alias(count_col),
            F.hll_union_agg(sketch_col).alias(sketch_col),
        ]
        metrics.append(
            (
                F.lit(column),
                F.col(count_col),
                F.least(F.hll_sketch_estimate(sketch_col), F.col(count_col)),
            )
        )
    cells = slicing.with_cells(logs).groupBy(*slicing.cell_keys).agg(*cell_aggs)
    groups = slicing.spread(cells).groupBy(*slicing.keys).agg(*group_aggs)
    return groups.select(
        *slicing.keys,
        stack_rows(metrics).alias("column_name", "value_count", "approx_distinct"),
    )


def approx_profile_percentiles(
    logs: DataFrame, slicing: Slicing = HOURLY_AND_DAILY, sketch_size: int = 2048
) -> DataFrame:
    """Estimate tail latency percentiles in one pass with bounded memory by merging per-cell KLL sketches.

    At the default sketch size, the worst-case rank error is about 0.15% of the group size.
    """
    cells = slicing.with_cells(logs.filter(F.col("duration_ms").isNotNull())).groupBy(
        *slicing.cell_keys
    )
    sketches = slicing.spread(
        cells.agg(F.kll_sketch_agg_double("duration_ms", sketch_size).alias("sketch"))
    )
    groups = sketches.groupBy(*slicing.keys).agg(
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in DURATION_PERCENTILES.items()
    ]
    return groups.select(
        *slicing.keys,
        F.kll_sketch_get_n_double("sketch").alias("value_count"),
        *estimates,
    )
