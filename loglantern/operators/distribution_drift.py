"""Statistical tests for distribution drift between a window and a baseline.

The baseline is never replicated per window: each window looks up only the values it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.statistics import chi_square_tail
from loglantern.operators.column_profiles import NUMERIC_COLUMNS, count_column_values
from loglantern.operators.matching import join_groups, materialize_lookup, union_all
from loglantern.operators.slicing import DAILY_SLICING, SLICE_KEYS, Slicing
from loglantern.sources.scratch import materialize

CATEGORICAL_COLUMNS = ("event_type", "severity", "method", "error_type")
BASELINE_KEYS = (*SLICE_KEYS, "column_name")

# The Kolmogorov-Smirnov coefficient for a significance level of 5%.
KS_COEFFICIENT = 1.358

# Each slice's values are split into at least 2**MIN_BUCKET_BITS buckets; larger clusters use more.
MIN_BUCKET_BITS = 4


def numeric_distribution_drift(
    logs: DataFrame,
    baseline_logs: DataFrame,
    slicing: Slicing = DAILY_SLICING,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    coefficient: float = KS_COEFFICIENT,
) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test for each window, slice and numeric column.

    Between consecutive values of a window, its empirical CDF is constant and the baseline's is non-decreasing.
    The maximum distance therefore occurs at, or just below, one of the window's values.
    """
    keys = [*slicing.keys, "column_name"]
    current = count_column_values(logs, slicing, columns, "double").withColumnRenamed(
        "value_count", "seen"
    )
    baseline = count_column_values(
        baseline_logs, slicing.over_all_time(), columns, "double"
    )
    combined_counts = union_all(
        [current, baseline.withColumnRenamed("value_count", "usual")]
    ).fillna(0, ["seen", "usual"])
    cumulative_counts = _with_running_totals(
        materialize(combined_counts.dropna(subset="column_value")), keys
    )

    cdf_diff_at_value = "seen_through / seen_total - usual_through / usual_total"
    cdf_diff_below_value = "(seen_through - seen) / seen_total - (usual_through - usual_here) / usual_total"
    ks_statistic = F.expr(
        f"max(greatest(abs({cdf_diff_at_value}), abs({cdf_diff_below_value})))"
    ).alias("ks_statistic")
    sample_sizes = [
        F.col("seen_total").alias("n_current"),
        F.col("usual_total").alias("n_baseline"),
    ]
    results = cumulative_counts.groupBy(*keys, *sample_sizes).agg(ks_statistic)
    critical_value = coefficient * F.sqrt(
        1 / F.col("n_current") + 1 / F.col("n_baseline")
    )
    return results.withColumn("drifted", F.col("ks_statistic") > critical_value)


def category_distribution_drift(
    logs: DataFrame,
    baseline_logs: DataFrame,
    slicing: Slicing = DAILY_SLICING,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Run Pearson's chi-square test for each window, slice and categorical column. Null counts as a category."""
    keys = [*slicing.keys, "column_name"]
    current = count_column_values(logs, slicing, columns).withColumnRenamed(
        "value_count", "seen"
    )
    baseline = count_column_values(baseline_logs, slicing.over_all_time(), columns)
    sample_sizes = join_groups(
        current.groupBy(*keys).agg(F.sum("seen").alias("n_current")),
        baseline.groupBy(*BASELINE_KEYS).agg(
            F.sum("value_count").alias("n_baseline"),
            F.count("*").alias("baseline_categories"),
        ),
        BASELINE_KEYS,
    )
    category_counts = join_groups(
        join_groups(current, baseline, [*BASELINE_KEYS, "column_value"], "left"),
        sample_sizes,
        keys,
    )

    current_count = F.col("seen").cast("double")
    baseline_count = F.coalesce("value_count", F.lit(0)).cast("double")
    n_current = F.col("n_current")
    n_baseline = F.col("n_baseline")
    present_terms = (
        F.sum(
            (current_count * n_baseline - baseline_count * n_current) ** 2
            / (current_count + baseline_count)
        )
        / n_current
        / n_baseline
    )
    # For a category absent from the window, the term reduces to its baseline count times the sample size ratio.
    absent_terms = (n_baseline - F.sum(baseline_count)) * n_current / n_baseline
    new_categories = F.count_if(F.col("value_count").isNull())
    results = category_counts.groupBy(*keys, "n_current", "n_baseline").agg(
        (present_terms + absent_terms).alias("chi_square"),
        (F.max("baseline_categories") + new_categories - 1).alias("degrees_of_freedom"),
    )
    p_value = chi_square_tail(F.col("chi_square"), F.col("degrees_of_freedom"))
    return results.withColumn("p_value", F.round(p_value, 4))


def with_quantile_buckets(counts: DataFrame) -> DataFrame:
    """Add a ``bucket`` column that splits each slice's rows into equal-frequency buckets ordered by value.

    The boundaries are approximate quantiles. They only distribute the work, so the statistic stays exact.
    """
    bucket_bits = max(
        MIN_BUCKET_BITS,
        counts.sparkSession.sparkContext.defaultParallelism.bit_length(),
    )
    fractions = F.expr(
        f"array({', '.join(f'{index / 2**bucket_bits!r}D' for index in range(1, 2**bucket_bits))})"
    )
    boundaries = counts.groupBy(*BASELINE_KEYS).agg(
        F.percentile_approx("column_value", fractions, 8 << bucket_bits).alias("cuts")
    )
    binary_search_sql = f"""aggregate(sequence({bucket_bits - 1}, 0), 0,
        (below, bit) -> below + if(column_value > cuts[below + shiftleft(1, bit) - 1], shiftleft(1, bit), 0))"""
    with_boundaries = join_groups(counts, materialize_lookup(boundaries), BASELINE_KEYS)
    return with_boundaries.withColumn("bucket", F.expr(binary_search_sql)).drop("cuts")


def _with_running_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each value in a window, count the window and baseline values less than or equal to it.

    A running total over an entire slice would run in a single task. It is instead computed within value
    buckets and offset by the count in all lower buckets, taken from a histogram.
    """
    bucketed = with_quantile_buckets(counts)
    with_offsets = join_groups(
        bucketed, _compute_bucket_offsets(bucketed, keys), [*keys, "bucket"]
    )

    baseline_spec, current_spec = (
        Window.partitionBy(*partition_keys, "bucket").orderBy("column_value")
        for partition_keys in (BASELINE_KEYS, keys)
    )
    baseline_columns = {
        "usual_here": F.sum("usual").over(
            baseline_spec.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "usual_through": F.col("usual_below") + F.sum("usual").over(baseline_spec),
    }
    current_values = with_offsets.withColumns(baseline_columns).filter(
        "seen > 0 AND usual_total > 0"
    )
    return current_values.withColumn(
        "seen_through", F.col("seen_below") + F.sum("seen").over(current_spec)
    )


def _compute_bucket_offsets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each window and bucket, count the window and baseline values in lower buckets and in total."""
    histogram = counts.groupBy(*keys, "bucket").agg(
        F.sum("seen").alias("seen"), F.sum("usual").alias("usual")
    )
    for partition_keys, count_column in ((BASELINE_KEYS, "usual"), (keys, "seen")):
        window_spec = Window.partitionBy(*partition_keys).orderBy("bucket")
        offset = F.sum(count_column).over(
            window_spec.rangeBetween(Window.unboundedPreceding, -1)
        )
        total = F.sum(count_column).over(
            window_spec.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        histogram = histogram.withColumns(
            {
                f"{count_column}_below": F.coalesce(offset, F.lit(0)),
                f"{count_column}_total": total,
            }
        )
    return materialize_lookup(histogram.drop("seen", "usual"))
