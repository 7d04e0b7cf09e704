"""Data skew tests: work stays distributed when 90% of rows share one key and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from loglantern.operators.correlation import correlated_signal_groups
from loglantern.operators.distribution_drift import with_quantile_buckets
from loglantern.operators.evidence import evidence_summary, with_evidence_flag
from loglantern.operators.matching import BROADCAST_LIMIT_SETTING
from loglantern.operators.percentiles import (
    SORT_LIMIT_SETTING,
    Grouping,
    collect_percentile_candidates,
)
from loglantern.schema import INBOX_SCHEMA
from loglantern.sources.scratch import materialize
from tests.support import NOW, configured, make_df, make_request, make_signal, values

SIGNAL_COUNT = 2000
TINY_PARTITIONS_CONFIG = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def inbox(spark):
    rows = [
        make_signal(n, service="backend" if n % 10 else f"s{n}", time_window_start=NOW)
        for n in range(SIGNAL_COUNT)
    ]
    return materialize(make_df(spark, rows, INBOX_SCHEMA).repartition(4))


@pytest.mark.parametrize(
    ("build", "column", "of_hot_key"),
    [
        (
            lambda inbox, logs: correlated_signal_groups(inbox),
            "group_size",
            0.9 * SIGNAL_COUNT,
        ),
        (
            lambda inbox, logs: with_evidence_flag(inbox, logs, NOW),
            "has_evidence",
            True,
        ),
        (lambda inbox, logs: evidence_summary(inbox, logs, NOW), "total", 1),
    ],
    ids=["groups", "scopes", "services"],
)
def test_skewed_join_partitions_are_split(spark, inbox, build, column, of_hot_key):
    with configured(spark, TINY_PARTITIONS_CONFIG):
        result = build(inbox, make_df(spark, [make_request()]))
        assert [row[column] for row in result.collect()].count(
            of_hot_key
        ) == 0.9 * SIGNAL_COUNT
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def storm(spark):
    """Return distinct durations, 90% of which are within 0.3% of each other."""
    return spark.range(20_000).selectExpr(
        "'hot' AS key", "if(id % 10 = 0, id * 1e6, 30000 + id / 250) AS x"
    )


def test_percentile_candidates_are_bounded_for_clustered_values(spark, storm):
    with configured(spark, {SORT_LIMIT_SETTING: "100"}):
        candidates = collect_percentile_candidates(
            storm, Grouping(["key"], ["key"], lambda df: df), "x", {"median": 0.5}
        )
        ((ranges, sorted_values),) = values(candidates, "ranges", "sorted")
    assert (
        ranges
        and all(value_range["weight"] <= 100 for value_range in ranges)
        and len(sorted_values) <= 200
    )


def test_quantile_buckets_are_balanced_for_clustered_values(storm):
    counts = storm.selectExpr(
        "key AS slice_key",
        "key AS slice_value",
        "key AS column_name",
        "x AS column_value",
    )
    bucket_sizes = values(
        with_quantile_buckets(counts).groupBy("bucket").agg(F.count("*").alias("rows")),
        "rows",
    )
    assert len(bucket_sizes) >= 16 and max(bucket_sizes) < 1.5 * 20_000 / len(
        bucket_sizes
    )
