"""Compare exact percentiles from the sorted, bucketed and mixed strategies with NumPy and DuckDB."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglantern.operators.percentiles import (
    SORT_LIMIT_SETTING,
    exact_percentiles,
    overall_percentile,
)
from loglantern.queries import incidents, incidents_sql, monitoring, monitoring_sql
from tests.support import assert_matches_sql, assert_same_rows, configured, collect_rows

QUANTILES = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
RNG = np.random.default_rng(7)
GROUPS = {
    "hot": [*RNG.lognormal(4, 2, 3000), *[30000.0] * 1500],
    "narrow": list(100 + RNG.random(200) / 1000),
    "far apart": [-1e300, -5.0, -0.0, 0.0, 1e-300, 1e300],
    "single": [3.0],
    None: [1.0, 2.0] * 60,
}
EXPECTED = [
    {"key": key, "value_count": len(group)}
    | {name: np.quantile(group, q) for name, q in QUANTILES.items()}
    for key, group in GROUPS.items()
]


@pytest.fixture
def rows(spark):
    records = [
        {"key": key, "x": x}
        for key, group in (GROUPS | {"only nulls": []}).items()
        for x in [*group, None]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records)).repartition(3)


@pytest.mark.parametrize("sort_limit", ["0", "150", "1000000"])
@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("read_once", [False, True])
def test_sorted_and_bucketed_groups_match_numpy(
    spark, rows, sort_limit, weighted, read_once
):
    if weighted:
        rows = rows.groupBy("key", "x").agg(F.count("*").alias("weight"))
    with configured(spark, {SORT_LIMIT_SETTING: sort_limit}):
        assert_same_rows(
            collect_rows(exact_percentiles(rows, ["key"], "x", QUANTILES, read_once)),
            EXPECTED,
        )


@pytest.mark.parametrize("condition", ["false", "x IS NULL"])
def test_read_once_returns_no_groups_for_empty_or_all_null_input(rows, condition):
    assert (
        collect_rows(
            exact_percentiles(
                rows.filter(condition), ["key"], "x", QUANTILES, read_once=True
            )
        )
        == []
    )


def test_large_weights_are_not_exploded_into_rows(spark):
    counts = spark.range(1, 101).selectExpr(
        "'hot' AS key", "double(id) AS x", "100000000000 AS weight"
    )
    result = exact_percentiles(counts, ["key"], "x", {"median": 0.5})
    assert collect_rows(result) == [
        {"key": "hot", "value_count": 10**13, "median": 50.5}
    ]


def test_overall_percentile(spark):
    assert overall_percentile(spark.range(1, 11), "id", 0.95) == pytest.approx(9.55)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (monitoring.profile_numeric_columns, monitoring_sql.PROFILE_NUMERIC_COLUMNS),
        (incidents.latency_evidence, incidents_sql.LATENCY_EVIDENCE),
    ],
    ids=["windows and slices", "scopes of signals"],
)
def test_overlapping_groups_above_and_below_sort_limit(
    spark, odd_dir, query, statement
):
    with configured(spark, {SORT_LIMIT_SETTING: "12"}):
        assert assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
