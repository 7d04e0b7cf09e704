"""Tests for deduplicating logs that are too large to sort in a single task."""

import pytest

from loglantern.operators.deduplication import deduplicate_logs
from loglantern.operators.sizing import SORT_BYTES_SETTING
from loglantern.queries.ingestion_sql import DEDUPLICATE_LOGS
from loglantern.sources.snapshot import read_logs
from tests.support import (
    ago,
    assert_matches_sql,
    configured,
    make_log,
    get_sort_input_counts,
    values,
    write_snapshot,
)


@pytest.fixture(autouse=True)
def small_sorts(spark):
    with configured(spark, {SORT_BYTES_SETTING: "100000"}):
        yield


def test_keeps_first_occurrence_of_edge_case_rows(spark, odd_dir):
    assert assert_matches_sql(
        deduplicate_logs(read_logs(spark, odd_dir)), odd_dir, DEDUPLICATE_LOGS
    )


def test_non_skewed_keys_are_sorted_once_in_bounded_partitions(spark, tmp_path):
    rows = [
        make_log(ago(seconds=n), insert_id=f"id-{n}", error_message="x" * 1000)
        for n in range(2000)
    ]
    deduplicated_df = deduplicate_logs(
        read_logs(spark, write_snapshot(tmp_path, raw_logs=rows))
    )
    assert sum(get_sort_input_counts(deduplicated_df)) < 1.2 * len(rows)

    rows_per_partition = values(
        deduplicated_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(rows_per_partition) == len(rows) and max(rows_per_partition) <= 120


def test_hot_key_duplicates_are_not_shuffled(spark, tmp_path):
    rows = [
        make_log(ago(seconds=n), insert_id=f"id-{n}" if n % 3 else "hot")
        for n in range(3000)
    ]
    data_dir = write_snapshot(tmp_path, raw_logs=rows)
    deduplicated_df = deduplicate_logs(read_logs(spark, data_dir))
    assert max(get_sort_input_counts(deduplicated_df)) <= 2000
    assert assert_matches_sql(deduplicated_df, data_dir, DEDUPLICATE_LOGS) == 2001
