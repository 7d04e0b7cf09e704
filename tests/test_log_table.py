from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglantern.operators.quality import Rule, drop_invalid, expectation_report
from loglantern.operators.sizing import SORT_BYTES_SETTING
from loglantern.operators.views import LOG_RELATION, log_views
from loglantern.plans.log_table import (
    CLUSTER_BY,
    compact_days,
    compact_logs,
    purge_logs,
    set_up_log_table,
)
from loglantern.settings import Settings
from loglantern.sources.tables import SchemaMismatchError
from tests.odd_rows import make_edge_case_logs
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    configured,
    make_df,
    make_log,
    make_request,
    collect_rows,
    stopping,
    values,
)


def list_partition_files(table, log_date):
    return sorted(
        path.removeprefix("file://")
        for path in table.read().inputFiles()
        if f"log_date={log_date}" in path
    )


def test_repeated_setup_preserves_rows_and_views_are_readable_from_sql(
    spark, warehouse
):
    set_up_log_table(
        warehouse.logs, make_df(spark, [make_request(severity="ERROR"), make_log()])
    )
    row_counts = dict(
        values(set_up_log_table(warehouse.logs), "relation_name", "row_count")
    )
    assert row_counts == {"raw_logs": 2, "http_requests": 1, "application_errors": 1}
    assert values(spark.sql("SELECT route FROM http_requests"), "route") == ["/cart"]


def test_views_created_on_empty_table_reflect_later_writes(spark, warehouse):
    def query_routes():
        return sorted(
            values(
                spark.sql(
                    "SELECT route FROM http_requests WHERE log_date > '2025-01-01'"
                ),
                "route",
            )
        )

    set_up_log_table(warehouse.logs)
    assert query_routes() == []
    warehouse.logs.append(
        make_df(spark, [make_request(), make_request(ago(days=3), route="/drill")])
    )
    assert query_routes() == ["/cart", "/drill"]
    purge_logs(warehouse.logs, "route = '/drill'")
    assert query_routes() == ["/cart"]


def test_daily_stats_match_views_including_null_and_duplicate_rows(spark, warehouse):
    settings = Settings(frontend="shop's page")
    assert collect_rows(set_up_log_table(warehouse.logs, settings=settings)) == []

    multi_view_row = make_request(service=settings.frontend, severity="ERROR")
    unmatched_row = make_log(ago(days=1), service=None, severity=None, event_type=None)
    incomplete_rows = [
        make_request(log_date=None),
        make_request(ago(days=2), ingest_timestamp=None),
    ]
    logs = make_df(
        spark,
        [
            multi_view_row,
            multi_view_row,
            unmatched_row,
            make_log(ago(hours=1), service="forwarder"),
            *incomplete_rows,
        ],
    )
    daily_stats = collect_rows(
        set_up_log_table(warehouse.logs, logs, settings=settings)
    )

    aggregates = "count(*) AS row_count, min(ingest_timestamp) AS first_seen, max(ingest_timestamp) AS last_seen"
    relation_names = [LOG_RELATION, *log_views()]
    queries = [
        f"SELECT '{name}' AS relation_name, log_date, {aggregates} FROM {name} GROUP BY log_date"
        for name in relation_names
    ]
    assert_same_rows(daily_stats, collect_rows(spark.sql(" UNION ALL ".join(queries))))
    assert_same_rows(
        daily_stats,
        collect_rows(
            set_up_log_table(warehouse.logs, logs, dry_run=True, settings=settings)
        ),
    )
    for name, view in log_views(settings).items():
        assert_same_rows(collect_rows(spark.table(name)), collect_rows(view.of(logs)))


@pytest.mark.parametrize("dry_run", [False, True])
def test_rejects_batch_with_mismatched_schema(spark, warehouse, dry_run):
    logs = make_df(spark, [make_request()])
    for invalid_batch in (
        logs.drop("route"),
        logs.withColumn("status_code", F.lit("200")),
    ):
        with pytest.raises(SchemaMismatchError):
            set_up_log_table(warehouse.logs, invalid_batch, dry_run=dry_run)


def test_dry_run_writes_nothing(spark, warehouse):
    assert values(
        set_up_log_table(warehouse.logs, make_df(spark, [make_log()]), dry_run=True),
        "row_count",
    ) == [1]
    assert not Path(warehouse.root).exists()


def test_compaction_splits_large_partition_into_clustered_files(spark, warehouse):
    rows = make_edge_case_logs(1000)
    compact_logs(make_df(spark, rows).repartition(7), warehouse.logs, rows_per_file=200)
    assert_same_rows(
        collect_rows(warehouse.logs.read()), collect_rows(make_df(spark, rows))
    )
    assert len(list_partition_files(warehouse.logs, ago(days=30).date())) == 1

    files = list_partition_files(warehouse.logs, NOW.date())
    stored_rows = [
        row
        for path in files
        for row in pq.ParquetFile(path).read(CLUSTER_BY).to_pylist()
    ]
    sort_keys = [
        [(row[column] is not None, row[column]) for column in CLUSTER_BY]
        for row in stored_rows
    ]
    assert len(files) >= 4
    assert all(previous <= current for previous, current in pairwise(sort_keys))


def test_compaction_reduces_rows_per_task_for_wide_rows(spark, warehouse):
    def compact_and_count_rows(message_length):
        logs = make_df(
            spark,
            [
                make_log(ago(seconds=n), error_message="x" * message_length)
                for n in range(500)
            ],
        )
        with configured(spark, {SORT_BYTES_SETTING: "1000000"}):
            compact_logs(logs, warehouse.logs)
        assert_same_rows(collect_rows(warehouse.logs.read()), collect_rows(logs))
        return [
            pq.read_metadata(path).num_rows
            for path in list_partition_files(warehouse.logs, NOW.date())
        ]

    assert compact_and_count_rows(10) == [500]
    assert max(compact_and_count_rows(10_000)) <= 100


def test_in_place_compaction_leaves_other_partitions_unchanged(spark, warehouse):
    table, yesterday = warehouse.logs, ago(days=1)
    for _ in range(3):
        table.append(make_df(spark, [make_log(NOW), make_log(yesterday)]))
    todays_files = list_partition_files(table, NOW.date())
    compact_days(table, [yesterday.date()])
    assert (
        len(list_partition_files(table, yesterday.date())),
        list_partition_files(table, NOW.date()),
    ) == (1, todays_files)
    assert table.read().count() == 6


def test_purge_is_atomic_and_keeps_rows_where_condition_is_null(spark, warehouse):
    table = warehouse.logs
    condition = "deployment_sha = 'drill'"
    rows_to_purge = [
        make_log(timestamp, deployment_sha="drill") for timestamp in (ago(days=1), NOW)
    ]
    table.append(
        make_df(
            spark,
            [
                *rows_to_purge,
                make_log(NOW, deployment_sha=None),
                make_log(ago(days=2), deployment_sha="r1"),
            ],
        )
    )
    with stopping(table):
        purge_logs(table, condition)
    assert table.read().count() == 4

    assert purge_logs(table, condition) == [row["log_date"] for row in rows_to_purge]
    assert values(table.read().orderBy("log_date"), "deployment_sha") == ["r1", None]
    assert purge_logs(table, condition) == []


def test_custom_rule_fails_when_condition_is_null(spark):
    logs = make_df(
        spark, [make_request(duration_ms=duration) for duration in (5.0, -5.0, None)]
    )
    rules = [Rule("timed", "duration_ms >= 0", "drop"), Rule("fast", "duration_ms < 1")]
    report = expectation_report(logs, rules)
    assert sorted(values(report, "rule_name", "passed", "failed")) == [
        ("fast", 1, 2),
        ("timed", 1, 2),
    ]
    assert values(drop_invalid(logs, rules), "duration_ms") == [5.0]
