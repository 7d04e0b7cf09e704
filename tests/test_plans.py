"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from loglantern.operators import (
    alerts,
    deduplication,
    errors,
    evidence,
    profiles,
    releases,
    signals,
    traffic,
)
from loglantern.operators.matching import BROADCAST_LIMIT_SETTING, broadcast_if_small
from loglantern.operators.parsing import normalize_logs, parse_lines
from loglantern.operators.percentiles import SORT_LIMIT_SETTING
from loglantern.plans.log_table import count_daily_view_rows, set_up_log_table
from loglantern.queries.incidents import deployment_evidence
from loglantern.queries.incidents_sql import DEPLOYMENT_EVIDENCE
from loglantern.sources.snapshot import read_logs, read_table
from loglantern.streaming.deduplication import deduplicate_events
from tests.support import NOW, assert_matches_sql, configured, make_df, make_outage_logs


@pytest.fixture
def plan_of(spark, capsys):
    """Capture the physical plans of a result and its materialized intermediates, with auto-broadcast disabled."""

    def explain(build):
        write = DataFrameWriter.parquet
        checkpoint = DataFrame.checkpoint

        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain()
            write(writer, *args, **kwargs)

        def explain_and_checkpoint(df):
            df.explain()
            return checkpoint(df)

        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
        with configured(spark, settings), mock.patch.object(
            DataFrameWriter, "parquet", explain_and_write
        ):
            with mock.patch.object(DataFrame, "checkpoint", explain_and_checkpoint):
                build().explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def logs(spark, odd_dir):
    return read_logs(spark, odd_dir)


def test_time_filter_prunes_partitions_row_groups_and_columns(
    spark, warehouse, plan_of
):
    warehouse.logs.append(make_df(spark, make_outage_logs()))
    plan = plan_of(lambda: alerts.alert_http_errors(warehouse.logs.read(), NOW))
    assert re.search(r"PartitionFilters: \[[^]]*log_date#\d+ >= 2025-03-31", plan)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(event_type,http_request\)", plan)
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ingest_timestamp", plan
    )
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "ingest_timestamp",
        "service",
        "severity",
        "event_type",
        "status_code",
    ]


def test_feeds_use_top_n_per_task_and_push_down_time_cutoff(logs, plan_of):
    plan = plan_of(lambda: errors.recent_errors(logs))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert re.search(r"DataFilters: .*ingest_timestamp#\d+ >= (Reused)?Subquery", plan)
    assert re.search(r"log_date#\d+ >= date_from_unix_date", plan)


def test_duplicates_are_dropped_before_shuffle(logs, plan_of):
    before_shuffle = plan_of(lambda: deduplication.deduplicate_logs(logs)).split(
        "Exchange"
    )[1]
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_deduplication_passes_only_ids_to_python_udf(logs, plan_of):
    before_shuffle = plan_of(lambda: deduplicate_events(logs)).split("Exchange")[1]
    assert re.search(
        r"ArrowEvalPython \[is_first_copy\(insert_id#\d+\)", before_shuffle
    )


def test_log_table_and_views_are_counted_in_one_scan(spark, warehouse, plan_of):
    set_up_log_table(warehouse.logs, make_df(spark, make_outage_logs()))
    assert plan_of(lambda: count_daily_view_rows(spark)).count("FileScan") == 1
    view_plan = plan_of(lambda: spark.table("http_requests"))
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(event_type,http_request\)", view_plan
    )


@pytest.mark.parametrize("sort_limit", ["12", "1000000"])
def test_profile_scans_durations_once_regardless_of_sort_limit(
    spark, logs, plan_of, sort_limit
):
    with configured(spark, {SORT_LIMIT_SETTING: sort_limit}):
        scans = re.findall(
            "FileScan.*raw_logs.*", plan_of(lambda: profiles.profile_windows(logs))
        )
    assert sorted("duration_ms" in scan for scan in scans) == [False, True]


def test_count_based_detectors_share_one_scan(logs, plan_of):
    scans = re.findall(
        "FileScan.*raw_logs.*",
        plan_of(lambda: signals.recent_anomaly_signals(logs, NOW)),
    )
    assert len([scan for scan in scans if "duration_ms" not in scan]) == 1


def test_lines_are_parsed_once_without_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(
        lambda: normalize_logs(parse_lines(read_table(spark, odd_dir, "log_lines")))
    )
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_broadcast_depends_on_measured_size(spark, logs, plan_of):
    def explain_join(key_length):
        lookup = spark.range(10).selectExpr(
            f"repeat(string(id), {key_length}) AS route"
        )
        return plan_of(lambda: logs.join(broadcast_if_small(lookup), "route"))

    with configured(spark, {BROADCAST_LIMIT_SETTING: "2000"}):
        assert "hashpartitioning" not in explain_join(10)
        assert "Broadcast" not in explain_join(1000)


def test_results_match_sql_with_broadcast_disabled(spark, odd_dir):
    with configured(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert assert_matches_sql(
            deployment_evidence(spark, odd_dir), odd_dir, DEPLOYMENT_EVIDENCE
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda logs, inbox: signals.recent_anomaly_signals(logs, NOW),
        lambda logs, inbox: traffic.slowest_routes(logs, NOW),
        lambda logs, inbox: releases.deployment_impact(logs),
        lambda logs, inbox: profiles.profile_windows(logs),
        lambda logs, inbox: evidence.evidence_text(inbox, logs, NOW),
    ],
    ids=["signals", "slowest routes", "deployment impact", "profile", "evidence"],
)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_udf(
    spark, odd_dir, logs, plan_of, build
):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        plan = plan_of(lambda: build(logs, read_table(spark, odd_dir, "signal_inbox")))
    assert not re.findall("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)
