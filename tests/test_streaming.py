"""Check that streaming output matches the batch SQL result regardless of batching, row order and restarts."""

import random
from collections import Counter
from itertools import chain, count, repeat

import pytest

from loglantern.functions.clock import BIN_WIDTH, EPOCH, HOUR
from loglantern.operators.baselines import Schedule
from loglantern.queries import streams, streams_sql
from loglantern.queries.anomalies_sql import RECENT_ANOMALY_SIGNALS
from loglantern.schema import INBOX_SCHEMA, LOG_SCHEMA
from loglantern.sources.files import stream_parquet
from loglantern.sources.snapshot import read_logs
from loglantern.streaming.deduplication import store_unique_logs
from loglantern.streaming.detection import SignalTracker, detect_signals_from_bins
from loglantern.streaming.metrics import filter_by_hours, store_metric_bins
from loglantern.streaming.watches import (
    track_incidents,
    watch_forwarder,
    watch_http_errors,
)
from tests.odd_rows import make_edge_case_logs, make_edge_case_signals
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    make_df,
    heartbeat,
    make_log,
    make_outage_logs,
    requests,
    collect_rows,
    stopping,
    values,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes each batch to a file and returns a stream reading one file per micro-batch."""
    input_dir = tmp_path / "arrivals"
    file_ids = count()

    def add_batches(*batches, schema=LOG_SCHEMA):
        for rows in batches:
            write_parquet(input_dir / f"{next(file_ids)}.parquet", rows, schema)
        return stream_parquet(spark, str(input_dir), schema, files_per_batch=1)

    return add_batches


def split_into_shuffled_batches(rows):
    shuffled = random.Random(9).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def track_signals(logs, warehouse):
    return SignalTracker(warehouse, streams.LAST_HALF_HOUR).run(logs)


def assert_deduplicated(result, source):
    result, source = (
        [tuple(row.values()) for row in collect_rows(df)] for df in (result, source)
    )
    id_index = LOG_SCHEMA.names.index("insert_id")
    assert Counter(result) <= Counter(source)
    id_counts = Counter(row[id_index] for row in source)
    assert Counter(row[id_index] for row in result) == dict.fromkeys(id_counts, 1) | {
        None: id_counts[None]
    }


@pytest.mark.parametrize(
    ("job", "table_name", "statement", "too_late"),
    [
        (store_metric_bins, "metric_bins", streams_sql.STREAM_METRIC_BINS, False),
        (track_signals, "signal_history", streams_sql.STREAM_SIGNALS, False),
        (watch_http_errors, "http_alerts", streams_sql.STREAM_HTTP_ERROR_ALERTS, True),
        (watch_forwarder, "outages", streams_sql.STREAM_FORWARDER_OUTAGES, True),
        (track_incidents, "incidents", streams_sql.INCIDENT_OUTBOX_UPSERT, False),
    ],
    ids=["metrics", "signals", "alerts", "outages", "incidents"],
)
def test_out_of_order_batches_match_sql_after_restart(
    deliver, warehouse, odd_dir, job, table_name, statement, too_late
):
    rows, schema = (
        (make_edge_case_signals(), INBOX_SCHEMA)
        if job is track_incidents
        else (make_edge_case_logs(), LOG_SCHEMA)
    )
    stream = deliver(*split_into_shuffled_batches(rows), schema=schema)
    table = getattr(warehouse, table_name)
    with stopping(table, writes=1, too_late=too_late):
        job(stream, warehouse)
    job(stream, warehouse)
    assert assert_matches_sql(table.read(), odd_dir, statement)


def test_deduplication_state_survives_restart(spark, deliver, warehouse):
    rows = make_edge_case_logs(600)
    stream = deliver(*split_into_shuffled_batches(rows))
    with stopping(warehouse.unique_logs, writes=1, too_late=True):
        store_unique_logs(stream, warehouse)
    store_unique_logs(stream, warehouse)
    assert_deduplicated(warehouse.unique_logs.read(), make_df(spark, rows))


def test_deduplicates_sample_logs(spark, sample_dir):
    assert_deduplicated(
        streams.stream_deduplicate_logs(spark, sample_dir), read_logs(spark, sample_dir)
    )


def test_keeps_late_events_and_drops_late_duplicates(deliver, warehouse):
    for rows in (
        [make_log(NOW, insert_id="a")],
        [make_log(ago(days=90), insert_id=event_id) for event_id in "ab"],
    ):
        store_unique_logs(deliver(rows), warehouse)
    assert sorted(values(warehouse.unique_logs.read(), "insert_id")) == ["a", "b"]


def test_duration_scan_reads_only_affected_hours(deliver, warehouse):
    store_metric_bins(
        deliver(*(requests(ago(hours=hours), 50, duration_ms=1.0) for hours in (3, 0))),
        warehouse,
    )
    durations = filter_by_hours(
        warehouse.request_durations.read(), [(NOW - EPOCH) // HOUR]
    )
    assert len(durations.collect()) == 50
    scan = durations._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 50


def test_signals_from_stored_bins_match_signals_from_logs(deliver, warehouse, odd_dir):
    SignalTracker(warehouse, Schedule(NOW, NOW), clock=lambda: NOW - BIN_WIDTH).run(
        deliver(make_edge_case_logs())
    )
    for table in warehouse.tables().values():
        table.compact()
    assert assert_matches_sql(
        detect_signals_from_bins(warehouse, NOW), odd_dir, RECENT_ANOMALY_SIGNALS
    )


def test_running_query_writes_signal_on_schedule_without_new_logs(deliver, warehouse):
    times = chain([NOW - 2 * BIN_WIDTH], repeat(NOW))
    query = SignalTracker(warehouse, Schedule(NOW, NOW), clock=lambda: next(times)).run(
        deliver(make_outage_logs()), "1 second"
    )
    try:
        for _ in range(300):
            if warehouse.signal_history.exists() or query.awaitTermination(1):
                break
    finally:
        query.stop()
    assert values(
        warehouse.signal_history.read(), "first_detected_at", "anomaly_score"
    ) == [(NOW, 28.0)]


def test_late_successful_requests_retract_alert(deliver, warehouse):
    watch_http_errors(deliver(requests(NOW, 20, 2)), warehouse)
    assert sorted(values(warehouse.http_alerts.read(), "window_start")) == [
        NOW - BIN_WIDTH,
        NOW,
    ]
    watch_http_errors(deliver(requests(NOW - BIN_WIDTH, 1)), warehouse)
    assert values(warehouse.http_alerts.read(), "window_start") == [NOW]


def test_outage_is_opened_closed_and_split(deliver, warehouse):
    def process_batch(*rows):
        watch_forwarder(deliver(rows), warehouse)
        return sorted(
            values(
                warehouse.outages.read(), "last_seen", "resumed_at", "silent_minutes"
            )
        )

    start = ago(minutes=60)
    assert process_batch(heartbeat(start), make_log(ago(minutes=40))) == [
        (start, None, 20)
    ]
    assert process_batch(heartbeat(NOW)) == [(start, NOW, 60)]
    late_times = [ago(minutes=45), ago(minutes=35)]
    assert process_batch(*map(heartbeat, late_times)) == [
        (start, late_times[0], 15),
        (late_times[1], NOW, 35),
    ]


def test_signal_is_written_on_schedule_and_retracted_by_late_data(deliver, warehouse):
    def run_tracker_at(time, *batches):
        SignalTracker(
            warehouse,
            Schedule(NOW - 2 * BIN_WIDTH, NOW + 9 * BIN_WIDTH),
            clock=lambda: time,
        ).run(deliver(*batches))
        return values(
            warehouse.signal_history.read(),
            "route",
            "first_detected_at",
            "anomaly_score",
        )

    assert run_tracker_at(NOW - 2 * BIN_WIDTH, make_outage_logs()) == []
    assert run_tracker_at(NOW + BIN_WIDTH) == [("/cart", NOW - BIN_WIDTH, 28.0)]
    assert run_tracker_at(NOW + 9 * BIN_WIDTH, requests(NOW + 9 * BIN_WIDTH, 1)) == [
        ("/cart", NOW - BIN_WIDTH, 28.0)
    ]
    assert run_tracker_at(NOW + 9 * BIN_WIDTH, requests(NOW - BIN_WIDTH, 500)) == []
