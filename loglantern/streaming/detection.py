"""Scheduled anomaly detection on the log stream."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.clock import (
    BIN_WIDTH,
    floor_time,
    to_utc,
    timestamp_literal,
    format_path_timestamp,
)
from loglantern.functions.predicates import is_request
from loglantern.operators.baselines import Schedule
from loglantern.operators.condensing import preaggregate_logs, select_detector_input
from loglantern.operators.periods import get_time_range
from loglantern.operators.signals import (
    Detector,
    combine_findings,
    run_detectors,
    first_detections,
)
from loglantern.schema import EVENT_TIME
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.scratch import materialize
from loglantern.sources.warehouse import Warehouse
from loglantern.streaming.metrics import RequestMetrics
from loglantern.streaming.runner import MicroBatch, run_stream


def detect_signals_from_bins(
    warehouse: Warehouse, tick: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``recent_anomaly_signals`` at a bin boundary from ``SignalTracker`` aggregates instead of raw logs."""
    return combine_findings(
        _run_detectors_on_stored_bins(warehouse, Schedule(tick, tick), settings)
    ).drop("as_of")


class SignalTracker:
    """Stores each signal once, with its metrics as of the tick at which it first fires.

    Incoming logs are pre-aggregated into per-bin counts and latencies, which are used to compute baselines. Each
    micro-batch evaluates the ticks that are due and those affected by late-arriving rows. Only changes are written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        schedule: Schedule,
        settings: Settings = DEFAULTS,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        self.warehouse = warehouse
        self.start = to_utc(schedule.start)
        self.end = to_utc(schedule.end)
        self.settings = settings
        self.clock = clock

    def run(self, logs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the log stream. Ticks are evaluated as they become due, even when no logs arrive."""
        # Spark only runs a micro-batch when a source has new data. The rate source always does; its rows are dropped.
        rate_stream = (
            logs.sparkSession.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        empty_stream = rate_stream.filter("value < 0").select(
            F.col("timestamp").alias(EVENT_TIME)
        )
        detector_input = select_detector_input(logs, self.settings).unionByName(
            empty_stream, allowMissingColumns=True
        )
        return run_stream(
            detector_input,
            self.warehouse.checkpoint("signal_history"),
            self._store,
            every,
        )

    def _store(self, batch: MicroBatch) -> None:
        min_event_time, max_event_time = get_time_range(batch.rows)
        if min_event_time or not self.warehouse.signal_bins.exists():
            self.warehouse.condensed_logs.append(
                preaggregate_logs(batch.rows, self.settings), batch.load_id
            )
            _get_request_metrics(self.warehouse).add(
                batch.rows.filter(is_request()), batch.load_id
            )

        next_tick = self._next_tick()
        last_tick = min(self.end, floor_time(self.clock()))
        if min_event_time is None:
            self._evaluate(next_tick, last_tick)
        elif (
            last_affected_tick := floor_time(max_event_time + self.settings.history)
        ) >= next_tick:
            self._evaluate(min(min_event_time, next_tick), last_tick)
        else:
            self._evaluate(min_event_time, last_affected_tick)
            self._evaluate(next_tick, last_tick)

    def _evaluate(self, range_start: datetime, range_end: datetime) -> None:
        """Recompute and update all signals that can fire at a tick in the given time range."""
        range_start = max(range_start, self.start)
        if range_start > range_end:
            return
        # These signals cover bins up to one detection window earlier, and may fire up to one window later.
        detection_window = max(
            self.settings.detection, self.settings.deployment_detection
        )
        first_bin = floor_time(range_start - detection_window)
        last_tick = max(
            range_end,
            min(
                floor_time(range_end + detection_window), self._next_tick() - BIN_WIDTH
            ),
        )
        findings = _run_detectors_on_stored_bins(
            self.warehouse,
            Schedule(max(self.start, first_bin), last_tick),
            self.settings,
        )

        in_bin_range = F.col("time_bin").between(
            timestamp_literal(first_bin), timestamp_literal(range_end)
        )
        signals = materialize(first_detections(findings).filter(in_bin_range))
        history = self.warehouse.signal_history
        existing_signals = (
            history.read(since=first_bin).filter(in_bin_range)
            if history.exists()
            else signals.limit(0)
        )
        load_id = f"{format_path_timestamp(self.start)}-{(last_tick - self.start) // BIN_WIDTH + 1}-{uuid.uuid4().hex}"
        history.replace_part(existing_signals, signals, load_id)

    def _next_tick(self) -> datetime:
        """Return the next tick. Load IDs encode the schedule start and completed tick count so restarts can resume."""
        load_ids = self.warehouse.signal_history.load_ids(
            f"{format_path_timestamp(self.start)}-"
        )
        return self.start + BIN_WIDTH * max(
            (int(load_id.split("-")[1]) for load_id in load_ids), default=0
        )


def _get_request_metrics(warehouse: Warehouse) -> RequestMetrics:
    return RequestMetrics(warehouse.signal_bins, warehouse.signal_durations)


def _run_detectors_on_stored_bins(
    warehouse: Warehouse, schedule: Schedule, settings: Settings
) -> dict[Detector, DataFrame]:
    request_durations = _get_request_metrics(warehouse).timed_requests(
        schedule.start - settings.lookback, schedule.start
    )
    return run_detectors(
        warehouse.condensed_logs.read(), schedule, settings, request_durations
    )
