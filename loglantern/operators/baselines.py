"""Shared steps for z-score detectors: bin events, compute baselines and score the most recent bins."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    BIN_WIDTH,
    bin_start,
    floor_time,
    to_utc,
    timestamp_literal,
    micros,
    add_duration,
)
from loglantern.operators.periods import between
from loglantern.schema import EVENT_TIME

# Prevent floating-point error from pushing a score over the threshold or giving a constant baseline nonzero variance.
SCORE_TOLERANCE = 1e-9
RELATIVE_STDDEV_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Schedule:
    """Evaluation times (ticks) every five minutes from ``start`` to ``end`` inclusive, aligned to bin boundaries."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if any(floor_time(tick) != to_utc(tick) for tick in (self.start, self.end)):
            raise ValueError("a schedule starts and ends on multiples of five minutes")
        if to_utc(self.start) > to_utc(self.end):
            raise ValueError("a schedule cannot end before it starts")


AsOf = datetime | Schedule
Aggregator = Callable[[DataFrame, list[str]], DataFrame]

# Maps each baseline statistic to its aggregate function and input column in the binned series.
BaselineStats = Mapping[str, tuple[Callable[[Column], Column], str]]
MEAN_AND_STDDEV: BaselineStats = {
    "mean": (F.avg, "actual"),
    "deviation": (F.stddev_samp, "actual"),
}


def filter_to_lookback(
    events: DataFrame, as_of: AsOf, lookback: timedelta
) -> DataFrame:
    """Return events within the lookback window of any evaluation time in ``as_of``."""
    start, end = (
        (as_of.start, as_of.end) if isinstance(as_of, Schedule) else (as_of, as_of)
    )
    return between(events, to_utc(start) - lookback, end)


def aggregate_by_bin(
    events: DataFrame,
    as_of: AsOf,
    lookback: timedelta,
    keys: Sequence[str],
    aggregator: Aggregator,
) -> DataFrame:
    """Aggregate events into five-minute bins per key, over the lookback window of each evaluation time in ``as_of``.

    ``aggregator`` aggregates events by the given columns. The result contains its metrics, ``keys``,
    ``time_bin`` and the evaluation time ``as_of``. Empty bins are omitted.
    """
    series = _preaggregate_bins(events, as_of, lookback, keys, aggregator)
    if isinstance(as_of, Schedule):
        return _expand_bins_per_tick(series, as_of, lookback)
    return series.withColumn("as_of", timestamp_literal(as_of))


def get_recent_bins(
    events: DataFrame,
    as_of: AsOf,
    lookback: timedelta,
    detection_period: timedelta,
    keys: Sequence[str],
    aggregator: Aggregator,
    stats: BaselineStats = MEAN_AND_STDDEV,
) -> DataFrame:
    """Return the ``aggregate_by_bin`` rows in the detection period, each with its key's baseline ``stats``.

    With a schedule, a bin is replicated only for the ticks that score it, not for every tick using it as a baseline.
    """
    if isinstance(as_of, Schedule):
        series = _preaggregate_bins(events, as_of, lookback, keys, aggregator)
        return _get_recent_bins_per_tick(
            series, as_of, lookback, min(detection_period, lookback), keys, stats
        )
    series = aggregate_by_bin(events, as_of, lookback, keys, aggregator)
    return with_baseline(series, keys, detection_period, stats).filter(
        is_recent(detection_period)
    )


def compute_trailing_totals(
    events: DataFrame,
    as_of: AsOf,
    span: timedelta,
    keys: Sequence[str],
    sum_exprs: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute counts, sums and maxima per key over the ``span`` ending at each evaluation time in ``as_of``."""
    max_exprs = max_exprs or {}

    def aggregate_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in {**sum_exprs, **max_exprs}.items())
        )

    if not isinstance(as_of, Schedule):
        return aggregate_metrics(filter_to_lookback(events, as_of, span), keys)
    merge_exprs = [
        *(F.sum(name).alias(name) for name in sum_exprs),
        *(F.max(name).alias(name) for name in max_exprs),
    ]
    return (
        aggregate_by_bin(events, as_of, span, keys, aggregate_metrics)
        .groupBy("as_of", *keys)
        .agg(*merge_exprs)
    )


def _preaggregate_bins(
    events: DataFrame,
    as_of: AsOf,
    lookback: timedelta,
    keys: Sequence[str],
    aggregator: Aggregator,
) -> DataFrame:
    """Aggregate each bin once.

    A tick includes earlier bins in full. From the bin starting at the tick, it includes only events at that exact
    timestamp, so with a schedule those events are also aggregated into a separate row flagged ``opening``.
    """
    binned_events = filter_to_lookback(events, as_of, lookback).withColumn(
        "time_bin", bin_start()
    )
    if not isinstance(as_of, Schedule):
        return aggregator(binned_events, ["time_bin", *keys])
    if lookback % BIN_WIDTH:
        raise ValueError("on a schedule, the lookback is a multiple of five minutes")
    is_on_tick = (F.col(EVENT_TIME) == F.col("time_bin")) & (
        F.col("time_bin") >= timestamp_literal(as_of.start)
    )
    opening_flags = F.explode(
        F.when(is_on_tick, F.lit([False, True])).otherwise(F.lit([False]))
    )
    return aggregator(
        binned_events.withColumn("opening", opening_flags),
        ["time_bin", "opening", *keys],
    )


def _expand_bins_per_tick(
    series: DataFrame, schedule: Schedule, lookback: timedelta
) -> DataFrame:
    """Replicate each aggregated bin for every tick whose lookback window includes it."""
    first_complete_tick = F.greatest(
        add_duration("time_bin", BIN_WIDTH), timestamp_literal(schedule.start)
    )
    first_tick = F.when(F.col("opening"), F.col("time_bin")).otherwise(
        first_complete_tick
    )
    return explode_bins(
        series, "as_of", first_tick, _last_tick(schedule, lookback)
    ).drop("opening")


def _get_recent_bins_per_tick(
    series: DataFrame,
    schedule: Schedule,
    lookback: timedelta,
    detection_period: timedelta,
    keys: Sequence[str],
    stats: BaselineStats,
) -> DataFrame:
    """Replicate each bin for the ticks that score it, and compute sliding baselines over an extra copy of the series.

    Scored rows are shifted by ``offset`` to sort after that copy, so no window frame includes them and the
    copy's own frames are empty.
    """
    is_scored = F.col("opening") | (F.col("as_of") > F.col("time_bin"))
    exploded_bins = explode_bins(
        series, "as_of", F.col("time_bin"), _last_tick(schedule, detection_period)
    )
    required_bins = exploded_bins.filter(
        ~is_scored | (F.col("as_of") >= timestamp_literal(schedule.start))
    )

    offset = micros(
        to_utc(schedule.end) - to_utc(schedule.start) + lookback + BIN_WIDTH
    )
    bins_with_sort_key = required_bins.withColumn(
        "place", F.unix_micros("as_of") + F.when(is_scored, offset).otherwise(0)
    )
    frame_bounds = (
        -offset - micros(duration) - 1 for duration in (lookback, detection_period)
    )
    baseline_window = (
        Window.partitionBy(*keys).orderBy("place").rangeBetween(*frame_bounds)
    )
    baseline_exprs = {
        name: agg_func(F.col(column)).over(baseline_window)
        for name, (agg_func, column) in stats.items()
    }
    return (
        bins_with_sort_key.withColumns(baseline_exprs)
        .filter(is_scored)
        .drop("opening", "place")
    )


def _last_tick(schedule: Schedule, span: timedelta) -> Column:
    """Return the last tick whose trailing ``span`` includes the aggregated bin."""
    last_complete_tick = F.least(
        add_duration("time_bin", span), timestamp_literal(schedule.end)
    )
    return F.when(F.col("opening"), F.col("time_bin")).otherwise(last_complete_tick)


def explode_bins(
    df: DataFrame,
    output_col: str,
    start: Column,
    end: Column,
    step: timedelta = BIN_WIDTH,
) -> DataFrame:
    """Repeat each row for every ``step`` from ``start`` to ``end`` inclusive, with the timestamp in ``output_col``."""
    timestamps = F.sequence(
        F.unix_micros(start), F.unix_micros(end), F.lit(micros(step))
    )
    exploded = df.withColumn(output_col, F.explode(F.when(start <= end, timestamps)))
    return exploded.withColumn(output_col, F.timestamp_micros(output_col))


def fill_gaps(
    series: DataFrame, keys: Sequence[str], count_col: str, as_of: datetime
) -> DataFrame:
    """Zero-fill ``count_col`` for missing bins, from each key's first bin to the last bin complete at ``as_of``."""
    last_bin = timestamp_literal(floor_time(as_of) - BIN_WIDTH)
    next_bin = F.lead("time_bin").over(Window.partitionBy(*keys).orderBy("time_bin"))
    bin_ranges = series.withColumn(
        "run_end", F.least(add_duration(next_bin, -BIN_WIDTH), last_bin)
    )
    filled_bins = explode_bins(
        bin_ranges, "filled_bin", F.col("time_bin"), F.col("run_end")
    )
    filled_count = F.when(
        F.col("filled_bin") == F.col("time_bin"), F.col(count_col)
    ).otherwise(0)
    return filled_bins.select(
        *keys, F.col("filled_bin").alias("time_bin"), filled_count.alias(count_col)
    )


def is_recent(detection_period: timedelta) -> Column:
    """Check whether a bin is in the detection period. Earlier bins form the baseline."""
    return F.expr(
        f"unix_micros(time_bin) >= unix_micros(as_of) - {micros(detection_period)}"
    )


def with_baseline(
    series: DataFrame,
    keys: Sequence[str],
    detection_period: timedelta,
    stats: BaselineStats = MEAN_AND_STDDEV,
) -> DataFrame:
    """Add per-key baseline statistics to each bin. Each key has one row per bin, so skew is not a concern."""
    key_window = Window.partitionBy("as_of", *keys)
    baseline_exprs = {
        name: agg_func(F.when(~is_recent(detection_period), F.col(column))).over(
            key_window
        )
        for name, (agg_func, column) in stats.items()
    }
    return series.withColumns(baseline_exprs)


def z_score() -> Column:
    """Return the z-score of ``actual``, or null if the baseline is missing, constant or has only one bin."""
    return F.expr(
        f"CASE WHEN deviation > abs(mean) * {RELATIVE_STDDEV_TOLERANCE} THEN (actual - mean) / deviation END"
    )


def exceeds(score: Column, threshold: float) -> Column:
    """Check whether the score is strictly above the threshold, allowing for floating-point error."""
    return score > threshold + SCORE_TOLERANCE
