"""Cumulative event totals at given timestamps (probes), without a many-to-many range join.

The total over any time range is the difference of two cumulative totals, so each event is processed
once, no matter how many deployment windows contain it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import MINUTE, bin_start, add_duration
from loglantern.operators.matching import broadcast_if_small
from loglantern.sources.scratch import materialize

STEP = MINUTE


def with_prior_totals(
    events: DataFrame, probes: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Add to each probe the sums of ``measures`` over strictly earlier events with the same ``key``.

    Both inputs need a ``time`` column. The running sum for a key covers one row per minute and
    two per probe, regardless of the key's event count.
    """
    segment_totals = _sum_between_probes(events, probes, key, measures).withColumn(
        "is_event", F.lit(True)
    )
    timeline = probes.withColumn("is_event", F.lit(False)).unionByName(
        segment_totals, allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy(key).orderBy("time", "is_event")
    totals = {
        measure: F.coalesce(F.sum(measure).over(cumulative_window), F.lit(0))
        for measure in measures
    }
    return timeline.withColumns(totals).filter(~F.col("is_event")).drop("is_event")


def _sum_between_probes(
    events: DataFrame, probes: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Round event times down to the nearest probe or minute boundary, then sum ``measures`` per key and time."""
    boundaries = probes.select(
        F.col(key).alias("cut_key"), F.col("time").alias("cut")
    ).distinct()
    minute_window = Window.partitionBy("cut_key", "minute").orderBy("cut")
    next_boundary = F.coalesce(
        F.lead("cut").over(minute_window), add_duration("minute", STEP)
    )
    segments = materialize(
        boundaries.withColumn("minute", bin_start("cut", STEP)).withColumn(
            "next_cut", next_boundary
        )
    )

    time = F.col("time")
    minute = bin_start("time", STEP)
    same_minute = (F.col(key) == F.col("cut_key")) & (minute == F.col("minute"))
    in_segment = same_minute & (time >= F.col("cut")) & (time < F.col("next_cut"))
    joined = events.join(broadcast_if_small(segments), in_segment, "left")
    sums = [F.sum(measure).alias(measure) for measure in measures]
    return joined.groupBy(key, F.coalesce("cut", minute).alias("time")).agg(*sums)
