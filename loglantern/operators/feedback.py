"""Label the model's training rows using human reviews of past incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import BIN_WIDTH, bin_start
from loglantern.functions.values import stack_rows


def mark_incident_windows(
    features: DataFrame, reviews: DataFrame, width: timedelta = BIN_WIDTH
) -> DataFrame:
    """Add ``in_incident``, true if the window overlaps a confirmed, resolved incident for its service.

    Uses a running count of open incidents instead of a range join, so overlapping incidents do not duplicate rows.
    """
    is_resolved = F.col("started_at") < F.col("ended_at")
    confirmed = reviews.filter(
        (F.col("verdict") == "confirmed") & is_resolved & F.col("service").isNotNull()
    )
    boundary_events = stack_rows(
        [(bin_start("started_at", width), F.lit(1)), (F.col("ended_at"), F.lit(-1))]
    )
    count_deltas = confirmed.select(
        "service", boundary_events.alias("window_start_time", "opened")
    )

    open_incident_count = F.sum("opened").over(
        Window.partitionBy("service").orderBy("window_start_time")
    )
    return (
        features.unionByName(count_deltas, allowMissingColumns=True)
        .withColumn("in_incident", F.coalesce(open_incident_count > 0, F.lit(False)))
        .filter(F.col("opened").isNull())
        .drop("opened")
    )
