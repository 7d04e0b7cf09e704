"""Correlation of signals that are likely to describe the same outage."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.clock import BIN_WIDTH, bin_start, add_duration
from loglantern.functions.values import non_empty, stack_rows
from loglantern.operators.matching import broadcast_stored_if_small, materialize_lookup
from loglantern.sources.scratch import materialize

LINKING_COLUMNS = ("service", "error_type", "deployment_sha")


def correlated_signal_groups(
    signals: DataFrame,
    gap: timedelta = BIN_WIDTH,
    linking_columns: Sequence[str] = LINKING_COLUMNS,
) -> DataFrame:
    """Assign each signal to its connected component of linked signals.

    Two signals are linked if their windows start at most ``gap`` apart and they match on a linking
    column. To avoid enumerating pairs, signals that match on a column are sessionized into bursts. Each
    signal connects the few bursts it belongs to, and only that small graph of bursts is traversed.
    """
    bursts = _get_burst_min_ids(signals, gap, linking_columns)
    leaders_by_signal = bursts.groupBy("signal_id").agg(
        F.collect_set("leader").alias("leaders")
    )
    signals_with_leaders = materialize(
        signals.select("signal_id", "service").join(
            leaders_by_signal, "signal_id", "left"
        )
    )

    min_leader = F.array_min("leaders")
    edges = (
        signals_with_leaders.select(
            F.explode("leaders").alias("high"), min_leader.alias("low")
        )
        .filter("high != low")
        .distinct()
    )
    components = broadcast_stored_if_small(lowest_connected(edges))
    members = signals_with_leaders.join(
        components, min_leader == F.col("high"), "left"
    ).select(
        "signal_id",
        F.coalesce("low", min_leader, "signal_id").alias("group_id"),
        non_empty("service").alias("service"),
    )
    members = materialize(members.hint("rebalance"))
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("service").alias("service_count"),
    )
    members_with_stats = members.join(materialize_lookup(group_stats), "group_id")
    return members_with_stats.select(
        "signal_id", "group_id", "group_size", "service_count"
    )


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Compute connected components as edges from each node (``high``) to its component's minimum node (``low``).

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), which converge in few iterations even for long chains. Each step is
    an aggregation and a join, so no task collects all neighbours of a high-degree node.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    edges = materialize(edges)
    while not _is_star_forest(edges):
        large_star_input = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
        large_star_edges = large_star_input.select(
            high, F.coalesce(lowest, low).alias("low")
        ).distinct()
        small_star_input = large_star_edges.join(
            _get_min_neighbours(large_star_edges, "high"), "high"
        )
        small_star_edges = small_star_input.select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
        )
        edges = materialize(small_star_edges.distinct())
    return edges


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node, keyed by ``join_key``.

    The result is rebalanced because a join that reuses the aggregation's partitioning cannot split skewed keys.
    """
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", join_key)
        .hint("rebalance")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = stack_rows(
        [(F.col("high"), F.lit(True)), (F.col("low"), F.lit(False))]
    ).alias("node", "points")
    is_unconverged = (F.bool_or("points") & (F.count("*") > 1)).alias("unsettled")
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )


def _get_burst_min_ids(
    signals: DataFrame, gap: timedelta, linking_columns: Sequence[str]
) -> DataFrame:
    """Return one row per signal and burst, with the burst's minimum signal ID as ``leader``.

    A burst is a sequence of signals that share a linking value, each at most ``gap`` after the previous one. Matching
    signals in a bin of that width always share a burst, so sessionization runs on bins rather than on signals.
    """
    link_keys = ["trait", "trait_value"]
    bin_keys = ["trait", "trait_value", "bin"]
    link_values = stack_rows(
        [(F.lit(column), non_empty(column)) for column in linking_columns]
    )
    time_column = "time_window_start"
    members = signals.select(
        "signal_id",
        time_column,
        bin_start(time_column, gap).alias("bin"),
        link_values.alias(*link_keys),
    ).dropna()

    bins = members.groupBy(*bin_keys).agg(
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
        F.min("signal_id").alias("lowest_id"),
    )
    window_spec = Window.partitionBy(*link_keys).orderBy("bin")
    exceeds_gap = F.col("first") > add_duration(F.lag("last").over(window_spec), gap)
    bursts = bins.withColumn("after_pause", exceeds_gap).withColumn(
        "burst", F.count_if("after_pause").over(window_spec)
    )
    leaders = bursts.select(
        *bin_keys,
        F.min("lowest_id").over(Window.partitionBy(*link_keys, "burst")).alias("leader")
    )
    return members.join(leaders, bin_keys).select("signal_id", "leader")
