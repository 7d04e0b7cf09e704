import random
from itertools import combinations, pairwise

from loglantern.functions.clock import BIN_WIDTH, MICROSECOND
from loglantern.operators.correlation import (
    LINKING_COLUMNS,
    correlated_signal_groups,
    lowest_connected,
)
from loglantern.schema import INBOX_SCHEMA
from tests.support import NOW, ago, make_df, make_signal, values


def get_group_ids(spark, signals):
    return dict(
        values(
            correlated_signal_groups(make_df(spark, signals, INBOX_SCHEMA)),
            "signal_id",
            "group_id",
        )
    )


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(11)
    signals = [
        make_signal(
            signal_id,
            time_window_start=ago(minutes=rng.randrange(100)),
            **{
                column: rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyz"])
                for column in LINKING_COLUMNS
            },
        )
        for signal_id in range(200)
    ]
    expected = {row["signal_id"]: row["signal_id"] for row in signals}
    for left, right in combinations(signals, 2):
        within_window = (
            abs(left["time_window_start"] - right["time_window_start"]) <= BIN_WIDTH
        )
        if within_window and any(
            left[column] and left[column] == right[column] for column in LINKING_COLUMNS
        ):
            low, high = sorted(expected[row["signal_id"]] for row in (left, right))
            expected = {
                member: low if group == high else group
                for member, group in expected.items()
            }
    assert get_group_ids(spark, signals) == expected
    assert 10 < len(set(expected.values())) < 150


def test_links_signals_at_most_five_minutes_apart(spark):
    times = [NOW, NOW + BIN_WIDTH, NOW + 2 * BIN_WIDTH + MICROSECOND, None, None]
    signals = [
        make_signal(signal_id, time_window_start=time)
        for signal_id, time in enumerate(times)
    ]
    assert get_group_ids(spark, signals) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [sorted(pair) for pair in pairwise(chain)], "low long, high long"
    )
    assert dict(values(lowest_connected(edges_df), "high", "low")) == dict.fromkeys(
        range(1, 300), 0
    )
