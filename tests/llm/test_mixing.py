import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loglantern.llm.mixing import (
    MixConfig,
    plan_mix,
    build_cyclic_weights,
    split_quotas,
)
from loglantern.llm.queries import source_mix
from tests.llm.support import documents, make_text
from tests.support import assert_same_rows, collect_rows, values

SMALL_BLOCKS = MixConfig(budget=1.5, block_words=40, min_shards=5)


def compute_expected_targets(sizes, weights):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_usage_matches_weights(usage):
    by_source = defaultdict(list)
    for row in usage:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    for source, rows in by_source.items():
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = rng.choices(["hot", "Z", "a", "é", "", None], [10, 1, 3, 3, 2, 2], k=400)
    rows = [
        (doc_id, make_text(rng.randint(1, 40), doc_id), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (400, None, None, "a"),
        (401, " \t", None, "blank"),
        (None, "no\x0bid", None, "Z"),
    ]
    return [
        *rows,
        *edge_cases,
        (402, "x\xa0y", None, "a"),
        *[(403, "twice the same", None, "Z")] * 2,
    ]


@pytest.fixture(scope="module")
def mix(spark, corpus):
    docs = documents(spark, corpus)
    return plan_mix(docs, build_cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCKS)


def test_source_usage_approximates_capped_targets(mix, corpus):
    usage = collect_rows(mix.usage())
    assert Counter(row["doc_id"] for row in usage) == Counter(row[0] for row in corpus)
    sizes = {row["doc_id"]: row["size"] for row in usage}
    assert [sizes[doc_id] for doc_id in (400, 401, None, 402)] == [0, 0, 2, 1]
    assert_usage_matches_weights(usage)


def test_mixed_rows_match_plan_in_shard_order(spark, mix, corpus):
    mixed = collect_rows(mix.shuffled(documents(spark, corpus)))
    expected_counts = Counter()
    for row in collect_rows(mix.usage().filter("taken > 0")):
        expected_counts[row["doc_id"]] += row["taken"] // row["size"]
    assert Counter(row["doc_id"] for row in mixed) == expected_counts
    assert {
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in mixed
    } <= set(corpus)
    sort_keys = [(row["shard"], row["shuffle_key"]) for row in mixed]
    assert sort_keys == sorted(sort_keys) and {shard for shard, _ in sort_keys} == set(
        range(5)
    )
    assert {row["version"] for row in mixed} == {"extra"}


def test_plan_is_independent_of_row_order(spark, mix, corpus):
    docs = documents(spark, corpus[::-1]).repartition(5)
    replanned = plan_mix(docs, build_cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCKS)
    assert_same_rows(collect_rows(replanned.draws), collect_rows(mix.draws))


def test_quota_split_is_exact_and_hypergeometric(spark):
    quotas = {"a": 30_000, None: 15_011, "rare": 7}
    num_shards = 300
    splits = collect_rows(
        split_quotas(
            spark.createDataFrame(list(quotas.items()), "source string, quota long"),
            num_shards,
        )
    )
    for source, quota in quotas.items():
        source_rows = [row for row in splits if row["source"] == source]
        assert sorted(
            row["first_draw"] + offset
            for row in source_rows
            for offset in range(row["draws"])
        ) == list(range(quota))
    assert set(
        np.bincount([row["shard"] for row in splits], [row["draws"] for row in splits])
    ) == {150, 151}
    assert np.var(
        [row["draws"] for row in splits if row["source"] == "a"]
    ) == pytest.approx(150 * 2 / 9, rel=0.25)


def test_long_text_is_not_truncated_and_source_without_weight_is_excluded(spark):
    docs = documents(
        spark, [(1, "word " * 300_000, None, "books"), (2, "short", None, "web")]
    )
    assert dict(values(plan_mix(docs, {"books": 1}).usage(), "doc_id", "taken")) == {
        1: 300_000,
        2: 0,
    }


def test_usage_matches_weights_on_sample_data(spark, sample_dir):
    assert_usage_matches_weights(collect_rows(source_mix(spark, sample_dir)))


def test_output_is_sorted_into_balanced_partitions_without_range_sampling(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text", "string(id % 10 > 0) AS source"
    )
    mix = plan_mix(
        docs,
        {"true": 9, "false": 1},
        MixConfig(budget=1.5, block_words=16, min_shards=3),
    )
    shuffled = mix.shuffled(docs)
    assert (
        "rangepartitioning"
        not in shuffled._jdf.queryExecution().executedPlan().toString()
    )

    rows = shuffled.selectExpr(
        "shard", "shuffle_key", "spark_partition_id() AS part"
    ).collect()
    sizes = Counter(row.part for row in rows).values()
    assert len(rows) == 6000 and rows == sorted(rows)
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(
        sizes
    ) < 1.2 * min(sizes)
