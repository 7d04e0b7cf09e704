import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from loglantern.llm import near_duplicates
from loglantern.llm.components import find_connected_components
from loglantern.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from loglantern.llm.set_sketch import JointLikelihood, sketch
from tests.llm.support import documents, make_unique_words, make_text
from tests.support import configured, values


def shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    template = make_unique_words(150, "template")
    omitted_template = make_unique_words(110, "headless")
    boilerplate = make_text(60, "footer")
    chain = [make_unique_words(100, "chain")]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    long_doc = make_unique_words(40_000, "long")
    at_threshold = make_unique_words(24, "at")
    below_threshold = make_unique_words(23, "below")
    texts = [
        *(
            " ".join(apply_random_edits(template, rng.randint(0, 4), rng))
            for _ in range(150)
        ),
        *(" ".join(apply_random_edits(omitted_template, 1, rng)) for _ in range(40)),
        *(f"{boilerplate} {make_text(rng.randint(1, 25), seed)}" for seed in range(60)),
        *map(
            " ".join,
            [
                *chain,
                long_doc,
                long_doc[:-500],
                long_doc[:20_000],
                at_threshold,
                at_threshold[:-3],
                below_threshold,
                below_threshold[:-3],
            ],
        ),
        *(
            None,
            None,
            "",
            " \n",
            "One",
            "one ",
            "one two",
            "Été",
            "été",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
        ),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += rows[:3]
    invalid_id_rows = [(None, texts[0]), (-99, texts[0]), (-99, "one")]

    groups = near_duplicate_groups(
        documents(spark, rows + invalid_id_rows),
        SimilarityConfig(0.85),
        block_documents=8,
    )
    expected = brute_force_clusters(rows) + [
        (doc_id, len(shingles(text)), doc_id, True) for doc_id, text in invalid_id_rows
    ]
    assert sorted(values(groups, *groups.columns), key=str) == sorted(expected, key=str)


def test_revised_pages_with_shared_boilerplate_skip_pairwise_comparison(spark):
    rng = random.Random(5)
    boilerplate = make_unique_words(120, "site")
    pages = [
        boilerplate + apply_random_edits(make_unique_words(60, page), 1, rng)
        for page in range(100)
        for _ in range(3)
    ]
    rows = list(enumerate(map(" ".join, pages)))
    original_links_in_tiles = near_duplicates._links_in_tiles
    compared_ids = []

    def spy_links_in_tiles(candidates, *args):
        compared_ids.extend(values(candidates, "doc_id"))
        return original_links_in_tiles(candidates, *args)

    with mock.patch.object(near_duplicates, "_links_in_tiles", spy_links_in_tiles):
        groups = near_duplicate_groups(documents(spark, rows), SimilarityConfig(0.85))
    assert sorted(values(groups, *groups.columns)) == brute_force_clusters(rows)
    assert not compared_ids


def test_sketches_merge_by_elementwise_maximum():
    elements = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    *parts, empty, union = sketch(
        [elements[:2000], elements[1500:-1], elements[-1:], elements[:0], elements]
    )
    assert np.array_equal(np.maximum.reduce(parts), union) and not empty.any()


@pytest.mark.parametrize(
    ("common", "own", "other"),
    [(17, 3, 0), (170, 15, 15), (1700, 100, 200), (100, 50, 50)],
)
def test_likelihood_estimates_similarity_and_keeps_pairs_at_threshold(
    common, own, other
):
    unions = (
        np.random.default_rng(1)
        .integers(0, 2**63, (300, own + common + other))
        .astype(np.uint64)
    )
    left = sketch(list(unions[:, : own + common]))
    right = sketch(list(unions[:, own:]))
    likelihood = JointLikelihood(
        left, right, np.full(300, own + common), np.full(300, common + other)
    )
    similarity = common / unions.shape[1]
    assert likelihood.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert set(likelihood.may_reach(0.85)) == {similarity >= 0.85}


def test_finds_connected_components_across_partitions(spark):
    ids = random.Random(4).sample(range(10_000), 200)
    edges = [
        {"high": src, "low": dst}
        for path in (ids[:150], ids[150:])
        for src, dst in zip(path, path[1:])
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = find_connected_components(
            spark.createDataFrame(pa.Table.from_pylist(edges))
        )
    expected = [
        (node, min(path))
        for path in (ids[:150], ids[150:])
        for node in path
        if node != min(path)
    ]
    assert sorted(values(components, "high", "low")) == sorted(expected)
