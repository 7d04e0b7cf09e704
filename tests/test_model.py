"""Tests for the isolation forest, using a recursive reference implementation and held-out outliers."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loglantern.functions.clock import BIN_WIDTH, DAY
from loglantern.operators.features import (
    FEATURE_KEYS,
    FEATURES,
    fit_scaling,
    standardize_features,
)
from loglantern.operators.feedback import mark_incident_windows
from loglantern.operators.forest import (
    ForestParameters,
    fit_isolation_forest,
    model_training_summary,
    ranked_model_anomalies,
    score_windows,
)
from loglantern.plans.model import (
    retrain_with_feedback,
    run_model_job,
    score_recent_logs,
)
from loglantern.queries import modelling, modelling_sql
from loglantern.schema import REVIEW_SCHEMA
from loglantern.sources.snapshot import read_logs
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_request,
    collect_rows,
    values,
)

SMALL_FOREST = ForestParameters(tree_count=30)


def generate_inliers(count, seed):
    """Generate normally distributed points with one constant feature."""
    return np.random.default_rng(seed).normal(
        [500, 0.02, 0.01, 300, 500, 1], [50, 0.005, 0.003, 40, 70, 0], (count, 6)
    )


def make_features_df(spark, points):
    keys = {
        "window_start_time": [NOW + i * BIN_WIDTH for i in range(len(points))],
        "service": ["api"] * len(points),
    }
    return spark.createDataFrame(
        pa.table(keys | dict(zip(FEATURES, points.T, strict=True)))
    )


def collect_scores(scored_windows):
    return np.array(
        values(scored_windows.orderBy("window_start_time"), "anomaly_score")
    )


def compute_reference_scores(points, tree_count, rng):
    def average_path_length(size):
        return (
            size - 1
            if size <= 2
            else 2 * (math.log(size - 1) + 0.5772157) - 2 * (size - 1) / size
        )

    def accumulate_path_lengths(sample, node_mask, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            path_lengths[node_mask] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(list(splittable_features))
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                node_mask & compare(points[:, feature], threshold),
                depth + 1,
            )

    path_lengths = np.zeros(len(points))
    for _ in range(tree_count):
        accumulate_path_lengths(
            points[rng.sample(range(len(points)), 256)], np.full(len(points), True), 0
        )
    return -(2 ** (-path_lengths / tree_count / average_path_length(256)))


POINTS = np.vstack(
    [generate_inliers(700, seed=1), generate_inliers(1, seed=2).repeat(40, axis=0)]
)


@pytest.fixture(scope="module")
def training(spark):
    return fit_isolation_forest(make_features_df(spark, POINTS))


def test_scores_approximate_large_reference_forest(training):
    difference = collect_scores(training.scores) - compute_reference_scores(
        POINTS, 1000, random.Random(0)
    )
    assert np.abs(difference).max() < 0.05
    assert abs(difference.mean()) < 0.01


def test_flags_held_out_outliers_with_low_false_positive_rate(spark, training):
    inliers = generate_inliers(400, seed=3)
    outliers = inliers[:50] * [1, 10, 10, 3, 3, 1]
    assert (
        np.mean(
            values(
                score_windows(make_features_df(spark, inliers), training.model),
                "is_anomaly",
            )
        )
        < 0.1
    )
    assert set(
        values(
            score_windows(make_features_df(spark, outliers), training.model),
            "anomaly_flag",
        )
    ) == {-1}


def test_each_tree_gets_full_sample_when_input_far_exceeds_sample_size(spark):
    stump_params = ForestParameters(tree_count=40, max_sample_size=2)
    model = fit_isolation_forest(
        make_features_df(spark, generate_inliers(5000, seed=4)), stump_params
    ).model
    assert [list(tree["path_length"]) for tree in model.trees] == [[1, 1]] * 40


def test_scores_depend_only_on_seed_and_input_rows(spark, training):
    repartitioned = make_features_df(spark, POINTS).repartition(5, "error_rate")
    scores = collect_scores(training.scores)
    assert collect_scores(fit_isolation_forest(repartitioned).scores) == pytest.approx(
        scores, abs=1e-12
    )
    assert collect_scores(
        fit_isolation_forest(repartitioned, ForestParameters(seed=7)).scores
    ) != pytest.approx(scores)
    assert len(set(scores[-40:])) == 1


def test_summary_and_ranking_match_scores(training):
    scores = collect_scores(training.scores)
    flagged_scores = sorted(scores[scores < np.quantile(scores, 0.05)])
    expected_summary = [
        740,
        len(flagged_scores),
        len(flagged_scores) / 740,
        scores.mean(),
        scores.std(),
    ]
    assert list(model_training_summary(training.scores).first()) == pytest.approx(
        expected_summary
    )
    ranked = ranked_model_anomalies(training.scores)
    assert values(ranked, "anomaly_rank", "anomaly_score") == list(
        enumerate(flagged_scores, 1)
    )


def test_reloaded_model_reproduces_training_scores(spark, warehouse, training):
    assert warehouse.models.load() is None
    warehouse.models.save(training.model, {"training_rows": len(POINTS)})
    rescored = score_windows(make_features_df(spark, POINTS), warehouse.models.load())
    assert_same_rows(collect_rows(rescored), collect_rows(training.scores))


def test_new_rows_are_standardized_with_training_statistics(spark):
    scaling = fit_scaling(
        make_features_df(spark, np.array([[0.0] * 5 + [0.1], [2.0] * 5 + [0.1]]))
    )
    standardized = standardize_features(
        make_features_df(spark, np.array([[4.0] * 5 + [0.1]])), scaling
    )
    assert values(standardized, *FEATURES) == [(3.0,) * 5 + (0.0,)]


@pytest.mark.parametrize("rows", [0, 1])
def test_insufficient_rows_produce_no_model_or_scores(spark, warehouse, rows):
    assert run_model_job(
        make_df(spark, [make_request(duration_ms=1.0)] * rows), warehouse, NOW
    ).isEmpty()
    assert warehouse.models.load() is None


def test_model_job_scores_each_recent_window_once(spark, warehouse, odd_dir):
    logs = read_logs(spark, odd_dir)
    scores = run_model_job(logs, warehouse, NOW)
    windows = values(modelling.model_features(spark, odd_dir), *FEATURE_KEYS)
    assert set(values(scores, *FEATURE_KEYS)) == {
        key for key in windows if ago(hours=1) <= key[0] <= NOW
    }
    ranked = modelling.ranked_model_anomalies(spark, odd_dir).drop("anomaly_rank")
    assert_same_rows(
        collect_rows(scores.filter("is_anomaly").select(*ranked.columns)),
        collect_rows(ranked),
    )

    for as_of in (NOW, NOW + DAY):
        assert_same_rows(
            collect_rows(score_recent_logs(logs, warehouse, as_of)),
            collect_rows(scores),
        )


def test_marks_windows_overlapping_confirmed_resolved_incidents(spark):
    rng = random.Random(5)
    windows = [NOW + i * BIN_WIDTH for i in range(60)]
    reviews = []
    for review_id in range(60):
        start = NOW + rng.randrange(120) * BIN_WIDTH / 2
        timestamps = {
            "started_at": start,
            "ended_at": rng.choice(
                [None, *(start + n * BIN_WIDTH / 2 for n in (-1, 0, 1, 4))]
            ),
        }
        labels = {
            "service": rng.choice(["api", "api", None]),
            "verdict": rng.choice(["confirmed", "Confirmed"]),
        }
        reviews.append({"review_id": review_id, **timestamps, **labels})
    eligible_reviews = [
        r
        for r in reviews
        if (r["service"], r["verdict"]) == ("api", "confirmed") and r["ended_at"]
    ]
    expected = [
        any(
            max(r["started_at"], window_start)
            < min(r["ended_at"], window_start + BIN_WIDTH)
            for r in eligible_reviews
        )
        for window_start in windows
    ]

    marked_windows = mark_incident_windows(
        make_features_df(spark, POINTS[:60]), make_df(spark, reviews, REVIEW_SCHEMA)
    )
    assert (
        values(marked_windows.orderBy("window_start_time"), "in_incident") == expected
    )
    assert any(expected)


def test_retraining_applies_non_incident_threshold_to_all_windows(spark, sample_dir):
    scores = modelling.retrain_with_feedback(spark, sample_dir)
    assert_matches_sql(
        scores.select(*FEATURE_KEYS, "in_incident"),
        sample_dir,
        modelling_sql.INCIDENT_WINDOWS,
    )
    rows = collect_rows(scores)
    threshold = np.quantile(
        [row["anomaly_score"] for row in rows if not row["in_incident"]], 0.05
    )
    assert all(row["is_anomaly"] == (row["anomaly_score"] < threshold) for row in rows)


def test_long_outage_is_flagged_once_excluded_from_training(spark, warehouse):
    baseline_rows = [
        make_request(ago(minutes=5 * i), duration_ms=100.0 + i**2)
        for i in range(40, 100)
    ]
    logs = make_df(
        spark,
        baseline_rows
        + [make_request(ago(minutes=5 * i), duration_ms=90000.0) for i in range(40)],
    )
    review = {
        "service": "backend",
        "started_at": ago(minutes=195),
        "ended_at": NOW + BIN_WIDTH,
        "verdict": "confirmed",
    }

    assert not any(
        values(run_model_job(logs, warehouse, NOW, SMALL_FOREST), "is_anomaly")
    )
    retrained_scores = retrain_with_feedback(
        logs, make_df(spark, [review], REVIEW_SCHEMA), warehouse, SMALL_FOREST
    )
    assert values(retrained_scores.filter("in_incident"), "is_anomaly") == [True] * 40
    history = warehouse.models.history().orderBy("version")
    assert values(history, "version", "tree_count", "training_rows") == [
        (1, 30, 100),
        (2, 30, 60),
    ]
    assert warehouse.models.load(version=1).scaling.row_count == 100
