"""An isolation forest that detects anomalous combinations of volume, errors and latency.

Sampling, tree fitting (one tree per group) and scoring run on the executors. Only the fitted trees are
collected to the driver; their size depends on the tree count and sample size, not on the input size.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions import isolation_trees
from loglantern.functions.isolation_trees import (
    Tree,
    deserialize_trees,
    build_tree,
    score_points,
)
from loglantern.operators.features import FEATURE_KEYS, ScalerModel, fit_scaling
from loglantern.operators.percentiles import overall_percentile
from loglantern.sources.scratch import materialize

# Serialize the tree module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

TREE_COLUMNS = (
    "split_feature array<int>, split_value array<double>, path_length array<double>"
)
REPORTED_FEATURES = ("error_rate", "http_5xx_rate", "p95_duration_ms")
SCORE_BANDS = 10_000


@dataclass(frozen=True)
class ForestParameters:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    tree_count: int = 200
    contamination: float = 0.05
    seed: int = 42
    max_sample_size: int = 256

    def __post_init__(self) -> None:
        if (
            self.tree_count < 1
            or self.max_sample_size < 2
            or not 0 <= self.contamination <= 1
        ):
            raise ValueError(
                "a forest needs a tree, samples of two rows and a contamination from 0 to 1"
            )


@dataclass(frozen=True)
class Model:
    """The fitted state needed to score new rows consistently with the training rows."""

    parameters: ForestParameters
    scaling: ScalerModel
    trees: list[Tree]
    threshold: float


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its scored training rows. With fewer than two rows, these are ``None`` and empty."""

    model: Model | None
    scores: DataFrame


DEFAULT_FOREST_PARAMETERS = ForestParameters()


def fit_isolation_forest(
    features: DataFrame, parameters: ForestParameters = DEFAULT_FOREST_PARAMETERS
) -> TrainingResult:
    """Fit the scaler, the forest and the anomaly threshold.

    ``features`` is read three times, so materialize it first. Row order and partitioning do not affect the result.
    """
    scaler = fit_scaling(features)
    if scaler.row_count < 2:
        return TrainingResult(None, score_windows(features, None))
    trees = _fit_trees(_draw_samples(features, scaler, parameters), scaler, parameters)
    scores = materialize(_with_score(features, scaler, trees, parameters))
    threshold = overall_percentile(scores, "anomaly_score", parameters.contamination)
    return TrainingResult(
        Model(parameters, scaler, trees, threshold), _with_flags(scores, threshold)
    )


def score_windows(features: DataFrame, model: Model | None) -> DataFrame:
    """Add ``anomaly_score`` (lower is more anomalous), ``is_anomaly`` and ``anomaly_flag``.

    Return an empty DataFrame if ``model`` is ``None``.
    """
    if model is None:
        return _with_flags(
            features.limit(0).withColumn("anomaly_score", F.lit(0.0)), 0.0
        )
    return _with_flags(
        _with_score(features, model.scaling, model.trees, model.parameters),
        model.threshold,
    )


def model_training_summary(scores: DataFrame) -> DataFrame:
    """Summarize the anomaly count and score distribution. Empty input produces no rows."""
    row_count = F.count("*")
    anomaly_count = F.count_if("is_anomaly")
    summary = scores.agg(
        row_count.alias("training_rows"),
        anomaly_count.alias("anomaly_count"),
        F.try_divide(anomaly_count, row_count).alias("anomaly_fraction"),
        F.avg("anomaly_score").alias("score_mean"),
        F.stddev_pop("anomaly_score").alias("score_std"),
    )
    return summary.filter(F.col("training_rows") > 0)


def ranked_model_anomalies(scores: DataFrame) -> DataFrame:
    """Rank the flagged windows, most anomalous first.

    Rows are ranked within narrow score buckets and then offset, which avoids a single-partition sort of all rows.
    """
    anomalies = scores.filter("is_anomaly").withColumn(
        "band", F.floor(F.col("anomaly_score") * SCORE_BANDS)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("is_anomaly").orderBy("band")
    ) - F.col("count")
    offsets = (
        anomalies.groupBy("is_anomaly", "band")
        .count()
        .select("band", rank_offset.alias("worse"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("band").orderBy("anomaly_score", *FEATURE_KEYS)
    )
    rank = (F.col("worse") + rank_in_bucket).cast("int").alias("anomaly_rank")
    # Scores lie between -1 and 0, so the broadcast side has at most SCORE_BANDS rows.
    ranked = anomalies.join(F.broadcast(offsets), "band")
    return ranked.select(
        *FEATURE_KEYS, rank, "anomaly_score", *REPORTED_FEATURES
    ).orderBy("anomaly_rank")


def _sample_size(scaler: ScalerModel, parameters: ForestParameters) -> int:
    return min(parameters.max_sample_size, scaler.row_count)


def _draw_samples(
    features: DataFrame, scaler: ScalerModel, parameters: ForestParameters
) -> DataFrame:
    """Draw a sample without replacement for each ``tree``.

    Samples come from a uniformly sampled pool just large enough for all trees, so the full input is not
    replicated per tree. If the input has fewer rows, the pool is permuted again each time it is exhausted.
    """
    sample_size = _sample_size(scaler, parameters)
    trees_per_round = min(scaler.row_count // sample_size, parameters.tree_count)
    round_count = ceil(parameters.tree_count / trees_per_round)

    # Sampling keys are uniform on [0, 1], so the smallest fall well below this bound and the rest can skip the sort.
    pool_size = parameters.tree_count * sample_size
    sampling_key = F.xxhash64(F.lit(parameters.seed), *FEATURE_KEYS) / 2.0**64 + 0.5
    candidates = features.withColumn("card", sampling_key).filter(
        F.col("card") <= (2 * pool_size + 100) / scaler.row_count
    )
    scaled_candidates = candidates.withColumns(scaler.columns()).select(
        "card", *scaler.names
    )
    pool = scaled_candidates.orderBy(*scaled_candidates.columns).limit(pool_size)
    permutation_window = Window.partitionBy("deal").orderBy(
        F.xxhash64("deal", "card"), *scaler.names
    )
    return (
        pool.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(round_count - 1))))
        .withColumn(
            "hand", F.floor((F.row_number().over(permutation_window) - 1) / sample_size)
        )
        .withColumn("tree", F.col("deal") * trees_per_round + F.col("hand"))
        .filter(
            (F.col("hand") < trees_per_round) & (F.col("tree") < parameters.tree_count)
        )
        .select("tree", *scaler.names)
    )


def _fit_trees(
    samples: DataFrame, scaler: ScalerModel, parameters: ForestParameters
) -> list[Tree]:
    feature_names = list(scaler.names)
    seed = parameters.seed

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        tree = build_tree(
            np.column_stack([sample[name] for name in feature_names]),
            np.random.default_rng([seed, tree_id]),
        )
        return pa.Table.from_pylist([{"tree": tree_id, **tree}])

    # The samples are small but slow to process. Repartition explicitly, or Spark would coalesce them into one task.
    partition_count = min(
        parameters.tree_count, samples.sparkSession.sparkContext.defaultParallelism
    )
    fitted_trees = (
        samples.repartition(partition_count, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, f"tree long, {TREE_COLUMNS}")
    )
    return deserialize_trees(
        fitted_trees.toArrow().sort_by("tree").drop_columns("tree").to_pylist()
    )


def _with_score(
    features: DataFrame,
    scaler: ScalerModel,
    trees: list[Tree],
    parameters: ForestParameters,
) -> DataFrame:
    sample_size = _sample_size(scaler, parameters)
    broadcast_trees = features.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(points: pa.Array) -> pa.Array:
        return pa.array(
            score_points(
                np.column_stack(points.flatten()), broadcast_trees.value, sample_size
            )
        )

    feature_struct = F.struct(
        *(scaled.alias(name) for name, scaled in scaler.columns().items())
    )
    return features.withColumn("anomaly_score", score(feature_struct))


def _with_flags(scores: DataFrame, threshold: float) -> DataFrame:
    is_anomaly = F.col("anomaly_score") < threshold
    return scores.withColumns(
        {
            "is_anomaly": is_anomaly,
            "anomaly_flag": F.when(is_anomaly, -1).otherwise(1).cast("long"),
        }
    )
