"""Queries that train and apply the multivariate anomaly model on a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.clock import HOUR
from loglantern.operators import features, forest
from loglantern.operators.features import FEATURE_KEYS
from loglantern.operators.forest import DEFAULT_FOREST_PARAMETERS, ForestParameters
from loglantern.operators.periods import filter_recent_windows
from loglantern.plans import model
from loglantern.sources.scratch import materialize
from loglantern.sources.snapshot import SNAPSHOT_TIME, read_logs, read_table
from loglantern.sources.warehouse import Warehouse


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six model features per service and five-minute window."""
    return features.model_features(read_logs(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features to zero mean and unit variance."""
    return features.standardize_features(materialize(model_features(spark, data_dir)))


def fit_isolation_forest(
    spark: SparkSession,
    data_dir: str,
    parameters: ForestParameters = DEFAULT_FOREST_PARAMETERS,
) -> DataFrame:
    """Train and save an isolation forest, and score its training windows."""
    training_result = model.train_model(
        materialize(model_features(spark, data_dir)),
        Warehouse.scratch(spark),
        parameters,
    )
    return training_result.scores.select(*FEATURE_KEYS, "anomaly_score", "is_anomaly")


def model_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the anomaly count and score distribution of the training windows."""
    training_result = forest.fit_isolation_forest(
        materialize(model_features(spark, data_dir))
    )
    return forest.model_training_summary(training_result.scores)


def ranked_model_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last hour's windows flagged by the model, most anomalous first."""
    training_result = forest.fit_isolation_forest(
        materialize(model_features(spark, data_dir))
    )
    return forest.ranked_model_anomalies(
        filter_recent_windows(training_result.scores, as_of, HOUR)
    )


def anomaly_model_job(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train and save a model, score the last hour with the saved model, and return the score table."""
    return model.run_model_job(
        read_logs(spark, data_dir), Warehouse.scratch(spark), as_of
    )


def retrain_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the isolation forest with confirmed incidents excluded, then score all windows."""
    reviews = read_table(spark, data_dir, "incident_reviews")
    scores = model.retrain_with_feedback(
        read_logs(spark, data_dir), reviews, Warehouse.scratch(spark)
    )
    return scores.select(*FEATURE_KEYS, "in_incident", "anomaly_score", "is_anomaly")
