"""Jobs that train the anomaly model and use it to score recent windows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    BIN_WIDTH,
    HOUR,
    MICROSECOND,
    ceil_time,
    floor_time,
)
from loglantern.operators.features import FEATURE_KEYS, model_features
from loglantern.operators.feedback import mark_incident_windows
from loglantern.operators.forest import (
    REPORTED_FEATURES,
    DEFAULT_FOREST_PARAMETERS,
    ForestParameters,
    TrainingResult,
    fit_isolation_forest,
    model_training_summary,
    score_windows,
)
from loglantern.operators.periods import between, filter_recent_windows
from loglantern.sources.scratch import materialize
from loglantern.sources.warehouse import Warehouse

SCORE_COLUMNS = (
    *FEATURE_KEYS,
    "anomaly_flag",
    "anomaly_score",
    "is_anomaly",
    *REPORTED_FEATURES,
)


def train_model(
    features: DataFrame,
    warehouse: Warehouse,
    parameters: ForestParameters = DEFAULT_FOREST_PARAMETERS,
) -> TrainingResult:
    """Train on stored features and save the model as a new version, unless there are too few rows."""
    result = fit_isolation_forest(features, parameters)
    if result.model is not None:
        warehouse.models.save(
            result.model, model_training_summary(result.scores).first().asDict()
        )
    return result


def score_recent_windows(
    features: DataFrame, warehouse: Warehouse, as_of: datetime, span: timedelta = HOUR
) -> DataFrame:
    """Score recent windows with the latest stored model, append scores for new windows, and return the score table."""
    scores = score_windows(
        filter_recent_windows(features, as_of, span), warehouse.models.load()
    ).select(*SCORE_COLUMNS)
    warehouse.model_scores.create(scores.schema)
    if not scores.isEmpty():
        warehouse.model_scores.append_new(scores, FEATURE_KEYS)
    return warehouse.model_scores.read()


def score_recent_logs(
    logs: DataFrame, warehouse: Warehouse, as_of: datetime, span: timedelta = HOUR
) -> DataFrame:
    """Run ``score_recent_windows`` without retraining, reading only the logs in those windows."""
    recent_logs = between(
        logs, ceil_time(as_of - span), floor_time(as_of) + BIN_WIDTH - MICROSECOND
    )
    return score_recent_windows(
        materialize(model_features(recent_logs)), warehouse, as_of, span
    )


def run_model_job(
    logs: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    parameters: ForestParameters = DEFAULT_FOREST_PARAMETERS,
) -> DataFrame:
    """Train on all logs, save the model, and score the last hour with the saved model."""
    features = materialize(model_features(logs))
    train_model(features, warehouse, parameters)
    return score_recent_windows(features, warehouse, as_of)


def retrain_with_feedback(
    logs: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    parameters: ForestParameters = DEFAULT_FOREST_PARAMETERS,
) -> DataFrame:
    """Train and save a model excluding confirmed incidents, so past outages are not learned as normal.

    Returns all windows with ``in_incident`` and the new model's scores.
    """
    features = materialize(mark_incident_windows(model_features(logs), reviews))
    result = train_model(features.filter(~F.col("in_incident")), warehouse, parameters)
    return score_windows(features, result.model)
