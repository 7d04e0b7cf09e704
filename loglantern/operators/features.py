"""Feature extraction and standardization for the multivariate anomaly model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.operators.profiles import METRICS, profile_windows
from loglantern.operators.slicing import Slicing

FEATURES = ("num_rows", *METRICS)
FEATURE_KEYS = ("window_start_time", "service")


def extract_profile_features(
    profile: DataFrame, granularity: str = "5 minutes"
) -> DataFrame:
    """Select the six features from a profile for each service window with a non-null p95 latency."""
    service_windows = profile.filter(
        (F.col("granularity") == granularity) & (F.col("slice_key") == "service")
    )
    windows_with_latency = service_windows.filter(F.col("p95_duration_ms").isNotNull())
    return windows_with_latency.select(
        "window_start_time", F.col("slice_value").alias("service"), *FEATURES
    )


def model_features(logs: DataFrame, granularity: str = "5 minutes") -> DataFrame:
    """Compute features directly from the logs, profiling only the required granularity and slice."""
    slicing = Slicing(granularities=(granularity,), slices=("service",), overall=False)
    return extract_profile_features(profile_windows(logs, slicing), granularity)


@dataclass(frozen=True)
class ScalerModel:
    """The mean and population standard deviation of each feature over ``row_count`` training rows."""

    row_count: int
    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def columns(self) -> dict[str, Column]:
        """Return a standardized column expression for each feature, keyed by name."""
        return {
            name: (F.col(name) - mean) / stddev
            for name, mean, stddev in zip(
                self.names, self.means, self.deviations, strict=True
            )
        }


def fit_scaling(features: DataFrame, names: Sequence[str] = FEATURES) -> ScalerModel:
    """Fit a standard scaler. A constant feature is centred on its exact value and not scaled."""
    aggregates = []
    for name in names:
        has_variance = F.max(name) > F.min(name)
        mean = F.coalesce(F.when(has_variance, F.avg(name)), F.min(name), F.lit(0.0))
        aggregates += [mean, F.when(has_variance, F.stddev_pop(name)).otherwise(1.0)]
    row_count, *stats = features.agg(F.count("*"), *aggregates).first()
    return ScalerModel(row_count, list(names), means=stats[::2], deviations=stats[1::2])


def standardize_features(
    features: DataFrame, scaler: ScalerModel | None = None
) -> DataFrame:
    """Standardize the features with ``scaler``, fitting one on the input if none is given."""
    return features.withColumns((scaler or fit_scaling(features)).columns())
