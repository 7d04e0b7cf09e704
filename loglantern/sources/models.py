"""Versioned storage of trained anomaly models."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.isolation_trees import deserialize_trees
from loglantern.operators.features import ScalerModel
from loglantern.operators.forest import ForestParameters, Model
from loglantern.operators.matching import union_all
from loglantern.sources.locations import Location
from loglantern.sources.tables import Table


class ModelStore:
    """Stores each model as a single-row Parquet table named after its version. Earlier versions are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return [
            version
            for version in sorted(map(int, self.root.glob("[0-9]*")))
            if self._table(version).exists()
        ]

    def save(self, model: Model, summary: dict[str, float]) -> int:
        """Save a model with its training metrics and return its version."""
        version = max(self.versions(), default=0) + 1
        record = {"version": version, **asdict(model), "summary": summary}
        self._table(version).replace(
            self.root.spark.createDataFrame(pa.Table.from_pylist([record]))
        )
        return version

    def load(self, version: int | None = None) -> Model | None:
        """Load the given version, defaulting to the latest. Return None if no model has been saved."""
        if not (version := version or max(self.versions(), default=None)):
            return None
        record = self._table(version).read().first().asDict(recursive=True)
        parameters = ForestParameters(**record["parameters"])
        scaler = ScalerModel(**record["scaling"])
        return Model(
            parameters, scaler, deserialize_trees(record["trees"]), record["threshold"]
        )

    def history(self) -> DataFrame:
        """Return the parameters, threshold and training metrics of every version."""
        columns = ["version", "parameters.*", "threshold", "summary.*"]
        return union_all(
            self._table(version).read().select(*columns) for version in self.versions()
        )

    def _table(self, version: int) -> Table:
        return Table(self.root.spark, (self.root / str(version)).path)
