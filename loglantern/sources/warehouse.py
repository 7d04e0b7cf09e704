"""The tables maintained by the jobs, under a single root directory."""

from pyspark.sql import SparkSession

from loglantern.operators.incidents import INCIDENT_KEYS
from loglantern.operators.signals import SIGNAL_KEYS
from loglantern.operators.slicing import PROFILE_KEYS
from loglantern.sources.keyed_tables import KeyedTable
from loglantern.sources.locations import Location
from loglantern.sources.models import ModelStore
from loglantern.sources.scratch import new_scratch_path
from loglantern.sources.tables import Table

BIN_KEYS = ("time_bin", "service", "route")


class Warehouse:
    """Catalog of warehouse tables. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = str(root).rstrip("/")

        # Ingestion
        self.logs = Table(spark, f"{root}/raw_logs", partition_by="log_date")
        self.landing = Table(spark, f"{root}/landing")
        self.landing_fields = Table(spark, f"{root}/landing_fields")
        self.quarantine = Table(spark, f"{root}/quarantine")
        self.expectations = Table(spark, f"{root}/expectations")
        self.unique_logs = Table(spark, f"{root}/unique_logs", partition_by="log_date")

        # Detection and alerts
        self.signals = Table(spark, f"{root}/signals")
        self.detections = Table(spark, f"{root}/detections", partition_by="run_date")
        self.alert_states = Table(spark, f"{root}/alert_states")
        self.alert_outbox = Table(spark, f"{root}/alert_outbox")
        self.condensed_logs = Table(
            spark, f"{root}/condensed_logs", partition_by="log_date"
        )
        self.signal_history = KeyedTable(
            spark, f"{root}/signal_history", SIGNAL_KEYS, "time_bin"
        )
        self.signal_durations = Table(
            spark, f"{root}/signal_durations", partition_by="log_date"
        )
        self.signal_bins = KeyedTable(
            spark, f"{root}/signal_bins", BIN_KEYS, "time_bin"
        )
        self.request_durations = Table(
            spark, f"{root}/request_durations", partition_by="log_date"
        )
        self.metric_bins = KeyedTable(
            spark, f"{root}/metric_bins", BIN_KEYS, "time_bin"
        )
        self.http_alerts = KeyedTable(
            spark, f"{root}/http_alerts", ["window_start", "service"], "window_start"
        )
        self.outages = Table(spark, f"{root}/outages")

        # Incidents
        self.incidents = KeyedTable(
            spark, f"{root}/incidents", INCIDENT_KEYS, "time_window_start"
        )
        self.incident_outbox = Table(spark, f"{root}/incident_outbox")
        self.incident_runs = Table(spark, f"{root}/incident_runs")
        self.report_outbox = KeyedTable(
            spark, f"{root}/report_outbox", ["run_time"], "run_time"
        )
        self.payload_outbox = KeyedTable(
            spark, f"{root}/payload_outbox", ["run_time"], "run_time"
        )

        # Monitoring and the anomaly model
        self.profile = KeyedTable(
            spark, f"{root}/profile", PROFILE_KEYS, "window_start_time"
        )
        self.profiled_days = Table(spark, f"{root}/profiled_days")
        self.drift = Table(spark, f"{root}/drift")
        self.baseline_drift = Table(spark, f"{root}/baseline_drift")
        self.completeness = Table(spark, f"{root}/completeness")
        self.numeric_profile = Table(spark, f"{root}/numeric_profile")
        self.frequent_values = Table(spark, f"{root}/frequent_values")
        self.cardinality = Table(spark, f"{root}/cardinality")
        self.numeric_drift = Table(spark, f"{root}/numeric_drift")
        self.category_drift = Table(spark, f"{root}/category_drift")
        self.models = ModelStore(spark, f"{root}/models")
        self.model_scores = Table(
            spark, f"{root}/model_scores", accept_new_columns=True
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> dict[str, Table]:
        """Return the existing tables by name. Dashboard tiles are named ``dashboard_<dataset>``."""
        tile_datasets = Location(self.spark, f"{self.root}/dashboard").glob("*")
        candidates = vars(self) | {
            f"dashboard_{dataset}": self.tile(dataset) for dataset in tile_datasets
        }
        tables = {
            name: table
            for name, table in candidates.items()
            if isinstance(table, Table)
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def tile(self, dataset: str) -> Table:
        """Return the table that stores a dashboard tile's dataset."""
        return Table(self.spark, f"{self.root}/dashboard/{dataset}")

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"
