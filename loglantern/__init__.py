"""Application-log analytics on Spark: ingestion, triage, anomaly detection and incident reports."""

__version__ = "0.1.0"
