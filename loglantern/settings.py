"""Log constants and configurable anomaly detection thresholds."""

from dataclasses import dataclass
from datetime import timedelta

# Default names of the two services with a special role: the browser frontend and the log forwarder.
FRONTEND = "frontend"
FORWARDER = "forwarder"

# Log levels emitted by producers, in ascending order of severity.
LOG_SEVERITIES = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
ERROR_SEVERITIES = ("ERROR", "CRITICAL")

# Forwarder event types: heartbeats indicate liveness, and failures indicate lost or delayed messages.
HEARTBEAT_EVENTS = (
    "forwarder_start",
    "batch_sent",
    "batch_acked",
    "health_check",
    "ready_check",
)
FORWARDER_FAILURE_EVENTS = (
    "message_skipped",
    "batch_retry",
    "batch_nack",
    "batch_failed",
)


@dataclass(frozen=True)
class Settings:
    """Service names and detector thresholds for an installation."""

    frontend: str = FRONTEND
    forwarder: str = FORWARDER

    # A bin in the detection window fires when its z-score against the rest of the lookback exceeds this threshold.
    z_threshold: float = 1.5
    lookback: timedelta = timedelta(days=2)
    detection: timedelta = timedelta(minutes=15)

    # Deployments use a longer lookback. Bins within deployment_reach are attributed to the deployment.
    deployment_lookback: timedelta = timedelta(days=7)
    deployment_detection: timedelta = timedelta(minutes=30)
    deployment_reach: timedelta = timedelta(hours=2)

    # Bins below these thresholds have too few samples or too little impact to fire.
    min_requests: int = 20
    min_latency_ms: float = 1000.0
    min_occurrences: int = 3

    # Thresholds at which a signal escalates to the higher of its two severities.
    critical_rate: float = 0.25
    critical_errors: int = 10
    critical_latency_ms: float = 5000.0
    grave_forwarder_failures: int = 5

    @property
    def history(self) -> timedelta:
        """The longest lookback of any detector."""
        return max(self.lookback, self.deployment_lookback)


DEFAULTS = Settings()
