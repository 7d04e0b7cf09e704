"""Registry of reports that depend only on the log table, keyed by name."""

import inspect
from datetime import datetime

from pyspark.sql import DataFrame

from loglantern.operators import (
    backtest,
    detectors,
    drift,
    errors,
    forwarder,
    quality,
    releases,
    traffic,
)
from loglantern.settings import Settings

REPORTS = {
    report.__name__: report
    for report in (
        traffic.event_summary,
        traffic.recent_requests,
        traffic.request_volume_series,
        traffic.http_status_series,
        traffic.http_5xx_series,
        traffic.http_error_rate_series,
        traffic.slowest_routes,
        traffic.busiest_routes,
        traffic.top_error_routes,
        errors.recent_errors,
        errors.service_error_rate_series,
        errors.signature_frequency,
        errors.errors_by_signature,
        errors.recent_frontend_events,
        errors.frontend_api_errors,
        errors.frontend_errors_by_page,
        releases.recent_deployments,
        releases.deployment_timeline,
        releases.errors_by_deployment,
        releases.post_deploy_errors,
        releases.deployment_scorecard,
        releases.deployment_impact,
        forwarder.recent_forwarder_events,
        forwarder.forwarder_heartbeats,
        forwarder.forwarder_failures,
        forwarder.forwarder_skip_series,
        detectors.forwarder_gap_filled_series,
        backtest.error_rate_backtest,
        backtest.threshold_sweep,
        drift.error_rate_drift_series,
        drift.alert_any_drift,
        quality.expectation_report,
    )
}


def run_report(
    name: str, logs: DataFrame, as_of: datetime, settings: Settings
) -> DataFrame:
    """Run the named report, passing only the context arguments that its signature accepts."""
    report = REPORTS[name]
    context = {
        "as_of": as_of,
        "settings": settings,
        "frontend": settings.frontend,
        "forwarder": settings.forwarder,
    }
    accepted_params = inspect.signature(report).parameters.keys() & context.keys()
    return report(logs, **{param: context[param] for param in accepted_params})
