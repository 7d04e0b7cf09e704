"""The job that refreshes the dashboard datasets."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.operators import drift, errors, forwarder, releases, signals, traffic
from loglantern.operators.matching import union_all
from loglantern.session import run_concurrently
from loglantern.settings import DEFAULTS, Settings
from loglantern.sources.warehouse import Warehouse


def dashboard_tiles(
    as_of: datetime, settings: Settings = DEFAULTS
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each tile to the function that builds its dataset from the logs, in dashboard order."""
    frontend_kwargs = {"frontend": settings.frontend}
    forwarder_kwargs = {"forwarder": settings.forwarder}
    return {
        "event_summary": traffic.event_summary,
        "request_volume_series": partial(traffic.request_volume_series, as_of=as_of),
        "http_status_series": partial(traffic.http_status_series, as_of=as_of),
        "top_error_routes": partial(traffic.top_error_routes, as_of=as_of),
        "recent_errors": errors.recent_errors,
        "errors_by_signature": partial(errors.errors_by_signature, as_of=as_of),
        "frontend_errors_by_page": partial(
            errors.frontend_errors_by_page, as_of=as_of, **frontend_kwargs
        ),
        "recent_frontend_events": partial(
            errors.recent_frontend_events, limit=50, **frontend_kwargs
        ),
        "deployment_timeline": partial(releases.deployment_timeline, as_of=as_of),
        "deployment_scorecard": partial(
            releases.deployment_scorecard, **frontend_kwargs
        ),
        "forwarder_heartbeats": partial(
            forwarder.forwarder_heartbeats, **forwarder_kwargs
        ),
        "forwarder_failures": partial(
            forwarder.forwarder_failures, as_of=as_of, **forwarder_kwargs
        ),
        "active_signals": lambda logs: signals.active_signals(
            signals.recent_anomaly_signals(logs, as_of, settings)
        ),
        "error_rate_drift_series": partial(drift.error_rate_drift_series, as_of=as_of),
    }


def refresh_dashboard(
    logs: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    detected_signals: DataFrame | None = None,
) -> DataFrame:
    """Overwrite every tile's stored dataset and return the new row counts.

    ``logs`` is backed by a fixed list of files, so all tiles reflect the same snapshot of the log table.
    Pass ``detected_signals`` to reuse signals that another job has already computed for ``as_of``.
    """
    tiles = dashboard_tiles(as_of, settings)
    if detected_signals is not None:
        tiles["active_signals"] = lambda _: signals.active_signals(detected_signals)

    def refresh_tile(name: str) -> None:
        warehouse.tile(name).replace(tiles[name](logs))

    # The slowest tiles are listed last, so submit in reverse order to start them first.
    run_concurrently(
        warehouse.spark, [partial(refresh_tile, name) for name in reversed(tiles)]
    )
    return union_all(
        warehouse.tile(name)
        .read()
        .agg(
            F.lit(tile_no).alias("tile_no"),
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
        )
        for tile_no, name in enumerate(tiles, start=1)
    )
