"""A small synthetic snapshot of edge cases: nulls, empty strings, ties, duplicates and window boundaries."""

import json
import random
from datetime import datetime, timedelta

from loglantern.schema import camel_case
from loglantern.settings import FORWARDER_FAILURE_EVENTS, HEARTBEAT_EVENTS
from tests.support import NOW, Rows, ago, make_log, make_signal

SERVICES = ["backend"] * 8 + ["frontend", "frontend", "Backend", "", "böse", None]
ROUTES = ["/cart"] * 8 + ["/a|b", "/😀", "/￯", 'say "hi"', "", None]
REVISIONS = ["r1", "r1", "r2", "r3", "drill-a", "", None]
ERROR_TYPES = ["Timeout", "Timeout", "Timeout", "NullException", "", None]
SIGNATURES = ["Timeout:/cart"] * 4 + ["DrillFault:/api/search", "x\ny", "", None]
BOUNDARY_TIMES = [
    ago(minutes=minutes)
    for minutes in (
        0,
        10,
        15,
        30,
        60,
        120,
        360,
        1440,
        2880,
        7 * 1440,
        14 * 1440,
        30 * 1440,
    )
]


def make_edge_case_logs(count: int = 2500, seed: int = 1) -> Rows:
    """Generate logs skewed toward one service and route, with an error and latency spike in the last ten minutes."""
    rng = random.Random(seed)
    rows = [_make_edge_case_log(rng, i) for i in range(count)]
    return rows + rng.sample(rows, count // 20)


def make_edge_case_signals(count: int = 150, seed: int = 2) -> Rows:
    rng = random.Random(seed)

    def choose_or_none(choices: list) -> str | None:
        return rng.choice(choices) if rng.random() < 0.4 else None

    return [
        make_signal(
            signal_id,
            detected_at=ago(minutes=rng.choice([0, 0, 0, 0, 4, 5, 6, 90])),
            alert_name=rng.choice(["Slow | page", "API trouble", "", None]),
            severity=rng.choice(["critical", "ERROR", "warning", " error", "", None]),
            anomaly_type=rng.choice(
                [
                    "HIGH_LATENCY",
                    "POST_DEPLOYMENT_ERROR",
                    "application_error",
                    "OTHER",
                    None,
                ]
            ),
            signal_name=rng.choice(["spike", "", None]),
            service=rng.choice([*SERVICES, "unheard-of"]),
            route=choose_or_none(ROUTES),
            error_type=choose_or_none(ERROR_TYPES),
            error_signature=choose_or_none(SIGNATURES),
            deployment_sha=choose_or_none(REVISIONS),
            anomaly_score=rng.choice([1.4999, 1.5, 3.0, 3.0, 3.0, 2e7, None]),
            time_window_start=rng.choice([None, ago(minutes=rng.randrange(300))]),
            dimensions=rng.choice(
                ['{"service":"backend"}', '{"service":', "[1]", "", None]
            ),
        )
        for signal_id in rng.sample(range(-50, 1000), count)
    ]


def as_json(row: dict) -> str:
    """Serialize a log row in the producer's JSON export format."""
    fields = {
        camel_case(name): value for name, value in row.items() if name != "log_date"
    }
    return json.dumps(fields, default=datetime.isoformat)


def make_edge_case_tables() -> dict[str, Rows]:
    shifted_logs = [
        row | {"ingest_timestamp": row["ingest_timestamp"] + timedelta(hours=2)}
        for row in make_edge_case_logs(600, seed=3)
    ]
    lines = [
        *map(as_json, shifted_logs),
        "",
        " \t",
        "{}",
        "[{}]",
        "17",
        '{"cut": ',
        '{"statusCode": "5e2", "extra": [1]}',
    ]
    repos = [
        ("backend", "<todo>"),
        ("frontend", "shop/web"),
        ("backend", "shop/api"),
        ("frontend", None),
        ("", "x/y"),
    ]
    reviews = [
        ("backend", ago(minutes=12), NOW, "confirmed"),
        ("frontend", NOW, None, "confirmed"),
        (None,) * 4,
    ]
    return {
        "raw_logs": make_edge_case_logs(),
        "baseline_logs": [
            row
            for row in make_edge_case_logs(300, seed=4)
            if row["service"] != "frontend"
        ],
        "log_lines": [
            {
                "file_name": f"f{i % 3}",
                "line_no": i // 3 + 1,
                "file_time": NOW,
                "line_text": line,
            }
            for i, line in enumerate(lines)
        ],
        "signal_inbox": make_edge_case_signals(),
        "service_repos": [
            {"entry_id": i, "service": service, "repo": repo}
            for i, (service, repo) in enumerate(repos)
        ],
        "incident_reviews": [
            {
                "review_id": i,
                "service": service,
                "started_at": start,
                "ended_at": end,
                "verdict": verdict,
            }
            for i, (service, start, end, verdict) in enumerate(reviews)
        ],
    }


def _make_edge_case_time(rng: random.Random) -> datetime:
    if rng.random() < 0.15:
        return rng.choice(BOUNDARY_TIMES) + timedelta(
            microseconds=rng.choice([-1, 0, 1])
        )
    return ago(seconds=30 * rng.randrange(-4, rng.choice([20, 120, 300, 9000])))


def _make_edge_case_log(rng: random.Random, index: int) -> dict:
    time = _make_edge_case_time(rng)
    in_outage = time >= ago(minutes=10)
    is_error = rng.random() < (0.7 if in_outage else 0.1)
    service = rng.choice(SERVICES)
    event_type = rng.choice(
        ["http_request"] * 12 + ["deployment", "api_error", "", None]
    )
    if rng.random() < 0.2:
        is_failing = is_error or ago(minutes=14) < time <= NOW
        service = "forwarder"
        event_type = rng.choice(
            FORWARDER_FAILURE_EVENTS if is_failing else HEARTBEAT_EVENTS
        )
    return make_log(
        time,
        source_timestamp=rng.choice([time, time - timedelta(hours=1), None]),
        service=service,
        environment=rng.choice(["production", "production", "all", None]),
        deployment_sha=rng.choice([*REVISIONS, "r4" if time > ago(hours=1) else None]),
        severity=rng.choice(
            ["ERROR", "ERROR", "CRITICAL", None]
            if is_error
            else ["INFO", "INFO", "error", "", None]
        ),
        event_type=event_type,
        method=rng.choice(["GET", "POST", None]),
        route=rng.choice(ROUTES),
        status_code=rng.choice(
            [500, 599, 200, None] if is_error else [200, 200, 0, 400, 499, None]
        ),
        duration_ms=rng.choice(
            [None, -3.5, 0.0, 30.0, rng.randrange(4000) / 8 + 4800 * in_outage]
        ),
        error_type=rng.choice(ERROR_TYPES),
        error_signature=rng.choice(SIGNATURES),
        page=rng.choice(["/", None]),
        insert_id=rng.choice([f"id-{index}", f"id-{index // 2}", "stuck", "", None]),
        pubsub_message_id=rng.choice([f"m-{index}", None]),
    )
