"""SQL fragments shared by the DuckDB reference queries.

The reference queries prioritize readability over performance. They use the joins and built-in aggregates
that the Spark operators avoid, so they provide an independent check of the Spark results.
"""

AS_OF = "TIMESTAMPTZ '2025-03-31 22:30:00+00'"

REQUEST = "event_type = 'http_request'"
ERROR = "severity IN ('ERROR', 'CRITICAL')"
FAILED = f"(status_code >= 500 OR {ERROR})"

# Predicates for forwarder heartbeat and failure events.
HEARTBEAT = """service = 'forwarder'
    AND event_type IN ('forwarder_start', 'batch_sent', 'batch_acked', 'health_check', 'ready_check')"""
FORWARDING_FAILURE = f"""service = 'forwarder'
    AND (event_type IN ('message_skipped', 'batch_retry', 'batch_nack', 'batch_failed') OR {ERROR})"""


def bin_start_sql(bin_seconds: int | str, time: str = "ingest_timestamp") -> str:
    """Build an expression that floors ``time`` to the start of its epoch-aligned bin."""
    return f"to_timestamp(epoch_us({time}) // 1000000 // {bin_seconds} * {bin_seconds})"


def last(lookback: str, as_of: str = AS_OF, time: str = "ingest_timestamp") -> str:
    """Build a predicate that checks ``time`` is in the lookback window ending at ``as_of`` (bounds inclusive)."""
    return f"{time} BETWEEN {as_of} - INTERVAL '{lookback}' AND {as_of}"


def minutes_between(start: str, end: str) -> str:
    """Build an expression for the whole minutes between two timestamps, each truncated to seconds."""
    return (
        f"((epoch_us({end}) // 1000000 - epoch_us({start}) // 1000000) // 60)::INTEGER"
    )


def round_half_up_sql(value: str, digits: int) -> str:
    """Build a half-up rounding expression, casting to DECIMAL to avoid floating-point error on ties."""
    return f"round(({value})::DECIMAL(38, {digits + 7}), {digits})::DOUBLE"


TIME_BIN = f"{bin_start_sql(300)} AS time_bin"
