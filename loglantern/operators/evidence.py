"""Collect supporting log evidence for signals in bulk."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loglantern.functions import markdown
from loglantern.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    to_utc,
    timestamp_literal,
    format_iso_timestamp,
    ceil_to_bin,
    add_duration,
)
from loglantern.functions.predicates import is_5xx
from loglantern.functions.values import (
    collect_list_by_rank,
    format_decimal,
    round_half_up,
)
from loglantern.operators.baselines import (
    AsOf,
    Schedule,
    compute_trailing_totals,
    filter_to_lookback,
)
from loglantern.operators.matching import join_groups, materialize_lookup
from loglantern.operators.periods import filter_lookback, filter_until
from loglantern.operators.ranking import top_n_per_group, newest_first
from loglantern.operators.scopes import (
    attach,
    distinct_scopes,
    join_to_scopes,
    build_scope_key,
    get_scope_patterns,
)
from loglantern.operators.views import application_errors
from loglantern.schema import EVENT_TIME

EVIDENCE_SPAN = 14 * DAY
EVIDENCE_ROWS = 10
SUMMARY_SPAN = HOUR
FILTERS = ("route", "error_signature", "deployment_sha", "error_type")
SUMMARY_FIGURES = ("total", "error_5xx", "error_rate", "avg_ms", "latest_sha")

# Log columns retained as evidence, in tie-break order, followed by the subset omitted from the report.
EVIDENCE_COLUMNS = (
    "ingest_timestamp",
    "service",
    "severity",
    "event_type",
    "method",
    "route",
    "status_code",
    "duration_ms",
    "deployment_sha",
    "error_type",
    "error_message",
    "error_signature",
    "trace_id",
)
UNREPORTED_COLUMNS = ("event_type", "method", "error_message", "trace_id")
CELL_WIDTH = 100


def evidence_rows(
    signals: DataFrame,
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = EVIDENCE_SPAN,
    limit: int = EVIDENCE_ROWS,
) -> DataFrame:
    """Return the latest log rows matching each signal's service and scope filters."""
    matches = _get_latest_rows_per_scope(
        signals, filter_lookback(logs, as_of, span), limit
    )
    row_structs = matches.select(
        "scope", "row_rank", F.struct(*EVIDENCE_COLUMNS).alias("row")
    )
    return attach(signals, row_structs, FILTERS, "inner").select(
        "signal_id", "row_rank", "row.*"
    )


def with_evidence_flag(
    signals: DataFrame,
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = EVIDENCE_SPAN,
) -> DataFrame:
    """Add ``has_evidence``, true if ``evidence_rows`` would find a match. Does not require a sort."""
    filter_combinations = (
        filter_lookback(logs, as_of, span).select("service", *FILTERS).distinct()
    )
    matched_scopes = (
        join_to_scopes(filter_combinations, distinct_scopes(signals, FILTERS))
        .select("scope")
        .distinct()
    )
    return attach(
        signals, matched_scopes.withColumn("has_evidence", F.lit(True)), FILTERS
    ).fillna({"has_evidence": False})


def evidence_summary(
    signals: DataFrame, logs: DataFrame, as_of: AsOf, span: timedelta = SUMMARY_SPAN
) -> DataFrame:
    """Add the recent volume, server errors, mean latency and revision of each signal's service.

    ``latest_sha`` is the lexicographically greatest SHA; ``latency_evidence`` finds the latest by timestamp.
    """
    metrics = _compute_service_metrics(logs, as_of, span).withColumnRenamed(
        "as_of", "run_time"
    )
    join_keys = [column for column in metrics.columns if column not in SUMMARY_FIGURES]
    return (
        signals.drop(*SUMMARY_FIGURES)
        .join(materialize_lookup(metrics), join_keys, "left")
        .fillna({"total": 0})
    )


def evidence_errors(
    signals: DataFrame,
    logs: DataFrame,
    as_of: datetime,
    span: timedelta = HOUR,
    limit: int = 20,
) -> DataFrame:
    """Return the latest errors for each service that has a signal."""
    columns = [
        EVENT_TIME,
        "error_type",
        "error_message",
        "error_signature",
        "route",
        "deployment_sha",
    ]
    errors = filter_lookback(application_errors(logs), as_of, span)
    latest_errors = top_n_per_group(
        errors, ["service"], newest_first(columns), limit, "row_rank"
    )
    matched_errors = latest_errors.join(
        signals.select("service").distinct(), "service", "left_semi"
    )
    return matched_errors.select("service", "row_rank", *columns)


def evidence_text(
    signals: DataFrame,
    logs: DataFrame,
    as_of: AsOf,
    span: timedelta = EVIDENCE_SPAN,
    limit: int = EVIDENCE_ROWS,
) -> DataFrame:
    """Add the ``evidence_summary`` metrics and the evidence rendered as Markdown.

    The additional columns are ``evidence_count``, ``has_evidence``, ``evidence_table`` (null if no rows
    match) and ``evidence_text``. On a schedule, each signal's evidence is as of its own ``run_time``.
    """
    if isinstance(as_of, Schedule):
        matches = _get_latest_rows_per_run(signals, logs, as_of, span, limit).groupBy(
            "scope", "run_time"
        )
    else:
        matches = _get_latest_rows_per_scope(
            signals, filter_lookback(logs, as_of, span), limit
        ).groupBy("scope")
    return _with_evidence_text(
        attach(
            evidence_summary(signals, logs, as_of),
            matches.agg(*_evidence_table_aggregates()),
            FILTERS,
        )
    )


def evidence_text_of_one(
    signals: DataFrame, logs: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute ``evidence_text`` for at most one signal, using literal filters instead of joins."""
    signal = signals.first() or Row(**dict.fromkeys(["service", *FILTERS]))
    filtered_logs = prefilter_evidence_logs(signal, logs, as_of)
    order = newest_first(EVIDENCE_COLUMNS)
    latest_rows = (
        filter_lookback(
            _filter_to_signal_scope(signal, filtered_logs), as_of, EVIDENCE_SPAN
        )
        .orderBy(*order)
        .limit(EVIDENCE_ROWS)
    )
    ranked = latest_rows.withColumn(
        "row_rank", F.row_number().over(Window.partitionBy("service").orderBy(*order))
    )
    subqueries = [
        _compute_service_metrics(filtered_logs, as_of, SUMMARY_SPAN),
        ranked.groupBy("service").agg(*_evidence_table_aggregates()),
    ]
    metrics, table = (
        subquery.drop("service").select(F.struct("*")).scalar()
        for subquery in subqueries
    )
    enriched = signals.drop(*SUMMARY_FIGURES).withColumns(
        {"figures": metrics, "table": table}
    )
    return _with_evidence_text(
        enriched.select("*", "figures.*", "table.*").drop("figures", "table")
    )


def prefilter_evidence_logs(signal: Row, logs: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the logs to a subset that yields the same ``evidence_text`` result for this signal.

    An active signal usually has enough matching rows in the last hour, which avoids scanning the previous
    two weeks. Otherwise its scope is pushed down to the scan as literal filters.
    """
    service_logs = logs.filter(F.col("service") == signal.service)
    last_hour = filter_lookback(service_logs, as_of, SUMMARY_SPAN)
    scope_logs = _filter_to_signal_scope(signal, service_logs)
    if (
        len(
            filter_lookback(scope_logs, as_of, SUMMARY_SPAN)
            .select(EVENT_TIME)
            .take(EVIDENCE_ROWS)
        )
        == EVIDENCE_ROWS
    ):
        return last_hour
    return last_hour.unionByName(
        filter_until(scope_logs, to_utc(as_of) - SUMMARY_SPAN - MICROSECOND)
    )


def _filter_to_signal_scope(signal: Row, logs: DataFrame) -> DataFrame:
    for column in FILTERS:
        if signal[column]:
            logs = logs.filter(F.col(column) == signal[column])
    return logs


def _compute_service_metrics(
    logs: DataFrame, as_of: AsOf, span: timedelta
) -> DataFrame:
    additive_aggregates = {
        "total": F.count("*"),
        "error_5xx": F.count_if(is_5xx()),
        "timed": F.count("duration_ms"),
        "spent_ms": F.sum("duration_ms"),
    }
    totals = compute_trailing_totals(
        logs,
        as_of,
        span,
        ["service"],
        additive_aggregates,
        {"greatest_sha": F.max("deployment_sha")},
    )
    metrics = {
        "error_rate": F.round(F.col("error_5xx") / F.col("total"), 4),
        "avg_ms": round_half_up(F.try_divide("spent_ms", "timed"), 1),
        "latest_sha": F.col("greatest_sha"),
    }
    return totals.withColumns(metrics).drop("timed", "spent_ms", "greatest_sha")


def _get_latest_rows_per_scope(
    signals: DataFrame, logs: DataFrame, limit: int
) -> DataFrame:
    """Return the latest ``limit`` log rows for each scope.

    A scope's latest rows are among the latest rows of the filter combinations it matches, so a first pass
    on a narrow projection computes a cutoff time per combination. Only full-width rows at or after their
    cutoff are then replicated per scope and sorted.
    """
    group_keys = ["service", *FILTERS]
    scopes = distinct_scopes(signals, FILTERS)
    patterns = get_scope_patterns(signals, FILTERS)
    service_logs = logs.join(scopes.select("scope.service"), "service", "left_semi")
    latest_times = top_n_per_group(
        service_logs.select(*group_keys, EVENT_TIME),
        group_keys,
        [F.desc(EVENT_TIME)],
        limit,
    )
    rank_with_ties = F.rank().over(
        Window.partitionBy("scope").orderBy(F.desc(EVENT_TIME))
    )
    required_times = (
        join_to_scopes(latest_times, scopes, patterns)
        .withColumn("rank", rank_with_ties)
        .filter(F.col("rank") <= limit)
    )
    cutoffs = materialize_lookup(
        required_times.groupBy(*group_keys).agg(F.min(EVENT_TIME).alias("cutoff"))
    )

    candidates = join_groups(
        logs.select(*EVIDENCE_COLUMNS), cutoffs, group_keys
    ).filter(F.col(EVENT_TIME) >= F.col("cutoff"))
    matches = join_to_scopes(candidates, scopes, patterns)
    return top_n_per_group(
        matches, ["scope"], newest_first(EVIDENCE_COLUMNS), limit, "row_rank"
    )


def _get_latest_rows_per_run(
    signals: DataFrame, logs: DataFrame, schedule: Schedule, span: timedelta, limit: int
) -> DataFrame:
    """Return the latest ``limit`` log rows for each scope and scheduled run.

    Rows are grouped by the first schedule tick at which they are visible. Only the latest rows in each
    group can appear in the result, so only those are joined to the runs.
    """
    order = newest_first(EVIDENCE_COLUMNS)
    scopes = distinct_scopes(signals, FILTERS)
    first_tick = F.greatest(ceil_to_bin(), timestamp_literal(schedule.start)).alias(
        "first_tick"
    )
    lookback_logs = filter_to_lookback(logs, schedule, span).select(
        *EVIDENCE_COLUMNS, first_tick
    )
    matches = _prefilter_latest_per_tick(
        join_to_scopes(lookback_logs, scopes, get_scope_patterns(signals, FILTERS)),
        limit,
    )
    runs = signals.select(build_scope_key(FILTERS), "run_time").distinct()
    candidates = top_n_per_group(matches, ["scope", "first_tick"], order, limit).join(
        runs, "scope"
    )
    rows_in_window = candidates.filter(
        F.col(EVENT_TIME).between(add_duration("run_time", -span), F.col("run_time"))
    )
    return top_n_per_group(
        rows_in_window, ["scope", "run_time"], order, limit, "row_rank"
    )


def _prefilter_latest_per_tick(matches: DataFrame, limit: int) -> DataFrame:
    """Return a small superset of the latest ``limit`` rows per scope and ``first_tick``, including ties.

    A first pass on a narrow projection counts rows in log2 age buckets without sorting them.
    A bucket is dropped if newer buckets already contain at least ``limit`` rows.
    """
    keys = ["scope", "first_tick"]
    age_bucket = F.floor(
        F.log2(F.unix_micros("first_tick") - F.unix_micros(EVENT_TIME) + 1)
    ).alias("band")
    buckets = matches.groupBy(*keys, age_bucket).agg(
        F.count("*").alias("size"), F.min(EVENT_TIME).alias("oldest")
    )
    newer_row_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("band")
    ) - F.col("size")
    required_buckets = buckets.withColumn("younger", newer_row_count).filter(
        F.col("younger") < limit
    )
    cutoffs = materialize_lookup(
        required_buckets.groupBy(*keys).agg(F.min("oldest").alias("cutoff"))
    )
    return (
        matches.join(cutoffs, keys)
        .filter(F.col(EVENT_TIME) >= F.col("cutoff"))
        .drop("cutoff")
    )


def _evidence_table_aggregates() -> list[Column]:
    header = [column for column in EVIDENCE_COLUMNS if column not in UNREPORTED_COLUMNS]
    lines = collect_list_by_rank(
        "row_rank",
        markdown.format_table_row([_format_evidence_cell(column) for column in header]),
    )
    return [
        F.count("*").alias("evidence_count"),
        markdown.table(header, lines).alias("evidence_table"),
    ]


def _with_evidence_text(enriched: DataFrame) -> DataFrame:
    enriched = enriched.fillna(0, ["total", "evidence_count"])
    service = F.coalesce("service", F.lit(markdown.MISSING_PLACEHOLDER))
    metrics = {name: F.col(name) for name in SUMMARY_FIGURES}
    metrics |= {name: format_decimal(name) for name in ("error_rate", "avg_ms")}
    text = markdown.join_paragraphs(
        F.format_string("### Newest matching log rows of `%s`", service),
        F.coalesce("evidence_table", F.lit("No matching log rows were found.")),
        F.format_string("### Last hour of `%s`", service),
        F.concat_ws(
            "\n",
            *(markdown.format_bullet(name, metric) for name, metric in metrics.items())
        ),
    )
    return enriched.withColumns(
        {"has_evidence": F.col("evidence_count") > 0, "evidence_text": text}
    )


def _format_evidence_cell(column: str) -> Column:
    value = F.col(column)
    if column == EVENT_TIME:
        value = format_iso_timestamp(value, zone="")
    elif column == "duration_ms":
        value = format_decimal(column)
    return F.coalesce(
        F.left(markdown.escape_cell(value), F.lit(CELL_WIDTH)),
        F.lit(markdown.MISSING_PLACEHOLDER),
    )
