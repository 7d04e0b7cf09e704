"""Helpers for building small test inputs and comparing results. All log rows built here are synthetic."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.schema import LOG_SCHEMA
from loglantern.sources.locations import Location
from loglantern.sources.snapshot import SCHEMAS, SNAPSHOT_TIME
from loglantern.sources.tables import Table

NOW = SNAPSHOT_TIME

Rows = list[dict]


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_log(time: datetime = NOW, **columns) -> dict:
    defaults = {"service": "backend", "severity": "INFO", "event_type": "app_log"}
    return {"ingest_timestamp": time, "log_date": time.date(), **defaults, **columns}


def make_request(time: datetime = NOW, **columns) -> dict:
    return make_log(
        time,
        **{
            "event_type": "http_request",
            "route": "/cart",
            "status_code": 200,
            **columns,
        },
    )


def requests(time: datetime, total: int, failed: int = 0, **columns) -> Rows:
    return [
        make_request(time, status_code=500 if i < failed else 200, **columns)
        for i in range(total)
    ]


def make_outage_logs(total: int = 25, failed: int = 15, **columns) -> Rows:
    """Build requests for three baseline bins (mean failure rate 0.04, stddev 0.02) and the last complete bin."""
    bins = [(90, 50, 1), (75, 50, 2), (60, 50, 3), (5, total, failed)]
    return [
        row
        for minutes, *counts in bins
        for row in requests(ago(minutes=minutes), *counts, **columns)
    ]


def heartbeat(time: datetime) -> dict:
    return make_log(time, service="forwarder", event_type="batch_sent")


def deployment(time: datetime, sha: str | None, **columns) -> dict:
    return make_log(time, event_type="deployment", deployment_sha=sha, **columns)


def make_signal(signal_id: int, **columns) -> dict:
    return {
        "signal_id": signal_id,
        "detected_at": NOW,
        "service": "backend",
        "anomaly_score": 3.0,
        **columns,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType = LOG_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = LOG_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = LOG_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_snapshot(data_dir: Path, **tables: Rows) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. They are unset on exit, so previous values are not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def stopping(table: Table, writes: int = 0, too_late: bool = False) -> Iterator[None]:
    """Inject a failure after ``writes`` successful writes to the table and assert that the block raises it.

    The next write fails just before its rename into ``_ready``, or just after if ``too_late`` is set.
    """
    original_rename = Location.rename
    write_counter = count()

    def failing_rename(source: Location, target: Location) -> None:
        should_fail = (
            target.path.startswith(f"{table.root.path}/_ready/")
            and next(write_counter) >= writes
        )
        if too_late or not should_fail:
            original_rename(source, target)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(Location, "rename", failing_rename), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_sort_input_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the input row count of each Sort node in its physical plan."""

    def count_output_rows(node) -> int:
        if node.metrics().contains("numOutputRows"):
            return node.metrics().apply("numOutputRows").value()
        return sum(map(count_output_rows, _get_child_nodes(node)))

    def collect_sort_counts(node) -> list[int]:
        node_counts = [count_output_rows(node)] if node.nodeName() == "Sort" else []
        return node_counts + [
            row_count
            for child in _get_child_nodes(node)
            for row_count in collect_sort_counts(child)
        ]

    df.collect()
    return collect_sort_counts(df._jdf.queryExecution().executedPlan())


def collect_rows(result: DataFrame | pa.Table) -> Rows:
    """Collect rows as dicts, with timestamps in UTC regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or as scalars for a single column, preserving row order."""
    selected = [tuple(row[column] for column in columns) for row in collect_rows(df)]
    return [value for (value,) in selected] if len(columns) == 1 else selected


def evaluate(spark: SparkSession, expression: Column, **columns: Sequence) -> list:
    """Evaluate an expression for each row of the given columns."""
    return values(
        spark.createDataFrame(pa.table(columns)).select(expression.alias("result")),
        "result",
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a snapshot."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Check columns and rows against DuckDB, and return the number of rows."""
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), collect_rows(expected))
    return expected.num_rows


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    if not expected:
        return
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns), strict=True
    ):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name])
            for name in actual_row | expected_row
        ), f"{actual_row} != {expected_row}"


def _get_child_nodes(node) -> list:
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    if node.nodeName() == "ReusedExchange":
        return [node.child()]
    return [node.children().apply(i) for i in range(node.children().size())]


def _sort_rows(rows: Rows, columns: Sequence[str]) -> Rows:
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(row[name]) for name in columns])


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected
