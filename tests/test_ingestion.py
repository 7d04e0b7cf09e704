"""Tests for ingesting directories of export files. The data is synthetic, with some intentionally malformed lines."""

import gzip
import json
import os

import pytest

from loglantern.queries.ingestion import landing_table
from loglantern.sources.files import stream_export_files
from loglantern.sources.snapshot import read_table
from loglantern.streaming.ingestion import (
    ingest_logs,
    get_landing_schema,
    merge_new_logs,
    read_landing,
)
from tests.support import (
    NOW,
    ago,
    configured,
    make_df,
    make_log,
    collect_rows,
    stopping,
    values,
)


class ExportFolder:
    """A source directory of export files whose modification times default to one minute apart."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def add(self, name, *lines, time=None):
        content = "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ).encode()
        time = time or ago(minutes=100 - len(list(self.folder.iterdir())))
        (self.folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        os.utime(self.folder / name, (time.timestamp(), time.timestamp()))

    def stream(self, files_per_batch=None):
        return stream_export_files(self.spark, str(self.folder), files_per_batch)


@pytest.fixture
def exports(spark, tmp_path):
    return ExportFolder(spark, tmp_path / "exports")


def event(insert_id, **fields):
    return {
        "ingestTimestamp": NOW.isoformat(),
        "service": "api",
        "severity": "INFO",
        "insertId": insert_id,
    } | fields


def read_insert_ids(warehouse):
    return sorted(values(warehouse.logs.read(), "insert_id"))


def test_each_file_is_ingested_once_regardless_of_age(exports, warehouse):
    exports.add("1.jsonl", event("a"), event("a"))
    ingest_logs(exports.stream(), warehouse)
    exports.add("0.jsonl.gz", {"insertId": "b"}, time=ago(days=40))
    for _ in range(2):
        ingest_logs(exports.stream(), warehouse)
    stored_rows = values(warehouse.logs.read(), "insert_id", "ingest_timestamp")
    assert sorted(stored_rows) == [("a", NOW), ("a", NOW), ("b", ago(days=40))]


@pytest.mark.parametrize("too_late", [False, True])
def test_writes_to_all_tables_are_exactly_once_across_restart(
    exports, warehouse, too_late
):
    exports.add("1.jsonl", event("a"), "")
    exports.add("2.jsonl", event("b", severity="warn"), "{cut")
    with stopping(warehouse.logs, writes=1, too_late=too_late):
        ingest_logs(exports.stream(files_per_batch=1), warehouse)
    ingest_logs(exports.stream(), warehouse)

    assert (
        read_insert_ids(warehouse)
        == sorted(values(read_landing(warehouse, ["insertId"]), "insertId"))
        == ["a", "b"]
    )
    quarantined_rows = values(
        warehouse.quarantine.read(), "file_name", "line_no", "reason"
    )
    assert sorted(quarantined_rows) == [
        ("1.jsonl", 2, "blank"),
        ("2.jsonl", 2, "malformed"),
    ]
    severity_checks = warehouse.expectations.read().filter(
        "rule_name = 'valid_severity'"
    )
    assert sorted(values(severity_checks, "passed", "failed")) == [(0, 1), (1, 0)]


def test_landing_schema_evolves_without_data_loss(exports, warehouse):
    exports.add("1.jsonl", {"retries": 1, "wait": 2})
    ingest_logs(exports.stream(), warehouse)
    assert dict(
        values(get_landing_schema(warehouse), "field_name", "inferred_type")
    ) == {"retries": "long", "wait": "long"}
    exports.add("2.jsonl", {"retries": "many", "wait": 2.5, "Wait": True})
    ingest_logs(exports.stream(), warehouse)
    landing_rows = values(
        read_landing(warehouse, ["retries", "wait"]).orderBy("_file_name"),
        "retries",
        "wait",
        "Wait_",
    )
    assert landing_rows == [("1", 2.0, None), ("many", 2.5, True)]


def test_landing_rows_preserve_exported_json_objects(spark, odd_dir):
    lines = collect_rows(
        read_table(spark, odd_dir, "log_lines").filter("line_text LIKE '{%}'")
    )
    landing_rows = {
        (row["_file_name"], row["_line_no"]): row
        for row in collect_rows(landing_table(spark, odd_dir))
    }
    assert len(landing_rows) == len(lines)
    for line in lines:
        row = landing_rows[line["file_name"], line["line_no"]]
        row = dict(row["_fields"]) | row
        assert all(
            row[name] in (value, json.dumps(value))
            for name, value in json.loads(line["line_text"]).items()
        )


def test_landing_preserves_raw_values_of_very_wide_record(exports, warehouse):
    fields = {f"field{number}": f"{number}.10" for number in range(6000)}
    exports.add(
        "1.jsonl",
        "{" + ",".join(f'"{name}": {value}' for name, value in fields.items()) + "}",
    )
    ingest_logs(exports.stream(), warehouse)
    ((raw_fields, typed_value),) = values(
        read_landing(warehouse, ["field5999"]), "_fields", "field5999"
    )
    assert (dict(raw_fields), typed_value) == (fields, 5999.1)


def test_line_numbers_are_preserved_when_file_is_split_across_tasks(
    spark, exports, warehouse
):
    for name in ("1.jsonl", "2.jsonl"):
        exports.add(name, *(f"line {number}" for number in range(1, 401)))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        ingest_logs(exports.stream(), warehouse)
    quarantined_rows = values(warehouse.quarantine.read(), "line_no", "line_text")
    assert sorted(quarantined_rows) == sorted(
        [(number, f"line {number}") for number in range(1, 401)] * 2
    )


def test_full_refresh_rebuilds_tables_and_incremental_runs_resume(exports, warehouse):
    exports.add("1.jsonl", event("wrong", typo=1))
    ingest_logs(exports.stream(), warehouse)
    exports.add("1.jsonl", event("repaired"))
    ingest_logs(exports.stream(), warehouse, full_refresh=True)
    exports.add("2.jsonl", event("new"))
    ingest_logs(exports.stream(), warehouse)
    assert read_insert_ids(warehouse) == ["new", "repaired"]
    assert "typo" not in read_landing(warehouse, ["typo"]).columns


def test_continuous_run_ingests_new_files_on_arrival(exports, warehouse):
    query = ingest_logs(exports.stream(), warehouse, every="1 second")
    try:
        exports.add("1.jsonl", event("a"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_insert_ids(warehouse) == ["a"]


def test_merge_deduplicates_new_events_across_batches_and_restart(
    spark, exports, warehouse
):
    warehouse.logs.append(
        make_df(spark, [make_log(ago(days=9), insert_id="old", route="/stored")] * 2)
    )
    exports.add(
        "1.jsonl",
        event("old", route="/again"),
        event("new", route="/first"),
        event("new", route="/second"),
    )
    exports.add(
        "2.jsonl", event("new", route="/third"), *[event(None, route="/no-id")] * 2
    )
    with stopping(warehouse.logs, writes=1, too_late=True):
        merge_new_logs(exports.stream(files_per_batch=1), warehouse)
    merge_new_logs(exports.stream(), warehouse)
    assert sorted(values(warehouse.logs.read(), "route")) == [
        "/first",
        "/no-id",
        "/no-id",
        "/stored",
        "/stored",
    ]
