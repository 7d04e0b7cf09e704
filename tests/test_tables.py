import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from loglantern.plans.log_table import compact_days, purge_logs
from loglantern.sources.keyed_tables import KeyedTable
from loglantern.sources.locations import Location
from loglantern.sources.log_stream import SourceChangedError, stream_log_table
from loglantern.sources.scratch import (
    checkpoint_partitions,
    materialize,
    new_scratch_path,
    temporary_stages,
)
from loglantern.sources.tables import ConcurrentWriteError, SchemaMismatchError, Table
from loglantern.streaming.runner import run_stream
from tests.support import NOW, ago, make_df, make_log, stopping, values

YESTERDAY = ago(days=1)


@pytest.fixture
def events(spark):
    """Return a factory that builds a log DataFrame from insert IDs and their timestamps."""
    return lambda **timestamps: make_df(
        spark, [make_log(ts, insert_id=key) for key, ts in timestamps.items()]
    )


def ids(df):
    return sorted(values(df, "insert_id"))


def test_append_is_idempotent_per_load_id(warehouse, events):
    for load_id in ("first", "first", "second"):
        warehouse.logs.append(events(a=NOW), load_id)
    assert ids(warehouse.logs.read()) == ["a", "a"]


def test_write_interrupted_before_commit_leaves_table_unchanged(warehouse, events):
    warehouse.logs.append(events(a=NOW))
    with stopping(warehouse.logs):
        warehouse.logs.replace(events(b=NOW), "again")
    assert ids(warehouse.logs.read()) == ["a"]
    warehouse.logs.replace(events(b=NOW), "again")
    assert ids(warehouse.logs.read()) == ["b"]


def test_write_interrupted_during_commit_is_recovered_on_next_read(
    spark, warehouse, events
):
    table = warehouse.logs
    table.append(events(a=NOW, gone=YESTERDAY))
    with stopping(table, too_late=True):
        table.replace(events(b=NOW), "again")
    assert ids(table.read()) == ids(spark.read.parquet(table.root.path)) == ["b"]
    assert table.has_load("again")


def test_schema_evolution_is_opt_in(spark, tmp_path):
    strict, lenient = (
        Table(spark, str(tmp_path), accept_new_columns=accept)
        for accept in (False, True)
    )
    strict.append(spark.range(1))
    evolved_df = spark.range(1, 2).withColumn("note", F.lit("new"))
    with pytest.raises(SchemaMismatchError, match="note"):
        strict.append(evolved_df)
    with pytest.raises(SchemaMismatchError, match="id is string"):
        lenient.append(evolved_df.withColumn("id", F.lit("one")))
    lenient.append(evolved_df)
    assert values(lenient.read().orderBy("id"), "id", "note") == [(0, None), (1, "new")]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="raw_logs"):
        warehouse.logs.read()


def test_compaction_preserves_rows_appended_just_before_commit(warehouse, events):
    table = warehouse.logs
    original_rename = Location.rename
    table.append(events(a=YESTERDAY))

    def append_before_rename(source, target):
        if "/_ready/" in target.path and target.path.endswith("compact"):
            table.append(events(late=YESTERDAY))
        original_rename(source, target)

    with mock.patch.object(Location, "rename", append_before_rename):
        compact_days(table)
    assert ids(table.read()) == ["a", "late"]


def test_concurrent_rewrite_is_rejected(warehouse, events):
    table = warehouse.logs
    files = table.append(events(a=NOW))
    with (table.root / "_rewriting").lock(), pytest.raises(FileExistsError):
        table.compact()
    table.compact()
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(files, events(a=NOW))
    assert ids(table.read()) == ["a"]


def test_deleting_superseded_folders_preserves_current_rows(spark, warehouse, events):
    table = warehouse.logs
    table.append(events(replaced=NOW))
    table.replace(events(a=NOW, gone=YESTERDAY))
    table.append(events(gone=YESTERDAY))
    purge_logs(table, "insert_id = 'gone'")
    table.append(events(late=YESTERDAY))

    assert len(table.superseded_folders()) == 2
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
        assert (
            ids(table.read())
            == ids(spark.read.parquet(table.root.path))
            == ["a", "late"]
        )
    assert table.superseded_folders() == []


@pytest.fixture
def news(warehouse):
    """Return a function that runs the named stream and collects the insert IDs emitted since its last checkpoint."""

    def consume_stream(stream_name, stream_df=None):
        consumed_ids = []
        checkpoint = warehouse.checkpoint(stream_name)
        stream_df = (
            stream_log_table(warehouse.logs, checkpoint)
            if stream_df is None
            else stream_df
        )
        run_stream(
            stream_df, checkpoint, lambda batch: consumed_ids.extend(ids(batch.rows))
        )
        return consumed_ids

    return consume_stream


def test_stream_delivers_rows_exactly_once_across_compactions(warehouse, events, news):
    table = warehouse.logs
    table.append(events(replaced=NOW))
    table.replace(events(a=NOW))
    compact_days(table)
    assert news("old") == ["a"]
    table.append(events(b=YESTERDAY))
    compact_days(table)
    table.append(events(c=NOW))
    assert news("old") == ["b", "c"]

    purge_logs(table, "insert_id = 'b'")
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert news("new") == ids(table.read()) == ["a", "c"]


def test_stream_fails_instead_of_duplicating_replaced_rows(warehouse, events, news):
    warehouse.logs.append(events(a=NOW))
    stream_df = stream_log_table(warehouse.logs, warehouse.checkpoint("watch"))
    assert news("watch", stream_df) == ["a"]
    warehouse.logs.replace(events(a=NOW))
    with pytest.raises(Exception, match="purged or replaced"):
        news("watch", stream_df)
    with pytest.raises(SourceChangedError):
        news("watch")


def test_upsert_updates_and_deletes_rows_and_matches_null_keys(spark, tmp_path):
    def make_keyed_df(*rows):
        return spark.createDataFrame(list(rows), "time timestamp, name string, n int")

    table = KeyedTable(spark, str(tmp_path), ["time", "name"], "time")
    table.upsert(
        make_keyed_df(
            (NOW, "a", 1), (NOW, None, 2), (None, "b", 3), (YESTERDAY, "c", 4)
        )
    )
    table.upsert(
        make_keyed_df((NOW, None, 5), (None, "b", 6), (YESTERDAY, "c", 0)),
        withdraw_if=F.col("n") == 0,
    )
    assert sorted(values(table.read(), "n")) == [1, 5, 6]
    table.compact()
    assert sorted(values(table.read(), "n")) == [1, 5, 6]
    table.replace_part(
        table.read(since=NOW), make_keyed_df((NOW, "a", 1), (NOW, "d", 7))
    )
    assert sorted(values(spark.read.parquet(str(tmp_path)), "n")) == [1, 6, 7]


def test_materialize_uses_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_stages():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert retained_df.count() == 3


def test_checkpoint_preserves_partitions_and_cleanup_is_scoped_to_context(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = checkpoint_partitions(spark.range(100, numPartitions=20))
    existing_paths = set(checkpoint_dir.glob("*/rdd-*"))
    with temporary_stages():
        checkpoint_partitions(retained_df)
        assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_paths) == 1
    assert set(checkpoint_dir.glob("*/rdd-*")) == existing_paths
    assert (
        values(retained_df.groupBy(F.spark_partition_id()).count(), "count") == [5] * 20
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    yarn_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(yarn_spark, "stage")
