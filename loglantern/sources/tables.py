"""Partitioned Parquet tables with idempotent writes.

Tables use Spark's standard directory layout, so any Parquet reader can read them::

    raw_logs/log_date=2025-03-31/<load id>.append-00000-....parquet

Spark's ``append`` mode duplicates rows when a job is rerun, and ``overwrite`` loses data when a job fails midway.
Each load is therefore staged in a hidden directory and committed with a single rename. Its files are then moved
into the table, and the files it replaces are moved to ``_retired``. The next reader or writer completes any
interrupted move.
"""

import json
import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglantern.operators.matching import anti_join
from loglantern.sources.locations import Location

# Load types: append rows, modify rows, or compact files without changing the data.
APPEND = "append"
CHANGE = "change"
COMPACT = "compact"
SCHEMA_FILE = "_schema.json"
REPLACED_FILE = "_replaced.json"


class SchemaMismatchError(ValueError):
    """Raised when the input schema does not match the target table's schema."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job rewrote the same files first. The failed rewrite had no effect and can be retried."""


def validate_schema(
    input_schema: StructType, table_schema: StructType, accept_new_columns: bool = False
) -> None:
    """Raise ``SchemaMismatchError`` unless column names and types match the table's, ignoring order."""
    input_types, table_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (input_schema, table_schema)
    )
    columns_to_check = (
        input_types.keys() & table_types.keys()
        if accept_new_columns
        else input_types.keys() | table_types.keys()
    )
    mismatches = [
        f"{name} is {input_types.get(name, 'absent')} in the rows and {table_types.get(name, 'absent')} in the table"
        for name in sorted(columns_to_check)
        if input_types.get(name) != table_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


class Table:
    """A directory of Parquet files, optionally partitioned by a date column.

    Writes with a ``load_id`` are idempotent. Rows are rebalanced by date to produce well-sized files.
    Set ``keep_layout`` to skip rebalancing when the input is already evenly distributed or clustered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        accept_new_columns: bool = False,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.partition_by = partition_by
        self.accept_new_columns = accept_new_columns

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return (self._settled() / SCHEMA_FILE).exists()

    def has_load(self, load_id: str) -> bool:
        """Return whether the load with this ID has been committed."""
        return (self._settled() / "_loads" / load_id).exists()

    def load_ids(self, prefix: str) -> list[str]:
        """List the committed load IDs that start with ``prefix``."""
        return (self._settled() / "_loads").glob(f"{prefix}*")

    def files(self, days: Sequence[date] | None = None) -> list[str]:
        """List the relative paths of the data files, optionally limited to the given date partitions."""
        files = self._data_files(self._settled())
        partition_dirs = tuple(f"{self.partition_by}={day}/" for day in days or ())
        return [
            file
            for file in files
            if days is None or not self.partition_by or file.startswith(partition_dirs)
        ]

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally only from the given ``files``."""
        reader = self.spark.read.schema(self._schema()).option(
            "basePath", self.root.path
        )
        return reader.parquet(
            *(
                [self.root.path]
                if files is None
                else [(self.root / file).path for file in files]
            )
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self.spark.read.schema(schema).parquet())

    def append(
        self, df: DataFrame, load_id: str | None = None, keep_layout: bool = False
    ) -> list[str] | None:
        """Append rows and return the files written, or None if the load was already committed."""
        return self._load(
            df if keep_layout else self._in_even_files(df), load_id, APPEND, []
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], load_id: str | None = None
    ) -> None:
        """Append the rows whose ``keys`` are not yet in the table, using null-safe equality."""
        self.append(anti_join(df, self.read(), keys) if self.exists() else df, load_id)

    def replace(
        self, df: DataFrame, load_id: str | None = None, keep_layout: bool = False
    ) -> list[str] | None:
        """Like ``append``, but overwrite the table's data and schema with ``df``."""
        return self._load(
            df if keep_layout else self._in_even_files(df), load_id, CHANGE, None
        )

    def rewrite(
        self,
        files: Sequence[str],
        df: DataFrame,
        load_id: str | None = None,
        kind: str = CHANGE,
    ) -> None:
        """Replace only the given files with ``df``, without rebalancing. Concurrent appends are preserved."""
        self._load(df, load_id, kind, files)

    def compact(self, days: Sequence[date] | None = None) -> None:
        """Compact small files, optionally only in the given date partitions."""
        files = self.files(days)
        df = (
            self._in_even_files(self.read(files))
            if self.partition_by
            else self.read(files).hint("rebalance")
        )
        self.rewrite(files, df, kind=COMPACT)

    def superseded_folders(self) -> list[str]:
        """List the directories of replaced files, for a retention policy to expire."""
        return [
            (self.root / directory).path
            for directory in self._settled().glob("_retired/*/files")
        ]

    def _in_even_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so that small partitions become one file and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _load(
        self,
        df: DataFrame,
        load_id: str | None,
        kind: str,
        replaced_files: Sequence[str] | None,
    ) -> list[str] | None:
        """Stage and commit ``df`` in place of ``replaced_files``, or of all files if that is None."""
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[^\W_][\w-]*", load_id, re.ASCII):
            raise ValueError(
                f"a load id is a letter or digit and then only those, '_' and '-', got {load_id!r}"
            )
        if self.has_load(load_id):
            return None
        table_schema = self._schema() if self.exists() else None
        new_schema = (
            df.schema
            if table_schema is None or replaced_files is None
            else self._widened(table_schema, df.schema)
        )

        pending_dir = self.root / "_pending" / uuid.uuid4().hex
        ready_dir = self.root / "_ready" / f"{load_id}.{kind}"
        writer = df.write.option("mapreduce.output.basename", f"{load_id}.{kind}")
        writer.parquet(pending_dir.path, partitionBy=self.partition_by)
        if new_schema != table_schema:
            (pending_dir / SCHEMA_FILE).write_text(new_schema.json())
        written_files = self._data_files(pending_dir)
        if table_schema is None or replaced_files == []:
            pending_dir.rename(ready_dir)
        else:
            with (self.root / "_rewriting").lock():
                active_files = self.files()
                if not set(replaced_files or ()) <= set(active_files):
                    raise ConcurrentWriteError(
                        f"{self.root.path} was rewritten by another job meanwhile"
                    )
                (pending_dir / REPLACED_FILE).write_text(
                    json.dumps(
                        active_files if replaced_files is None else replaced_files
                    )
                )
                pending_dir.rename(ready_dir)
        self._settled()
        return written_files

    def _settled(self) -> Location:
        """Finalize all committed loads and return the table root. Each step is idempotent, so any job can retry it."""
        for label in (self.root / "_ready").glob("*"):
            ready_dir = self.root / "_ready" / label
            retired_dir = self.root / "_retired" / label / "files"
            if (ready_dir / REPLACED_FILE).exists():
                self.root.move_files(
                    json.loads((ready_dir / REPLACED_FILE).read_text()), retired_dir
                )
            if (ready_dir / SCHEMA_FILE).exists():
                if (self.root / SCHEMA_FILE).exists():
                    self.root.move_files([SCHEMA_FILE], retired_dir)
                ready_dir.move_files([SCHEMA_FILE], self.root)
            ready_dir.move_files(self._data_files(ready_dir), self.root)
            ready_dir.move(self.root / "_loads" / label.partition(".")[0])
        return self.root

    def _data_files(self, directory: Location) -> list[str]:
        return directory.glob(
            f"{self.partition_by}=*/*-*.parquet" if self.partition_by else "*-*.parquet"
        )

    def _widened(
        self, table_schema: StructType, input_schema: StructType
    ) -> StructType:
        validate_schema(input_schema, table_schema, self.accept_new_columns)
        return StructType(
            [
                *table_schema,
                *(
                    field
                    for field in input_schema
                    if field.name not in table_schema.names
                ),
            ]
        )

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.root.path}")
        return StructType.fromJson(json.loads((self.root / SCHEMA_FILE).read_text()))
