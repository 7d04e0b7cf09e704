"""The ``warc`` Spark data source, with file-level partitioning and predicate pushdown on record headers."""

import io
import operator
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    parse_http_message,
    compress_record,
    read_records,
)

# Maps each string column to the WARC header field it is read from.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = {"http_status": "int", "payload": "binary", "block": "binary"}
COLUMNS = {
    "archive": "string",
    "offset": "long",
    **dict.fromkeys(HEADER_FIELDS, "string"),
    "record_date": "timestamp",
    "content_length": "long",
    "headers": "map<string, string>",
    **BLOCK_COLUMNS,
}
FILTERABLE_COLUMNS = COLUMNS.keys() - BLOCK_COLUMNS.keys() - {"headers"}

COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
NULL_FILTERS = (datasource.IsNull, datasource.IsNotNull)

ARCHIVE_EXTENSIONS = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
BATCH_BYTES, BATCH_ROWS = 4 * 2**20, 4096
BUFFER_BYTES = 2**20


class WarcDataSource(datasource.DataSource):
    """Reads and appends WARC archives on any file system supported by Arrow.

    Read options: ``partitionBytes`` and ``ignoreDamage``. Write options: ``fileBytes`` and ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in COLUMNS.items()
            if name != "block"
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            self.options.get("ignoreDamage") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        file_bytes = int(self.options.get("fileBytes", 10**9))
        level = int(self.options.get("level", 4))
        return WarcWriter(self.options["path"], file_bytes, level)


@dataclass
class ArchiveFiles(datasource.InputPartition, datasource.WriterCommitMessage):
    """Paths of the archives read or written by a single task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Applies pushed-down filters to headers, decoding a matching record's block only if the schema needs it."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, ignore_damage: bool
    ):
        self.path = path
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.ignore_damage = ignore_damage
        self.predicates: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self.predicates = [
            predicate for predicate in filters if _can_push_down(predicate)
        ]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[ArchiveFiles]:
        """Pack archives into partitions by size. They are not splittable, so each large one gets its own partition."""
        file_system, root = _resolve_filesystem(self.path)
        archives = [file_system.get_file_info(root)]
        if not archives[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(ARCHIVE_EXTENSIONS)
            ]
        partitions, remaining_bytes = [], 0
        for archive in sorted(archives, key=lambda entry: (-entry.size, entry.path)):
            if not partitions or archive.size > remaining_bytes:
                partitions.append(ArchiveFiles([]))
                remaining_bytes = self.partition_bytes
            partitions[-1].paths.append(archive.path)
            remaining_bytes -= archive.size
        return partitions or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            buffered_bytes += len(row.get("block", b"")) + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, archive_path: str) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self.schema.names)
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(archive_path),
            BUFFER_BYTES,
        ) as file:
            try:
                for record in read_records(file):
                    row = _extract_header_columns(archive_path, record)
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.predicates
                    ):
                        yield (
                            row | _extract_block_columns(record) if needs_block else row
                        )
            except CorruptArchiveError as error:
                if not self.ignore_damage:
                    raise CorruptArchiveError(f"{archive_path}: {error}") from error


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes ``headers`` and ``block`` rows. Files are staged until the job commits, so retries add no duplicates."""

    PENDING = ".pending"

    def __init__(self, path: str, file_bytes: int, level: int):
        self.path = path
        self.file_bytes = file_bytes
        self.level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveFiles:
        file_system, output_dir = _resolve_filesystem(self.path)
        file_system.create_dir(output_dir)
        members = (
            compress_record(
                dict(headers.as_py() or ()), block.as_py() or b"", self.level
            )
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"])
        )
        staged = ArchiveFiles([])
        for first_member in members:
            staged.paths.append(
                f"{output_dir}/part-{uuid.uuid4().hex}.warc.gz{self.PENDING}"
            )
            with file_system.open_output_stream(
                staged.paths[-1], compression=None, buffer_size=BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return staged

    def commit(self, messages: list[ArchiveFiles]) -> None:
        file_system, output_dir = _resolve_filesystem(self.path)
        file_system.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            file_system.move(path, path.removesuffix(self.PENDING))

    def abort(self, messages: list[ArchiveFiles | None]) -> None:
        file_system, _ = _resolve_filesystem(self.path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            file_system.delete_file(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path. Hadoop does not escape local paths, so they are not parsed as URIs."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _extract_header_columns(archive_path: str, record: WarcRecord) -> dict:
    headers = record.headers
    return {
        "archive": archive_path,
        "offset": record.offset,
        **{
            column: headers.get(field.lower())
            for column, field in HEADER_FIELDS.items()
        },
        "record_date": _parse_timestamp(headers.get("warc-date", "")),
        "content_length": int(headers["content-length"]),
        "headers": headers,
    }


def _extract_block_columns(record: WarcRecord) -> dict:
    block = record.block()
    is_http = record.headers.get("content-type", "").startswith("application/http")
    status, payload = parse_http_message(block) if is_http else (None, block)
    return {"http_status": status, "payload": payload, "block": block}


def _parse_timestamp(value: str) -> datetime | None:
    with suppress(ValueError):
        timestamp = datetime.fromisoformat(value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return None


def _can_push_down(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _can_push_down(predicate.child)
    is_supported = type(predicate) in COMPARISON_OPERATORS or isinstance(
        predicate, NULL_FILTERS
    )
    return is_supported and predicate.attribute[0] in FILTERABLE_COLUMNS


def _evaluate_predicate(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, NULL_FILTERS):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None
        if value is None
        else COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
    )
