"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import loglantern
from loglantern.sources.locations import Location
from loglantern.sources.scratch import new_scratch_path

SLICE_BYTES = 2**20
# Fixed overhead added to each row's text size, which also caps the number of rows per slice.
ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]

_shipped_to: set[str] = set()


def by_size(batches: Batches, limit: int = SLICE_BYTES) -> Batches:
    """Split batches into slices of about ``limit`` bytes of text. A slice's last row may take it over the limit."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    slicer: Callable[[Batches], Batches] = by_size,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It must return the columns of ``schema``, keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for batch in slicer(batches):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    distribute_library(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers. If it was imported from a zip, assume the user already shipped it."""
    sc = spark.sparkContext
    package_dir = Path(loglantern.__file__).parent
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())
    _shipped_to.add(sc.applicationId)
