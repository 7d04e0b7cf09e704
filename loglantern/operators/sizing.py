"""Estimate sort parallelism from in-memory row size, which can be many times the size on disk."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config key and default for the target uncompressed bytes per sort task.
SORT_BYTES_SETTING = "spark.loglantern.sortBytesPerTask"
DEFAULT_SORT_BYTES = 256 * 2**20

# Sort overhead on top of variable-length data: a slot and padding per field, and a header and pointers per row.
FIELD_BYTES = 12
ROW_BYTES = 40


class SortSize(NamedTuple):
    """The row count and the minimum number of evenly loaded tasks needed to meet the per-task byte target."""

    rows: int
    tasks: int


def estimate_sort_size(df: DataFrame) -> SortSize:
    """Estimate the sort size of a DataFrame with no nested columns. Triggers a Spark job."""
    bytes_per_task = int(
        df.sparkSession.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES))
    )
    length_sums = [
        F.sum(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *column_bytes = df.agg(F.count("*"), *length_sums).first()
    total_bytes = row_count * (ROW_BYTES + FIELD_BYTES * len(df.columns)) + sum(
        filter(None, column_bytes)
    )
    return SortSize(row_count, max(ceil(total_bytes / bytes_per_task), 1))
