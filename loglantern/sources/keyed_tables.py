"""Tables with one row per key, maintained by upserts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.clock import to_utc, timestamp_literal, utc_date
from loglantern.operators.matching import semi_join, anti_join
from loglantern.sources.scratch import materialize
from loglantern.sources.tables import Table


class KeyedTable(Table):
    """A table partitioned by the date of the key column ``time_key``. Upserts rewrite files with matching keys."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], time_key: str
    ):
        super().__init__(spark, path, partition_by="key_date")
        self.keys = tuple(keys)
        self.time_key = time_key

    def read(
        self, files: Sequence[str] | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those whose ``time_key`` is at or after ``since``."""
        df = super().read(files)
        if since is not None:
            df = df.filter(
                (F.col(self.time_key) >= timestamp_literal(since))
                & (F.col("key_date") >= to_utc(since).date())
            )
        return df.drop("key_date")

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in ``df``, with their relative path in a ``file`` column.

        Only matching date partitions are scanned, each from the earliest ``time_key`` requested for that date.
        """
        grouped_by_date = df.dropna(subset=self.time_key).groupBy(
            utc_date(self.time_key)
        )
        predicates = [
            f"(key_date = DATE '{day}' AND {self.time_key} >= timestamp_micros({start_micros}))"
            for day, start_micros in grouped_by_date.agg(
                F.min(F.unix_micros(self.time_key))
            ).collect()
        ]
        candidates = (
            super()
            .read()
            .filter(
                " OR ".join(
                    [*predicates, f"(key_date IS NULL AND {self.time_key} IS NULL)"]
                )
            )
        )
        candidates_with_file = candidates.withColumn(
            "file", F.substring_index("_metadata.file_path", "/", -2)
        )
        return semi_join(candidates_with_file.drop("key_date"), df, self.keys)

    def upsert(
        self,
        df: DataFrame,
        load_id: str | None = None,
        withdraw_if: Column | bool = False,
    ) -> None:
        """Upsert rows with unique keys. Rows matching ``withdraw_if`` are treated as deletes.

        Changed rows are written to separate files, so frequently updated keys do not force rewrites of other rows.
        """
        if load_id and self.has_load(load_id):
            return
        changes = df.withColumn("withdrawn", F.lit(withdraw_if))
        if not self.exists():
            self.append(changes.filter("NOT withdrawn").drop("withdrawn"), load_id)
            return
        changes = materialize(changes)
        affected_files = [
            file for (file,) in self.lookup(changes).select("file").distinct().collect()
        ]
        unchanged = self._in_even_files(
            anti_join(self.read(affected_files), changes, self.keys)
        )
        upserts = self._in_even_files(changes.filter("NOT withdrawn").drop("withdrawn"))
        self.rewrite(affected_files, unchanged.unionByName(upserts), load_id)

    def replace_part(
        self, existing_df: DataFrame, new_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Replace ``existing_df``, a subset of this table, with ``new_df``, writing only the differences."""
        upserts = anti_join(new_df, existing_df, new_df.columns).withColumn(
            "withdrawn", F.lit(False)
        )
        deletes = anti_join(existing_df, new_df, self.keys).withColumn(
            "withdrawn", F.lit(True)
        )
        self.upsert(upserts.unionByName(deletes), load_id, F.col("withdrawn"))

    def _in_even_files(self, df: DataFrame) -> DataFrame:
        return super()._in_even_files(
            df.withColumn("key_date", utc_date(self.time_key))
        )
