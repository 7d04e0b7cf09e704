"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "version",
        "key",
        "row",
        "words",
        "size",
        "count",
        "score",
        "spans",
        "sentences",
        "digest",
        "locator",
        "kept",
    ),
    *(
        "n_tokens",
        "lead",
        "bucket",
        "lot",
        "place",
        "payload",
        "headers",
        "right_key",
        "_metadata",
        "shard",
    ),
)


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions.

    Each tuple fills the leading columns of the schema.
    """
    schema = StructType.fromDDL(schema_ddl)
    df = make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENT_COLUMNS)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def make_unique_words(count: int, seed: object) -> list[str]:
    """Generate deterministic random words that are effectively unique to ``seed``."""
    rng = random.Random(str(seed))
    return [f"w{rng.getrandbits(48):x}" for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(make_unique_words(word_count, seed))
