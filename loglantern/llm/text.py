"""Column expressions for document text. Whitespace means space and the characters from tab to carriage return."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.stages import hint_shuffle_hash


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(document_id(), document_text())


def text_version() -> Column:
    """Return a content hash that distinguishes the texts of rows with duplicate or null ids."""
    return F.xxhash64(document_text()).alias("version")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def collapse_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. The pattern skips single spaces, which avoids most replacements."""
    return F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on ``doc_id`` and text ``version``, leaving remaining rows unchanged."""
    keyed_docs = docs.select(
        F.struct(document_id(), text_version()).alias("key"), F.struct("*").alias("row")
    )
    excluded_keys = exclusions.select(F.struct("doc_id", "version").alias("key"))
    return keyed_docs.join(hint_shuffle_hash(excluded_keys), "key", "left_anti").select(
        "row.*"
    )
