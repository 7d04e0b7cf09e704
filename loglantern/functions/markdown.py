"""Column expressions for rendering Markdown."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, TimestampType

from loglantern.functions.clock import format_iso_timestamp
from loglantern.functions.values import format_decimal

MISSING_PLACEHOLDER = "N/A"


def format_column(field: StructField) -> Column:
    """Format a column for display, with timestamps in UTC and doubles without scientific notation."""
    if field.dataType == TimestampType():
        return format_iso_timestamp(field.name)
    return (
        format_decimal(field.name)
        if field.dataType == DoubleType()
        else F.col(field.name)
    )


def escape_cell(value: Column) -> Column:
    """Cast a value to string and escape pipe characters for use in a table cell."""
    return F.replace(value.cast("string"), F.lit("|"), F.lit("\\|"))


def format_cell(value: Column) -> Column:
    """Format a table cell, replacing null and empty values with ``MISSING_PLACEHOLDER``."""
    return F.coalesce(
        F.nullif(escape_cell(value), F.lit("")), F.lit(MISSING_PLACEHOLDER)
    )


def format_table_row(cells: Sequence[Column]) -> Column:
    """Format a table row. Cells must be non-null."""
    return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))


def table(header: Sequence[str], rows: Column) -> Column:
    """Build a table from column names and an array of ``format_table_row`` lines."""
    header_text = "\n".join(
        f"| {' | '.join(cells)} |" for cells in (header, ["---"] * len(header))
    )
    return F.concat_ws("\n", F.lit(header_text), rows)


def format_bullet(label: str, value: Column) -> Column:
    """Format a label and value as a list item."""
    return F.concat(
        F.lit(f"- {label}: "),
        F.coalesce(value.cast("string"), F.lit(MISSING_PLACEHOLDER)),
    )


def join_paragraphs(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, separated by blank lines."""
    return F.concat_ws("\n\n", *(F.lit(part) for part in parts))
