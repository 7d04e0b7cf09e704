"""General-purpose column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOISE_ROUNDING_DIGITS = 7


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def non_empty(text: str) -> Column:
    """Replace empty strings in a column with null."""
    return F.expr(f"CASE WHEN {text} != '' THEN {text} END")


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties rounded away from zero.

    Floating-point error can push a mean slightly above or below an exact tie, depending on the order in which
    partitions are summed. Rounding off that error first makes the result deterministic.
    """
    return F.round(F.round(value, digits + NOISE_ROUNDING_DIGITS), digits)


def stack_rows(rows: Sequence[Sequence[Column]]) -> Column:
    """Build a generator expression that expands each input row into multiple rows. Name its columns with ``alias``."""
    return F.stack(F.lit(len(rows)), *(cell for row in rows for cell in row))


def collect_list_by_rank(rank_col: str, value: Column) -> Column:
    """Collect a group's values into an array ordered by ``rank_col``. The group size must already be bounded."""
    return F.sort_array(F.collect_list(F.struct(rank_col, value.alias("item"))))["item"]


def format_decimal(column: str) -> Column:
    """Format a double as a decimal string with at least one fractional digit and no scientific notation."""
    text = f"string({column})"
    digits = f"regexp_replace({text}, '^-|[.]|0*E.*', '')"
    decimal_pos = f"(int(substring_index({text}, 'E', -1)) + 1)"
    padded = f"rpad({digits}, greatest(length({digits}), {decimal_pos} + 1), '0')"
    large = (
        f"left({padded}, {decimal_pos}) || '.' || substr({padded}, {decimal_pos} + 1)"
    )
    small = f"'0.' || repeat('0', -{decimal_pos}) || {digits}"
    expanded = f"if({column} < 0, '-', '') || if({decimal_pos} > 0, {large}, {small})"
    return F.expr(f"if(contains({text}, 'E'), {expanded}, {text})")


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of events each row represents: ``weight`` for pre-aggregated data, otherwise 1."""
    return F.expr("weight" if "weight" in df.columns else "1")
