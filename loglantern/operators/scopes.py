"""Match log rows to signals with optional column filters.

Joining on service and then filtering would compare every row of a high-volume service with every signal
for that service. Instead, a signal's filters form one join key, with null as a wildcard, and each row is
exploded into the few keys it matches. Signals with the same key share all computation.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.values import non_empty
from loglantern.operators.matching import broadcast_if_small, materialize_lookup

# One flag per filter column, indicating whether the scope sets it.
ScopePattern = Sequence[bool]


def build_scope_key(filters: Sequence[str]) -> Column:
    """Build a signal's ``scope`` join key from its service and non-empty ``filters``."""
    return F.struct(
        "service", *(non_empty(column).alias(column) for column in filters)
    ).alias("scope")


def with_scopes(
    df: DataFrame,
    filters: Sequence[str],
    patterns: Sequence[ScopePattern] | None = None,
) -> DataFrame:
    """Explode each row into one row per matching ``scope``, using the given patterns (all by default).

    Rows with a null service are dropped.
    """

    def build_scope_sql(pattern: ScopePattern) -> str:
        fields = [
            f"{column if is_used else 'string(NULL)'} AS {column}"
            for column, is_used in zip(filters, pattern)
        ]
        non_empty_checks = [
            f"{column} != ''" for column, is_used in zip(filters, pattern) if is_used
        ]
        return f"CASE WHEN {' AND '.join(['true', *non_empty_checks])} THEN struct({', '.join(['service', *fields])}) END"

    scope_exprs = [
        *map(build_scope_sql, patterns or product((False, True), repeat=len(filters)))
    ]
    scopes = F.expr(f"stack({len(scope_exprs)}, {', '.join(scope_exprs)})")
    return (
        df.filter(F.col("service").isNotNull())
        .withColumn("scope", scopes)
        .filter(F.col("scope").isNotNull())
    )


def get_scope_patterns(
    signals: DataFrame, filters: Sequence[str]
) -> list[ScopePattern]:
    """Collect the distinct patterns used by the signals, at most 2^k for k filters."""
    return (
        signals.select(*(non_empty(column).isNotNull() for column in filters))
        .distinct()
        .collect()
    )


def distinct_scopes(signals: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Return the signals' distinct scopes for use with ``join_to_scopes``."""
    return broadcast_if_small(signals.select(build_scope_key(filters)).distinct())


def join_to_scopes(
    df: DataFrame, scopes: DataFrame, patterns: Sequence[ScopePattern] | None = None
) -> DataFrame:
    """Return each row once per match in ``scopes``, with the matching key in the ``scope`` column."""
    _, *filters = scopes.schema["scope"].dataType.names
    return with_scopes(df, filters, patterns).join(scopes, "scope", "left_semi")


def attach(
    signals: DataFrame, per_scope: DataFrame, filters: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-scope results to signals on scope, and on ``run_time`` if ``per_scope`` has that column."""
    join_keys = ["scope", *{"run_time"}.intersection(per_scope.columns)]
    return (
        signals.withColumn("scope", build_scope_key(filters))
        .join(materialize_lookup(per_scope), join_keys, how)
        .drop("scope")
    )
