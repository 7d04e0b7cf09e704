"""Data-quality rules for log rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.values import stack_rows
from loglantern.settings import LOG_SEVERITIES


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. Rows where it is false or null are counted as failures and optionally dropped."""

    name: str
    condition: str
    on_failure: Literal["keep", "drop"] = "keep"


DEFAULT_RULES = (
    Rule("valid_service", "service IS NOT NULL"),
    Rule("valid_severity", f"severity IN {LOG_SEVERITIES}"),
    Rule("valid_ingest_timestamp", "ingest_timestamp IS NOT NULL", on_failure="drop"),
)
STRICT_RULES = tuple(replace(rule, on_failure="drop") for rule in DEFAULT_RULES)


def expectation_report(
    logs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Count passing and failing rows per day and rule, evaluating all rules in a single scan."""
    pass_counts = [
        F.count_if(F.expr(rule.condition)).alias(f"passed_{index}")
        for index, rule in enumerate(rules)
    ]
    daily_counts = logs.groupBy("log_date").agg(
        F.count("*").alias("checked"), *pass_counts
    )
    rule_results = stack_rows(
        [
            (F.lit(rule.name), F.lit(rule.on_failure), F.col(f"passed_{index}"))
            for index, rule in enumerate(rules)
        ]
    )
    report = daily_counts.select(
        "log_date", "checked", rule_results.alias("rule_name", "on_failure", "passed")
    )
    return report.withColumn("failed", F.col("checked") - F.col("passed")).drop(
        "checked"
    )


def drop_invalid(logs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Drop rows that fail any rule with ``on_failure="drop"``."""
    for rule in rules:
        if rule.on_failure == "drop":
            logs = logs.filter(rule.condition)
    return logs
