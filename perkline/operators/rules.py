"""Row rules: label each row with its most severe broken rule, or list every hit.

A rule is a ``(name, condition)`` pair. A condition that evaluates to NULL does
not match, the same as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule whose condition is true, else NULL."""
    if not rules:
        return F.lit(None).cast("string")
    expr: Column | None = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def assign_rejection_reason(df: DataFrame, rules: Sequence[Rule], column: str = "rejection_reason") -> DataFrame:
    """Add ``column`` holding the first matching rule's name (NULL when none)."""
    return df.withColumn(column, first_matching_rule(rules))


def rule_hits(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str], reason_column: str = "rejection_reason") -> DataFrame:
    """One row per (row, rule it matches), every rule evaluated on its own.

    ``is_reason`` tells whether the rule is the one precedence would pick. Built
    with ``explode`` of a per-row array, so it stays a narrow, single-pass step.
    """
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    labelled = df.select(*keep, first_matching_rule(rules).alias(reason_column), hits.alias("_hits"))
    exploded = labelled.select(*keep, reason_column, F.explode("_hits").alias("rule"))
    return exploded.select(
        *keep,
        "rule",
        (F.col("rule") == F.col(reason_column)).alias("is_reason"),
    )
