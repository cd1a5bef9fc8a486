"""Generic relational operators: NOT IN exclusion, key marking, dimension totals, sorts.

These know no domain column names; callers pass keys and measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def exclude_keys(
    df: DataFrame, other: DataFrame, key: str, other_key: str | None = None, shared: DataFrame | None = None
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``other``'s key column, with SQL's NULL rules.

    * a NULL in ``other`` removes every row (``x NOT IN (.., NULL)`` is never true);
    * a NULL key survives only when ``other`` is empty;
    * otherwise a row stays when its key is absent from ``other``.

    ``other`` is reduced to its distinct keys first (map-side combined), so a key
    repeated many times there costs one row; the remaining anti-join is a
    broadcast when small and a skew-aware shuffle join when not. ``shared`` may give
    the keys found on both sides where they are stored already: a shorter list to join.
    """
    ok = other_key or key
    if shared is not None:
        kept = df.join(shared, on=key, how="left_anti")
        has_null = other.where(F.col(ok).isNull()).exists()
        return kept.where(~other.exists() | (~has_null & F.col(key).isNotNull())).select(*df.columns)
    keys = other.select(F.col(ok).alias(key)).distinct()
    non_null = keys.where(F.col(key).isNotNull())
    has_null = keys.where(F.col(key).isNull()).exists()
    non_empty = keys.exists()
    kept = df.join(non_null, on=key, how="left_anti")
    return kept.where(~non_empty | (~has_null & F.col(key).isNotNull())).select(*df.columns)


def shared_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``df`` that ``other`` has too; only keys are shuffled."""
    return df.select(key).join(other.select(key).distinct(), on=key, how="left_semi").distinct()


def mark_keys(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df``'s key is IN ``other``'s distinct keys.

    Keeps every row of ``df`` once (the right side is distinct), NULL keys never
    match. Used where both the kept and the removed rows are needed in one pass.
    """
    keys = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, on=key, how="left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def dimension_totals(
    dim: DataFrame,
    fact: DataFrame,
    on: str,
    measures: dict[str, Column],
    keys: Sequence[str] | None = None,
    zero: dict[str, Column] | None = None,
) -> DataFrame:
    """Totals of ``fact`` beside every ``dim`` row, members without facts included.

    The fact is aggregated on ``on`` before the join, so the join sees one row
    per key however skewed the fact is. ``measures`` maps output names to
    aggregate expressions over the fact; ``zero`` maps output names to the value
    used when a dimension row has no fact (default 0).
    """
    agg = fact.groupBy(on).agg(*[expr.alias(name) for name, expr in measures.items()])
    joined = dim.join(agg, on=on, how="left")
    out_keys = list(keys) if keys is not None else list(dim.columns)
    zero = zero or {}
    return joined.select(
        *out_keys,
        *[F.coalesce(F.col(name), zero.get(name, F.lit(0))).alias(name) for name in measures],
    )


def sort_by_measure(df: DataFrame, measure: str, key: str | None = None) -> DataFrame:
    """Largest ``measure`` first; ties by ``key`` ascending with NULLs last."""
    order = [F.desc_nulls_last(measure)]
    if key is not None:
        order.append(F.asc_nulls_last(key))
    return df.orderBy(*order)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending by ``keys`` in code-point order, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
