"""Load profiles: row counts, null counts and null rates, from one pass per table.

Every column's null count comes from the same aggregate, so profiling a table
costs one scan whatever its width; the per-column rows are produced after the
aggregate by exploding a single-row array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions import rounded_ratio


def _null_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and ``_nulls_<i>`` per column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(f"_nulls_{i}") for i, c in enumerate(df.columns)]
    return df.agg(*aggs)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: data type, row count, null count and null rate (4 decimals, half up).

    The null rate of an empty table is 0.0. An empty string is not NULL.
    """
    counts = _null_counts(df)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_nulls_{i}").alias("null_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    exploded = counts.select("_rows", F.inline(F.array(*entries)))
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        F.col("_rows").alias("row_count"),
        "null_count",
        F.coalesce(rounded_ratio("null_count", "_rows", 4), F.lit(0.0)).alias("null_rate"),
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, column count, null cells and quality score of one table.

    The quality score is ``1 - null_cells / (rows * columns)`` rounded half up to
    4 decimals, and 1.0 for an empty table.
    """
    counts = _null_counts(df)
    n_cols = len(df.columns)
    null_cells = sum((F.col(f"_nulls_{i}") for i in range(n_cols)), F.lit(0).cast("long"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("row_count"),
        F.lit(n_cols).cast("int").alias("column_count"),
        null_cells.alias("null_cells"),
    ).select(
        "*",
        F.coalesce(
            rounded_ratio(F.col("row_count") * F.lit(n_cols) - F.col("null_cells"), F.col("row_count") * F.lit(n_cols), 4),
            F.lit(1.0),
        ).alias("quality_score"),
    )
