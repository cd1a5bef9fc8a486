"""Reading inputs, storing intermediate tables and choosing join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.session import stored

#: A table of at most so many rows may be copied to every executor.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table as a join side: broadcast up to ``rows`` rows, shuffled beyond.

    For tables of a few short columns; the count reads only file footers.
    """
    return F.broadcast(table) if table.count() <= rows else table


__all__ = ["BROADCAST_ROWS", "read_table", "side", "stored"]
