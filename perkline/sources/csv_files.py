"""Reading delivered CSV files into raw tables.

Types are inferred from the data, as a loader that does not know the file's
layout must, and then checked by the schema gate. Two corrections keep the
inferred types honest: columns the contract calls text are read as text (so an
id such as ``007`` keeps its zeros and an all-digit id is not reported as
drift), and 32-bit integers are widened to 64-bit. Columns are bound by the
file's own header names, so reordered columns load correctly; doubled quotes
inside quoted fields read as one quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkline.schemas import CATEGORY_MAPPINGS

_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false", "mode": "PERMISSIVE"}


def ingest_csv(spark: SparkSession, path: str, contract: T.StructType | None = None) -> DataFrame:
    """Load CSV files with inferred types, every column kept.

    The first read infers the schema (one pass over the files); the second
    reads with that schema, text columns of the contract forced to strings.
    """
    inferred = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path).schema
    text = {f.name for f in (contract.fields if contract else []) if isinstance(f.dataType, T.StringType)}
    fields = [
        T.StructField(f.name, T.StringType() if f.name in text else f.dataType, True) for f in inferred.fields
    ]
    df = spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "false").schema(T.StructType(fields)).csv(path)
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("long").alias(f.name) if isinstance(f.dataType, T.IntegerType) else F.col(f"`{f.name}`")
            for f in fields
        ]
    )


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """The category allow-list as delivered: declared text columns, no cleaning."""
    return spark.read.options(**_CSV_OPTIONS).schema(CATEGORY_MAPPINGS).csv(path)
