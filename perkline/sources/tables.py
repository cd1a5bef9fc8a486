"""Reading the raw benefit tables.

Raw loads are kept exactly as delivered: no column is trimmed, cast or
deduplicated here. Parquet keeps the reads columnar, so a report that needs two
columns of the transactions table scans only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from perkline.schemas import RAW_CONTRACTS
from perkline.sources.csv_files import ingest_csv, load_seed

RAW_TABLES = (
    "employees",
    "benefit_accounts",
    "benefit_transactions",
    "feed_lines",
    "category_benefit_mappings",
)


def csv_path(folder: str, name: str) -> str:
    """Location of a load delivered as ``<folder>/<name>.csv``."""
    return os.path.join(folder, f"{name}.csv")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """The raw loads a refresh starts from; each table is opened on first use."""

    def __init__(
        self,
        employees: DataFrame | None = None,
        benefit_accounts: DataFrame | None = None,
        transactions: DataFrame | None = None,
        category_mappings: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        data_dir: str | None = None,
    ):
        self._given = {
            "employees": employees,
            "benefit_accounts": benefit_accounts,
            "benefit_transactions": transactions,
            "category_benefit_mappings": category_mappings,
        }
        self._spark = spark
        self._data_dir = data_dir

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(spark=spark, data_dir=data_dir)

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str) -> RawTables:
        """Loads delivered as CSV files, ``<folder>/<name>.csv`` each; types are inferred."""
        loads = {name: ingest_csv(spark, csv_path(folder, name), RAW_CONTRACTS[name]) for name in RAW_CONTRACTS}
        seed = load_seed(spark, csv_path(folder, "category_benefit_mappings"))
        return cls(loads["employees"], loads["benefit_accounts"], loads["benefit_transactions"], seed)

    def _table(self, name: str) -> DataFrame:
        if self._given[name] is None:
            assert self._spark is not None and self._data_dir is not None
            self._given[name] = read_table(self._spark, self._data_dir, name)
        return self._given[name]

    @property
    def employees(self) -> DataFrame:
        return self._table("employees")

    @property
    def benefit_accounts(self) -> DataFrame:
        return self._table("benefit_accounts")

    @property
    def transactions(self) -> DataFrame:
        return self._table("benefit_transactions")

    @property
    def category_mappings(self) -> DataFrame:
        return self._table("category_benefit_mappings")

    def by_name(self) -> dict[str, DataFrame]:
        """Raw tables under their stored names."""
        return {
            "employees": self.employees,
            "benefit_accounts": self.benefit_accounts,
            "benefit_transactions": self.transactions,
        }


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered CSV files: ``file_name``, ``line_number``, ``line``."""
    return read_table(spark, data_dir, "feed_lines")
