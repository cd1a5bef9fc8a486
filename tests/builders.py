"""Small input tables built in tests, typed like the raw loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from perkline.schemas import BENEFIT_ACCOUNTS, CATEGORY_MAPPINGS, EMPLOYEES, TRANSACTIONS

UTC = dt.timezone.utc

# Allowed (benefit type, category) pairs, with meals-food repeated as delivered.
MAPPINGS = [
    ("wellness", "gym"),
    ("wellness", "fitness"),
    ("wfh", "office_supplies"),
    ("meals", "food"),
    ("meals", "groceries"),
    ("learning", "education"),
    ("meals", "food"),
]


def employees(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EMPLOYEES)


def accounts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BENEFIT_ACCOUNTS)


def transactions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRANSACTIONS)


def mappings(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else MAPPINGS, CATEGORY_MAPPINGS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def golden(spark: SparkSession):
    """Four employees, five accounts and seven transactions, three of which are rejected.

    Names, emails and merchants are made up for the tests.
    """
    emp = employees(
        spark,
        [
            ("E001", "Ana", "Lima", "ana@corp.example", dt.date(2021, 3, 15), "active"),
            ("E002", "Ben", "Okafor", "ben@corp.example", dt.date(2020, 11, 2), "active"),
            ("E003", "Chen", "Wu", "chen@corp.example", dt.date(2022, 7, 10), "active"),
            ("E004", "Dara", "Novak", "dara@corp.example", dt.date(2023, 1, 5), "terminated"),
        ],
    )
    acc = accounts(
        spark,
        [
            ("BA1001", "E001", "wellness", "Move Well", 100, 65.5),
            ("BA1002", "E001", "wfh", "Home Office", 150, 60.01),
            ("BA1003", "E002", "meals", "Fresh Food", 200, 185.15),
            ("BA1004", "E003", "wellness", "Move Well", 100, 100.0),
            ("BA1005", "E003", "learning", "Growth", 500, 420.01),
        ],
    )
    tx = transactions(
        spark,
        [
            ("T90001", "E001", "BA1001", "Gym One", 35.00, ts("2024-01-05T10:00:00"), "gym"),
            ("T90002", "E001", "BA1002", "Desk Depot", 89.99, ts("2024-01-06T11:00:00"), "office_supplies"),
            ("T90003", "E002", "BA1003", "Corner Cafe", 14.85, ts("2024-01-07T12:00:00"), "food"),
            ("T90004", "E003", "BA1005", "Course Hub", 79.99, ts("2024-01-08T13:00:00"), "education"),
            ("T90005", "E003", "BA1001", "Fresh Grocer", 42.50, ts("2024-01-09T14:00:00"), "groceries"),
            ("T90006", "E004", "BA1004", "Lift Club", 90.00, ts("2024-01-10T15:00:00"), "gym"),
            ("T90007", "E001", "BA1002", "Paper Store", -25.00, ts("2024-01-11T16:00:00"), "office_supplies"),
        ],
    )
    return emp, acc, tx, mappings(spark)


def report_tables(spark: SparkSession, folder: str) -> str:
    """The golden rows and the awkward ones below, stored as a folder of tables."""
    emp, acc, tx, maps = golden(spark)
    emp = emp.unionByName(employees(spark, [("E005", "Eli", "Roth", None, dt.date(2024, 1, 2), " On_Leave ")]))
    acc = acc.unionByName(accounts(spark, [("BA1006", "E002", " Meals ", "Lunch Club", 20, None)]))
    more = [
        # A copy, a second month, a category that does not fit, and one without amount and category.
        ("T90001", "E001", "BA1001", "Gym One", 35.00, ts("2024-01-05T10:00:00"), "gym"),
        ("T90008", "E003", "BA1005", "Course Hub", 150.10, ts("2023-12-31T23:30:00"), " Education "),
        ("T90009", "E002", "BA1006", "corner cafe", 20.10, ts("2024-01-07T23:59:00"), "travel"),
        ("T90010", "E001", "BA1001", "Gym One", None, ts("2024-01-09T08:00:00"), None),
        # An unknown spender, an unknown account, and a refund that takes an accepted purchase with it.
        ("T90011", "E999", "BA1001", "Gym One", 5.00, ts("2024-01-12T08:00:00"), "gym"),
        ("T90012", "E001", "BA9999", None, 6.00, ts("2024-01-12T09:00:00"), "gym"),
        ("T90004", "E003", "BA1005", "Course Hub", -79.99, ts("2024-01-13T09:00:00"), "education"),
    ]
    tables = {
        "employees": emp,
        "benefit_accounts": acc,
        "benefit_transactions": tx.unionByName(transactions(spark, more)),
        "category_benefit_mappings": maps,
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
