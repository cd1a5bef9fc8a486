"""Every report over a handful of awkward rows, with its expected result row by row.

The input is in ``builders.report_tables``: copies, a refund that takes an accepted purchase
with it, unknown ids, missing amounts and categories.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from perkline import jobs
from tests.builders import report_tables

#: Reports with a set order.
ORDERED = {
    "overview_kpis": [
        (7, 345.04, 3, 5),
    ],
    "spending_by_type": [
        ("learning", 150.1, 1),
        ("wfh", 89.99, 1),
        ("wellness", 70.0, 3),
        ("meals", 34.95, 2),
    ],
    "spending_by_merchant": [
        ("Course Hub", 150.1, 1),
        ("Desk Depot", 89.99, 1),
        ("Gym One", 70.0, 3),
        ("corner cafe", 20.1, 1),
        ("Corner Cafe", 14.85, 1),
    ],
    "program_utilization": [
        ("Fresh Food", "meals", 200.0, 34.95),
        ("Growth", "learning", 500.0, 150.1),
        ("Home Office", "wfh", 150.0, 89.99),
        ("Lunch Club", "meals", 20.0, 34.95),
        ("Move Well", "wellness", 100.0, 70.0),
    ],
    "workforce_kpis": [
        (3, 1, 646.0),
    ],
    "tenure_report": [
        ("E002", "Ben Okafor", "active", 1186),
        ("E001", "Ana Lima", "active", 1053),
        ("E003", "Chen Wu", "active", 571),
        ("E004", "Dara Novak", "terminated", 392),
        ("E005", "Eli Roth", "on_leave", 30),
    ],
    "employee_spending": [
        ("E001", "Ana Lima", "active", 1053, 159.99, 4),
        ("E003", "Chen Wu", "active", 571, 150.1, 1),
        ("E002", "Ben Okafor", "active", 1186, 34.95, 2),
        ("E004", "Dara Novak", "terminated", 392, 0.0, 0),
        ("E005", "Eli Roth", "on_leave", 30, 0.0, 0),
    ],
    "quality_kpis": [
        (7, 6, 53.8, 2),
    ],
    "quarantine_by_reason": [
        ("negative_amount", 2),
        ("cross_employee_account_usage", 1),
        ("invalid_benefit_account_id", 1),
        ("invalid_employee_id", 1),
        ("terminated_employee", 1),
    ],
    "quarantine_detail": [
        ("T90004", "E003", "Course Hub", -79.99, "negative_amount"),
        ("T90005", "E003", "Fresh Grocer", 42.5, "cross_employee_account_usage"),
        ("T90006", "E004", "Lift Club", 90.0, "terminated_employee"),
        ("T90007", "E001", "Paper Store", -25.0, "negative_amount"),
        ("T90011", "E999", "Gym One", 5.0, "invalid_employee_id"),
        ("T90012", "E001", None, 6.0, "invalid_benefit_account_id"),
    ],
    "flagged_records": [
        ("T90009", "E002", "corner cafe", 20.1, "travel", "meals", ["category_mismatch"]),
        ("T90010", "E001", "Gym One", None, None, "wellness", ["category_mismatch"]),
    ],
}

ANY_ORDER = {
    "split": [
        ("T90001", "E001", "BA1001", 35.0, "fact", None, []),
        ("T90001", "E001", "BA1001", 35.0, "fact", None, []),
        ("T90002", "E001", "BA1002", 89.99, "fact", None, []),
        ("T90003", "E002", "BA1003", 14.85, "fact", None, []),
        ("T90004", "E003", "BA1005", -79.99, "quarantine", "negative_amount", None),
        ("T90004", "E003", "BA1005", 79.99, "excluded", None, None),
        ("T90005", "E003", "BA1001", 42.5, "quarantine", "cross_employee_account_usage", None),
        ("T90006", "E004", "BA1004", 90.0, "quarantine", "terminated_employee", None),
        ("T90007", "E001", "BA1002", -25.0, "quarantine", "negative_amount", None),
        ("T90008", "E003", "BA1005", 150.1, "fact", None, []),
        ("T90009", "E002", "BA1006", 20.1, "fact", None, ["category_mismatch"]),
        ("T90010", "E001", "BA1001", None, "fact", None, ["category_mismatch"]),
        ("T90011", "E999", "BA1001", 5.0, "quarantine", "invalid_employee_id", None),
        ("T90012", "E001", "BA9999", 6.0, "quarantine", "invalid_benefit_account_id", None),
    ],
    "monthly_spend_by_type": [
        ("2023-12-01", "learning", 150.1, 1),
        ("2024-01-01", "meals", 34.95, 2),
        ("2024-01-01", "wellness", 70.0, 3),
        ("2024-01-01", "wfh", 89.99, 1),
    ],
    "account_monthly_spend_vs_allowance": [
        ("BA1001", "2024-01-01", 70.0, 100.0, False),
        ("BA1002", "2024-01-01", 89.99, 150.0, False),
        ("BA1003", "2024-01-01", 14.85, 200.0, False),
        ("BA1005", "2023-12-01", 150.1, 500.0, False),
        ("BA1006", "2024-01-01", 20.1, 20.0, True),
    ],
    "quarantine_reason_by_month": [
        ("2024-01-01", "cross_employee_account_usage", 1, 42.5),
        ("2024-01-01", "invalid_benefit_account_id", 1, 6.0),
        ("2024-01-01", "invalid_employee_id", 1, 5.0),
        ("2024-01-01", "negative_amount", 2, -104.99),
        ("2024-01-01", "terminated_employee", 1, 90.0),
    ],
    "daily_transaction_volume": [
        ("2023-12-31", 1, 150.1, 1),
        ("2024-01-05", 2, 70.0, 1),
        ("2024-01-06", 1, 89.99, 1),
        ("2024-01-07", 2, 34.95, 1),
        ("2024-01-09", 1, None, 1),
    ],
    "employee_monthly_spend": [
        ("E001", "2024-01-01", 159.99, 4),
        ("E002", "2024-01-01", 34.95, 2),
        ("E003", "2023-12-01", 150.1, 1),
    ],
    "account_spending": [
        ("BA1001", "wellness", "Move Well", 70.0, 3, "2024-01-05 10:00:00", "2024-01-09 08:00:00"),
        ("BA1002", "wfh", "Home Office", 89.99, 1, "2024-01-06 11:00:00", "2024-01-06 11:00:00"),
        ("BA1003", "meals", "Fresh Food", 14.85, 1, "2024-01-07 12:00:00", "2024-01-07 12:00:00"),
        ("BA1005", "learning", "Growth", 150.1, 1, "2023-12-31 23:30:00", "2023-12-31 23:30:00"),
        ("BA1006", "meals", "Lunch Club", 20.1, 1, "2024-01-07 23:59:00", "2024-01-07 23:59:00"),
    ],
    "terminated_employee_spend": [
        ("E004", 1, 90.0, "2024-01-10 15:00:00", "2024-01-10 15:00:00"),
    ],
    "allowance_breach_by_program": [
        ("meals", "Lunch Club", "2024-01-01", 1, 0.1),
    ],
    "category_mismatch_summary": [
        ("meals", "travel", 1, 20.1),
        ("wellness", None, 1, None),
    ],
    "merchant_category_counts": [
        ("Corner Cafe", "food", 1),
        ("Course Hub", "education", 3),
        ("Desk Depot", "office_supplies", 1),
        ("Fresh Grocer", "groceries", 1),
        ("Gym One", "gym", 3),
        ("Gym One", None, 1),
        ("Lift Club", "gym", 1),
        ("Paper Store", "office_supplies", 1),
        ("corner cafe", "travel", 1),
        (None, "gym", 1),
    ],
    "dim_merchants": [
        ("Corner Cafe", "food", 1),
        ("Course Hub", "education", 3),
        ("Desk Depot", "office_supplies", 1),
        ("Fresh Grocer", "groceries", 1),
        ("Gym One", "gym", 3),
        ("Lift Club", "gym", 1),
        ("Paper Store", "office_supplies", 1),
        ("corner cafe", "travel", 1),
        (None, "gym", 1),
    ],
    "dim_employees": [
        ("E001", "Ana", "Lima", "****@corp.example", "2021-03-15", "active", False, 1053),
        ("E002", "Ben", "Okafor", "****@corp.example", "2020-11-02", "active", False, 1186),
        ("E003", "Chen", "Wu", "****@corp.example", "2022-07-10", "active", False, 571),
        ("E004", "Dara", "Novak", "****@corp.example", "2023-01-05", "terminated", True, 392),
        ("E005", "Eli", "Roth", None, "2024-01-02", "on_leave", False, 30),
    ],
    "dim_benefit_programs": [
        ("learning", "Growth", 500.0),
        ("meals", "Fresh Food", 200.0),
        ("meals", "Lunch Club", 20.0),
        ("wellness", "Move Well", 100.0),
        ("wfh", "Home Office", 150.0),
    ],
    "quarantine_rule_hits": [
        ("T90004", "E003", "BA1005", -79.99, "negative_amount", True),
        ("T90005", "E003", "BA1001", 42.5, "cross_employee_account_usage", True),
        ("T90006", "E004", "BA1004", 90.0, "cross_employee_account_usage", False),
        ("T90006", "E004", "BA1004", 90.0, "terminated_employee", True),
        ("T90007", "E001", "BA1002", -25.0, "negative_amount", True),
        ("T90011", "E999", "BA1001", 5.0, "cross_employee_account_usage", False),
        ("T90011", "E999", "BA1001", 5.0, "invalid_employee_id", True),
        ("T90012", "E001", "BA9999", 6.0, "invalid_benefit_account_id", True),
    ],
    "quality_warnings": [
        ("dq_flags", None, 2, "warn", False),
        ("quarantine_records", "cross_employee_account_usage", 1, "warn", False),
        ("quarantine_records", "invalid_benefit_account_id", 1, "warn", False),
        ("quarantine_records", "invalid_employee_id", 1, "warn", False),
        ("quarantine_records", "negative_amount", 2, "warn", False),
        ("quarantine_records", "terminated_employee", 1, "warn", False),
        ("quarantine_records", None, 6, "warn", False),
    ],
    "merchant_category_imputation": [
        ("T90009", "corner cafe", "meals", "travel", "food", 1.0, 1),
        ("T90010", "Gym One", "wellness", None, "gym", 1.0, 3),
    ],
    "cross_usage_components": [
        ("E001", "E001", 4, 3),
        ("E003", "E001", 4, 3),
        ("E004", "E001", 4, 3),
        ("E999", "E001", 4, 3),
    ],
}


def told(value):
    """Days and times as text."""
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return value.isoformat() if isinstance(value, dt.date) else value


@pytest.fixture(scope="module")
def folder(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return report_tables(spark, tempfile.mkdtemp(prefix="reports-"))


@pytest.mark.parametrize("name", [*ORDERED, *ANY_ORDER])
def test_report(spark, folder, name):
    rows = [tuple(map(told, row)) for row in getattr(jobs, name)(spark, folder).collect()]
    if name in ORDERED:
        assert rows == ORDERED[name]
    else:
        assert sorted(rows, key=repr) == sorted(ANY_ORDER[name], key=repr)
