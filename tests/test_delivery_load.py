"""Delivered files through the store to the marts, on rows written for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from perkline.plans import deliveries as dl
from perkline.plans import staging
from perkline.plans.delivery_load import load_deliveries, loaded_outcomes
from perkline.sources.feed import ingest_feed
from perkline.sources.tables import RawTables
from tests import builders

TX = "transaction_id,employee_id,benefit_account_id,merchant,amount,timestamp,category"
EMP = "employee_id,first_name,last_name,email,hire_date,status"
ACC = "benefit_account_id,employee_id,benefit_type,program_name,monthly_allowance,current_balance"

# Made up for the tests: deliveries that correct, add, terminate and fail to parse.
FIRST = {
    "landing/transactions/transactions_20240125T0600Z_src001.csv": [
        TX,
        "T90001,E001,BA1001,Gym One,40.00,2024-01-05T10:00:00Z,gym",
        "T90008,E002,BA1003,Corner Cafe,n/a,2024-01-24T10:00:00Z,food",
        "",
        "too,few,fields",
    ],
    # Without its last column, the whole file is set aside.
    "landing/transactions/transactions_20240125T0600Z_src002.csv": [TX[:-9], "T90009,E001,BA1001,Gym One,1.00,2024-01-24T10:00:00Z"],
    "landing/benefit_accounts/benefit_accounts_20240125T0600Z_src001.csv": [ACC, "BA1004,E003,Meals ,Fresh Food,100,50"],
}
SECOND = {
    "landing/employees/employees_20240125T1400Z_src001.csv": [EMP, "E002,Ben,Okafor,ben@corp.example,2020-11-02,Terminated"],
    "landing/transactions/transactions_20240125T1400Z_src001.csv": [TX, "T90001,E001,BA1001,Gym One,45.50,2024-01-05T10:00:00Z,gym"],
}


def lines_of(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def outcomes(store):
    return sorted(
        ((r["transaction_id"], r["amount"], r["outcome"], r["rejection_reason"]) for r in loaded_outcomes(store).collect()), key=repr
    )


AFTER_BOTH = sorted(
    [
        ("T90001", 45.5, "fact", None),
        ("T90002", 89.99, "fact", None),
        ("T90003", 14.85, "quarantine", "terminated_employee"),
        ("T90004", 79.99, "fact", None),
        ("T90005", 42.5, "quarantine", "cross_employee_account_usage"),
        ("T90006", 90.0, "quarantine", "terminated_employee"),
        ("T90007", -25.0, "quarantine", "negative_amount"),
        ("T90008", None, "quarantine", "terminated_employee"),
    ],
    key=repr,
)


def test_csv_loads_and_two_deliveries_with_a_stop_between(spark, tmp_path, monkeypatch):
    employees, accounts, transactions, mappings = builders.golden(spark)
    loads = {"employees": employees, "benefit_accounts": accounts, "benefit_transactions": transactions, "category_benefit_mappings": mappings}
    for name, df in loads.items():
        df.coalesce(1).write.option("header", True).csv(f"{tmp_path}/loads/{name}.csv")
    raw, root = RawTables.read_csv(spark, f"{tmp_path}/loads"), f"{tmp_path}/store"

    store = load_deliveries(spark, raw, lines_of(spark, FIRST), root)
    first = {row[0]: row[1:] for row in outcomes(store)}
    assert first["T90001"] == (40.0, "fact", None) and first["T90008"] == (None, "fact", None)
    assert "T90009" not in first
    bad = {(r["file_name"][-7:-4], r["line_number"], r["reason"]) for r in store.read("quality.bad_lines").collect()}
    assert bad == {("001", 4, "blank_line"), ("001", 5, "field_count"), ("002", 1, "missing_column"), ("002", 2, "missing_column")}
    types = {r["benefit_account_id"]: r["benefit_type"] for r in store.read("bronze.stg_benefit_accounts").collect()}
    assert types["BA1004"] == "meals"

    with monkeypatch.context() as patched:
        patched.setattr("perkline.plans.models.fact_transactions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_deliveries(spark, raw, lines_of(spark, FIRST | SECOND), root)
    assert {row[0]: row[1:] for row in outcomes(store)} == first

    store = load_deliveries(spark, raw, lines_of(spark, FIRST | SECOND), root)
    assert outcomes(store) == AFTER_BOTH
    taken = store.read("raw.delivered_transactions").count(), store.read("quality.applied_files").count()
    again = load_deliveries(spark, raw, lines_of(spark, FIRST | SECOND), root)
    assert outcomes(again) == AFTER_BOTH
    assert (again.read("raw.delivered_transactions").count(), again.read("quality.applied_files").count()) == taken == (3, 5)


def parsed(spark, files):
    return {kind: ingest_feed(lines_of(spark, files), kind) for kind in dl.DELIVERY_KEYS}


def test_only_changed_outcomes_are_told(spark):
    employees, accounts, transactions, _ = builders.golden(spark)
    start = dl.StagedTables(
        staging.stage_transactions(transactions), staging.stage_benefit_accounts(accounts), staging.stage_employees(employees)
    )
    files = {name: lines for name, lines in (FIRST | SECOND).items() if "src002" not in name}
    changed = dl.outcome_changes(start, parsed(spark, files)).collect()
    assert sorted(map(tuple, changed)) == [
        ("T90001", "fact", "fact", 35.0, 45.5),
        # Its spender was delivered as terminated; the transaction itself was not delivered.
        ("T90003", "fact", "quarantine", 14.85, 0.0),
        ("T90008", "absent", "quarantine", 0.0, 0.0),
    ]


def test_purchases_before_a_delivered_termination(spark):
    history = [
        ("E1", "active", dt.datetime(2024, 1, 25, 6), "a", 2),
        ("E1", "terminated", dt.datetime(2024, 1, 25, 14), "b", 2),
        ("E2", "terminated", dt.datetime(2024, 1, 25, 6), "a", 3),
        ("E2", "active", dt.datetime(2024, 1, 25, 14), "b", 3),
    ]
    history = spark.createDataFrame(history, "employee_id string, status string, changed_at timestamp, file_name string, line_number long")
    reason = "terminated_employee"
    rows = [
        ("early", "E1", 1.0, dt.datetime(2024, 1, 25, 13, 59), reason),
        ("same moment", "E1", 2.0, dt.datetime(2024, 1, 25, 14), reason),
        ("no time", "E1", 3.0, None, reason),
        ("other reason", "E1", 4.0, dt.datetime(2024, 1, 1), "negative_amount"),
        ("back again", "E2", 5.0, dt.datetime(2024, 1, 1), reason),
        ("from the start", "E3", 6.0, dt.datetime(2024, 1, 1), reason),
    ]
    rows = spark.createDataFrame(rows * 2, "transaction_id string, employee_id string, amount double, transaction_timestamp timestamp_ntz, rejection_reason string")
    found = dl.purchases_before_termination(rows, history).collect()
    assert [r["transaction_id"] for r in found] == ["early", "early"]


def test_schedule_shows_gaps(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    files = {
        "landing/employees/employees_20240125T0559Z_src001.csv": [EMP],
        "landing/transactions/transactions_20240125T1430Z_src001.csv": [TX, "T1,,,,,,", "short", ""],
        "landing/transactions/transactions_20240125T1400Z_src002.csv": [TX, "T2,,,,,,"],
    }
    found = {(r["kind"], r["scheduled_at"].strftime("%d %H")): tuple(r)[2:] for r in dl.delivery_schedule(lines_of(spark, files)).collect()}
    none = (0, 0, 0, True)
    assert found == {(kind, slot): none for kind in dl.DELIVERY_KEYS for slot in ("24 22", "25 06", "25 14")} | {
        ("employees", "24 22"): (1, 0, 0, False),
        ("transactions", "25 14"): (2, 2, 2, False),
    }
