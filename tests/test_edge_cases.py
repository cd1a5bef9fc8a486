"""Rules, joins and sorts on rows that the sample data never exercises."""

from __future__ import annotations

import datetime as dt

from perkline.plans import models as m
from perkline.plans import reports as r
from tests import builders
from tests.builders import ts

EMP = [
    ("E1", "A", "One", "a@x", dt.date(2020, 1, 1), "active"),
    ("E2", "B", "Two", "b@x", dt.date(2020, 1, 1), " Terminated "),
    ("E3", "C", "Three", "c@x", dt.date(2020, 1, 1), None),
]
ACC = [
    ("A1", "E1", "wellness", "Move", 100, 1.0),
    ("A2", "E2", "meals", "Food", 100, 1.0),
    ("A3", None, "wellness", "Move", 100, 1.0),
    ("A4", "E3", "wfh", "Home", 100, 1.0),
]


def build(spark, tx_rows, maps=None):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return m.build_models(
        builders.employees(spark, EMP),
        builders.accounts(spark, ACC),
        builders.transactions(spark, tx_rows),
        builders.mappings(spark, maps),
    )


def reasons(mo):
    return {x.transaction_id: x.rejection_reason for x in mo.quarantine.collect()}


def test_rule_precedence_and_nulls(spark):
    t = ts("2024-01-01T00:00:00")
    mo = build(
        spark,
        [
            ("X1", "EZ", "A1", "m", 5.0, t, "gym"),  # unknown employee
            ("X2", "E1", "AZ", "m", 5.0, t, "gym"),  # unknown account
            ("X3", "EZ", "AZ", "m", 5.0, t, "gym"),  # both unknown
            ("X4", "E2", "A2", "m", -5.0, t, "food"),  # negative from a terminated employee
            ("X5", "E3", "A4", "m", 5.0, t, "office_supplies"),  # known employee with NULL status
            ("X6", "E1", "A3", "m", 5.0, t, "gym"),  # account with NULL owner
            ("X7", "E1", "A1", "m", 0.0, t, "gym"),  # zero amount
            ("X8", "E1", "A1", "m", None, t, "food"),  # NULL amount, wrong category
            ("X9", "E1", "A1", "m", 5.0, t, None),  # NULL category
        ],
    )
    assert reasons(mo) == {
        "X1": "invalid_employee_id",
        "X2": "invalid_benefit_account_id",
        "X3": "invalid_employee_id",
        "X4": "negative_amount",
        "X5": "invalid_employee_id",
    }
    flags = {x.transaction_id: x.dq_flags for x in mo.fact.collect()}
    assert flags == {"X6": [], "X7": [], "X8": ["category_mismatch"], "X9": ["category_mismatch"]}


def test_repeated_lookup_pair_adds_no_rows(spark):
    t = ts("2024-01-01T00:00:00")
    mo = build(spark, [("F1", "E1", "A1", "m", 5.0, t, "gym")], maps=builders.MAPPINGS + [("wellness", "gym")])
    assert mo.fact.count() == 1


def test_one_id_on_good_and_rejected_rows_leaves_the_fact(spark):
    t = ts("2024-01-01T00:00:00")
    mo = build(spark, [("D1", "E1", "A1", "m", 5.0, t, "gym"), ("D1", "E1", "A1", "m", -5.0, t, "gym")])
    assert mo.fact.count() == 0
    assert mo.quarantine.count() == 1
    split = m.split_transactions(mo.enriched, mo.lookup)
    assert sorted(x.outcome for x in split.collect()) == ["excluded", "quarantine"]


def test_null_rejected_id_empties_the_fact(spark):
    t = ts("2024-01-01T00:00:00")
    mo = build(spark, [("G1", "E1", "A1", "m", 5.0, t, "gym"), (None, "E1", "A1", "m", -1.0, t, "gym")])
    assert mo.fact.count() == 0
    split = m.split_transactions(mo.enriched, mo.lookup)
    assert sorted(x.outcome for x in split.collect()) == ["excluded", "quarantine"]


def test_null_id_survives_only_without_rejections(spark):
    t = ts("2024-01-01T00:00:00")
    mo = build(spark, [(None, "E1", "A1", "m", 5.0, t, "gym")])
    assert mo.fact.count() == 1


def test_merchant_tie_break_and_counts(spark):
    t = ts("2024-01-01T00:00:00")
    rows = [
        (f"M{i}", "E1", "A1", "Shop", 1.0, t, cat)
        for i, cat in enumerate(["gym", "gym", "food", "food", "fitness", None, None])
    ]
    mo = build(spark, rows)
    top = mo.dim_merchants.collect()[0]
    assert (top.primary_category, top.transaction_count) == ("food", 2)


def test_two_programs_of_one_type_each_show_full_spend(spark):
    t = ts("2024-01-01T00:00:00")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    acc = ACC + [("A5", "E1", "wellness", "Stretch", 50, 1.0)]
    mo = m.build_models(
        builders.employees(spark, EMP),
        builders.accounts(spark, acc),
        builders.transactions(spark, [("P1", "E1", "A1", "m", 10.0, t, "gym")]),
        builders.mappings(spark),
    )
    util = {x.program_name: x.total_spend for x in r.program_utilization(mo.dim_benefit_programs, mo.fact).collect()}
    assert util["Move"] == 10.0 and util["Stretch"] == 10.0
    order = [x.program_name for x in r.program_utilization(mo.dim_benefit_programs, mo.fact).collect()]
    assert order == sorted(order)


def test_offset_timestamp_and_future_hire(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tx = spark.createDataFrame(
        [("O1", "E1", "A1", "m", 1.0, "2020-01-01T10:00:00+02:00", "gym")],
        "transaction_id string, employee_id string, benefit_account_id string, merchant string, "
        "amount double, timestamp string, category string",
    ).selectExpr("transaction_id", "employee_id", "benefit_account_id", "merchant", "amount",
                 "cast(timestamp as timestamp) as timestamp", "category")
    emp = builders.employees(spark, [("E9", "F", "L", "f@x", dt.date(2024, 3, 1), "active")])
    mo = m.build_models(emp, builders.accounts(spark, ACC), tx, builders.mappings(spark))
    assert mo.stg_transactions.collect()[0].transaction_timestamp == dt.datetime(2020, 1, 1, 8, 0)
    assert mo.dim_employees.collect()[0].tenure_days == -29


def test_empty_tables(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    mo = build(spark, [])
    split = m.split_transactions(mo.enriched, mo.lookup)
    kpis = r.quality_kpis(split).collect()[0]
    assert (kpis.clean_count, kpis.quarantine_count, kpis.clean_rate) == (0, 0, None)
    assert r.overview_kpis(mo.fact, mo.dim_employees, mo.dim_benefit_programs).collect()[0].total_spend is None
