"""The golden scenario: four employees, five accounts, seven transactions."""

from __future__ import annotations

import pytest

from perkline.operators.profile import profile_columns, profile_table
from perkline.plans import models as m
from perkline.plans import quality as q
from perkline.plans import reports as r
from tests import builders


@pytest.fixture(scope="module")
def golden(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    emp, acc, tx, maps = builders.golden(spark)
    return emp, acc, tx, m.build_models(emp, acc, tx, maps)


def test_split_counts_and_reasons(golden):
    *_, mo = golden
    assert mo.fact.count() == 4
    reasons = {row.transaction_id: row.rejection_reason for row in mo.quarantine.collect()}
    assert reasons == {
        "T90005": "cross_employee_account_usage",
        "T90006": "terminated_employee",
        "T90007": "negative_amount",
    }
    assert mo.fact.where("size(dq_flags) > 0").count() == 0


def test_dashboard_numbers(golden):
    *_, mo = golden
    split = m.split_transactions(mo.enriched, mo.lookup)
    kpis = r.quality_kpis(split).collect()[0]
    assert (kpis.clean_count, kpis.quarantine_count, kpis.clean_rate, kpis.flagged_records) == (4, 3, 57.1, 0)
    overview = r.overview_kpis(mo.fact, mo.dim_employees, mo.dim_benefit_programs).collect()[0]
    assert overview.total_spend == 219.83
    assert overview.active_employees == 3
    assert overview.active_programs == 4
    by_type = [tuple(x) for x in r.spending_by_type(mo.fact).collect()]
    assert by_type == [("wfh", 89.99, 1), ("learning", 79.99, 1), ("wellness", 35.0, 1), ("meals", 14.85, 1)]
    util = r.program_utilization(mo.dim_benefit_programs, mo.fact).collect()
    assert sorted(x.total_spend for x in util) == [14.85, 35.0, 79.99, 89.99]


def test_employee_views(golden):
    *_, mo = golden
    spend = [(x.employee_id, x.total_spend, x.transaction_count) for x in r.employee_spending(mo.dim_employees, mo.fact).collect()]
    assert spend == [("E001", 124.99, 2), ("E003", 79.99, 1), ("E002", 14.85, 1), ("E004", 0.0, 0)]
    wk = r.workforce_kpis(mo.dim_employees).collect()[0]
    assert (wk.active_count, wk.terminated_count, wk.avg_tenure) == (3, 1, 801.0)
    tenure = [(x.employee_id, x.tenure_days) for x in r.tenure_report(mo.dim_employees).collect()]
    assert tenure == [("E002", 1186), ("E001", 1053), ("E003", 571), ("E004", 392)]


def test_dimensions(golden):
    *_, mo = golden
    assert mo.dim_benefit_programs.count() == 4
    merchants = mo.dim_merchants.collect()
    assert len(merchants) == 7 and all(x.transaction_count == 1 for x in merchants)


def test_profiles_and_warnings(golden):
    emp, acc, tx, mo = golden
    cols = profile_columns(emp, "employees").collect()
    assert all(x.null_rate == 0.0 for x in cols) and len(cols) == 6
    assert profile_table(tx, "benefit_transactions").collect()[0].quality_score == 1.0
    warnings = {(x.check_name, x.reason): x.record_count for x in q.quality_warnings(m.split_transactions(mo.enriched, mo.lookup)).collect()}
    assert warnings[("quarantine_records", None)] == 3
    assert warnings[("dq_flags", None)] == 0


def test_sorts_are_asserted(golden):
    *_, mo = golden
    detail = [x.transaction_id for x in r.quarantine_detail(mo.quarantine).collect()]
    assert detail == sorted(detail)
    by_reason = [x.record_count for x in r.quarantine_by_reason(mo.quarantine).collect()]
    assert by_reason == sorted(by_reason, reverse=True)
