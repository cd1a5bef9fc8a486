"""A spender with half of all rows is split over several tasks."""

from __future__ import annotations

import pytest

from perkline.plans import models, reports, staging
from perkline.session import split_hot_keys

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def shuffled_joins(spark):
    before = {key: spark.conf.get(key) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_hot_spender_is_split(spark, shuffled_joins):
    split_hot_keys(spark)
    rows = spark.range(0, 80_000, numPartitions=8)
    transactions = rows.selectExpr(
        "concat('T', id) as transaction_id", "if(id % 2 = 0, 'E0', concat('E', id)) as employee_id", "concat('A', id) as benefit_account_id",
        "'Shop' as merchant", "pmod(hash(id), 1000000) / 100D as amount", "timestamp'2024-01-05 10:00:00' as timestamp", "'gym' as category",
    )
    employees = rows.selectExpr(
        "concat('E', id) as employee_id", "'A' as first_name", "'B' as last_name", "'a@x.example' as email",
        "date'2020-01-01' as hire_date", "'active' as status",
    )
    accounts = rows.selectExpr(
        "concat('A', id) as benefit_account_id", "concat('E', id) as employee_id", "'wellness' as benefit_type",
        "'Move' as program_name", "100L as monthly_allowance", "5.0D as current_balance",
    )
    enriched = models.enrich_transactions(
        staging.stage_transactions(transactions), staging.stage_benefit_accounts(accounts), staging.stage_employees(employees)
    )
    spend = reports.employee_monthly_spend(enriched)
    totals = {r["employee_id"]: r["transaction_count"] for r in spend.collect()}
    assert totals["E0"] == 40_000 and len(totals) == 40_001
    assert "skew=true" in spend._jdf.queryExecution().executedPlan().toString()
