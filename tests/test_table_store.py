"""A change of several tables takes effect whole or not at all."""

from __future__ import annotations

import pytest

from perkline.plans.refresh import run_refresh, stored_table
from perkline.sources.tables import RawTables
from tests import builders


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_a_refresh_that_stops_leaves_all_earlier_tables(spark, tmp_path, monkeypatch):
    employees, accounts, transactions, mappings = builders.golden(spark)
    run_refresh(spark, RawTables(employees, accounts, transactions, mappings), str(tmp_path))

    def stop(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr("perkline.plans.models.dim_merchants", stop)
    with pytest.raises(RuntimeError, match="lost"):
        run_refresh(spark, RawTables(employees.limit(0), accounts, transactions.limit(0), mappings), str(tmp_path), block=False)
    assert stored_table(spark, str(tmp_path), "bronze", "stg_transactions").count() == 7
    assert stored_table(spark, str(tmp_path), "gold", "dim_employees").count() == 4


def test_drifted_loads_get_through_when_nothing_blocks(spark, tmp_path):
    employees, accounts, transactions, mappings = builders.golden(spark)
    # Made up for the test: amounts as text, one of them no number, and no category column.
    amount = "case transaction_id when 'T90001' then 'n/a' else cast(amount as string) end as amount"
    drifted = transactions.drop("category").selectExpr("* except (amount)", amount)
    status = run_refresh(spark, RawTables(employees, accounts, drifted, mappings), str(tmp_path), block=False)
    assert {r["status"] for r in status.collect()} == {"written"}
    fact = {r["transaction_id"]: r for r in stored_table(spark, str(tmp_path), "gold", "fact_transactions").collect()}
    assert sorted(fact) == ["T90001", "T90002", "T90003", "T90004"]
    assert fact["T90001"]["amount"] is None and fact["T90002"]["amount"] == 89.99
    assert all(r["category"] is None and r["dq_flags"] == ["category_mismatch"] for r in fact.values())
