"""Merges and the list of orphan accounts under restarts, late files and copies."""

from __future__ import annotations

import pytest

from perkline.plans import audits, staging
from perkline.plans import deliveries as dl
from perkline.streaming import feed as sfeed
from tests import builders
from tests.test_delivery_load import ACC, EMP, lines_of

# Made up for the tests: accounts that lose and find their owners.
OWNERS = {
    "landing/benefit_accounts/benefit_accounts_20240125T2200Z_src001.csv": [
        ACC,
        "BA1001,E777,wellness,Move Well,100,1",
        "BA1002,,wfh,Home Office,150,1",
        "BA2000,e001,wfh,Home Office,150,1",
    ],
    "landing/employees/employees_20240126T0600Z_src001.csv": [EMP, "E777,Eve,Adler,eve@corp.example,2021-01-01,active"],
    "landing/benefit_accounts/benefit_accounts_20240126T0600Z_src001.csv": [ACC, "BA1002, E001 ,wfh,Home Office,150,1"],
}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def staged(spark):
    employees, accounts, transactions, _ = builders.golden(spark)
    return staging.stage_employees(employees), staging.stage_benefit_accounts(accounts), staging.stage_transactions(transactions)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 0, 0, 2]])
def test_orphans_equal_those_of_the_merged_tables(spark, tmp_path, order):
    employees, accounts, _ = staged(spark)
    worker = sfeed.OrphanAccountsStream(str(tmp_path))
    worker.initialize(employees, accounts.unionByName(accounts.where("benefit_account_id = 'BA1003'")))
    files = list(OWNERS.items())
    for epoch, i in enumerate(order):
        worker.process(lines_of(spark, dict([files[i]])), epoch)
    lines = lines_of(spark, OWNERS)
    merged = audits.orphan_accounts(dl.merge_account_deliveries(accounts, lines), dl.merge_employee_deliveries(employees, lines))
    found = rows_of(sfeed.read_orphan_accounts(spark, str(tmp_path)))
    assert found == rows_of(merged) == [("BA2000", "e001", "unknown_owner")]
