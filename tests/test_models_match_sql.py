"""Staging, audits and deliveries agree with their equivalent SQL on the stored tables."""

from __future__ import annotations

import pytest

from perkline import jobs
from perkline.plans import audits, deliveries, quality, staging
from perkline.sources import feed
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stage_employees, staging.STAGE_EMPLOYEES_SQL),
    (jobs.stage_benefit_accounts, staging.STAGE_BENEFIT_ACCOUNTS_SQL),
    (jobs.stage_transactions, staging.STAGE_TRANSACTIONS_SQL),
    (jobs.load_category_mappings, staging.CATEGORY_LOOKUP_SQL),
    (jobs.duplicate_transaction_ids, audits.DUPLICATE_TRANSACTION_IDS_SQL),
    (jobs.employee_conflicts, audits.EMPLOYEE_CONFLICTS_SQL),
    (jobs.orphan_accounts, audits.ORPHAN_ACCOUNTS_SQL),
    (jobs.unknown_codes, audits.UNKNOWN_CODES_SQL),
    (jobs.program_allowance_conflicts, audits.PROGRAM_ALLOWANCE_CONFLICTS_SQL),
    (jobs.merchant_name_variants, audits.MERCHANT_NAME_VARIANTS_SQL),
    (jobs.cleaning_changes_audit, audits.CLEANING_CHANGES_AUDIT_SQL),
    (jobs.raw_column_profile, quality.RAW_COLUMN_PROFILE_SQL),
    (jobs.raw_table_profile, quality.RAW_TABLE_PROFILE_SQL),
    (jobs.validate_staged_tables, quality.VALIDATE_STAGED_TABLES_SQL),
    (jobs.ingest_feed_transactions, feed.INGEST_FEED_TRANSACTIONS_SQL),
    (jobs.ingest_feed_employees, feed.INGEST_FEED_EMPLOYEES_SQL),
    (jobs.ingest_feed_accounts, feed.INGEST_FEED_ACCOUNTS_SQL),
    (jobs.feed_bad_lines, feed.FEED_BAD_LINES_SQL),
    (jobs.feed_schema_drift, feed.FEED_SCHEMA_DRIFT_SQL),
    (jobs.merge_transaction_deliveries, deliveries.MERGE_TRANSACTION_DELIVERIES_SQL),
    (jobs.merge_employee_deliveries, deliveries.MERGE_EMPLOYEE_DELIVERIES_SQL),
    (jobs.merge_account_deliveries, deliveries.MERGE_ACCOUNT_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
