"""Physical plans: no Python UDFs, pruned scans, partial aggregation, pre-shuffle limits."""

from __future__ import annotations

import pytest

from perkline import jobs

BATCH_QUERIES = [
    "fact_transactions",
    "quarantine_transactions",
    "dim_merchants",
    "spending_by_type",
    "employee_spending",
    "program_utilization",
    "quality_kpis",
    "account_monthly_spend_vs_allowance",
    "duplicate_transaction_ids",
    "validate_staged_tables",
    "validate_model_tables",
    "cleaning_changes_audit",
    "ingest_feed_transactions",
    "feed_schema_drift",
    "merge_transaction_deliveries",
    "approx_amount_quantiles_by_category",
    "transaction_anomaly_scores",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plans(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, node


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.spending_by_type(spark, small_dir))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "transaction_id" in line]
    assert scans, text
    for line in scans:
        columns = line.split("[", 1)[1].split("]", 1)[0]
        assert "merchant" not in columns and "timestamp" not in columns, line


def test_merchant_dimension_aggregates_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.dim_merchants(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in text
    assert "partial_min" in text
    assert "Window" not in text


def test_invariants_count_stored_rows(spark, small_dir):
    # The left joins that enrich and flag transactions are done by then.
    assert "LeftOuter" not in plan_text(jobs.run_invariants(spark, small_dir))


def test_sampling_limits_each_task_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.sample_quarantine_for_review(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text
