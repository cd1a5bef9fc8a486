"""The full refresh: gating, blocking, replacing whole and rerunning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from perkline.plans import models as m
from perkline.plans.refresh import run_refresh, stored_table
from perkline.sources.tables import RawTables
from tests import builders


def raw_tables(spark, tx=None, emp=None):
    e, a, t, maps = builders.golden(spark)
    return RawTables(emp if emp is not None else e, a, tx if tx is not None else t, maps.dropDuplicates())


def statuses(df):
    return [(r.layer, r.table_name, r.status, r.row_count) for r in df.collect()]


def test_clean_run_writes_every_target_and_reruns_identically(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = tempfile.mkdtemp(prefix="refresh-")
    first = statuses(run_refresh(spark, raw_tables(spark), root))
    assert [s[:2] for s in first] == [
        ("raw", "employees"),
        ("raw", "benefit_accounts"),
        ("raw", "transactions"),
        ("bronze", "category_benefit_mappings"),
        ("bronze", "stg_employees"),
        ("bronze", "stg_benefit_accounts"),
        ("bronze", "stg_transactions"),
        ("silver", "int_transactions_enriched"),
        ("silver", "quarantine_transactions"),
        ("gold", "fact_transactions"),
        ("gold", "dim_employees"),
        ("gold", "dim_benefit_programs"),
        ("gold", "dim_merchants"),
    ]
    assert all(s[2] == "written" for s in first)
    assert dict(((s[0], s[1]), s[3]) for s in first)[("gold", "fact_transactions")] == 4
    fact_before = sorted(map(tuple, stored_table(spark, root, "gold", "fact_transactions").collect()), key=repr)
    second = statuses(run_refresh(spark, raw_tables(spark), root))
    assert second == first
    fact_after = sorted(map(tuple, stored_table(spark, root, "gold", "fact_transactions").collect()), key=repr)
    assert fact_after == fact_before
    assert stored_table(spark, root, "raw", "transactions__table_profile").count() == 1


def test_failed_gate_and_failed_tests_skip_downstream(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = tempfile.mkdtemp(prefix="refresh-")
    run_refresh(spark, raw_tables(spark), root)
    _, _, tx, _ = builders.golden(spark)
    drifted = tx.drop("category")
    got = {(s[0], s[1]): s[2] for s in statuses(run_refresh(spark, raw_tables(spark, tx=drifted), root))}
    assert got[("raw", "transactions")] == "written"
    assert got[("bronze", "stg_transactions")] == "skipped"
    assert got[("gold", "fact_transactions")] == "skipped"
    assert got[("gold", "dim_employees")] == "written"
    # the skipped fact keeps the rows of the earlier run
    assert stored_table(spark, root, "gold", "fact_transactions").count() == 4
    emp, *_ = builders.golden(spark)
    unnamed = emp.withColumn("first_name", F.lit(None).cast("string"))
    got = {(s[0], s[1]): s[2] for s in statuses(run_refresh(spark, raw_tables(spark, emp=unnamed), root))}
    assert got[("bronze", "stg_employees")] == "written"
    assert got[("silver", "int_transactions_enriched")] == "skipped"
    assert got[("gold", "dim_employees")] == "skipped"
    assert got[("gold", "dim_benefit_programs")] == "written"
    unblocked = statuses(run_refresh(spark, raw_tables(spark, emp=unnamed), root, block=False))
    assert all(s[2] == "written" for s in unblocked)


def test_refresh_skips_what_a_retyped_load_feeds(spark, small_dir):
    import os

    from perkline import jobs

    folder = tempfile.mkdtemp(prefix="drifted-")
    # write instants as UTC-adjusted microseconds, as the stored tables are, not as INT96
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    for name in ("employees", "benefit_accounts", "benefit_transactions", "feed_lines", "category_benefit_mappings"):
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "benefit_accounts":
            df = df.withColumn("monthly_allowance", df["monthly_allowance"].cast("double"))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    status = jobs.benefits_refresh(spark, folder)
    got = {(r.layer, r.table_name): r.status for r in status.collect()}
    assert got[("bronze", "stg_benefit_accounts")] == "skipped"
    assert got[("gold", "dim_benefit_programs")] == "skipped"
    assert got[("silver", "int_transactions_enriched")] == "skipped"


def test_stored_list_of_ids_with_both_outcomes_gives_the_same_fact(spark):
    emp, acc, _, maps = builders.golden(spark)
    day = builders.ts("2024-01-05T10:00:00")
    accepted = ("T1", "E001", "BA1001", "Gym One", 35.0, day, "gym")
    both = [("T2", *accepted[1:]), ("T2", "E001", "BA1001", "Gym One", -5.0, day, "gym")]
    no_id = (None, *accepted[1:])
    rejected_without_id = (None, "E001", "BA1001", "Gym One", -5.0, day, "gym")
    for rows, kept in (([accepted, *both, no_id], 1), ([accepted, no_id], 2), ([accepted, *both, rejected_without_id], 0)):
        mo = m.build_models(emp, acc, builders.transactions(spark, rows), maps)
        excluded = m.excluded_ids(mo.enriched, mo.quarantine)
        assert [r.transaction_id for r in excluded.collect()] == (["T2"] if both[0] in rows else [])
        fact = m.fact_transactions(mo.enriched, mo.quarantine, mo.lookup, excluded)
        assert fact.count() == kept and sorted(map(str, fact.collect())) == sorted(map(str, mo.fact.collect()))
