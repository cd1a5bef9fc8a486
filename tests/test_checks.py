"""Schema checks, declared tests, profiles and invariants, each seen passing and failing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from perkline.operators.profile import profile_columns, profile_table
from perkline.plans import models as m
from perkline.plans import quality as q
from perkline.schemas import RAW_CONTRACTS
from tests import builders


def schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, D = T.StringType(), T.DoubleType()


def test_raw_schema_gate_on_a_drifted_table(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, _, tx, _ = builders.golden(spark)
    drifted = tx.drop("category").withColumn("amount", F.col("amount").cast("string")).withColumn("note", F.lit("x"))
    rows = {r.check_name: r for r in q.raw_schema_gate(spark, {"benefit_transactions": drifted}).collect()}
    assert rows["check_schema"].missing_columns == ["category"]
    assert rows["check_schema"].mismatched_columns == ["amount"] and not rows["check_schema"].passed
    assert rows["check_extra_columns"].extra_columns == ["note"] and rows["check_extra_columns"].severity == "warn"
    ok = q.raw_schema_gate(spark, {"benefit_transactions": tx}).collect()
    assert all(r.passed for r in ok)
    assert set(RAW_CONTRACTS) == {"employees", "benefit_accounts", "benefit_transactions"}


def test_profiles_round_half_up_and_handle_empty_tables(spark):
    rows = [(None,)] * 57 + [("v",)] * 143
    df = spark.createDataFrame(rows, "c string")
    assert profile_columns(df, "t").collect()[0].null_rate == 0.285
    empty = spark.createDataFrame([], "c string, d double")
    assert profile_columns(empty, "t").collect()[0].null_rate == 0.0
    t = profile_table(empty, "t").collect()[0]
    assert (t.row_count, t.column_count, t.null_cells, t.quality_score) == (0, 2, 0, 1.0)


def test_golden_passes_staged_and_model_tests(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    emp, acc, tx, maps = builders.golden(spark)
    mo = m.build_models(emp, acc, tx, maps.dropDuplicates())
    staged = q.validate_staged_tables(q.staged_tables(mo)).collect()
    assert len(staged) == 24 and all(r.passed for r in staged)
    modelled = q.validate_model_tables(q.model_tables(mo)).collect()
    assert all(r.passed for r in modelled), [r for r in modelled if not r.passed]
    inv = {r.invariant: r.failures for r in q.run_invariants(tx, mo).collect()}
    assert all(v == 0 for v in inv.values()), inv


def test_invariants_catch_faults(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    emp, acc, tx, maps = builders.golden(spark)
    repeated = tx.unionByName(tx.where("transaction_id = 'T90001'"))
    zero = repeated.withColumn("amount", F.when(F.col("transaction_id") == "T90002", 0.0).otherwise(F.col("amount")))
    future = emp.withColumn(
        "hire_date", F.when(F.col("employee_id") == "E002", F.lit(dt.date(2030, 1, 1))).otherwise(F.col("hire_date"))
    )
    mo = m.build_models(future, acc, zero, maps, mask=False)
    inv = {r.invariant: r.failures for r in q.run_invariants(zero, mo).collect()}
    assert inv["grain_fact"] == 1
    assert inv["fact_amount_positive"] == 1
    assert inv["tenure_non_negative"] == 1
    assert inv["email_masked"] == 4
    staged = {(r.table_name, r.check_name, r.column_name): r.failures for r in q.validate_staged_tables(q.staged_tables(mo)).collect()}
    assert staged[("stg_transactions", "unique", "transaction_id")] == 1
