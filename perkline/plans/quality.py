"""Quality layer: load profiles, schema gate, declared tests, warnings and invariants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions import concat_fields, has_flags, rounded_ratio
from perkline.operators.checks import DeclaredTest, check_schema, run_tests
from perkline.operators.profile import profile_columns, profile_table
from perkline.plans import staging
from perkline.plans.models import Models
from perkline.schemas import BENEFIT_TYPES, EMAIL_MASK, EMPLOYEE_STATUSES, RAW_CONTRACTS, REJECTION_REASONS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw column: type, rows, nulls and null rate; one pass per table."""
    return _union([profile_columns(df, name) for name, df in raw.items()])


def raw_table_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, columns, null cells and quality score; one pass per table."""
    return _union([profile_table(df, name) for name, df in raw.items()])


def raw_schema_gate(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Blocking schema check and extra-column warning for each raw table."""
    return check_schema(spark, raw, {name: RAW_CONTRACTS[name] for name in raw})


def _not_null(table: str, *columns: str) -> list[DeclaredTest]:
    return [DeclaredTest(table, "not_null", c) for c in columns]


# Declared tests on the staged tables and the category seed.
STAGED_TESTS: list[DeclaredTest] = [
    *_not_null("stg_employees", "employee_id", "first_name", "last_name", "hire_date", "status"),
    DeclaredTest("stg_employees", "unique", "employee_id"),
    DeclaredTest("stg_employees", "accepted_values", "status", values=EMPLOYEE_STATUSES),
    *_not_null(
        "stg_benefit_accounts", "benefit_account_id", "employee_id", "benefit_type", "monthly_allowance", "current_balance"
    ),
    DeclaredTest("stg_benefit_accounts", "unique", "benefit_account_id"),
    DeclaredTest("stg_benefit_accounts", "accepted_values", "benefit_type", values=BENEFIT_TYPES),
    DeclaredTest("stg_benefit_accounts", "relationships", "employee_id", parent=("stg_employees", "employee_id")),
    *_not_null(
        "stg_transactions",
        "transaction_id",
        "employee_id",
        "benefit_account_id",
        "amount",
        "transaction_timestamp",
        "category",
    ),
    DeclaredTest("stg_transactions", "unique", "transaction_id"),
    *_not_null("category_benefit_mappings", "benefit_type", "valid_category"),
]

PROGRAM_KEY = "benefit_type || '|' || program_name"

# Declared tests on the enriched, quarantine, fact and dimension tables.
MODEL_TESTS: list[DeclaredTest] = [
    *_not_null(
        "enrich_transactions", "transaction_id", "employee_id", "benefit_account_id", "amount", "transaction_timestamp"
    ),
    DeclaredTest("enrich_transactions", "unique", "transaction_id"),
    *_not_null("quarantine_transactions", "transaction_id", "rejection_reason"),
    DeclaredTest("quarantine_transactions", "unique", "transaction_id"),
    DeclaredTest("quarantine_transactions", "accepted_values", "rejection_reason", values=REJECTION_REASONS),
    *_not_null("fact_transactions", "transaction_id", "employee_id", "benefit_account_id", "amount"),
    DeclaredTest("fact_transactions", "unique", "transaction_id"),
    *_not_null("dim_employees", "employee_id", "hire_date", "status", "tenure_days"),
    DeclaredTest("dim_employees", "unique", "employee_id"),
    DeclaredTest("dim_employees", "accepted_values", "status", values=EMPLOYEE_STATUSES),
    *_not_null("dim_benefit_programs", "benefit_type", "program_name", "monthly_allowance"),
    DeclaredTest(
        "dim_benefit_programs",
        "unique",
        PROGRAM_KEY,
        expr=lambda: concat_fields("|", "benefit_type", "program_name"),
    ),
    *_not_null("dim_merchants", "merchant", "primary_category", "transaction_count"),
    DeclaredTest("dim_merchants", "unique", "merchant"),
]


def staged_tables(models: Models) -> dict[str, DataFrame]:
    return {
        "stg_employees": models.stg_employees,
        "stg_benefit_accounts": models.stg_benefit_accounts,
        "stg_transactions": models.stg_transactions,
        "category_benefit_mappings": models.category_mappings,
    }


def model_tables(models: Models) -> dict[str, DataFrame]:
    return {
        "enrich_transactions": models.enriched,
        "quarantine_transactions": models.quarantine,
        "fact_transactions": models.fact,
        "dim_employees": models.dim_employees,
        "dim_benefit_programs": models.dim_benefit_programs,
        "dim_merchants": models.dim_merchants,
    }


def validate_staged_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The staged tables' declared tests, one result row per test."""
    return run_tests(tables, STAGED_TESTS)


def validate_model_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The model tables' declared tests, one result row per test."""
    return run_tests(tables, MODEL_TESTS)


def quality_warnings(split: DataFrame) -> DataFrame:
    """Warnings: quarantined rows in total and per reason, and flagged accepted rows.

    The split is aggregated once into a handful of (outcome, reason, flagged)
    counts; the warning rows are derived from that small result.
    """
    counts = split.groupBy(
        "outcome",
        "rejection_reason",
        (F.col("outcome") == "fact") & has_flags("dq_flags"),
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.toDF("outcome", "rejection_reason", "flagged", "n")
    quarantined = counts.where(F.col("outcome") == "quarantine")
    total = quarantined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("record_count")).select(
        F.lit("quarantine_records").alias("check_name"), F.lit(None).cast("string").alias("reason"), "record_count"
    )
    per_reason = quarantined.groupBy("rejection_reason").agg(F.sum("n").cast("long").alias("record_count")).select(
        F.lit("quarantine_records").alias("check_name"), F.col("rejection_reason").alias("reason"), "record_count"
    )
    flags = counts.agg(
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("n"))), F.lit(0)).cast("long").alias("record_count")
    ).select(F.lit("dq_flags").alias("check_name"), F.lit(None).cast("string").alias("reason"), "record_count")
    rows = total.unionByName(per_reason).unionByName(flags)
    return rows.select(
        "check_name",
        "reason",
        "record_count",
        F.lit("warn").alias("severity"),
        (F.col("record_count") == 0).alias("passed"),
    )


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def run_invariants(raw_transactions: DataFrame, models: Models) -> DataFrame:
    """Structural invariants of one run, one row per invariant with its failure count.

    Each table is aggregated once; the invariants are computed from those counts
    as scalar subqueries of a one-row frame.
    """
    spark = raw_transactions.sparkSession
    fact = models.fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount") <= 0).cast("long").alias("non_positive"),
        F.count_distinct("transaction_id").alias("keys"),
    )
    dim_emp = models.dim_employees.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tenure_days") < 0).cast("long").alias("negative"),
        F.count_if(F.col("email").isNotNull() & ~F.col("email").startswith(EMAIL_MASK)).cast("long").alias("unmasked"),
        F.count_distinct("employee_id").alias("keys"),
    )
    programs = models.dim_benefit_programs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(concat_fields("|", "benefit_type", "program_name")).alias("keys"),
    )
    merchants = models.dim_merchants.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("merchant").alias("keys"),
    )
    fact_ids = models.fact.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    quarantine_ids = models.quarantine.select("transaction_id").distinct()
    both = fact_ids.join(quarantine_ids, on="transaction_id", how="left_semi").agg(F.count(F.lit(1)).alias("v"))

    def one(df: DataFrame):
        """The single row of an aggregate as a struct-valued scalar subquery."""
        return df.select(F.struct(*df.columns).alias("s")).scalar()

    raw_n = one(_rows(raw_transactions)).getField("v")
    stg_tx_n = one(_rows(models.stg_transactions)).getField("v")
    enriched_n = one(_rows(models.enriched)).getField("v")
    quarantine_n = one(_rows(models.quarantine)).getField("v")
    stg_emp_n = one(_rows(models.stg_employees)).getField("v")
    f, d, p, m = one(fact), one(dim_emp), one(programs), one(merchants)
    fact_n = f.getField("rows")
    dim_n = d.getField("rows")
    invariants = [
        ("raw_to_staged_transactions", F.abs(raw_n - stg_tx_n)),
        ("staged_to_enriched", F.abs(stg_tx_n - enriched_n)),
        ("staged_to_dim_employees", F.abs(stg_emp_n - dim_n)),
        ("split_complete", F.abs(enriched_n - (fact_n + quarantine_n))),
        ("split_disjoint", one(both).getField("v")),
        ("fact_amount_positive", f.getField("non_positive")),
        ("tenure_non_negative", d.getField("negative")),
        ("email_masked", d.getField("unmasked")),
        ("grain_fact", fact_n - f.getField("keys")),
        ("grain_dim_employees", dim_n - d.getField("keys")),
        ("grain_dim_programs", p.getField("rows") - p.getField("keys")),
        ("grain_dim_merchants", m.getField("rows") - m.getField("keys")),
        ("not_empty_fact", F.when(fact_n == 0, F.lit(1)).otherwise(F.lit(0))),
        ("not_empty_dim_employees", F.when(dim_n == 0, F.lit(1)).otherwise(F.lit(0))),
    ]
    entries = [F.struct(F.lit(name).alias("invariant"), expr.cast("long").alias("failures")) for name, expr in invariants]
    rows = spark.range(1).select(F.inline(F.array(*entries)))
    return rows.select("invariant", "failures", (F.col("failures") == 0).alias("passed"))


def data_quality_scorecard(raw: dict[str, DataFrame], staged_results: DataFrame, split: DataFrame) -> DataFrame:
    """One quality row per raw table: profile, failing staged tests, and transaction outcomes."""
    staged_name = {
        "employees": "stg_employees",
        "benefit_accounts": "stg_benefit_accounts",
        "benefit_transactions": "stg_transactions",
    }
    profiles = raw_table_profile(raw).select("table_name", "row_count", "quality_score")
    mapping = F.create_map(*[x for k, v in staged_name.items() for x in (F.lit(v), F.lit(k))])
    failed = (
        staged_results.where(~F.col("passed"))
        .groupBy(mapping[F.col("table_name")].alias("table_name"))
        .agg(F.count(F.lit(1)).alias("failed_tests"))
    )
    outcomes = split.agg(
        F.count_if(F.col("outcome") == "quarantine").cast("long").alias("quarantined"),
        F.count_if((F.col("outcome") == "fact") & has_flags("dq_flags")).cast("long").alias("flagged"),
        F.count_if(F.col("outcome") == "fact").cast("long").alias("_clean"),
    ).select(
        F.lit("benefit_transactions").alias("table_name"),
        "quarantined",
        "flagged",
        rounded_ratio("_clean", F.col("_clean") + F.col("quarantined"), 1, scale=100).alias("clean_rate"),
    )
    joined = profiles.join(failed, on="table_name", how="left").join(outcomes, on="table_name", how="left")
    return joined.select(
        "table_name",
        "row_count",
        "quality_score",
        F.coalesce(F.col("failed_tests"), F.lit(0)).cast("long").alias("failed_tests"),
        "quarantined",
        "flagged",
        "clean_rate",
    )


# Equivalent SQL (DuckDB dialect) for the profiles and the tests of staged tables,
# generated from the same contracts and test declarations as the Spark plans.


def _ratio_sql(num: str, den: str, places: int) -> str:
    p = 10**places
    return f"cast((2 * {p} * ({num}) + ({den})) // (2 * ({den})) as double) / {p}"


def _test_sql(t: DeclaredTest) -> str:
    table = t.table
    head = f"'{t.table}' as table_name, '{t.kind}' as check_name, '{t.column.replace(chr(39), chr(39) * 2)}' as column_name, 'error' as severity"
    if t.kind == "not_null":
        failures = f"(select count(*) from {table} where {t.column} is null)"
    elif t.kind == "unique":
        failures = (
            f"(select count(*) from (select v from (select {t.column} as v from {table}) "
            f"where v is not null group by v having count(*) > 1))"
        )
    elif t.kind == "accepted_values":
        allowed = ", ".join(f"'{v}'" for v in t.values)
        failures = f"(select count(distinct {t.column}) from {table} where {t.column} not in ({allowed}))"
    else:
        parent, pcol = t.parent
        failures = (
            f"(select count(*) from {table} c where c.{t.column} is not null and not exists "
            f"(select 1 from {parent} p where p.{pcol} = c.{t.column}))"
        )
    return f"select {head}, {failures} as failures, {failures} = 0 as passed"


VALIDATE_STAGED_TABLES_SQL = staging.STAGED_TABLES_SQL + "\nunion all\n".join(_test_sql(t) for t in STAGED_TESTS)


def _profile_parts() -> tuple[list[str], list[str]]:
    columns, tables = [], []
    for table, contract in RAW_CONTRACTS.items():
        nulls = [f"count(*) filter (where \"{f.name}\" is null)" for f in contract.fields]
        for f, n in zip(contract.fields, nulls):
            columns.append(
                f"select '{table}' as table_name, '{f.name}' as column_name, '{f.dataType.simpleString()}' as data_type, "
                f"count(*) as row_count, {n} as null_count, "
                f"case when count(*) = 0 then 0.0 else {_ratio_sql(n, 'count(*)', 4)} end as null_rate from {table}"
            )
        k = len(contract.fields)
        cells = f"(count(*) * {k})"
        null_cells = " + ".join(nulls)
        tables.append(
            f"select '{table}' as table_name, count(*) as row_count, cast({k} as integer) as column_count, "
            f"cast({null_cells} as bigint) as null_cells, "
            f"case when count(*) = 0 then 1.0 else {_ratio_sql(f'{cells} - ({null_cells})', cells, 4)} end as quality_score "
            f"from {table}"
        )
    return columns, tables


RAW_COLUMN_PROFILE_SQL = "\nunion all\n".join(_profile_parts()[0])
RAW_TABLE_PROFILE_SQL = "\nunion all\n".join(_profile_parts()[1])
