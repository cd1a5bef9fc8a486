"""Audits of source hygiene: repeated ids, orphans, unknown codes, conflicting copies.

Each audit is a grouped aggregate over staged rows. Where it needs "distinct
versions" it groups on all columns first (map-side combined, NULLs equal) and
then on the key, so a key repeated millions of times costs one row per task
before the second shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions import clean_string, normalize_code, sorted_distinct
from perkline.operators.relational import mark_keys
from perkline.operators.rules import rule_hits
from perkline.plans.models import rejection_rules
from perkline.plans.staging import STAGED_TABLES_SQL
from perkline.schemas import BENEFIT_TYPES, EMPLOYEE_STATUSES


def _versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: ``row_count`` and ``distinct_versions`` over all columns, NULLs equal."""
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy(key).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )


def duplicate_transaction_ids(stg_transactions: DataFrame) -> DataFrame:
    """Transaction ids in two or more staged rows, with their number of distinct versions."""
    return _versions(stg_transactions, "transaction_id").where(F.col("row_count") >= 2)


def employee_conflicts(stg_employees: DataFrame) -> DataFrame:
    """Employee ids in two or more staged rows: copies, distinct versions and claimed statuses."""
    per_version = stg_employees.groupBy(*stg_employees.columns).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_version.groupBy("employee_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        sorted_distinct("status").alias("statuses"),
    )
    return grouped.where(F.col("row_count") >= 2)


def orphan_accounts(stg_accounts: DataFrame, stg_employees: DataFrame) -> DataFrame:
    """Accounts whose owner is NULL (``null_owner``) or not a staged employee (``unknown_owner``)."""
    marked = mark_keys(
        stg_accounts.select("benefit_account_id", "employee_id"), stg_employees, "employee_id", "_known"
    )
    reason = F.when(F.col("employee_id").isNull(), F.lit("null_owner")).when(~F.col("_known"), F.lit("unknown_owner"))
    return marked.select("benefit_account_id", "employee_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def unknown_codes(
    stg_employees: DataFrame, stg_accounts: DataFrame, stg_transactions: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Non-NULL code values outside their allowed lists, with how many rows carry each.

    Values are counted first and compared afterwards, so the comparison with the
    category allow-list touches one row per distinct category.
    """

    def outside(df: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
        counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.where(~F.col(column).isin(allowed)).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("value"),
            "row_count",
        )

    categories = stg_transactions.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    valid = lookup.select(F.col("valid_category").alias("category")).distinct()
    unknown_categories = categories.join(valid, on="category", how="left_anti").select(
        F.lit("stg_transactions").alias("table_name"),
        F.lit("category").alias("column_name"),
        F.col("category").alias("value"),
        "row_count",
    )
    parts = [
        outside(stg_employees, "stg_employees", "status", list(EMPLOYEE_STATUSES)),
        outside(stg_accounts, "stg_benefit_accounts", "benefit_type", list(BENEFIT_TYPES)),
        unknown_categories,
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def program_allowance_conflicts(dim_programs: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Programs (type and name, NULLs as values) listed with more than one allowance."""
    conflicts = (
        dim_programs.groupBy("benefit_type", "program_name")
        .agg(F.count(F.lit(1)).alias("_rows"), sorted_distinct("monthly_allowance").alias("allowances"))
        .where(F.col("_rows") >= 2)
    )
    accounts = stg_accounts.groupBy(
        F.col("benefit_type").alias("_t"), F.col("program_name").alias("_p")
    ).agg(F.count(F.lit(1)).alias("account_count"))
    cond = F.col("benefit_type").eqNullSafe(F.col("_t")) & F.col("program_name").eqNullSafe(F.col("_p"))
    joined = conflicts.join(accounts, on=cond, how="left")
    return joined.select(
        "benefit_type",
        "program_name",
        "allowances",
        F.coalesce(F.col("account_count"), F.lit(0)).cast("long").alias("account_count"),
    )


# Raw text columns that staging trims, per raw table, with the rule applied.
TRIMMED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "employees": [("employee_id", "trim"), ("first_name", "trim"), ("last_name", "trim"), ("status", "code")],
    "benefit_accounts": [
        ("benefit_account_id", "trim"),
        ("employee_id", "trim"),
        ("benefit_type", "code"),
        ("program_name", "trim"),
    ],
    "benefit_transactions": [
        ("transaction_id", "trim"),
        ("employee_id", "trim"),
        ("benefit_account_id", "trim"),
        ("merchant", "trim"),
        ("category", "code"),
    ],
}


def cleaning_changes_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per trimmed raw column: rows, NULLs, values staging changes and values ending in a tab.

    One aggregate pass per table covers all its columns.
    """
    parts = []
    for table, columns in TRIMMED_COLUMNS.items():
        df = raw[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, (name, rule) in enumerate(columns):
            c = F.col(name)
            staged = normalize_code(c) if rule == "code" else clean_string(c)
            aggs += [
                F.count_if(c.isNull()).cast("long").alias(f"_null_{i}"),
                F.count_if(c.isNotNull() & (staged != c)).cast("long").alias(f"_chg_{i}"),
                F.count_if(c.endswith("\t")).cast("long").alias(f"_tab_{i}"),
            ]
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_null_{i}").alias("null_values"),
                F.col(f"_chg_{i}").alias("changed"),
                F.col(f"_tab_{i}").alias("trailing_tab"),
            )
            for i, (name, _) in enumerate(columns)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    return reduce(lambda a, b: a.unionByName(b), parts)


def merchant_name_variants(stg_transactions: DataFrame) -> DataFrame:
    """Merchants spelled several ways that differ only in letter case."""
    spellings = (
        stg_transactions.where(F.col("merchant").isNotNull())
        .groupBy(F.lower("merchant").alias("merchant_key"), "merchant")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grouped = spellings.groupBy("merchant_key").agg(
        F.array_sort(F.collect_list("merchant")).alias("spellings"),
        F.sum("_n").cast("long").alias("row_count"),
    )
    return grouped.where(F.size("spellings") >= 2)


def quarantine_rule_hits(enriched: DataFrame) -> DataFrame:
    """Every severe rule each enriched row breaks, precedence ignored, with the one that wins."""
    return rule_hits(
        enriched,
        rejection_rules(),
        keep=["transaction_id", "employee_id", "benefit_account_id", "amount"],
    )


# Equivalent SQL (DuckDB dialect) for the audits of staged tables.
def _audit_sql(body: str) -> str:
    return STAGED_TABLES_SQL + body


DUPLICATE_TRANSACTION_IDS_SQL = _audit_sql(
    """select transaction_id, sum(n) as row_count, count(*) as distinct_versions
from (select transaction_id, employee_id, benefit_account_id, merchant, amount, transaction_timestamp, category,
             count(*) as n
      from stg_transactions group by all)
group by transaction_id having sum(n) >= 2"""
)
EMPLOYEE_CONFLICTS_SQL = _audit_sql(
    """select employee_id, sum(n) as row_count, count(*) as distinct_versions,
       coalesce(list_sort(list(distinct status) filter (where status is not null)), []::varchar[]) as statuses
from (select *, count(*) as n from stg_employees group by all)
group by employee_id having sum(n) >= 2"""
)
ORPHAN_ACCOUNTS_SQL = _audit_sql(
    """select benefit_account_id, employee_id,
       case when employee_id is null then 'null_owner' else 'unknown_owner' end as reason
from stg_benefit_accounts a
where employee_id is null
   or not exists (select 1 from stg_employees e where e.employee_id = a.employee_id)"""
)
UNKNOWN_CODES_SQL = _audit_sql(
    """select 'stg_employees' as table_name, 'status' as column_name, status as value, count(*) as row_count
from stg_employees where status is not null and status not in ('active', 'terminated') group by status
union all
select 'stg_benefit_accounts', 'benefit_type', benefit_type, count(*)
from stg_benefit_accounts
where benefit_type is not null and benefit_type not in ('wellness', 'wfh', 'meals', 'learning')
group by benefit_type
union all
select 'stg_transactions', 'category', category, count(*)
from stg_transactions
where category is not null and category not in (select valid_category from category_lookup)
group by category"""
)
PROGRAM_ALLOWANCE_CONFLICTS_SQL = _audit_sql(
    """select p.benefit_type, p.program_name, p.allowances, coalesce(a.n, 0) as account_count
from (select benefit_type, program_name,
             coalesce(list_sort(list(distinct monthly_allowance) filter (where monthly_allowance is not null)),
                      []::double[]) as allowances
      from stg_benefit_accounts group by benefit_type, program_name
      having count(distinct coalesce(monthly_allowance, -1)) >= 2) p
left join (select benefit_type, program_name, count(*) as n from stg_benefit_accounts group by all) a
  on p.benefit_type is not distinct from a.benefit_type and p.program_name is not distinct from a.program_name"""
)
MERCHANT_NAME_VARIANTS_SQL = _audit_sql(
    """select lower(merchant) as merchant_key, list_sort(list(distinct merchant)) as spellings,
       count(*) as row_count
from stg_transactions where merchant is not null
group by lower(merchant) having count(distinct merchant) >= 2"""
)

def _cleaning_sql() -> str:
    parts = []
    for table, columns in TRIMMED_COLUMNS.items():
        for name, rule in columns:
            staged = f"lower(trim({name}))" if rule == "code" else f"trim({name})"
            parts.append(
                f"select '{table}' as table_name, '{name}' as column_name, count(*) as \"rows\", "
                f"count(*) filter (where {name} is null) as null_values, "
                f"count(*) filter (where {name} is not null and {staged} != {name}) as changed, "
                f"count(*) filter (where ends_with({name}, chr(9))) as trailing_tab from {table}"
            )
    return "\nunion all\n".join(parts)


CLEANING_CHANGES_AUDIT_SQL = _cleaning_sql()
