"""Bronze layer: cleaned copies of the raw loads.

Staging never drops, merges or reorders rows: it trims text, normalizes codes,
masks emails and fixes types, one ``select`` per table. Each function is a narrow
transformation, so Spark fuses it into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkline.functions import (
    clean_string,
    is_terminated,
    mask_pii,
    normalize_code,
    safe_cast_numeric,
    utc_wall_clock,
)

STAGED_EMPLOYEE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "status",
    "is_terminated",
)
STAGED_ACCOUNT_COLUMNS = (
    "benefit_account_id",
    "employee_id",
    "benefit_type",
    "program_name",
    "monthly_allowance",
    "current_balance",
)
STAGED_TRANSACTION_COLUMNS = (
    "transaction_id",
    "employee_id",
    "benefit_account_id",
    "merchant",
    "amount",
    "transaction_timestamp",
    "category",
)


def fit_contract(raw: DataFrame, contract: StructType) -> DataFrame:
    """The contract's columns in its types, so that a drifted load can still be staged.

    A missing column is NULL, and so is a value that does not convert. Other columns go.
    """
    have = {f.name: f.dataType for f in raw.schema.fields}
    columns = []
    for f in contract.fields:
        if f.name not in have:
            column = F.lit(None).cast(f.dataType)
        elif have[f.name] == f.dataType:
            column = F.col(f.name)
        else:
            column = F.col(f.name).try_cast(f.dataType)
        columns.append(column.alias(f.name))
    return raw.select(*columns)


def stage_employees(raw: DataFrame, mask: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Trim ids and names, mask emails, normalize status and derive ``is_terminated``.

    The email is masked from its untrimmed value; names keep their case.
    ``keep`` names extra columns carried unchanged in front.
    """
    return raw.select(
        *keep,
        clean_string("employee_id").alias("employee_id"),
        clean_string("first_name").alias("first_name"),
        clean_string("last_name").alias("last_name"),
        mask_pii("email", mask).alias("email"),
        F.col("hire_date").cast("date").alias("hire_date"),
        normalize_code("status").alias("status"),
        is_terminated("status").alias("is_terminated"),
    )


def stage_benefit_accounts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim ids and program, normalize the benefit type, make money columns doubles.

    Unlisted benefit types pass through; they are reported, not removed.
    ``keep`` names extra columns carried unchanged in front.
    """
    return raw.select(
        *keep,
        clean_string("benefit_account_id").alias("benefit_account_id"),
        clean_string("employee_id").alias("employee_id"),
        normalize_code("benefit_type").alias("benefit_type"),
        clean_string("program_name").alias("program_name"),
        safe_cast_numeric("monthly_allowance").alias("monthly_allowance"),
        safe_cast_numeric("current_balance").alias("current_balance"),
    )


def stage_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim ids and merchant, normalize category, store the purchase time as UTC wall clock.

    Merchant case is meaningful and kept. The raw ``timestamp`` instant becomes a
    zone-free ``transaction_timestamp`` whatever the session time zone.
    ``keep`` names extra columns carried unchanged in front.
    """
    return raw.select(
        *keep,
        clean_string("transaction_id").alias("transaction_id"),
        clean_string("employee_id").alias("employee_id"),
        clean_string("benefit_account_id").alias("benefit_account_id"),
        clean_string("merchant").alias("merchant"),
        safe_cast_numeric("amount").alias("amount"),
        utc_wall_clock("timestamp").alias("transaction_timestamp"),
        normalize_code("category").alias("category"),
    )


def category_lookup(mappings: DataFrame) -> DataFrame:
    """Distinct (benefit_type, valid_category) pairs of the allow-list, values unchanged."""
    return mappings.select("benefit_type", "valid_category").distinct()


# Equivalent SQL (DuckDB dialect) for the staged tables, as common table
# expressions over the raw tables registered under their stored names. Tests
# run it beside the Spark plans and compare results. DuckDB's ``trim`` strips
# the same space characters as ``clean_string``.
STAGED_TABLES_SQL = """
with stg_employees as (
  select trim(employee_id) as employee_id,
         trim(first_name) as first_name,
         trim(last_name) as last_name,
         case when email is null then null else '****@' || split_part(email, '@', 2) end as email,
         hire_date,
         lower(trim(status)) as status,
         lower(trim(status)) = 'terminated' as is_terminated
  from employees
),
stg_benefit_accounts as (
  select trim(benefit_account_id) as benefit_account_id,
         trim(employee_id) as employee_id,
         lower(trim(benefit_type)) as benefit_type,
         trim(program_name) as program_name,
         cast(monthly_allowance as double) as monthly_allowance,
         cast(current_balance as double) as current_balance
  from benefit_accounts
),
stg_transactions as (
  select trim(transaction_id) as transaction_id,
         trim(employee_id) as employee_id,
         trim(benefit_account_id) as benefit_account_id,
         trim(merchant) as merchant,
         amount,
         timezone('UTC', "timestamp") as transaction_timestamp,
         lower(trim(category)) as category
  from benefit_transactions
),
category_lookup as (
  select distinct benefit_type, valid_category from category_benefit_mappings
)
"""

STAGE_EMPLOYEES_SQL = STAGED_TABLES_SQL + "select * from stg_employees"
STAGE_BENEFIT_ACCOUNTS_SQL = STAGED_TABLES_SQL + "select * from stg_benefit_accounts"
STAGE_TRANSACTIONS_SQL = STAGED_TABLES_SQL + "select * from stg_transactions"
CATEGORY_LOOKUP_SQL = STAGED_TABLES_SQL + "select * from category_lookup"
