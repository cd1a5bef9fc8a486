"""Table contracts, code lists and column tags of the benefits domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw loads as delivered: the contract each raw table is gated against.
EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

BENEFIT_ACCOUNTS = T.StructType(
    [
        T.StructField("benefit_account_id", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("benefit_type", T.StringType()),
        T.StructField("program_name", T.StringType()),
        T.StructField("monthly_allowance", T.LongType()),
        T.StructField("current_balance", T.DoubleType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("benefit_account_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("category", T.StringType()),
    ]
)

CATEGORY_MAPPINGS = T.StructType(
    [
        T.StructField("benefit_type", T.StringType()),
        T.StructField("valid_category", T.StringType()),
    ]
)

#: Raw table name -> contract. The transactions table is stored as
#: ``benefit_transactions``; the refresh job publishes it as ``raw.transactions``.
RAW_CONTRACTS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "benefit_accounts": BENEFIT_ACCOUNTS,
    "benefit_transactions": TRANSACTIONS,
}

#: Delivered CSV kinds (the folder after ``landing/``) -> contract of their columns.
FEED_CONTRACTS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "employees": EMPLOYEES,
    "benefit_accounts": BENEFIT_ACCOUNTS,
}

# Allowed employee statuses after cleaning.
EMPLOYEE_STATUSES = ("active", "terminated")

# Allowed benefit types after cleaning.
BENEFIT_TYPES = ("wellness", "wfh", "meals", "learning")

# Rejection reasons, most severe first; a transaction gets the first that applies.
REJECTION_REASONS = (
    "negative_amount",
    "terminated_employee",
    "invalid_employee_id",
    "invalid_benefit_account_id",
    "cross_employee_account_usage",
)

# Warning flag put on an accepted transaction whose category is not allowed for its type.
CATEGORY_MISMATCH = "category_mismatch"

# Prefix that replaces the local part of every email address.
EMAIL_MASK = "****@"

# Characters trimmed from both ends of text values: the space and the Unicode
# space separators U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000.
# Tabs are deliberately not trimmed.
TRIM_CHARACTERS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

#: Date at which tenure is measured unless the caller says otherwise.
DEFAULT_AS_OF = "2024-02-01"

# Column descriptions and tags published with each model: (description, domain, pii).
COLUMN_TAGS: dict[str, dict[str, tuple[str, str, bool]]] = {
    "stg_employees": {
        "employee_id": ("Employee id, trimmed", "people", False),
        "first_name": ("First name, trimmed", "people", True),
        "last_name": ("Last name, trimmed", "people", True),
        "email": ("Work email with the local part masked", "people", True),
        "hire_date": ("Hire date", "people", False),
        "status": ("Employment status, lower case", "people", False),
        "is_terminated": ("True when the status is terminated", "people", False),
    },
    "stg_benefit_accounts": {
        "benefit_account_id": ("Benefit account id, trimmed", "benefits", False),
        "employee_id": ("Owning employee, trimmed", "people", False),
        "benefit_type": ("Benefit type, lower case", "benefits", False),
        "program_name": ("Program the account belongs to", "benefits", False),
        "monthly_allowance": ("Allowance per month", "benefits", False),
        "current_balance": ("Balance left", "benefits", False),
    },
    "stg_transactions": {
        "transaction_id": ("Transaction id, trimmed", "benefits", False),
        "employee_id": ("Spender as reported, trimmed", "people", False),
        "benefit_account_id": ("Account charged, trimmed", "benefits", False),
        "merchant": ("Merchant name, trimmed, case kept", "benefits", False),
        "amount": ("Amount; negative for refunds", "benefits", False),
        "transaction_timestamp": ("Purchase time as UTC wall clock", "benefits", False),
        "category": ("Purchase category, lower case", "benefits", False),
    },
    "int_transactions_enriched": {
        "benefit_type": ("Type of the account charged", "benefits", False),
        "program_name": ("Program of the account charged", "benefits", False),
        "account_employee_id": ("Owner of the account charged", "quality", False),
        "employee_status": ("Status of the spender", "people", False),
        "is_employee_terminated": ("True when the spender is terminated", "people", False),
        "employee_first_name": ("Spender's first name", "people", True),
        "employee_last_name": ("Spender's last name", "people", True),
    },
    "quarantine_transactions": {
        "rejection_reason": ("Most severe rule the transaction breaks", "quality", False),
    },
    "fact_transactions": {
        "dq_flags": ("Warnings on an accepted transaction; empty when clean", "quality", False),
    },
    "dim_employees": {
        "tenure_days": ("Days from hire date to the as-of date", "people", False),
    },
    "dim_benefit_programs": {
        "benefit_type": ("Benefit type", "benefits", False),
        "program_name": ("Program name", "benefits", False),
        "monthly_allowance": ("Allowance per month", "benefits", False),
    },
    "dim_merchants": {
        "merchant": ("Merchant name as staged", "benefits", False),
        "primary_category": ("Most frequent category", "benefits", False),
        "transaction_count": ("Rows in the most frequent category", "benefits", False),
    },
}

#: Model name -> layer it is published under.
MODEL_LAYERS = {
    "stg_employees": "bronze",
    "stg_benefit_accounts": "bronze",
    "stg_transactions": "bronze",
    "category_benefit_mappings": "bronze",
    "int_transactions_enriched": "silver",
    "quarantine_transactions": "silver",
    "fact_transactions": "gold",
    "dim_employees": "gold",
    "dim_benefit_programs": "gold",
    "dim_merchants": "gold",
}


def tags_for(model: str) -> dict[str, tuple[str, str, bool]]:
    """Column tags of a model, inheriting the staged columns it carries."""
    inherited: dict[str, dict[str, tuple[str, str, bool]]] = {
        "int_transactions_enriched": COLUMN_TAGS["stg_transactions"],
        "quarantine_transactions": {
            **COLUMN_TAGS["stg_transactions"],
            **COLUMN_TAGS["int_transactions_enriched"],
        },
        "fact_transactions": {
            **COLUMN_TAGS["stg_transactions"],
            **COLUMN_TAGS["int_transactions_enriched"],
        },
        "dim_employees": COLUMN_TAGS["stg_employees"],
    }
    return {**inherited.get(model, {}), **COLUMN_TAGS.get(model, {})}
