"""Reports over the marts: dashboard numbers, spend breakdowns and quarantine views.

Every report aggregates before it joins, so joins see one row per key however
skewed the fact is, and money is summed exactly as whole cents. Headline rows
of several numbers are built from one-row scalar subqueries, each a single
aggregate pass, rather than joins of one-row tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.functions import (
    cents,
    concat_fields,
    from_cents,
    has_flags,
    money_sum,
    month_start,
    rounded_ratio,
)
from perkline.operators.relational import dimension_totals, sort_by_key, sort_by_measure
from perkline.schemas import CATEGORY_MISMATCH


def _one_row(df: DataFrame, **aggs: Column) -> Column:
    """A struct of aggregates over ``df`` as a scalar subquery."""
    return df.agg(F.struct(*[expr.alias(name) for name, expr in aggs.items()])).scalar()


def overview_kpis(fact: DataFrame, dim_employees: DataFrame, dim_programs: DataFrame) -> DataFrame:
    """Accepted transactions and their spend, active employees and program count, as one row."""
    spark = fact.sparkSession
    f = _one_row(fact, n=F.count(F.lit(1)), spend=money_sum("amount"))
    e = _one_row(dim_employees, n=F.count_if(F.col("status") == "active"))
    p = _one_row(dim_programs, n=F.count(F.lit(1)))
    return spark.range(1).select(
        f.getField("n").alias("total_transactions"),
        f.getField("spend").alias("total_spend"),
        e.getField("n").cast("long").alias("active_employees"),
        p.getField("n").alias("active_programs"),
    )


def _spend_by(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        money_sum("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def spending_by_type(fact: DataFrame) -> DataFrame:
    """Accepted spend and transaction count per benefit type, highest spend first."""
    return sort_by_measure(_spend_by(fact, "benefit_type"), "total_spend", "benefit_type")


def spending_by_merchant(fact: DataFrame) -> DataFrame:
    """Accepted spend and transaction count per merchant (case kept), highest spend first."""
    return sort_by_measure(_spend_by(fact, "merchant"), "total_spend", "merchant")


def program_utilization(dim_programs: DataFrame, fact: DataFrame) -> DataFrame:
    """Each program's allowance beside the accepted spend of its whole benefit type.

    The spend spans all time and all staff and is matched on benefit type only,
    so two programs of one type both show the type's full spend.
    """
    totals = dimension_totals(
        dim_programs,
        fact,
        on="benefit_type",
        measures={"_cents": F.sum(cents("amount"))},
        keys=["program_name", "benefit_type", "monthly_allowance"],
    )
    out = totals.select("program_name", "benefit_type", "monthly_allowance", from_cents("_cents").alias("total_spend"))
    return sort_by_key(out, "program_name")


def workforce_kpis(dim_employees: DataFrame) -> DataFrame:
    """Active and terminated headcount and mean tenure rounded half away from zero."""
    return dim_employees.agg(
        F.count_if(F.col("status") == "active").cast("long").alias("active_count"),
        F.count_if(F.col("status") == "terminated").cast("long").alias("terminated_count"),
        F.round(F.avg("tenure_days"), 0).cast("double").alias("avg_tenure"),
    )


def employee_name() -> Column:
    """Display name: first name, a space, last name; NULL when either is NULL."""
    return concat_fields(" ", "first_name", "last_name")


def tenure_report(dim_employees: DataFrame) -> DataFrame:
    """Every employee with display name, status and tenure, longest tenure first."""
    out = dim_employees.select("employee_id", employee_name().alias("employee_name"), "status", "tenure_days")
    return sort_by_measure(out, "tenure_days", "employee_id")


def employee_spending(dim_employees: DataFrame, fact: DataFrame) -> DataFrame:
    """Accepted spend and count per employee, employees without spend included.

    Identical employee rows are grouped first and their multiplicity kept, so an
    employee listed twice counts each of its transactions twice, as a row-wise
    pairing would, without materializing the pairs.
    """
    keys = ["employee_id", "first_name", "last_name", "status", "tenure_days"]
    people = dim_employees.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    spend = fact.groupBy("employee_id").agg(
        F.sum(cents("amount")).alias("_cents"),
        F.count("transaction_id").alias("_count"),
    )
    joined = people.join(spend, on="employee_id", how="left")
    out = joined.select(
        "employee_id",
        employee_name().alias("employee_name"),
        "status",
        "tenure_days",
        F.coalesce(from_cents(F.col("_cents") * F.col("_copies")), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.col("_count") * F.col("_copies"), F.lit(0)).cast("long").alias("transaction_count"),
    )
    return sort_by_measure(out, "total_spend", "employee_id")


def quality_kpis(split: DataFrame) -> DataFrame:
    """Clean, quarantined and flagged counts and the clean rate, from one pass over the split."""
    counts = split.agg(
        F.count_if(F.col("outcome") == "fact").cast("long").alias("clean_count"),
        F.count_if(F.col("outcome") == "quarantine").cast("long").alias("quarantine_count"),
        F.count_if((F.col("outcome") == "fact") & has_flags("dq_flags")).cast("long").alias("flagged_records"),
    )
    return counts.select(
        "clean_count",
        "quarantine_count",
        rounded_ratio("clean_count", F.col("clean_count") + F.col("quarantine_count"), 1, scale=100).alias(
            "clean_rate"
        ),
        "flagged_records",
    )


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per rejection reason, largest first."""
    out = quarantine.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("record_count"))
    return sort_by_measure(out, "record_count", "rejection_reason")


def quarantine_detail(quarantine: DataFrame) -> DataFrame:
    """Quarantined transactions with spender, merchant, amount and reason, by id."""
    out = quarantine.select("transaction_id", "employee_id", "merchant", "amount", "rejection_reason")
    return sort_by_key(out, "transaction_id")


def flagged_records(fact: DataFrame) -> DataFrame:
    """Accepted transactions that carry a warning flag, by id."""
    out = fact.where(has_flags("dq_flags")).select(
        "transaction_id", "employee_id", "merchant", "amount", "category", "benefit_type", "dq_flags"
    )
    return sort_by_key(out, "transaction_id")


def monthly_spend_by_type(fact: DataFrame) -> DataFrame:
    """Accepted spend and count per calendar month (UTC) and benefit type."""
    return _spend_by(fact.withColumn("month", month_start("transaction_timestamp")), "month", "benefit_type")


def account_monthly_spend_vs_allowance(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spend per account and month beside the account's monthly allowance.

    The allowance is known only when the account's staged rows carry exactly one
    distinct non-NULL allowance. Overspending is shown, never rejected.
    """
    dated = fact.where(F.col("transaction_timestamp").isNotNull())
    monthly = dated.groupBy("benefit_account_id", month_start("transaction_timestamp").alias("month")).agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("spend")
    )
    allowance = accounts.groupBy("benefit_account_id").agg(
        F.when(F.min("monthly_allowance") == F.max("monthly_allowance"), F.max("monthly_allowance")).alias(
            "monthly_allowance"
        )
    )
    joined = monthly.join(allowance, on="benefit_account_id", how="left")
    return joined.select(
        "benefit_account_id",
        "month",
        "spend",
        "monthly_allowance",
        (F.col("spend") > F.col("monthly_allowance")).alias("over_allowance"),
    )


def quarantine_reason_by_month(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows and amounts per month and rejection reason."""
    with_month = quarantine.withColumn("month", month_start("transaction_timestamp"))
    return with_month.groupBy("month", "rejection_reason").agg(
        F.count(F.lit(1)).alias("record_count"),
        money_sum("amount").alias("amount_total"),
    )


def daily_transaction_volume(fact: DataFrame) -> DataFrame:
    """Accepted transactions, spend and distinct spenders per UTC day."""
    dated = fact.where(F.col("transaction_timestamp").isNotNull())
    return dated.groupBy(F.col("transaction_timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("total_spend"),
        F.count_distinct("employee_id").alias("distinct_employees"),
    )


def employee_monthly_spend(fact: DataFrame) -> DataFrame:
    """Accepted spend and count per employee and month."""
    dated = fact.where(F.col("transaction_timestamp").isNotNull())
    return _spend_by(dated.withColumn("month", month_start("transaction_timestamp")), "employee_id", "month")


def _agreed(c: str) -> Column:
    """Aggregate: the group's value of ``c`` when every row carries the same one, else NULL."""
    all_null = F.count(c) == 0
    all_same = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
    return F.when(all_null | all_same, F.max(c))


def account_spending(fact: DataFrame) -> DataFrame:
    """Accepted spend per account with first and last purchase, type and program."""
    return fact.groupBy("benefit_account_id").agg(
        _agreed("benefit_type").alias("benefit_type"),
        _agreed("program_name").alias("program_name"),
        money_sum("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("transaction_timestamp").alias("first_purchase"),
        F.max("transaction_timestamp").alias("last_purchase"),
    )


def terminated_employee_spend(quarantine: DataFrame) -> DataFrame:
    """Spending rejected because the spender is terminated, per employee."""
    rows = quarantine.where(F.col("rejection_reason") == "terminated_employee")
    return rows.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("rejected_count"),
        money_sum("amount").alias("rejected_spend"),
        F.min("transaction_timestamp").alias("first_rejected"),
        F.max("transaction_timestamp").alias("last_rejected"),
    )


def allowance_breach_by_program(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that spent above their monthly allowance, per program and month, and the total above it.

    Months stand alone: what one leaves unspent is not carried into the next.
    """
    over = account_monthly_spend_vs_allowance(fact, accounts).where("over_allowance")
    programs = account_spending(fact).select("benefit_account_id", "benefit_type", "program_name")
    return over.join(programs, "benefit_account_id").groupBy("benefit_type", "program_name", "month").agg(
        F.count(F.lit(1)).alias("accounts_over"),
        from_cents(F.sum(cents("spend") - cents("monthly_allowance"))).alias("total_over"),
    )


def category_mismatch_summary(fact: DataFrame) -> DataFrame:
    """Accepted but flagged spending per benefit type and purchase category."""
    rows = fact.where(F.array_contains("dq_flags", CATEGORY_MISMATCH))
    return rows.groupBy("benefit_type", "category").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum("amount").alias("total_spend"),
    )
