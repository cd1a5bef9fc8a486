"""Apply delivered CSV records to the staged tables, the latest delivery winning.

Delivered rows are parsed by ``perkline.sources.feed``, staged exactly like the
raw loads, and upserted by id in delivery order (delivery time, then file name,
then line number). Rows whose id is blank after trimming are not applied.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkline.functions import money_sum, utc_wall_clock
from perkline.operators.upsert import upsert_latest
from perkline.plans import staging
from perkline.plans.models import enrich_transactions, rejection_reason
from perkline.sources.feed import delivered_at, file_kind, ingest_feed, is_record, with_headers

DELIVERY_ORDER = ("delivered_at", "file_name", "line_number")

#: Kind of delivered file -> the id that its records are merged by.
DELIVERY_KEYS = {"transactions": "transaction_id", "employees": "employee_id", "benefit_accounts": "benefit_account_id"}


class StagedTables(NamedTuple):
    transactions: DataFrame
    accounts: DataFrame
    employees: DataFrame


def staged_deliveries(parsed: DataFrame, kind: str, mask: bool = True) -> DataFrame:
    """Parsed records of one kind, staged, with their delivery order columns; those without an id go."""
    if kind == "employees":
        staged = staging.stage_employees(parsed, mask=mask, keep=DELIVERY_ORDER)
    elif kind == "benefit_accounts":
        staged = staging.stage_benefit_accounts(parsed, keep=DELIVERY_ORDER)
    else:
        staged = staging.stage_transactions(parsed, keep=DELIVERY_ORDER)
    return staged.where(F.col(DELIVERY_KEYS[kind]).isNotNull())


def merge_parsed(start: DataFrame, parsed: DataFrame, kind: str, mask: bool = True) -> DataFrame:
    """A staged table after upserting every parsed record of its kind by id."""
    return upsert_latest(start, staged_deliveries(parsed, kind, mask), DELIVERY_KEYS[kind], DELIVERY_ORDER)


def staged_transaction_deliveries(lines: DataFrame) -> DataFrame:
    """Delivered transactions, staged, with their delivery order columns."""
    return staged_deliveries(ingest_feed(lines, "transactions"), "transactions")


def staged_employee_deliveries(lines: DataFrame, mask: bool = True) -> DataFrame:
    """Delivered employees, staged (email masked), with their delivery order columns."""
    return staged_deliveries(ingest_feed(lines, "employees"), "employees", mask)


def staged_account_deliveries(lines: DataFrame) -> DataFrame:
    """Delivered benefit accounts, staged, with their delivery order columns."""
    return staged_deliveries(ingest_feed(lines, "benefit_accounts"), "benefit_accounts")


def merge_transaction_deliveries(stg_transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Staged transactions after upserting every delivered transaction by id."""
    return upsert_latest(stg_transactions, staged_transaction_deliveries(lines), "transaction_id", DELIVERY_ORDER)


def merge_employee_deliveries(stg_employees: DataFrame, lines: DataFrame, mask: bool = True) -> DataFrame:
    """Staged employees after upserting every delivered employee by id, so status changes apply."""
    return upsert_latest(stg_employees, staged_employee_deliveries(lines, mask), "employee_id", DELIVERY_ORDER)


def merge_account_deliveries(stg_accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Staged accounts after upserting every delivered account by id."""
    return upsert_latest(stg_accounts, staged_account_deliveries(lines), "benefit_account_id", DELIVERY_ORDER)


def employee_status_history(stg_employees: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered line that changed an employee's status, with the status before and after.

    An employee starts with the one status that their staged rows agree on, or NULL.
    Deliveries without a status change nothing.
    """
    start = stg_employees.groupBy("employee_id").agg(
        F.when(F.min("status") == F.max("status"), F.min("status")).alias("first_status")
    )
    delivered = staged_employee_deliveries(lines).where(F.col("status").isNotNull())
    in_order = Window.partitionBy("employee_id").orderBy(*DELIVERY_ORDER)
    rows = delivered.join(start, "employee_id", "left").withColumn(
        "previous_status", F.coalesce(F.lag("status").over(in_order), F.col("first_status"))
    )
    return rows.where(~F.col("previous_status").eqNullSafe(F.col("status"))).select(
        "employee_id", "previous_status", "status", F.col("delivered_at").alias("changed_at"), "file_name", "line_number"
    )


def purchases_before_termination(outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """Purchases rejected for a terminated spender but made before that termination was delivered.

    ``history`` has the rows of ``employee_status_history``. Only an employee whose latest
    change is a termination has a time to compare with.
    """
    order = F.struct("changed_at", "file_name", "line_number")
    latest = history.groupBy("employee_id").agg(F.max_by(F.struct("status", "changed_at"), order).alias("last"))
    ended = latest.where("last.status = 'terminated'").select("employee_id", F.col("last.changed_at").alias("terminated_at"))
    rejected = outcomes.where("rejection_reason = 'terminated_employee'")
    early = rejected.join(ended, "employee_id").where(F.col("transaction_timestamp") < utc_wall_clock("terminated_at"))
    return early.select("transaction_id", "employee_id", "amount", "transaction_timestamp", "terminated_at")


def outcomes_by_id(enriched: DataFrame, side: str) -> DataFrame:
    """Each transaction id's outcome and accepted spend; one rejected row rejects the id."""
    rejected = F.bool_or(rejection_reason().isNotNull())
    spend = F.when(rejected, 0.0).otherwise(F.coalesce(money_sum("amount"), F.lit(0.0)))
    outcome = F.when(rejected, "quarantine").otherwise("fact")
    return enriched.groupBy("transaction_id").agg(outcome.alias(f"outcome_{side}"), spend.alias(f"spend_{side}"))


def outcome_changes(start: StagedTables, parsed: dict[str, DataFrame]) -> DataFrame:
    """Transactions whose outcome or accepted spend changes when parsed deliveries are applied.

    Only ids that a delivery can touch are worked out, before and after: delivered ones, and
    those charged to a delivered account or spent by a delivered employee.
    """
    delivered = {kind: staged_deliveries(rows, kind).select(DELIVERY_KEYS[kind]).distinct() for kind, rows in parsed.items()}
    touched = delivered["transactions"]
    for kind in ("benefit_accounts", "employees"):
        own = start.transactions.join(delivered[kind], DELIVERY_KEYS[kind], "left_semi")
        touched = touched.unionByName(own.select("transaction_id"))
    touched = touched.distinct()

    def merged(kind: str, table: DataFrame) -> DataFrame:
        return merge_parsed(table, parsed[kind], kind)

    before = start.transactions.join(touched, "transaction_id", "left_semi")
    after = enrich_transactions(
        merged("transactions", before), merged("benefit_accounts", start.accounts), merged("employees", start.employees)
    )
    before = enrich_transactions(before, start.accounts, start.employees)
    both = outcomes_by_id(before, "before").join(outcomes_by_id(after, "after"), "transaction_id", "full")
    both = both.select(
        "transaction_id",
        *[F.coalesce(f"outcome_{side}", F.lit("absent")).alias(f"outcome_{side}") for side in ("before", "after")],
        *[F.coalesce(f"spend_{side}", F.lit(0.0)).alias(f"spend_{side}") for side in ("before", "after")],
    )
    return both.where("outcome_before <> outcome_after or spend_before <> spend_after")


#: Seconds between scheduled deliveries, and of the day's first one after midnight UTC.
SCHEDULE_STEP, SCHEDULE_START = 8 * 3600, 6 * 3600


def delivery_schedule(lines: DataFrame) -> DataFrame:
    """What arrived of each kind at every scheduled time, from the first to the last with any file.

    Times without a file of a kind have zeros and count as missing.
    """
    seconds = F.unix_timestamp(delivered_at(F.col("file_name"))) - SCHEDULE_START
    slot = (F.floor(seconds / SCHEDULE_STEP) * SCHEDULE_STEP + SCHEDULE_START).alias("slot")
    read = with_headers(lines).groupBy("file_name").agg(
        F.count_if(is_record()).alias("record_count"), F.count_if(~is_record()).alias("bad_line_count")
    )
    files = lines.select("file_name").distinct().join(read, "file_name", "left")
    found = files.groupBy(file_kind(F.col("file_name")).alias("kind"), slot).agg(
        F.count("*").alias("file_count"), F.sum("record_count").alias("record_count"), F.sum("bad_line_count").alias("bad_line_count")
    )
    times = found.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).where("first is not null")
    times = times.select(F.explode(F.sequence("first", "last", F.lit(SCHEDULE_STEP).cast("long"))).alias("slot"))
    calendar = times.select("slot", F.explode(F.array(*map(F.lit, DELIVERY_KEYS))).alias("kind"))
    counts = ("file_count", "record_count", "bad_line_count")
    return calendar.join(found, ["kind", "slot"], "left").select(
        "kind",
        F.timestamp_seconds("slot").alias("scheduled_at"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.col("file_count").isNull().alias("missing"),
    )


# Equivalent SQL (DuckDB dialect): the staged tables, the parsed feed, each
# kind's deliveries staged the same way, the latest delivery per id, and the
# staged rows of ids never delivered.
def _merge_sql(kind: str, key: str, staged_cte: str, columns: tuple[str, ...], staging_exprs: str) -> str:
    from perkline.sources.feed import FEED_CTES_SQL, ingest_feed_select_sql

    cols = ", ".join(columns)
    return (
        staging.STAGED_TABLES_SQL
        + f""", {FEED_CTES_SQL},
delivered as ({ingest_feed_select_sql(kind)}),
staged_deliveries as (
  select {staging_exprs}, delivered_at, file_name, line_number from delivered
),
latest as (
  select {cols} from (
    select *, row_number() over (
      partition by {key} order by delivered_at desc nulls last, file_name desc, line_number desc) as rn
    from staged_deliveries where {key} is not null
  ) where rn = 1
)
select {cols} from {staged_cte} s where not exists (select 1 from latest l where l.{key} = s.{key})
union all
select {cols} from latest"""
    )


MERGE_TRANSACTION_DELIVERIES_SQL = _merge_sql(
    "transactions",
    "transaction_id",
    "stg_transactions",
    staging.STAGED_TRANSACTION_COLUMNS,
    "trim(transaction_id) as transaction_id, trim(employee_id) as employee_id, "
    "trim(benefit_account_id) as benefit_account_id, trim(merchant) as merchant, amount, "
    "timezone('UTC', \"timestamp\") as transaction_timestamp, lower(trim(category)) as category",
)
MERGE_EMPLOYEE_DELIVERIES_SQL = _merge_sql(
    "employees",
    "employee_id",
    "stg_employees",
    staging.STAGED_EMPLOYEE_COLUMNS,
    "trim(employee_id) as employee_id, trim(first_name) as first_name, trim(last_name) as last_name, "
    "case when email is null then null else '****@' || split_part(email, '@', 2) end as email, hire_date, "
    "lower(trim(status)) as status, lower(trim(status)) = 'terminated' as is_terminated",
)
MERGE_ACCOUNT_DELIVERIES_SQL = _merge_sql(
    "benefit_accounts",
    "benefit_account_id",
    "stg_benefit_accounts",
    staging.STAGED_ACCOUNT_COLUMNS,
    "trim(benefit_account_id) as benefit_account_id, trim(employee_id) as employee_id, "
    "lower(trim(benefit_type)) as benefit_type, trim(program_name) as program_name, "
    "cast(monthly_allowance as double) as monthly_allowance, current_balance",
)
