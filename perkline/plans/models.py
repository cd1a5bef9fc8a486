"""Silver and gold models: enrichment, quarantine, fact and dimensions.

The enriched transaction table feeds the quarantine, the fact and the merchant
dimension. Its two joins shuffle the transactions by account and by spender
unless adaptive execution finds the staged side small enough to broadcast, and
adaptive skew handling splits an account or spender that holds a large share of
rows. The fact/quarantine split reduces the rejected ids to a distinct set
first, so exclusion is one anti-join no matter how often an id repeats.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.functions import build_flags, tenure_days
from perkline.operators.relational import exclude_keys, mark_keys, shared_keys
from perkline.operators.rules import Rule, assign_rejection_reason, first_matching_rule
from perkline.plans import staging
from perkline.schemas import CATEGORY_MISMATCH, DEFAULT_AS_OF
from perkline.sources.tables import RawTables

ENRICHED_COLUMNS = (
    *staging.STAGED_TRANSACTION_COLUMNS,
    "benefit_type",
    "program_name",
    "account_employee_id",
    "employee_status",
    "is_employee_terminated",
    "employee_first_name",
    "employee_last_name",
)
QUARANTINE_COLUMNS = (*ENRICHED_COLUMNS, "rejection_reason")
FACT_COLUMNS = (*[c for c in ENRICHED_COLUMNS if c != "is_employee_terminated"], "dq_flags")


def enrich_transactions(transactions: DataFrame, accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach account attributes and the spender's attributes to each staged transaction.

    Both joins are left joins: a transaction with an unknown or NULL account or
    spender is kept with NULLs. The spender is matched on the transaction's own
    ``employee_id``, not on the account owner.
    """
    acc = accounts.select(
        "benefit_account_id",
        "benefit_type",
        "program_name",
        F.col("employee_id").alias("account_employee_id"),
    )
    emp = employees.select(
        "employee_id",
        F.col("status").alias("employee_status"),
        F.col("is_terminated").alias("is_employee_terminated"),
        F.col("first_name").alias("employee_first_name"),
        F.col("last_name").alias("employee_last_name"),
    )
    joined = transactions.join(acc, on="benefit_account_id", how="left").join(emp, on="employee_id", how="left")
    return joined.select(*ENRICHED_COLUMNS)


def rejection_rules() -> list[Rule]:
    """Severe rules, most severe first. A NULL comparison does not match."""
    return [
        ("negative_amount", F.col("amount") < 0),
        ("terminated_employee", F.col("is_employee_terminated")),
        ("invalid_employee_id", F.col("employee_status").isNull()),
        ("invalid_benefit_account_id", F.col("benefit_type").isNull()),
        ("cross_employee_account_usage", F.col("employee_id") != F.col("account_employee_id")),
    ]


def rejection_reason() -> Column:
    """The first broken severe rule's name, or NULL for an acceptable row."""
    return first_matching_rule(rejection_rules())


def quarantine_transactions(enriched: DataFrame) -> DataFrame:
    """Enriched rows that break a severe rule, each with its single most severe reason."""
    labelled = assign_rejection_reason(enriched, rejection_rules())
    return labelled.where(F.col("rejection_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def category_flags(lookup: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``dq_flags``: ``category_mismatch`` when (benefit_type, category) is not allowed.

    The allow-list is deduplicated first, so a repeated pair adds no row. No
    broadcast hint is forced: Spark broadcasts the list when its estimated and
    measured size are under the broadcast thresholds, and shuffles otherwise.
    A NULL type or category never matches, so it is flagged.
    """
    pairs = lookup.select(
        F.col("benefit_type").alias("_lk_type"),
        F.col("valid_category").alias("_lk_category"),
    ).distinct()
    cond = (F.col("benefit_type") == F.col("_lk_type")) & (F.col("category") == F.col("_lk_category"))
    joined = df.join(pairs, on=cond, how="left")
    flags = build_flags([(CATEGORY_MISMATCH, F.col("_lk_type").isNull())])
    return joined.select(*df.columns, flags.alias("dq_flags"))


def excluded_ids(enriched: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Ids with acceptable and quarantined rows. Usually few, so stored ones make later joins cheap."""
    return shared_keys(enriched.where(rejection_reason().isNull()), quarantine, "transaction_id")


def fact_transactions(
    enriched: DataFrame, quarantine: DataFrame, lookup: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    """Accepted transactions: enriched rows whose id is never quarantined, with warning flags.

    If one copy of an id is quarantined every row with that id leaves the fact,
    and a NULL quarantined id empties it (``NOT IN`` semantics). ``excluded`` may give
    the stored rows of ``excluded_ids``.
    """
    rows = enriched if excluded is None else enriched.where(rejection_reason().isNull())
    kept = exclude_keys(rows, quarantine, "transaction_id", shared=excluded)
    flagged = category_flags(lookup, kept)
    return flagged.select(*FACT_COLUMNS)


def label_transactions(enriched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enriched rows with their ``rejection_reason`` and category ``dq_flags``.

    Both depend on the row alone, so labelling is a narrow step that can run on
    each micro-batch of a stream as well as on a whole table.
    """
    labelled = assign_rejection_reason(enriched, rejection_rules())
    return category_flags(lookup, labelled)


def transaction_outcomes(labelled: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Add ``outcome`` to labelled rows; ``dq_flags`` stays only on ``fact`` rows.

    ``quarantine`` for a row with a reason; ``fact`` when no row of its id has a
    reason (with ``NOT IN``'s NULL rules); else ``excluded``. The ids with a
    reason are reduced to a distinct set before they are joined back. ``excluded`` may
    give the ids that have rows with and without a reason, where they are stored already.
    """
    rejected = labelled.where(F.col("rejection_reason").isNotNull())
    marked = mark_keys(labelled, rejected if excluded is None else excluded, "transaction_id", "_id_rejected")
    has_null_id = rejected.where(F.col("transaction_id").isNull()).exists()
    any_rejected = rejected.exists()
    in_fact = (
        F.col("rejection_reason").isNull()
        & ~F.col("_id_rejected")
        & (~any_rejected | (~has_null_id & F.col("transaction_id").isNotNull()))
    )
    outcome = (
        F.when(F.col("rejection_reason").isNotNull(), F.lit("quarantine"))
        .when(in_fact, F.lit("fact"))
        .otherwise(F.lit("excluded"))
    )
    with_outcome = marked.withColumn("outcome", outcome).drop("_id_rejected")
    return with_outcome.withColumn("dq_flags", F.when(F.col("outcome") == "fact", F.col("dq_flags")))


def split_transactions(enriched: DataFrame, lookup: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Every enriched row with its ``rejection_reason``, ``outcome`` and ``dq_flags``.

    One pass serves reports that need both sides of the split.
    """
    return transaction_outcomes(label_transactions(enriched, lookup), excluded)


SPLIT_COLUMNS = ("transaction_id", "employee_id", "benefit_account_id", "amount", "outcome", "rejection_reason", "dq_flags")


def dim_employees(employees: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every staged employee, terminated or not, with tenure in days at ``as_of``."""
    return employees.select(*staging.STAGED_EMPLOYEE_COLUMNS, tenure_days("hire_date", as_of).alias("tenure_days"))


def dim_benefit_programs(accounts: DataFrame) -> DataFrame:
    """Distinct (benefit_type, program_name, monthly_allowance) among staged accounts.

    A program with two allowances gives two rows.
    """
    return accounts.select("benefit_type", "program_name", "monthly_allowance").distinct()


def merchant_category_counts(enriched: DataFrame) -> DataFrame:
    """Rows per (merchant, category) over all enriched rows, quarantined ones included.

    Aggregated map-side first, so a merchant holding a large share of rows
    becomes one partial count per task before the shuffle.
    """
    return enriched.groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("category_count"))


def primary_categories(counts: DataFrame) -> DataFrame:
    """From (merchant, category, category_count) rows, each merchant's top category and its count.

    Ties go to the smallest category, NULL last. The pick is a ``min`` over a
    struct ordered (-count, category is NULL, category), a plain aggregate with
    partial aggregation rather than a window sort.
    """
    best = F.min(
        F.struct(
            (-F.col("category_count")).alias("neg_count"),
            F.col("category").isNull().alias("null_category"),
            F.col("category").alias("category"),
        )
    )
    top = counts.groupBy("merchant").agg(best.alias("_best"))
    return top.select(
        "merchant",
        F.col("_best.category").alias("primary_category"),
        (-F.col("_best.neg_count")).alias("transaction_count"),
    )


def dim_merchants(enriched: DataFrame) -> DataFrame:
    """Each merchant's most frequent category and that category's row count, quarantined rows included."""
    return primary_categories(merchant_category_counts(enriched))


class Models:
    """Staged tables and the models built from them, each composed on first use.

    Nothing is executed: every attribute is a lazy DataFrame, and only the raw
    tables and models a caller touches are opened and composed.
    """

    def __init__(self, raw: RawTables, mask: bool = True, as_of: str = DEFAULT_AS_OF):
        self.raw = raw
        self.mask = mask
        self.as_of = as_of

    @property
    def category_mappings(self) -> DataFrame:
        return self.raw.category_mappings

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stage_employees(self.raw.employees, mask=self.mask)

    @cached_property
    def stg_benefit_accounts(self) -> DataFrame:
        return staging.stage_benefit_accounts(self.raw.benefit_accounts)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw.transactions)

    @cached_property
    def lookup(self) -> DataFrame:
        return staging.category_lookup(self.category_mappings)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_transactions(self.stg_transactions, self.stg_benefit_accounts, self.stg_employees)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_transactions(self.enriched)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_transactions(self.enriched, self.quarantine, self.lookup)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return dim_employees(self.stg_employees, self.as_of)

    @cached_property
    def dim_benefit_programs(self) -> DataFrame:
        return dim_benefit_programs(self.stg_benefit_accounts)

    @cached_property
    def dim_merchants(self) -> DataFrame:
        return dim_merchants(self.enriched)


def build_models(
    employees: DataFrame,
    benefit_accounts: DataFrame,
    transactions: DataFrame,
    category_mappings: DataFrame,
    mask: bool = True,
    as_of: str = DEFAULT_AS_OF,
) -> Models:
    """The model chain over the given raw loads, composed lazily."""
    raw = RawTables(employees, benefit_accounts, transactions, category_mappings)
    return Models(raw, mask=mask, as_of=as_of)
