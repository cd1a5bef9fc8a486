"""Named jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the stored tables as ``<name>.parquet``. Every job reads the
raw loads from there, composes the model chain lazily and returns a DataFrame
without triggering an action, except where the job's purpose is to write
(exports, refreshes, merges, streams), which write under the session's shared
work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkline.plans import analytics as an
from perkline.plans import audits as a
from perkline.plans import deliveries as dl
from perkline.plans import delivery_load as ld
from perkline.plans import models as m
from perkline.plans import quality as q
from perkline.plans import refresh as rf
from perkline.plans import reports as r
from perkline.plans import staging as s
from perkline.schemas import DEFAULT_AS_OF
from perkline.session import new_run_dir, size_shuffles, split_hot_keys, stored, use_utc
from perkline.sources import feed as fd
from perkline.sources import sinks
from perkline.sources.table_store import TableStore
from perkline.sources.tables import RAW_TABLES, RawTables, read_feed_lines, table_path


def _prepare(spark: SparkSession, data_dir: str) -> None:
    """Session settings that every job over the stored tables relies on."""
    use_utc(spark)
    split_hot_keys(spark)
    size_shuffles(spark, [table_path(data_dir, name) for name in RAW_TABLES])


def load_models(spark: SparkSession, data_dir: str, mask: bool = True, as_of: str = DEFAULT_AS_OF) -> m.Models:
    """Raw loads from ``data_dir`` through the whole model chain (lazy)."""
    _prepare(spark, data_dir)
    return m.Models(RawTables.read(spark, data_dir), mask=mask, as_of=as_of)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched row with its reason, outcome and flags (ids, amount and the split columns)."""
    mo = load_models(spark, data_dir)
    return m.split_transactions(mo.enriched, mo.lookup).select(*m.SPLIT_COLUMNS)


# --- staging and models ------------------------------------------------------


def stage_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).stg_employees


def stage_benefit_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).stg_benefit_accounts


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).stg_transactions


def load_category_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.category_lookup(RawTables.read(spark, data_dir).category_mappings)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).enriched


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).quarantine


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).fact


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).dim_employees


def dim_benefit_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).dim_benefit_programs


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_models(spark, data_dir).dim_merchants


def merchant_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.merchant_category_counts(load_models(spark, data_dir).enriched)


# --- reports ------------------------------------------------------------------


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return r.overview_kpis(mo.fact, mo.dim_employees, mo.dim_benefit_programs)


def spending_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.spending_by_type(load_models(spark, data_dir).fact)


def spending_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.spending_by_merchant(load_models(spark, data_dir).fact)


def program_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return r.program_utilization(mo.dim_benefit_programs, mo.fact)


def workforce_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.workforce_kpis(load_models(spark, data_dir).dim_employees)


def tenure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.tenure_report(load_models(spark, data_dir).dim_employees)


def employee_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return r.employee_spending(mo.dim_employees, mo.fact)


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.quality_kpis(split(spark, data_dir))


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.quarantine_by_reason(load_models(spark, data_dir).quarantine)


def quarantine_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.quarantine_detail(load_models(spark, data_dir).quarantine)


def flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.flagged_records(load_models(spark, data_dir).fact)


def monthly_spend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.monthly_spend_by_type(load_models(spark, data_dir).fact)


def account_monthly_spend_vs_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return r.account_monthly_spend_vs_allowance(mo.fact, mo.stg_benefit_accounts)


def quarantine_reason_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.quarantine_reason_by_month(load_models(spark, data_dir).quarantine)


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.daily_transaction_volume(load_models(spark, data_dir).fact)


def employee_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.employee_monthly_spend(load_models(spark, data_dir).fact)


def account_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.account_spending(load_models(spark, data_dir).fact)


def terminated_employee_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.terminated_employee_spend(load_models(spark, data_dir).quarantine)


def allowance_breach_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return r.allowance_breach_by_program(mo.fact, mo.stg_benefit_accounts)


def category_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.category_mismatch_summary(load_models(spark, data_dir).fact)


# --- audits -------------------------------------------------------------------


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.duplicate_transaction_ids(load_models(spark, data_dir).stg_transactions)


def employee_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.employee_conflicts(load_models(spark, data_dir).stg_employees)


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return a.orphan_accounts(mo.stg_benefit_accounts, mo.stg_employees)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return a.unknown_codes(mo.stg_employees, mo.stg_benefit_accounts, mo.stg_transactions, mo.lookup)


def program_allowance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return a.program_allowance_conflicts(mo.dim_benefit_programs, mo.stg_benefit_accounts)


def cleaning_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return a.cleaning_changes_audit(RawTables.read(spark, data_dir).by_name())


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.merchant_name_variants(load_models(spark, data_dir).stg_transactions)


def quarantine_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.quarantine_rule_hits(load_models(spark, data_dir).enriched)


# --- quality --------------------------------------------------------------------


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return q.raw_column_profile(RawTables.read(spark, data_dir).by_name())


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return q.raw_table_profile(RawTables.read(spark, data_dir).by_name())


def raw_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return q.raw_schema_gate(spark, RawTables.read(spark, data_dir).by_name())


def validate_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.validate_staged_tables(q.staged_tables(load_models(spark, data_dir)))


def validate_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.validate_model_tables(q.model_tables(load_models(spark, data_dir)))


def quality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quality_warnings(split(spark, data_dir))


def run_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    # Most invariants read these two. Stored, each is worked out once, and a task that counts ids
    # doesn't also hold the joins behind them.
    mo.enriched = stored(mo.enriched, "enriched")
    mo.fact = stored(mo.fact.select("transaction_id", "amount"), "fact")
    return q.run_invariants(RawTables.read(spark, data_dir).transactions, mo)


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    raw = RawTables.read(spark, data_dir).by_name()
    staged = q.validate_staged_tables(q.staged_tables(mo))
    return q.data_quality_scorecard(raw, staged, m.split_transactions(mo.enriched, mo.lookup))


# --- delivered files ------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    _prepare(spark, data_dir)
    return ld.ingest_files(spark, read_feed_lines(spark, data_dir), new_run_dir(spark, "ingest"), kind)


def ingest_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "transactions")


def ingest_feed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "employees")


def ingest_feed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "benefit_accounts")


def feed_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.feed_bad_lines(read_feed_lines(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    _prepare(spark, data_dir)
    return fd.feed_schema_drift(read_feed_lines(spark, data_dir))


def _merge(spark: SparkSession, data_dir: str, start: DataFrame, kind: str) -> DataFrame:
    return ld.merge_files(spark, start, read_feed_lines(spark, data_dir), new_run_dir(spark, "merge"), kind)


def merge_transaction_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, load_models(spark, data_dir).stg_transactions, "transactions")


def merge_employee_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, load_models(spark, data_dir).stg_employees, "employees")


def merge_account_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, load_models(spark, data_dir).stg_benefit_accounts, "benefit_accounts")


def _loaded(spark: SparkSession, data_dir: str) -> TableStore:
    """The marts after all delivered files, in a fresh store under the work dir."""
    _prepare(spark, data_dir)
    raw, lines = RawTables.read(spark, data_dir), read_feed_lines(spark, data_dir)
    return ld.load_deliveries(spark, raw, lines, new_run_dir(spark, "marts"))


def deliveries_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delivered files and rebuild every model; return what became of each transaction."""
    return ld.loaded_outcomes(_loaded(spark, data_dir))


def purchases_before_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = ld.loaded_outcomes(_loaded(spark, data_dir))
    return dl.purchases_before_termination(outcomes, employee_status_history(spark, data_dir))


def delivery_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    change = TableStore(spark, new_run_dir(spark, "deliveries")).change()
    ld.take_in(change, read_feed_lines(spark, data_dir))
    change.commit()
    parsed = {kind: change.read(f"raw.delivered_{kind}") for kind in dl.DELIVERY_KEYS}
    return dl.outcome_changes(dl.StagedTables(mo.stg_transactions, mo.stg_benefit_accounts, mo.stg_employees), parsed)


def delivery_schedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    _prepare(spark, data_dir)
    return dl.delivery_schedule(read_feed_lines(spark, data_dir))


def employee_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return dl.employee_status_history(mo.stg_employees, read_feed_lines(spark, data_dir))


# --- analytics ------------------------------------------------------------------


def approx_distinct_merchants_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_merchants_by_type(load_models(spark, data_dir).fact)


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_amount_quantiles_by_category(load_models(spark, data_dir).fact)


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_heavy_merchants(load_models(spark, data_dir).fact)


def approx_distinct_spenders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_spenders_by_month(load_models(spark, data_dir).fact)


def sample_quarantine_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.sample_quarantine_for_review(load_models(spark, data_dir).quarantine)


def cross_usage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.cross_usage_components(load_models(spark, data_dir).enriched)


def merchant_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    mo = load_models(spark, data_dir)
    return an.merchant_category_imputation(mo.enriched, mo.lookup)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.transaction_anomaly_scores(load_models(spark, data_dir).fact)


# --- whole jobs -------------------------------------------------------------------


def benefits_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh into a fresh folder under the work dir; return each target's status."""
    use_utc(spark)
    return rf.run_refresh(spark, RawTables.read(spark, data_dir), new_run_dir(spark, "refresh"))


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fact, quarantine and dimensions to a fresh folder; return rows written per dataset."""
    mo = load_models(spark, data_dir)
    tables = {
        "fact_transactions": mo.fact,
        "quarantine_transactions": mo.quarantine,
        "dim_employees": mo.dim_employees,
        "dim_benefit_programs": mo.dim_benefit_programs,
        "dim_merchants": mo.dim_merchants,
    }
    return sinks.export_datasets(tables, new_run_dir(spark, "marts"))


PUBLISHED_MODELS = [
    "stg_employees",
    "stg_benefit_accounts",
    "stg_transactions",
    "int_transactions_enriched",
    "quarantine_transactions",
    "fact_transactions",
    "dim_employees",
    "dim_benefit_programs",
    "dim_merchants",
]


def publish_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every model with its column tags; return the tags read back from the stored schemas."""
    mo = load_models(spark, data_dir)
    root = new_run_dir(spark, "published")
    frames = {
        "stg_employees": mo.stg_employees,
        "stg_benefit_accounts": mo.stg_benefit_accounts,
        "stg_transactions": mo.stg_transactions,
        "int_transactions_enriched": mo.enriched,
        "quarantine_transactions": mo.quarantine,
        "fact_transactions": mo.fact,
        "dim_employees": mo.dim_employees,
        "dim_benefit_programs": mo.dim_benefit_programs,
        "dim_merchants": mo.dim_merchants,
    }
    for name, df in frames.items():
        sinks.publish_model(df, root, name)
    return sinks.published_tags(spark, root, PUBLISHED_MODELS)
