"""From delivered CSV files to marts: take in new files once, apply them, rebuild every model.

A run takes in only the files that no earlier run recorded, and records them in the same
commit that puts its tables into effect. So a run that stops changes nothing, its files are
taken in by the next one, and a run without new files leaves the tables as they are.

Tables in the store, besides those of a refresh:

* ``raw.delivered_transactions``, ``raw.delivered_employees``, ``raw.delivered_benefit_accounts``:
  every record taken in, with its file, line and delivery time;
* ``quality.schema_findings``: schema drift per file;
* ``quality.bad_lines``: lines that are no records, and all lines of files set aside;
* ``quality.applied_files``: the files taken in, and which were set aside.

A file without one of its contract's columns is set aside whole. Values that don't parse are
NULL and hold nothing back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.plans import deliveries as dl
from perkline.plans import models as m
from perkline.plans import staging
from perkline.plans.refresh import RAW_TARGETS, RefreshRun
from perkline.schemas import DEFAULT_AS_OF, FEED_CONTRACTS, RAW_CONTRACTS
from perkline.sources.feed import delivered_at, feed_bad_lines, feed_schema_drift, ingest_feed
from perkline.sources.table_store import Change, TableStore
from perkline.sources.tables import RawTables

OUTCOME_COLUMNS = (
    *staging.STAGED_TRANSACTION_COLUMNS,
    "benefit_type",
    "outcome",
    "rejection_reason",
    "dq_flags",
)


def new_lines(change: Change, lines: DataFrame) -> DataFrame:
    """Lines of files that no committed change has taken in."""
    if "quality.applied_files" not in change:
        return lines
    return lines.join(change.read("quality.applied_files").select("file_name"), "file_name", "left_anti")


def take_in(change: Change, lines: DataFrame, kinds: Sequence[str] = tuple(FEED_CONTRACTS), set_aside: bool = True) -> None:
    """Parse and record the new files of some kinds.

    With ``set_aside``, files that lack a column of their contract add no records.
    """
    folder = F.regexp_extract("file_name", "^landing/([^/]+)/", 1)
    lines = new_lines(change, lines.where(folder.isin(*kinds)))
    findings = change.append("quality.schema_findings", feed_schema_drift(lines, kinds))
    incomplete = findings.where(F.col("check_name") == "missing_column").select("file_name").distinct()
    if not set_aside:
        incomplete = incomplete.limit(0)
    usable = lines.join(incomplete, "file_name", "left_anti")
    whole = lines.join(incomplete, "file_name", "left_semi").withColumn("reason", F.lit("missing_column"))
    change.append("quality.bad_lines", feed_bad_lines(usable).unionByName(whole.select("file_name", "line_number", "line", "reason")))
    for kind in kinds:
        change.append(f"raw.delivered_{kind}", ingest_feed(usable, kind))
    files = lines.select("file_name").distinct().join(incomplete.withColumn("set_aside", F.lit(True)), "file_name", "left")
    files = files.select("file_name", delivered_at(F.col("file_name")).alias("delivered_at"), F.coalesce("set_aside", F.lit(False)).alias("set_aside"))
    change.append("quality.applied_files", files)


def load_deliveries(
    spark: SparkSession,
    raw: RawTables,
    lines: DataFrame,
    root: str,
    mask: bool = True,
    as_of: str = DEFAULT_AS_OF,
) -> TableStore:
    """Take in new files and rebuild every model in the store under ``root``.

    The first run stores the starting loads, which may come from CSV files; later runs use
    what it stored. Declared tests run after each model and are recorded, but block nothing.
    """
    store = TableStore(spark, root)
    run = RefreshRun(store.change(), block=False)
    change = run.change
    for name, target in RAW_TARGETS.items():
        if f"raw.{target}" not in change:
            change.replace(f"raw.{target}", staging.fit_contract(raw.by_name()[name], RAW_CONTRACTS[name]))
    take_in(change, lines)

    def merged(kind: str, start: DataFrame) -> DataFrame:
        return dl.merge_parsed(start, change.read(f"raw.delivered_{kind}"), kind, mask)

    run.models(
        raw.category_mappings,
        lambda: merged("employees", staging.stage_employees(change.read("raw.employees"), mask)),
        lambda: merged("benefit_accounts", staging.stage_benefit_accounts(change.read("raw.benefit_accounts"))),
        lambda: merged("transactions", staging.stage_transactions(change.read("raw.transactions"))),
        as_of,
    )
    change.commit()
    return store


def loaded_outcomes(store: TableStore) -> DataFrame:
    """Every enriched row of a load with what became of it."""
    lookup = staging.category_lookup(store.read("bronze.category_benefit_mappings"))
    enriched, excluded = store.read("silver.int_transactions_enriched"), store.read("silver.excluded_ids")
    return m.split_transactions(enriched, lookup, excluded).select(*OUTCOME_COLUMNS)


def ingest_files(spark: SparkSession, lines: DataFrame, root: str, kind: str) -> DataFrame:
    """Store the parsed records, bad lines and schema findings of new files of one kind; return all its records."""
    change = TableStore(spark, root).change()
    take_in(change, lines, (kind,), set_aside=False)
    change.commit()
    return change.read(f"raw.delivered_{kind}")


def merge_files(spark: SparkSession, start: DataFrame, lines: DataFrame, root: str, kind: str) -> DataFrame:
    """Replace a staged table by itself with the delivered records of its kind applied; return it as stored."""
    change = TableStore(spark, root).change()
    take_in(change, lines, (kind,), set_aside=False)
    merged = change.replace(f"bronze.stg_{kind}", dl.merge_parsed(start, change.read(f"raw.delivered_{kind}"), kind))
    change.commit()
    return merged
