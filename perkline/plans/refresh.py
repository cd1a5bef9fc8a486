"""The scheduled full refresh: raw loads through staging, enrichment, quarantine and marts.

Order of work:

1. Each raw load is written whole to ``raw``, profiled (column and table
   profiles stored beside it) and gated on its schema. A load failing the gate
   skips everything built from it.
2. The category seed is stored unchanged in ``bronze``.
3. Each model is written whole to its layer with its column tags, read back
   from storage (which cuts the lineage, so later steps and tests scan the
   stored table instead of recomputing it), and tested with its declared
   tests. A model failing a test is kept, but every model built from it is
   skipped. Skipped targets are left as they were.

With ``block=False`` nothing is skipped: missing columns and values of the wrong type
become NULL. All tables take effect together at the end, so a run that stops leaves
those of the run before. Rerunning with the same inputs writes identical tables. The
refresh is meant to run three times a day, at 06:00, 14:00 and 22:00 UTC
(``REFRESH_CRON``), from the platform's scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkline.operators.checks import compare_schema, run_tests
from perkline.operators.profile import profile_columns, profile_table
from perkline.plans import models as m
from perkline.plans import quality as q
from perkline.plans import staging
from perkline.schemas import DEFAULT_AS_OF, RAW_CONTRACTS, tags_for
from perkline.sources.sinks import with_column_tags
from perkline.sources.table_store import Change, TableStore
from perkline.sources.tables import RawTables

#: When the refresh runs: 06:00, 14:00 and 22:00 UTC every day.
REFRESH_CRON = "0 6,14,22 * * *"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

# Raw table name as stored -> name in the raw layer.
RAW_TARGETS = {"employees": "employees", "benefit_accounts": "benefit_accounts", "benefit_transactions": "transactions"}

# Model -> the targets it is built from.
DEPENDENCIES = {
    "stg_employees": ["raw.employees"],
    "stg_benefit_accounts": ["raw.benefit_accounts"],
    "stg_transactions": ["raw.transactions"],
    "int_transactions_enriched": ["bronze.stg_transactions", "bronze.stg_benefit_accounts", "bronze.stg_employees"],
    "quarantine_transactions": ["silver.int_transactions_enriched"],
    "fact_transactions": [
        "silver.int_transactions_enriched",
        "silver.quarantine_transactions",
        "bronze.category_benefit_mappings",
    ],
    "dim_employees": ["bronze.stg_employees"],
    "dim_benefit_programs": ["bronze.stg_benefit_accounts"],
    "dim_merchants": ["silver.int_transactions_enriched"],
}

# Name of each model in the declared test suites.
TEST_TABLE = {
    "stg_employees": "stg_employees",
    "stg_benefit_accounts": "stg_benefit_accounts",
    "stg_transactions": "stg_transactions",
    "category_benefit_mappings": "category_benefit_mappings",
    "int_transactions_enriched": "enrich_transactions",
    "quarantine_transactions": "quarantine_transactions",
    "fact_transactions": "fact_transactions",
    "dim_employees": "dim_employees",
    "dim_benefit_programs": "dim_benefit_programs",
    "dim_merchants": "dim_merchants",
}


@dataclass
class RefreshRun:
    """Tables that one run writes, and which of them passed."""

    change: Change
    block: bool = True
    status: list[tuple[str, str, str, int | None]] = field(default_factory=list)
    failed: set[str] = field(default_factory=set)
    skipped: set[str] = field(default_factory=set)
    tested: dict[str, DataFrame] = field(default_factory=dict)

    def blocked(self, target: str) -> bool:
        if not self.block:
            return False
        deps = DEPENDENCIES.get(target.split(".", 1)[1], [])
        return any(d in self.failed or d in self.skipped for d in deps)

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        stored = self.change.replace(f"{layer}.{name}", df)
        self.status.append((layer, name, "written", stored.count()))
        return stored

    def model(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame | None:
        """Write a model unless an input failed or was skipped, then run its declared tests."""
        target = f"{layer}.{name}"
        if self.blocked(target):
            self.skipped.add(target)
            self.status.append((layer, name, "skipped", None))
            return None
        stored = self.write(layer, name, with_column_tags(build(), tags_for(name)))
        self.tested[TEST_TABLE[name]] = stored
        tests = [
            t
            for t in [*q.STAGED_TESTS, *q.MODEL_TESTS]
            if t.table == TEST_TABLE[name] and (t.parent is None or t.parent[0] in self.tested)
        ]
        if tests:
            # The first results of a run replace those of the run before.
            first = len(self.tested) == 1
            keep = self.change.replace if first else self.change.append
            results = keep("quality.test_results", run_tests(self.tested, tests))
            if results.where(~F.col("passed")).limit(1).count():
                self.failed.add(target)
        return stored

    def models(
        self,
        mappings: DataFrame,
        employees: Callable[[], DataFrame],
        accounts: Callable[[], DataFrame],
        transactions: Callable[[], DataFrame],
        as_of: str,
    ) -> DataFrame | None:
        """Write the seed, the three staged tables and every model built from them; return the enriched table."""
        seed = self.model("bronze", "category_benefit_mappings", lambda: mappings)
        stg_emp = self.model("bronze", "stg_employees", employees)
        stg_acc = self.model("bronze", "stg_benefit_accounts", accounts)
        stg_tx = self.model("bronze", "stg_transactions", transactions)
        lookup = staging.category_lookup(seed)
        enriched = self.model(
            "silver", "int_transactions_enriched", lambda: m.enrich_transactions(stg_tx, stg_acc, stg_emp)
        )
        quarantine = self.model("silver", "quarantine_transactions", lambda: m.quarantine_transactions(enriched))

        def fact() -> DataFrame:
            excluded = self.change.replace("silver.excluded_ids", m.excluded_ids(enriched, quarantine))
            return m.fact_transactions(enriched, quarantine, lookup, excluded)

        self.model("gold", "fact_transactions", fact)
        self.model("gold", "dim_employees", lambda: m.dim_employees(stg_emp, as_of))
        self.model("gold", "dim_benefit_programs", lambda: m.dim_benefit_programs(stg_acc))
        self.model("gold", "dim_merchants", lambda: m.dim_merchants(enriched))
        return enriched


def run_refresh(
    spark: SparkSession,
    raw: RawTables,
    root: str,
    mask: bool = True,
    as_of: str = DEFAULT_AS_OF,
    block: bool = True,
) -> DataFrame:
    """Refresh every target under ``root``; return (layer, table_name, status, row_count) rows."""
    run = RefreshRun(TableStore(spark, root).change(), block)

    # Raw loads: store, profile, gate.
    loads = {}
    for stored_name, target in RAW_TARGETS.items():
        loaded = run.write("raw", target, raw.by_name()[stored_name])
        run.change.replace(f"raw.{target}__column_profile", profile_columns(loaded, target))
        run.change.replace(f"raw.{target}__table_profile", profile_table(loaded, target))
        if compare_schema(loaded.schema, RAW_CONTRACTS[stored_name]).blocking:
            run.failed.add(f"raw.{target}")
        loads[target] = staging.fit_contract(loaded, RAW_CONTRACTS[stored_name])

    run.models(
        raw.category_mappings,
        lambda: staging.stage_employees(loads["employees"], mask),
        lambda: staging.stage_benefit_accounts(loads["benefit_accounts"]),
        lambda: staging.stage_transactions(loads["transactions"]),
        as_of,
    )
    run.change.commit()
    return spark.createDataFrame(run.status, STATUS_SCHEMA)


def stored_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A table written by a refresh."""
    return TableStore(spark, root).read(f"{layer}.{name}")
