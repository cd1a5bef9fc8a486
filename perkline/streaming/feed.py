"""Structured Streaming over delivered CSV files held as lines.

The source is a stream of ``feed_lines`` rows in which every file's lines arrive
in the same micro-batch. Each batch first drops files recorded as processed by
an earlier batch, so a file delivered again under the same name is not read
twice, then writes its results and the names of the files it handled. Parsed files
are keyed by the batch's epoch, so a replayed batch overwrites its own output; merges
and lists take effect in one commit with the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from perkline.operators.upsert import latest_per_key, upsert_ordered
from perkline.plans import deliveries as dl
from perkline.plans.audits import orphan_accounts
from perkline.plans.staging import STAGED_ACCOUNT_COLUMNS, STAGED_EMPLOYEE_COLUMNS, STAGED_TRANSACTION_COLUMNS
from perkline.sources import feed
from perkline.sources.table_store import Change, TableStore
from perkline.streaming import state

FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _new_files(batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """Lines of files not processed by an earlier batch; a file delivered twice in this one counts once."""
    done = state.read_log(batch.sparkSession, root, "processed_files", FILES_SCHEMA, before_epoch=epoch)
    lines = batch.groupBy("file_name", "line_number").agg(F.min("line").alias("line"))
    return lines.join(done, on="file_name", how="left_anti")


def _record_files(lines: DataFrame, root: str, epoch: int) -> None:
    lines.select("file_name").distinct().write.mode("overwrite").parquet(
        state.epoch_path(root, "processed_files", epoch)
    )


class FeedIngestStream:
    """Parse transaction files and quarantine bad lines, once per file."""

    def __init__(self, root: str):
        self.root = root

    def process(self, batch: DataFrame, epoch: int) -> None:
        lines = _new_files(batch, self.root, epoch)
        lines.write.mode("overwrite").parquet(state.epoch_path(self.root, "_incoming", epoch))
        lines = batch.sparkSession.read.parquet(state.epoch_path(self.root, "_incoming", epoch))
        feed.ingest_feed(lines, "transactions").write.mode("overwrite").parquet(
            state.epoch_path(self.root, "parsed", epoch)
        )
        feed.feed_bad_lines(lines).write.mode("overwrite").parquet(state.epoch_path(self.root, "bad_lines", epoch))
        _record_files(lines, self.root, epoch)


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("benefit_account_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("category", T.StringType()),
    ]
)
BAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_parsed(spark: SparkSession, root: str) -> DataFrame:
    """All transaction rows parsed so far."""
    return state.read_log(spark, root, "parsed", PARSED_SCHEMA)


def read_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines quarantined so far."""
    return state.read_log(spark, root, "bad_lines", BAD_LINES_SCHEMA)


STAGED_COLUMNS = {
    "transactions": STAGED_TRANSACTION_COLUMNS,
    "employees": STAGED_EMPLOYEE_COLUMNS,
    "benefit_accounts": STAGED_ACCOUNT_COLUMNS,
}
ORDER = tuple(f"_{c}" for c in dl.DELIVERY_ORDER)
APPLIED = "log.applied_files"


def unapplied_lines(change: Change, batch: DataFrame) -> DataFrame:
    """The batch's lines without copies and without files that were applied before."""
    lines = batch.groupBy("file_name", "line_number").agg(F.min("line").alias("line"))
    if APPLIED not in change:
        return lines
    return lines.join(change.read(APPLIED), "file_name", "left_anti")


class MergeDeliveriesStream:
    """Upsert each newly landed file of one kind into its staged table.

    A batch appends its records and the names of its files to logs, both in one commit, so
    its cost follows the files and a stop loses and repeats nothing. Readers put the
    latest record of each id in place of the table's rows. Once the log holds more than
    ``compact_share`` of the table's rows, they are merged into a new version of the table.

    Rows keep the delivery order of the record they came from, so the result does not
    depend on the order in which files land.
    """

    def __init__(self, root: str, kind: str = "transactions", compact_share: float = 0.2):
        self.root = root
        self.kind = kind
        self.key, self.columns = dl.DELIVERY_KEYS[kind], STAGED_COLUMNS[kind]
        self.table, self.log = f"bronze.stg_{kind}", f"log.{kind}"
        self.compact_share = compact_share

    def initialize(self, staged: DataFrame) -> None:
        """Write the starting table unless it exists."""
        change = TableStore(staged.sparkSession, self.root).change()
        if self.table not in change:
            order = zip(ORDER, ("timestamp", "string", "long"))
            start = staged.select(*self.columns, *[F.lit(None).cast(kind).alias(name) for name, kind in order])
            change.replace(self.table, start)
            change.commit()

    def process(self, batch: DataFrame, epoch: int) -> None:
        change = TableStore(batch.sparkSession, self.root).change()
        lines = unapplied_lines(change, batch)
        deliveries = dl.staged_deliveries(feed.ingest_feed(lines, self.kind), self.kind)
        change.append(self.log, deliveries.select(*self.columns, *[F.col(c).alias(f"_{c}") for c in dl.DELIVERY_ORDER]))
        change.append(APPLIED, lines.select("file_name").distinct())
        # Both counts read file footers only.
        if change.read(self.log).count() > self.compact_share * change.read(self.table).count():
            merged = self.merged(change)
            change.replace(self.table, merged)
            change.replace(self.log, merged.limit(0))
        change.commit()

    def merged(self, tables: Change | TableStore) -> DataFrame:
        """The table with the log applied, delivery order included."""
        return upsert_ordered(tables.read(self.table), tables.read(self.log), self.key, ORDER)


def read_merged(spark: SparkSession, root: str, kind: str = "transactions") -> DataFrame:
    """The staged table of ``kind`` after every file applied so far."""
    worker, store = MergeDeliveriesStream(root, kind), TableStore(spark, root)
    tables = store.change()
    current = worker.merged(tables) if worker.log in tables else tables.read(worker.table)
    return current.select(*worker.columns)


class OrphanAccountsStream:
    """Keep the list of accounts without a known owner current as employee and account files land.

    Employees are never removed, so an account can join the list only when it is
    delivered, and leave it when it or its owner is. A batch therefore looks only at
    the list itself, the accounts it delivers and the ids of known employees.
    """

    COLUMNS = ("benefit_account_id", "employee_id", "reason")

    def __init__(self, root: str):
        self.root = root

    def initialize(self, stg_employees: DataFrame, stg_accounts: DataFrame) -> None:
        """Write the starting list unless it exists."""
        change = TableStore(stg_accounts.sparkSession, self.root).change()
        if "gold.orphan_accounts" not in change:
            known = change.replace("log.known_employees", stg_employees.select("employee_id").distinct())
            change.replace("gold.orphan_accounts", orphan_accounts(stg_accounts, known))
            change.commit()

    def process(self, batch: DataFrame, epoch: int) -> None:
        change = TableStore(batch.sparkSession, self.root).change()
        lines = unapplied_lines(change, batch)
        employees = dl.staged_employee_deliveries(lines).select("employee_id").distinct()
        change.append("log.known_employees", employees.join(change.read("log.known_employees"), "employee_id", "left_anti"))
        owners = ("benefit_account_id", "employee_id", *dl.DELIVERY_ORDER)
        delivered = change.append("log.account_owners", dl.staged_account_deliveries(lines).select(*owners))
        ids = delivered.select("benefit_account_id").distinct()
        # A file that lands late must not win over an earlier batch's later delivery.
        all_of_them = change.read("log.account_owners").join(ids, "benefit_account_id", "left_semi")
        latest = latest_per_key(all_of_them, "benefit_account_id", dl.DELIVERY_ORDER, owners[:2])
        untouched = change.read("gold.orphan_accounts").join(ids, "benefit_account_id", "left_anti").select(*owners[:2])
        current = orphan_accounts(untouched.unionByName(latest), change.read("log.known_employees"))
        change.replace("gold.orphan_accounts", current.select(*self.COLUMNS))
        change.append(APPLIED, lines.select("file_name").distinct())
        change.commit()


def read_orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The list after every file so far."""
    return TableStore(spark, root).read("gold.orphan_accounts")


def start_feed_stream(
    lines_stream: DataFrame,
    worker: FeedIngestStream | MergeDeliveriesStream | OrphanAccountsStream,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a feed stream with ``worker``'s per-batch logic; progress is kept in ``checkpoint``."""
    writer = lines_stream.writeStream.foreachBatch(worker.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
