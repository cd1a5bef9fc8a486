"""Spark session helpers.

The library never creates a session behind the caller's back: jobs receive a
``SparkSession``. ``build_session`` is a convenience for the command line and
tests. ``work_dir`` resolves the shared folder where jobs may cut lineage or keep
streaming progress; on a cluster it must be the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. UTC keeps date and month bucketing of
#: timestamps independent of where the cluster runs; ANSI mode makes bad casts
#: fail loudly instead of silently producing NULL.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Written instants are UTC-adjusted microseconds, which other engines read
    # as zoned timestamps (INT96, the older default, reads back zone-less).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


#: Target size of one task's input or shuffle partition.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings that keep partitions near ``partition_bytes`` for an input of ``input_bytes``.

    Shuffle partitions start at the larger of the input split count and three
    tasks per core, so the largest shuffle (the transactions keyed by account,
    spender or id) never puts more than about one split's worth of rows in a
    task; adaptive execution then coalesces the small shuffles back toward the
    advisory size and splits skewed ones.
    """
    splits = max(1, -(-input_bytes // partition_bytes))
    partitions = max(splits, 3 * total_cores)
    size = str(partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    master: str = "local[*]",
    app_name: str = "perkline",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Staged timestamps are zone-free UTC wall-clock values. The library's own
    expressions do not depend on the session zone, but months and days derived
    from zoned inputs do, so jobs pin it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def split_hot_keys(spark: SparkSession) -> None:
    """Let Spark split the partition of a hot key in a join, also where a total by the same key follows.

    By default it leaves such a partition whole to save the shuffle after the join,
    so one employee with a third of all rows would keep one task busy.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


#: Bytes of stored tables for each shuffle partition. Compressed columns grow several times when shuffled as rows.
STORED_BYTES_PER_PARTITION = 8 * 1024 * 1024

#: Up to this size small shuffle partitions are merged, unless the session says otherwise. Ids take few bytes
#: when shuffled, so a task with Spark's default of 64 MB would count millions of them in memory.
MERGED_PARTITION_SIZE = "16m"


def size_shuffles(spark: SparkSession, paths: Sequence[str]) -> None:
    """Keep the memory of a shuffle's tasks in bounds however large the tables stored at ``paths`` are.

    Shuffles start with a partition for every 8 MiB stored, or with the session's own
    number where that is larger; adaptive execution merges small ones. A join whose one side
    has only small partitions hashes that side instead of sorting both.
    """
    context = spark.sparkContext
    size = 0
    for path in paths:
        where = context._jvm.org.apache.hadoop.fs.Path(path)
        files = where.getFileSystem(context._jsc.hadoopConfiguration())
        size += files.getContentSummary(where).getLength() if files.exists(where) else 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // STORED_BYTES_PER_PARTITION))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    small = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or MERGED_PARTITION_SIZE
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", small)
    spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", small)


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset and
    Spark runs in local mode is a private folder created and registered, so a
    cluster job never falls back to a machine-local path.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="perkline-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work dir for one run's outputs."""
    base = work_dir(spark)
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later uses read the files instead of repeating the work, and a lost executor
    loses nothing that was stored.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
