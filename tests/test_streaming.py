"""Streams equal their batch results, across batch boundaries and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from perkline.plans import reports as r
from perkline.plans import staging
from perkline.streaming import feed as sfeed
from perkline.sources import feed
from tests import builders
from tests.builders import ts


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(df, folder, name):
    """Append one file of ``df`` into the landing folder (``name`` labels the delivery)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_feed_stream_reads_each_file_once(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    name = "landing/transactions/transactions_20240125T0600Z_src000.csv"
    # made-up delivery for the test
    lines = spark.createDataFrame(
        [(name, 1, "transaction_id,amount"), (name, 2, "T1,5.00"), (name, 3, "T2"), (name, 4, "T3,$1")],
        "file_name string, line_number long, line string",
    )
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="feed-")

    def run():
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        sfeed.start_feed_stream(stream, sfeed.FeedIngestStream(root), os.path.join(root, "_cp")).awaitTermination()

    land(lines, landing, "a")
    run()
    land(lines, landing, "b")  # the same file delivered again
    run()
    assert rows_of(sfeed.read_parsed(spark, root)) == rows_of(feed.ingest_feed(lines, "transactions"))
    assert rows_of(sfeed.read_bad_lines(spark, root)) == rows_of(feed.feed_bad_lines(lines))
    assert {x.transaction_id: x.amount for x in sfeed.read_parsed(spark, root).collect()} == {"T1": 5.0, "T3": None}


def test_a_file_delivered_twice_in_one_batch_counts_once(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    name = "landing/transactions/transactions_20240125T0600Z_src000.csv"
    # made-up delivery for the test
    lines = spark.createDataFrame(
        [
            (name, 1, "transaction_id,employee_id,benefit_account_id,merchant,amount,timestamp,category"),
            (name, 2, "T1,E001,BA1001,Gym,5.00,2024-01-05T10:00:00Z,gym"),
            (name, 3, "too,short"),
        ],
        "file_name string, line_number long, line string",
    )
    root = tempfile.mkdtemp(prefix="feed-")
    sfeed.FeedIngestStream(root).process(lines.unionByName(lines), 0)
    assert [x.transaction_id for x in sfeed.read_parsed(spark, root).collect()] == ["T1"]
    assert [x.line_number for x in sfeed.read_bad_lines(spark, root).collect()] == [3]


def test_merge_stream_is_order_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _, _, tx, _ = builders.golden(spark)
    early = "landing/transactions/transactions_20240125T0600Z_src000.csv"
    late = "landing/transactions/transactions_20240126T0600Z_src000.csv"
    header = "transaction_id,employee_id,benefit_account_id,merchant,amount,timestamp,category"
    # made-up deliveries for the test: the later file restates T90001 again
    lines = spark.createDataFrame(
        [
            (early, 1, header),
            (early, 2, "T90001,E001,BA1001,Gym One,36.00,2024-01-05T10:00:00Z,gym"),
            (late, 1, header),
            (late, 2, "T90001,E001,BA1001,Gym One,37.00,2024-01-05T10:00:00Z,gym"),
            (late, 3, "T99999,E001,BA1001,New,1.00,2024-01-25T10:00:00Z,gym"),
        ],
        "file_name string, line_number long, line string",
    )
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="merge-")
    worker = sfeed.MergeDeliveriesStream(root)
    worker.initialize(staging.stage_transactions(tx))
    land(lines.where(F.col("file_name") == late), landing, "a")  # the later file lands first
    land(lines.where(F.col("file_name") == early), landing, "b")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    sfeed.start_feed_stream(stream, worker, os.path.join(root, "_cp")).awaitTermination()
    merged = {x.transaction_id: x.amount for x in sfeed.read_merged(spark, root).collect()}
    assert merged["T90001"] == 37.0 and merged["T99999"] == 1.0 and len(merged) == 8


def test_employee_merge_stream_applies_status_changes(spark, small_dir):
    from perkline import jobs
    from perkline.plans import deliveries as dl
    from perkline.sources.tables import read_feed_lines

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    mo = jobs.load_models(spark, small_dir)
    lines = read_feed_lines(spark, small_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="merge-emp-")
    for name in [r.file_name for r in lines.select("file_name").distinct().collect()]:
        land(lines.where(F.col("file_name") == name), landing, name)
    worker = sfeed.MergeDeliveriesStream(root, "employees")
    worker.initialize(mo.stg_employees)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 3).parquet(landing)
    sfeed.start_feed_stream(stream, worker, os.path.join(root, "_cp")).awaitTermination()
    expected = dl.merge_employee_deliveries(mo.stg_employees, lines)
    assert rows_of(sfeed.read_merged(spark, root, "employees")) == rows_of(expected)
