"""Samples that don't depend on row order, quoted fields, and tags of shared ids."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from perkline.functions.csv_text import split_fields
from perkline.plans.analytics import sample_per_group
from perkline.schemas import COLUMN_TAGS


def test_sample_depends_on_rows_and_seed_only(spark):
    rows = [("a", i % 40, None) for i in range(80)] + [("b", 1, "x")] * 5
    forward = spark.createDataFrame(rows, "g string, v long, t string")
    backward = spark.createDataFrame(rows[::-1], forward.schema).repartition(7)
    pick = lambda df, seed: Counter(map(tuple, sample_per_group(df, "g", 10, seed).collect()))
    assert pick(forward, 3) == pick(backward, 3)
    assert pick(forward, 3) != pick(forward, 4)
    assert pick(forward, 3)[("b", 1, "x")] == 5


def test_commas_after_an_open_quote_do_not_split(spark):
    lines = ['a,"b,c', 'a,"b,c",d', '"x ""y"", z",,', "a,b", ""]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r["f"] for r in df.orderBy("i").select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", '"b,c'], ["a", '"b,c"', "d"], ['"x ""y"", z"', "", ""], ["a", "b"], [""]]


def test_domains_of_employee_ids():
    assert COLUMN_TAGS["stg_benefit_accounts"]["employee_id"][1] == "people"
    assert COLUMN_TAGS["stg_transactions"]["employee_id"][1] == "people"
    assert COLUMN_TAGS["int_transactions_enriched"]["account_employee_id"][1] == "quality"
