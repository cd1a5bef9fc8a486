"""Approximate reports within their bounds, sampling, components and imputation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from perkline import jobs
from perkline.plans import analytics as an


def test_approx_distinct_within_five_percent(spark, medium_dir):
    fact = jobs.load_models(spark, medium_dir).fact
    exact = {r[0]: r[1] for r in fact.groupBy("benefit_type").agg(F.count_distinct("merchant")).collect()}
    for r in an.approx_distinct_merchants_by_type(fact).collect():
        assert abs(r.distinct_merchants - exact[r.benefit_type]) <= 0.05 * max(exact[r.benefit_type], 1)
    dated = fact.where("transaction_timestamp is not null")
    months = {
        r[0]: r[1]
        for r in dated.groupBy(F.trunc(F.col("transaction_timestamp").cast("date"), "month")).agg(
            F.count_distinct("employee_id")
        ).collect()
    }
    got = {r.month: r.distinct_spenders for r in an.approx_distinct_spenders_by_month(fact).collect()}
    assert set(got) == set(months)
    for month, n in months.items():
        assert abs(got[month] - n) <= 0.05 * max(n, 1)


def test_quantiles_are_present_values_near_target_rank(spark, small_dir):
    fact = jobs.load_models(spark, small_dir).fact
    groups = defaultdict(list)
    for r in fact.where("amount is not null").select("category", "amount").collect():
        groups[r.category].append(r.amount)
    for r in an.approx_amount_quantiles_by_category(fact).collect():
        values = sorted(groups[r.category])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_merchants_exact_shares(spark, small_dir):
    fact = jobs.load_models(spark, small_dir).fact
    merchants = [r.merchant for r in fact.select("merchant").collect()]
    counts = Counter(merchants)
    total = len(merchants)
    got = {r.merchant: r.est_share for r in an.approx_heavy_merchants(fact).collect()}
    assert set(got) == {m for m, c in counts.items() if c / total >= 0.01}
    for m, share in got.items():
        assert abs(share - counts[m] / total) <= 0.001


def test_sample_sizes_and_determinism(spark, small_dir):
    q = jobs.load_models(spark, small_dir).quarantine
    sizes = Counter(r.rejection_reason for r in q.select("rejection_reason").collect())
    first = an.sample_quarantine_for_review(q, k=5, seed=3).collect()
    got = Counter(r.rejection_reason for r in first)
    assert got == {reason: min(5, n) for reason, n in sizes.items()}
    again = an.sample_quarantine_for_review(q, k=5, seed=3).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    rows = Counter(tuple(r) for r in q.select("transaction_id", "employee_id", "merchant", "amount", "rejection_reason").collect())
    assert all(rows[tuple(r)] > 0 for r in first)


def test_components_match_union_find(spark, small_dir):
    enriched = jobs.load_models(spark, small_dir).enriched
    edges = [
        (r.employee_id, r.account_employee_id)
        for r in enriched.select("employee_id", "account_employee_id").collect()
        if r.employee_id is not None and r.account_employee_id is not None and r.employee_id != r.account_employee_id
    ]
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    smallest = {root: min(ns) for root, ns in members.items()}
    edge_rows = Counter(find(a) for a, _ in edges)
    got = {r.employee_id: r for r in an.cross_usage_components(enriched).collect()}
    assert set(got) == set(parent)
    for node, row in got.items():
        root = find(node)
        assert row.component_id == smallest[root]
        assert row.component_size == len(members[root])
        assert row.edge_rows == edge_rows[root]


def test_category_imputation_beats_guessing_on_held_out_rows(spark, medium_dir):
    mo = jobs.load_models(spark, medium_dir)
    valid = [r.valid_category for r in mo.lookup.collect()]
    labelled = mo.enriched.where(F.col("category").isin(valid) & F.col("merchant").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = an.category_model(train, mo.lookup)
    scored = test.withColumn("merchant_key", F.lower("merchant")).join(model, on="merchant_key")
    accuracy = scored.agg(F.avg((F.col("proposed_category") == F.col("category")).cast("double"))).collect()[0][0]
    majority = test.groupBy("category").count().agg(F.max("count")).collect()[0][0] / test.count()
    assert accuracy > 0.6 and accuracy > majority


def test_anomaly_scores_cover_every_fact_row(spark, small_dir):
    fact = jobs.load_models(spark, small_dir).fact
    scores = an.transaction_anomaly_scores(fact)
    assert scores.count() == fact.count()
    assert scores.where("anomaly_score is null or anomaly_score < 0").count() == 0


def test_anomaly_scores_of_rows_worked_out_by_hand(spark):
    noon = datetime(2024, 5, 1, 12)
    rows = [(i, "E1", "MEALS", "Cafe", 10.0, noon) for i in range(24)] + [(24, "E1", "MEALS", None, 10.0, noon)]
    rows += [(25, "E2", "TRAVEL", None, 1.0, noon), (26, "E2", "TRAVEL", None, 3.0, noon)]
    fact = spark.createDataFrame(
        rows, "transaction_id int, employee_id string, benefit_type string, merchant string, amount double, transaction_timestamp timestamp"
    )
    got = {r["transaction_id"]: r for r in an.transaction_anomaly_scores(fact).collect()}
    assert len(got) == 27
    assert [got[i]["anomaly_score"] for i in (0, 24, 25, 26)] == [0.0, 1.0, 1.0, 1.0]
    assert [got[i]["merchant_share"] for i in (0, 24, 25)] == [24 / 25, 1 / 25, 1.0]
    assert [got[i]["amount_z_type"] for i in (24, 25, 26)] == [0.0, -1.0, 1.0]
    assert all(r["hour_share"] == 1.0 for r in got.values())


def test_anomaly_scores_work_out_the_accepted_rows_once(spark, tmp_path):
    rows = [("T1", "E1", "meals", "A", 10.0), ("T2", "E1", "meals", None, 30.0), ("T3", None, None, "B", None)]
    fact = spark.createDataFrame(rows, "transaction_id string, employee_id string, benefit_type string, merchant string, amount double")
    fact.withColumn("transaction_timestamp", F.expr("timestamp_ntz'2024-01-31 10:00:00'")).write.parquet(str(tmp_path / "fact"))
    scores = an.transaction_anomaly_scores(spark.read.parquet(str(tmp_path / "fact")))
    assert not [f for f in scores.inputFiles() if str(tmp_path) in f]
    got = {r["transaction_id"]: (r["amount_z_employee"], r["merchant_share"], r["hour_share"]) for r in scores.collect()}
    assert got == {"T1": (-1.0, 0.5, 1.0), "T2": (1.0, 0.5, 1.0), "T3": (0.0, 1.0, 1.0)}
