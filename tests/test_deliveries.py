"""Latest-delivery-wins upserts against a plain-Python application of the deliveries."""

from __future__ import annotations

from perkline import jobs
from perkline.operators.upsert import upsert_latest, upsert_ordered
from perkline.plans import deliveries as dl
from perkline.sources.tables import read_feed_lines


def python_upsert(current, deliveries, key, order):
    applied = {}
    for d in sorted(deliveries, key=lambda r: tuple(r[c] for c in order)):
        applied[d[key]] = d
    kept = [r for r in current if r[key] not in applied]
    return kept + list(applied.values())


def canon(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


def test_transaction_merge_matches_python(spark, small_dir):
    mo = jobs.load_models(spark, small_dir)
    lines = read_feed_lines(spark, small_dir)
    columns = mo.stg_transactions.columns
    current = [r.asDict() for r in mo.stg_transactions.collect()]
    deliveries = [r.asDict() for r in dl.staged_transaction_deliveries(lines).collect()]
    expected = python_upsert(current, deliveries, "transaction_id", dl.DELIVERY_ORDER)
    got = [r.asDict() for r in dl.merge_transaction_deliveries(mo.stg_transactions, lines).collect()]
    assert canon(got, columns) == canon(expected, columns)


def test_employee_merge_applies_status_changes(spark, odd_dir):
    mo = jobs.load_models(spark, odd_dir)
    lines = read_feed_lines(spark, odd_dir)
    columns = mo.stg_employees.columns
    current = [r.asDict() for r in mo.stg_employees.collect()]
    deliveries = [r.asDict() for r in dl.staged_employee_deliveries(lines).collect()]
    expected = python_upsert(current, deliveries, "employee_id", dl.DELIVERY_ORDER)
    got = [r.asDict() for r in dl.merge_employee_deliveries(mo.stg_employees, lines).collect()]
    assert canon(got, columns) == canon(expected, columns)


def test_reapplying_changes_nothing_and_order_does_not_matter(spark):
    current = spark.createDataFrame([("k1", 1, None, None), ("k1", 2, None, None), ("k2", 3, None, None)],
                                    "id string, v long, t long, f string")
    d1 = spark.createDataFrame([("k1", 10, 1, "a")], "id string, v long, t long, f string")
    d2 = spark.createDataFrame([("k1", 20, 2, "b"), ("k3", 30, 1, "a")], "id string, v long, t long, f string")
    once = upsert_latest(current.select("id", "v"), d1.unionByName(d2), "id", ["t", "f"])
    assert sorted(map(tuple, once.collect())) == [("k1", 20), ("k2", 3), ("k3", 30)]
    twice = upsert_latest(once, d1.unionByName(d2), "id", ["t", "f"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    later_first = upsert_ordered(upsert_ordered(current, d2, "id", ["t", "f"]), d1, "id", ["t", "f"])
    in_order = upsert_ordered(upsert_ordered(current, d1, "id", ["t", "f"]), d2, "id", ["t", "f"])
    assert sorted(map(tuple, later_first.collect()), key=repr) == sorted(map(tuple, in_order.collect()), key=repr)
