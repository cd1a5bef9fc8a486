"""Connected components: long chains, stars, loops and empty graphs."""

from __future__ import annotations

import random

from perkline.operators.graph import connected_components


def test_chains_are_one_component_after_few_rounds(spark):
    ids = list(range(600))
    random.Random(1).shuffle(ids)
    edges = list(zip(ids[:400], ids[1:400])) + list(zip(ids[400:], ids[401:])) + [(900, 900)]
    rounds = []
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"), rounds.append)
    labels = {r["node"]: r["component"] for r in found.collect()}
    assert {labels[i] for i in ids[:400]} == {min(ids[:400])}
    assert {labels[i] for i in ids[400:]} == {min(ids[400:])}
    assert labels[900] == 900
    assert len(rounds) <= 20


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
