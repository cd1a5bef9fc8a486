"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction: a large-star step links every larger neighbour of a
node to the smallest id around it, a small-star step does the same for the smaller
ones. Each step keeps components whole and never adds edges; when nothing changes,
every component is a star around its smallest id. The number of rounds grows with
the logarithm of the number of nodes, also for long chains.

Each step is a map-side combined ``min`` and a join on the node. Both are
checkpointed to the session's shared folder: lineage stays short, a lost executor
repeats one step, and a node with very many neighbours can be split by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.session import work_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over distinct edges with ``src`` > ``dst``."""
    down = edges.select("src", "dst")
    if large:
        around = down.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        around = down
    smallest = around.groupBy("src").agg(F.min("dst").alias("hub"))
    smallest = smallest.select("src", F.least("src", "hub").alias("hub")).checkpoint()
    moved = around.join(smallest, "src")
    if large:
        linked = moved.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("hub").alias("dst"))
    else:
        linked = moved.select(F.col("dst").alias("src"), F.col("hub").alias("dst")).unionByName(
            smallest.select("src", F.col("hub").alias("dst"))
        )
    return linked.where(F.col("src") != F.col("dst")).distinct().checkpoint()


def connected_components(edges: DataFrame, on_round=None) -> DataFrame:
    """Label every node on an edge with the smallest node id of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type (direction
    ignored, NULLs not allowed). Returns ``node`` and ``component``. Runs until no
    edge changes. ``on_round``, if given, is called with the number of each round.
    """
    work_dir(edges.sparkSession)
    alone = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.col("src").alias("component"))
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    done, rounds = current.isEmpty(), 0
    while not done:
        rounds += 1
        if on_round:
            on_round(rounds)
        after = _star(_star(current, large=True), large=False)
        # Steps never add edges, so equal counts and nothing new mean equal tables.
        done = after.count() == current.count() and after.join(current, ["src", "dst"], "left_anti").isEmpty()
        current = after
    stars = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    hubs = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return stars.unionByName(hubs).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
