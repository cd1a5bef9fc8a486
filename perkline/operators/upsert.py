"""Latest-wins upserts of delivered records into a table.

Each delivery replaces every current row with its key; among several
deliveries of one key the last in delivery order wins. The latest delivery per
key is chosen with ``max_by`` over a struct of the ordering columns, an
aggregate that combines map-side, so a key delivered very often does not
gather its deliveries in one task. Keys never delivered keep all their rows.
Applying the same deliveries twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(deliveries: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The last delivery of each non-NULL key by ``order``, projected to ``columns``."""
    value = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        deliveries.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(value, rank).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in columns])
    )


def upsert_latest(current: DataFrame, deliveries: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``current`` with each delivered key's rows replaced by its latest delivery.

    ``deliveries`` must carry ``current``'s columns plus the ``order`` columns.
    """
    columns = current.columns
    latest = latest_per_key(deliveries, key, order, columns)
    untouched = current.join(latest.select(key), on=key, how="left_anti").select(*columns)
    return untouched.unionByName(latest)


def upsert_ordered(current: DataFrame, deliveries: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Like ``upsert_latest``, for a table that keeps each delivered row's ``order`` columns.

    Rows that came from a delivery carry their order values; original rows carry
    NULLs there. A stored delivery competes with new deliveries of its key, so
    applying files out of delivery order, or applying one twice, still leaves
    the latest delivery in place.
    """
    columns = current.columns
    delivered_keys = deliveries.where(F.col(key).isNotNull()).select(key).distinct()
    stored = current.where(F.col(order[0]).isNotNull()).join(delivered_keys, on=key, how="left_semi")
    candidates = stored.select(*columns).unionByName(deliveries.select(*columns))
    latest = latest_per_key(candidates, key, order, columns)
    untouched = current.join(delivered_keys, on=key, how="left_anti").select(*columns)
    return untouched.unionByName(latest)
