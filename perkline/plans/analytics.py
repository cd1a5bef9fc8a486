"""Analytics over accepted and rejected transactions.

Approximate distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which combine
map-side and keep a fixed size per group however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from perkline.functions import month_start
from perkline.operators.graph import connected_components
from perkline.session import stored

#: Relative standard deviation of the distinct-count sketches; 1% keeps the
#: estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_merchants_by_type(fact: DataFrame) -> DataFrame:
    """Estimated distinct merchants (case-sensitive, NULL not counted) per benefit type."""
    return fact.groupBy("benefit_type").agg(
        F.approx_count_distinct("merchant", DISTINCT_RSD).cast("double").alias("distinct_merchants")
    )


def approx_distinct_spenders_by_month(fact: DataFrame) -> DataFrame:
    """Estimated distinct spending employees per month (UTC)."""
    dated = fact.where(F.col("transaction_timestamp").isNotNull())
    return dated.groupBy(month_start("transaction_timestamp").alias("month")).agg(
        F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("double").alias("distinct_spenders")
    )


def approx_amount_quantiles_by_category(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted amounts per category.

    Each value is an amount present in the group, within ``n / QUANTILE_ACCURACY``
    ranks of the exact one.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (
        fact.where(F.col("amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select("category", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_heavy_merchants(fact: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Merchants (NULL included) holding at least ``threshold`` of accepted rows.

    Counts per merchant are combined map-side, so one pass over the fact yields
    exact shares (error zero, inside any stated bound); the total is a scalar
    over the per-merchant counts, not a second scan.
    """
    counts = fact.groupBy("merchant").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select("merchant", (F.col("_n") / total).alias("est_share"))
    return shares.where(F.col("est_share") >= threshold)


def sample_per_group(df: DataFrame, group: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows per ``group`` value, chosen uniformly without replacement.

    Rows are ranked by a hash of the seed and their values within their group and the
    first ``k`` kept; identical rows are told apart by a copy number. Spark applies the ``row_number() <= k`` limit inside each task
    before the shuffle, so a group of any size sends at most ``k`` rows per
    task across the network. The same rows and seed give the same sample, whatever
    order the rows come in.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    values = F.to_json(F.struct(*df.columns))
    keyed = copies.withColumn("_key", F.xxhash64(F.lit(seed), "_copy", values)).drop("_copies", "_copy")
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_key", *df.columns))
    return keyed.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_key", "_rank")


def sample_quarantine_for_review(quarantine: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """A uniform sample of up to ``k`` quarantined rows per rejection reason."""
    rows = quarantine.select("transaction_id", "employee_id", "merchant", "amount", "rejection_reason")
    return sample_per_group(rows, "rejection_reason", k, seed)


def cross_usage_components(enriched: DataFrame) -> DataFrame:
    """Groups of employees linked by spending on each other's accounts.

    Every enriched row whose spender and account owner are both known and differ
    is an undirected edge. Each employee on an edge gets its component's
    smallest id, the component's size and the number of edge rows inside it.
    """
    edges = enriched.where(
        F.col("employee_id").isNotNull()
        & F.col("account_employee_id").isNotNull()
        & (F.col("employee_id") != F.col("account_employee_id"))
    ).select(F.col("employee_id").alias("src"), F.col("account_employee_id").alias("dst"))
    pair_rows = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    labels = connected_components(pair_rows.select("src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    edge_rows = (
        pair_rows.join(labels.withColumnRenamed("node", "src"), on="src")
        .groupBy("component")
        .agg(F.sum("rows").cast("long").alias("edge_rows"))
    )
    out = labels.join(sizes, on="component").join(edge_rows, on="component", how="left")
    return out.select(
        F.col("node").alias("employee_id"),
        F.col("component").alias("component_id"),
        "component_size",
        F.coalesce(F.col("edge_rows"), F.lit(0)).cast("long").alias("edge_rows"),
    )


def category_model(enriched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each merchant's usual category, learned from rows whose category is on the allow-list.

    Merchants are matched case-insensitively (``merchant_key``). ``confidence``
    is the share of the merchant's labelled rows in that category and
    ``support`` their number. Counting is two-stage, so a dominant merchant
    costs one partial count per task.
    """
    valid = lookup.select(F.col("valid_category").alias("category")).distinct()
    labelled = enriched.where(F.col("merchant").isNotNull()).join(valid, on="category", how="left_semi")
    counts = labelled.groupBy(F.lower("merchant").alias("merchant_key"), "category").agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = counts.groupBy("merchant_key").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("category").alias("category"))).alias("_best"),
        F.sum("_n").alias("support"),
    )
    return best.select(
        "merchant_key",
        F.col("_best.category").alias("proposed_category"),
        ((-F.col("_best.neg")) / F.col("support")).alias("confidence"),
        F.col("support").cast("long").alias("support"),
    )


def merchant_category_imputation(enriched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Proposed categories for rows whose category is NULL or not on the allow-list.

    The proposal is the merchant's usual category (see ``category_model``);
    ``proposed_category`` is NULL when the merchant has no labelled rows.
    """
    valid = lookup.select(F.col("valid_category").alias("category")).distinct()
    unmapped = enriched.join(valid, on="category", how="left_anti")
    model = category_model(enriched, lookup)
    joined = unmapped.withColumn("merchant_key", F.lower("merchant")).join(model, on="merchant_key", how="left")
    return joined.select(
        "transaction_id",
        "merchant",
        "benefit_type",
        "category",
        "proposed_category",
        "confidence",
        F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
    )


def _zscore(value: Column, mean: Column, std: Column) -> Column:
    return F.when(std > 0, (value - mean) / std).otherwise(F.lit(0.0))


def _with_history(rows: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Join grouped statistics back to ``rows``; NULL keys match each other, as they do in a grouping."""
    history = history.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(history, same, "left").drop(*[f"_of_{k}" for k in keys])


def transaction_anomaly_scores(fact: DataFrame) -> DataFrame:
    """Score accepted transactions for unusual amount, merchant or hour.

    * ``amount_z_type`` and ``amount_z_employee``: z-scores of the amount against
      the benefit type's and the employee's accepted amounts;
    * ``merchant_share``: share of the employee's transactions at this merchant
      (rare for the employee means unusual);
    * ``hour_share``: share of the benefit type's transactions in this UTC hour.

    ``anomaly_score`` is the largest absolute z-score plus penalties for a
    merchant seen in under 5% and an hour seen in under 1% of the history. Rows
    without a merchant count as one merchant.
    History statistics are grouped aggregates joined back on their keys, never
    windows over a whole employee or type, so a dominant key is not sorted in
    one task. The accepted rows are stored first, as every statistic reads them, and
    statistics are joined with each other before they meet the rows.
    """
    rows = fact.select(
        "transaction_id",
        "employee_id",
        "benefit_type",
        "merchant",
        "amount",
        F.hour("transaction_timestamp").alias("hour"),
    )
    base = stored(rows, "accepted")
    by_type = base.groupBy("benefit_type").agg(
        F.avg("amount").alias("_type_mean"),
        F.stddev_pop("amount").alias("_type_std"),
        F.count(F.lit(1)).alias("_type_n"),
    )
    by_emp = base.groupBy("employee_id").agg(
        F.avg("amount").alias("_emp_mean"),
        F.stddev_pop("amount").alias("_emp_std"),
        F.count(F.lit(1)).alias("_emp_n"),
    )
    emp_merchant = base.groupBy("employee_id", "merchant").agg(F.count(F.lit(1)).alias("_em_n"))
    type_hour = base.groupBy("benefit_type", "hour").agg(F.count(F.lit(1)).alias("_th_n"))
    j = _with_history(base, _with_history(type_hour, by_type, ["benefit_type"]), ["benefit_type", "hour"])
    j = _with_history(j, _with_history(emp_merchant, by_emp, ["employee_id"]), ["employee_id", "merchant"])
    scored = j.select(
        "transaction_id",
        "employee_id",
        "benefit_type",
        "merchant",
        "amount",
        _zscore(F.col("amount"), F.col("_type_mean"), F.col("_type_std")).alias("amount_z_type"),
        _zscore(F.col("amount"), F.col("_emp_mean"), F.col("_emp_std")).alias("amount_z_employee"),
        (F.col("_em_n") / F.col("_emp_n")).alias("merchant_share"),
        (F.col("_th_n") / F.col("_type_n")).alias("hour_share"),
    )
    score = (
        F.greatest(F.abs(F.coalesce("amount_z_type", F.lit(0.0))), F.abs(F.coalesce("amount_z_employee", F.lit(0.0))))
        + F.when(F.col("merchant_share") < 0.05, F.lit(1.0)).otherwise(F.lit(0.0))
        + F.when(F.col("hour_share") < 0.01, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return scored.withColumn("anomaly_score", score)
