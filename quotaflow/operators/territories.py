"""Rep territories: connected components of reps who sell to shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators.components import connected_components


def rep_territory_components(facts: DataFrame, reps: DataFrame, work_dir: str) -> DataFrame:
    """One row per rep with its component id (the smallest rep id in the
    component) and the component size.

    Reps are linked by valid deals with a shared account: each rep of an
    account to the account's smallest one, so a large account gives as many
    links as it has reps. ``work_dir`` is a folder that all executors share.
    """
    rep_ids = reps.select("salesperson_id").filter(F.col("salesperson_id").isNotNull()).distinct()
    sold = (
        facts.filter(F.col("is_valid_account"))
        .select("salesperson_id", "account_id")
        .distinct()
        .join(rep_ids, "salesperson_id", "left_semi")
    )
    first = sold.groupBy("account_id").agg(F.min("salesperson_id").alias("b"))
    parts = connected_components(sold.join(first, "account_id").select(F.col("salesperson_id").alias("a"), "b"), work_dir)
    component = F.coalesce("component", "salesperson_id").alias("component_id")
    placed = rep_ids.join(parts.withColumnRenamed("node", "salesperson_id"), "salesperson_id", "left").select("salesperson_id", component)
    sizes = placed.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return placed.join(sizes, "component_id").select("salesperson_id", "component_id", "component_size")
