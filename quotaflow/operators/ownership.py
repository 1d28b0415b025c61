"""Which office owned an account when, and wins credited by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ownership_history(deliveries: DataFrame) -> DataFrame:
    """``account_id``, ``account_office`` and the days it held: ``valid_from``,
    and ``valid_to``, the day the next office took over, NULL for the last.

    ``deliveries`` holds accounts with ``delivered_on``, the day of their
    delivery. An account that a delivery leaves out keeps its office.
    """
    in_order = Window.partitionBy("account_id").orderBy("delivered_on")
    before = F.lag(F.struct("account_office")).over(in_order)
    changed = deliveries.withColumn("before", before).filter("before is null or not (before.account_office <=> account_office)")
    return changed.select("account_id", "account_office", F.col("delivered_on").alias("valid_from"), F.lead("delivered_on").over(in_order).alias("valid_to"))


def won_arr_at_close_owner(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Per close quarter and office: valid wins and their ARR by the office that
    owned the account on the close date, beside the ARR by its last office. Wins
    before an account's first delivery go to its first office. An account's
    offices are gathered in one row, so that a win meets them all at once."""
    spans = history.groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "account_office"))).alias("spans"))
    wins = facts.filter(F.col("is_won") & F.col("is_valid_account") & F.col("closed_date").isNotNull()).select("account_id", "closed_quarter", "closed_date", "arr")
    owned = wins.join(spans, "account_id", "left")
    held = F.filter("spans", lambda s: s["valid_from"] <= F.col("closed_date"))
    at_close = F.get(F.when(F.size(held) > 0, held).otherwise(F.col("spans")), F.greatest(F.size(held) - 1, F.lit(0)))
    credits = F.array(
        F.struct(at_close["account_office"].alias("account_office"), F.lit(1).alias("deals"), F.col("arr").alias("arr"), F.lit(None).cast("int").alias("latest")),
        F.struct(F.element_at("spans", -1)["account_office"].alias("account_office"), F.lit(0).alias("deals"), F.lit(None).cast("int").alias("arr"), F.col("arr").alias("latest")),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long"))
    return owned.select("closed_quarter", F.inline(credits)).groupBy("closed_quarter", "account_office").agg(
        F.sum("deals").alias("won_deals"), total("arr").alias("won_arr"), total("latest").alias("latest_won_arr")
    )
