"""Ordered patterns of sales activities behind won deals."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.numbers import rounded_pct


def activity_days(facts: DataFrame, activities: DataFrame) -> DataFrame:
    """Per closed valid deal, ``is_won`` and ``days``, the types of activity on
    each day up to its close, in order; deals without any are left out."""
    deals = facts.filter(F.col("is_valid_account") & F.col("is_closed") & F.col("closed_date").isNotNull())
    touches = activities.filter("activity_type is not null and activity_date is not null").select("opportunity_id", "activity_date", "activity_type").distinct()
    touches = touches.join(deals.select("opportunity_id", "is_won", "closed_date"), "opportunity_id").filter("activity_date <= closed_date")
    days = touches.groupBy("opportunity_id", "is_won", "activity_date").agg(F.array_sort(F.collect_list("activity_type")).alias("types"))
    in_order = F.array_sort(F.collect_list(F.struct("activity_date", "types")))
    return days.groupBy("opportunity_id", "is_won").agg(in_order.alias("days")).select("is_won", F.transform("days", lambda d: d["types"]).alias("days"))


def patterns_shown(days: Column, patterns: list[list[str]]) -> Column:
    """Numbers of the patterns whose types occur in their order, each on a later
    day. ``patterns`` holds the beginnings of each of its patterns too."""
    tree: dict = {}
    for i, pattern in enumerate(patterns):
        node = tree
        for kind in pattern:
            node = node.setdefault(kind, {})
        node[None] = i

    def shown(deals: pa.Array) -> pa.Array:
        out = []
        for deal in deals.to_pylist():
            following: dict[str, int] = {}  # from each day on, the next day with each type
            next_day = [following]
            for i in range(len(deal) - 1, -1, -1):
                following = {**following, **dict.fromkeys(deal[i], i)}
                next_day.append(following)
            next_day.reverse()
            found, open_nodes = [], [(tree, 0)]
            while open_nodes:
                node, day = open_nodes.pop()
                for kind, child in node.items():
                    if kind is None:
                        found.append(child)
                    elif kind in next_day[day]:
                        open_nodes.append((child, next_day[day][kind] + 1))
            out.append(found)
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(shown, "array<int>")(days)


def winning_activity_sequences(facts: DataFrame, activities: DataFrame, stored_days: str, share: float = 0.05) -> DataFrame:
    """Patterns of activity types that at least this ``share`` of won deals
    show, with the won and lost deals that show them and their win rate.

    Types of a pattern follow each other on later days, with any others in
    between. Each deal's days are written to the new folder ``stored_days``.
    How many patterns there are depends on ``share``, not on the number of deals.
    """
    spark = facts.sparkSession
    activity_days(facts, activities).write.parquet(stored_days)
    days = spark.read.parquet(stored_days)
    won = days.filter("is_won")
    all_won = facts.filter(F.col("is_valid_account") & F.col("is_won") & F.col("closed_date").isNotNull()).count()
    needed = max(1, int((Decimal(str(share)) * all_won).to_integral_value(ROUND_CEILING)))
    with_days = won.count()
    if with_days < needed:
        patterns = []
    else:
        # Half a deal less than needed, so that rounding keeps none out; a pattern of n types has n days.
        miner = PrefixSpan(minSupport=(needed - 0.5) / with_days, maxPatternLength=2**31 - 1, sequenceCol="days")
        frequent = miner.findFrequentSequentialPatterns(won).filter(F.col("freq") >= needed)
        patterns = [[day[0] for day in r.sequence] for r in frequent.collect() if all(len(day) == 1 for day in r.sequence)]
    numbers = days.select("is_won", F.explode(patterns_shown(F.col("days"), patterns)).alias("number"))
    counts = numbers.groupBy("number").agg(F.count_if("is_won").alias("won_deals"), F.count_if(~F.col("is_won")).alias("lost_deals"))
    names = spark.createDataFrame([(i, " > ".join(p)) for i, p in enumerate(patterns)], "number int, pattern string")
    rate = rounded_pct("won_deals", F.col("won_deals") + F.col("lost_deals"), 1)
    return counts.join(names, "number").select("pattern", "won_deals", "lost_deals", rate.alias("win_rate_pct"))
