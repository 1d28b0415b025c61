"""Bursts of activity on deals, and customers counted over any period from
stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import quarter_from_index, quarter_index
from quotaflow.functions.numbers import rounded_pct

#: Days without activity that end a burst.
QUIET_DAYS = 14
#: Base-2 logarithm of the accounts that a sketch counts exactly; beyond them
#: the standard error is about one percent.
SKETCH_SIZE = 13


def activity_days(activities: DataFrame) -> DataFrame:
    """Activities per deal and day. A deal that holds much of the log brings no
    more rows to what follows than it has days."""
    return activities.filter("activity_date is not null").groupBy("opportunity_id", "activity_date").agg(F.count(F.lit(1)).alias("activities"))


def touch_campaigns(days: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Bursts of activity per deal, from its ``activity_days``: their first and
    last day, the days with activity and the activities. A burst ends before
    ``quiet_days`` or more days in a row on which nothing happens."""
    burst = F.session_window(F.col("activity_date").cast("timestamp_ntz"), f"{quiet_days} days")
    return days.groupBy("opportunity_id", burst).agg(
        F.min("activity_date").alias("first_day"), F.max("activity_date").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"), F.sum("activities").alias("activities"),
    ).drop("session_window")


def deal_touch_campaigns(deals: DataFrame, activities: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Closed valid deals by the number of bursts of activity up to their close,
    with their win rate, activities per burst, and days from the first burst's
    start to the last one's end. Deals without activity have no burst."""
    closed = deals.filter(F.col("is_closed") & F.col("is_valid_account")).select("opportunity_id", "is_won", "closed_date")
    before = activity_days(activities).join(closed.select("opportunity_id", "closed_date"), "opportunity_id").filter("closed_date is null or activity_date <= closed_date")
    worked = touch_campaigns(before, quiet_days).groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("activities").alias("activities"), F.date_diff(F.max("last_day"), F.min("first_day")).alias("days"),
    )
    zero = F.lit(0).cast("long")
    counted = closed.join(worked, "opportunity_id", "left").groupBy(F.coalesce("campaigns", zero).alias("campaigns")).agg(
        F.count(F.lit(1)).alias("closed_deals"), F.count_if("is_won").alias("won_deals"), F.sum("activities").alias("activities"), F.avg("days").alias("avg_days_worked"),
    )
    per_burst = F.try_divide("activities", F.col("campaigns") * F.col("closed_deals"))
    return counted.select("campaigns", "closed_deals", "won_deals", rounded_pct("won_deals", "closed_deals", 1).alias("win_rate_pct"), per_burst.alias("activities_per_campaign"), "avg_days_worked")


def account_sketches(facts: DataFrame) -> DataFrame:
    """Per close quarter and office, a sketch of the accounts with a valid win.
    Sketches of any quarters and offices can be merged later."""
    wins = facts.filter(F.col("is_won") & F.col("is_valid_account") & F.col("closed_quarter").isNotNull())
    return wins.groupBy("closed_quarter", "account_office").agg(F.theta_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"))


def accounts_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct accounts sold to per office, and by all offices together, in
    every range of quarters that starts and ends with a win there."""
    merged = F.theta_union_agg("accounts", SKETCH_SIZE).alias("accounts")
    held = sketches.select(quarter_index("closed_quarter").alias("at"), "account_office", "accounts", F.lit(False).alias("all_offices"))
    every = held.groupBy("at").agg(merged).select("at", F.lit(None).cast("string").alias("account_office"), "accounts", F.lit(True).alias("all_offices"))
    held = held.unionByName(every)
    starts = held.select(F.col("at").alias("first"), F.col("account_office").alias("office"), F.col("all_offices").alias("together"))
    same = F.col("account_office").eqNullSafe(F.col("office")) & (F.col("all_offices") == F.col("together"))
    # Quarters and offices are few, whatever the number of deals.
    ranges = held.join(starts, same & (F.col("at") >= F.col("first")))
    so_far = Window.partitionBy("all_offices", "account_office", "first").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.withColumn("so_far", F.theta_union_agg("accounts", SKETCH_SIZE).over(so_far))
    return counted.select(
        "all_offices", "account_office", quarter_from_index("first").alias("from_quarter"), quarter_from_index("at").alias("to_quarter"),
        F.theta_sketch_estimate("so_far").alias("accounts"),
    )


# DuckDB statements over the star schema, given as tables.
DEAL_TOUCH_CAMPAIGNS_SQL = f"""
WITH closed AS (SELECT opportunity_id, is_won, closed_date FROM opportunity_facts WHERE is_closed AND is_valid_account),
acts AS (
    SELECT opportunity_id, activity_date FROM activity_facts JOIN closed USING (opportunity_id)
    WHERE activity_date IS NOT NULL AND (closed_date IS NULL OR activity_date <= closed_date)
),
marked AS (
    SELECT *, coalesce(activity_date - lag(activity_date) OVER (PARTITION BY opportunity_id ORDER BY activity_date) > {QUIET_DAYS}, TRUE) AS starts FROM acts
),
worked AS (
    SELECT opportunity_id, count(*) FILTER (WHERE starts) AS campaigns, count(*) AS activities, max(activity_date) - min(activity_date) AS days
    FROM marked GROUP BY ALL
)
SELECT coalesce(campaigns, 0) AS campaigns, count(*) AS closed_deals, count(*) FILTER (WHERE is_won) AS won_deals,
       round(100 * won_deals::DECIMAL(18, 0) / closed_deals, 1)::DOUBLE AS win_rate_pct,
       sum(activities) / (coalesce(campaigns, 0) * count(*)) AS activities_per_campaign, avg(days) AS avg_days_worked
FROM closed LEFT JOIN worked USING (opportunity_id) GROUP BY coalesce(campaigns, 0)
"""

ACCOUNTS_BY_PERIOD_SQL = """
WITH wins AS (SELECT closed_quarter AS q, account_office, account_id FROM opportunity_facts WHERE is_won AND is_valid_account AND closed_quarter IS NOT NULL),
held AS (SELECT FALSE AS all_offices, * FROM wins UNION ALL SELECT TRUE, q, NULL, account_id FROM wins),
ends AS (SELECT DISTINCT all_offices, account_office, q FROM held)
SELECT a.all_offices, a.account_office, a.q AS from_quarter, b.q AS to_quarter, count(DISTINCT h.account_id) AS accounts
FROM ends a
JOIN ends b ON a.all_offices = b.all_offices AND a.account_office IS NOT DISTINCT FROM b.account_office AND a.q <= b.q
JOIN held h ON a.all_offices = h.all_offices AND a.account_office IS NOT DISTINCT FROM h.account_office AND h.q BETWEEN a.q AND b.q
GROUP BY ALL
"""
