"""Won revenue at every level, repeat buyers, how long deals stay open, and
days of unusual activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import quarter_from_index, quarter_index
from quotaflow.functions.text import trim_space
from quotaflow.operators.sql_text import quarter_index_sql

CUBE_DIMENSIONS = ["closed_quarter", "account_office", "salesperson_id", "lead_source"]
#: Days before a day that say what is usual on it.
USUAL_DAYS = 28


def _wins(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("is_won") & F.col("is_valid_account"))


def lead_source_key() -> Column:
    """Lead source without case and surrounding spaces; blank is NULL."""
    return F.nullif(F.lower(trim_space("lead_source")), F.lit(""))


def _sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def won_arr_cube(facts: DataFrame) -> DataFrame:
    """Wins, their ARR and their accounts for every choice of dimensions, from
    none to all four. ``grouped_by`` names those of a row, so that a NULL value
    and a dimension left out can be told apart. Wins are added up per account
    before they are counted at 16 levels."""
    wins = _wins(facts).withColumn("lead_source", lead_source_key())
    wins = wins.groupBy(*CUBE_DIMENSIONS, "account_id").agg(F.count(F.lit(1)).alias("n"), F.sum("arr").alias("arr"))
    levels = wins.cube(*CUBE_DIMENSIONS).agg(
        F.sum("n").alias("won_deals"), _sum_or_zero("arr").alias("won_arr"), F.count_distinct("account_id").alias("accounts"),
        *[F.grouping(c).alias(f"without_{c}") for c in CUBE_DIMENSIONS],
    )
    named = F.concat_ws(",", *[F.when(F.col(f"without_{c}") == 0, c) for c in CUBE_DIMENSIONS])
    return levels.filter("won_deals > 0").select(named.alias("grouped_by"), *CUBE_DIMENSIONS, "won_deals", "won_arr", "accounts")


def account_expansion_cohorts(facts: DataFrame) -> DataFrame:
    """Accounts by the quarter of their first win, with those that bought and
    what they bought in it and in every quarter up to the last win of all."""
    wins = _wins(facts).filter(F.col("closed_date").isNotNull())
    upsell = F.sum(F.when(F.col("opportunity_type") == "upsell", F.col("arr")))
    bought = wins.groupBy("account_id", quarter_index("closed_quarter").alias("at")).agg(F.sum("arr").alias("arr"), upsell.alias("upsell"))
    bought = bought.withColumn("first", F.min("at").over(Window.partitionBy("account_id")))
    cells = bought.groupBy("first", "at").agg(F.count(F.lit(1)).alias("buyers"), F.sum("arr").alias("arr"), F.sum("upsell").alias("upsell"))
    # One row per pair of quarters is left.
    last = cells.select(F.max("at")).scalar()
    grid = cells.filter("at = first").select("first", F.col("buyers").alias("customers"), F.explode(F.sequence("first", last)).alias("at"))
    zero = F.lit(0).cast("long")
    filled = grid.join(cells, ["first", "at"], "left").withColumns({c: F.coalesce(c, zero) for c in ("buyers", "arr", "upsell")})
    return filled.select(
        quarter_from_index("first").alias("cohort_quarter"), quarter_from_index("at").alias("quarter"), (F.col("at") - F.col("first")).alias("quarters_since"),
        "customers", "buyers", F.col("arr").alias("won_arr"), F.col("upsell").alias("won_arr_upsell"),
        F.sum("arr").over(Window.partitionBy("first").orderBy("at")).alias("cumulative_won_arr"),
    )


def sales_cycle_survival(facts: DataFrame, as_of: str = "2026-12-31") -> DataFrame:
    """Share of deals still open after so many days, per lead source, by the
    product-limit estimate: a deal that is open on ``as_of`` counts among those
    at risk for as long as it has been open. Left out are deals without a status
    or creation date, and ended ones without a close date or closed before it."""
    t = F.lit(as_of).cast("date")
    ended = F.col("status").isin("won", "lost")
    known = facts.filter(F.col("is_valid_account") & (F.col("created_date") <= t)).filter(
        F.col("status").isin("created", "qualified") | (ended & (F.col("closed_date") >= F.col("created_date")))
    )
    over = ended & (F.col("closed_date") <= t)
    days = F.datediff(F.when(over, F.col("closed_date")).otherwise(t), "created_date")
    counts = known.groupBy(lead_source_key().alias("lead_source"), days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(over).alias("ended_deals"))
    # One row per source and number of days is left.
    by_days = Window.partitionBy("lead_source").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("ended_deals") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("open_share", share).filter("ended_deals > 0").select("lead_source", "days", "at_risk", "ended_deals", "open_share")


def _median(values: Column) -> Column:
    """The median of USUAL_DAYS values."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit(USUAL_DAYS // 2 - 1)) + F.get(ordered, F.lit(USUAL_DAYS // 2))) / 2


def activity_anomalies(activities: DataFrame, k: float = 5) -> DataFrame:
    """Days on which an office's activities differ from the median of the 28
    days before by more than ``k`` times their median distance from it, taken
    as 1 at least. Days without activity count as 0 from an office's first to
    its last day."""
    daily = activities.filter(F.col("activity_date").isNotNull()).groupBy("account_office", "activity_date").agg(F.count(F.lit(1)).alias("activities"))
    span = daily.groupBy("account_office").agg(F.min("activity_date").alias("a"), F.max("activity_date").alias("b"))
    empty = span.select("account_office", F.explode(F.sequence("a", "b")).alias("activity_date"), F.lit(0).cast("long").alias("activities"))
    days = daily.union(empty).groupBy("account_office", "activity_date").agg(F.sum("activities").alias("activities"))
    before = Window.partitionBy("account_office").orderBy("activity_date").rowsBetween(-USUAL_DAYS, -1)
    judged = days.withColumn("before", F.collect_list("activities").over(before)).filter(F.size("before") == USUAL_DAYS)
    judged = judged.withColumn("usual", _median(F.col("before")))
    spread = F.greatest(F.lit(1.0), _median(F.transform("before", lambda n: F.abs(n - F.col("usual")))))
    off = F.col("activities") - F.col("usual")
    judged = judged.withColumn("spread", spread).filter(F.abs(off) > k * F.col("spread"))
    return judged.select("account_office", "activity_date", "activities", "usual", "spread", F.when(off > 0, "high").otherwise("low").alias("direction"))


# DuckDB statements over the star schema, given as tables.
_SOURCE = "nullif(lower(trim(lead_source)), '')"

WON_ARR_CUBE_SQL = f"""
WITH wins AS (SELECT * REPLACE ({_SOURCE} AS lead_source) FROM opportunity_facts WHERE is_won AND is_valid_account)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_DIMENSIONS)}) AS grouped_by, {", ".join(CUBE_DIMENSIONS)},
       count(*) AS won_deals, coalesce(sum(arr), 0)::BIGINT AS won_arr, count(DISTINCT account_id) AS accounts
FROM wins GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)}) HAVING count(*) > 0
"""

ACCOUNT_EXPANSION_COHORTS_SQL = f"""
WITH wins AS (
    SELECT account_id, {quarter_index_sql("closed_quarter")} AS q, arr, opportunity_type
    FROM opportunity_facts WHERE is_won AND is_valid_account AND closed_date IS NOT NULL
),
firsts AS (SELECT account_id, min(q) AS first FROM wins GROUP BY account_id),
cohorts AS (SELECT first, count(*) AS customers FROM firsts GROUP BY first),
grid AS (SELECT first, customers, unnest(range(first, (SELECT max(q) FROM wins) + 1)) AS q FROM cohorts),
cells AS (
    SELECT g.first, g.q, customers, count(DISTINCT w.account_id) AS buyers, coalesce(sum(arr), 0)::BIGINT AS arr,
           coalesce(sum(arr) FILTER (WHERE opportunity_type = 'upsell'), 0)::BIGINT AS upsell
    FROM grid g LEFT JOIN (SELECT * FROM wins JOIN firsts USING (account_id)) w ON w.first = g.first AND w.q = g.q GROUP BY ALL
)
SELECT (first // 4) || 'Q' || (first % 4 + 1) AS cohort_quarter, (q // 4) || 'Q' || (q % 4 + 1) AS quarter, q - first AS quarters_since,
       customers, buyers, arr AS won_arr, upsell AS won_arr_upsell, (sum(arr) OVER (PARTITION BY first ORDER BY q))::BIGINT AS cumulative_won_arr
FROM cells
"""

SALES_CYCLE_SURVIVAL_SQL = f"""
WITH known AS (
    SELECT {_SOURCE} AS lead_source, status IN ('won', 'lost') AND closed_date <= DATE '2026-12-31' AS over, created_date, closed_date
    FROM opportunity_facts
    WHERE is_valid_account AND created_date <= DATE '2026-12-31'
      AND (status IN ('created', 'qualified') OR (status IN ('won', 'lost') AND closed_date >= created_date))
),
lasted AS (SELECT lead_source, over, (CASE WHEN over THEN closed_date ELSE DATE '2026-12-31' END) - created_date AS days FROM known),
steps AS (
    SELECT e.lead_source, e.days, e.ended,
           (SELECT count(*) FROM lasted l WHERE l.lead_source IS NOT DISTINCT FROM e.lead_source AND l.days >= e.days) AS at_risk
    FROM (SELECT lead_source, days, count(*) AS ended FROM lasted WHERE over GROUP BY ALL) e
)
SELECT lead_source, days::INTEGER AS days, at_risk, ended AS ended_deals,
       product(1 - ended / at_risk) OVER (PARTITION BY lead_source ORDER BY days) AS open_share
FROM steps
"""

ACTIVITY_ANOMALIES_SQL = """
WITH counted AS (SELECT account_office, activity_date, count(*) AS n FROM activity_facts WHERE activity_date IS NOT NULL GROUP BY ALL),
spans AS (SELECT account_office, min(activity_date) AS a, max(activity_date) AS b FROM counted GROUP BY ALL),
days AS (SELECT account_office, a, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS activity_date FROM spans),
filled AS (
    SELECT d.account_office, d.a, d.activity_date, coalesce(n, 0) AS activities
    FROM days d LEFT JOIN counted c ON c.account_office IS NOT DISTINCT FROM d.account_office AND c.activity_date = d.activity_date
),
usual AS (
    SELECT *, median(activities) OVER before AS usual, list(activities) OVER before AS past FROM filled
    WINDOW before AS (PARTITION BY account_office ORDER BY activity_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
judged AS (
    SELECT *, greatest(1.0, list_median(list_transform(past, lambda n: abs(n - usual))))::DOUBLE AS spread FROM usual WHERE activity_date >= a + 28
)
SELECT account_office, activity_date, activities, usual, spread, CASE WHEN activities > usual THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE abs(activities - usual) > 5 * spread
"""
