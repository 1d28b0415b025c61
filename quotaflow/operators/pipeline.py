"""What moves the pipeline and the targets: movements per quarter, the
activities behind won deals, and the causes of missed targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import quarter_from_index, quarter_index, quarter_label
from quotaflow.functions.numbers import rounded_mean


def pipeline_waterfall(deals: DataFrame) -> DataFrame:
    """Per office and quarter: opening pipeline, deals created, won and lost,
    and closing pipeline, in deals and ARR.

    Valid deals with a creation date enter on it. A won or lost deal leaves on
    its close date, or on its creation date if that is later; without a close
    date it is left out. An office has a row for each quarter from its first
    deal to the last movement in any office. A NULL ARR counts as 0.
    """
    ended = F.col("status").isin("won", "lost")
    known = deals.filter(F.col("is_valid_account") & F.col("created_date").isNotNull()).filter(
        F.col("status").isin("created", "qualified") | (ended & F.col("closed_date").isNotNull())
    )
    entry = F.struct(F.lit("created").alias("kind"), F.col("created_date").alias("day"))
    leaving = F.struct(F.col("status").alias("kind"), F.greatest("created_date", "closed_date").alias("day"))
    steps = known.select(
        "account_office", F.coalesce("arr", F.lit(0)).alias("arr"), F.explode(F.when(ended, F.array(entry, leaving)).otherwise(F.array(entry))).alias("step")
    )
    kinds = ("created", "won", "lost")
    moved = steps.groupBy("account_office", quarter_index(quarter_label("step.day")).alias("at")).agg(
        *[F.count_if(F.col("step.kind") == k).alias(f"{k}_deals") for k in kinds],
        *[F.coalesce(F.sum(F.when(F.col("step.kind") == k, F.col("arr"))), F.lit(0)).alias(f"{k}_arr") for k in kinds],
    )
    # Few rows are left from here on: one per office and quarter.
    in_order = Window.partitionBy("account_office").orderBy("at")
    after = F.coalesce(F.col("next"), moved.agg(F.max("at")).scalar() + 1)
    rows = moved.withColumn("next", F.lead("at").over(in_order)).withColumn("quarter_at", F.explode(F.sequence("at", after - 1)))
    amounts = [f"{k}_{unit}" for unit in ("deals", "arr") for k in kinds]
    rows = rows.withColumns({c: F.when(F.col("at") == F.col("quarter_at"), F.col(c)).otherwise(0) for c in amounts})
    columns = [F.col("account_office"), quarter_from_index("quarter_at").alias("quarter")]
    for unit in ("deals", "arr"):
        created, won, lost = (F.col(f"{k}_{unit}") for k in kinds)
        closing = F.sum(created - won - lost).over(Window.partitionBy("account_office").orderBy("quarter_at"))
        columns += [(closing - created + won + lost).alias(f"opening_{unit}"), created, won, lost, closing.alias(f"closing_{unit}")]
    return rows.select(*columns)


def won_arr_by_activity_type(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Won ARR shared among the activities that led to it, per close quarter
    and activity type.

    Each valid win's ARR is split equally over its activities dated up to its
    close date. A win without any keeps its ARR in a row of its quarter with
    ``has_activity`` false. Activities are counted per deal, type and day
    before the join, so a deal with a large part of the log stays small.
    """
    wins = (
        deals.filter(F.col("is_won") & F.col("is_valid_account") & F.col("closed_date").isNotNull())
        .groupBy("opportunity_id", "closed_date").agg(F.sum(F.coalesce("arr", F.lit(0))).alias("arr"))
    )
    daily = activities.filter("activity_date is not null").groupBy("opportunity_id", "activity_type", "activity_date").agg(F.count(F.lit(1)).alias("n"))
    w, d = wins.alias("w"), daily.alias("d")
    led = w.join(d, (F.col("w.opportunity_id") == F.col("d.opportunity_id")) & (F.col("d.activity_date") <= F.col("w.closed_date")), "left")
    win = ["w.opportunity_id", "w.closed_date", "w.arr"]
    per_type = led.groupBy(*win, "d.activity_type").agg(F.coalesce(F.sum("d.n"), F.lit(0)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("opportunity_id", "closed_date"))
    shares = per_type.withColumn("total", total).withColumn("share", F.when(F.col("total") > 0, F.col("arr") * F.col("n") / F.col("total")).otherwise(F.col("arr")))
    return shares.groupBy(quarter_label("closed_date").alias("closed_quarter"), (F.col("total") > 0).alias("has_activity"), "activity_type").agg(
        F.sum("share").alias("attributed_arr"), F.sum("n").alias("activities"), F.count(F.lit(1)).alias("won_deals")
    )


def missed_target_diagnosis(attainment: DataFrame, facts: DataFrame, reps: DataFrame, quarter: str) -> DataFrame:
    """Each missed target of a quarter with its likely cause: too few closed
    deals for the quota, a low win rate, or small deals.

    Every index compares the target's ratio with that of all targets above 0
    of the quarter taken together; below 1 is weaker than the whole. An index
    is NULL where a ratio can't be formed. The three multiply to the target's
    attainment against that of the whole.
    """
    closed, created = F.col("is_closed") & (F.col("closed_quarter") == quarter), F.col("created_quarter") == quarter
    keys = ["salesperson_id", "account_office"]
    work = (
        facts.filter(F.col("is_valid_account") & ((F.col("closed_quarter") == quarter) | created))
        .groupBy(*keys)
        .agg(F.count_if(closed).alias("closed_deals"), F.count_if(created).alias("opportunities_created"), F.sum(F.when(closed, F.col("total_activities"))).alias("touches"))
    )
    base = attainment.filter((F.col("target_quarter") == quarter) & (F.col("quarter_target") > 0)).join(work, keys, "left")
    base = base.fillna(0, ["closed_deals", "opportunities_created"])
    sums = base.agg(F.struct(*[F.sum(c).alias(c) for c in ("quarter_target", "closed_deals", "won_deals", "won_arr")]).alias("whole")).scalar()

    def index(part: str, of: str):
        return F.try_divide(F.try_divide(F.col(part), F.col(of)), F.try_divide(F.col("whole")[part], F.col("whole")[of]))

    indexes = {"volume": index("closed_deals", "quarter_target"), "win_rate": index("won_deals", "closed_deals"), "deal_size": index("won_arr", "won_deals")}
    missed = base.filter(~F.col("is_target_met")).withColumn("whole", sums).withColumns({f"{name}_index": c for name, c in indexes.items()})
    lowest = F.least(*[f"{name}_index" for name in indexes])
    weakest = F.coalesce(*[F.when(F.col(f"{name}_index") == lowest, F.lit(name)) for name in indexes])
    return missed.join(reps.select("salesperson_id", "salesperson_name"), "salesperson_id", "left").select(
        *keys, "salesperson_name", "quarter_target", "won_arr", "attainment_pct", "closed_deals", "won_deals",
        *[f"{name}_index" for name in indexes], weakest.alias("weakest_driver"), "opportunities_created",
        rounded_mean("touches", "closed_deals", 1).alias("avg_activities_per_closed_deal"),
    )


#: Each quarter's pipeline counted from the deals' own dates.
PIPELINE_WATERFALL_SQL = """
WITH deals AS (
    SELECT account_office, coalesce(arr, 0) AS arr, status, created_date AS entered,
           CASE WHEN status IN ('won', 'lost') THEN greatest(created_date, closed_date) END AS gone
    FROM enrich_opportunities
    WHERE is_valid_account AND created_date IS NOT NULL
      AND (status IN ('created', 'qualified') OR (status IN ('won', 'lost') AND closed_date IS NOT NULL))
),
quarters AS (
    SELECT account_office, unnest(generate_series(
        date_trunc('quarter', min(entered))::TIMESTAMP, (SELECT max(greatest(entered, gone)) FROM deals)::TIMESTAMP, INTERVAL 3 MONTH
    )) AS begins
    FROM deals GROUP BY account_office
),
placed AS (
    SELECT q.account_office, begins, arr,
           entered < begins AND coalesce(gone >= begins, true) AS opening,
           entered >= begins AND entered < begins + INTERVAL 3 MONTH AS created,
           coalesce(gone >= begins AND gone < begins + INTERVAL 3 MONTH, false) AS ended, status,
           entered < begins + INTERVAL 3 MONTH AND coalesce(gone >= begins + INTERVAL 3 MONTH, true) AS closing
    FROM quarters q JOIN deals d ON q.account_office IS NOT DISTINCT FROM d.account_office
)
SELECT account_office, year(begins) || 'Q' || quarter(begins) AS quarter,
       count_if(opening) AS opening_deals, count_if(created) AS created_deals,
       count_if(ended AND status = 'won') AS won_deals, count_if(ended AND status = 'lost') AS lost_deals,
       count_if(closing) AS closing_deals,
       coalesce(sum(arr) FILTER (opening), 0) AS opening_arr, coalesce(sum(arr) FILTER (created), 0) AS created_arr,
       coalesce(sum(arr) FILTER (ended AND status = 'won'), 0) AS won_arr,
       coalesce(sum(arr) FILTER (ended AND status = 'lost'), 0) AS lost_arr,
       coalesce(sum(arr) FILTER (closing), 0) AS closing_arr
FROM placed GROUP BY account_office, begins
"""

WON_ARR_BY_ACTIVITY_TYPE_SQL = """
WITH led AS (
    SELECT w.opportunity_id, w.closed_quarter, coalesce(w.arr, 0) AS arr, a.activity_type, a.activity_date,
           count(a.activity_date) OVER (PARTITION BY w.opportunity_id) AS total
    FROM enrich_opportunities w
    LEFT JOIN activity_facts a ON a.opportunity_id = w.opportunity_id AND a.activity_date <= w.closed_date
    WHERE w.is_won AND w.is_valid_account AND w.closed_date IS NOT NULL
)
SELECT closed_quarter, total > 0 AS has_activity, activity_type, sum(arr / greatest(total, 1)) AS attributed_arr,
       count(activity_date) AS activities, count(DISTINCT opportunity_id) AS won_deals
FROM led GROUP BY ALL
"""

MISSED_TARGET_DIAGNOSIS_SQL = """
WITH base AS (
    SELECT t.*,
           (SELECT count(*) FROM opportunity_facts f WHERE f.is_valid_account AND f.is_closed AND f.closed_quarter = t.target_quarter
               AND f.salesperson_id = t.salesperson_id AND f.account_office = t.account_office) AS closed_deals,
           (SELECT sum(total_activities) FROM opportunity_facts f WHERE f.is_valid_account AND f.is_closed AND f.closed_quarter = t.target_quarter
               AND f.salesperson_id = t.salesperson_id AND f.account_office = t.account_office) AS touches,
           (SELECT count(*) FROM opportunity_facts f WHERE f.is_valid_account AND f.created_quarter = t.target_quarter
               AND f.salesperson_id = t.salesperson_id AND f.account_office = t.account_office) AS opportunities_created
    FROM target_attainment t WHERE target_quarter = '2026Q1' AND quarter_target > 0
),
whole AS (SELECT sum(quarter_target) AS goal, sum(closed_deals) AS closed, sum(won_deals) AS won, sum(won_arr) AS arr FROM base),
rated AS (
    SELECT base.*,
           closed_deals * goal / nullif(quarter_target * closed, 0) AS volume,
           won_deals * closed / nullif(closed_deals * won, 0) AS win_rate,
           won_arr * won / nullif(base.won_deals * arr, 0) AS deal_size
    FROM base, whole WHERE NOT is_target_met
)
SELECT r.salesperson_id, account_office, s.name AS salesperson_name, quarter_target, won_arr, attainment_pct, closed_deals, won_deals,
       volume AS volume_index, win_rate AS win_rate_index, deal_size AS deal_size_index,
       CASE least(volume, win_rate, deal_size) WHEN volume THEN 'volume' WHEN win_rate THEN 'win_rate' WHEN deal_size THEN 'deal_size' END AS weakest_driver,
       opportunities_created, round(touches::DECIMAL(18, 6) / nullif(closed_deals, 0), 1)::DOUBLE AS avg_activities_per_closed_deal
FROM rated r LEFT JOIN salespeople s USING (salesperson_id)
"""
