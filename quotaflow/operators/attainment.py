"""Target attainment, office performance and the analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import quarter_index
from quotaflow.operators.metrics import attainment_metrics, closing_aggregates, closing_metrics
from quotaflow.operators.sql_text import quarter_index_sql, with_ctes
from quotaflow.operators.staging import STAGED_CTES_SQL
from quotaflow.schemas import OFFICE_PERFORMANCE, TARGET_ATTAINMENT

TARGET_KEYS = ["salesperson_id", "account_office", "target_quarter"]


def credited_wins(facts: DataFrame) -> DataFrame:
    """Valid wins pre-aggregated per (rep, office, close quarter) before any
    join, so the join with targets sees one row per key."""
    t = F.col("opportunity_type")
    return (
        facts.filter(F.col("is_won") & F.col("is_valid_account"))
        .groupBy("salesperson_id", "account_office", F.col("closed_quarter").alias("target_quarter"))
        .agg(
            F.sum("arr").alias("won_arr"),
            F.sum(F.when(t == "new business", F.col("arr"))).alias("won_arr_new_business"),
            F.sum(F.when(t == "upsell", F.col("arr"))).alias("won_arr_upsell"),
            F.count(F.lit(1)).alias("won_deals"),
        )
    )


def target_attainment(targets: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per target: won ARR credited from valid wins with the same rep,
    office and close quarter, its split by type, deal count, gap, percentage
    and met flag. Targets drive the result: a target without wins shows zeros,
    a win without a target appears nowhere."""
    wins = credited_wins(facts)
    t, w = targets.alias("t"), wins.alias("w")
    cond = [F.col(f"t.{k}") == F.col(f"w.{k}") for k in TARGET_KEYS]
    joined = t.join(w, cond, "left")
    zero = F.lit(0).cast("long")
    won = F.coalesce(F.col("w.won_arr"), zero)
    metrics = attainment_metrics(won, F.col("t.quarter_target"))
    out = joined.select(
        *[F.col(f"t.{k}").alias(k) for k in TARGET_KEYS],
        F.col("t.quarter_target").alias("quarter_target"),
        won.alias("won_arr"),
        F.coalesce(F.col("w.won_arr_new_business"), zero).alias("won_arr_new_business"),
        F.coalesce(F.col("w.won_arr_upsell"), zero).alias("won_arr_upsell"),
        F.coalesce(F.col("w.won_deals"), zero).alias("won_deals"),
        *[c.alias(n) for n, c in metrics.items()],
    )
    return out.select(*TARGET_ATTAINMENT.fieldNames())


def attainment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Targets credited with more wins in ``new`` than in ``old``, with the
    number of wins gained and the result before and after."""
    results = ["won_arr", "attainment_pct", "is_target_met"]
    named = [t.select(*TARGET_KEYS, "quarter_target", F.col("won_deals").alias(f"{side}_won_deals"), *[F.col(c).alias(f"{side}_{c}") for c in results])
             for side, t in (("old", old), ("new", new))]
    gained = F.col("new_won_deals") - F.col("old_won_deals")
    return named[0].drop("quarter_target").join(named[1], TARGET_KEYS).filter(gained > 0).select(
        *TARGET_KEYS, "quarter_target", gained.alias("recovered_deals"), *[f"{side}_{c}" for c in results for side in ("old", "new")]
    )


def _deal_events(facts: DataFrame) -> DataFrame:
    """A row for the quarter in which each valid deal was created and one for
    that in which it closes, so both are counted in one pass over the deals.
    Only the latter carries the deal's outcome."""
    quarters = {"closed_quarter": True, "created_quarter": False}
    events = F.array(*[F.struct(F.col(c).alias("quarter"), F.lit(closing).alias("closing")) for c, closing in quarters.items()])
    rows = facts.filter("is_valid_account").select("*", F.inline(events)).filter("quarter is not null")
    return rows.withColumns({c: F.when(F.col("closing"), F.col(c)) for c in ("is_won", "is_closed", "status")})


def _office_rows(attainment: DataFrame, facts: DataFrame) -> DataFrame:
    """Office performance per (quarter, office) for every quarter present in
    ``attainment``; callers pre-filter inputs to restrict quarters."""
    att = attainment.groupBy(F.col("target_quarter").alias("quarter"), "account_office").agg(
        F.sum("quarter_target").alias("quarter_target"),
        F.sum("won_arr").alias("won_arr"),
        F.sum("won_arr_new_business").alias("won_arr_new_business"),
        F.sum("won_arr_upsell").alias("won_arr_upsell"),
        F.count(F.lit(1)).alias("salespeople_with_target"),
        F.count_if(F.col("is_target_met")).alias("salespeople_on_target"),
    )
    deals = _deal_events(facts).groupBy("quarter", "account_office").agg(
        *closing_aggregates(), F.count_if("closing").alias("_closings"), F.count_if(~F.col("closing")).alias("_created")
    )
    counts = [F.when(F.col("_closings") > 0, F.col(c)).alias(c) for c in ("closed_deals", "won_deals", "lost_deals")]
    created = F.nullif("_created", F.lit(0)).alias("opportunities_created")
    deals = deals.select("quarter", "account_office", *counts, *[c.alias(n) for n, c in closing_metrics().items()], created)
    joined = att.join(deals, ["quarter", "account_office"], "left")
    metrics = attainment_metrics("won_arr", "quarter_target")
    cols = [F.col("quarter")]
    for name in OFFICE_PERFORMANCE.fieldNames():
        cols.append(metrics[name].alias(name) if name in metrics else F.col(name))
    return joined.select(*cols)


def office_performance(attainment: DataFrame, facts: DataFrame, quarter: str) -> DataFrame:
    """Per office with a target in ``quarter``: summed attainment, reps on
    target, closing metrics of valid deals closed in the quarter (targeted or
    not), lifetime activity intensity and valid deals created in the quarter.
    Empty cohorts give NULL metrics. Lowest attainment first."""
    q = F.lit(quarter)
    rows = _office_rows(
        attainment.filter(F.col("target_quarter") == q),
        facts.filter((F.col("closed_quarter") == q) | (F.col("created_quarter") == q)),
    ).filter(F.col("quarter") == q)
    return rows.select(*OFFICE_PERFORMANCE.fieldNames()).orderBy(
        F.asc_nulls_last("attainment_pct"), F.asc_nulls_last("account_office")
    )


def office_performance_history(attainment: DataFrame, facts: DataFrame) -> DataFrame:
    """office_performance for every quarter that has targets, in one pass:
    each aggregate groups by quarter as well as office."""
    rows = _office_rows(attainment, facts)
    return rows.withColumnRenamed("quarter", "target_quarter")


def attainment_review(attainment: DataFrame, reps: DataFrame, quarter: str) -> DataFrame:
    """Quarter's targets with rep names, misses first and worst at the top."""
    r = reps.select("salesperson_id", "salesperson_name")
    return (
        attainment.filter(F.col("target_quarter") == F.lit(quarter))
        .join(r, "salesperson_id", "left")
        .select("account_office", "salesperson_id", "salesperson_name", "quarter_target", "won_arr",
                "attainment_pct", "is_target_met")
        .orderBy(F.asc_nulls_last("is_target_met"), F.asc_nulls_last("attainment_pct"),
                 F.asc_nulls_last("salesperson_id"), F.asc_nulls_last("account_office"))
    )


def root_cause_drivers(facts: DataFrame, quarter: str) -> DataFrame:
    """Per rep and office with a valid deal closed in ``quarter``: closing
    metrics beside the count and ARR of valid pipeline created in the quarter.
    Pairs that only created deals are absent; pairs that created none have
    NULL pipeline columns, and so have deals without an office, since a missing
    office matches no other."""
    q = F.lit(quarter)
    valid = facts.filter(F.col("is_valid_account"))
    keys = ["salesperson_id", "account_office"]
    closed = valid.filter(F.col("closed_quarter") == q).groupBy(*keys).agg(*closing_aggregates())
    created = (
        valid.filter(F.col("created_quarter") == q)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("opportunities_created"), F.sum("arr").alias("pipeline_arr_created"))
    )
    c, cr = closed.alias("c"), created.alias("cr")
    joined = c.join(cr, [F.col(f"c.{k}") == F.col(f"cr.{k}") for k in keys], "left")
    m = closing_metrics()
    return joined.select(
        F.col("c.salesperson_id").alias("salesperson_id"),
        F.col("c.account_office").alias("account_office"),
        F.col("cr.opportunities_created").alias("opportunities_created"),
        F.col("cr.pipeline_arr_created").alias("pipeline_arr_created"),
        F.col("c.closed_deals").alias("closed_deals"),
        F.col("c.won_deals").alias("won_deals"),
        m["win_rate_pct"].alias("win_rate_pct"),
        m["avg_won_deal_size"].alias("avg_won_deal_size"),
        m["avg_sales_cycle_days"].alias("avg_sales_cycle_days"),
        m["avg_activities_per_closed_deal"].alias("avg_activities_per_closed_deal"),
    ).orderBy(F.asc_nulls_last("win_rate_pct"), F.asc_nulls_last("salesperson_id"),
              F.asc_nulls_last("account_office"))


def rep_target_streaks(attainment: DataFrame) -> DataFrame:
    """Per rep and office: quarters targeted and met, the longest run of met
    targets in consecutive calendar quarters, and the run ending at the latest
    targeted quarter.

    Runs are found with the gaps-and-islands pattern: within a pair, met
    quarters in a run share ``quarter_index - row_number``. Two windows and two
    aggregations, all partitioned by the pair.
    """
    pair = ["salesperson_id", "account_office"]
    qi = quarter_index("target_quarter")
    met = attainment.select(*pair, "target_quarter", qi.alias("_qi"),
                            F.coalesce(F.col("is_target_met"), F.lit(False)).alias("_met"))
    runs = (
        met.filter("_met")
        .withColumn("_island", F.col("_qi") - F.row_number().over(Window.partitionBy(*pair).orderBy("_qi")))
        .groupBy(*pair, "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.max("_qi").alias("_end"))
    )
    per_pair = met.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("quarters_targeted"),
        F.count_if("_met").alias("quarters_met"),
        F.max("_qi").alias("_last_qi"),
        F.max_by("target_quarter", "_qi").alias("last_quarter"),
    )
    best = runs.groupBy(*pair).agg(
        F.max("_len").alias("_longest"), F.max_by("_len", "_end").alias("_last_len"), F.max("_end").alias("_last_end")
    )
    j = per_pair.join(best, pair, "left")
    return j.select(
        *pair,
        "quarters_targeted",
        "quarters_met",
        F.coalesce(F.col("_longest"), F.lit(0)).cast("long").alias("longest_met_streak"),
        F.when(F.col("_last_end") == F.col("_last_qi"), F.col("_last_len")).otherwise(F.lit(0))
        .cast("long").alias("current_met_streak"),
        "last_quarter",
    )


def uncredited_wins(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Valid wins that no target credits: NULL close quarter, or no target
    with the same rep, office and quarter. Grouped by that key."""
    wins = facts.filter(F.col("is_won") & F.col("is_valid_account"))
    keys = targets.select(
        F.col("salesperson_id").alias("_r"), F.col("account_office").alias("_o"), F.col("target_quarter").alias("_q")
    ).distinct()
    cond = (
        (wins.salesperson_id == keys._r) & (wins.account_office == keys._o) & (wins.closed_quarter == keys._q)
    )
    orphan = wins.join(keys, cond, "left_anti")
    return orphan.groupBy("salesperson_id", "account_office", "closed_quarter").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.coalesce(F.sum("arr"), F.lit(0).cast("long")).alias("won_arr"),
    )


def office_credit_reconciliation(facts: DataFrame, attainment: DataFrame) -> DataFrame:
    """Per (quarter, office): all valid won ARR, the ARR credited to targets,
    and the uncredited difference."""
    keys = ["quarter", "account_office"]
    won = (
        facts.filter(F.col("is_won") & F.col("is_valid_account"))
        .filter(F.col("closed_quarter").isNotNull() & F.col("account_office").isNotNull())
        .groupBy(F.col("closed_quarter").alias("quarter"), "account_office")
        .agg(F.sum("arr").alias("_all"))
    )
    credited = (
        attainment.filter(F.col("target_quarter").isNotNull() & F.col("account_office").isNotNull())
        .groupBy(F.col("target_quarter").alias("quarter"), "account_office")
        .agg(F.sum("won_arr").alias("_credited"))
    )
    j = won.join(credited, keys, "full_outer")
    zero = F.lit(0).cast("long")
    all_won = F.coalesce(F.col("_all"), zero)
    cred = F.coalesce(F.col("_credited"), zero)
    return j.select(*keys, all_won.alias("all_won_arr"), cred.alias("credited_won_arr"),
                    (all_won - cred).alias("uncredited_arr"))


# DuckDB statements. Besides the raw tables they read the relations
# opportunity_facts and target_attainment by name.
REP_TARGET_STREAKS_SQL = with_ctes(STAGED_CTES_SQL + f""",
m AS (
    SELECT salesperson_id, account_office, target_quarter, {quarter_index_sql("target_quarter")} AS qi,
           coalesce(is_target_met, FALSE) AS met
    FROM target_attainment
),
islands AS (
    SELECT salesperson_id, account_office,
           qi - row_number() OVER (PARTITION BY salesperson_id, account_office ORDER BY qi) AS island, qi
    FROM m WHERE met
),
runs AS (
    SELECT salesperson_id, account_office, count(*) AS len, max(qi) AS end_qi
    FROM islands GROUP BY salesperson_id, account_office, island
),
per_pair AS (
    SELECT salesperson_id, account_office, count(*) AS quarters_targeted,
           count(*) FILTER (WHERE met) AS quarters_met, max(qi) AS last_qi,
           arg_max(target_quarter, qi) AS last_quarter
    FROM m GROUP BY ALL
)""", """
SELECT p.salesperson_id, p.account_office, p.quarters_targeted, p.quarters_met,
       CAST(coalesce((SELECT max(len) FROM runs r WHERE r.salesperson_id = p.salesperson_id
                      AND r.account_office = p.account_office), 0) AS BIGINT) AS longest_met_streak,
       CAST(coalesce((SELECT max(len) FROM runs r WHERE r.salesperson_id = p.salesperson_id
                      AND r.account_office = p.account_office AND r.end_qi = p.last_qi), 0) AS BIGINT)
           AS current_met_streak,
       p.last_quarter
FROM per_pair p""")

UNCREDITED_WINS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT f.salesperson_id, f.account_office, f.closed_quarter, count(*) AS won_deals,
       CAST(coalesce(sum(f.arr), 0) AS BIGINT) AS won_arr
FROM opportunity_facts f
WHERE f.is_won AND f.is_valid_account
  AND NOT EXISTS (SELECT 1 FROM stage_targets t
                  WHERE t.salesperson_id = f.salesperson_id AND t.account_office = f.account_office
                    AND t.target_quarter = f.closed_quarter)
GROUP BY ALL""")

OFFICE_CREDIT_RECONCILIATION_SQL = with_ctes(STAGED_CTES_SQL + """,
w AS (
    SELECT closed_quarter AS quarter, account_office, sum(arr) AS all_won
    FROM opportunity_facts
    WHERE is_won AND is_valid_account AND closed_quarter IS NOT NULL AND account_office IS NOT NULL
    GROUP BY ALL
),
c AS (
    SELECT target_quarter AS quarter, account_office, sum(won_arr) AS credited
    FROM target_attainment WHERE target_quarter IS NOT NULL AND account_office IS NOT NULL GROUP BY ALL
)""", """
SELECT coalesce(w.quarter, c.quarter) AS quarter, coalesce(w.account_office, c.account_office) AS account_office,
       CAST(coalesce(w.all_won, 0) AS BIGINT) AS all_won_arr,
       CAST(coalesce(c.credited, 0) AS BIGINT) AS credited_won_arr,
       CAST(coalesce(w.all_won, 0) - coalesce(c.credited, 0) AS BIGINT) AS uncredited_arr
FROM w FULL OUTER JOIN c ON w.quarter = c.quarter AND w.account_office = c.account_office""")
