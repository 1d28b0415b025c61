"""Root-cause and pipeline analyses over the deal and activity facts.

Each is one or two aggregations, pre-aggregated before any join; rankings use
row_number windows whose limit Catalyst applies per partition before the
shuffle, so a dominant office or quarter is thinned out map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import quarter_from_index, quarter_index, quarter_label
from quotaflow.functions.numbers import rounded_mean, rounded_pct, rounded_ratio
from quotaflow.functions.text import trim_space
from quotaflow.operators.staging import STAGED_CTES_SQL
from quotaflow.operators.sql_text import quarter_index_sql, quarter_label_sql, rounded_pct_sql, rounded_ratio_sql, with_ctes

OPEN_STATUSES = ["created", "qualified"]

# Days without activity after which an open deal is stale enough for an alert.
SILENT_DAYS = 30

# Bands of lifetime activity count: (label, lowest count, highest count or None).
ACTIVITY_BANDS = [("0", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11-25", 11, 25), ("26+", 26, None)]


def _valid(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("is_valid_account"))


def _won_arr() -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("is_won"), F.col("arr"))), F.lit(0).cast("long"))


def win_rate_by_lead_source(facts: DataFrame) -> DataFrame:
    """Per close quarter and lead source (trimmed, lower-cased; blank and NULL
    together): closed and won valid deals, win rate and won ARR."""
    source = F.nullif(F.lower(trim_space("lead_source")), F.lit(""))
    return (
        _valid(facts).filter(F.col("closed_quarter").isNotNull())
        .groupBy("closed_quarter", source.alias("lead_source"))
        .agg(F.count_if("is_closed").alias("closed_deals"), F.count_if("is_won").alias("won_deals"), _won_arr().alias("won_arr"))
        .select("closed_quarter", "lead_source", "closed_deals", "won_deals",
                rounded_pct("won_deals", "closed_deals", 1).alias("win_rate_pct"), "won_arr")
    )


def activity_band(count_col: str = "total_activities") -> F.Column:
    c = F.col(count_col)
    expr = None
    for label, lo, hi in ACTIVITY_BANDS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def win_rate_by_activity_band(facts: DataFrame) -> DataFrame:
    """Win rate and mean won deal size of closed valid deals by band of
    lifetime activity count and deal type."""
    won = F.col("is_won")
    return (
        _valid(facts).filter(F.col("is_closed"))
        .groupBy(activity_band().alias("activity_band"), "opportunity_type")
        .agg(
            F.count(F.lit(1)).alias("closed_deals"),
            F.count_if(won).alias("won_deals"),
            F.sum(F.when(won, F.col("arr"))).alias("_t"),
            F.count(F.when(won, F.col("arr"))).alias("_n"),
        )
        .select("activity_band", "opportunity_type", "closed_deals", "won_deals",
                rounded_pct("won_deals", "closed_deals", 1).alias("win_rate_pct"),
                rounded_mean("_t", "_n", 0).alias("avg_won_deal_size"))
    )


def open_deals_by_close_quarter(facts: DataFrame) -> DataFrame:
    """Open valid deals by office, expected close quarter and status."""
    return (
        _valid(facts).filter(F.col("status").isin(*OPEN_STATUSES))
        .groupBy("account_office", "closed_quarter", "status")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("arr").alias("open_arr"))
    )


def created_cohort_conversion(facts: DataFrame) -> DataFrame:
    """Per office and creation quarter: deals created and how many are won,
    lost or still open, created ARR and the win rate of the closed ones."""
    s = F.col("status")
    return (
        _valid(facts).filter(F.col("created_quarter").isNotNull())
        .groupBy("account_office", "created_quarter")
        .agg(
            F.count(F.lit(1)).alias("created_deals"),
            F.count_if(s == "won").alias("won_deals"),
            F.count_if(s == "lost").alias("lost_deals"),
            F.count_if(s.isin(*OPEN_STATUSES)).alias("open_deals"),
            F.sum("arr").alias("created_arr"),
        )
        .withColumn("win_rate_pct", rounded_pct("won_deals", F.col("won_deals") + F.col("lost_deals"), 1))
    )


def activity_mix_by_office(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Per account office, activity quarter and type: activities and deals.

    Activities are counted per deal before they meet the deals, so a deal that
    holds a large share of the log brings few rows to the join."""
    per_deal = activities.groupBy(
        "opportunity_id", quarter_label("activity_date").alias("quarter"), "activity_type"
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_deal.join(deals.select("opportunity_id", "account_office"), "opportunity_id", "left")
    return joined.groupBy("account_office", "quarter", "activity_type").agg(
        F.sum("_n").alias("activities"), F.count_distinct("opportunity_id").alias("deals")
    )


def quarterly_won_arr_growth(facts: DataFrame) -> DataFrame:
    """Per office and close quarter, on a gap-free calendar from the office's
    first win quarter to the latest win quarter: won ARR and deals, the
    previous quarter's won ARR and the change in percent."""
    wins = _valid(facts).filter(
        F.col("is_won") & F.col("closed_quarter").isNotNull() & F.col("account_office").isNotNull()
    )
    per_q = wins.groupBy("account_office", quarter_index("closed_quarter").alias("_qi")).agg(
        F.coalesce(F.sum("arr"), F.lit(0).cast("long")).alias("won_arr"), F.count(F.lit(1)).alias("won_deals")
    )
    last = per_q.select(F.max("_qi")).scalar()
    calendar = per_q.groupBy("account_office").agg(F.min("_qi").alias("_first")).select(
        "account_office", F.explode(F.sequence("_first", last)).alias("_qi")
    )
    zero = F.lit(0).cast("long")
    filled = calendar.join(per_q, ["account_office", "_qi"], "left").select(
        "account_office", "_qi",
        F.coalesce("won_arr", zero).alias("won_arr"), F.coalesce("won_deals", zero).alias("won_deals"),
    )
    prev = F.lag("won_arr").over(Window.partitionBy("account_office").orderBy("_qi"))
    return filled.withColumn("prev_won_arr", prev).select(
        "account_office",
        quarter_from_index("_qi").alias("quarter"),
        "won_arr",
        "won_deals",
        "prev_won_arr",
        rounded_ratio((F.col("won_arr") - F.col("prev_won_arr")) * 100, "prev_won_arr", 1).alias("change_pct"),
    )


def _top(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_accounts_by_won_arr(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top accounts per office by all-time valid won ARR."""
    per_account = (
        _valid(facts).filter(F.col("is_won"))
        .groupBy("account_office", "account_id")
        .agg(F.coalesce(F.sum("arr"), F.lit(0).cast("long")).alias("won_arr"),
             F.count(F.lit(1)).alias("won_deals"), F.first("account_name", ignorenulls=True).alias("account_name"))
    )
    top = _top(per_account, "account_office", [F.desc("won_arr"), F.asc("account_id")], k)
    return top.select("account_office", "rank", "account_id", "account_name", "won_arr", "won_deals")


def top_reps_by_won_arr(facts: DataFrame, reps: DataFrame, k: int = 5) -> DataFrame:
    """Top reps per close quarter by valid won ARR across all offices."""
    per_rep = (
        _valid(facts).filter(F.col("is_won") & F.col("closed_quarter").isNotNull())
        .groupBy("closed_quarter", "salesperson_id")
        .agg(F.coalesce(F.sum("arr"), F.lit(0).cast("long")).alias("won_arr"), F.count(F.lit(1)).alias("won_deals"))
    )
    top = _top(per_rep, "closed_quarter", [F.desc("won_arr"), F.asc("salesperson_id")], k)
    names = reps.select(F.col("salesperson_id").alias("_rid"), "salesperson_name")
    return top.join(names, top.salesperson_id == names._rid, "left").select(
        "closed_quarter", "rank", "salesperson_id", "salesperson_name", "won_arr", "won_deals"
    )


# As-of date of the pacing view: the middle of the default quarter.
PACING_AS_OF = dt.date(2026, 2, 15)
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def stale_open_deals(facts: DataFrame, activities: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     quiet_days: int = 90) -> DataFrame:
    """Open valid deals with no activity in the ``quiet_days`` up to ``as_of``."""
    t = F.lit(as_of)
    open_deals = _valid(facts).filter(
        F.col("status").isin(*OPEN_STATUSES) & (F.col("created_date").isNull() | (F.col("created_date") <= t))
    ).select("opportunity_id", "salesperson_id", "account_office", "arr")
    touches = (
        activities.filter(F.col("activity_date") <= t)
        .groupBy(F.col("opportunity_id").alias("_deal"))
        .agg(F.max("activity_date").alias("last_touch"))
    )
    j = open_deals.join(touches, open_deals.opportunity_id == touches._deal, "left")
    stale = F.col("last_touch").isNull() | (F.col("last_touch") < F.date_sub(t, quiet_days))
    return j.filter(stale).select(
        "opportunity_id", "salesperson_id", "account_office", "arr", "last_touch",
        F.datediff(t, F.col("last_touch")).alias("days_since_touch"),
    )


def silent_spells(days: DataFrame) -> DataFrame:
    """Times of more than 30 days without activity on a deal: the day before
    them, ``last_touch``, and the day that ended them, NULL if none has yet.
    ``days`` has a row for each deal and day with activity."""
    days = days.filter("opportunity_id is not null and activity_date is not null").select("opportunity_id", F.col("activity_date").alias("last_touch"))
    following = F.lead("last_touch").over(Window.partitionBy("opportunity_id").orderBy("last_touch"))
    return days.withColumn("resumed_on", following).filter(F.col("resumed_on").isNull() | (F.datediff("resumed_on", "last_touch") > SILENT_DAYS))


def stale_deal_alerts(spells: DataFrame, deals: DataFrame) -> DataFrame:
    """The spells whose deal was still open on their 30th day, ``alert_date``.
    A deal without a status, or ended without a close date, gives no alert."""
    alert = F.date_add("last_touch", SILENT_DAYS)
    still_open = F.col("status").isin(*OPEN_STATUSES) | (F.col("status").isin("won", "lost") & (F.col("closed_date") > alert))
    known = spells.join(deals.select("opportunity_id", "salesperson_id", "status", "closed_date"), "opportunity_id")
    return known.filter(still_open).select("opportunity_id", "last_touch", alert.alias("alert_date"), "resumed_on", "salesperson_id")


def time_to_first_activity(facts: DataFrame) -> DataFrame:
    """Per office and creation quarter: deals, untouched deals, mean days to
    the first activity and how many were touched within a week."""
    lag = F.datediff("first_activity_date", "created_date")
    return (
        _valid(facts).filter(F.col("created_quarter").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("account_office", "created_quarter")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count_if(F.col("first_activity_date").isNull()).alias("untouched_deals"),
            F.sum("_lag").alias("_t"),
            F.count("_lag").alias("_n"),
            F.count_if(F.col("_lag").between(0, 7)).alias("within_7_days"),
        )
        .select("account_office", "created_quarter", "deals", "untouched_deals",
                rounded_mean("_t", "_n", 1).alias("avg_days_to_first"), "within_7_days")
    )


def daily_activity_counts(activities: DataFrame) -> DataFrame:
    """Staged activities per day and type, with distinct deals touched."""
    return (
        activities.filter(F.col("activity_date").isNotNull())
        .groupBy("activity_date", "activity_type")
        .agg(F.count(F.lit(1)).alias("activities"), F.count_distinct("opportunity_id").alias("deals"))
    )


def daily_counts_of_deals(counted: DataFrame) -> DataFrame:
    """``daily_activity_counts`` from activities already counted per deal, day and type."""
    return (
        counted.filter(F.col("activity_date").isNotNull())
        .groupBy("activity_date", "activity_type")
        .agg(F.sum("activities").alias("activities"), F.count("opportunity_id").alias("deals"))
    )


def deal_activity_concentration(activities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` deals with the most staged activities and their share of all."""
    per_deal = activities.groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("activities"))
    total = activities.select(F.count(F.lit(1))).scalar()
    top = per_deal.orderBy(F.desc("activities"), F.asc("opportunity_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("activities"), F.asc("opportunity_id"))))
    return ranked.select(
        "rank", "opportunity_id", "activities", rounded_pct("activities", total, 2).alias("share_pct")
    )


def pipeline_coverage(attainment: DataFrame, facts: DataFrame) -> DataFrame:
    """Per target: the quota still to reach beside the open pipeline that could
    still close it, to flag quotas the pipeline cannot cover.

    The pipeline of a target is the valid open deals (created or qualified) of
    its rep in its office whose expected close date falls in its quarter;
    open deals are counted per (rep, office, quarter) before the join, so the
    join sees one row per target key. ``remaining_to_target`` is the positive
    part of quota minus won ARR; ``coverage_ratio`` is open ARR over it (two
    places, NULL once nothing remains); ``is_covered`` tells whether the open
    ARR reaches the remainder. A NULL quota gives NULL for all three."""
    open_deals = (
        _valid(facts).filter(F.col("status").isin(*OPEN_STATUSES) & F.col("closed_quarter").isNotNull())
        .groupBy("salesperson_id", "account_office", F.col("closed_quarter").alias("target_quarter"))
        .agg(F.count(F.lit(1)).alias("open_deals"), F.sum("arr").alias("open_pipeline_arr"))
    )
    keys = ["salesperson_id", "account_office", "target_quarter"]
    zero = F.lit(0).cast("long")
    gap = (F.col("quarter_target") - F.col("won_arr")).cast("long")
    remaining = F.when(gap > 0, gap).when(gap.isNotNull(), zero)
    covered = attainment.select(*keys, "quarter_target", "won_arr").join(open_deals, keys, "left").select(
        *keys, "quarter_target", "won_arr", remaining.alias("remaining_to_target"),
        F.coalesce("open_deals", zero).alias("open_deals"),
        F.coalesce(F.col("open_pipeline_arr").cast("long"), zero).alias("open_pipeline_arr"),
    )
    return covered.select(
        "*",
        rounded_ratio("open_pipeline_arr", "remaining_to_target", 2).alias("coverage_ratio"),
        (F.col("open_pipeline_arr") >= F.col("remaining_to_target")).alias("is_covered"),
    )


def quarter_span(as_of: dt.date) -> tuple[str, dt.date, int, int]:
    """The calendar quarter holding ``as_of``: its label, first day, number
    of days, and days elapsed up to and including ``as_of``."""
    first = dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    nxt = dt.date(first.year + (first.month == 10), (first.month + 2) % 12 + 1, 1)
    label = f"{as_of.year:04d}Q{(as_of.month - 1) // 3 + 1}"
    return label, first, (nxt - first).days, (as_of - first).days + 1


def target_pacing(targets: DataFrame, facts: DataFrame, as_of: dt.date = PACING_AS_OF) -> DataFrame:
    """Per target of the quarter holding ``as_of``: valid won ARR closed from
    the quarter's first day up to ``as_of`` against a linear pace of the
    quota, to see during the quarter which targets are falling behind.

    ``expected_arr_to_date`` is quota x days elapsed / days in the quarter
    (whole units); ``pace_pct`` is won-to-date against it (one place, NULL
    when nothing is expected yet); ``is_on_pace`` compares the unrounded
    amounts. Wins are summed per (rep, office) before the join with targets.
    """
    label, first, days, elapsed = quarter_span(as_of)
    won = (
        _valid(facts).filter(F.col("is_won") & F.col("closed_date").between(F.lit(first), F.lit(as_of)))
        .groupBy("salesperson_id", "account_office").agg(F.sum("arr").alias("_won"))
    )
    keys = ["salesperson_id", "account_office"]
    paced = targets.filter(F.col("target_quarter") == F.lit(label)).join(won, keys, "left").select(
        *keys, "target_quarter", "quarter_target",
        F.coalesce(F.col("_won").cast("long"), F.lit(0).cast("long")).alias("won_arr_to_date"),
    )
    quota_so_far = F.col("quarter_target").cast("long") * F.lit(elapsed)
    return paced.select(
        *keys, "target_quarter", "quarter_target",
        F.lit(elapsed).alias("days_elapsed"), F.lit(days).alias("days_in_quarter"), "won_arr_to_date",
        rounded_ratio(quota_so_far, F.lit(days), 0).alias("expected_arr_to_date"),
        rounded_ratio(F.col("won_arr_to_date") * F.lit(days * 100), quota_so_far, 1).alias("pace_pct"),
        (F.col("won_arr_to_date") * F.lit(days) >= quota_so_far).alias("is_on_pace"),
    )


def won_arr_concentration(facts: DataFrame) -> DataFrame:
    """Per office and close quarter: how concentrated valid won ARR is on
    few accounts, to tell an office whose result rides on one or two deals.

    Won ARR is summed per account first (one row per office, quarter and
    account reaches the second aggregation). ``top_account_id`` has the
    largest won ARR (ties: smallest id) and ``top_account_share_pct`` its
    share (one place); ``hhi`` is the Herfindahl index, the sum of squared
    account shares between 0 and 1 (four places). Shares are NULL when the
    quarter's won ARR is 0."""
    wins = _valid(facts).filter(
        F.col("is_won") & F.col("closed_quarter").isNotNull() & F.col("account_office").isNotNull()
    )
    per_account = wins.groupBy("account_office", "closed_quarter", "account_id").agg(
        F.coalesce(F.sum("arr"), F.lit(0)).cast("long").alias("_arr")
    )
    per_q = per_account.groupBy("account_office", "closed_quarter").agg(
        F.sum("_arr").alias("won_arr"),
        F.count(F.lit(1)).alias("won_accounts"),
        F.min(F.struct((-F.col("_arr")).alias("neg"), F.col("account_id").alias("id"))).alias("_top"),
        F.sum(F.col("_arr").cast("double") * F.col("_arr").cast("double")).alias("_squares"),
    )
    total = F.col("won_arr").cast("double")
    return per_q.select(
        "account_office", "closed_quarter", "won_arr", "won_accounts",
        F.col("_top.id").alias("top_account_id"),
        rounded_pct(-F.col("_top.neg"), "won_arr", 1).alias("top_account_share_pct"),
        F.when(F.col("won_arr") != 0, F.round(F.col("_squares") / (total * total), 4)).alias("hhi"),
    )


def rep_activity_cadence(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Per rep and activity quarter: how much and how often the rep's deals
    are worked, to find pipeline that is not being worked.

    Dated de-duplicated activities are attributed to their deal's rep. Before
    that, they are reduced per deal and quarter to a count and the span from
    the first to the last date; the gaps between a deal's consecutive activities add up
    to that span, so ``avg_days_between_touches`` (sum of spans over sum of
    gaps, one place) needs no per-deal ordering and a deal holding a large
    share of the log is combined map-side like any other. NULL when no deal
    has two activities in the quarter."""
    per_deal = activities.filter(F.col("activity_date").isNotNull()).groupBy(
        "opportunity_id", quarter_label("activity_date").alias("quarter")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.datediff(F.max("activity_date"), F.min("activity_date")).alias("_span"),
    )
    owners = deals.filter(F.col("salesperson_id").isNotNull()).select(
        "opportunity_id", "salesperson_id", F.col("status").isin(*OPEN_STATUSES).alias("_open")
    )
    per_deal = per_deal.join(owners, "opportunity_id")
    per_rep = per_deal.groupBy("salesperson_id", "quarter").agg(
        F.sum("_n").alias("activities"),
        F.count(F.lit(1)).alias("deals_touched"),
        F.count_if(F.coalesce(F.col("_open"), F.lit(False))).alias("open_deals_touched"),
        F.sum("_span").alias("_spans"),
        F.sum(F.col("_n") - 1).alias("_gaps"),
    )
    return per_rep.select(
        "salesperson_id", "quarter", "activities", "deals_touched", "open_deals_touched",
        rounded_ratio("activities", "deals_touched", 1).alias("activities_per_deal"),
        rounded_ratio("_spans", "_gaps", 1).alias("avg_days_between_touches"),
    )


def rep_cross_office_deals(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per rep and foreign office: valid deals outside the rep's home office,
    their won ARR, and whether the rep has any target in that office."""
    cross = _valid(facts).filter(
        F.col("account_office").isNotNull() & F.col("salesperson_office").isNotNull()
        & (F.col("account_office") != F.col("salesperson_office"))
    )
    per_pair = cross.groupBy("salesperson_id", "account_office").agg(
        F.count(F.lit(1)).alias("deals"), _won_arr().alias("won_arr")
    )
    covered = targets.select(F.col("salesperson_id").alias("_r"), F.col("account_office").alias("_o")).distinct()
    j = per_pair.join(covered, (per_pair.salesperson_id == covered._r) & (per_pair.account_office == covered._o), "left")
    return j.select("salesperson_id", "account_office", "deals", "won_arr", F.col("_r").isNotNull().alias("has_target"))


def approx_distinct_accounts_by_office(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per office and creation quarter: exact deal count and a HyperLogLog++
    estimate of distinct accounts (relative standard deviation ``rsd``)."""
    return (
        _valid(facts).filter(F.col("created_quarter").isNotNull())
        .groupBy("account_office", "created_quarter")
        .agg(F.count(F.lit(1)).alias("deals"),
             F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts"))
    )


def approx_sales_cycle_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per office and close quarter: won deals and approximate median and 90th
    percentile of the sales cycle, from a mergeable quantile sketch."""
    q = F.percentile_approx("sales_cycle_days", [0.5, 0.9], accuracy)
    return (
        _valid(facts).filter(F.col("is_won") & F.col("sales_cycle_days").isNotNull())
        .groupBy("account_office", "closed_quarter")
        .agg(F.count(F.lit(1)).alias("won_deals"), q.alias("_q"))
        .select("account_office", "closed_quarter", "won_deals",
                F.col("_q")[0].cast("double").alias("median_cycle_days"),
                F.col("_q")[1].cast("double").alias("p90_cycle_days"))
    )


# DuckDB statements of the analyses.
_F = "opportunity_facts"

WIN_RATE_BY_LEAD_SOURCE_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (
    SELECT closed_quarter, nullif(lower(trim(lead_source)), '') AS lead_source,
           count(*) FILTER (WHERE is_closed) AS closed_deals, count(*) FILTER (WHERE is_won) AS won_deals,
           CAST(coalesce(sum(arr) FILTER (WHERE is_won), 0) AS BIGINT) AS won_arr
    FROM opportunity_facts WHERE is_valid_account AND closed_quarter IS NOT NULL GROUP BY ALL
)""", f"""
SELECT closed_quarter, lead_source, closed_deals, won_deals,
       {rounded_pct_sql("won_deals", "closed_deals")} AS win_rate_pct, won_arr FROM g""")

WIN_RATE_BY_ACTIVITY_BAND_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (
    SELECT CASE WHEN total_activities = 0 THEN '0' WHEN total_activities <= 2 THEN '1-2'
                WHEN total_activities <= 5 THEN '3-5' WHEN total_activities <= 10 THEN '6-10'
                WHEN total_activities <= 25 THEN '11-25' ELSE '26+' END AS activity_band,
           opportunity_type, count(*) AS closed_deals, count(*) FILTER (WHERE is_won) AS won_deals,
           sum(arr) FILTER (WHERE is_won) AS t, count(arr) FILTER (WHERE is_won) AS n
    FROM opportunity_facts WHERE is_valid_account AND is_closed GROUP BY ALL
)""", f"""
SELECT activity_band, opportunity_type, closed_deals, won_deals,
       {rounded_pct_sql("won_deals", "closed_deals")} AS win_rate_pct,
       {rounded_ratio_sql("t", "n", 0)} AS avg_won_deal_size FROM g""")

OPEN_DEALS_BY_CLOSE_QUARTER_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT account_office, closed_quarter, status, count(*) AS deals, CAST(sum(arr) AS BIGINT) AS open_arr
FROM opportunity_facts WHERE is_valid_account AND status IN ('created', 'qualified') GROUP BY ALL""")

CREATED_COHORT_CONVERSION_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (
    SELECT account_office, created_quarter, count(*) AS created_deals,
           count(*) FILTER (WHERE status = 'won') AS won_deals, count(*) FILTER (WHERE status = 'lost') AS lost_deals,
           count(*) FILTER (WHERE status IN ('created', 'qualified')) AS open_deals,
           CAST(sum(arr) AS BIGINT) AS created_arr
    FROM opportunity_facts WHERE is_valid_account AND created_quarter IS NOT NULL GROUP BY ALL
)""", f"""
SELECT *, {rounded_pct_sql("won_deals", "won_deals + lost_deals")} AS win_rate_pct FROM g""")

ACTIVITY_MIX_BY_OFFICE_SQL = with_ctes(STAGED_CTES_SQL, f"""
SELECT account_office, {quarter_label_sql("activity_date")} AS quarter, activity_type,
       count(*) AS activities, count(DISTINCT opportunity_id) AS deals
FROM activity_facts GROUP BY ALL""")

QUARTERLY_WON_ARR_GROWTH_SQL = with_ctes(STAGED_CTES_SQL + f""",
w AS (
    SELECT account_office, {quarter_index_sql("closed_quarter")} AS qi,
           CAST(coalesce(sum(arr), 0) AS BIGINT) AS won_arr, count(*) AS won_deals
    FROM opportunity_facts
    WHERE is_won AND is_valid_account AND closed_quarter IS NOT NULL AND account_office IS NOT NULL
    GROUP BY ALL
),
cal AS (
    SELECT o.account_office, g.qi
    FROM (SELECT account_office, min(qi) AS first_qi FROM w GROUP BY ALL) o,
         (SELECT max(qi) AS last_qi FROM w) l,
         LATERAL (SELECT unnest(range(o.first_qi, l.last_qi + 1)) AS qi) g
),
f AS (
    SELECT c.account_office, c.qi, coalesce(w.won_arr, 0) AS won_arr, coalesce(w.won_deals, 0) AS won_deals
    FROM cal c LEFT JOIN w ON c.account_office = w.account_office AND c.qi = w.qi
),
p AS (
    SELECT *, lag(won_arr) OVER (PARTITION BY account_office ORDER BY qi) AS prev_won_arr FROM f
)""", f"""
SELECT account_office, lpad(CAST(qi // 4 AS VARCHAR), 4, '0') || 'Q' || CAST(qi % 4 + 1 AS VARCHAR) AS quarter,
       won_arr, won_deals, prev_won_arr,
       {rounded_ratio_sql("(won_arr - prev_won_arr) * 100", "prev_won_arr", 1)} AS change_pct
FROM p""")

TOP_ACCOUNTS_BY_WON_ARR_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (
    SELECT account_office, account_id, CAST(coalesce(sum(arr), 0) AS BIGINT) AS won_arr, count(*) AS won_deals,
           any_value(account_name) AS account_name
    FROM opportunity_facts WHERE is_won AND is_valid_account GROUP BY ALL
)""", """
SELECT account_office, CAST(rank AS INTEGER) AS rank, account_id, account_name, won_arr, won_deals FROM (
    SELECT *, row_number() OVER (PARTITION BY account_office ORDER BY won_arr DESC, account_id) AS rank FROM g
) WHERE rank <= 10""")

TOP_REPS_BY_WON_ARR_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (
    SELECT closed_quarter, salesperson_id, CAST(coalesce(sum(arr), 0) AS BIGINT) AS won_arr, count(*) AS won_deals
    FROM opportunity_facts WHERE is_won AND is_valid_account AND closed_quarter IS NOT NULL GROUP BY ALL
)""", """
SELECT r.closed_quarter, CAST(r.rank AS INTEGER) AS rank, r.salesperson_id, s.salesperson_name, r.won_arr, r.won_deals
FROM (SELECT *, row_number() OVER (PARTITION BY closed_quarter ORDER BY won_arr DESC, salesperson_id) AS rank
      FROM g) r
LEFT JOIN stage_salespeople s ON r.salesperson_id = s.salesperson_id
WHERE r.rank <= 5""")

STALE_OPEN_DEALS_SQL = with_ctes(STAGED_CTES_SQL + f""",
t AS (SELECT DATE '{DEFAULT_AS_OF.isoformat()}' AS as_of),
touch AS (
    SELECT opportunity_id, max(activity_date) AS last_touch FROM stage_activities, t
    WHERE activity_date <= t.as_of GROUP BY opportunity_id
)""", """
SELECT f.opportunity_id, f.salesperson_id, f.account_office, f.arr, tc.last_touch,
       CAST(date_diff('day', tc.last_touch, t.as_of) AS INTEGER) AS days_since_touch
FROM opportunity_facts f CROSS JOIN t
LEFT JOIN touch tc ON f.opportunity_id = tc.opportunity_id
WHERE f.is_valid_account AND f.status IN ('created', 'qualified')
  AND (f.created_date IS NULL OR f.created_date <= t.as_of)
  AND (tc.last_touch IS NULL OR tc.last_touch < t.as_of - INTERVAL 90 DAY)""")

TIME_TO_FIRST_ACTIVITY_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (
    SELECT account_office, created_quarter, count(*) AS deals,
           count(*) FILTER (WHERE first_activity_date IS NULL) AS untouched_deals,
           sum(date_diff('day', created_date, first_activity_date)) AS t,
           count(date_diff('day', created_date, first_activity_date)) AS n,
           count(*) FILTER (WHERE date_diff('day', created_date, first_activity_date) BETWEEN 0 AND 7)
               AS within_7_days
    FROM opportunity_facts WHERE is_valid_account AND created_quarter IS NOT NULL GROUP BY ALL
)""", f"""
SELECT account_office, created_quarter, deals, untouched_deals,
       {rounded_ratio_sql("t", "n", 1)} AS avg_days_to_first, within_7_days FROM g""")

DAILY_ACTIVITY_COUNTS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT activity_date, activity_type, count(*) AS activities, count(DISTINCT opportunity_id) AS deals
FROM stage_activities WHERE activity_date IS NOT NULL GROUP BY ALL""")

DEAL_ACTIVITY_CONCENTRATION_SQL = with_ctes(STAGED_CTES_SQL + """,
g AS (SELECT opportunity_id, count(*) AS activities FROM stage_activities GROUP BY opportunity_id),
tot AS (SELECT count(*) AS total FROM stage_activities)""", f"""
SELECT CAST(rank AS INTEGER) AS rank, opportunity_id, activities,
       {rounded_pct_sql("activities", "total", 2)} AS share_pct
FROM (SELECT g.*, tot.total, row_number() OVER (ORDER BY activities DESC, opportunity_id) AS rank FROM g, tot)
WHERE rank <= 20 ORDER BY rank""")

REP_CROSS_OFFICE_DEALS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT f.salesperson_id, f.account_office, count(*) AS deals,
       CAST(coalesce(sum(f.arr) FILTER (WHERE f.is_won), 0) AS BIGINT) AS won_arr,
       EXISTS (SELECT 1 FROM stage_targets t WHERE t.salesperson_id = f.salesperson_id
               AND t.account_office = f.account_office) AS has_target
FROM opportunity_facts f
WHERE f.is_valid_account AND f.account_office IS NOT NULL AND f.salesperson_office IS NOT NULL
  AND f.account_office <> f.salesperson_office
GROUP BY f.salesperson_id, f.account_office""")

PIPELINE_COVERAGE_SQL = with_ctes(STAGED_CTES_SQL + """,
open_q AS (
    SELECT salesperson_id, account_office, closed_quarter AS target_quarter,
           count(*) AS open_deals, sum(arr) AS open_arr
    FROM enrich_opportunities
    WHERE is_valid_account AND status IN ('created', 'qualified') AND closed_quarter IS NOT NULL
    GROUP BY ALL
),
cov AS (
    SELECT t.salesperson_id, t.account_office, t.target_quarter, t.quarter_target, t.won_arr,
           CAST(CASE WHEN t.quarter_target - t.won_arr > 0 THEN t.quarter_target - t.won_arr
                     WHEN t.quarter_target IS NOT NULL THEN 0 END AS BIGINT) AS remaining_to_target,
           CAST(coalesce(o.open_deals, 0) AS BIGINT) AS open_deals,
           CAST(coalesce(o.open_arr, 0) AS BIGINT) AS open_pipeline_arr
    FROM target_attainment t
    LEFT JOIN open_q o
      ON t.salesperson_id = o.salesperson_id AND t.account_office = o.account_office
     AND t.target_quarter = o.target_quarter
)""", f"""
SELECT *, {rounded_ratio_sql("open_pipeline_arr", "remaining_to_target", 2)} AS coverage_ratio,
       open_pipeline_arr >= remaining_to_target AS is_covered
FROM cov""")


def target_pacing_sql(as_of: dt.date = PACING_AS_OF) -> str:
    label, first, days, elapsed = quarter_span(as_of)
    quota_so_far = f"CAST(quarter_target AS HUGEINT) * {elapsed}"
    return with_ctes(STAGED_CTES_SQL + f""",
w AS (
    SELECT salesperson_id, account_office, sum(arr) AS won
    FROM enrich_opportunities
    WHERE is_won AND is_valid_account AND closed_date BETWEEN DATE '{first.isoformat()}' AND DATE '{as_of.isoformat()}'
    GROUP BY ALL
),
p AS (
    SELECT t.salesperson_id, t.account_office, t.target_quarter, t.quarter_target,
           CAST(coalesce(w.won, 0) AS BIGINT) AS won_arr_to_date
    FROM stage_targets t
    LEFT JOIN w ON t.salesperson_id = w.salesperson_id AND t.account_office = w.account_office
    WHERE t.target_quarter = '{label}'
)""", f"""
SELECT salesperson_id, account_office, target_quarter, quarter_target,
       {elapsed} AS days_elapsed, {days} AS days_in_quarter, won_arr_to_date,
       {rounded_ratio_sql(quota_so_far, str(days), 0)} AS expected_arr_to_date,
       {rounded_ratio_sql(f"CAST(won_arr_to_date AS HUGEINT) * {days * 100}", quota_so_far, 1)} AS pace_pct,
       CAST(won_arr_to_date AS HUGEINT) * {days} >= {quota_so_far} AS is_on_pace
FROM p""")


TARGET_PACING_SQL = target_pacing_sql()

WON_ARR_CONCENTRATION_SQL = with_ctes(STAGED_CTES_SQL + """,
a AS (
    SELECT account_office, closed_quarter, account_id, CAST(coalesce(sum(arr), 0) AS BIGINT) AS arr
    FROM enrich_opportunities
    WHERE is_won AND is_valid_account AND closed_quarter IS NOT NULL AND account_office IS NOT NULL
    GROUP BY ALL
),
q AS (
    SELECT account_office, closed_quarter, CAST(sum(arr) AS BIGINT) AS won_arr, count(*) AS won_accounts,
           arg_min(account_id, (-arr, account_id)) AS top_account_id, max(arr) AS top_arr,
           sum(CAST(arr AS DOUBLE) * CAST(arr AS DOUBLE)) AS squares
    FROM a GROUP BY ALL
)""", f"""
SELECT account_office, closed_quarter, won_arr, won_accounts, top_account_id,
       {rounded_pct_sql("top_arr", "won_arr", 1)} AS top_account_share_pct,
       CASE WHEN won_arr <> 0 THEN round(squares / (CAST(won_arr AS DOUBLE) * CAST(won_arr AS DOUBLE)), 4) END AS hhi
FROM q""")

REP_ACTIVITY_CADENCE_SQL = with_ctes(STAGED_CTES_SQL + f""",
d AS (
    SELECT salesperson_id, {quarter_label_sql("activity_date")} AS quarter, opportunity_id,
           count(*) AS n, date_diff('day', min(activity_date), max(activity_date)) AS span,
           bool_or(opportunity_status IN ('created', 'qualified')) AS is_open
    FROM activity_facts
    WHERE activity_date IS NOT NULL AND salesperson_id IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT salesperson_id, quarter, sum(n) AS activities, count(*) AS deals_touched,
           count(*) FILTER (WHERE coalesce(is_open, FALSE)) AS open_deals_touched,
           sum(span) AS spans, sum(n - 1) AS gaps
    FROM d GROUP BY ALL
)""", f"""
SELECT salesperson_id, quarter, CAST(activities AS BIGINT) AS activities, deals_touched, open_deals_touched,
       {rounded_ratio_sql("activities", "deals_touched", 1)} AS activities_per_deal,
       {rounded_ratio_sql("spans", "gaps", 1)} AS avg_days_between_touches
FROM r""")


STALE_DEAL_ALERTS_SQL = with_ctes(STAGED_CTES_SQL + """,
touches AS (
    SELECT DISTINCT opportunity_id, activity_date AS day FROM stage_activities
    WHERE activity_date IS NOT NULL AND opportunity_id IN (SELECT opportunity_id FROM stage_opportunities)
)""", """
SELECT t.opportunity_id, t.day AS last_touch, t.day + 30 AS alert_date,
       (SELECT min(day) FROM touches n WHERE n.opportunity_id = t.opportunity_id AND n.day > t.day) AS resumed_on, d.salesperson_id
FROM touches t JOIN stage_opportunities d USING (opportunity_id)
WHERE NOT EXISTS (SELECT 1 FROM touches n WHERE n.opportunity_id = t.opportunity_id AND n.day > t.day AND n.day <= t.day + 30)
  AND t.day + 30 <= (SELECT max(activity_date) FROM stage_activities)
  AND (d.status IN ('created', 'qualified') OR (d.status IN ('won', 'lost') AND d.closed_date > t.day + 30))""")
