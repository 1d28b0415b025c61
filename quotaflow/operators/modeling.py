"""Win-probability model, outcome drivers and the won-ARR forecast.

Models are Spark ML pipelines trained where the data lives; only the fitted
coefficients (one per feature level) come back to the driver. Training sets
are checkpointed once, so the optimiser's passes re-read them instead of
recomputing the joins behind them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.functions.dates import quarter_from_index, quarter_index
from quotaflow.functions.numbers import rounded_pct, rounded_ratio
from quotaflow.functions.text import trim_space
from quotaflow.operators.analytics import OPEN_STATUSES, activity_band
from quotaflow.operators.staging import STAGED_CTES_SQL
from quotaflow.operators.sql_text import quarter_index_sql, rounded_ratio_sql, with_ctes

CATEGORICAL = ["lead_source_key", "type_key", "office_key", "band_key"]
NUMERIC = ["log_arr", "arr_missing", "log_activities", "calls", "linkedin_touches", "meetings_online", "meetings_f2f"]

TRAIN_BEFORE = dt.date(2026, 1, 1)
HOLDOUT_YEAR = "2026"


def deal_features(facts: DataFrame) -> DataFrame:
    """Features known while a deal is open: value, activity volume and mix,
    lead source, type and office. Outcome and close columns are not used."""
    def key(c: str) -> F.Column:
        return F.coalesce(F.nullif(F.lower(trim_space(c)), F.lit("")), F.lit("unknown"))

    return facts.select(
        "*",
        key("lead_source").alias("lead_source_key"),
        key("opportunity_type").alias("type_key"),
        key("account_office").alias("office_key"),
        activity_band().alias("band_key"),
        F.log1p(F.greatest(F.coalesce(F.col("arr"), F.lit(0)), F.lit(0)).cast("double")).alias("log_arr"),
        F.col("arr").isNull().cast("double").alias("arr_missing"),
        F.log1p(F.col("total_activities").cast("double")).alias("log_activities"),
    )


def _pipeline(label: str, categorical: list[str], numeric: list[str], reg: float) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                        dropLast=False, handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            maxIter=100, standardization=True)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def win_probability_model(facts: DataFrame, reg: float = 0.01) -> DataFrame:
    """Train on valid deals closed before TRAIN_BEFORE; score open deals and
    the hold-out of valid deals closed in HOLDOUT_YEAR."""
    valid = deal_features(facts.filter(F.col("is_valid_account")))
    train = valid.filter(F.col("is_closed") & (F.col("closed_date") < F.lit(TRAIN_BEFORE))).withColumn(
        "_label", F.col("is_won").cast("double")
    ).checkpoint()
    model: PipelineModel = _pipeline("_label", CATEGORICAL, NUMERIC, reg).fit(train)
    holdout = F.col("is_closed") & F.col("closed_quarter").startswith(HOLDOUT_YEAR)
    scored = valid.filter(F.col("status").isin(*OPEN_STATUSES) | holdout).withColumn(
        "is_holdout", F.coalesce(holdout, F.lit(False))
    )
    return model.transform(scored).select(
        "opportunity_id", "is_holdout", vector_to_array("probability")[1].alias("win_probability")
    )


def deal_outcome_drivers(facts: DataFrame, reg: float = 0.05) -> DataFrame:
    """Which deal attributes raise or lower the odds of winning.

    A regularised logistic regression over closed valid deals on four
    attributes (activity band, lead source, type, office), one indicator per
    value. Each row gives an attribute value, its closed and won deals and
    win rate, the fitted coefficient and the odds ratio exp(coefficient)
    against the average deal; above 1 raises the odds of a win."""
    attrs = {"band_key": "activity_band", "lead_source_key": "lead_source",
             "type_key": "opportunity_type", "office_key": "account_office"}
    closed = deal_features(facts.filter(F.col("is_valid_account") & F.col("is_closed"))).withColumn(
        "_label", F.col("is_won").cast("double")
    ).checkpoint()
    cats = list(attrs)
    model = _pipeline("_label", cats, [], reg).fit(closed)
    coefs = model.stages[-1].coefficients.toArray().tolist()
    meta = model.transform(closed.limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {a["idx"]: a["name"] for group in meta.values() for a in group}
    rows = []
    for i, coef in enumerate(coefs):
        name = names[i]
        col = next(c for c in cats if name.startswith(f"{c}_v_"))
        rows.append((attrs[col], name[len(col) + 3:], float(coef)))
    spark = facts.sparkSession
    coef_df = spark.createDataFrame(rows, "attribute string, value string, coefficient double")
    stacked = closed.select(
        F.explode(F.array(*[F.struct(F.lit(attrs[c]).alias("attribute"), F.col(c).alias("value")) for c in cats])).alias("_a"),
        "is_won",
    ).select("_a.attribute", "_a.value", "is_won")
    counts = stacked.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("closed_deals"), F.count_if("is_won").alias("won_deals")
    )
    return counts.join(coef_df, ["attribute", "value"], "left").select(
        "attribute", "value", "closed_deals", "won_deals",
        rounded_pct("won_deals", "closed_deals", 1).alias("win_rate_pct"),
        F.round("coefficient", 4).alias("coefficient"),
        F.round(F.exp("coefficient"), 4).alias("odds_ratio"),
    )


def won_arr_forecast(facts: DataFrame, targets: DataFrame, quarter: str | None = None,
                     trailing: int = 4) -> DataFrame:
    """Next quarter's won ARR per office, to compare against targets.

    The forecast quarter is ``quarter``, or the one after the latest quarter
    with a valid win. Two views are combined: the run rate (mean won ARR of
    the ``trailing`` quarters before it, empty quarters counting 0) and the
    weighted pipeline (open deals expected to close in the quarter, times the
    office's historical win rate). The forecast is the larger of the two,
    since open deals with a close date are a lower bound of what will close.
    """
    valid = facts.filter(F.col("is_valid_account") & F.col("account_office").isNotNull())
    wins = valid.filter(F.col("is_won") & F.col("closed_quarter").isNotNull())
    if quarter is None:
        fq = wins.select(F.max(quarter_index("closed_quarter")) + 1).scalar()
    else:
        fq = quarter_index(F.lit(quarter))
    offices = valid.select("account_office").distinct()
    won_q = wins.groupBy("account_office", quarter_index("closed_quarter").alias("_qi")).agg(
        F.sum("arr").alias("_won")
    )
    run_rate = (
        won_q.filter((F.col("_qi") < fq) & (F.col("_qi") >= fq - trailing))
        .groupBy("account_office").agg((F.sum("_won") / F.lit(float(trailing))).alias("run_rate_won_arr"))
    )
    outcome = valid.filter(F.col("is_closed")).groupBy("account_office").agg(
        F.count_if("is_won").alias("_w"), F.count(F.lit(1)).alias("_c")
    )
    pipeline = (
        valid.filter(F.col("status").isin(*OPEN_STATUSES) & F.col("closed_quarter").isNotNull())
        .filter(quarter_index("closed_quarter") == fq)
        .groupBy("account_office").agg(F.sum("arr").alias("open_pipeline_arr"), F.count(F.lit(1)).alias("open_deals"))
    )
    # Compare with the office's targets of the forecast quarter, or of its
    # latest targeted quarter before it when none is set yet.
    per_q = (
        targets.filter(quarter_index("target_quarter") <= fq)
        .groupBy("account_office", quarter_index("target_quarter").alias("_tq"))
        .agg(F.sum("quarter_target").alias("quarter_target"))
    )
    target = per_q.groupBy("account_office").agg(
        F.max_by("quarter_target", "_tq").alias("quarter_target"), F.max("_tq").alias("_tq")
    )
    j = (
        offices.withColumn("_fq", fq)
        .join(run_rate, "account_office", "left").join(outcome, "account_office", "left")
        .join(pipeline, "account_office", "left").join(target, "account_office", "left")
    )
    win_rate = F.when(F.col("_c") > 0, F.col("_w") / F.col("_c")).otherwise(F.lit(0.0))
    weighted = F.coalesce(F.col("open_pipeline_arr"), F.lit(0)) * win_rate
    rr = F.coalesce(F.col("run_rate_won_arr"), F.lit(0.0))
    forecast = F.round(F.greatest(rr, weighted), 0)
    return j.select(
        "account_office",
        quarter_from_index("_fq").alias("forecast_quarter"),
        F.round(rr, 0).alias("run_rate_won_arr"),
        F.coalesce(F.col("open_deals"), F.lit(0).cast("long")).alias("open_deals"),
        F.coalesce(F.col("open_pipeline_arr"), F.lit(0).cast("long")).alias("open_pipeline_arr"),
        F.round(win_rate * 100, 1).alias("historical_win_rate_pct"),
        F.round(weighted, 0).alias("weighted_pipeline_arr"),
        forecast.alias("forecast_won_arr"),
        quarter_from_index("_tq").alias("target_quarter"),
        F.col("quarter_target").cast("long").alias("quarter_target"),
        F.when(F.col("quarter_target") > 0, F.round(forecast * 100 / F.col("quarter_target"), 1))
        .alias("forecast_attainment_pct"),
    )


def forecast_backtest(facts: DataFrame, trailing: int = 4) -> DataFrame:
    """Replay the run rate of won_arr_forecast over history, to measure its
    error per office.

    For every office and every quarter after its first valid win, up to the
    latest quarter with a valid win anywhere, the forecast is the mean won
    ARR of the ``trailing`` quarters before it (quarters without wins count
    0), set against the ARR actually won. ``error_pct`` is forecast minus
    actual as a percentage of actual (one place, NULL when nothing was won).
    Only the run rate is replayed: deals carry their current status alone, so
    which deals were open at the start of a past quarter is not known.

    Wins are summed per (office, quarter) before anything else, so the
    calendar and the trailing window run over offices x quarters rows.
    """
    wins = facts.filter(
        F.col("is_valid_account") & F.col("account_office").isNotNull()
        & F.col("is_won") & F.col("closed_quarter").isNotNull()
    )
    per_q = wins.groupBy("account_office", quarter_index("closed_quarter").alias("_qi")).agg(
        F.coalesce(F.sum("arr"), F.lit(0)).cast("long").alias("actual_won_arr")
    )
    last = per_q.select(F.max("_qi")).scalar()
    calendar = per_q.groupBy("account_office").agg(F.min("_qi").alias("_first")).select(
        "account_office", "_first", F.explode(F.sequence("_first", last)).alias("_qi")
    )
    zero = F.lit(0).cast("long")
    filled = calendar.join(per_q, ["account_office", "_qi"], "left").select(
        "account_office", "_first", "_qi", F.coalesce("actual_won_arr", zero).alias("actual_won_arr")
    )
    before = Window.partitionBy("account_office").orderBy("_qi").rowsBetween(-trailing, -1)
    replay = filled.withColumn("_sum", F.coalesce(F.sum("actual_won_arr").over(before), zero)).filter(
        F.col("_qi") > F.col("_first")
    )
    actual_times = F.col("actual_won_arr") * F.lit(trailing)
    return replay.select(
        "account_office",
        quarter_from_index("_qi").alias("quarter"),
        rounded_ratio("_sum", F.lit(trailing), 0).alias("forecast_won_arr"),
        "actual_won_arr",
        rounded_ratio((F.col("_sum") - actual_times) * 100, actual_times, 1).alias("error_pct"),
    )


def forecast_backtest_sql(trailing: int = 4) -> str:
    return with_ctes(STAGED_CTES_SQL + f""",
w AS (
    SELECT account_office, {quarter_index_sql("closed_quarter")} AS qi,
           CAST(coalesce(sum(arr), 0) AS BIGINT) AS actual_won_arr
    FROM enrich_opportunities
    WHERE is_won AND is_valid_account AND closed_quarter IS NOT NULL AND account_office IS NOT NULL
    GROUP BY ALL
),
cal AS (
    SELECT o.account_office, o.first_qi, g.qi
    FROM (SELECT account_office, min(qi) AS first_qi FROM w GROUP BY ALL) o,
         (SELECT max(qi) AS last_qi FROM w) l,
         LATERAL (SELECT unnest(range(o.first_qi, l.last_qi + 1)) AS qi) g
),
f AS (
    SELECT c.account_office, c.first_qi, c.qi, coalesce(w.actual_won_arr, 0) AS actual_won_arr
    FROM cal c LEFT JOIN w ON c.account_office = w.account_office AND c.qi = w.qi
),
r AS (
    SELECT *, coalesce(sum(actual_won_arr) OVER (
                  PARTITION BY account_office ORDER BY qi
                  ROWS BETWEEN {trailing} PRECEDING AND 1 PRECEDING), 0) AS s
    FROM f
)""", f"""
SELECT account_office, lpad(CAST(qi // 4 AS VARCHAR), 4, '0') || 'Q' || CAST(qi % 4 + 1 AS VARCHAR) AS quarter,
       {rounded_ratio_sql("s", str(trailing), 0)} AS forecast_won_arr,
       actual_won_arr,
       {rounded_ratio_sql(f"(s - actual_won_arr * {trailing}) * 100", f"actual_won_arr * {trailing}", 1)} AS error_pct
FROM r WHERE qi > first_qi""")


FORECAST_BACKTEST_SQL = forecast_backtest_sql()
