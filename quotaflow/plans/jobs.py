"""One entry point per query: ``fn(spark, tables_dir)`` reads the raw
extracts under ``tables_dir`` and returns the query's DataFrame.

Queries that take a quarter default to DEFAULT_QUARTER; the rep of the funnel
report defaults to the shared inside-sales desk. Reports given a ``mart_root``
read the marts stored there and leave the extracts alone.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import DEFAULT_FUNNEL_REP, DEFAULT_QUARTER
from quotaflow.operators import (
    analytics, attainment, changes, checks, cleaning, customers, engagement, modeling, ownership, pipeline, profiling, reports,
    sequences, staging, territories, trends,
)
from quotaflow.plans.dashboards import SOURCE_MARTS, build_dashboard_datasets as dashboard_datasets, stack_datasets
from quotaflow.plans.build import MART_PARTITIONING, refresh_marts as run_refresh
from quotaflow.plans.relations import SalesModel, StoredMarts
from quotaflow.schemas import MART_SCHEMAS, OPPORTUNITY_FACTS, QUALITY_REPORT
from quotaflow.sources.csv import load_csv_tables
from quotaflow.sources.marts import MartStore, default_work_root
from quotaflow.sources.views import publish_views as register_views


def _model(spark: SparkSession, tables_dir: str) -> SalesModel:
    return SalesModel.from_dir(spark, tables_dir)


def _marts(spark: SparkSession, tables_dir: str, mart_root: str | None) -> SalesModel:
    """What a report is made from: the marts stored in ``mart_root``, or
    without one, marts composed from the raw extracts."""
    return StoredMarts(MartStore(spark, mart_root)) if mart_root else _model(spark, tables_dir)


def mart_store(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> MartStore:
    """The mart folder: ``mart_root``, or one for these tables under the
    session's ``spark.checkpoint.dir``."""
    own = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return MartStore(spark, mart_root or f"{default_work_root(spark)}/quotaflow-marts-{own}")


def _stored(spark: SparkSession, tables_dir: str, name: str, df: DataFrame, mart_root: str | None) -> DataFrame:
    store = mart_store(spark, tables_dir, mart_root)
    store.write(name, df.select(*MART_SCHEMAS[name].fieldNames()), MART_PARTITIONING.get(name, ()))
    return store.read(name, MART_SCHEMAS[name])


def stage_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stage_accounts


def stage_salespeople(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stage_salespeople


def stage_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stage_opportunities


def stage_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stage_activities


def stage_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stage_targets


def enrich_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).enrich_opportunities


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).activity_rollup


def opportunity_facts(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Build the mart, store it as the new version and return the stored rows."""
    return _stored(spark, tables_dir, "opportunity_facts", _model(spark, tables_dir).opportunity_facts, mart_root)


def activity_facts(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Build the mart, store it as the new version and return the stored rows."""
    return _stored(spark, tables_dir, "activity_facts", _model(spark, tables_dir).activity_facts, mart_root)


def target_attainment(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Build the mart, store it as the new version and return the stored rows."""
    return _stored(spark, tables_dir, "target_attainment", _model(spark, tables_dir).target_attainment, mart_root)


def office_performance(
    spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None
) -> DataFrame:
    """Build the office mart for ``quarter``, store it and return it, lowest
    attainment first."""
    stored = _stored(spark, tables_dir, "office_performance", _model(spark, tables_dir).office_performance(quarter), mart_root)
    return stored.orderBy(F.asc_nulls_last("attainment_pct"), F.asc_nulls_last("account_office"))


def account_dimension(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return _stored(spark, tables_dir, "account_dimension", _model(spark, tables_dir).account_dimension, mart_root)


def salesperson_dimension(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return _stored(spark, tables_dir, "salesperson_dimension", _model(spark, tables_dir).salesperson_dimension, mart_root)


def office_performance_history(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return attainment.office_performance_history(m.target_attainment, m.opportunity_facts)


def attainment_review(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return attainment.attainment_review(m.target_attainment, m.salesperson_dimension, quarter)


def root_cause_drivers(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None) -> DataFrame:
    return attainment.root_cause_drivers(_marts(spark, tables_dir, mart_root).opportunity_facts, quarter)


def office_attainment_report(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None) -> DataFrame:
    return reports.office_attainment_report(_marts(spark, tables_dir, mart_root).office_performance(quarter))


def office_revenue_mix_report(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None) -> DataFrame:
    return reports.office_revenue_mix_report(_marts(spark, tables_dir, mart_root).office_performance(quarter))


def salesperson_attainment_report(
    spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None
) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return reports.salesperson_attainment_report(m.target_attainment, m.salesperson_dimension, quarter)


def salesperson_drivers_report(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return reports.salesperson_drivers_report(m.opportunity_facts, m.salesperson_dimension, quarter)


def rep_status_funnel_report(
    spark: SparkSession, tables_dir: str, salesperson_id: str = DEFAULT_FUNNEL_REP, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None
) -> DataFrame:
    return reports.rep_status_funnel_report(_marts(spark, tables_dir, mart_root).enrich_opportunities, salesperson_id, quarter)


def pipeline_coverage(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.pipeline_coverage(m.target_attainment, m.enrich_opportunities)


def target_pacing(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.target_pacing(m.stage_targets, m.enrich_opportunities)


def won_arr_concentration(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.won_arr_concentration(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def rep_activity_cadence(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.rep_activity_cadence(m.stage_activities, m.enrich_opportunities)


def rep_target_streaks(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return attainment.rep_target_streaks(_marts(spark, tables_dir, mart_root).target_attainment)


def uncredited_wins(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return attainment.uncredited_wins(m.opportunity_facts, m.stage_targets)


def office_credit_reconciliation(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return attainment.office_credit_reconciliation(m.opportunity_facts, m.target_attainment)


def unparsed_dates(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Store the deal date texts that give no date as a quarantine table in
    the mart folder and return it."""
    found = staging.unparsed_dates(_model(spark, tables_dir).raw.opportunities)
    store = mart_store(spark, tables_dir, mart_root)
    store.write("unparsed_dates", found)
    return store.read("unparsed_dates", found.schema)


def pipeline_waterfall(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return pipeline.pipeline_waterfall(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def won_arr_by_activity_type(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return pipeline.won_arr_by_activity_type(m.enrich_opportunities, m.stage_activities)


def missed_target_diagnosis(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return pipeline.missed_target_diagnosis(m.target_attainment, m.opportunity_facts, m.salesperson_dimension, quarter)


def profile_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_extracts(_model(spark, tables_dir).raw)


def account_master(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Map every account id to its customer, store the map as the new version
    and return the stored rows."""
    m, store = _model(spark, tables_dir), mart_store(spark, tables_dir, mart_root)
    found = customers.account_master(m.stage_accounts, m.stage_opportunities, f"{default_work_root(spark)}/customers")
    store.write("account_master", found)
    return store.read("account_master", found.schema)


def compare_mart_versions(store: MartStore, old: str | None = None, new: str | None = None) -> DataFrame:
    """What changed in the stored target attainment between two versions, by
    default the last two."""
    name = "target_attainment"
    if (old is None or new is None) and len(store.versions(name)) < 2:
        raise ValueError(f"mart {name!r} has fewer than two versions to compare")
    before, after = (store.read(name, MART_SCHEMAS[name], v or store.versions(name)[i]) for v, i in ((old, -2), (new, -1)))
    return changes.compare_versions(before, after, attainment.TARGET_KEYS)


def write_partitioned_deal_mart(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Store the deal fact split by closed quarter and read it back with its
    declared schema and column order."""
    store = mart_store(spark, tables_dir, mart_root)
    store.write("opportunity_facts", _model(spark, tables_dir).opportunity_facts, ("closed_quarter",))
    return store.read("opportunity_facts", OPPORTUNITY_FACTS)


def quality_report(spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """All declared checks over the relations of one build, without storing
    any mart. The relations several checks share are written once to a
    scratch folder under the session's checkpoint folder; the report (one row
    per declared check) is computed, then that folder is removed."""
    work = MartStore(spark, f"{default_work_root(spark)}/quotaflow-work")
    run_id = uuid.uuid4().hex
    try:
        m = _model(spark, tables_dir).materialize(
            work.scratch_path(run_id),
            "stage_opportunities", "stage_activities", "activity_rollup", "opportunity_facts",
            "activity_facts", "target_attainment",
        )
        relations = {
            name: getattr(m, name)
            for name in ["stage_accounts", "stage_salespeople", "stage_opportunities", "stage_activities",
                         "stage_targets", "enrich_opportunities", "activity_rollup", "account_dimension",
                         "salesperson_dimension", "opportunity_facts", "activity_facts", "target_attainment"]
        }
        relations["office_performance"] = m.office_performance(quarter)
        rows = checks.quality_report(relations).collect()
    finally:
        work.drop_scratch(run_id)
    return spark.createDataFrame(rows, QUALITY_REPORT)


def refresh_marts(
    spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None
) -> DataFrame:
    """Run the whole batch build into the mart folder; return its report."""
    return run_refresh(_model(spark, tables_dir).raw, mart_store(spark, tables_dir, mart_root), quarter).report


def read_mart(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """The stored target attainment mart with its declared schema. Nothing is
    built or stored; a missing mart is an error."""
    store = mart_store(spark, tables_dir, mart_root)
    return store.read("target_attainment", MART_SCHEMAS["target_attainment"])


#: What each rep has to do and has done, from three stored marts.
REP_SUMMARY_SQL = """
WITH goals AS (
    SELECT salesperson_id, count(*) AS targets, count_if(is_target_met) AS targets_met, sum(won_arr) AS won_arr
    FROM target_attainment GROUP BY salesperson_id
),
pipeline AS (
    SELECT salesperson_id, count_if(status IN ('created', 'qualified')) AS open_deals
    FROM opportunity_facts GROUP BY salesperson_id
),
work AS (SELECT salesperson_id, count(*) AS activities FROM activity_facts GROUP BY salesperson_id)
SELECT salesperson_id, salesperson_name, coalesce(targets, 0) AS targets, coalesce(targets_met, 0) AS targets_met,
       coalesce(won_arr, 0) AS won_arr, coalesce(open_deals, 0) AS open_deals, coalesce(activities, 0) AS activities
FROM salesperson_dimension
LEFT JOIN goals USING (salesperson_id) LEFT JOIN pipeline USING (salesperson_id) LEFT JOIN work USING (salesperson_id)
"""


def query_stored_marts(
    spark: SparkSession, tables_dir: str, sql: str = REP_SUMMARY_SQL, mart_root: str | None = None
) -> DataFrame:
    """The answer to ``sql`` over the stored marts, each known by its name. A
    mart that isn't stored is an error; nothing is built or stored."""
    store = mart_store(spark, tables_dir, mart_root)
    register_views(spark, {name: store.read(name, schema) for name, schema in MART_SCHEMAS.items()})
    return spark.sql(sql)


def build_from_csv(
    spark: SparkSession, csv_dir: str, quarter: str = DEFAULT_QUARTER, mart_root: str | None = None, multiline: bool = True
) -> DataFrame:
    """Build all marts from comma-separated extracts, a file or folder
    ``<table>`` for each table, and return the deal fact of this build: the
    stored one, or where failed checks withhold it, one composed anew. Turn
    ``multiline`` off for large files without line breaks inside values."""
    raw, store = load_csv_tables(spark, csv_dir, multiline), mart_store(spark, csv_dir, mart_root)
    if "opportunity_facts" in run_refresh(raw, store, quarter).written:
        return store.read("opportunity_facts", OPPORTUNITY_FACTS)
    return SalesModel(raw).opportunity_facts.select(*OPPORTUNITY_FACTS.fieldNames())


def won_arr_cube(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return trends.won_arr_cube(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def account_expansion_cohorts(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return trends.account_expansion_cohorts(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def sales_cycle_survival(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return trends.sales_cycle_survival(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def activity_anomalies(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return trends.activity_anomalies(_marts(spark, tables_dir, mart_root).activity_facts)


def deal_touch_campaigns(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return engagement.deal_touch_campaigns(m.enrich_opportunities, m.stage_activities)


def distinct_accounts_any_period(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Store the sketches of accounts sold to, then answer every range of
    quarters from what is stored."""
    sketches = engagement.account_sketches(_marts(spark, tables_dir, mart_root).enrich_opportunities)
    store = mart_store(spark, tables_dir, mart_root)
    store.write("account_sketches", sketches)
    return engagement.accounts_by_period(store.read("account_sketches", sketches.schema))


def winning_activity_sequences(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    m = _model(spark, tables_dir)
    return sequences.winning_activity_sequences(
        m.enrich_opportunities, m.stage_activities, f"{default_work_root(spark)}/activity-days-{uuid.uuid4().hex}", share)


def similar_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.similar_account_names(_model(spark, tables_dir).stage_accounts)


def repair_orphan_deals(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Give deals with misspelt account ids their accounts, store which ones
    and the attainment that follows, and return the targets that gain by it."""
    m, store = _model(spark, tables_dir), mart_store(spark, tables_dir, mart_root)
    found = customers.repaired_account_ids(m.stage_opportunities, m.stage_accounts)
    store.write("repaired_deals", found)
    repaired = store.read("repaired_deals", found.schema).select("opportunity_id", "new_account_id")
    before = store.read("target_attainment", MART_SCHEMAS["target_attainment"], store.write("target_attainment", m.target_attainment).rsplit("/", 1)[1])
    fixed = SalesModel(m.raw)
    deals = m.stage_opportunities.join(repaired, "opportunity_id", "left").withColumn("account_id", F.coalesce("new_account_id", "account_id"))
    fixed.stage_opportunities = deals.select(*m.stage_opportunities.columns)
    store.write("target_attainment", fixed.target_attainment)
    return attainment.attainment_changes(before, store.read("target_attainment", MART_SCHEMAS["target_attainment"]))


def won_arr_at_close_owner(spark: SparkSession, tables_dir: str, deliveries: DataFrame, mart_root: str | None = None) -> DataFrame:
    """Store the offices of accounts with the days they held, from accounts as
    delivered on given days, and credit wins by them."""
    store = mart_store(spark, tables_dir, mart_root)
    history = ownership.ownership_history(deliveries)
    store.write("account_ownership", history)
    return ownership.won_arr_at_close_owner(_model(spark, tables_dir).enrich_opportunities, store.read("account_ownership", history.schema))


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the staged and intermediate relations as SQL views; returns the
    row count of each view, computed through SQL."""
    m = _model(spark, tables_dir)
    names = ["stage_accounts", "stage_salespeople", "stage_opportunities", "stage_activities", "stage_targets",
             "enrich_opportunities", "activity_rollup"]
    return register_views(spark, {n: getattr(m, n) for n in names})


def null_required_deal_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.null_required_deal_fields(_model(spark, tables_dir).stage_opportunities)


def duplicate_activity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_activity_ids(_model(spark, tables_dir).raw.activities)


def orphan_deal_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return checks.orphan_deal_accounts(m.stage_opportunities, m.raw.accounts)


def orphan_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return checks.orphan_activities(m.stage_activities, m.raw.opportunities)


def unaccepted_domain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unaccepted_domain_values(_model(spark, tables_dir).stage_opportunities)


def duplicate_target_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_target_keys(_model(spark, tables_dir).stage_targets)


def duplicate_entity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _model(spark, tables_dir).raw
    return checks.duplicate_entity_keys(raw.accounts, raw.salespeople, raw.opportunities)


def orphan_rep_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _model(spark, tables_dir).raw
    return checks.orphan_rep_references(raw.opportunities, raw.targets, raw.salespeople)


def negative_won_arr_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.negative_won_arr_targets(_model(spark, tables_dir).target_attainment)


def unaccepted_activity_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unaccepted_activity_types(_model(spark, tables_dir).stage_activities)


def rep_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.rep_namesakes(_model(spark, tables_dir).raw.salespeople)


def duplicate_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_account_names(_model(spark, tables_dir).raw.accounts)


def activities_outside_deal_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return checks.activities_outside_deal_window(m.stage_activities, m.stage_opportunities)


def win_rate_by_lead_source(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.win_rate_by_lead_source(_marts(spark, tables_dir, mart_root).opportunity_facts)


def win_rate_by_activity_band(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.win_rate_by_activity_band(_marts(spark, tables_dir, mart_root).opportunity_facts)


def open_deals_by_close_quarter(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.open_deals_by_close_quarter(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def created_cohort_conversion(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.created_cohort_conversion(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def activity_mix_by_office(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.activity_mix_by_office(m.stage_activities, m.enrich_opportunities)


def quarterly_won_arr_growth(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.quarterly_won_arr_growth(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def top_accounts_by_won_arr(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.top_accounts_by_won_arr(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def top_reps_by_won_arr(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.top_reps_by_won_arr(m.enrich_opportunities, m.salesperson_dimension)


def stale_open_deals(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.stale_open_deals(m.enrich_opportunities, m.stage_activities)


def time_to_first_activity(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.time_to_first_activity(_marts(spark, tables_dir, mart_root).opportunity_facts)


def daily_activity_counts(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.daily_activity_counts(_marts(spark, tables_dir, mart_root).stage_activities)


def deal_activity_concentration(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.deal_activity_concentration(_marts(spark, tables_dir, mart_root).stage_activities)


def rep_cross_office_deals(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return analytics.rep_cross_office_deals(m.enrich_opportunities, m.stage_targets)


def approx_distinct_accounts_by_office(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.approx_distinct_accounts_by_office(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def approx_sales_cycle_quantiles(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return analytics.approx_sales_cycle_quantiles(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def rep_territory_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return territories.rep_territory_components(
        m.enrich_opportunities, m.stage_salespeople, f"{default_work_root(spark)}/territories")


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.win_probability_model(_model(spark, tables_dir).opportunity_facts)


def deal_outcome_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.deal_outcome_drivers(_model(spark, tables_dir).opportunity_facts)


def won_arr_forecast(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    m = _marts(spark, tables_dir, mart_root)
    return modeling.won_arr_forecast(m.enrich_opportunities, m.stage_targets)


def forecast_backtest(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    return modeling.forecast_backtest(_marts(spark, tables_dir, mart_root).enrich_opportunities)


def build_dashboard_datasets(
    spark: SparkSession, tables_dir: str, quarter: str = DEFAULT_QUARTER,
    salesperson_id: str = DEFAULT_FUNNEL_REP, mart_root: str | None = None, refresh: bool = True,
) -> DataFrame:
    """Refresh the marts, then derive the five chart datasets from the stored
    marts, stacked into one long table. Without ``refresh`` the stored marts
    are used as they are, and the extracts aren't read."""
    store = mart_store(spark, tables_dir, mart_root)
    if not refresh:
        return stack_datasets(dashboard_datasets(store, quarter, salesperson_id))
    result = run_refresh(_model(spark, tables_dir).raw, store, quarter)
    missing = [name for name in SOURCE_MARTS if name in result.withheld]
    if missing:
        failed = [f"{r['relation']}.{r['check_kind']}({r['check_columns']})"
                  for r in result.report.filter(F.col("status") == "error").collect()]
        raise RuntimeError(
            f"marts {missing} are not those of these tables: the build withheld them because "
            f"error-level checks failed: {failed}"
        )
    return stack_datasets(dashboard_datasets(store, quarter, salesperson_id))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both deal date texts beside the dates they parse to."""
    raw = _model(spark, tables_dir).raw.opportunities.select(
        "opportunity_id", F.col("created_date").alias("created_text"), F.col("closed_date").alias("closed_text")
    )
    return cleaning.normalize_dates(
        raw, {"created_text": "created_date", "closed_text": "closed_date"}, keep=["opportunity_id"]
    )
