"""Physical plans that the jobs' scaling depends on: repeated activity ids
trimmed before their shuffle, scans reading only the columns a query uses, and
merges that compare copies once."""

from __future__ import annotations

from quotaflow.plans import jobs
from quotaflow.plans.incremental import merge_activity_batch
from quotaflow.schemas import STAGED_ACTIVITIES
from quotaflow.sources.marts import MartStore
from tests.helpers import data_dir
from tests.rows import model, raw_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_trims_copies_before_hashing_activity_id(spark):
    plan = _plan(jobs.stage_activities(spark, data_dir("sf0.001")))
    lines = plan.split("\n")
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    hashed = [i for i, line in enumerate(lines) if "hashpartitioning(activity_id" in line]
    assert hashed and all(i < partial for i in hashed)


def test_scans_read_only_used_columns(spark):
    plan = _plan(jobs.attainment_review(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    assert not any("account_name" in s or "activity_type" in s for s in scans)


def test_a_merge_compares_all_copies_in_one_pass(spark, tmp_path, monkeypatch):
    plans, upsert = [], MartStore.upsert
    monkeypatch.setattr(MartStore, "upsert", lambda store, name, schema, rows, *a, **k: plans.append(_plan(rows)) or upsert(store, name, schema, rows, *a, **k))
    store = MartStore(spark, str(tmp_path))
    for i, days in enumerate([(5, 4), (3, 6)]):
        acts = [{"activity_id": "1", "opportunity_id": "A", "activity_date": f"2026-01-0{day}"} for day in days]
        merge_activity_batch(store, raw_table(spark, "activities", acts), f"batch{i}")
    assert [r.activity_date.day for r in store.read("stage_activities", STAGED_ACTIVITIES).collect()] == [3]
    assert len(plans) == 2 and all(0 < plan.count("SortAggregate(") <= 2 for plan in plans)

def test_deals_meet_their_activity_before_names_are_attached(spark):
    """So that names and labels aren't shuffled by deal."""
    facts = model(spark, opportunities=[{"opportunity_id": "A"}], activities=[{"activity_id": "1", "opportunity_id": "A"}]).opportunity_facts
    joins = [line for line in facts._jdf.queryExecution().optimizedPlan().toString().splitlines() if " Join " in f" {line}"]
    assert "_acc_id" in joins[-2] and "_roll_id" in joins[-1]
    assert [(r.opportunity_id, r.total_activities) for r in facts.collect()] == [("A", 1)]
