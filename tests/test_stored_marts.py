"""Stored marts as SQL tables, reads without a store, and merges run again."""

from __future__ import annotations

import pytest

from quotaflow.plans import jobs
from quotaflow.plans.incremental import Delivery, apply_delivery, merge_activity_batch
from quotaflow.schemas import MART_SCHEMAS
from quotaflow.sources.marts import MartStore
from tests.helpers import data_dir
from tests.rows import model, raw_table


def test_marts_answer_sql_by_name(spark, tmp_path):
    tables, root = data_dir("sf0.001"), str(tmp_path / "marts")
    with pytest.raises(FileNotFoundError):
        jobs.read_mart(spark, tables, mart_root=root)
    for name in MART_SCHEMAS:
        getattr(jobs, name)(spark, tables, mart_root=root)
    got = jobs.query_stored_marts(spark, tables, mart_root=root).collect()
    assert len(got) == jobs.stage_salespeople(spark, tables).count()
    assert sum(r.won_arr for r in got) == sum(r.won_arr for r in jobs.read_mart(spark, tables, mart_root=root).collect())
    count = jobs.query_stored_marts(spark, tables, "SELECT count(*) AS n FROM activity_facts", mart_root=root).first().n
    assert count == jobs.stage_activities(spark, tables).count()


def test_reports_from_stored_marts_equal_those_from_the_extracts(spark, tmp_path):
    tables, root = data_dir("sf0.001"), str(tmp_path / "marts")
    for name in ("salesperson_dimension", "opportunity_facts", "target_attainment", "activity_facts"):
        getattr(jobs, name)(spark, tables, mart_root=root)
    for report in (
        jobs.attainment_review, jobs.root_cause_drivers, jobs.office_revenue_mix_report, jobs.salesperson_attainment_report,
        jobs.salesperson_drivers_report, jobs.rep_status_funnel_report, jobs.missed_target_diagnosis, jobs.pipeline_waterfall,
        jobs.uncredited_wins, jobs.win_rate_by_lead_source, jobs.won_arr_by_activity_type, jobs.activity_mix_by_office, jobs.top_reps_by_won_arr,
    ):
        stored = report(spark, "no/extracts", mart_root=root).collect()
        assert stored and sorted(stored, key=repr) == sorted(report(spark, tables).collect(), key=repr), report.__name__
    versions = MartStore(spark, root).versions("opportunity_facts")
    charts = jobs.build_dashboard_datasets(spark, "no/extracts", mart_root=root, refresh=False)
    assert charts.select("dataset").distinct().count() == 5
    assert MartStore(spark, root).versions("opportunity_facts") == versions


def test_published_views_count_their_rows(spark):
    tables = data_dir("sf0.001")
    assert jobs.publish_views(spark, tables).count() == 7
    assert spark.sql("SELECT * FROM stage_targets").count() == jobs.stage_targets(spark, tables).count()


def test_a_merge_that_is_run_again_still_names_the_deal_an_activity_left(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    batch = lambda deal, day: raw_table(spark, "activities", [{"activity_id": "a", "opportunity_id": deal, "activity_date": day}])
    merge_activity_batch(store, batch("old", "2024-02-02"), "1")
    for _ in range(2):
        merge = merge_activity_batch(store, batch("new", "2024-01-01"), "2")
        assert {r.opportunity_id for r in merge.deal_ids().collect()} == {"old", "new"}


def test_deals_that_a_merge_touched_are_found_without_merging_again(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    for number, deal in enumerate("AB"):
        merge = merge_activity_batch(store, raw_table(spark, "activities", [{"activity_id": "a", "opportunity_id": deal}]), str(number))
    assert "min(" not in merge.deal_ids()._jdf.queryExecution().optimizedPlan().toString()


def test_deliveries_keep_facts_of_activities_without_a_deal(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    batch = lambda deal, name, day: Delivery(activities=raw_table(spark, "activities", [{"activity_id": name, "opportunity_id": deal, "activity_date": day}]))
    for i, delivery in enumerate([batch(None, "a", "2026-01-02"), batch("d", "b", "2026-01-03"), batch(None, "b", "2026-01-01")]):
        apply_delivery(store, delivery, str(i), "2026Q1")
    facts = store.read("activity_facts", MART_SCHEMAS["activity_facts"]).collect()
    assert sorted((r.activity_id, r.opportunity_id) for r in facts) == [("a", None), ("b", None)]


def test_deliveries_keep_every_mart_equal_to_a_full_build(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    deal = {"opportunity_id": "d", "account_id": "a", "salesperson_id": "s", "created_date": "2026-01-05", "arr": "100", "type": "upsell"}
    tables = {
        "accounts": [{"account_id": "a"}, {"account_id": "b", "account_office": "Spain"}],
        "salespeople": [{"salesperson_id": "s", "name": "Ada", "salesperson_office": "Spain"}],
        "targets": [{"salesperson_id": "s", "account_office": "France", "target_quarter": "2026Q1", "quarter_target": "80"}],
        "opportunities": [deal | {"status": "qualified"}, deal | {"opportunity_id": "e", "account_id": "b", "status": "created"}],
        "activities": [{"activity_id": "x", "opportunity_id": "e", "activity_type": "call", "activity_date": "2026-02-02"}],
    }
    won = deal | {"status": "won", "closed_date": "2026-03-01"}
    changes = [
        {},
        {"activities": [{"activity_id": "x", "opportunity_id": "d", "activity_type": "call", "activity_date": "2026-01-09"}]},
        {"opportunities": [won]},
        {"accounts": [{"account_id": "a", "account_office": "France"}]},
    ]
    keys = {"accounts": "account_id", "opportunities": "opportunity_id", "activities": "activity_id"}
    for i, change in enumerate(changes):
        for name, rows in change.items():
            new = {r[keys[name]] for r in rows}
            tables[name] = [r for r in tables[name] if r[keys[name]] not in new] + rows
        delivered = Delivery(**{name: raw_table(spark, name, rows) for name, rows in (change or tables).items()})
        apply_delivery(store, delivered, str(i), "2026Q1")
        built = model(spark, **tables)
        for name, schema in MART_SCHEMAS.items():
            want = built.office_performance("2026Q1") if name == "office_performance" else getattr(built, name)
            assert sorted(store.read(name, schema).collect(), key=repr) == sorted(want.select(*schema.fieldNames()).collect(), key=repr), (i, name)
    assert store.read("target_attainment", MART_SCHEMAS["target_attainment"]).first().won_arr == 100
    versions = {name: store.versions(name) for name in MART_SCHEMAS}
    apply_delivery(store, delivered, str(i), "2026Q1")
    assert versions == {name: store.versions(name) for name in MART_SCHEMAS}
