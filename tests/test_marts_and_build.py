"""Stored marts: versioned replacement, schema on read, the partitioned deal
fact, and the batch build's gating and idempotence."""

from __future__ import annotations

import tempfile

import pytest

from quotaflow.plans import jobs
from quotaflow.plans.build import refresh_marts
from quotaflow.schemas import MART_SCHEMAS, OPPORTUNITY_FACTS, TARGET_ATTAINMENT
from quotaflow.sources.marts import MartStore
from tests.helpers import data_dir, normalise
from tests.rows import model


def _store(spark):
    return MartStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_missing_mart_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        _store(spark).read("target_attainment", TARGET_ATTAINMENT)


def test_empty_mart_reads_with_schema(spark):
    store = _store(spark)
    empty = spark.createDataFrame([], OPPORTUNITY_FACTS)
    store.write("opportunity_facts", empty, ("closed_quarter",))
    back = store.read("opportunity_facts", OPPORTUNITY_FACTS)
    assert back.schema == OPPORTUNITY_FACTS and back.count() == 0


def test_partitioned_deal_mart_round_trip(spark):
    tables = data_dir("sf0.001")
    store = _store(spark)
    facts = jobs._model(spark, tables).opportunity_facts
    back = jobs.write_partitioned_deal_mart(spark, tables, store.root)
    assert back.schema == OPPORTUNITY_FACTS
    assert sorted(normalise(back.collect())) == sorted(normalise(facts.collect()))
    q = back.filter("closed_quarter = '2026Q1'")
    assert q.count() == facts.filter("closed_quarter = '2026Q1'").count()
    assert "PartitionFilters: [isnotnull(closed_quarter" in q._jdf.queryExecution().executedPlan().toString()


def test_open_only_partitioned_mart(spark):
    m = model(spark, opportunities=[{"opportunity_id": "O1", "account_id": "A", "salesperson_id": "S",
                                     "status": "created"}])
    store = _store(spark)
    store.write("opportunity_facts", m.opportunity_facts, ("closed_quarter",))
    back = store.read("opportunity_facts", OPPORTUNITY_FACTS)
    assert back.schema == OPPORTUNITY_FACTS and back.first().closed_quarter is None


def test_build_writes_all_marts_and_is_repeatable(spark):
    tables = data_dir("sf0.001")
    store = _store(spark)
    raw = jobs._model(spark, tables).raw
    first = refresh_marts(raw, store)
    assert sorted(first.written) == sorted(MART_SCHEMAS) and not first.withheld
    report1 = sorted(first.report.collect())
    second = refresh_marts(raw, store)
    assert sorted(second.report.collect()) == report1
    att = store.read("target_attainment", TARGET_ATTAINMENT)
    assert sorted(normalise(att.collect())) == sorted(normalise(jobs._model(spark, tables).target_attainment.collect()))


def test_error_check_withholds_downstream_marts(spark):
    store = _store(spark)
    m = model(spark,
              accounts=[{"account_id": "A1", "account_office": "France"}, {"account_id": "A1"}],
              salespeople=[{"salesperson_id": "S1"}],
              opportunities=[{"opportunity_id": "O1", "account_id": "A1", "salesperson_id": "S1", "arr": "5"}])
    result = refresh_marts(m.raw, store)
    assert "account_dimension" in result.withheld and "opportunity_facts" in result.withheld
    assert "salesperson_dimension" in result.written
    assert result.failed
    assert not store.exists("opportunity_facts")


def test_fact_refresh_follows_an_activity_moving_to_another_deal(spark):
    from quotaflow.plans.incremental import merge_activity_batch, refresh_deal_facts, upsert_deal_extract
    from tests.rows import raw_table
    store = _store(spark)
    m = model(spark, accounts=[{"account_id": "A", "account_office": "France"}],
              salespeople=[{"salesperson_id": "S"}])
    deals = [{"opportunity_id": o, "account_id": "A", "salesperson_id": "S", "created_date": "2026-01-01",
              "status": "created"} for o in ("O1", "O2")]
    first = [{"activity_id": "X1", "opportunity_id": "O1", "activity_type": "call", "activity_date": "2026-01-10"},
             {"activity_id": "X2", "opportunity_id": "O1", "activity_type": "email", "activity_date": "2026-01-11"}]
    # The later batch holds an earlier-dated copy of X1 logged on the other deal.
    second = [{"activity_id": "X1", "opportunity_id": "O2", "activity_type": "call", "activity_date": "2026-01-05"}]
    upserted = upsert_deal_extract(store, raw_table(spark, "opportunities", deals), "b1")
    merge = merge_activity_batch(store, raw_table(spark, "activities", first), "b1")
    refresh_deal_facts(store, m.stage_accounts, m.stage_salespeople,
                       upserted.select("opportunity_id").unionByName(merge.deal_ids()), "b1")
    merge = merge_activity_batch(store, raw_table(spark, "activities", second), "b2")
    assert sorted(r.opportunity_id for r in merge.deal_ids().collect()) == ["O1", "O2"]
    refresh_deal_facts(store, m.stage_accounts, m.stage_salespeople, merge.deal_ids(), "b2")
    got = {r.opportunity_id: (r.total_activities, r.calls, r.first_activity_date)
           for r in store.read("opportunity_facts", OPPORTUNITY_FACTS).collect()}
    import datetime as dt
    assert got == {"O1": (1, 0, dt.date(2026, 1, 11)), "O2": (1, 1, dt.date(2026, 1, 5))}


def test_dashboards_name_the_failed_checks_when_their_marts_are_withheld(spark):
    # The odd tables carry deals with NULL ARR, an error-level failure of the
    # deal fact, so a fresh store never receives the marts the charts need.
    with pytest.raises(RuntimeError, match="opportunity_facts.not_null"):
        jobs.build_dashboard_datasets(spark, data_dir("odd"), mart_root=_store(spark).root)


def test_dashboard_datasets_from_stored_marts_equal_the_report_queries(spark):
    from quotaflow import DEFAULT_FUNNEL_REP, DEFAULT_QUARTER
    from quotaflow.plans.dashboards import build_dashboard_datasets
    from quotaflow.sources.raw import load_raw_tables
    tables = data_dir("sf0.001")
    store = _store(spark)
    refresh_marts(load_raw_tables(spark, tables), store, DEFAULT_QUARTER)
    got = build_dashboard_datasets(store, DEFAULT_QUARTER, DEFAULT_FUNNEL_REP)
    want = {
        "office_attainment": jobs.office_attainment_report(spark, tables),
        "office_revenue_mix": jobs.office_revenue_mix_report(spark, tables),
        "salesperson_attainment": jobs.salesperson_attainment_report(spark, tables),
        "salesperson_drivers": jobs.salesperson_drivers_report(spark, tables),
        "rep_status_funnel": jobs.rep_status_funnel_report(spark, tables),
    }
    for name, df in want.items():
        assert got[name].columns == df.columns, name
        assert normalise(got[name].collect()) == normalise(df.collect()), name


def test_partitioned_mart_writes_about_one_file_per_task(spark):
    import glob
    import os
    store = _store(spark)
    path = store.write("opportunity_facts", jobs._model(spark, data_dir("sf0.01")).opportunity_facts, ("closed_quarter",))
    files = glob.glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True)
    folders = {os.path.dirname(f) for f in files}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(folders) > 10
    assert len(files) <= tasks + len(folders)


def test_append_only_parts_skip_a_replayed_tag(spark):
    from quotaflow.schemas import STAGED_ACTIVITIES
    from quotaflow.streaming.activities import ACTIVITY_LOG, read_staged_activities
    store = _store(spark)
    assert store.read_parts(ACTIVITY_LOG, STAGED_ACTIVITIES).count() == 0
    import datetime as dt

    def rows(*r):
        return spark.createDataFrame(list(r), STAGED_ACTIVITIES)

    first = store.append(ACTIVITY_LOG, rows(("X1", "O1", "call", dt.date(2026, 1, 9))), "b001")
    again = store.append(ACTIVITY_LOG, rows(("X9", "O9", "call", dt.date(2026, 1, 1))), "b001")
    store.append(ACTIVITY_LOG, rows(("X1", "O2", "email", dt.date(2026, 1, 2))), "b002")
    assert again == first
    assert list(store.parts(ACTIVITY_LOG)) == ["b001", "b002"]
    assert [tuple(r) for r in store.read_parts(ACTIVITY_LOG, STAGED_ACTIVITIES, without="b002").collect()] == [
        ("X1", "O1", "call", dt.date(2026, 1, 9))]
    assert [tuple(r) for r in read_staged_activities(store).collect()] == [("X1", "O2", "email", dt.date(2026, 1, 2))]
