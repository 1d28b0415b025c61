"""Alerts on silent deals as activities arrive. All rows are made up for the test."""

from __future__ import annotations

from datetime import date

from quotaflow.schemas import STAGED_ACTIVITIES
from quotaflow.sources.marts import MartStore
from quotaflow.streaming.activities import ActivityStreamSink, read_stale_deal_alerts, run_activity_stream
from tests.rows import model, raw_table


def test_a_late_activity_withdraws_an_alert(spark, tmp_path):
    deals = model(spark, opportunities=[{"opportunity_id": d, "salesperson_id": "wren", "status": "created"} for d in ("A", "B")]).stage_opportunities
    store, landing = MartStore(spark, str(tmp_path / "tables")), tmp_path / "landing"

    def arrive(number: int, *rows: tuple[str, str, str]) -> list:
        acts = [dict(zip(("activity_id", "opportunity_id", "activity_date"), r)) for r in rows]
        raw_table(spark, "activities", acts).coalesce(1).write.parquet(str(landing / f"part-{number}"))
        run_activity_stream(spark, str(landing / "part-*"), store, str(tmp_path / "checkpoint"), ["silent_spells"])
        return sorted((r.opportunity_id, r.last_touch, r.resumed_on) for r in read_stale_deal_alerts(store, deals).collect())

    assert arrive(0, ("1", "A", "2026-01-01"), ("2", "B", "2026-01-20")) == []
    assert arrive(1, ("3", "B", "2026-02-01")) == [("A", date(2026, 1, 1), None)]
    assert arrive(2, ("4", "A", "2026-01-15"), ("5", "A", "2026-03-01")) == [("A", date(2026, 1, 15), date(2026, 3, 1))]
    # The id comes again with an earlier date and another deal: A is quiet from the 1st again.
    assert arrive(3, ("4", "B", "2026-01-02")) == [("A", date(2026, 1, 1), date(2026, 3, 1))]
    superseded = store.read_parts("superseded_activities_log", STAGED_ACTIVITIES).collect()
    assert [(r.activity_id, r.opportunity_id, r.activity_date) for r in superseded] == [("4", "A", date(2026, 1, 15))]
    assert not (tmp_path / "checkpoint/state").exists()  # the log holds each activity already


def test_the_latest_day_is_found_without_comparing_ids(spark, tmp_path):
    deals = model(spark, opportunities=[{"opportunity_id": "A", "salesperson_id": "wren", "status": "created"}]).stage_opportunities
    store = MartStore(spark, str(tmp_path))
    # The second part comes in without alerts: its earlier copy moves the latest day from March to February.
    for number, (outputs, rows) in enumerate([(["silent_spells"], [("1", "A", "2026-01-01"), ("2", "B", "2026-03-01")]), (["stage_activities"], [("2", "B", "2026-02-01")])]):
        acts = [(i, d, None, date.fromisoformat(day)) for i, d, day in rows]
        ActivityStreamSink(store, outputs)(spark.createDataFrame(acts, STAGED_ACTIVITIES), number)
    alerts = read_stale_deal_alerts(store, deals)
    assert [r.alert_date for r in alerts.collect()] == [date(2026, 1, 31)]
    assert "activity_id" not in alerts._jdf.queryExecution().executedPlan().toString()
