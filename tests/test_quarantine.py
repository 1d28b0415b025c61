"""Faulty rows are set aside and the marts built from the rest. All rows are
made up for the test."""

from __future__ import annotations

from quotaflow.plans.quarantine import build_with_quarantine
from quotaflow.schemas import MART_SCHEMAS
from quotaflow.sources.marts import MartStore
from tests.rows import model


def test_faulty_rows_are_set_aside_with_all_their_reasons(spark, tmp_path):
    deal = {"account_id": "A", "salesperson_id": "wren", "arr": "10", "status": "won", "type": "upsell", "closed_date": "2026-01-05"}
    deals = [
        {"opportunity_id": "good"}, {"opportunity_id": "text", "arr": "ten", "salesperson_id": "nobody"}, {"opportunity_id": "huge", "arr": "99999999999"},
        {"opportunity_id": "none", "arr": None, "type": "gift"}, {"opportunity_id": "open", "status": None, "type": None}, {"opportunity_id": "odd", "status": "Won"},
    ]
    acts = [("1", "good", "2026/01/02"), ("2", "good", "soon"), ("2", "good", "soon"), ("3", "text", "31"), ("4", "lost", "2026-02-30"), ("5", "open", None)]
    target = {"account_office": "Oslo", "target_quarter": "2026Q1"}
    raw = model(
        spark, accounts=[{"account_id": "A", "account_office": "Oslo"}], salespeople=[{"salesperson_id": "wren"}],
        targets=[{**target, "salesperson_id": "wren", "quarter_target": "8"}, {**target, "salesperson_id": "lark", "quarter_target": "many"}],
        opportunities=[{**deal, **d} for d in deals], activities=[dict(zip(("activity_id", "opportunity_id", "activity_date"), a)) for a in acts],
    ).raw
    store = MartStore(spark, str(tmp_path))
    result, faults = build_with_quarantine(raw, store)
    assert sorted(map(tuple, faults.collect())) == sorted([
        ("targets", "lark,Oslo,2026Q1", "bad_value", 1), ("targets", "lark,Oslo,2026Q1", "unknown_rep", 1),
        ("opportunities", "text", "bad_value", 1), ("opportunities", "text", "unknown_rep", 1), ("opportunities", "huge", "bad_value", 1),
        ("opportunities", "none", "missing_arr", 1), ("opportunities", "none", "bad_domain", 1), ("opportunities", "odd", "bad_domain", 1),
        ("activities", "2", "bad_value", 2), ("activities", "3", "bad_value", 1), ("activities", "3", "unknown_deal", 1),
        ("activities", "4", "bad_value", 1), ("activities", "4", "unknown_deal", 1)])
    assert not result.withheld and set(result.written) == set(MART_SCHEMAS) and result.report.count() == 43
    assert [r.opportunity_id for r in store.read("opportunity_facts", MART_SCHEMAS["opportunity_facts"]).orderBy("opportunity_id").collect()] == ["good", "open"]
    assert store.read("target_attainment", MART_SCHEMAS["target_attainment"]).first().won_arr == 10
