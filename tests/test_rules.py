"""The rules of staging, the star schema, attainment and reports, worked out by
hand on one small invented company."""

from __future__ import annotations

import datetime as dt

import pytest

from quotaflow.operators import attainment
from tests.rows import model

Q = "2024Q3"


def _deals() -> list[dict]:
    columns = ["opportunity_id", "account_id", "salesperson_id", "created_date", "closed_date", "arr", "status", "source", "type"]
    rows = [
        ("kite", "harbour", "wren", "2024-07-01", "11/07/2024", "410", "won", "event", "upsell"),
        ("lamp", "harbour", "wren", "2024/05/02", "2024-08-30 17:45:00", "90", "won", "", "new business"),
        ("moss", "quarry", "wren", "\t1-8-2024\n", "2024-09-01", "77", "lost", "partner", "upsell"),
        ("nest", "quarry", "lark", "2024-07-20", None, "33", "qualified", None, "upsell"),
        ("oval", "nowhere", "lark", "2024-07-20", "2024-07-25", "5000", "won", "event", "upsell"),
        ("pear", "drifter", "lark", "2024-08-08", "2024-08-18", "12", "won", "event", "upsell"),
        ("quill", "drifter", "lark", "31/02/2024", "soon", None, None, "event", None),
    ]
    return [dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def company(spark):
    touches = [("t1", "kite", "call", "2024-07-03"), ("t1", "kite", "email", "2024/07/02"), ("t2", "kite", "meeting_f2f", "2024-07-09"),
               ("t3", "lamp", "", "2024-06-01"), ("t4", "moss", "linkedin", None), ("t5", "lost deal", "call", "2024-07-01")]
    return model(
        spark,
        accounts=[{"account_id": "harbour", "account_name": "Harbour Ltd", "account_office": "Oslo"}, {"account_id": "quarry", "account_name": "Quarry", "account_office": "Turin"}, {"account_id": "drifter"}],
        salespeople=[{"salesperson_id": "wren", "name": "Wren", "salesperson_office": "Turin"}, {"salesperson_id": "lark", "name": "Lark", "salesperson_office": "Oslo"}],
        targets=[{"salesperson_id": who, "account_office": office, "target_quarter": Q, "quarter_target": goal}
                 for who, office, goal in (("wren", "Oslo", "400.0"), ("wren", "Turin", "80"), ("lark", "Turin", "0"))],
        opportunities=_deals(),
        activities=[dict(zip(["activity_id", "opportunity_id", "activity_type", "activity_date"], t)) for t in touches],
    )


def _by(df, key: str, *columns: str) -> dict:
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


def test_deals_are_typed(company):
    got = _by(company.stage_opportunities, "opportunity_id", "created_date", "closed_date", "arr", "lead_source")
    assert got["kite"] == (dt.date(2024, 7, 1), dt.date(2024, 7, 11), 410, "event")
    assert got["lamp"] == (dt.date(2024, 5, 2), dt.date(2024, 8, 30), 90, None)
    assert got["moss"][0] == dt.date(2024, 8, 1)  # white space of any kind around a date is ignored
    assert got["quill"][:3] == (None, None, None)


def test_earliest_activity_of_an_id_stays(company):
    got = _by(company.stage_activities, "activity_id", "activity_type", "activity_date")
    assert got["t1"] == ("email", dt.date(2024, 7, 2)) and got["t3"][0] is None and len(got) == 5


def test_deal_fact_joins_owner_account_and_activities(company):
    got = _by(company.opportunity_facts, "opportunity_id", "account_office", "salesperson_office", "is_valid_account", "is_won", "is_closed", "sales_cycle_days", "closed_quarter", "total_activities", "meetings_f2f")
    assert got["kite"] == ("Oslo", "Turin", True, True, True, 10, Q, 2, 1)
    assert got["nest"] == ("Turin", "Oslo", True, False, False, None, None, 0, 0)
    assert got["oval"] == (None, "Oslo", False, True, True, 5, Q, 0, 0)
    assert got["quill"][2:5] == (True, None, None)


def test_activity_fact_takes_its_deals_attributes(company):
    got = _by(company.activity_facts, "activity_id", "salesperson_id", "account_office", "opportunity_status", "opportunity_type")
    assert got["t4"] == ("wren", "Turin", "lost", "upsell") and got["t5"] == (None,) * 4


def test_only_valid_wins_count_towards_a_target(company):
    rows = company.target_attainment.collect()
    got = {(r.salesperson_id, r.account_office): (r.won_arr, r.won_arr_new_business, r.won_arr_upsell, r.won_deals, r.gap_to_target, r.attainment_pct, r.is_target_met) for r in rows}
    assert got == {
        ("wren", "Oslo"): (500, 90, 410, 2, 100, 125.0, True),
        ("wren", "Turin"): (0, 0, 0, 0, -80, 0.0, False),
        ("lark", "Turin"): (0, 0, 0, 0, 0, None, True),
    }
    review = attainment.attainment_review(company.target_attainment, company.salesperson_dimension, Q).collect()
    assert [(r.salesperson_name, r.account_office) for r in review] == [("Wren", "Turin"), ("Wren", "Oslo"), ("Lark", "Turin")]


def test_office_performance_and_its_reports(company):
    office = company.office_performance(Q)
    columns = ["quarter_target", "won_arr", "salespeople_with_target", "salespeople_on_target", "closed_deals", "won_deals", "lost_deals", "win_rate_pct", "avg_won_deal_size", "avg_sales_cycle_days", "avg_activities_per_closed_deal", "opportunities_created"]
    assert _by(office, "account_office", *columns) == {
        "Oslo": (400, 500, 1, 1, 2, 2, 0, 100.0, 250.0, 65.0, 1.5, 1),
        "Turin": (80, 0, 2, 1, 1, 0, 1, 0.0, None, None, 1.0, 2),
    }
    history = attainment.office_performance_history(company.target_attainment, company.opportunity_facts)
    assert _by(history, "account_office", "target_quarter", "won_arr") == {"Oslo": (Q, 500), "Turin": (Q, 0)}


def test_root_causes_leave_out_pipeline_without_an_office(company):
    rows = attainment.root_cause_drivers(company.opportunity_facts, Q).collect()
    got = {(r.salesperson_id, r.account_office): (r.opportunities_created, r.pipeline_arr_created, r.closed_deals, r.win_rate_pct) for r in rows}
    assert got == {("wren", "Turin"): (1, 77, 1, 0.0), ("wren", "Oslo"): (1, 410, 2, 100.0), ("lark", None): (None, None, 1, 100.0)}
