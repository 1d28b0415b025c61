"""Bursts of activity and sketches of accounts, by hand. All rows are made up."""

from __future__ import annotations

from datetime import date, timedelta

from quotaflow.operators.engagement import account_sketches, accounts_by_period, activity_days, deal_touch_campaigns, touch_campaigns
from tests.rows import model


def test_quiet_periods_split_bursts(spark):
    start = date(2026, 1, 1)
    days = {"A": [0, 0, 14, 29, None], "B": [5], None: [1, 16]}
    acts = [(deal, None if n is None else start + timedelta(n)) for deal, held in days.items() for n in held]
    found = touch_campaigns(activity_days(spark.createDataFrame(acts, "opportunity_id string, activity_date date")), quiet_days=14)
    got = {(r.opportunity_id, (r.first_day - start).days, (r.last_day - start).days, r.active_days, r.activities) for r in found.collect()}
    assert got == {("A", 0, 14, 2, 3), ("A", 29, 29, 1, 1), ("B", 5, 5, 1, 1), (None, 1, 1, 1, 1), (None, 16, 16, 1, 1)}


def test_activities_after_the_close_do_not_count(spark):
    m = model(
        spark, accounts=[{"account_id": "a"}],
        opportunities=[{"opportunity_id": i, "account_id": a, "status": s, "closed_date": c} for i, a, s, c in [
            ("1", "a", "won", "2026-03-01"), ("2", "a", "lost", None), ("3", "a", "won", "2026-03-01"), ("4", "a", "created", None), ("5", "x", "won", None)]],
        activities=[{"activity_id": str(n), "opportunity_id": i, "activity_date": d} for n, (i, d) in enumerate([
            ("1", "2026-02-01"), ("1", "2026-03-01"), ("1", "2026-05-01"), ("2", "2026-01-01"), ("2", "2026-06-01"), ("3", "2026-03-02"), ("4", "2026-01-01")])],
    )
    got = sorted(map(tuple, deal_touch_campaigns(m.enrich_opportunities, m.stage_activities).collect()))
    assert got == [(0, 1, 1, 100.0, None, None), (2, 2, 1, 50.0, 1.0, (28 + 151) / 2)]


def test_merged_sketches_stay_close_to_exact_counts(spark):
    n = 40_000
    wins = spark.range(2 * n).selectExpr(
        "cast(id div 2 as string) as account_id", "if(id % 2 = 0, '2025Q4', '2026Q1') as closed_quarter", "if(id % 4 < 2, 'Oslo', null) as account_office",
        "true as is_won", "true as is_valid_account")
    got = {(r.all_offices, r.account_office, r.from_quarter, r.to_quarter): r.accounts for r in accounts_by_period(account_sketches(wins)).collect()}
    assert len(got) == 9
    for (together, _, _, _), accounts in got.items():
        want = n if together else n / 2
        assert abs(accounts - want) < 0.05 * want
    assert accounts_by_period(account_sketches(wins.limit(0))).count() == 0
