"""Account ownership over time, activity patterns, similar names and repaired
deals, against brute force and by hand. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

from quotaflow.functions.numbers import rounded_pct
from quotaflow.operators.ownership import ownership_history, won_arr_at_close_owner
from quotaflow.operators.sequences import winning_activity_sequences
from quotaflow.plans import jobs
from quotaflow.schemas import RAW_COLUMNS
from tests.rows import model, raw_table


def test_wins_go_to_the_office_at_close(spark):
    days = [date(2026, 1, 1), date(2026, 4, 1), date(2026, 7, 1)]
    offices = {"A": ["Oslo", "Turin", "Turin"], "B": [None, None, "Oslo"], "C": ["Oslo", None, "Oslo"]}
    rows = [(a, office, day) for a, held in offices.items() for office, day in zip(held, days)]
    history = ownership_history(spark.createDataFrame(rows, "account_id string, account_office string, delivered_on date"))
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        ("A", "Oslo", days[0], days[1]), ("A", "Turin", days[1], None), ("B", None, days[0], days[2]), ("B", "Oslo", days[2], None),
        ("C", "Oslo", days[0], days[1]), ("C", None, days[1], days[2]), ("C", "Oslo", days[2], None)], key=str)
    deals = [("A", "31/03/2026", "10"), ("A", "2026-04-01", "5"), ("A", "2020-01-01", None), ("B", "2026-08-01", "7"), ("C", "2026-05-05", "3"), ("X", "2026-05-05", "9")]
    m = model(spark, accounts=[{"account_id": a} for a in offices], opportunities=[
        {"opportunity_id": str(i), "account_id": a, "closed_date": closed, "arr": arr, "status": "won"} for i, (a, closed, arr) in enumerate(deals)])
    assert sorted(map(tuple, won_arr_at_close_owner(m.enrich_opportunities, history).collect()), key=str) == sorted([
        ("2026Q1", "Oslo", 1, 10, 0), ("2026Q1", "Turin", 0, 0, 10), ("2026Q2", "Turin", 1, 5, 5), ("2020Q1", "Oslo", 1, 0, 0), ("2020Q1", "Turin", 0, 0, 0),
        ("2026Q3", "Oslo", 1, 7, 7), ("2026Q2", None, 1, 3, 0), ("2026Q2", "Oslo", 0, 0, 3)], key=str)


def test_activity_patterns_equal_all_subsequences(spark, tmp_path):
    pick, kinds = random.Random(4), ["call", "email", "linkedin"]
    deals, acts, shown = [], [], {}
    for i in range(60):
        status, closed = pick.choice(["won", "won", "lost", "qualified"]), date(2026, 3, 1)
        deals.append({"opportunity_id": f"D{i}", "account_id": "A", "status": status, "closed_date": str(closed)})
        days: dict = {}
        for _ in range(pick.randint(0, 7)):
            day, kind = closed + timedelta(pick.randint(-5, 1)), pick.choice([*kinds, ""])
            acts.append({"activity_id": str(len(acts)), "opportunity_id": f"D{i}", "activity_date": str(day), "activity_type": kind})
            if kind and day <= closed:
                days.setdefault(day, set()).add(kind)
        in_order = [days[d] for d in sorted(days)]
        shown[i] = (status, {p for n in range(1, len(in_order) + 1) for some in combinations(in_order, n) for p in product(*some)})
    acts += [{"activity_id": "none", "opportunity_id": "D0", "activity_type": "call"}, acts[0]]
    m = model(spark, accounts=[{"account_id": "A"}], opportunities=deals, activities=acts)
    n_won = sum(status == "won" for status, _ in shown.values())
    won, lost = (Counter(p for status, found in shown.values() if status == s for p in found) for s in ("won", "lost"))
    want = sorted((" > ".join(p), n, lost[p]) for p, n in won.items() if n >= 0.1 * n_won)
    got = winning_activity_sequences(m.enrich_opportunities, m.stage_activities, str(tmp_path / "a"), 0.1)
    assert sorted((r.pattern, r.won_deals, r.lost_deals) for r in got.collect()) == want and len(want) >= 10
    assert got.filter(got.win_rate_pct != rounded_pct("won_deals", got.won_deals + got.lost_deals, 1)).count() == 0
    none = model(spark)
    assert winning_activity_sequences(none.enrich_opportunities, none.stage_activities, str(tmp_path / "b")).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_accounts_are_repaired(spark, tmp_path):
    tables = {
        "accounts": [{"account_id": a, "account_office": "Oslo"} for a in ("Acc1", "ACC1", "ACC2")],
        "targets": [{"salesperson_id": s, "account_office": "Oslo", "target_quarter": "2026Q1", "quarter_target": "100"} for s in ("wren", "lark")],
        "opportunities": [
            {"opportunity_id": str(i), "account_id": a, "salesperson_id": s, "closed_date": "2026-02-02", "arr": arr, "status": "won"}
            for i, (a, s, arr) in enumerate([(" acc1", "wren", "60"), ("Acc1", "wren", "50"), ("acc2\t", "wren", None), ("none", "lark", "10"), ("ACC2", "lark", "20")])
        ],
    }
    for name in RAW_COLUMNS:
        raw_table(spark, name, tables.get(name, [])).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.repair_orphan_deals(spark, str(tmp_path), mart_root=str(tmp_path / "marts"))
    assert [tuple(r) for r in got.collect()] == [("wren", "Oslo", "2026Q1", 100, 2, 50, 110, 50.0, 110.0, False, True)]
    stored = spark.read.parquet(jobs.mart_store(spark, "", str(tmp_path / "marts")).current_path("repaired_deals"))
    assert sorted(map(tuple, stored.collect())) == [("0", " acc1", "ACC1"), ("2", "acc2\t", "ACC2")]
