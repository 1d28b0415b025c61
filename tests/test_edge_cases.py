"""Rules beyond the project's own unit cases: NULL versus zero, ties,
rounding, cohort membership, date and number parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotaflow.functions.dates import parse_mixed_date, strict_iso_date
from quotaflow.functions.numbers import rounded_pct, rounded_ratio, whole_number
from quotaflow.operators import attainment
from tests.rows import model, one

D = dt.date
FRANCE = {"account_id": "ACC1", "account_name": "Acme", "account_office": "France"}
ANA = {"salesperson_id": "SP1", "name": "Ana Rivo", "salesperson_office": "France"}


def _deal(i, arr, status="won", type_="new business", account="ACC1", rep="SP1", closed="2026-02-01",
          created="2026-01-05"):
    return {"opportunity_id": f"O{i}", "account_id": account, "salesperson_id": rep, "created_date": created,
            "closed_date": closed, "arr": None if arr is None else str(arr), "status": status, "type": type_}


def test_mixed_dates(spark):
    texts = ["09-03-2024", "9/3/2024", "2024-3-9", " 2024-03-09 ", "03/25/2024", "31/02/2024", "n/a", "", None,
             "05/06/2026", "2024-03-09T10:00:00", "24-03-09"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    assert got == [D(2024, 3, 9)] * 4 + [None] * 5 + [D(2026, 6, 5), None, None]


def test_mixed_date_round_trip(spark):
    df = spark.range(0, 3000).select(F.date_add(F.lit(D(2020, 1, 1)), F.col("id").cast("int")).alias("d"))
    out = df.select("d", parse_mixed_date(F.date_format("d", "yyyy-MM-dd")).alias("p"))
    assert out.filter(F.col("d") != F.col("p")).count() == 0


def test_strict_activity_dates(spark):
    ok = spark.createDataFrame([("2024/03/09",), ("2024-03-09",), (None,)], "t string")
    assert [r.d for r in ok.select(strict_iso_date("t").alias("d")).collect()] == [D(2024, 3, 9), D(2024, 3, 9), None]
    for bad in ["2024", "09/03/2024", "2024-02-31"]:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "t string").select(strict_iso_date("t")).collect()


def test_whole_numbers(spark):
    df = spark.createDataFrame([("12.5",), ("-12.5",), ("85000.0",), ("12.49",), (None,)], "t string")
    assert [r.n for r in df.select(whole_number("t").alias("n")).collect()] == [13, -13, 85000, 12, None]
    for bad in ["abc", "3000000000"]:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "t string").select(whole_number("t")).collect()


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (-1, 8), (0, 5), (3, 0), (None, 4), (99999, 100000)],
                               "a long, b long")
    got = [r.p for r in df.select(rounded_pct("a", "b", 1).alias("p")).collect()]
    assert got == [6.3, 12.5, -12.5, 0.0, None, None, 100.0]
    means = spark.createDataFrame([(5, 2), (-5, 2), (7, 3)], "t long, n long")
    assert [r.m for r in means.select(rounded_ratio("t", "n", 0).alias("m")).collect()] == [3.0, -3.0, 2.0]


def test_attainment_zero_and_null_targets(spark):
    m = model(spark, accounts=[FRANCE], salespeople=[ANA],
              targets=[{"salesperson_id": "SP1", "account_office": "France", "target_quarter": "2026Q1",
                        "quarter_target": "100000"},
                       {"salesperson_id": "SP1", "account_office": "France", "target_quarter": "2026Q2",
                        "quarter_target": "0"},
                       {"salesperson_id": "SP1", "account_office": "France", "target_quarter": "2026Q3",
                        "quarter_target": None}],
              opportunities=[_deal(1, 99999)])
    rows = {r.target_quarter: r for r in m.target_attainment.collect()}
    assert (rows["2026Q1"].attainment_pct, rows["2026Q1"].is_target_met) == (100.0, False)
    assert (rows["2026Q2"].attainment_pct, rows["2026Q2"].is_target_met) == (None, True)
    r3 = rows["2026Q3"]
    assert (r3.gap_to_target, r3.attainment_pct, r3.is_target_met) == (None, None, None)


def test_wins_without_target_and_null_arr(spark):
    m = model(spark, accounts=[FRANCE], salespeople=[ANA, {"salesperson_id": "SP2", "name": "Bo"}],
              targets=[{"salesperson_id": "SP1", "account_office": "France", "target_quarter": "2026Q1",
                        "quarter_target": "1000"}],
              opportunities=[_deal(1, None), _deal(2, 500, rep="SP2")])
    r = one(m.target_attainment)
    assert (r["won_arr"], r["won_deals"]) == (0, 1)
    office = one(m.office_performance("2026Q1"))
    assert (office["won_arr"], office["won_deals"], office["closed_deals"]) == (0, 2, 2)


def test_office_without_target_is_absent_and_empty_cohort_null(spark):
    uk = {"account_id": "ACC2", "account_name": "Brit", "account_office": "UK"}
    m = model(spark, accounts=[FRANCE, uk], salespeople=[ANA],
              targets=[{"salesperson_id": "SP1", "account_office": "France", "target_quarter": "2026Q1",
                        "quarter_target": "1000"}],
              opportunities=[_deal(1, 700, account="ACC2")])
    r = one(m.office_performance("2026Q1"))
    assert r["account_office"] == "France"
    assert (r["won_arr"], r["closed_deals"], r["win_rate_pct"], r["opportunities_created"]) == (0, None, None, None)


def test_qualified_deal_with_close_date_counts_in_group_not_as_closed(spark):
    m = model(spark, accounts=[FRANCE], salespeople=[ANA],
              opportunities=[_deal(1, 700, status="qualified", created="2025-11-01")])
    r = one(attainment.root_cause_drivers(m.opportunity_facts, "2026Q1"))
    assert (r["closed_deals"], r["won_deals"], r["win_rate_pct"]) == (0, 0, None)
    assert (r["opportunities_created"], r["pipeline_arr_created"]) == (None, None)


def test_root_cause_drops_created_only_pairs(spark):
    bo = {"salesperson_id": "SP2", "name": "Bo", "salesperson_office": "France"}
    m = model(spark, accounts=[FRANCE], salespeople=[ANA, bo],
              opportunities=[_deal(1, 100, status="created", closed=None, rep="SP1"),
                             _deal(2, 200, status="won", rep="SP2", created="2025-05-01")])
    rows = attainment.root_cause_drivers(m.opportunity_facts, "2026Q1").collect()
    assert [r.salesperson_id for r in rows] == ["SP2"]


def test_null_status_and_negative_cycle(spark):
    m = model(spark, opportunities=[_deal(1, 100, status=None, created="2026-01-10", closed="2026-01-07")])
    r = one(m.enrich_opportunities)
    assert (r["is_won"], r["is_closed"], r["sales_cycle_days"]) == (None, None, -3)


def test_dedup_ties_and_nulls(spark):
    m = model(spark, activities=[
        {"activity_id": "A1", "opportunity_id": "O1", "activity_type": "call", "activity_date": None},
        {"activity_id": "A1", "opportunity_id": "O1", "activity_type": "call", "activity_date": "2024-05-01"},
        {"activity_id": "A2", "opportunity_id": "O1", "activity_type": "linkedin", "activity_date": None},
        {"activity_id": "A2", "opportunity_id": "O1", "activity_type": None, "activity_date": None},
        {"activity_id": "A3", "opportunity_id": "O2", "activity_type": "linkedin", "activity_date": "2024-03-09"},
        {"activity_id": "A3", "opportunity_id": "O2", "activity_type": "call", "activity_date": "2024-03-09"},
        {"activity_id": "A3", "opportunity_id": "O1", "activity_type": "meeting_f2f", "activity_date": "2024-03-09"},
    ])
    got = {r.activity_id: (r.opportunity_id, r.activity_type, r.activity_date)
           for r in m.stage_activities.repartition(5).collect()}
    assert got == {"A1": ("O1", "call", D(2024, 5, 1)), "A2": ("O1", "linkedin", None),
                   "A3": ("O1", "meeting_f2f", D(2024, 3, 9))}
    again = m.stage_activities
    from quotaflow.operators.staging import dedupe_activities
    assert sorted(dedupe_activities(again).collect()) == sorted(again.collect())


def test_pipeline_coverage_by_hand(spark):
    from quotaflow.operators.analytics import pipeline_coverage
    deals = [
        _deal(1, 400), _deal(2, 300, "qualified", closed="2026-03-15"), _deal(3, 400, "created", closed="2026-03-20"),
        _deal(4, 999, "created", closed=None), _deal(5, 100, "qualified", account="ACCX", closed="2026-03-10"),
        _deal(6, 600, closed="2026-05-01"), _deal(7, 50, "qualified", closed="2026-06-01"),
        _deal(8, -20, "lost", closed="2026-03-01"),
    ]
    targets = [{"salesperson_id": "SP1", "account_office": "France", "target_quarter": q, "quarter_target": t}
               for q, t in [("2026Q1", "1000"), ("2026Q2", "500"), ("2025Q4", None)]]
    m = model(spark, accounts=[FRANCE], salespeople=[ANA], opportunities=deals, targets=targets)
    got = {r.target_quarter: tuple(r)[3:] for r in pipeline_coverage(m.target_attainment, m.enrich_opportunities).collect()}
    assert got == {
        "2026Q1": (1000, 400, 600, 2, 700, 1.17, True),
        "2026Q2": (500, 600, 0, 1, 50, None, True),
        "2025Q4": (None, 0, None, 0, 0, None, None),
    }


def test_forecast_backtest_by_hand(spark):
    from quotaflow.operators.modeling import forecast_backtest
    uk = {"account_id": "ACC2", "account_office": "UK"}
    deals = [_deal(1, 100, closed="2025-02-01"), _deal(2, 300, closed="2025-08-01"), _deal(3, 500, closed="2026-02-01"),
             _deal(4, 80, account="ACC2", closed="2025-11-01"), _deal(5, 70, "lost", closed="2025-05-01"),
             _deal(6, 900, account="ACCX", closed="2025-05-01")]
    m = model(spark, accounts=[FRANCE, uk], salespeople=[ANA], opportunities=deals)
    got = sorted(tuple(r) for r in forecast_backtest(m.enrich_opportunities).collect())
    assert got == [
        ("France", "2025Q2", 25.0, 0, None), ("France", "2025Q3", 25.0, 300, -91.7),
        ("France", "2025Q4", 100.0, 0, None), ("France", "2026Q1", 100.0, 500, -80.0),
        ("UK", "2026Q1", 20.0, 0, None),
    ]


def test_initial_shuffle_partitions():
    from quotaflow.session import SHUFFLE_BYTES_PER_PARTITION, initial_shuffle_partitions
    assert initial_shuffle_partitions(0, 8) == 24
    assert initial_shuffle_partitions(SHUFFLE_BYTES_PER_PARTITION * 100 + 1, 8) == 101
    assert initial_shuffle_partitions(10 * 1024**4, 8000) == 40960
    assert initial_shuffle_partitions(100 * 1024**4, 8000) == 409600


def test_quarter_span():
    from quotaflow.operators.analytics import quarter_span
    assert quarter_span(D(2026, 2, 15)) == ("2026Q1", D(2026, 1, 1), 90, 46)
    assert quarter_span(D(2024, 3, 31)) == ("2024Q1", D(2024, 1, 1), 91, 91)
    assert quarter_span(D(2025, 10, 1)) == ("2025Q4", D(2025, 10, 1), 92, 1)
    assert quarter_span(D(2025, 12, 31)) == ("2025Q4", D(2025, 10, 1), 92, 92)


def test_target_pacing_by_hand(spark):
    from quotaflow.operators.analytics import target_pacing
    bo = {"salesperson_id": "SP2", "name": "Bo", "salesperson_office": "France"}
    deals = [
        _deal(1, 300, closed="2026-01-20"), _deal(2, 200, closed="2026-02-15"), _deal(3, 999, closed="2026-02-16"),
        _deal(4, 999, closed="2025-12-31"), _deal(5, 999, account="ACCX", closed="2026-01-10"),
        _deal(6, 50, "lost", closed="2026-01-11"), _deal(7, 40, rep="SP2", closed="2026-01-05"),
    ]
    targets = [{"salesperson_id": r, "account_office": "France", "target_quarter": q, "quarter_target": t}
               for r, q, t in [("SP1", "2026Q1", "900"), ("SP1", "2026Q2", "900"), ("SP2", "2026Q1", "0"),
                               ("SP3", "2026Q1", None)]]
    m = model(spark, accounts=[FRANCE], salespeople=[ANA, bo], opportunities=deals, targets=targets)
    got = {r.salesperson_id: tuple(r)[3:] for r in target_pacing(m.stage_targets, m.enrich_opportunities,
                                                                  D(2026, 2, 15)).collect()}
    assert got == {
        "SP1": (900, 46, 90, 500, 460.0, 108.7, True),
        "SP2": (0, 46, 90, 40, 0.0, None, True),
        "SP3": (None, 46, 90, 0, None, None, None),
    }


def test_won_arr_concentration_by_hand(spark):
    from quotaflow.operators.analytics import won_arr_concentration
    accounts = [FRANCE, {"account_id": "ACC2", "account_office": "France"},
                {"account_id": "ACC3", "account_office": "France"}]
    deals = [
        _deal(1, 300), _deal(2, 60, account="ACC2"), _deal(3, 40, account="ACC2"), _deal(4, 100, account="ACC3"),
        _deal(5, 900, account="ACCX"), _deal(6, 70, "lost", account="ACC3"),
        _deal(7, 200, account="ACC3", closed="2026-05-01"), _deal(8, 200, account="ACC2", closed="2026-05-02"),
        _deal(9, None, closed="2026-08-01"),
    ]
    m = model(spark, accounts=accounts, salespeople=[ANA], opportunities=deals)
    got = {r.closed_quarter: tuple(r)[2:] for r in won_arr_concentration(m.enrich_opportunities).collect()}
    assert got == {
        "2026Q1": (500, 3, "ACC1", 60.0, 0.44),
        "2026Q2": (400, 2, "ACC2", 50.0, 0.5),
        "2026Q3": (0, 1, "ACC1", None, None),
    }


def test_rep_activity_cadence_by_hand(spark):
    from quotaflow.operators.analytics import rep_activity_cadence
    bo = {"salesperson_id": "SP2", "name": "Bo", "salesperson_office": "France"}
    deals = [_deal(1, 10, "qualified", closed=None), _deal(2, 10), _deal(3, 10, "created", rep="SP2", closed=None)]

    def act(i, deal, date):
        return {"activity_id": i, "opportunity_id": deal, "activity_type": "call", "activity_date": date}

    acts = [act("X1", "O1", "2026-01-01"), act("X1", "O1", "2026-01-09"), act("X2", "O1", "2026-01-05"),
            act("X3", "O1", "2026-01-05"), act("X4", "O1", "2026-02-10"), act("X5", "O1", None),
            act("X6", "O2", "2026-01-03"), act("X7", "O2", "2026-04-02"), act("X8", "O2", "2026-04-12"),
            act("X9", "O3", "2026-01-20"), act("X10", "O3", "2026-03-01"), act("X11", "OX", "2026-01-02")]
    m = model(spark, accounts=[FRANCE], salespeople=[ANA, bo], opportunities=deals, activities=acts)
    got = {(r.salesperson_id, r.quarter): tuple(r)[2:] for r in rep_activity_cadence(m.stage_activities, m.enrich_opportunities).collect()}
    assert got == {
        ("SP1", "2026Q1"): (5, 2, 1, 2.5, 13.3),
        ("SP1", "2026Q2"): (2, 1, 0, 2.0, 10.0),
        ("SP2", "2026Q1"): (2, 1, 1, 2.0, 40.0),
    }


def test_rep_activity_cadence_against_consecutive_gaps(spark):
    import math
    from fractions import Fraction

    from quotaflow.operators.analytics import rep_activity_cadence
    from quotaflow.plans.relations import SalesModel
    from tests.helpers import data_dir
    m = SalesModel.from_dir(spark, data_dir("sf0.001"))
    facts = m.activity_facts
    dates = {}
    for r in facts.filter("activity_date is not null and salesperson_id is not null").collect():
        q = f"{r.activity_date.year}Q{(r.activity_date.month - 1) // 3 + 1}"
        dates.setdefault((r.salesperson_id, q), {}).setdefault(r.opportunity_id, []).append(r.activity_date)
    want = {}
    for key, per_deal in dates.items():
        gaps = [(b - a).days for ds in per_deal.values() for a, b in zip(sorted(ds), sorted(ds)[1:])]
        # Mean gap rounded half away from zero to one place, exactly.
        mean = None if not gaps else math.floor(Fraction(sum(gaps), len(gaps)) * 10 + Fraction(1, 2)) / 10
        want[key] = (sum(len(ds) for ds in per_deal.values()), len(per_deal), mean)
    got = {(r.salesperson_id, r.quarter): r for r in rep_activity_cadence(m.stage_activities, m.enrich_opportunities).collect()}
    assert got.keys() == want.keys()
    for key, (n, deals, mean_gap) in want.items():
        r = got[key]
        assert (r.activities, r.deals_touched) == (n, deals)
        assert r.avg_days_between_touches == mean_gap
