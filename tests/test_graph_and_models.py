"""Rep territories against union-find, approximate aggregates within their
bounds, and the win-probability model's hold-out quality."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quotaflow.operators import analytics
from quotaflow.plans import jobs
from tests.helpers import data_dir
from tests.rows import model


def _union_find(reps, edges):
    parent = {r: r for r in reps}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_account = {}
    for rep, acc in edges:
        by_account.setdefault(acc, []).append(rep)
    for rs in by_account.values():
        for r in rs[1:]:
            a, b = find(rs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {r: find(r) for r in reps}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {r: (min(x for x in reps if comp[x] == comp[r]), sizes[comp[r]]) for r in reps}


def test_territories_small_graph(spark, tmp_path):
    reps = [{"salesperson_id": f"S{i}"} for i in range(1, 7)]
    deals = [("S1", "A"), ("S2", "A"), ("S2", "B"), ("S3", "B"), ("S4", "C"), ("S5", "C"), ("S9", "C"), ("S6", "Z")]
    m = model(spark, salespeople=reps, accounts=[{"account_id": a} for a in "ABC"],
              opportunities=[{"opportunity_id": f"O{i}", "salesperson_id": r, "account_id": a}
                             for i, (r, a) in enumerate(deals)])
    from quotaflow.operators.territories import rep_territory_components
    got = {r.salesperson_id: (r.component_id, r.component_size)
           for r in rep_territory_components(m.enrich_opportunities, m.stage_salespeople, str(tmp_path)).collect()}
    assert got == {"S1": ("S1", 3), "S2": ("S1", 3), "S3": ("S1", 3), "S4": ("S4", 2), "S5": ("S4", 2),
                   "S6": ("S6", 1)}


def test_long_path_is_one_component(spark, tmp_path):
    from quotaflow.operators.components import connected_components
    path = spark.range(500).selectExpr("id as a", "id + 1 as b")
    odd = spark.createDataFrame([(900, 901), (7, 7), (None, 3)], "a long, b long")
    got = dict(connected_components(path.union(odd), str(tmp_path)).collect())
    assert got == {i: 0 for i in range(501)} | {900: 900, 901: 900}


def test_territories_match_union_find(spark):
    tables = data_dir("odd")
    m = jobs._model(spark, tables)
    reps = [r.salesperson_id for r in m.stage_salespeople.collect()]
    edges = [(r.salesperson_id, r.account_id) for r in
             m.enrich_opportunities.filter("is_valid_account").select("salesperson_id", "account_id").collect()
             if r.salesperson_id in set(reps)]
    want = _union_find(reps, edges)
    got = {r.salesperson_id: (r.component_id, r.component_size)
           for r in jobs.rep_territory_components(spark, tables).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark):
    facts = jobs._model(spark, data_dir("sf0.01")).enrich_opportunities
    exact = (facts.filter("is_valid_account and created_quarter is not null")
             .groupBy("account_office", "created_quarter").agg(F.count_distinct("account_id").alias("x")))
    want = {(r.account_office, r.created_quarter): r.x for r in exact.collect()}
    got = {(r.account_office, r.created_quarter): r.approx_accounts
           for r in analytics.approx_distinct_accounts_by_office(facts).collect()}
    assert got.keys() == want.keys()
    for k, x in want.items():
        assert abs(got[k] - x) <= max(0.05 * x, 2)


def test_approx_quantiles_within_bounds(spark):
    facts = jobs._model(spark, data_dir("sf0.01")).enrich_opportunities
    won = facts.filter("is_won and is_valid_account and sales_cycle_days is not null")
    groups = {}
    for r in won.select("account_office", "closed_quarter", "sales_cycle_days").collect():
        groups.setdefault((r.account_office, r.closed_quarter), []).append(r.sales_cycle_days)

    def exact(vals, p):
        vals = sorted(vals)
        return vals[max(0, math.ceil(p * len(vals)) - 1)]

    got = analytics.approx_sales_cycle_quantiles(facts).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.account_office, r.closed_quarter)]
        assert r.won_deals == len(vals)
        for p, v in [(0.5, r.median_cycle_days), (0.9, r.p90_cycle_days)]:
            e = exact(vals, p)
            assert abs(v - e) <= max(0.05 * abs(e), 1)


def test_win_probability_holdout_quality(spark):
    tables = data_dir("sf0.01")
    scores = jobs.win_probability_model(spark, tables)
    facts = jobs._model(spark, tables).enrich_opportunities.select("opportunity_id", "is_won")
    hold = scores.filter("is_holdout").join(facts, "opportunity_id").withColumn("label", F.col("is_won").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label").evaluate(hold)
    stats = hold.agg(F.avg("win_probability").alias("p"), F.avg("label").alias("y")).first()
    assert auc >= 0.60
    assert abs(stats.p - stats.y) <= 0.05
    assert scores.filter((F.col("win_probability") < 0) | (F.col("win_probability") > 1)).count() == 0


def _deal(i, account, status, closed, arr, source="inbound", kind="new business"):
    return {"opportunity_id": f"O{i}", "account_id": account, "salesperson_id": "S1", "created_date": "2024-12-01",
            "closed_date": closed, "arr": arr, "status": status, "source": source, "type": kind}


def test_won_arr_forecast_by_hand(spark):
    # Invented deals: France wins in three of the four quarters before the
    # forecast quarter and has one open deal expected in it; the UK's only win
    # is older than the trailing window; an unknown account is ignored.
    deals = [
        _deal(1, "A1", "won", "2025-02-10", "100"), _deal(2, "A1", "won", "2025-05-10", "200"),
        _deal(3, "A1", "lost", "2025-08-10", "50"), _deal(4, "A1", "won", "2025-11-10", "300"),
        _deal(5, "A1", "qualified", "2026-01-15", "1000"), _deal(6, "A2", "won", "2024-01-10", "400"),
        _deal(7, "A2", "created", None, "70"), _deal(8, "AX", "won", "2025-11-10", "999"),
    ]
    targets = [
        {"salesperson_id": "S1", "account_office": "France", "target_quarter": "2026Q1", "quarter_target": "1000"},
        {"salesperson_id": "S1", "account_office": "UK", "target_quarter": "2025Q3", "quarter_target": "500"},
        {"salesperson_id": "S1", "account_office": "UK", "target_quarter": "2026Q2", "quarter_target": "999"},
    ]
    m = model(spark, accounts=[{"account_id": "A1", "account_office": "France"},
                               {"account_id": "A2", "account_office": "UK"}],
              salespeople=[{"salesperson_id": "S1"}], opportunities=deals, targets=targets)
    from quotaflow.operators.modeling import won_arr_forecast
    got = {r.account_office: r.asDict() for r in won_arr_forecast(m.enrich_opportunities, m.stage_targets).collect()}
    assert got["France"] == {
        "account_office": "France", "forecast_quarter": "2026Q1", "run_rate_won_arr": 150.0, "open_deals": 1,
        "open_pipeline_arr": 1000, "historical_win_rate_pct": 75.0, "weighted_pipeline_arr": 750.0,
        "forecast_won_arr": 750.0, "target_quarter": "2026Q1", "quarter_target": 1000,
        "forecast_attainment_pct": 75.0,
    }
    assert got["UK"] == {
        "account_office": "UK", "forecast_quarter": "2026Q1", "run_rate_won_arr": 0.0, "open_deals": 0,
        "open_pipeline_arr": 0, "historical_win_rate_pct": 100.0, "weighted_pipeline_arr": 0.0,
        "forecast_won_arr": 0.0, "target_quarter": "2025Q3", "quarter_target": 500,
        "forecast_attainment_pct": 0.0,
    }
    assert set(got) == {"France", "UK"}


def test_deal_outcome_drivers_counts_and_direction(spark):
    # Invented deals: partner-sourced deals always win, event-sourced ones
    # always lose, inbound ones win half the time.
    deals = []
    for i in range(40):
        source = ["partner", "event", "inbound", "inbound"][i % 4]
        won = source == "partner" or (source == "inbound" and i % 8 == 2)
        deals.append(_deal(i, "A1" if i % 3 else "A2", "won" if won else "lost", "2025-03-01", "100", source,
                           "upsell" if i % 5 == 0 else "new business"))
    deals.append(_deal(99, "A1", "qualified", None, "100", "partner"))
    m = model(spark, accounts=[{"account_id": "A1", "account_office": "France"},
                               {"account_id": "A2", "account_office": "UK"}],
              salespeople=[{"salesperson_id": "S1"}], opportunities=deals)
    from quotaflow.operators.modeling import deal_outcome_drivers
    rows = {(r.attribute, r.value): r for r in deal_outcome_drivers(m.opportunity_facts).collect()}
    closed = [d for d in deals if d["status"] in ("won", "lost")]
    for attribute, field, norm in [("lead_source", "source", str), ("opportunity_type", "type", str),
                                   ("account_office", "account_id", {"A1": "france", "A2": "uk"}.get)]:
        want = {}
        for d in closed:
            c = want.setdefault(norm(d[field]), [0, 0])
            c[0] += 1
            c[1] += d["status"] == "won"
        for value, (n, w) in want.items():
            r = rows[(attribute, value)]
            assert (r.closed_deals, r.won_deals) == (n, w)
            assert r.win_rate_pct == round(100.0 * w / n, 1)
            assert math.isclose(r.odds_ratio, math.exp(r.coefficient), rel_tol=1e-3)
    assert rows[("lead_source", "partner")].coefficient > rows[("lead_source", "inbound")].coefficient
    assert rows[("lead_source", "inbound")].coefficient > rows[("lead_source", "event")].coefficient
