"""Data checks: the declared set, each check failing on dirty input, and the
row-returning check queries against brute force."""

from __future__ import annotations

import unicodedata

from quotaflow.operators import checks
from quotaflow.plans import jobs
from tests.helpers import data_dir
from tests.rows import model


def test_declared_checks_count_and_severity():
    assert len(checks.DECLARED_CHECKS) == 43
    warn = [c for c in checks.DECLARED_CHECKS if c.severity == "warn"]
    assert [(c.relation, c.kind, c.columns) for c in warn] == [
        ("stage_opportunities", "relationships", ("account_id",))]
    assert len({(c.relation, c.kind, c.column_label) for c in checks.DECLARED_CHECKS}) == 43


def test_quality_report_on_small_tables(spark):
    rows = jobs.quality_report(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 43
    failing = {(r.relation, r.check_kind, r.check_columns): r.status for r in rows if r.failures > 0}
    assert failing == {("stage_opportunities", "relationships", "account_id"): "warn"}


def test_each_check_fails_on_dirty_input(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", -2), (None, "z", 3), ("b", "Won", None), ("c", "Won", 5)],
        "k string, v string, n int")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert checks.check_not_null(df, "k").first().failures == 1
    assert checks.check_unique(df, "k").first().failures == 1
    assert checks.check_relationship(df, "k", parent, "k").first().failures == 1
    assert checks.check_accepted_values(df, "v", ["x", "y", "z"]).first().failures == 1
    assert checks.check_unique_combination(df, ["v"]).first().failures == 1
    assert checks.check_range(df, "n", 0).first().failures == 1


def test_repeated_account_key_is_reported(spark):
    accounts = [{"account_id": "ACC1", "account_office": "France"}, {"account_id": "ACC1", "account_office": "UK"}]
    m = model(spark, accounts=accounts,
              opportunities=[{"opportunity_id": "O1", "account_id": "ACC1", "salesperson_id": "SP1"}])
    rel = {"stage_accounts": m.stage_accounts, "enrich_opportunities": m.enrich_opportunities}
    sel = [c for c in checks.DECLARED_CHECKS
           if c.relation in rel and c.kind == "unique"]
    got = {r.relation: r.failures for r in checks.check_rows(sel, rel).collect()}
    assert got == {"stage_accounts": 1, "enrich_opportunities": 1}


def _brute_name_key(s):
    if s is None:
        return None
    k = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return k or None


def test_duplicate_account_names_brute_force(spark):
    tables = data_dir("odd")
    raw = jobs._model(spark, tables).raw.accounts.collect()
    groups: dict[str, list] = {}
    for r in raw:
        k = _brute_name_key(r.account_name)
        if k is not None:
            groups.setdefault(k, []).append(r)
    want = {
        k: (len({r.account_id for r in rs}), min(r.account_id for r in rs),
            len({r.account_office for r in rs if r.account_office is not None}))
        for k, rs in groups.items() if len({r.account_id for r in rs}) >= 2
    }
    got = {r.name_key: (r.accounts, r.first_account_id, r.offices)
           for r in jobs.duplicate_account_names(spark, tables).collect()}
    assert got == want


def test_name_key_laws(spark):
    # Invented company names, made up for this test.
    rows = [("A1", "  Dré   Foods "), ("A2", "DRÉ FOODS"), ("A3", "Dre Foods"), ("A4", "ＤＲＥ foods")]
    m = model(spark, accounts=[{"account_id": i, "account_name": n} for i, n in rows])
    got = {r.name_key: r.accounts for r in checks.duplicate_account_names(m.raw.accounts).collect()}
    assert got == {"dré foods": 2, "dre foods": 2}
