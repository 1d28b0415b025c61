"""Customers behind account ids, changes between stored versions, the
quarantine table, empty extracts and streams that share a store."""

from __future__ import annotations

import pytest

from quotaflow.operators.changes import compare_versions
from quotaflow.operators.profiling import profile_extracts
from quotaflow.plans import jobs
from quotaflow.schemas import TARGET_ATTAINMENT
from quotaflow.sources.marts import MartStore
from quotaflow.streaming.activities import read_staged_activities, run_activity_stream
from tests.helpers import data_dir
from tests.rows import model, raw_table


def test_changes_between_versions_are_symmetric(spark, tmp_path):
    columns = "k string, n int, pct double, met boolean"
    old = spark.createDataFrame([("same", 1, 2.0, True), ("gone", 1, 1.0, None), (None, 5, 12345678.5, None)], columns)
    new = spark.createDataFrame([("same", 1, 2.0, True), ("fresh", None, None, None), (None, None, 0.5, False)], columns)
    want = {("gone", "removed", None, None, None), ("fresh", "added", None, None, None),
            (None, "changed", "n", "5", None), (None, "changed", "pct", "12345678.5", "0.5"), (None, "changed", "met", None, "false")}
    assert {tuple(r) for r in compare_versions(old, new, ["k"]).collect()} == want
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(k, turned[c], name, b, a) for k, c, name, a, b in compare_versions(new, old, ["k"]).collect()} == want
    assert compare_versions(old, old, ["k"]).count() == 0

    store = MartStore(spark, str(tmp_path))
    store.write("target_attainment", spark.createDataFrame([], TARGET_ATTAINMENT))
    with pytest.raises(ValueError):
        jobs.compare_mart_versions(store)


def test_quarantined_dates_are_stored(spark, tmp_path):
    found = jobs.unparsed_dates(spark, data_dir("sf0.001"), mart_root=str(tmp_path))
    assert found.count() == MartStore(spark, str(tmp_path)).read("unparsed_dates", found.schema).count() > 0


def test_empty_extracts_have_a_profile(spark):
    rows = profile_extracts(model(spark).raw).collect()
    assert len(rows) == 23 and {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0, 0, None, None, None, 0)}


def test_a_second_stream_adds_to_the_same_store(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "store"))
    for name in ("first", "second"):
        raw_table(spark, "activities", [{"activity_id": name, "activity_date": "2024-01-01"}]).write.parquet(str(tmp_path / name))
        run_activity_stream(spark, str(tmp_path / name), store, str(tmp_path / f"{name}-progress"), ["stage_activities"])
    assert {r.activity_id for r in read_staged_activities(store).collect()} == {"first", "second"}
