"""Counts per deal and per day that a stream keeps up to date."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from quotaflow.operators.staging import type_activities
from quotaflow.sources.marts import MartStore
from quotaflow.streaming.activities import (
    SUMMARIES, ActivityStreamSink, read_activity_facts, read_staged_activities, read_summary, run_activity_stream, survivor_rows,
)
from tests.rows import model, raw_table

OUTPUTS = ["activity_rollup", "daily_activity_counts"]


def test_summaries_follow_each_batch(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    sink = ActivityStreamSink(store, OUTPUTS)

    def arrive(number: int, *rows: tuple) -> tuple[dict, dict]:
        acts = [dict(zip(("activity_id", "opportunity_id", "activity_date", "activity_type"), r)) for r in rows]
        sink(survivor_rows(type_activities(raw_table(spark, "activities", acts))), number)
        deals, days = (read_summary(store, name).collect() for name in OUTPUTS)
        return {r.opportunity_id: (r.total_activities, r.calls) for r in deals}, {(r.activity_date, r.activity_type): (r.activities, r.deals) for r in days}

    first, second = date(2026, 1, 1), date(2026, 1, 2)
    assert arrive(0, ("1", "A", "2026-01-02", "call"), ("2", "A", None, None)) == ({"A": (2, 1)}, {(second, "call"): (1, 1)})
    moved = {"A": (1, 0), "B": (1, 1)}, {(first, "call"): (1, 1)}
    assert arrive(1, ("1", "B", "2026-01-01", "call")) == moved  # an earlier copy, of another deal
    assert arrive(1, ("1", "B", "2026-01-01", "call")) == moved  # the same batch again
    assert arrive(2, ("2", "B", "2026-01-01", "call")) == ({"B": (2, 2)}, {(first, "call"): (2, 1)})


def test_a_batch_writes_only_what_it_touches(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    sink = ActivityStreamSink(store, OUTPUTS)
    many = [{"activity_id": str(i), "opportunity_id": f"deal {i}", "activity_date": "2026-01-01"} for i in range(2000)]
    for number, acts in enumerate([many, [{"activity_id": "new", "opportunity_id": "deal 7", "activity_date": "2026-01-01"}]]):
        sink(survivor_rows(type_activities(raw_table(spark, "activities", acts))), number)
    rows = [spark.read.parquet(path).count() for path in store.parts("activity_rollup_log").values()]
    assert rows == [4000, 2] and read_summary(store, "activity_rollup").count() == 2000
    assert all(Path(path).exists() for path in store.parts("daily_activity_counts_log").values())
    days = [spark.read.parquet(path).count() for path in store.parts("daily_activity_counts_touched").values()]
    assert days == [1, 1]  # so few that Spark needn't deal out the log by day


def test_a_backlog_of_files_is_one_batch(spark, tmp_path):
    acts = [{"activity_id": str(i % 40), "opportunity_id": f"deal {i % 7}", "activity_date": "2026-01-01"} for i in range(60)]
    raw_table(spark, "activities", acts).repartition(6).write.parquet(str(tmp_path / "landing"))
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for limit, batches in ((None, 1), (2, 3)):
        store = MartStore(spark, str(tmp_path / f"store {limit}"))
        run_activity_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / f"progress {limit}"), OUTPUTS, max_files_per_trigger=limit)
        assert len(store.parts("activity_rollup_log")) == batches
        assert sum(r.total_activities for r in read_summary(store, "activity_rollup").collect()) == 40
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_counts_follow_copies_over_many_batches(spark, tmp_path):
    """Only the copy that loses is stored as superseded, whichever batch brought it."""
    store = MartStore(spark, str(tmp_path))
    batches = [
        [("1", "A", "2026-01-05"), ("2", "A", "2026-01-05"), ("3", None, None)],
        [("1", "B", "2026-01-03"), ("2", "B", "2026-01-09")],
        [("1", "A", "2026-01-04"), ("3", "A", "2026-01-05")],
    ]
    lost = [set(), {("1", "A", 5), ("2", "B", 9)}, {("1", "A", 4), ("3", None, None)}]
    deals = [{"A": 2, None: 1}, {"A": 1, "B": 1, None: 1}, {"A": 2, "B": 1}]
    days = [{5: (2, 1)}, {3: (1, 1), 5: (1, 1)}, {3: (1, 1), 5: (2, 1)}]
    for number, rows in enumerate(batches):
        acts = [dict(zip(("activity_id", "opportunity_id", "activity_date"), r)) for r in rows]
        # The second batch is logged before its counts are asked for.
        for outputs in (["stage_activities"], OUTPUTS) if number == 1 else (OUTPUTS,):
            ActivityStreamSink(store, outputs)(survivor_rows(type_activities(raw_table(spark, "activities", acts))), number)
        part = list(store.parts("superseded_activities_log").values())[number]
        assert {(r.activity_id, r.opportunity_id, r.activity_date and r.activity_date.day) for r in spark.read.parquet(part).collect()} == lost[number]
        assert {r.opportunity_id: r.total_activities for r in read_summary(store, "activity_rollup").collect()} == deals[number]
        assert {r.activity_date.day: (r.activities, r.deals) for r in read_summary(store, "daily_activity_counts").collect()} == days[number]


def _arrive(spark, landing: Path, *rows: tuple) -> None:
    acts = [dict(zip(("activity_id", "opportunity_id", "activity_date"), r)) for r in rows]
    raw_table(spark, "activities", acts).coalesce(1).write.mode("append").parquet(str(landing))


def test_facts_keep_no_second_copy_of_the_log_as_state(spark, tmp_path):
    deals = model(spark, opportunities=[{"opportunity_id": "A", "status": "won"}]).enrich_opportunities
    store, facts = MartStore(spark, str(tmp_path / "tables")), []
    for rows in ([("1", "B", "2026-01-05"), ("1", "B", "2026-01-04"), ("2", "A", "2026-01-01")], [("1", "A", "2026-01-03"), ("2", "B", "2026-01-02")]):
        _arrive(spark, tmp_path / "landing", *rows)
        run_activity_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / "progress"), ["activity_facts"], deals)
        facts.append({r.activity_id: (r.activity_date.day, r.opportunity_status) for r in read_activity_facts(store).collect()})
    assert facts == [{"1": (4, None), "2": (1, "won")}, {"1": (3, "won"), "2": (1, "won")}]
    assert not (tmp_path / "progress/state").exists()


def test_a_begun_stream_can_change_its_outputs(spark, tmp_path):
    for first, then in (["stage_activities"], ["activity_rollup"]), (["activity_rollup"], ["stage_activities"]):
        root = tmp_path / first[0]
        store = MartStore(spark, str(root / "tables"))
        for outputs, rows in (first, [("1", "A", "2026-01-05"), ("2", "A", "2026-01-05")]), (then, [("1", "A", "2026-01-03")]):
            _arrive(spark, root / "landing", *rows)
            run_activity_stream(spark, str(root / "landing"), store, str(root / "progress"), outputs)
        assert {r.activity_id: r.activity_date.day for r in read_staged_activities(store).collect()} == {"1": 3, "2": 5}
        assert (root / "progress/state").exists() == (first == ["stage_activities"])


def test_daily_counts_correct_earlier_days_without_state(spark, tmp_path):
    store, days = MartStore(spark, str(tmp_path / "tables")), []
    for rows in ([("1", "A", "2026-01-05"), ("1", "A", "2026-01-04")], [("1", "A", "2026-01-03"), ("2", "A", "2026-01-04")]):
        _arrive(spark, tmp_path / "landing", *rows)
        run_activity_stream(spark, str(tmp_path / "landing"), store, str(tmp_path / "progress"), ["daily_activity_counts"])
        days.append({r.activity_date.day: r.activities for r in read_summary(store, "daily_activity_counts").collect()})
    assert days == [{4: 1}, {3: 1, 4: 1}]
    assert not (tmp_path / "progress/state").exists()


def test_daily_counts_add_up_counted_activities(spark):
    """Activities counted per deal aren't turned back into single rows."""
    day = date(2026, 1, 1)
    rows = [("A", "call", day, 3_000_000_000), ("B", "call", day, 2), (None, "call", day, 1), ("A", None, day, 1), ("A", "call", None, 5)]
    counted = spark.createDataFrame(rows, "opportunity_id string, activity_type string, activity_date date, activities long")
    days = SUMMARIES["daily_activity_counts"][2](counted).collect()
    assert {(r.activity_type, r.activities, r.deals) for r in days} == {("call", 3_000_000_003, 2), (None, 1, 1)}
