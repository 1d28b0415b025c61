"""CSV extracts in several files, and tags of stored changes."""

from __future__ import annotations

import pytest

from quotaflow.plans import jobs
from quotaflow.plans.incremental import upsert_deal_extract
from quotaflow.schemas import RAW_COLUMNS, STAGED_ACTIVITIES, STAGED_OPPORTUNITIES
from quotaflow.sources.csv import read_extract_csv, write_extract_csv
from quotaflow.sources.marts import MartStore
from quotaflow.sources.raw import load_raw_tables
from tests.helpers import data_dir, normalise
from tests.rows import raw_table


def test_files_with_other_column_orders_are_bound_by_name(spark, tmp_path):
    # Invented rows, made up for this test.
    (tmp_path / "a.csv").write_text("account_id,account_name,account_office\nA1,One,Oslo\n")
    (tmp_path / "b.csv").write_text("account_office,account_id,account_name\nTurin,A2,Two\n")
    got = sorted(tuple(r) for r in read_extract_csv(spark, str(tmp_path), "accounts").collect())
    assert got == [("A1", "One", "Oslo"), ("A2", "Two", "Turin")]


def test_values_with_line_breaks_come_back(spark, tmp_path):
    rows = [{"account_id": "A1", "account_name": 'two\nlines, "quoted"'}, {"account_id": "A2", "account_name": ""}]
    table = raw_table(spark, "accounts", rows)
    write_extract_csv(table, str(tmp_path / "out"))
    assert sorted(read_extract_csv(spark, str(tmp_path / "out"), "accounts").collect()) == sorted(table.collect())


def test_a_tag_that_ends_like_another_is_stored(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    row = lambda i: spark.createDataFrame([(i,) + (None,) * (len(STAGED_ACTIVITIES) - 1)], STAGED_ACTIVITIES)
    assert store.upsert("acts", STAGED_ACTIVITIES, row("a"), ["activity_id"], tag="2026-01")
    assert store.upsert("acts", STAGED_ACTIVITIES, row("b"), ["activity_id"], tag="01")
    assert not store.upsert("acts", STAGED_ACTIVITIES, row("b"), ["activity_id"], tag="01")
    assert store.read("acts", STAGED_ACTIVITIES).count() == 2


def test_headers_of_many_files_take_one_job(spark, tmp_path):
    # Invented rows; one folder name has a space, one header goes on in a second line, and one file is empty.
    folder = tmp_path / "daily accounts"
    folder.mkdir()
    for i in range(30):
        names = ["account_id", "account_name", "account_office"][:: 1 if i % 2 else -1]
        (folder / f"{i:02d}.csv").write_text(",".join(names) + "\n" + ",".join(f"{n[8:]}{i}" for n in names) + "\n")
    (folder / "odd.csv").write_text('"two\nlines",account_id,account_office,account_name\nx,id30,office30,name30\n')
    (folder / "none.csv").write_text("")
    spark.sparkContext.setJobGroup("headers", "")
    found = read_extract_csv(spark, str(folder), "accounts")
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers"))
    spark.sparkContext.setJobGroup("", "")
    assert sorted(map(tuple, found.collect())) == sorted((f"id{i}", f"name{i}", f"office{i}") for i in range(31))
    assert 0 < jobs_run < 10


def test_large_files_are_split_on_request(spark, tmp_path):
    lines = "\n".join(f"A{i},name {i},Oslo" for i in range(20000))
    (tmp_path / "a.csv").write_text(f"account_id,account_name,account_office\n{lines}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = read_extract_csv(spark, str(tmp_path), "accounts", multiline=False)
        assert split.rdd.getNumPartitions() > 3 and split.distinct().count() == split.count() == 20000
        assert read_extract_csv(spark, str(tmp_path), "accounts").rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("multiline", [True, False])
def test_build_from_csv_equals_build_from_tables(spark, tmp_path, multiline):
    raw = load_raw_tables(spark, data_dir("sf0.001"))
    for name in RAW_COLUMNS:
        write_extract_csv(getattr(raw, name).repartition(2), str(tmp_path / name))
    built = jobs.build_from_csv(spark, str(tmp_path), mart_root=str(tmp_path / "marts"), multiline=multiline)
    wanted = jobs.opportunity_facts(spark, data_dir("sf0.001"), mart_root=str(tmp_path / "other"))
    assert sorted(normalise(built.collect()), key=repr) == sorted(normalise(wanted.collect()), key=repr)


@pytest.mark.parametrize("sizes", [(1, 5000), (5000, 1)])
def test_the_last_delivered_row_wins_whatever_the_size_of_its_file(spark, tmp_path, sizes):
    for part, size in enumerate(sizes):
        rows = [{"opportunity_id": f"D{i}", "status": f"file {part}"} for i in range(size)]
        raw_table(spark, "opportunities", rows).coalesce(1).write.parquet(str(tmp_path / "extract" / f"part={part}"))
    extract = spark.read.option("basePath", str(tmp_path / "extract")).parquet(str(tmp_path / "extract")).drop("part")
    upsert_deal_extract(MartStore(spark, str(tmp_path / "marts")), extract, "first")
    stored = MartStore(spark, str(tmp_path / "marts")).read("stage_opportunities", STAGED_OPPORTUNITIES)
    assert stored.filter("opportunity_id = 'D0'").first().status == "file 1"
