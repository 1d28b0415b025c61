"""Personal data, benchmark passages, web archives, quality and the pipeline."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from quotaflow.llm import jobs
from quotaflow.llm.decontamination import WORD, find_benchmark_passages
from quotaflow.llm.personal_data import ALWAYS, find_personal_data, mask_personal_data
from quotaflow.llm.warc import look_up, write_archive

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented data, made up for this test; the numbers are well-known dummies.
PARTS = ["a", "@", "b.c", ".", "1", "23", "255", "_", "-", " ", "+", "(", ")", "é", "😀", "4111 1111 1111 1111", "5555-5555-5555-4444", "x@y.z", "10.0.0.1", "+1 (555) 123-4567", "0300"]


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")), "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_matching(spark):
    pick = random.Random(2)
    texts = [None, "", "a@b.cc " * 700, "1" * 9000, "1.1." * 3000, "a" * 20000] + ["".join(pick.choices(PARTS, k=pick.randint(0, 12))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in find_personal_data(docs).collect():
        want = [(kind, m.start(), m.end()) for kind, p in BASE.items() for m in re.finditer(p, row.text or "") if _valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in ALWAYS] == want, row.text


def test_evidence_and_masking(spark):
    # An invented sentence with dummy numbers; the second account number is wrong.
    text = "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; call 555-123-4567 or write x@y.zz"
    docs = spark.createDataFrame([(1, text, 7), (2, None, 8), (3, "code 555-123-4567", 9)], "doc_id long, text string, spans int")
    got = {r.doc_id: (r.text, r.spans) for r in mask_personal_data(docs).collect()}
    assert got == {1: ("IBAN <iban>, not GB83 WEST 1234 5698 7654 32; call <local_phone> or write <email>", 7), 2: (None, 8), 3: ("code 555-123-4567", 9)}


def test_account_numbers_end_where_their_country_says(spark):
    # Invented sentences around the sample numbers that countries publish.
    numbers = ["BE71 0961 2345 6769", "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " BIC: X", " BIC X", " EUR 2024 PAID", ", 12", " BE71 0961 2345 6769"]
    texts = [f"IBAN {before}{number}{rest}" for number in numbers for rest in after for before in ("", "AB12 3456 7890 ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        want = [n for n in numbers if n in row.text]
        got = [row.text[s.start : s.end] for s in row.spans if s.kind == "iban"]
        assert sorted(set(got)) == sorted(want) and len(got) == sum(row.text.count(n) for n in want), row.text


def test_benchmark_passages_equal_all_windows(spark):
    pick, words = random.Random(5), ["a", "b", "C", "d1", "é", "É", "the"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 40)))) for i in range(300)] + [(300, None), (None, "a b c d1 é the a b c d1 é the")]
    items = [(i, ", ".join(pick.choices(words, k=pick.choice([0, 3, 9, 10, 25])))) for i in range(20)] + [(20, None), (21, "a b c d1 é the a b c d1 é the")]
    split = lambda text: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows: dict[tuple, set] = {}
    for i, text in items:
        w = split(text)
        for j in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[j : j + 10]), set()).add(str(i))
    want = []
    for i, text in docs:
        w = split(text)
        met = [(j, run) for run in windows for j in range(len(w) - len(run) + 1) if tuple(w[j : j + len(run)]) == run]
        want.append((i, len(w), sorted({k for j, run in met for k in range(j, j + len(run))}), sorted(set().union(*(windows[run] for _, run in met)))))
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, sorted(r.hit_words), r["items"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_close_copies_are_near_items_though_a_word_is_in_no_document(spark):
    # Made-up texts: the copy has another name in every run of ten words.
    item = "on a cold day Anna walked over the old bridge to see Anna at the mill near town"
    docs = spark.createDataFrame([(1, item.replace("Anna", "Berta")), (2, "a cold mill on the old day")], "doc_id long, text string")
    items = spark.createDataFrame([("x", item), ("y", "Anna town"), ("z", "Anna")], "item_id string, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in find_benchmark_passages(docs, items).collect()}
    assert got == {1: ([], ["x"]), 2: ([], [])}


def test_archive_round_trip(spark):
    body = "é" * 60
    rows = [(1, "http://a.b/x?q=1", body), (2, "http://a.b/x?q=1#top", body), (3, None, "short"), (4, "https://www.B.c/\n", "short"), (5, "not a url", None), (6, "http://ü.de/ü", body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = write_archive(pages, "2024-01-01T00:00:00Z")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in look_up(index, pages).collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert got == {i: (len((h or "").encode()), digest(h), "revisit" if i in (2, 6) else "response", 1 if i in (2, 6) else None) for i, _, h in rows}
    one = look_up(index, spark.createDataFrame([("http://A.b/x?q=1",), ("http://none.example/",)], "url string"))
    assert sorted(r.page_id for r in one.collect()) == [1, 2]
    assert look_up(write_archive(pages.limit(0), "2024-01-01T00:00:00Z"), pages).count() == 0


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = jobs.document_quality(spark, folder).filter("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    right = np.mean([r.predicted == r.quality for r in scores])
    assert len(scores) > 50 and right >= 0.95 and all(0 <= r.score <= 1 for r in scores)


def test_stages_keep_columns_with_names_of_their_own(spark):
    # Made-up texts; the columns are called like those that the stages add.
    item = "one two three four five six seven eight nine ten eleven"
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    leaked = jobs.table(spark, folder, "benchmark").filter("text is not null").first().text
    rows = [(1, item, 1, 2, 3, 4), (2, item, 5, 6, 7, 8), (3, leaked, 1, 1, 1, 1), (4, "write to a@b.cc", 9, 9, 9, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, _leaked int, _email int, _base int")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, folder)
    assert sorted(map(tuple, docs.collect())) == [rows[0], (4, "write to <email>", 9, 9, 9, 9)]


def test_one_document_of_each_group_of_copies_stays(spark):
    # Made-up texts; ids repeat and are missing.
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcd")
    rows = [(5, a), (5, a), (3, a), (5, b), (None, c), (None, c), (None, b), (7, d), (7, d), (8, None), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (5, b), (None, c), (7, d), (8, None), (8, None), (None, "")], key=str)


def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    odd = docs.withColumn("node", F.lit(1)).withColumn("text", F.when(F.col("doc_id") % 9 > 0, F.col("text")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, folder)
        assert kept.columns == odd.columns and 0 < kept.count() <= odd.count()
        assert stage(spark, odd.limit(0), folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.select("length", F.octet_length("ids") / 4).filter("length != `(octet_length(ids) / 4)`").count() == 0
