"""Fill-in-middle texts, fingerprints and collocations."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotaflow.llm import jobs
from quotaflow.llm.collocations import COLLOCATIONS_SQL, collocations
from quotaflow.llm.fill_in_middle import FILL_IN_MIDDLE_SQL, fill_in_middle, restored
from quotaflow.llm.fingerprints import SECTION, fingerprint, fingerprint_of, likeness, phrase_lengths
from tests.helpers import assert_same_rows


class _Documents:
    """The table ``documents`` for DuckDB."""

    def __init__(self, spark, folder: str) -> None:
        self.tables = {"documents": jobs.table(spark, folder, "documents").toArrow()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.fill_in_middle_texts, FILL_IN_MIDDLE_SQL), (jobs.phrase_collocations, COLLOCATIONS_SQL)])
def test_jobs_match_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(job(spark, folder), sql, folder, relations=_Documents(spark, folder).tables) > 0


def test_texts_are_cut_by_characters_and_restored(spark):
    # Made-up texts with characters of one to four bytes, line breaks, marks and signs that patterns treat specially.
    texts = [None, "", "a", "\n", "é😀\r\n$1\\", "a<P>b", "<S>", "x<M", "😀" * 5000, "ab\n" * 700, "<P" * 9]
    docs = spark.createDataFrame([(i, t, 5) for i in range(12) for t in texts] + [(None, "none", 5)], "doc_id long, text string, n int")
    found = fill_in_middle(docs, percent_changed=100).withColumn("back", restored(F.col("output"), F.col("form")))
    kept = Counter()
    for row in found.collect():
        assert row.n == len(row.back)
        kept[row.doc_id, row.back] += 1
        if row.form == "plain":
            assert row.output == row.back and row.prefix_chars is None and (not row.back or re.search("<[PSM]>", row.back))
        else:
            a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
            prefix, middle, suffix = row.back[:a], row.back[a:b], row.back[b:]
            assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert kept == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_phrases_are_the_longest_known_and_a_character():
    text, parts = "abababababb", []
    for n in phrase_lengths(text):
        parts.append(text[sum(map(len, parts)) :][:n])
    assert parts == ["a", "b", "ab", "aba", "ba", "bb"]


def test_likeness_follows_shared_phrases(spark):
    pick = random.Random(1)
    texts = ["".join(pick.choices("abcdefgh ", k=6000)) for _ in range(6)]

    def phrases(text):
        ends = phrase_lengths(text).cumsum()
        return {text[a:b] for a, b in zip([0, *ends], ends)}

    rows = [(i, a, a[: 6000 * i // 5] + b[6000 * i // 5 :]) for i, (a, b) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    odd = [(6, None, ""), (7, "", "a"), (8, "퟿😀", "퟿😀"), (9, "a" * (SECTION + 5), "a" * (SECTION + 5))]
    docs = spark.createDataFrame(rows + odd, "i int, a string, b string").repartition(3)
    got = {r.i: r for r in docs.withColumns({"x": fingerprint(F.col("a")), "y": fingerprint(F.col("b"))}).withColumn("near", likeness(F.col("x"), F.col("y"))).collect()}
    for i, a, b in rows:
        one, other = phrases(a), phrases(b)
        assert abs(got[i].near - len(one & other) / len(one | other)) < 0.15
        assert got[i].x == fingerprint_of(a)
    assert [got[i].near for i in (5, 6, 7, 8, 9)] == [1, 1, 0, 1, 1]
    nothing = docs.select(likeness(F.lit(None).cast("string"), fingerprint(F.col("a"))).alias("near"))
    assert nothing.filter("near is not null").count() == 0


def _expected(rows, least: int, top: int) -> list[tuple]:
    times, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            times.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for (lang, *phrase), a in times.items():
        if len(phrase) < 2 or a < least:
            continue
        if any(b >= a and len(longer) > len(phrase) + 1 and longer[0] == lang and any(list(longer[i : i + len(phrase)]) == phrase for i in range(1, len(longer))) for longer, b in times.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = times[(lang, *phrase[:k])], times[(lang, *phrase[k:])]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, right, totals[lang]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def test_collocations_equal_all_phrases(spark):
    # Made-up texts of few words, so that phrases repeat.
    pick = random.Random(3)
    words = ["the", "The", "cat", "sat", "É", "é", "😀", "a", "b", "new", "york", "city,", "end.", "x\ty", "\x0b", "\x01"]
    rows = [(pick.choice(["en", "de", None, "und"]), " ".join(pick.choices(words, k=pick.randint(0, 60))).replace("york", "york city hall")) for _ in range(120)]
    rows += [("en", None), ("fr", ""), ("fr", " ,. "), ("en", "one two three four five six seven " * 30)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, times int").repartition(5)
    got = collocations(docs, least=5, top=40).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == _expected(rows, 5, 40)
    assert collocations(docs.limit(0)).count() == 0
