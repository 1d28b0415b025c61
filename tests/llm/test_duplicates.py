"""Near-duplicate documents and vectors and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow.llm.embeddings import near_duplicate_vectors
from quotaflow.llm.minhash import near_duplicates
from quotaflow.llm.passages import without_repeated_passages
from quotaflow.operators.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: originals, copies with a few words changed, and odd ones."""
    pick, texts = random.Random(7), [None, "", " \t", "One two", "one  TWO", "a b a b a b a b a b a b a b"]
    for _ in range(12):
        words = [f"{pick.choice('abcdefgh')}{pick.randint(0, 300)}" for _ in range(pick.randint(20, 90))]
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[pick.randrange(len(words))] = "X"
            texts.append(" ".join(changed))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)


def _smallest_reachable(n: int, links: list[tuple[int, int]]) -> list[int]:
    part = list(range(n))
    for _ in range(n):
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_near_duplicates_equal_all_pairs(docs):
    sets = []
    for text in _texts():
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    part = _smallest_reachable(len(sets), links)
    got = sorted(tuple(r) for r in near_duplicates(docs, width=4).collect())
    assert got == [(i, len(s), part[i], part[i] == i) for i, s in enumerate(sets)]


def test_repeated_passages_equal_all_windows(docs):
    words = [WORDS.findall(t or "") for t in _texts()]
    seen = Counter(tuple(w[i : i + 10]) for w in words for i in range(len(w) - 9))
    want = []
    for number, w in enumerate(words):
        gone = {j for i in range(len(w) - 9) if seen[tuple(w[i : i + 10])] > 1 for j in range(i, i + 10)}
        want.append((number, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sorted(tuple(r) for r in without_repeated_passages(docs, length=10).collect()) == want


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 16))
    rows = [(i, (base[i % 20] + rng.standard_normal(16) * (i % 5) * 0.08).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[3][1], 1), (201, rows[3][1], None), (202, None, 1), (203, [0.0] * 16, 1), (204, [float("nan")] * 16, 1), (205, [None] * 16, 1), (206, [], 1), (207, [1.0] * 4, 1)]
    got = sorted(tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect())
    x = np.array([r[1] for r in rows[:201]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(201), 2) if rows[a][2] == rows[b][2] and x[a] @ x[b] >= 0.93]
    counts, part = Counter(v for link in links for v in link), _smallest_reachable(len(rows), links)
    assert got == [(i, counts[i], part[i], part[i] == i) for i in range(len(rows))]


def test_vectors_of_many_lengths(spark):
    rows = [(2 * d + i, [1.0] * d, 1) for d in range(1, 131) for i in (0, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(v, 1, v - v % 2, v % 2 == 0) for v, _, _ in rows]


def test_vectors_of_very_large_and_small_numbers(spark):
    rows = [(i, [size, size * 2, 0.0], 1) for i, size in enumerate([1e200, 1e-200, 1.0, 1e307])] + [(4, [-1.0, 1.0, 1.0], 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == [(i, 3, 0, i == 0) for i in range(4)] + [(4, 0, 4, True)]


def test_ids_may_be_strings(docs):
    named = docs.withColumn("doc_id", F.format_string("d%03d", "doc_id"))
    for find in (lambda d: near_duplicates(d, width=4), lambda d: without_repeated_passages(d, length=10)):
        want = [tuple(f"d{x:03d}" if name in ("doc_id", "component_id") else x for name, x in r.asDict().items()) for r in find(docs).collect()]
        assert sorted(map(tuple, find(named).collect())) == sorted(want)


def test_components_of_a_long_path(spark, tmp_path):
    path = spark.range(500).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901), (7, 7), (None, 3)], "a long, b long"))
    got = dict(connected_components(path, str(tmp_path)).collect())
    assert got == {i: 0 for i in range(501)} | {900: 900, 901: 900}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == without_repeated_passages(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
