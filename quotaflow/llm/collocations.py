"""Phrases whose words stand together more often than chance would have it.

Only the longest window of words that starts at each place is counted, with
nulls after the end of its piece of text. The count of a shorter phrase is the
sum over all windows it begins, which ROLLUP gives for all lengths at once.

A first pass counts hashes of two and of three words. A window is cut where
these are too rare, since no phrase to be found goes on there. That leaves far
fewer different windows and loses no phrase, as counts of hashes are never too low.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.llm.encoding import balanced_slices, text_buffers
from quotaflow.llm.words import mixed, word_hashes, word_places
from quotaflow.llm.workspace import file_system, shared_folder

#: Words of the longest phrase.
LONGEST = 5
#: Size of the table of frequent hashes that each worker reads: 2 to this power, in bits.
TABLE_BITS = 28
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

#: Lower case for A to Z, a line break for whatever ends a piece of text.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*b".,;:!?", *range(10, 14)]] = 10


class Pieces:
    """Words of many texts in a row, and which of them go on in the same piece."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        data, offsets = text_buffers(rows["text"])
        data = _PLAIN[data]
        starts, ends = word_places(data, offsets)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy()

        row = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(data == 10)[starts] if len(starts) else starts
        self.goes_on = np.zeros(len(starts), bool)
        self.goes_on[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
        langs = rows["lang"].dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[row]
        seeds = np.array([zlib.crc32(x.encode()) for x in self.langs.to_pylist()], np.uint64)
        self.hashes = mixed(word_hashes(self.words)[0][self.codes] + mixed(seeds)[self.lang])

    def slots(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Where the table has the two, and the three, words that start at each
        place; and whether they stand in one piece."""
        hashes, whole, found = self.hashes, np.ones(len(self.hashes), bool), []
        for size in (2, 3):
            whole = whole & _shifted(self.goes_on, size - 2)
            hashes = mixed(hashes * np.uint64(3) + _shifted(self.hashes, size - 1))
            found.append(((hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), whole))
        return found


def _shifted(values: np.ndarray, places: int) -> np.ndarray:
    """What stands so many places further on; zero at the end."""
    moved = np.zeros_like(values)
    moved[: max(0, len(values) - places)] = values[places:]
    return moved


def _frequent_hashes(docs: DataFrame, least: int) -> str:
    """A folder with the table of pairs and triples of words that may occur
    ``least`` times: its 64-bit parts that aren't zero."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch):
                slots, times = np.unique(np.concatenate([slots[whole] for slots, whole in Pieces(rows).slots()]), return_counts=True)
                yield pa.record_batch([pa.array(slots, pa.int32()), pa.array(times, pa.int32())], ["slot", "times"])

    found = docs.mapInArrow(count, "slot int, times int").groupBy("slot").agg(F.sum("times").alias("times")).filter(F.col("times") >= least)
    parts = found.groupBy(F.shiftright("slot", 6).alias("part")).agg(F.bit_or(F.expr("1L << (slot & 63)")).alias("bits"))
    folder = shared_folder(docs.sparkSession, "frequent-hashes")
    parts.write.parquet(folder)
    return folder


@lru_cache(maxsize=1)
def _table(folder: str) -> np.ndarray:
    system, path = file_system(folder)
    filled = ds.dataset(path, filesystem=system, format="parquet", schema=pa.schema({"part": pa.int32(), "bits": pa.int64()})).to_table()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[filled["part"].to_numpy()] = filled["bits"].to_numpy()
    return table


def count_windows(docs: DataFrame, least: int) -> DataFrame:
    """How often each longest window of words occurs in each language."""
    folder = _frequent_hashes(docs, least)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(folder)
        for batch in batches:
            for rows in balanced_slices(batch):
                pieces = Pieces(rows)
                pairs, triples = ((table[slots >> 6] >> (slots & 63) & 1).astype(bool) & whole for slots, whole in pieces.slots())
                reached, columns = np.ones(len(pairs), bool), []
                for i in range(LONGEST):
                    columns.append(np.where(reached, _shifted(pieces.codes, i), -1))
                    reached = reached & (_shifted(triples, i - 1) if i else pairs)
                found = pa.table([pieces.lang, *columns], ["lang", *WORDS]).group_by(["lang", *WORDS], use_threads=False).aggregate([([], "count_all")])
                texts = [pieces.words.take(pa.array(c := found[w].to_numpy(), mask=c < 0)).cast(pa.string()) for w in WORDS]
                yield pa.record_batch([pieces.langs.take(found["lang"].combine_chunks()), *texts, found["count_all"].combine_chunks()], ["lang", *WORDS, "times"])

    kinds = ", ".join(f"{c} string" for c in ["lang", *WORDS])
    return docs.mapInArrow(windows, f"{kinds}, times long").groupBy("lang", *WORDS).agg(F.sum("times").alias("times"))


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, a list of words, and ``times``, for phrases that
    occur ``least`` times; the empty phrase stands for all words."""
    levels = count_windows(docs, least).rollup("lang", *WORDS).agg(F.sum("times").alias("times"), F.grouping_id().alias("level"))
    size = sum((F.when(F.col("level").bitwiseAND(1 << i) == 0, 1).otherwise(0) for i in range(LONGEST)), F.lit(0))
    phrases = levels.filter("lang is not null").select("lang", F.slice(F.array(*WORDS), 1, size).alias("phrase"), "times")
    padded = F.exists("phrase", lambda w: w.isNull())
    return phrases.filter(~padded & ((F.size("phrase") == 0) | (F.col("times") >= least)))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words in each language, by how much
    likelier they are than their parts side by side.

    Texts are split at punctuation and line breaks, then at spaces and tabs; A
    to Z count as a to z. With ``n`` words in the language, a phrase that occurs
    ``a`` times, at least ``least``, and whose two parts occur ``l`` and ``r``
    times scores 1000 * a * n / (l * r), rounded down, where it is cut so that
    this is lowest, and at the first such cut. A phrase that always stands in
    the same longer one is left out. Equal scores are ordered by ``a`` and then
    by the phrase's bytes. Null texts are empty, and documents without a language
    have ``und``. Other columns, ids too, are ignored; repeated rows count again.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counted = count_phrases(docs, least)
    folder = shared_folder(docs.sparkSession, "phrases")
    counted.write.parquet(folder)
    counted = docs.sparkSession.read.schema(counted.schema).parquet(folder)

    totals = counted.filter("size(phrase) = 0").select("lang", F.col("times").alias("n"))
    longer = counted.filter("size(phrase) > 1").withColumnRenamed("times", "a")
    parts = counted.filter("size(phrase) between 1 and 4")
    cuts = longer.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.size("phrase"))})
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))

    inner = longer.filter("size(phrase) > 2").select("lang", F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("in_longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").filter("in_longer is null or in_longer < cut.a")
    named = free.select("lang", F.array_join("phrase", " ").alias("phrase"), "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


#: What the job phrase_collocations returns.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM split),
phrases AS (SELECT lang, words[i:i + k - 1] AS phrase, i + k - 1 <= len(words) AS whole FROM starts, range(1, 6) AS sizes(k)),
counted AS (SELECT lang, phrase, count(*) AS f FROM phrases WHERE whole GROUP BY ALL HAVING count(*) >= 100),
cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, l.f AS l, r.f AS r, n, 1000 * c.f::HUGEINT * n // (l.f::HUGEINT * r.f) AS score, k
    FROM counted c JOIN range(1, 5) AS sizes(k) ON k < len(c.phrase)
    JOIN counted l ON l.lang = c.lang AND l.phrase = c.phrase[:k]
    JOIN counted r ON r.lang = c.lang AND r.phrase = c.phrase[k + 1:]
    JOIN totals t ON t.lang = c.lang
),
lowest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
covered AS (
    SELECT lang, c.phrase[i:i + k - 1] AS phrase, max(f) AS f
    FROM counted c, range(2, 5) AS sizes(k), range(1, 5) AS places(i) WHERE k < len(c.phrase) AND i + k - 1 <= len(c.phrase) GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')) AS rank,
       array_to_string(phrase, ' ') AS phrase, a, l, r, n, score::BIGINT AS score
FROM lowest WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.lang = lowest.lang AND v.phrase = lowest.phrase AND v.f >= a)
QUALIFY rank <= 2000
"""
