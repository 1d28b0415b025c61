"""Benchmark passages in training documents, found by a positional index.

The index holds every place of a benchmark's terms in the documents. For each
run of words of an item, the lists of its two rarest terms are shifted by the
terms' places in the item and intersected. Where both fall on the same place,
the full wording decides between an exact match and one that is only close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.workspace import row_key, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Capitals besides A to Z, which stay as they are.
OTHER_CAPITALS = r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]"
#: Most rows of benchmark terms that are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 200_000
#: Terms of each run whose lists are intersected.
RAREST = 2
#: Stands after the last word of each document, so that its place is the number of words.
END = ""
#: Texts are read again where this many first bits of their keys are those of a match.
KEY_BITS = 20


def words(text: Column) -> Column:
    """Words with A to Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    other = (F.octet_length(text) != F.length(text)) & text.rlike(OTHER_CAPITALS)
    lower = F.when(other, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))  # lower() alone is much faster
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document: ``row_key``; ``n_words``; ``hit_words``, the places of words inside an
    exact match; ``items``, the ids of items matched; and ``near_items``, those
    of which only the rarest terms of a run stand at the right distance.

    A match is a run of ``length`` consecutive words of an item, or all words
    of a shorter one. Null or wordless texts and items match nothing; items
    with equal texts match together. Rows with equal ids and texts get equal
    results. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", row_key())
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).filter("size(item) > 0")
    items = stored(items.groupBy("item").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")).withColumn("item_key", F.xxhash64("item")), "items")

    terms = stored(items.select(F.explode("item").alias("term")).union(docs.sparkSession.range(1).select(F.lit(END))).distinct(), "terms")
    places = docs.select("doc_id", "row_key", F.posexplode(F.array_append(words(F.col("text")), F.lit(END))).alias("place", "term"))
    postings = stored(places.join(_small(terms, terms.count()), "term"), "postings")
    lengths = postings.filter(F.col("term") == END).select("doc_id", "row_key", F.col("place").cast("long").alias("n_words"))

    at = items.select("item_key", F.posexplode("item").alias("shift", "term"), F.size("item").alias("size"))
    rated = at.join(stored(postings.groupBy("term").count(), "term-counts"), "term")
    first, last = F.greatest(F.lit(0), F.col("shift") - length + 1), F.greatest(F.lit(0), F.least("shift", F.col("size") - length))
    runs = rated.select("item_key", "shift", "term", "count", "size", F.explode(F.sequence(first, last)).alias("run"))
    runs = runs.groupBy("item_key", "run", "size").agg(F.array_sort(F.collect_list(F.struct("count", "term", "shift"))).alias("found"))
    runs = runs.filter(F.size("found") >= F.least("size", F.lit(RAREST)))  # terms that occur in no document aren't among them
    rarest = stored(runs.select("item_key", "run", F.slice("found", 1, RAREST).alias("rarest")), "rarest-terms")

    anchors = stored(rarest.select("item_key", F.explode("rarest").alias("r")).select("item_key", "r.term", "r.shift").distinct(), "anchors")
    lists = postings.join(_small(anchors, anchors.count()), "term").select("row_key", "item_key", (F.col("place") - F.col("shift")).alias("start"), "shift")
    met = lists.groupBy("row_key", "item_key", "start").agg(F.collect_set("shift").alias("shifts"))
    needed = rarest.select("item_key", F.transform("rarest", lambda r: r["shift"]).alias("needed")).distinct()
    needed = needed.groupBy("item_key").agg(F.collect_list("needed").alias("needed"))
    met = met.join(needed, "item_key").filter(F.exists("needed", lambda run: F.size(F.array_except(run, F.col("shifts"))) == 0))
    met = stored(met.groupBy("row_key", "item_key").agg(F.collect_list("start").alias("starts")), "places")

    key = F.shiftrightunsigned("row_key", 64 - KEY_BITS)
    likely = docs.withColumn("key", key).join(F.broadcast(met.select(key.alias("key")).distinct()), "key", "left_semi")
    met = met.join(items, "item_key").groupBy("row_key").agg(F.collect_list(F.struct("starts", "item", "item_ids")).alias("met"))
    texts = likely.select("row_key", words(F.col("text")).alias("words")).join(met, "row_key").dropDuplicates(["row_key"])  # which keeps words() from being done anew for each use

    def hits(m: Column) -> Column:
        """Places of the document's words at which runs of the item stand in full."""
        size = F.least(F.size(m["item"]), F.lit(length))
        shifts = F.sequence(F.lit(0), F.size(m["item"]) - size)

        def from_start(start: Column) -> Column:
            same = F.filter(shifts, lambda s: (start + s >= 0) & (F.slice("words", F.greatest(start + s, F.lit(0)) + 1, size) == F.slice(m["item"], s + 1, size)))
            return F.flatten(F.transform(same, lambda s: F.sequence(start + s, start + s + size - 1)))

        return F.array_distinct(F.flatten(F.transform(m["starts"], from_start)))

    checked = texts.select("row_key", F.transform("met", lambda m: F.struct(hits(m).alias("hits"), m["item_ids"].alias("item_ids"))).alias("checked"))
    exact = F.filter("checked", lambda c: F.size(c["hits"]) > 0)
    ids = F.array_distinct(F.flatten(F.transform(exact, lambda c: c["item_ids"])))
    every = F.array_distinct(F.flatten(F.transform("checked", lambda c: c["item_ids"])))
    found = checked.select(
        "row_key", F.array_distinct(F.flatten(F.transform(exact, lambda c: c["hits"]))).alias("hit_words"),
        F.array_sort(ids).alias("items"), F.array_sort(F.array_except(every, ids)).alias("near_items"),
    )
    none = {"hit_words": "array<int>", "items": "array<string>", "near_items": "array<string>"}
    filled = [F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in none.items()]
    return lengths.join(found, "row_key", "left").select("doc_id", "row_key", "n_words", *filled)
