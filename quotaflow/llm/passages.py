"""Removal of long passages that occur more than once in a corpus.

Every run of ``length`` words contains one marked phrase: the one with the
smallest hash among its shorter phrases. Equal runs have equal marks, so only
runs whose mark occurs twice can repeat. Their surroundings are then compared
as a whole where they agree, and window by window where they don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.encoding import balanced_slices, text_buffers
from quotaflow.llm.words import run_hashes, word_hashes, word_places
from quotaflow.llm.workspace import file_system, row_key, shared_folder, stored

#: Words of a marked phrase.
PHRASE = 8
#: Size of the filter of repeated phrases that every worker reads: 2 to this
#: power, in bits. A fuller filter lets more phrases through to the exact
#: comparison; it never drops one.
FILTER_BITS = 27


def marked_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of consecutive windows that share their marked phrase.

    Returns for each stretch its text's row, the first window's place in the
    text, the number of windows and the phrase's hash; then the place of the
    first window among all words, and the words' hashes.
    """
    words, offsets = word_hashes(texts)
    phrase = min(PHRASE, length)
    phrases = run_hashes(words, phrase)
    starts = offsets[:-1]
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(starts)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = starts[row] + place
    if not len(at):
        return row, place, at, phrases[:0], at, words
    mark = np.lib.stride_tricks.sliding_window_view(phrases, length - phrase + 1).argmin(1)[at] + at
    first = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])]))
    return row[first], place[first], np.diff(np.append(first, len(at))), phrases[mark[first]], at[first], words


def _write_repeated_phrases(docs: DataFrame, length: int) -> str:
    """Write a bit for each hash of a marked phrase that occurs twice or more
    to the shared folder, and return the folder's name."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch):
                yield pa.record_batch([pa.array(marked_runs(rows["text"], length)[3].view(np.int64))], ["phrase"])

    counted = docs.select("text").mapInArrow(marks, "phrase long").groupBy("phrase").count().filter("count > 1")
    slot = F.expr(f"(phrase >> 6) & {(1 << FILTER_BITS - 6) - 1}")
    filled = counted.groupBy(slot.alias("slot")).agg(F.bit_or(F.expr("1L << cast(phrase & 63 as int)")).alias("bits"))
    folder = shared_folder(docs.sparkSession, "repeated-phrases")
    filled.write.parquet(folder)
    return folder


@lru_cache(maxsize=1)
def _read_repeated_phrases(folder: str) -> np.ndarray:
    """The bits, which a worker reads once."""
    system, path = file_system(folder)
    kinds = pa.schema({"slot": pa.int64(), "bits": pa.int64()})
    filled = ds.dataset(path, kinds, "parquet", system).to_table()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def _candidates(docs: DataFrame, length: int) -> DataFrame:
    """Stretches whose phrase may be repeated, with a hash of the stretch as a
    whole and one of each window."""
    folder = _write_repeated_phrases(docs, length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _read_repeated_phrases(folder)
        for batch in batches:
            for rows in balanced_slices(batch):
                row, place, size, phrase, at, words = marked_runs(rows["text"], length)
                slot = (phrase >> np.uint64(6)) & np.uint64(len(known) - 1)
                likely = np.flatnonzero(known[slot.astype(np.int64)] >> (phrase & np.uint64(63)) & np.uint64(1))
                row, place, size, phrase, at = (x[likely] for x in (row, place, size, phrase, at))
                windows = run_hashes(words, length)
                flat = windows[np.repeat(at - (np.cumsum(size) - size), size) + np.arange(size.sum())]
                ends = np.concatenate([[0], np.cumsum(size)])
                both = np.zeros(len(likely), np.int64) if not len(likely) else np.add.reduceat(
                    flat * (2 * (np.arange(len(flat)) - np.repeat(ends[:-1], size)) + 1).astype(np.uint64), ends[:-1]
                ).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))
                yield pa.record_batch(
                    [rows["doc_id"].take(pa.array(row)), rows["row_key"].take(pa.array(row)), pa.array(phrase.view(np.int64)), pa.array(both), pa.array(place, pa.int32()), lists],
                    ["doc_id", "row_key", "phrase", "stretch", "place", "windows"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {id_type}, row_key long, phrase long, stretch long, place int, windows array<long>"
    return docs.select("doc_id", row_key(), "text").mapInArrow(find, kinds)


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, and ``text``, the words that
    stay, joined by single spaces.

    A word goes if it lies in a run of ``length`` words that also starts
    anywhere else in the corpus, in the same document too. All runs are judged
    on the input, so every copy of a passage goes. Words are split at spaces,
    tabs and line breaks. A null text has no words. Rows with equal ids and
    texts count as copies of each other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = stored(_candidates(docs, length), "stretches")
    stretches = found.groupBy("phrase", "stretch").agg(F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows"))
    stretches = stored(stretches, "distinct-stretches")
    whole = stretches.filter("n > 1").select("phrase", "stretch", F.expr("cast(null as array<int>)").alias("repeated"))  # all windows

    shared = stretches.groupBy("phrase").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("phrase")
    windows = stretches.join(shared, "phrase").select("phrase", "stretch", "n", F.posexplode("windows").alias("shift", "window"))
    again = windows.groupBy("phrase", "window").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times")
    partly = windows.filter("n = 1").join(again, ["phrase", "window"]).groupBy("phrase", "stretch").agg(F.collect_list("shift").alias("repeated"))

    hits = found.select("doc_id", "row_key", "phrase", "stretch", "place", F.size("windows").alias("size")).join(whole.union(partly), ["phrase", "stretch"])
    hits = hits.groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("place", "size", "repeated")).alias("hits"))
    shifts = lambda h: F.coalesce(h["repeated"], F.sequence(F.lit(0), h["size"] - 1))
    starts = F.flatten(F.transform("hits", lambda h: F.transform(shifts(h), lambda shift: h["place"] + shift)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch):
                data, offsets = text_buffers(rows["text"])
                begins, ends = word_places(data, offsets)
                first = np.searchsorted(begins, offsets)
                gone = np.zeros(len(begins) + 1, np.int32)
                for row, places in enumerate(rows["starts"]):
                    if places.is_valid:
                        at = np.unique(places.values.to_numpy()) + first[row]
                        np.add.at(gone, at, 1)
                        np.add.at(gone, at + length, -1)
                keep = np.cumsum(gone[:-1]) == 0
                texts, raw = [], data.tobytes()
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    kept = np.flatnonzero(keep[a:b]) + a
                    texts.append(b" ".join([raw[s:e] for s, e in zip(begins[kept].tolist(), ends[kept].tolist())]))
                kept = np.concatenate([[0], np.cumsum(keep)])[first]
                sizes = np.diff(first)
                yield pa.record_batch(
                    [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(sizes - np.diff(kept), pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    keyed, hits = docs.withColumn("row_key", row_key()), hits.select(F.col("doc_id").alias("id"), F.col("row_key").alias("key"), starts.alias("starts"))
    keyed = keyed.join(hits, (F.col("row_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.select("doc_id", "text", "starts").mapInArrow(remove, f"doc_id {id_type}, n_words long, n_removed long, text string")
