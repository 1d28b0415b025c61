"""Fingerprints of texts whose likeness follows how well one would help to compress the other.

A text is parsed as a Lempel-Ziv compressor does: each phrase is the longest one
met before and the character after it. The set of phrases is hashed, and the
smallest hash in each of SLOTS ranges makes up the fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.llm.words import span_hashes

#: Ranges of hashes; each gives 4 hexadecimal digits. More make likeness more exact.
SLOTS = 128
#: Characters after which a parse starts with an empty dictionary, as compressors do to bound memory.
SECTION = 1 << 20


def phrase_lengths(text: str) -> np.ndarray:
    """Lengths of a text's phrases, in order; they cover all of it but for a
    repeated phrase at the end."""
    known: dict[str, None] = {}
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in known:
            known[phrase] = None
            phrase = ""
    return np.fromiter(map(len, known), np.int64, len(known))


def fingerprint_of(text: str) -> str:
    """The fingerprint of one text; an empty one has zeros only."""
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(text), SECTION):
        section = text[start : start + SECTION]
        ends = np.cumsum(phrase_lengths(section))
        characters = np.frombuffer(section.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        hashes = span_hashes(characters, np.concatenate([[0], ends[:-1]]), ends)
        np.minimum.at(least, (hashes % np.uint64(SLOTS)).astype(np.int64), hashes // np.uint64(SLOTS))
    codes = np.where(least == np.iinfo(np.uint64).max, 0, least % np.uint64(0xFFFF) + np.uint64(1))
    return codes.astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, as 4 * SLOTS hexadecimal digits. Equal
    texts have equal ones; null counts as empty."""

    def print_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())

    return F.arrow_udf(print_texts, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common,
    from 0 to 1. Two empty texts are alike; null gives null."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(bytes.fromhex("".join(x.fill_null("0" * 4 * SLOTS).to_pylist())), ">u2").reshape(-1, SLOTS) for x in (left, right))
        used = ((a > 0) | (b > 0)).sum(1)
        same = ((a == b) & (a > 0)).sum(1)
        unknown = left.is_null().to_numpy(zero_copy_only=False) | right.is_null().to_numpy(zero_copy_only=False)
        return pa.array(np.where(used > 0, same / np.maximum(used, 1), 1.0), mask=unknown)

    return F.arrow_udf(compare, "double")(one, other)
