"""Near-duplicate documents by circulant MinHash.

A document's signature comes from two permutations of the shingle positions:
the first scatters the shingles, and the second, shifted circularly by one more
place for each coordinate, orders them anew. Bands of the signature propose
pairs; the full shingle sets confirm each link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.encoding import balanced_slices
from quotaflow.llm.groups import row_groups
from quotaflow.llm.words import mixed, run_hashes, word_hashes
from quotaflow.llm.workspace import shared_folder, stored
from quotaflow.operators.components import connected_components

#: Coordinates of a band, and bands: two documents at a similarity of 0.8
#: share a band with a probability of 0.9998.
BAND_ROWS, BANDS = 4, 16
#: Shingles whose coordinates are computed at once.
CHUNK = 4096
#: Sets that are compared with others in one block, and the number of others.
ASKED, COMPARED = 256, 1024


def second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinates of a set of hashed shingles: the smallest image of the
    scattered positions under each shift of the second permutation."""
    places = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BAND_ROWS * BANDS, dtype=np.uint32)[:, None]
    best = np.full(BAND_ROWS * BANDS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(places), CHUNK):
        best = np.minimum(best, second_permutation(places[None, i : i + CHUNK] + shifts).min(1))
    return best


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, in ascending order: runs of
    ``width`` words, or all words of a text with fewer."""
    words, offsets = word_hashes(texts, lower=True)
    runs = run_hashes(words, width)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        else:
            yield run_hashes(words[start:end], end - start) if end > start else runs[:0]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit hash of the set
    (null for an empty one) and a hash of each band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch):
                sizes, names, bands = [], [], []
                for shingles in shingle_sets(rows["text"], width):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        names.append(None)
                        bands.append(None)
                        continue
                    names.append(np.array([shingles.sum(), mixed(shingles ^ np.uint64(BANDS)).sum()]).tobytes())
                    rows_of_bands = signature(shingles).astype(np.uint64).reshape(BANDS, BAND_ROWS).T
                    band = np.arange(BANDS, dtype=np.uint64)
                    for row in rows_of_bands:
                        band = mixed(band * np.uint64(31) + row)
                    bands.append(band.view(np.int64))
                yield pa.record_batch(
                    [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_hash", "bands"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {id_type}, n_shingles long, set_hash binary, bands array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(batch):
                found = [s.tobytes() for s in shingle_sets(rows["text"], width)]
                yield pa.record_batch([rows["doc_id"], pa.array(found, pa.binary())], ["node", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"node {id_type}, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    id_type = sets.schema["node"].dataType.simpleString()
    both = pairs.join(sets.toDF("a", "x").hint("merge"), "a").join(sets.toDF("b", "y").hint("merge"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(confirm, f"a {id_type}, b {id_type}")


def _links_between_parts(members: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between parts that share a band's group but
    aren't linked yet.

    For each such group, the nodes outside its largest part are compared with
    all others. Groups with the same largest part are taken together, so a
    node's set is sent once for all bands. Large ones are compared in blocks.
    """
    rest = members.join(parts, "node", "left").select("band", "value", "node", F.coalesce("component", "node").alias("part"))
    sizes = rest.groupBy("band", "value", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band", "value").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    rest = stored(rest.join(largest.filter("parts > 1"), ["band", "value"]).select("largest", "node", "part").distinct(), "unsettled")
    counts = rest.groupBy("largest").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("part") != F.col("largest")).alias("m"))
    rest = rest.join(counts, "largest").withColumn("i", F.ceil(F.col("m") / ASKED)).withColumn("j", F.ceil(F.col("n") / COMPARED))
    mine = F.xxhash64("node")
    compared = rest.withColumn("j", F.pmod(mine, "j")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("i") - 1))).withColumn("asks", F.lit(False))
    asked = rest.filter("part != largest").withColumn("i", F.pmod(mine, "i")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("j") - 1))).withColumn("asks", F.lit(True))
    rows = compared.unionByName(asked).select("node", "part", "asks", F.xxhash64("largest", "i", "j").alias("grp"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            found = [np.frombuffer(v.as_buffer(), np.uint64) for v in rows["shingles"]]
            part, asks = rows["part"].to_numpy(zero_copy_only=False), rows["asks"].to_numpy(zero_copy_only=False)
            others = np.flatnonzero(~asks)
            if not len(others):
                continue
            sizes = np.array([len(found[y]) for y in others])
            known, places = np.unique(np.concatenate([found[y] for y in others]), return_inverse=True)
            a, b = [], []
            for x in np.flatnonzero(asks):
                inside = np.isin(known, found[x], assume_unique=True)
                shared = np.add.reduceat(inside[places], np.cumsum(sizes) - sizes, dtype=np.int64)
                linked = (100 * shared >= percent * (len(found[x]) + sizes - shared)) & (part[others] != part[x])
                b.append(np.unique(part[others[linked]]))
                a.append(np.full(len(b[-1]), part[x]))
            if a:
                yield pa.record_batch([pa.array(np.concatenate(x), rows["part"].type) for x in (a, b)], ["a", "b"])

    dealt = rows.join(sets.hint("merge"), "node").drop("node").repartition("grp").sortWithinPartitions("grp")
    id_type = sets.schema["node"].dataType.simpleString()
    return dealt.mapInArrow(compare, f"a {id_type}, b {id_type}").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, the size of its set of ``width``-word
    shingles; ``component_id``, the smallest id that confirmed links reach; and
    ``kept``, true for that document.

    Words are split at spaces, tabs and line breaks, with A to Z in lower
    case. A text without words, or null, is linked with nothing. Rows that
    share an id count as one document; a null id is kept and has no component.
    Ids are numbers or strings. Other columns are ignored.

    Documents with equal sets are one node. In each band's groups, all nodes
    are first compared with the smallest one. Only nodes that this leaves in
    other components are then compared with the rest, so large groups of copies
    don't give all pairs, yet no candidate is left out.
    """
    work = shared_folder(docs.sparkSession, "components")
    found = stored(sketches(docs, width), "sketches")
    nodes = found.filter("doc_id is not null and set_hash is not null").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = stored(nodes, "nodes")
    members = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    groups = members.groupBy("band", "value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub != last")
    members = stored(members.join(groups, ["band", "value"]), "band-groups")

    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(_full_sets(docs.select("doc_id", "text").hint("merge").join(candidates, "doc_id"), width), "shingle-sets")
    stars = members.filter("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(stars, sets, percent), "links")
    parts = connected_components(links, work)

    more = stored(_links_between_parts(members, parts, sets, percent), "links")
    parts = connected_components(links.union(more), work)

    placed = nodes.join(parts, "node", "left").select("set_hash", F.col("n_shingles").alias("size"), F.coalesce("component", "node").alias("part"))
    joined = found.join(placed, (found["set_hash"] == placed["set_hash"]) & (found["n_shingles"] == placed["size"]), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
