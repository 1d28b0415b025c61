"""Near-duplicate vectors: sign hashes propose pairs, exact cosines decide.

Each table hashes a vector to the signs of its products with random
hyperplanes. Vectors that share a hash and a label are compared exactly. A pair
is counted only in the first table that brings it together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.groups import row_groups
from quotaflow.llm.workspace import shared_folder, stored
from quotaflow.operators.components import connected_components

#: Vectors compared at once; larger groups are compared in pairs of blocks.
BLOCK = 512
#: Chance that a pair just at the threshold shares no table.
MISSED = 0.001
#: Numbers of dimensions whose hyperplanes a task keeps at a time.
PLANES_KEPT = 16


def table_sizes(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs in a hash and number of tables. Longer hashes keep groups small
    as vectors grow in number; more tables keep the recall."""
    signs = min(24, max(4, math.ceil(math.log2(max(vectors, 1))) - 5))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - together))


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """Smallest row number that links reach within one block."""
    least = np.arange(len(linked))
    while True:
        new = np.minimum(least, np.where(linked, least[None, :], len(linked)).min(1))
        new = np.minimum(new, new[new])
        if (new == least).all():
            return least
        least = new


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per vector: ``n_links``, the other vectors with the same label and a
    cosine of at least ``threshold``; ``component_id``, the smallest id that
    links reach; and ``kept``, true for that vector.

    Cosines are computed in double precision. A vector that is null, zero, or
    holds a null or non-finite number is linked with nothing, nor is one
    without a label or with another number of dimensions. Equal vectors are
    compared once and counted each. Rows with equal ids and vectors count as
    several vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    vectors = vectors.withColumn("usable", F.coalesce(F.expr(usable), F.lit(False)))
    nodes = vectors.filter("usable and vec_id is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    nodes = stored(nodes, "vectors")
    signs, tables = table_sizes(nodes.count(), threshold)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(PLANES_KEPT)
        def planes(d: int) -> np.ndarray:
            return np.random.default_rng(d).standard_normal((d, signs * tables))  # the same in every task

        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int32)
            values, sizes = batch["embedding"].flatten().to_numpy(), np.diff(batch["embedding"].offsets.to_numpy())
            ends = np.cumsum(sizes)
            for d in np.unique(sizes):
                rows = np.flatnonzero(sizes == d)
                x = values[(ends[rows] - d)[:, None] + np.arange(d)].astype(np.float64)
                x = np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])
                bits = (x @ planes(int(d)) > 0).reshape(len(rows), tables, signs)
                codes[rows] = bits @ (1 << np.arange(signs))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * tables, pa.int32()), pa.array(codes.ravel()))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "codes"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    hashed = stored(nodes.mapInArrow(hashes, f"{kinds}, codes array<int>"), "hashes")

    places = hashed.select("node", "label", F.size("embedding").alias("d"), F.posexplode("codes").alias("tab", "code"))
    groups = places.groupBy("label", "d", "tab", "code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = groups.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    mine = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    entries = places.join(groups, ["label", "d", "tab", "code"]).withColumn("mine", mine)
    entries = entries.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    block = F.xxhash64("label", "d", "tab", "code", F.least("mine", "other"), F.greatest("mine", "other"))
    entries = entries.select("node", "tab", "mine", F.col("mine").eqNullSafe(F.col("other")).alias("inner"), block.alias("grp"))
    entries = entries.join(hashed.select("node", "embedding", "codes", "weight"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            if rows.num_rows < 2:
                continue
            n, tab = rows.num_rows, rows["tab"][0].as_py()
            x = rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(n, -1)
            x = np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])  # squares of very large or small numbers would leave the range
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if not rows["inner"][0].as_py():
                mine = rows["mine"].to_numpy()
                linked &= mine[:, None] != mine[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            codes = rows["codes"].flatten().to_numpy().reshape(n, -1)[:, :tab]
            new = np.ones(len(a), bool)
            for t in range(tab):
                new &= codes[a, t] != codes[b, t]
            counts = np.bincount(a[new], rows["weight"].to_numpy()[b[new]], n).astype(np.int64)
            node = rows["node"].to_numpy()
            some = np.unique(a)
            yield pa.record_batch([pa.array(node[some]), pa.array(counts[some]), pa.array(node[_least_linked(linked)[some]])], ["node", "n", "least"])

    dealt = entries.repartition("grp").sortWithinPartitions("grp")
    links = stored(dealt.mapInArrow(compare, "node long, n long, least long"), "links")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")), shared_folder(spark, "components"))
    placed = nodes.join(counts, "node", "left").join(parts, "node", "left")
    placed = placed.select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("part"), F.lit(True).alias("usable"))
    joined = vectors.join(placed, ["label", "embedding", "usable"], "left")
    component = F.coalesce("part", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
