"""Connected components of large graphs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where the
    component is the smallest node reachable.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest neighbour. Paths shorten by half or more, so the number of rounds
    grows with the logarithm of the longest one. Null ends and loops are
    ignored. Each round's links are written to ``work_dir``, a folder that all
    executors share.
    """
    known = edges.filter("a is not null and b is not null and a != b")
    links = known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        path = f"{work_dir.rstrip('/')}/links-{uuid.uuid4().hex}"
        links.write.parquet(path)
        links = edges.sparkSession.read.schema(links.schema).parquet(path)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = now
        links = _link_smaller(_link_larger(links))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
