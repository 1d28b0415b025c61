"""Stored marts with all-or-nothing replacement.

Each write goes to a fresh version folder. Only after Spark has committed every
file is a small marker written under ``_committed/``; readers resolve a mart to
its newest committed version. A reader therefore sees either the previous
complete version or the new complete one, never a partly written folder, and a
build stopped part-way leaves every mart readable. Older versions are kept so a
bad build can be rolled back; pruning them is left to a retention job.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def default_work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit location")
    return root.rstrip("/")


class MartStore:
    """A folder of versioned marts, readable with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _marker_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_committed"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a mart, oldest first."""
        p, fs = self._fs(self._marker_dir(name))
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def current_path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"mart {name!r} has no committed version under {self.root}")
        return f"{self.root}/{name}/{versions[-1]}"

    def read_before(self, name: str, schema: T.StructType, tag: str) -> DataFrame | None:
        """The newest committed version older than the one carrying ``tag``
        (the current version when no version carries it); None if there is
        none."""
        versions = self.versions(name)
        tagged = [i for i, v in enumerate(versions) if self._tag(v) == tag]
        cut = tagged[0] if tagged else len(versions)
        if cut == 0:
            return None
        path = f"{self.root}/{name}/{versions[cut - 1]}"
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    @staticmethod
    def _tag(version: str) -> str:
        """The whole tag of a version named ``v<time>-<tag>``."""
        return version.split("-", 1)[1]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a committed version of ``name`` carries ``tag``."""
        return any(self._tag(v) == tag for v in self.versions(name))

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), tag: str | None = None) -> str:
        """Store ``df`` as the new version of mart ``name`` and return its path.

        ``tag`` names the change this version applies (such as a micro-batch
        id), so that a replayed change can be recognised and skipped.
        """
        return self._write_version(name, df, partition_by, tag)

    def _write_version(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...], tag: str | None, others: Callable[[DataFrame], DataFrame] | None = None
    ) -> str:
        """Write ``df`` as one version, and after it what ``others`` makes of
        the written rows. Readers see it only once all is complete."""
        version = f"v{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        schema = df.schema
        for i in range(2 if others else 1):
            if i:
                df = others(self.spark.read.schema(schema).parquet(path))
            if partition_by:
                # Rows of a folder come together, small folders share a task, and a
                # large one (the open deals' NULL close quarter) is split by size.
                df = df.hint("rebalance", *partition_by)
            writer = df.write.mode("append" if i else "errorifexists").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        marker, fs = self._fs(f"{self._marker_dir(name)}/{version}")
        fs.create(marker, False).close()
        return path

    def upsert(
        self,
        name: str,
        schema: T.StructType,
        updates: DataFrame,
        keys: list[str],
        tag: str | None = None,
        remove: DataFrame | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> bool:
        """Replace the rows of ``name`` whose keys appear in ``updates`` or
        ``remove`` (NULL keys compare equal) and add ``updates``, as one new
        version. A change whose ``tag`` is already committed is skipped, so
        replaying it changes nothing. Returns whether a version was written."""
        if tag is not None and self.has_tag(name, tag):
            return False
        before = self.read(name, schema) if self.exists(name) else None

        def kept(written: DataFrame) -> DataFrame:
            gone = written.select(*keys)
            if remove is not None:
                gone = gone.unionByName(remove.select(*keys))
            gone = gone.select(*[F.col(k).alias(f"_gone_{k}") for k in keys]).distinct()
            same = [before[k].eqNullSafe(gone[f"_gone_{k}"]) for k in keys]
            return before.join(gone, reduce(and_, same), "left_anti")

        self._write_version(name, updates.select(*schema.fieldNames()), partition_by, tag, kept if before is not None else None)
        return True

    def parts(self, name: str, without: str | None = None) -> dict[str, str]:
        """Committed parts of the append-only table ``name`` by tag, in tag
        order, except the one tagged ``without``."""
        out: dict[str, str] = {}
        for v in self.versions(name):
            tag = v.split("~", 1)[0]
            if tag != without and tag not in out:
                out[tag] = f"{self.root}/{name}/{v}"
        return out

    def append(self, name: str, df: DataFrame, tag: str) -> str:
        """Add ``df`` to the append-only table ``name`` as one committed part
        named by ``tag`` and return the part's path. When a part with that tag
        is already committed, nothing is written and its path is returned, so
        a replayed change adds nothing."""
        done = self.parts(name).get(tag)
        if done is not None:
            return done
        part = f"{tag}~{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{part}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        marker, fs = self._fs(f"{self._marker_dir(name)}/{part}")
        fs.create(marker, False).close()
        return path

    def read_parts(self, name: str, schema: T.StructType, without: str | None = None) -> DataFrame:
        """All committed parts of an append-only table (except the one tagged
        ``without``) as one DataFrame; none reads as an empty table."""
        paths = list(self.parts(name, without).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def scratch_path(self, run_id: str) -> str:
        """Folder for the intermediate relations of one run."""
        return f"{self.root}/_work/{run_id}"

    def drop_scratch(self, run_id: str) -> None:
        """Remove the intermediates this run wrote under ``_work/<run_id>``."""
        p, fs = self._fs(f"{self.root}/_work/{run_id}")
        if fs.exists(p):
            fs.delete(p, True)

    def read(self, name: str, schema: T.StructType, version: str | None = None) -> DataFrame:
        """Read the current version, or the one named, with the declared
        schema and column order. A mart holding no rows reads as an empty
        table; a missing mart or version is an error."""
        if version is not None and version not in self.versions(name):
            raise FileNotFoundError(f"mart {name!r} has no committed version {version!r} under {self.root}")
        path = self.current_path(name) if version is None else f"{self.root}/{name}/{version}"
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*schema.fieldNames())
