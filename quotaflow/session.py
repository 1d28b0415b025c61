"""Recommended session settings for running the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are cut to about this size after each stage; the
    # largest shuffles (the activity log by id, deals by id) then run in
    # tasks that fit an executor's memory without spilling much.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # The streaming de-duplication keeps one state row per activity id with no
    # lateness cut-off, so its state grows with the log: keep it in RocksDB
    # (on local disk, checkpointed as changelogs) rather than executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Else merges of unpersisted batches can fail where a union's inputs have different partition counts.
    "spark.sql.unionOutputPartitioning": "false",
}

# Bytes of shuffled data per initial shuffle partition when sizing a session
# for an input volume (the advisory size above); adaptive execution merges
# partitions that end up smaller.
SHUFFLE_BYTES_PER_PARTITION = 256 * 1024 * 1024


def initial_shuffle_partitions(input_bytes: int, parallelism: int) -> int:
    """Initial shuffle partition count for ``input_bytes`` of raw extracts:
    about SHUFFLE_BYTES_PER_PARTITION per partition of the largest shuffle,
    and at least three waves of tasks over
    ``parallelism`` cores so a slow or lost task is a small share of a
    stage."""
    by_size = -(-input_bytes // SHUFFLE_BYTES_PER_PARTITION)
    return max(by_size, 3 * parallelism, 1)


def build_session(
    app_name: str = "quotaflow", master: str | None = None, input_bytes: int | None = None,
    parallelism: int | None = None, **conf: str,
) -> SparkSession:
    """A session with adaptive execution (runtime join choice, partition
    coalescing and skew splitting), UTC dates and ANSI casts.

    With ``input_bytes`` and ``parallelism`` (total executor cores), the
    initial shuffle partition count is sized for that volume; adaptive
    execution then coalesces it stage by stage."""
    settings = dict(RECOMMENDED_CONF)
    if input_bytes is not None and parallelism is not None:
        n = str(initial_shuffle_partitions(input_bytes, parallelism))
        settings["spark.sql.shuffle.partitions"] = n
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = n
    settings.update(conf)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
