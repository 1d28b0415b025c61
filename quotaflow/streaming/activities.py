"""Streaming staging of the activity log.

Raw activity rows are read as a stream of Parquet files. Of each activity id
the best row counts under the staging survivor rule (earliest date, undated
last, then smallest deal id, then smallest type). Nothing is dropped for
lateness: the rule needs no watermark, and an earlier-dated copy arriving late
simply wins. A stream that keeps ``stage_activities`` holds the best row per id
as the state of a streaming aggregation. The other outputs find earlier copies
in the stored log, so a stream with these alone keeps no second copy of it as
state. Progress lives in the query's checkpoint, so a stopped query resumes
where it left off.

Each micro-batch is applied with ``foreachBatch`` to stored tables, each
update tagged with the batch id so a replayed batch changes nothing:

* ``stage_activities``: the batch's surviving rows are appended to a log as
  one committed part, so a batch writes only its own rows. The staged table
  is the survivor per id over the log (read_staged_activities); the rule is a
  minimum, so a part that repeats or arrives out of order changes nothing;
* ``superseded_activities``: of each id that the log held before the batch, the
  copy that no longer counts since, so that the log less these rows is the
  staged table without comparing all copies again;
* ``activity_rollup``: per-deal counts recomputed for the deals the batch
  touched (including deals that lost an activity to a superseding copy) and
  appended to a log, in which a deal's newest row counts (read_summary);
* ``daily_activity_counts``: the same for the (day, type) keys touched;
* ``activity_facts``: the surviving rows joined to deal attributes, appended
  to a second log and read the same way (read_activity_facts);
* ``silent_spells``: the times without activity of the deals the batch touched,
  appended to a third log, in which a deal's newest rows replace its older ones
  (read_stale_deal_alerts).

Touched keys are stored first. Spark then knows their number, and sends few of
them to the log instead of dealing the whole log out by key.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.operators import analytics, core
from quotaflow.operators.staging import type_activities
from quotaflow.schemas import ACTIVITY_FACTS, ACTIVITY_ROLLUP, RAW_SCHEMAS, STAGED_ACTIVITIES, struct
from quotaflow.schemas import D, L, S
from quotaflow.sources.marts import MartStore

DAILY_COUNTS = struct(("activity_date", D), ("activity_type", S), ("activities", L), ("deals", L))

# The state holds a row per activity id and grows with the log: RocksDB keeps it
# on disk, within a fixed share of memory, and saves only what a batch changes.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
}

STREAM_OUTPUTS = ("stage_activities", "activity_rollup", "daily_activity_counts", "activity_facts", "silent_spells")
# Append-only logs of surviving activity rows and of their facts, one part
# per micro-batch.
ACTIVITY_LOG = "stage_activities_log"
FACTS_LOG = "activity_facts_log"
SPELLS_LOG = "silent_spells_log"
# Log rows that lost to another copy of their id, one part per part of the log.
SUPERSEDED_LOG = "superseded_activities_log"
ACTIVITY_VALUES = ["opportunity_id", "activity_type", "activity_date"]


def _rollup_of_counted(counted: DataFrame) -> DataFrame:
    return core.activity_rollup(counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("activities").cast("int")))))


# Summaries kept as logs of changed rows: schema, keys, and how to compute them
# from activities counted by ACTIVITY_VALUES.
SUMMARIES = {
    "activity_rollup": (ACTIVITY_ROLLUP, ["opportunity_id"], _rollup_of_counted),
    "daily_activity_counts": (DAILY_COUNTS, ["activity_date", "activity_type"], analytics.daily_counts_of_deals),
}
SPELLS = struct(("opportunity_id", S), ("last_touch", D), ("resumed_on", D), ("written_at", L))
FACT_ATTRIBUTES = [c for c in ACTIVITY_FACTS.fieldNames() if c not in STAGED_ACTIVITIES.fieldNames()]


def _survivor_key(carried: Sequence[str] = ()) -> Column:
    """A struct whose field order encodes the survivor rule (NULLs last)."""
    return F.struct(
        F.col("activity_date").isNull().alias("a"), F.col("activity_date").alias("activity_date"),
        F.col("opportunity_id").isNull().alias("b"), F.col("opportunity_id").alias("opportunity_id"),
        F.col("activity_type").isNull().alias("c"), F.col("activity_type").alias("activity_type"),
        *[F.col(c).alias(c) for c in carried],
    )


def survivor_rows(typed: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Best row per activity id as one aggregation: the minimum of the survivor
    key. ``carried`` columns come along from the winning row; they must be
    functions of the deal (such as its attributes), so rows that tie under the
    rule agree on them. Works on batch and streaming DataFrames alike."""
    return typed.groupBy("activity_id").agg(F.min(_survivor_key(carried)).alias("_best")).select(
        "activity_id", "_best.opportunity_id", "_best.activity_type", "_best.activity_date",
        *[f"_best.{c}" for c in carried],
    )


def _by_id(log: DataFrame) -> DataFrame:
    """Rows dealt out by id. Few ids come again, so comparing copies before
    that would only sort all rows one more time."""
    return log.repartition("activity_id")


def read_staged_activities(store: MartStore) -> DataFrame:
    """The staged activities kept by the stream: the survivor per id over
    every committed part of the log."""
    return survivor_rows(_by_id(store.read_parts(ACTIVITY_LOG, STAGED_ACTIVITIES)))


def read_activity_facts(store: MartStore) -> DataFrame:
    """The activity fact kept by the stream: per id, the fact of its survivor
    over every committed part of the fact log."""
    facts = store.read_parts(FACTS_LOG, ACTIVITY_FACTS)
    return survivor_rows(_by_id(facts), FACT_ATTRIBUTES).select(*ACTIVITY_FACTS.fieldNames())


def read_summary(store: MartStore, name: str) -> DataFrame:
    """``activity_rollup`` or ``daily_activity_counts`` as kept by the stream:
    the newest row of each key. A key whose newest batch left it without
    activities has no row."""
    schema, keys, _ = SUMMARIES[name]
    values = [c for c in schema.fieldNames() if c not in keys]
    filled = F.col(values[0]).isNotNull()
    rows = store.read_parts(f"{name}_log", struct(*[(f.name, f.dataType) for f in schema], ("written_at", L)))
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("written_at", filled)).alias("_newest"))
    return newest.select(*keys, "_newest.*").filter(filled).select(*schema.fieldNames())


def read_stale_deal_alerts(store: MartStore, deals: DataFrame) -> DataFrame:
    """Alerts that hold after the activities read so far: deals on which nothing
    happened for 30 days and that were still open then. An alert is due once
    any activity is as late as its day, and gone once a late one fills the time."""
    spells = store.read_parts(SPELLS_LOG, SPELLS)
    newest = F.max("written_at").over(Window.partitionBy("opportunity_id"))
    spells = spells.withColumn("newest", newest).filter("written_at = newest and last_touch is not null")
    _supersede(store)  # parts that came in without alerts
    latest = _count_staged(_signed_log(store), ["activity_date"]).agg(F.max("activity_date")).scalar()
    return analytics.stale_deal_alerts(spells, deals).filter(F.col("alert_date") <= latest)


def _supersede(store: MartStore) -> None:
    """Compare each part of the log that wasn't yet with those that were, and
    store the row of each common id that loses to the other."""
    parts = store.parts(ACTIVITY_LOG)
    compared = [tag for tag in parts if tag in store.parts(SUPERSEDED_LOG)]
    read = store.spark.read.schema(STAGED_ACTIVITIES).parquet
    for tag in [tag for tag in parts if tag not in compared]:
        lost = read(parts[tag]).filter(F.lit(False))
        if compared:
            known = read(*[parts[t] for t in compared]).select("activity_id", _survivor_key().alias("_known"))
            new = read(parts[tag]).select(F.col("activity_id").alias("_id"), _survivor_key().alias("_new"))
            pairs = known.join(new, known.activity_id.eqNullSafe(new._id)).groupBy("activity_id")
            lost = pairs.agg(F.greatest(F.min("_known"), F.min("_new")).alias("_lost")).select("activity_id", "_lost.*")
        store.append(SUPERSEDED_LOG, lost.select(*STAGED_ACTIVITIES.fieldNames()), tag)
        compared.append(tag)


def _signed_log(store: MartStore) -> DataFrame:
    """Rows of the log with ``_n`` 1, and those that were superseded with -1."""
    log, lost = (store.read_parts(name, STAGED_ACTIVITIES).select(*ACTIVITY_VALUES, F.lit(n).alias("_n")) for name, n in ((ACTIVITY_LOG, 1), (SUPERSEDED_LOG, -1)))
    return log.unionByName(lost)


def _count_staged(signed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Staged ``activities`` per ``by``, where there are any."""
    return signed.groupBy(*by).agg(F.sum("_n").alias("activities")).filter("activities > 0")


def _activities_of(store: MartStore, touched: DataFrame, keys: Sequence[str], by: Sequence[str] = ACTIVITY_VALUES) -> DataFrame:
    """Staged activities whose ``keys`` are in ``touched``, or partly NULL, counted per ``by``."""
    marked = _signed_log(store).join(touched.withColumn("_touched", F.lit(True)), list(keys), "left")
    wanted = F.col("_touched").isNotNull()
    for key in keys:
        wanted = wanted | F.col(key).isNull()
    return _count_staged(marked.filter(wanted), by)


class ActivityStreamSink:
    """foreachBatch handler applying each micro-batch of surviving rows to the
    stored activity tables."""

    def __init__(self, store: MartStore, outputs: Sequence[str] = STREAM_OUTPUTS, deals: DataFrame | None = None):
        unknown = set(outputs) - set(STREAM_OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        if "activity_facts" in outputs and deals is None:
            raise ValueError("activity_facts needs the enriched deals")
        self.store = store
        self.outputs = list(outputs)
        self.deals = deals

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint counts its batches from 0 again, so the stream's own id is part of the tag.
        stream = self.store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        tag = f"{stream}-{batch_id:012d}"
        store = self.store
        if tag in store.parts(ACTIVITY_LOG):  # a replay: read it all the same, so that Spark can commit its state
            batch.write.format("noop").mode("overwrite").save()
        path = store.append(ACTIVITY_LOG, batch.select(*STAGED_ACTIVITIES.fieldNames()), tag)
        batch = store.spark.read.schema(STAGED_ACTIVITIES).parquet(path)
        if set(self.outputs) & {*SUMMARIES, "silent_spells"}:
            _supersede(store)
        for name, (schema, keys, summary) in SUMMARIES.items():
            if name in self.outputs:
                touched = self._touched(batch, name, keys, tag)
                fresh = summary(_activities_of(store, touched, keys)).select(*schema.fieldNames())
                rows = fresh.unionByName(touched, allowMissingColumns=True)  # a key left without activities has only the empty row
                store.append(f"{name}_log", rows.withColumn("written_at", F.lit(time.time_ns())), tag)
        if "activity_facts" in self.outputs:
            store.append(FACTS_LOG, core.activity_facts(batch, self.deals).select(*ACTIVITY_FACTS.fieldNames()), tag)
        if "silent_spells" in self.outputs:
            deals = self._touched(batch.filter("opportunity_id is not null"), "silent_spells", ["opportunity_id"], tag)
            spells = analytics.silent_spells(_activities_of(store, deals, ["opportunity_id"], ["opportunity_id", "activity_date"]))
            rows = deals.join(spells, "opportunity_id", "left").withColumn("written_at", F.lit(time.time_ns()))  # a deal left without activity too
            store.append(SPELLS_LOG, rows.select(*SPELLS.fieldNames()), tag)

    def _touched(self, batch: DataFrame, name: str, keys: Sequence[str], tag: str) -> DataFrame:
        """Keys of the batch's rows and of those they superseded, as stored."""
        lost = self.store.spark.read.schema(STAGED_ACTIVITIES).parquet(self.store.parts(SUPERSEDED_LOG)[tag])
        touched = batch.select(*keys).unionByName(lost.select(*keys)).distinct()
        return self.store.spark.read.schema(touched.schema).parquet(self.store.append(f"{name}_touched", touched, tag))


def _keeps_state(spark: SparkSession, checkpoint_dir: str, outputs: Sequence[str]) -> bool:
    """Whether the stream holds the best row per id as state. A stream that has
    begun goes on as it is, since Spark can't add or drop its state later."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(folder.suffix("/offsets")):
        return files.exists(folder.suffix("/state"))
    return "stage_activities" in outputs


def run_activity_stream(
    spark: SparkSession,
    source_dir: str,
    store: MartStore,
    checkpoint_dir: str,
    outputs: Sequence[str] = STREAM_OUTPUTS,
    deals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every raw activity file now present under ``source_dir`` and
    stop; rerunning later resumes from ``checkpoint_dir`` and picks up only
    new files.

    All new files make one micro-batch, which Spark spreads over its tasks.
    ``max_files_per_trigger`` makes smaller ones: each of them looks up the
    stored log again, so many small ones over a long backlog take longer."""
    reader = spark.readStream.schema(RAW_SCHEMAS["activities"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows, sink = type_activities(reader.parquet(source_dir)), ActivityStreamSink(store, outputs, deals)
    stateful = _keeps_state(spark, checkpoint_dir, outputs)
    writer = (
        (survivor_rows(rows) if stateful else rows).writeStream.outputMode("update")
        .foreachBatch(sink if stateful else lambda batch, batch_id: sink(survivor_rows(_by_id(batch)), batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    # A query keeps the settings it starts with, so the session gets its own back at once.
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        query = writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
