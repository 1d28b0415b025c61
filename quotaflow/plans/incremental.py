"""Incremental maintenance of stored tables from new batches of raw rows.

Each merge writes one new version of the stored table, tagged with the batch
id, so delivering the same batch twice changes nothing. Only the keys a batch
touches are recomputed; the rest of the table is carried over unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow import DEFAULT_QUARTER
from quotaflow.operators import attainment, core
from quotaflow.operators.staging import stage_accounts, stage_opportunities, stage_salespeople, stage_targets, type_activities
from quotaflow.schemas import (
    ACCOUNT_DIMENSION, ACTIVITY_FACTS, MART_SCHEMAS, OPPORTUNITY_FACTS, SALESPERSON_DIMENSION, STAGED_ACTIVITIES,
    STAGED_OPPORTUNITIES, STAGED_TARGETS,
)
from quotaflow.sources.marts import MartStore
from quotaflow.streaming.activities import survivor_rows


@dataclass(frozen=True)
class ActivityMerge:
    """Outcome of merging one activity batch: ``delivered`` are its raw rows;
    ``replaced`` are the rows that their ids had before the merge (read from
    the previous version)."""

    delivered: DataFrame
    replaced: DataFrame

    def deal_ids(self) -> DataFrame:
        """Deals whose activities the merge may have changed: the deals of the
        delivered rows and of the rows they replaced, since an earlier-dated
        copy of an activity can move it from one deal to another."""
        return (
            self.delivered.select("opportunity_id").unionByName(self.replaced.select("opportunity_id"))
            .filter(F.col("opportunity_id").isNotNull()).distinct()
        )


def merge_activity_batch(store: MartStore, raw_batch: DataFrame, batch_id: str,
                         name: str = "stage_activities") -> ActivityMerge:
    """Merge raw activity rows into the stored staged activities, keeping the
    earliest row per id. The survivor rule is a minimum, so the result does
    not depend on the order in which batches arrive."""
    rows = type_activities(raw_batch)
    current = store.read_before(name, STAGED_ACTIVITIES, batch_id)  # also when a stopped merge is run again
    if current is not None:
        replaced = current.join(raw_batch.select("activity_id"), "activity_id", "left_semi")
        rows = rows.unionByName(replaced)
    else:
        replaced = store.spark.createDataFrame([], STAGED_ACTIVITIES)
    # Dealt out by id first, all copies are compared in one pass.
    store.upsert(name, STAGED_ACTIVITIES, survivor_rows(rows.repartition("activity_id")), ["activity_id"], tag=batch_id)
    return ActivityMerge(delivered=raw_batch, replaced=replaced)


def upsert_deal_extract(store: MartStore, raw_extract: DataFrame, extract_id: str,
                        name: str = "stage_opportunities") -> DataFrame:
    """Type a deal extract and upsert it by opportunity id: new ids are
    inserted, existing ones replaced, absent ones kept. Within one extract
    the last row of an id in delivered order wins: by file name, then by place
    in the file. Returns the upserted rows."""
    place = F.struct(F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id())
    ordered = raw_extract.withColumn("_row", place)
    last = ordered.withColumn(
        "_last", F.row_number().over(Window.partitionBy("opportunity_id").orderBy(F.desc("_row")))
    ).filter(F.col("_last") == 1).drop("_last", "_row")
    typed = stage_opportunities(last)
    store.upsert(name, STAGED_OPPORTUNITIES, typed, ["opportunity_id"], tag=extract_id)
    return typed


def refresh_deal_facts(
    store: MartStore,
    accounts: DataFrame,
    reps: DataFrame,
    changed: DataFrame,
    refresh_id: str,
    deals_name: str = "stage_opportunities",
    activities_name: str = "stage_activities",
    facts_name: str = "opportunity_facts",
) -> None:
    """Recompute the stored deal fact for the deals in ``changed`` (a
    frame with ``opportunity_id``: deals upserted or whose activities
    changed) from the stored staged tables, and carry every other deal over.
    The result equals a full rebuild over everything delivered so far."""
    ids = changed.select("opportunity_id").distinct()
    deals = store.read(deals_name, STAGED_OPPORTUNITIES).join(ids, "opportunity_id", "left_semi")
    acts = store.read(activities_name, STAGED_ACTIVITIES).join(ids, "opportunity_id", "left_semi")
    fresh = core.opportunity_facts(core.enrich_opportunities(deals, accounts, reps), core.activity_rollup(acts))
    store.upsert(facts_name, OPPORTUNITY_FACTS, fresh, ["opportunity_id"], tag=refresh_id, remove=ids, partition_by=("closed_quarter",))


@dataclass(frozen=True)
class Delivery:
    """New or changed raw rows of any extracts; None where there are none."""

    accounts: DataFrame | None = None
    salespeople: DataFrame | None = None
    targets: DataFrame | None = None
    opportunities: DataFrame | None = None
    activities: DataFrame | None = None


#: Tables that deliveries are merged into. The dimensions are marts too.
DELIVERED = {
    "account_dimension": ACCOUNT_DIMENSION,
    "salesperson_dimension": SALESPERSON_DIMENSION,
    "stage_targets": STAGED_TARGETS,
    "stage_opportunities": STAGED_OPPORTUNITIES,
    "stage_activities": STAGED_ACTIVITIES,
    "opportunity_facts": OPPORTUNITY_FACTS,
    "activity_facts": ACTIVITY_FACTS,
}


def apply_delivery(store: MartStore, delivery: Delivery, delivery_id: str, quarter: str = DEFAULT_QUARTER) -> None:
    """Bring all stored marts up to date after one delivery.

    An account, rep or deal replaces the stored one with its id, and a target
    the one with its rep, office and quarter; activities are merged. Facts are
    computed anew for the deals this touches: delivered ones, those of changed
    accounts and reps, and those that gained or lost an activity. Attainment
    and office performance are then derived from the stored deal fact.

    Each table's new version carries ``delivery_id``, so a delivery that comes
    again changes nothing, and one that was stopped goes on where it stood.
    """
    if store.has_tag("office_performance", delivery_id):
        return
    for name, schema in DELIVERED.items():
        if not store.exists(name):
            store.write(name, store.spark.createDataFrame([], schema), tag="empty")

    touched = []
    if delivery.accounts is not None:
        rows = core.account_dimension(stage_accounts(delivery.accounts))
        store.upsert("account_dimension", ACCOUNT_DIMENSION, rows, ["account_id"], delivery_id)
        touched.append(("account_id", rows))
    if delivery.salespeople is not None:
        rows = core.salesperson_dimension(stage_salespeople(delivery.salespeople))
        store.upsert("salesperson_dimension", SALESPERSON_DIMENSION, rows, ["salesperson_id"], delivery_id)
        touched.append(("salesperson_id", rows))
    if delivery.targets is not None:
        store.upsert("stage_targets", STAGED_TARGETS, stage_targets(delivery.targets), attainment.TARGET_KEYS, delivery_id)
    changed = []
    if delivery.opportunities is not None:
        upsert_deal_extract(store, delivery.opportunities, delivery_id)
        changed.append(delivery.opportunities)
    deals = store.read("stage_opportunities", STAGED_OPPORTUNITIES)
    changed += [deals.join(rows.select(key), key, "left_semi") for key, rows in touched]
    if delivery.activities is not None:
        changed.append(merge_activity_batch(store, delivery.activities, delivery_id).deal_ids())
    if changed:
        _refresh_facts(store, changed_deals(store, changed, delivery_id), delivery_id)

    facts = store.read("opportunity_facts", OPPORTUNITY_FACTS)
    if not store.has_tag("target_attainment", delivery_id):
        targets = store.read("stage_targets", STAGED_TARGETS)
        store.write("target_attainment", attainment.target_attainment(targets, facts), tag=delivery_id)
    attained = store.read("target_attainment", MART_SCHEMAS["target_attainment"])
    store.write("office_performance", attainment.office_performance(attained, facts, quarter), tag=delivery_id)


def changed_deals(store: MartStore, changed: list[DataFrame], batch_id: str) -> DataFrame:
    """The distinct deal ids of all frames in ``changed``, stored under
    ``batch_id``, so that refreshing several facts finds them only once."""
    names = [f"changed_deals_{i}" for i in range(len(changed))]
    for name, ids in zip(names, changed):
        if not store.has_tag(name, batch_id):
            store.write(name, ids.select("opportunity_id").filter("opportunity_id is not null").distinct(), tag=batch_id)
    paths = [store.current_path(name) for name in names]
    return store.spark.read.schema("opportunity_id string").parquet(*paths).distinct()


def _refresh_facts(store: MartStore, ids: DataFrame, delivery_id: str) -> None:
    """Compute both facts anew for the deals in ``ids``, and those of
    activities without a deal, which no deal leads to."""
    accounts = store.read("account_dimension", ACCOUNT_DIMENSION)
    reps = store.read("salesperson_dimension", SALESPERSON_DIMENSION)
    refresh_deal_facts(store, accounts, reps, ids, delivery_id)
    deals = store.read("stage_opportunities", STAGED_OPPORTUNITIES).join(ids, "opportunity_id", "left_semi")
    marked = store.read("stage_activities", STAGED_ACTIVITIES).join(ids.withColumn("_changed", F.lit(True)), "opportunity_id", "left")
    activities = marked.filter("_changed or opportunity_id is null").select(*STAGED_ACTIVITIES.fieldNames())
    fresh = core.activity_facts(activities, core.enrich_opportunities(deals, accounts, reps))
    store.upsert("activity_facts", ACTIVITY_FACTS, fresh, ["activity_id"], delivery_id)
