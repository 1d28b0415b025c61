"""A build that sets faulty raw rows aside instead of stopping at them."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow import DEFAULT_QUARTER
from quotaflow.functions.dates import iso_date_or_null
from quotaflow.functions.numbers import number_or_null
from quotaflow.operators.checks import ACCEPTED_OPPORTUNITY_TYPE, ACCEPTED_STATUS
from quotaflow.plans.build import BuildResult, refresh_marts
from quotaflow.sources.marts import MartStore
from quotaflow.sources.raw import RawTables

#: Columns that name a row of each table in the report.
ROW_KEYS = {
    "targets": ["salesperson_id", "account_office", "target_quarter"],
    "opportunities": ["opportunity_id"],
    "activities": ["activity_id"],
}


def _with_reasons(rows: DataFrame, faults: dict[str, Column]) -> DataFrame:
    """``rows`` with ``reasons``, the names of the faults that hold."""
    return rows.withColumn("reasons", F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()])))


def _with_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``is_known``, whether their ``key`` is in ``known``."""
    keys = known.select(F.col(key).alias("known_key")).distinct()
    return rows.join(keys, rows[key] == keys.known_key, "left").withColumn("is_known", F.col("known_key").isNotNull()).drop("known_key")


def build_with_quarantine(raw: RawTables, store: MartStore, quarter: str = DEFAULT_QUARTER) -> tuple[BuildResult, DataFrame]:
    """Build all marts from the rows without a fault; return the build's result
    and how many rows have which fault: ``relation``, ``row_key``, ``reason``, ``rows``.

    Faults are: ``bad_value``, text that is no number or date; ``missing_arr``;
    ``bad_domain``, an unlisted deal status or type; ``unknown_rep``; and
    ``unknown_deal``, an activity whose deal is missing or set aside. Faulty
    rows are stored as ``quarantined_<table>`` with all their reasons.
    """
    run_id = uuid.uuid4().hex
    spark = raw.accounts.sparkSession

    def split(name: str, rows: DataFrame, faults: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
        """The rows without a fault, and the stored others."""
        path = f"{store.scratch_path(run_id)}/marked_{name}"
        columns = getattr(raw, name).columns
        _with_reasons(rows, faults).select(*columns, "reasons").write.parquet(path)
        marked = spark.read.parquet(path)
        store.write(f"quarantined_{name}", marked.filter("size(reasons) > 0"))
        return marked.filter("size(reasons) = 0").select(*columns), store.read(f"quarantined_{name}", marked.schema)

    def no_value(column: str, parsed: Column) -> Column:
        return F.col(column).isNotNull() & parsed.isNull()

    unlisted = ~F.col("status").isin(*ACCEPTED_STATUS) | ~F.col("type").isin(*ACCEPTED_OPPORTUNITY_TYPE)
    try:
        targets, bad_targets = split("targets", _with_known(raw.targets, raw.salespeople, "salesperson_id"), {
            "bad_value": no_value("quarter_target", number_or_null("quarter_target")), "unknown_rep": ~F.col("is_known"),
        })
        deals, bad_deals = split("opportunities", _with_known(raw.opportunities, raw.salespeople, "salesperson_id"), {
            "bad_value": no_value("arr", number_or_null("arr")), "missing_arr": F.col("arr").isNull(),
            "bad_domain": unlisted, "unknown_rep": ~F.col("is_known"),
        })
        activities, bad_activities = split("activities", _with_known(raw.activities, deals, "opportunity_id"), {
            "bad_value": no_value("activity_date", iso_date_or_null("activity_date")), "unknown_deal": ~F.col("is_known"),
        })
        result = refresh_marts(replace(raw, targets=targets, opportunities=deals, activities=activities), store, quarter)
    finally:
        store.drop_scratch(run_id)

    named = {"targets": bad_targets, "opportunities": bad_deals, "activities": bad_activities}
    faults = [rows.select(F.lit(name).alias("relation"), F.concat_ws(",", *ROW_KEYS[name]).alias("row_key"), F.explode("reasons").alias("reason")) for name, rows in named.items()]
    return result, reduce(DataFrame.union, faults).groupBy("relation", "row_key", "reason").agg(F.count(F.lit(1)).alias("rows"))
