"""Reusable cleaning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import parse_mixed_date


def keep_earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the whole first row for each key under ``order_by``.

    ``order_by`` must break every tie between rows that differ, so the survivor
    never depends on how the input is partitioned. Catalyst turns the
    ``row_number() = 1`` filter into a per-partition group limit before the
    shuffle, so repeated keys are thinned out map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def normalize_dates(df: DataFrame, columns: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Parse mixed-format date text columns, keeping the raw text beside them.

    ``columns`` maps each raw text column to the name of its parsed date; the
    raw column is kept under its own name. ``keep`` lists other columns to
    carry through (such as the key).
    """
    out = [F.col(c) for c in keep]
    for raw, parsed in columns.items():
        out += [F.col(raw), parse_mixed_date(raw).alias(parsed)]
    return df.select(*out)
