"""Expose relations to SQL by name without storing them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_views(spark: SparkSession, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Register each relation as a temporary view under its name and return a
    summary, computed through SQL over the views, of each view's row count."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    union = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, {len(df.columns)} AS column_count, count(*) AS row_count FROM {name}"
        for name, df in relations.items()
    )
    return spark.sql(union)
