"""Small raw tables built in the tests. Every raw column is text; columns a
test does not mention are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.plans.relations import SalesModel
from quotaflow.schemas import RAW_COLUMNS, RAW_SCHEMAS
from quotaflow.sources.raw import RawTables


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS[table])


def model(spark: SparkSession, **tables: list[dict]) -> SalesModel:
    raw = {t: raw_table(spark, t, tables.get(t, [])) for t in RAW_COLUMNS}
    return SalesModel(RawTables(**raw))


def one(df: DataFrame) -> dict:
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()
