"""Raw CRM extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.schemas import RAW_COLUMNS


def select_declared(df: DataFrame, table: str) -> DataFrame:
    """Bind a raw table's columns by name, in declared order, all as text.

    Extra columns are dropped; a missing declared column is an error.
    """
    declared = RAW_COLUMNS[table]
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"extract {table!r} lacks required columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in declared])


def read_raw_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` and bind its declared columns."""
    return select_declared(spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet"), table)


@dataclass(frozen=True)
class RawTables:
    """The five raw extracts of one build."""

    accounts: DataFrame
    salespeople: DataFrame
    targets: DataFrame
    opportunities: DataFrame
    activities: DataFrame


def load_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Read all five extracts from a folder of Parquet tables."""
    return RawTables(**{name: read_raw_table(spark, tables_dir, name) for name in RAW_COLUMNS})
