"""Comma-separated extracts with a header line.

Columns are bound by header name, never by position. An unquoted empty field
is NULL and a quoted empty field is the empty string; every other value is kept
exactly, spaces included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.schemas import RAW_COLUMNS
from quotaflow.sources.raw import RawTables, select_declared

# Marker the CSV reader gives a quoted empty field, so it can be told apart
# from an unquoted empty field (NULL). It is turned back into "" right away.
_QUOTED_EMPTY = "\u0000"


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files below ``path`` by their first line, found in one job that reads
    no further than a first batch of each file."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", session.conf.get("spark.sql.files.maxPartitionBytes"))  # one file a task

    def first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    lines = session.read.text(path).select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("start"))
    found: dict[str, list[str]] = {}
    for row in lines.mapInArrow(first_line, lines.schema).filter("start = 0").orderBy("file_path").collect():
        whole = row.value.count('"') % 2 == 0  # else the header goes on in the next line, and the file is read alone
        found.setdefault(row.value if whole else row.file_path, []).append(unquote(row.file_path))
    return found


def read_extract_csv(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Read one raw extract as text, bound by header name.

    Files of a delivery may order their columns differently: those with the
    same header are read together. ``multiline`` allows quoted values that span
    lines, but makes each file a single task; without it, large files are split.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("emptyValue", _QUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
    )
    parts = [select_declared(reader.csv(files), table) for files in _headers(spark, path).values()]
    typed = reduce(DataFrame.unionByName, parts or [select_declared(reader.csv(path), table)])
    return typed.select(
        *[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in typed.columns]
    )


def load_csv_tables(spark: SparkSession, folder: str, multiline: bool = True) -> RawTables:
    """All extracts from ``<folder>/<table>``, each a file or a folder of files;
    see ``read_extract_csv`` for ``multiline``."""
    return RawTables(**{name: read_extract_csv(spark, f"{folder.rstrip('/')}/{name}", name, multiline) for name in RAW_COLUMNS})


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write a raw table as comma-separated text with a header, quoting where
    needed; NULL is written as an empty field and "" as a quoted empty one."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
