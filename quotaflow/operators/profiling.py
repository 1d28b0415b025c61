"""A profile of the raw extracts, to see before a build what changed in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.text import trim_space
from quotaflow.schemas import RAW_COLUMNS
from quotaflow.sources.raw import RawTables


def profile_extracts(raw: RawTables) -> DataFrame:
    """One row per column of each extract: rows, NULLs, blank and padded
    values, distinct values, lengths in characters and the commonest value
    (ties to the smallest).

    Equal values are counted before anything else, so a common value never
    gathers in one task. An empty table still has its rows.
    """
    counted = []
    for table, columns in RAW_COLUMNS.items():
        values = getattr(raw, table).unpivot([], columns, "column_name", "value")
        counted.append(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("relation"), "*"))
    names = [(table, column, None, 0) for table, columns in RAW_COLUMNS.items() for column in columns]
    counted.append(raw.accounts.sparkSession.createDataFrame(names, "relation string, column_name string, value string, n long"))

    value, n = F.col("value"), F.col("n")
    trimmed = trim_space("value")
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    commonest = F.min(F.when(value.isNotNull(), F.struct((-n).alias("minus_n"), "value")))
    return (
        reduce(DataFrame.union, counted)
        .groupBy("relation", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            rows_where(value.isNull()).alias("null_rows"),
            rows_where(trimmed == "").alias("blank_rows"),
            rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
            F.count("value").alias("distinct_values"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            commonest.alias("top"),
        )
        .select("*", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.minus_n"), F.lit(0)).alias("top_rows"))
        .drop("top")
    )


_SPACE = r"' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
PROFILE_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS relation, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS null_rows,
       count_if(trim({column}, {_SPACE}) = '') AS blank_rows,
       count_if(trim({column}, {_SPACE}) NOT IN ('', {column})) AS padded_rows,
       count(DISTINCT {column}) AS distinct_values, min(length({column})) AS min_length, max(length({column})) AS max_length,
       (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS top_rows
FROM {table}"""
    for table, columns in RAW_COLUMNS.items()
    for column in columns
)
