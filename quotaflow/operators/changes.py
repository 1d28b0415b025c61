"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(df: DataFrame, column: str, decimals: int) -> Column:
    """A value as plain text; fractions without an exponent."""
    value = F.col(column)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        value = value.cast(f"decimal(38,{decimals})")
    return value.cast("string").alias(column)


def compare_versions(old: DataFrame, new: DataFrame, keys: list[str], decimals: int = 1) -> DataFrame:
    """One row per key that was added or removed, and one per value that
    changed, with both values as text.

    ``keys`` identify a row; NULLs in them compare equal, as they do among the
    values. Both versions have the same columns. Fractions are written with
    ``decimals`` places but compared as they are.
    """
    others = [c for c in new.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        exact, text = F.struct(*others), F.struct(*[_as_text(df, c, decimals) for c in others])
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct(exact.alias("exact"), text.alias("text")).alias(name))

    same_key = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys]
    both = side(old, "old").join(side(new, "new"), same_key, "full")

    def change(kind: str, column: str | None = None) -> Column:
        value = lambda name: F.col(name)["text"][column] if column else F.lit(None).cast("string")
        return F.struct(
            F.lit(kind).alias("change"), F.lit(column).cast("string").alias("column_name"), value("old").alias("old_value"), value("new").alias("new_value")
        )

    moved = [F.when(~F.col("old")["exact"][c].eqNullSafe(F.col("new")["exact"][c]), change("changed", c)) for c in others]
    changes = F.when(F.col("old").isNull(), F.array(change("added"))).when(F.col("new").isNull(), F.array(change("removed"))).otherwise(F.array_compact(F.array(*moved)))
    found = both.select(*[F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in keys], F.explode(changes).alias("c"))
    return found.select(*keys, "c.*")
