"""Text clean-up helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Text without the spaces, tabs and line breaks around it."""
    return F.btrim(_col(c), F.lit(" \t\n\r\x0b\x0c"))


def blank_to_null(c: str | Column) -> Column:
    """The exact empty string becomes NULL; white space and case are kept."""
    return F.nullif(_col(c), F.lit(""))


def company_name_key(c: str | Column) -> Column:
    """Matching key for company names: Unicode compatibility normal form
    (NFKC), case-folded, trimmed, with inner runs of white space made one
    space; empty keys become NULL. Accents are kept, so 'Dré' and 'Dre'
    differ. Spark has no NFKC function, so this one step runs as an
    Arrow-batched pandas UDF, defined inline so it ships to the Python workers
    by value."""

    def fold_names(names: pd.Series) -> pd.Series:
        import unicodedata

        def fold(s: str) -> str | None:
            key = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
            return key or None

        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_names, T.StringType())(_col(c))
