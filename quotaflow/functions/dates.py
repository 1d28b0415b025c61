"""Date parsing and calendar-quarter labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.text import trim_space

# The accepted date text formats, tried in this order; the first that yields a
# real calendar date wins. Each entry pairs a shape check with the Spark
# pattern: four-digit year, one- or two-digit month, day and time fields.
MIXED_DATE_FORMATS: list[tuple[str, str]] = [
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
]
# No other format takes this text; year 0 is left to the formats above.
_PLAIN_DATE_SHAPE = r"^[1-9]\d{3}-\d{1,2}-\d{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_date(c: str | Column) -> Column:
    """Turn mixed-format date text into a date.

    Surrounding white space is ignored; the formats of MIXED_DATE_FORMATS are
    tried in order and the first giving a valid calendar date wins; the time of
    day is dropped. Anything else (``n/a``, empty text, ``31/02/2024``,
    month-first ``03/25/2024``) gives NULL. Each parse is guarded by a cheap
    shape test so failed parses are not attempted on every row. Plain
    year-month-day text, by far the commonest, is cast before anything else.
    """
    text = trim_space(c)
    attempts = [F.when(text.rlike(_PLAIN_DATE_SHAPE), text.try_cast("date"))]
    attempts += [
        F.when(text.rlike(shape), F.try_to_date(text, pattern))
        for shape, pattern in MIXED_DATE_FORMATS
    ]
    return F.coalesce(*attempts)


_ISO_DATE_SHAPE = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*$"


def iso_date_or_null(c: str | Column) -> Column:
    """Year-month-day text (dashes or slashes) to a date; NULL for any other
    text and for impossible dates."""
    dashed = F.translate(_col(c), "/", "-")
    return F.when(dashed.rlike(_ISO_DATE_SHAPE), dashed.try_cast("date"))


def strict_iso_date(c: str | Column, what: str = "date") -> Column:
    """Cast year-month-day text (dashes or slashes) to a date.

    NULL stays NULL. Any other text, or an impossible calendar date, raises an
    error instead of silently becoming NULL, so bad input stops the job.
    """
    raw = _col(c)
    invalid = F.raise_error(F.concat(F.lit(f"invalid {what}: "), raw)).cast("date")
    return F.coalesce(iso_date_or_null(c), F.when(raw.isNotNull(), invalid))


def quarter_label(d: str | Column) -> Column:
    """Calendar quarter label ``YYYYQn`` of a date; NULL for a NULL date."""
    return F.date_format(_col(d), "yyyy'Q'Q")


def quarter_index(label: str | Column) -> Column:
    """Consecutive integer for a ``YYYYQn`` label (year * 4 + quarter - 1), so
    that adjacent calendar quarters differ by exactly one."""
    lab = _col(label)
    return F.substring(lab, 1, 4).cast("int") * 4 + F.substring(lab, 6, 1).cast("int") - 1


def quarter_from_index(idx: str | Column) -> Column:
    """Inverse of quarter_index."""
    i = _col(idx)
    return F.concat(
        F.lpad(F.floor(i / 4).cast("string"), 4, "0"), F.lit("Q"), (F.pmod(i, F.lit(4)) + 1).cast("string")
    )
