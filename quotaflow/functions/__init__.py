"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from quotaflow.functions.dates import (
    MIXED_DATE_FORMATS,
    parse_mixed_date,
    quarter_index,
    quarter_label,
    quarter_from_index,
    strict_iso_date,
)
from quotaflow.functions.numbers import rounded_mean, rounded_pct, rounded_ratio, whole_number
from quotaflow.functions.text import blank_to_null, company_name_key

__all__ = [
    "MIXED_DATE_FORMATS",
    "parse_mixed_date",
    "quarter_index",
    "quarter_label",
    "quarter_from_index",
    "strict_iso_date",
    "rounded_mean",
    "rounded_pct",
    "rounded_ratio",
    "whole_number",
    "blank_to_null",
    "company_name_key",
]
