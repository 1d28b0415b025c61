"""Helpers that write the DuckDB SQL stating what a query returns. The SQL is
an independent statement of each query's rules, run by the tests on a second
engine over the same tables."""

from __future__ import annotations

# Date text formats of the mixed-date rule as (shape, strptime format), in the
# order they are tried.
MIXED_DATE_SQL_FORMATS = [
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
]


def mixed_date_sql(col: str) -> str:
    t = f"trim({col})"
    tries = ", ".join(
        f"CASE WHEN regexp_full_match({t}, '{shape}') THEN try_strptime({t}, '{fmt}') END"
        for shape, fmt in MIXED_DATE_SQL_FORMATS
    )
    return f"CAST(coalesce({tries}) AS DATE)"


def rounded_ratio_sql(num: str, den: str, digits: int) -> str:
    """num / den rounded half away from zero, in exact integer arithmetic."""
    s = 10 ** digits
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST(sign({num}) * sign({den}) * "
        f"((abs({num}) * {2 * s} + abs({den})) // (2 * abs({den}))) AS DOUBLE) / {s} END)"
    )


def rounded_pct_sql(part: str, whole: str, digits: int = 1) -> str:
    return rounded_ratio_sql(f"CAST({part} AS HUGEINT) * 100", whole, digits)


def quarter_label_sql(d: str) -> str:
    return f"(CAST(year({d}) AS VARCHAR) || 'Q' || CAST(quarter({d}) AS VARCHAR))"


def quarter_index_sql(label: str) -> str:
    return f"(CAST(substr({label}, 1, 4) AS INTEGER) * 4 + CAST(substr({label}, 6, 1) AS INTEGER) - 1)"


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"
