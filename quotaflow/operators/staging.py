"""Staging: type and clean one raw extract each. Nothing is joined here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import parse_mixed_date, strict_iso_date
from quotaflow.functions.numbers import whole_number
from quotaflow.functions.text import blank_to_null
from quotaflow.operators.cleaning import keep_earliest
from quotaflow.operators.sql_text import mixed_date_sql, with_ctes


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """The three account columns, copied exactly."""
    return accounts.select("account_id", "account_name", "account_office")


def stage_salespeople(salespeople: DataFrame) -> DataFrame:
    """Reps with ``name`` renamed to ``salesperson_name``; namesakes stay apart."""
    return salespeople.select(
        "salesperson_id", F.col("name").alias("salesperson_name"), "salesperson_office"
    )


def stage_opportunities(opportunities: DataFrame) -> DataFrame:
    """Typed deals: both dates parsed from mixed formats, ARR rounded to a
    whole number, a blank source made NULL; source and type renamed. No row is
    dropped."""
    return opportunities.select(
        "opportunity_id",
        "account_id",
        "salesperson_id",
        parse_mixed_date("created_date").alias("created_date"),
        parse_mixed_date("closed_date").alias("closed_date"),
        whole_number("arr", "arr").alias("arr"),
        "status",
        blank_to_null("source").alias("lead_source"),
        F.col("type").alias("opportunity_type"),
    )


# Order that decides which copy of a repeated activity id survives: earliest
# date (undated rows last), then smallest deal id, then smallest type (NULL last).
def activity_survivor_order() -> list:
    return [
        F.asc_nulls_last("activity_date"),
        F.asc_nulls_last("opportunity_id"),
        F.asc_nulls_last("activity_type"),
    ]


def type_activities(activities: DataFrame) -> DataFrame:
    """Type the raw activity log without de-duplicating it."""
    return activities.select(
        "activity_id",
        "opportunity_id",
        blank_to_null("activity_type").alias("activity_type"),
        strict_iso_date("activity_date", "activity_date").alias("activity_date"),
    )


def dedupe_activities(typed: DataFrame) -> DataFrame:
    """One row per activity id: the survivor under activity_survivor_order()."""
    return keep_earliest(typed, ["activity_id"], activity_survivor_order())


def stage_activities(activities: DataFrame) -> DataFrame:
    """Typed, de-duplicated activities: blank type made NULL, date cast
    strictly, the earliest row kept per activity id. Idempotent."""
    return dedupe_activities(type_activities(activities))


def stage_targets(targets: DataFrame) -> DataFrame:
    """Quarterly targets with the quota made a whole number."""
    return targets.select(
        "salesperson_id",
        "account_office",
        "target_quarter",
        whole_number("quarter_target", "quarter_target").alias("quarter_target"),
    )


def unparsed_dates(opportunities: DataFrame) -> DataFrame:
    """Quarantine: raw deal date texts that are present but give no date.

    One row per (opportunity_id, column_name) with the exact raw text. Every
    non-NULL raw date is either parsed by stage_opportunities or listed here.
    """
    stacked = opportunities.select(
        "opportunity_id",
        F.explode(
            F.array(
                F.struct(F.lit("created_date").alias("column_name"), F.col("created_date").alias("raw_text")),
                F.struct(F.lit("closed_date").alias("column_name"), F.col("closed_date").alias("raw_text")),
            )
        ).alias("d"),
    ).select("opportunity_id", "d.column_name", "d.raw_text")
    return stacked.filter(F.col("raw_text").isNotNull() & parse_mixed_date("raw_text").isNull())


# DuckDB statement of the staged relations, over the raw tables by name.
STAGED_CTES_SQL = f"""
stage_accounts AS (
    SELECT account_id, account_name, account_office FROM accounts
),
stage_salespeople AS (
    SELECT salesperson_id, name AS salesperson_name, salesperson_office FROM salespeople
),
stage_opportunities AS (
    SELECT opportunity_id, account_id, salesperson_id,
           {mixed_date_sql("created_date")} AS created_date,
           {mixed_date_sql("closed_date")} AS closed_date,
           CAST(round(CAST(arr AS DECIMAL(38, 18)), 0) AS INTEGER) AS arr,
           status, nullif(source, '') AS lead_source, type AS opportunity_type
    FROM opportunities
),
stage_activities AS (
    SELECT activity_id, opportunity_id, activity_type, activity_date
    FROM (
        SELECT activity_id, opportunity_id, nullif(activity_type, '') AS activity_type,
               CAST(replace(activity_date, '/', '-') AS DATE) AS activity_date
        FROM activities
    )
    QUALIFY row_number() OVER (
        PARTITION BY activity_id
        ORDER BY activity_date ASC NULLS LAST, opportunity_id ASC NULLS LAST, activity_type ASC NULLS LAST
    ) = 1
),
stage_targets AS (
    SELECT salesperson_id, account_office, target_quarter,
           CAST(round(CAST(quarter_target AS DECIMAL(38, 18)), 0) AS INTEGER) AS quarter_target
    FROM targets
)"""

STAGE_ACCOUNTS_SQL = with_ctes(STAGED_CTES_SQL, "SELECT * FROM stage_accounts")
STAGE_SALESPEOPLE_SQL = with_ctes(STAGED_CTES_SQL, "SELECT * FROM stage_salespeople")
STAGE_OPPORTUNITIES_SQL = with_ctes(STAGED_CTES_SQL, "SELECT * FROM stage_opportunities")
STAGE_ACTIVITIES_SQL = with_ctes(STAGED_CTES_SQL, "SELECT * FROM stage_activities")
STAGE_TARGETS_SQL = with_ctes(STAGED_CTES_SQL, "SELECT * FROM stage_targets")

UNPARSED_DATES_SQL = f"""
SELECT opportunity_id, 'created_date' AS column_name, created_date AS raw_text
FROM opportunities WHERE created_date IS NOT NULL AND {mixed_date_sql("created_date")} IS NULL
UNION ALL
SELECT opportunity_id, 'closed_date' AS column_name, closed_date AS raw_text
FROM opportunities WHERE closed_date IS NOT NULL AND {mixed_date_sql("closed_date")} IS NULL
"""

NORMALIZE_DATES_SQL = f"""
SELECT opportunity_id, created_date AS created_text, {mixed_date_sql("created_date")} AS created_date,
       closed_date AS closed_text, {mixed_date_sql("closed_date")} AS closed_date
FROM opportunities
"""
