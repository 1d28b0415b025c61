"""Data-quality checks.

Primitive checks (not null, unique, relationship, accepted values, unique
combination, minimum) each return a one-row count of failures, and the 43
checks declared for a build are evaluated together into one report. The
standalone data-check queries below return the offending rows themselves so
they can be fixed at the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.text import company_name_key
from quotaflow.operators.staging import STAGED_CTES_SQL
from quotaflow.operators.sql_text import with_ctes

# Accepted values of the deal status and deal type columns.
ACCEPTED_STATUS = ["created", "qualified", "won", "lost"]
ACCEPTED_OPPORTUNITY_TYPE = ["new business", "upsell"]
# Activity types the project documents (not enforced).
DOCUMENTED_ACTIVITY_TYPES = ["call", "linkedin", "meeting_online", "meeting_f2f"]


@dataclass(frozen=True)
class Check:
    """One declared check on a built relation."""

    relation: str
    kind: str
    columns: tuple[str, ...]
    severity: str = "error"
    parent: tuple[str, str] | None = None
    values: tuple[str, ...] = field(default=())
    min_value: int | None = None

    @property
    def column_label(self) -> str:
        return ",".join(self.columns)


def _key(relation: str, column: str) -> list[Check]:
    return [Check(relation, "unique", (column,)), Check(relation, "not_null", (column,))]


# The checks of one build, grouped by the relation they test.
DECLARED_CHECKS: list[Check] = [
    *_key("stage_accounts", "account_id"),
    *_key("stage_salespeople", "salesperson_id"),
    *_key("stage_opportunities", "opportunity_id"),
    Check("stage_opportunities", "not_null", ("account_id",)),
    Check("stage_opportunities", "relationships", ("account_id",), "warn", ("stage_accounts", "account_id")),
    Check("stage_opportunities", "not_null", ("salesperson_id",)),
    Check("stage_opportunities", "relationships", ("salesperson_id",), parent=("stage_salespeople", "salesperson_id")),
    Check("stage_opportunities", "accepted_values", ("status",), values=tuple(ACCEPTED_STATUS)),
    Check("stage_opportunities", "accepted_values", ("opportunity_type",), values=tuple(ACCEPTED_OPPORTUNITY_TYPE)),
    *_key("stage_activities", "activity_id"),
    Check("stage_activities", "not_null", ("opportunity_id",)),
    Check("stage_activities", "relationships", ("opportunity_id",), parent=("stage_opportunities", "opportunity_id")),
    Check("stage_targets", "not_null", ("salesperson_id",)),
    Check("stage_targets", "relationships", ("salesperson_id",), parent=("stage_salespeople", "salesperson_id")),
    *_key("enrich_opportunities", "opportunity_id"),
    *_key("activity_rollup", "opportunity_id"),
    *_key("account_dimension", "account_id"),
    *_key("salesperson_dimension", "salesperson_id"),
    *_key("opportunity_facts", "opportunity_id"),
    Check("opportunity_facts", "relationships", ("salesperson_id",), parent=("salesperson_dimension", "salesperson_id")),
    Check("opportunity_facts", "not_null", ("arr",)),
    Check("opportunity_facts", "accepted_values", ("status",), values=tuple(ACCEPTED_STATUS)),
    Check("opportunity_facts", "accepted_values", ("opportunity_type",), values=tuple(ACCEPTED_OPPORTUNITY_TYPE)),
    *_key("activity_facts", "activity_id"),
    Check("activity_facts", "relationships", ("opportunity_id",), parent=("opportunity_facts", "opportunity_id")),
    Check("target_attainment", "unique_combination_of_columns", ("salesperson_id", "account_office", "target_quarter")),
    Check("target_attainment", "not_null", ("salesperson_id",)),
    Check("target_attainment", "not_null", ("account_office",)),
    Check("target_attainment", "not_null", ("target_quarter",)),
    Check("target_attainment", "relationships", ("salesperson_id",), parent=("salesperson_dimension", "salesperson_id")),
    Check("target_attainment", "accepted_range", ("won_arr",), min_value=0),
    *_key("office_performance", "account_office"),
]


# --- primitive checks: each returns one row with a ``failures`` count -------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Failures: rows where ``col`` is NULL."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Failures: distinct non-NULL values seen on two or more rows."""
    return (
        df.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Failures: child rows whose non-NULL key matches no parent key exactly."""
    keys = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    orphans = child.select(col).filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("failures"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Failures: distinct non-NULL values outside ``values``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(*values)).agg(F.count_distinct(c).alias("failures"))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Failures: combinations (NULLs grouping together) on two or more rows."""
    return (
        df.groupBy(*cols).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures"))
    )


def check_range(df: DataFrame, col: str, min_value: int) -> DataFrame:
    """Failures: rows below an inclusive minimum; NULL passes."""
    return df.agg(F.count_if(F.col(col) < F.lit(min_value)).alias("failures"))


def _failures(check: Check, relations: Mapping[str, DataFrame]) -> DataFrame:
    """One check evaluated on its own, with the primitive checks above."""
    df = relations[check.relation]
    col = check.columns[0]
    if check.kind == "not_null":
        return check_not_null(df, col)
    if check.kind == "unique":
        return check_unique(df, col)
    if check.kind == "relationships":
        parent_rel, parent_col = check.parent
        return check_relationship(df, col, relations[parent_rel], parent_col)
    if check.kind == "accepted_values":
        return check_accepted_values(df, col, check.values)
    if check.kind == "unique_combination_of_columns":
        return check_unique_combination(df, check.columns)
    if check.kind == "accepted_range":
        return check_range(df, col, check.min_value)
    raise ValueError(f"unknown check kind {check.kind!r}")


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def check_failures(checks: Sequence[Check], relations: Mapping[str, DataFrame]) -> DataFrame:
    """Failure counts of many checks with a fixed number of shuffles:

    * key checks (unique, unique combination, accepted values) stack
      (check, value) pairs from every relation into one aggregation;
    * relationship checks stack (check, key) pairs of children and parents
      into one anti-join;
    * row checks (not null, minimum) are one aggregate per relation.

    Returns ``_check`` (index into ``checks``) and ``failures`` for every
    check that has any; checks without failures are absent.
    """
    spark = relations[checks[0].relation].sparkSession
    keyed, children, parents, results = [], [], [], []
    row_checks: dict[str, list[tuple[int, F.Column]]] = {}
    repeat_ids = []
    for i, c in enumerate(checks):
        df = relations[c.relation]
        col = F.col(c.columns[0])
        if c.kind == "unique":
            repeat_ids.append(i)
            keyed.append(df.filter(col.isNotNull()).select(F.lit(i).alias("_check"), col.cast("string").alias("_value")))
        elif c.kind == "unique_combination_of_columns":
            repeat_ids.append(i)
            value = F.to_json(F.struct(*[F.col(x) for x in c.columns]))
            keyed.append(df.select(F.lit(i).alias("_check"), value.alias("_value")))
        elif c.kind == "accepted_values":
            bad = col.isNotNull() & ~col.isin(*c.values)
            keyed.append(df.filter(bad).select(F.lit(i).alias("_check"), col.cast("string").alias("_value")))
        elif c.kind == "relationships":
            parent_rel, parent_col = c.parent
            children.append(df.filter(col.isNotNull()).select(F.lit(i).alias("_check"), col.alias("_key")))
            parents.append(relations[parent_rel].select(F.lit(i).alias("_check"), F.col(parent_col).alias("_key")))
        elif c.kind == "not_null":
            row_checks.setdefault(c.relation, []).append((i, F.count_if(col.isNull())))
        elif c.kind == "accepted_range":
            row_checks.setdefault(c.relation, []).append((i, F.count_if(col < F.lit(c.min_value))))
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
    if keyed:
        counts = _union(keyed).groupBy("_check", "_value").agg(F.count(F.lit(1)).alias("_n"))
        repeated = F.col("_check").isin(*repeat_ids) if repeat_ids else F.lit(False)
        results.append(counts.groupBy("_check").agg(
            F.count_if(~repeated | (F.col("_n") > 1)).alias("failures")))
    if children:
        parent_keys = _union(parents).filter(F.col("_key").isNotNull()).distinct()
        orphans = _union(children).join(parent_keys, ["_check", "_key"], "left_anti")
        results.append(orphans.groupBy("_check").agg(F.count(F.lit(1)).alias("failures")))
    for rel, items in row_checks.items():
        agg = relations[rel].agg(*[e.alias(f"_c{i}") for i, e in items])
        pairs = F.array(*[F.struct(F.lit(i).alias("_check"), F.col(f"_c{i}").alias("failures")) for i, _ in items])
        results.append(agg.select(F.explode(pairs).alias("_p")).select("_p._check", "_p.failures"))
    if not results:
        return spark.createDataFrame([], "_check int, failures long")
    return _union([r.select(F.col("_check").cast("int"), F.col("failures").cast("long")) for r in results])


def check_rows(checks: Sequence[Check], relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count and pass, warn or error
    status, in the order of ``checks``. The declared check list is small and
    fixed, so it is broadcast to label the counts."""
    spark = relations[checks[0].relation].sparkSession
    meta = spark.createDataFrame(
        [(i, c.relation, c.kind, c.column_label, c.severity) for i, c in enumerate(checks)],
        "_check int, relation string, check_kind string, check_columns string, severity string",
    )
    counts = check_failures(checks, relations)
    out = F.broadcast(meta).join(counts, "_check", "left").select(
        "_check", "relation", "check_kind", "check_columns", "severity",
        F.coalesce(F.col("failures"), F.lit(0).cast("long")).alias("failures"),
    )
    return out.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    ).orderBy("_check").drop("_check")


def quality_report(relations: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per declared check over the built relations."""
    return check_rows(checks, relations)


# --- data-check queries returning the offending rows ------------------------

def null_required_deal_fields(deals: DataFrame) -> DataFrame:
    """Staged deals missing their account or rep id (empty text is not NULL)."""
    return deals.filter(F.col("account_id").isNull() | F.col("salesperson_id").isNull()).select(
        "opportunity_id", "account_id", "salesperson_id"
    )


def duplicate_activity_ids(raw_activities: DataFrame) -> DataFrame:
    """Activity ids on two or more raw rows, with the row count and the number
    of distinct non-NULL date texts among them."""
    return (
        raw_activities.filter(F.col("activity_id").isNotNull())
        .groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("activity_date").alias("distinct_dates"))
        .filter(F.col("occurrences") >= 2)
    )


def _anti(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    keys = parent.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")


def orphan_deal_accounts(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deals whose account id matches no account exactly, per that id."""
    return _anti(deals, "account_id", accounts, "account_id").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("arr").alias("total_arr"),
        F.count_if(F.col("status") == "won").alias("won_deals"),
    )


def orphan_activities(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Staged activities whose deal id matches no deal."""
    return _anti(activities, "opportunity_id", deals, "opportunity_id").select("activity_id", "opportunity_id")


def _stack(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select(f"_p.{name}", f"_p.{value}")


def unaccepted_domain_values(deals: DataFrame) -> DataFrame:
    """Deal status and type values outside their accepted lists, with counts."""
    stacked = _stack(deals, ["status", "opportunity_type"])
    name, value = F.col("column_name"), F.col("value")
    bad = value.isNotNull() & (
        ((name == "status") & ~value.isin(*ACCEPTED_STATUS))
        | ((name == "opportunity_type") & ~value.isin(*ACCEPTED_OPPORTUNITY_TYPE))
    )
    return stacked.filter(bad).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_target_keys(targets: DataFrame) -> DataFrame:
    """Target key triples on two or more rows; NULLs group together."""
    return (
        targets.groupBy("salesperson_id", "account_office", "target_quarter")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def duplicate_entity_keys(accounts: DataFrame, salespeople: DataFrame, deals: DataFrame) -> DataFrame:
    """Account, rep and deal ids on two or more rows of their extract."""
    keyed = (
        accounts.select(F.lit("accounts").alias("relation"), F.col("account_id").alias("key_value"))
        .unionByName(salespeople.select(F.lit("salespeople").alias("relation"),
                                        F.col("salesperson_id").alias("key_value")))
        .unionByName(deals.select(F.lit("opportunities").alias("relation"),
                                  F.col("opportunity_id").alias("key_value")))
    )
    return (
        keyed.filter(F.col("key_value").isNotNull())
        .groupBy("relation", "key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def orphan_rep_references(deals: DataFrame, targets: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Deal and target rep ids that match no rep, counted per id."""
    refs = deals.select(F.lit("opportunities").alias("relation"), "salesperson_id").unionByName(
        targets.select(F.lit("targets").alias("relation"), "salesperson_id")
    )
    return _anti(refs, "salesperson_id", salespeople, "salesperson_id").groupBy("relation", "salesperson_id").agg(
        F.count(F.lit(1)).alias("rows")
    )


def negative_won_arr_targets(attainment: DataFrame) -> DataFrame:
    """Target attainment rows whose won ARR is below zero."""
    return attainment.filter(F.col("won_arr") < 0).select(
        "salesperson_id", "account_office", "target_quarter", "won_arr"
    )


def unaccepted_activity_types(activities: DataFrame) -> DataFrame:
    """Staged activity types outside the documented list, with counts."""
    t = F.col("activity_type")
    return activities.filter(t.isNotNull() & ~t.isin(*DOCUMENTED_ACTIVITY_TYPES)).groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("rows")
    )


def rep_namesakes(salespeople: DataFrame) -> DataFrame:
    """Rep names held by two or more rep ids, with their count of offices."""
    return (
        salespeople.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("salesperson_id").alias("reps"), F.count_distinct("salesperson_office").alias("offices"))
        .filter(F.col("reps") >= 2)
    )


def duplicate_account_names(accounts: DataFrame) -> DataFrame:
    """Account names that denote one company under several account ids, by a
    case-, width- and spacing-insensitive name key."""
    keyed = accounts.select(company_name_key("account_name").alias("name_key"), "account_id", "account_office")
    return (
        keyed.filter(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.min("account_id").alias("first_account_id"),
            F.count_distinct("account_office").alias("offices"),
        )
        .filter(F.col("accounts") >= 2)
    )


def activities_outside_deal_window(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Staged activities dated before their deal was created or after it
    closed, with the distance in days. Same-day activities are inside."""
    d = deals.select(F.col("opportunity_id").alias("_deal"), "created_date", "closed_date")
    j = activities.join(d, activities.opportunity_id == d._deal, "inner")
    a = F.col("activity_date")
    before = a < F.col("created_date")
    after = a > F.col("closed_date")
    position: Column = F.when(before, F.lit("before_created")).when(after, F.lit("after_closed"))
    days = F.when(before, F.datediff("created_date", a)).when(after, F.datediff(a, "closed_date"))
    return j.filter(before | after).select(
        "activity_id", "opportunity_id", "activity_date", position.alias("position"), days.alias("days_outside")
    )


# DuckDB statements of the data-check queries.
NULL_REQUIRED_DEAL_FIELDS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT opportunity_id, account_id, salesperson_id FROM stage_opportunities
WHERE account_id IS NULL OR salesperson_id IS NULL""")

DUPLICATE_ACTIVITY_IDS_SQL = """
SELECT activity_id, count(*) AS occurrences, count(DISTINCT activity_date) AS distinct_dates
FROM activities WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) >= 2"""

ORPHAN_DEAL_ACCOUNTS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT account_id, count(*) AS deals, CAST(sum(arr) AS BIGINT) AS total_arr,
       count(*) FILTER (WHERE status = 'won') AS won_deals
FROM stage_opportunities o
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = o.account_id)
GROUP BY account_id""")

ORPHAN_ACTIVITIES_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT activity_id, opportunity_id FROM stage_activities a
WHERE opportunity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM opportunities o WHERE o.opportunity_id = a.opportunity_id)""")

UNACCEPTED_DOMAIN_VALUES_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT 'status' AS column_name, status AS value, count(*) AS rows FROM stage_opportunities
WHERE status IS NOT NULL AND status NOT IN ('created', 'qualified', 'won', 'lost') GROUP BY status
UNION ALL
SELECT 'opportunity_type', opportunity_type, count(*) FROM stage_opportunities
WHERE opportunity_type IS NOT NULL AND opportunity_type NOT IN ('new business', 'upsell') GROUP BY opportunity_type""")

DUPLICATE_TARGET_KEYS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT salesperson_id, account_office, target_quarter, count(*) AS occurrences
FROM stage_targets GROUP BY ALL HAVING count(*) >= 2""")

DUPLICATE_ENTITY_KEYS_SQL = """
SELECT relation, key_value, count(*) AS occurrences FROM (
    SELECT 'accounts' AS relation, account_id AS key_value FROM accounts
    UNION ALL SELECT 'salespeople', salesperson_id FROM salespeople
    UNION ALL SELECT 'opportunities', opportunity_id FROM opportunities
) WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

ORPHAN_REP_REFERENCES_SQL = """
SELECT relation, salesperson_id, count(*) AS rows FROM (
    SELECT 'opportunities' AS relation, salesperson_id FROM opportunities
    UNION ALL SELECT 'targets', salesperson_id FROM targets
) r WHERE salesperson_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM salespeople s WHERE s.salesperson_id = r.salesperson_id)
GROUP BY ALL"""

NEGATIVE_WON_ARR_TARGETS_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT salesperson_id, account_office, target_quarter, won_arr FROM target_attainment WHERE won_arr < 0""")

UNACCEPTED_ACTIVITY_TYPES_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT activity_type, count(*) AS rows FROM stage_activities
WHERE activity_type IS NOT NULL AND activity_type NOT IN ('call', 'linkedin', 'meeting_online', 'meeting_f2f')
GROUP BY activity_type""")

REP_NAMESAKES_SQL = """
SELECT name, count(DISTINCT salesperson_id) AS reps, count(DISTINCT salesperson_office) AS offices
FROM salespeople WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT salesperson_id) >= 2"""

ACTIVITIES_OUTSIDE_DEAL_WINDOW_SQL = with_ctes(STAGED_CTES_SQL, """
SELECT a.activity_id, a.opportunity_id, a.activity_date,
       CASE WHEN a.activity_date < o.created_date THEN 'before_created' ELSE 'after_closed' END AS position,
       CAST(CASE WHEN a.activity_date < o.created_date THEN date_diff('day', a.activity_date, o.created_date)
                 ELSE date_diff('day', o.closed_date, a.activity_date) END AS INTEGER) AS days_outside
FROM stage_activities a JOIN stage_opportunities o ON a.opportunity_id = o.opportunity_id
WHERE a.activity_date < o.created_date OR a.activity_date > o.closed_date""")
