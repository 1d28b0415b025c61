"""Declared schemas of the raw extracts and of every built relation.

Raw extracts are all text, exactly as exported; staging applies the types.
Output schemas are the contract of each relation and are used to read stored
marts back with the same column order and types.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
B = T.BooleanType()
F64 = T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column lists of the five raw extracts, in declared order.
RAW_COLUMNS: dict[str, list[str]] = {
    "accounts": ["account_id", "account_name", "account_office"],
    "salespeople": ["salesperson_id", "name", "salesperson_office"],
    "targets": ["salesperson_id", "account_office", "target_quarter", "quarter_target"],
    "opportunities": [
        "opportunity_id", "account_id", "salesperson_id", "created_date", "closed_date",
        "arr", "status", "source", "type",
    ],
    "activities": ["activity_id", "opportunity_id", "activity_type", "activity_date"],
}

RAW_SCHEMAS: dict[str, T.StructType] = {
    name: struct(*[(c, S) for c in cols]) for name, cols in RAW_COLUMNS.items()
}

STAGED_ACCOUNTS = struct(("account_id", S), ("account_name", S), ("account_office", S))
STAGED_SALESPEOPLE = struct(("salesperson_id", S), ("salesperson_name", S), ("salesperson_office", S))
STAGED_OPPORTUNITIES = struct(
    ("opportunity_id", S), ("account_id", S), ("salesperson_id", S), ("created_date", D),
    ("closed_date", D), ("arr", I), ("status", S), ("lead_source", S), ("opportunity_type", S),
)
STAGED_ACTIVITIES = struct(("activity_id", S), ("opportunity_id", S), ("activity_type", S), ("activity_date", D))
STAGED_TARGETS = struct(("salesperson_id", S), ("account_office", S), ("target_quarter", S), ("quarter_target", I))

ENRICHED_OPPORTUNITIES = struct(
    ("opportunity_id", S), ("account_id", S), ("salesperson_id", S), ("account_name", S),
    ("account_office", S), ("salesperson_name", S), ("salesperson_office", S), ("created_date", D),
    ("closed_date", D), ("arr", I), ("status", S), ("lead_source", S), ("opportunity_type", S),
    ("is_valid_account", B), ("is_won", B), ("is_closed", B), ("sales_cycle_days", L),
    ("created_quarter", S), ("closed_quarter", S),
)

ACTIVITY_ROLLUP = struct(
    ("opportunity_id", S), ("total_activities", L), ("calls", L), ("linkedin_touches", L),
    ("meetings_online", L), ("meetings_f2f", L), ("first_activity_date", D), ("last_activity_date", D),
)

ACCOUNT_DIMENSION = STAGED_ACCOUNTS
SALESPERSON_DIMENSION = STAGED_SALESPEOPLE

OPPORTUNITY_FACTS = struct(
    ("opportunity_id", S), ("account_id", S), ("salesperson_id", S), ("account_name", S),
    ("account_office", S), ("salesperson_name", S), ("salesperson_office", S), ("created_date", D),
    ("closed_date", D), ("created_quarter", S), ("closed_quarter", S), ("sales_cycle_days", L),
    ("arr", I), ("status", S), ("opportunity_type", S), ("lead_source", S), ("is_valid_account", B),
    ("is_won", B), ("is_closed", B), ("total_activities", L), ("calls", L), ("linkedin_touches", L),
    ("meetings_online", L), ("meetings_f2f", L), ("first_activity_date", D), ("last_activity_date", D),
)

ACTIVITY_FACTS = struct(
    ("activity_id", S), ("opportunity_id", S), ("activity_type", S), ("activity_date", D),
    ("salesperson_id", S), ("account_id", S), ("account_office", S), ("salesperson_office", S),
    ("opportunity_status", S), ("opportunity_type", S),
)

TARGET_ATTAINMENT = struct(
    ("salesperson_id", S), ("account_office", S), ("target_quarter", S), ("quarter_target", I),
    ("won_arr", L), ("won_arr_new_business", L), ("won_arr_upsell", L), ("won_deals", L),
    ("gap_to_target", L), ("attainment_pct", F64), ("is_target_met", B),
)

OFFICE_PERFORMANCE = struct(
    ("account_office", S), ("quarter_target", L), ("won_arr", L), ("won_arr_new_business", L),
    ("won_arr_upsell", L), ("gap_to_target", L), ("attainment_pct", F64), ("is_target_met", B),
    ("salespeople_with_target", L), ("salespeople_on_target", L), ("closed_deals", L), ("won_deals", L),
    ("lost_deals", L), ("win_rate_pct", F64), ("avg_won_deal_size", F64), ("avg_sales_cycle_days", F64),
    ("avg_activities_per_closed_deal", F64), ("opportunities_created", L),
)

QUALITY_REPORT = struct(
    ("relation", S), ("check_kind", S), ("check_columns", S), ("severity", S), ("failures", L), ("status", S),
)

# Stored marts and their declared schemas.
MART_SCHEMAS: dict[str, T.StructType] = {
    "account_dimension": ACCOUNT_DIMENSION,
    "salesperson_dimension": SALESPERSON_DIMENSION,
    "opportunity_facts": OPPORTUNITY_FACTS,
    "activity_facts": ACTIVITY_FACTS,
    "target_attainment": TARGET_ATTAINMENT,
    "office_performance": OFFICE_PERFORMANCE,
}
