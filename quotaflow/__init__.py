"""quotaflow: a Spark-native sales-target analytics engine.

Raw CRM extracts (accounts, salespeople, targets, opportunities and the
activity log) are typed, cleaned and de-duplicated, joined into a star schema
of dimensions and facts, checked, and rolled up into target attainment and
office performance marts that explain which teams met their quota and why.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own column expressions, so Catalyst plans the whole chain and the same code runs
on a laptop or a cluster.
"""

DEFAULT_QUARTER = "2026Q1"
# Rep shown by the pipeline funnel report unless another is asked for: the
# shared inside-sales desk.
DEFAULT_FUNNEL_REP = "SP00000001"

__all__ = ["DEFAULT_FUNNEL_REP", "DEFAULT_QUARTER"]
