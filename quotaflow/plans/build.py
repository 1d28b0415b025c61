"""The batch build: raw extracts to checked, stored marts.

Order of work:

1. Stage the five extracts and build the intermediate relations (lazily).
2. Evaluate the checks of staged and intermediate relations.
3. Write each mart in dependency order, then evaluate its checks on the stored
   copy. A mart is withheld (its previous version stays current) when any
   relation it is built from failed an error-level check; a warning never
   withholds anything.
4. Return the quality report: one row per declared check.

Marts downstream of the deal fact are computed from its stored copy, which
cuts their lineage: a lost executor re-reads files instead of recomputing the
staging and join chain.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import DEFAULT_QUARTER
from quotaflow.operators import attainment
from quotaflow.operators.checks import DECLARED_CHECKS, Check, check_rows
from quotaflow.plans.relations import SalesModel
from quotaflow.schemas import MART_SCHEMAS, QUALITY_REPORT
from quotaflow.sources.marts import MartStore
from quotaflow.sources.raw import RawTables

# Relations each relation is built from directly.
PARENTS: dict[str, list[str]] = {
    "stage_accounts": [],
    "stage_salespeople": [],
    "stage_opportunities": [],
    "stage_activities": [],
    "stage_targets": [],
    "enrich_opportunities": ["stage_opportunities", "stage_accounts", "stage_salespeople"],
    "activity_rollup": ["stage_activities"],
    "account_dimension": ["stage_accounts"],
    "salesperson_dimension": ["stage_salespeople"],
    "opportunity_facts": ["enrich_opportunities", "activity_rollup"],
    "activity_facts": ["stage_activities", "enrich_opportunities"],
    "target_attainment": ["stage_targets", "opportunity_facts"],
    "office_performance": ["target_attainment", "opportunity_facts"],
}

UNSTORED = ["stage_accounts", "stage_salespeople", "stage_opportunities", "stage_activities", "stage_targets",
            "enrich_opportunities", "activity_rollup"]
MARTS = ["account_dimension", "salesperson_dimension", "opportunity_facts", "activity_facts",
         "target_attainment", "office_performance"]
# How each mart is laid out on storage.
MART_PARTITIONING: dict[str, tuple[str, ...]] = {"opportunity_facts": ("closed_quarter",)}


def ancestors(relation: str) -> set[str]:
    seen: set[str] = set()
    stack = list(PARENTS[relation])
    while stack:
        r = stack.pop()
        if r not in seen:
            seen.add(r)
            stack.extend(PARENTS[r])
    return seen


@dataclass
class BuildResult:
    """Outcome of one build: the quality report, and which marts were
    replaced and which were withheld because an upstream check failed."""

    report: DataFrame
    written: dict[str, str] = field(default_factory=dict)
    withheld: list[str] = field(default_factory=list)

    @property
    def failed(self) -> bool:
        return bool(self.withheld) or any(r["status"] == "error" for r in self.report.collect())


class _Relations(dict):
    """Relations of one build by name, each built on first use: stored marts
    are read back from the store, the rest are composed from the model."""

    def __init__(self, model: SalesModel, store: MartStore, quarter: str, written: dict[str, str]):
        super().__init__()
        self.model, self.store, self.quarter, self.written = model, store, quarter, written

    def __missing__(self, name: str) -> DataFrame:
        if name in self.written:
            df = self.store.read(name, MART_SCHEMAS[name])
        elif name == "target_attainment":
            df = attainment.target_attainment(self.model.stage_targets, self["opportunity_facts"])
        elif name == "office_performance":
            df = attainment.office_performance(self["target_attainment"], self["opportunity_facts"], self.quarter)
        else:
            df = getattr(self.model, name)
        self[name] = df
        return df


def _relations(model: SalesModel, store: MartStore, quarter: str, written: dict[str, str]) -> dict[str, DataFrame]:
    return _Relations(model, store, quarter, written)


def refresh_marts(
    raw: RawTables,
    store: MartStore,
    quarter: str = DEFAULT_QUARTER,
    checks: list[Check] = DECLARED_CHECKS,
    on_mart_written: Callable[[str, str], None] | None = None,
) -> BuildResult:
    """Build, check and store the six marts from the raw extracts.

    ``on_mart_written(name, path)`` is called after each mart is committed,
    for progress reporting. Rerunning on the same input gives the same marts
    and report; a run stopped part-way leaves every mart at a complete
    version, and a rerun replaces them all.
    """
    spark: SparkSession = raw.accounts.sparkSession
    run_id = uuid.uuid4().hex
    try:
        return _refresh(spark, raw, store, quarter, checks, on_mart_written, run_id)
    finally:
        store.drop_scratch(run_id)


def _refresh(spark, raw, store, quarter, checks, on_mart_written, run_id) -> BuildResult:
    # The staged deals and log, the rollup and the deal fact, which holds the
    # enriched deals, feed several marts and checks: compute each once per run.
    model = SalesModel(raw).materialize(
        store.scratch_path(run_id),
        "stage_opportunities", "stage_activities", "activity_rollup", "opportunity_facts",
    )
    by_relation: dict[str, list[Check]] = {}
    for c in checks:
        by_relation.setdefault(c.relation, []).append(c)

    results: list[tuple] = []
    errors: set[str] = set()

    def evaluate(names: list[str], relations: dict[str, DataFrame]) -> None:
        todo = [c for n in names for c in by_relation.get(n, [])]
        if not todo:
            return
        for row in check_rows(todo, relations).collect():
            results.append(tuple(row))
            if row["status"] == "error":
                errors.add(row["relation"])

    written: dict[str, str] = {}
    withheld: list[str] = []
    evaluate(UNSTORED, _relations(model, store, quarter, written))
    for mart in MARTS:
        if ancestors(mart) & errors:
            withheld.append(mart)
            evaluate([mart], _relations(model, store, quarter, written))
            continue
        df = _relations(model, store, quarter, written)[mart]
        path = store.write(mart, df.select(*MART_SCHEMAS[mart].fieldNames()), MART_PARTITIONING.get(mart, ()))
        written[mart] = path
        if on_mart_written is not None:
            on_mart_written(mart, path)
        evaluate([mart], _relations(model, store, quarter, written))

    order = {(c.relation, c.kind, c.column_label): i for i, c in enumerate(checks)}
    results.sort(key=lambda r: order[(r[0], r[1], r[2])])
    report = spark.createDataFrame(results, QUALITY_REPORT).select(
        *[F.col(f.name).cast(f.dataType) for f in QUALITY_REPORT.fields]
    )
    return BuildResult(report=report, written=written, withheld=withheld)
