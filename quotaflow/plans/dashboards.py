"""The report job: the five dashboard datasets for one quarter and one rep,
built from the stored marts rather than from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators import attainment, reports
from quotaflow.schemas import MART_SCHEMAS
from quotaflow.sources.marts import MartStore

DATASETS = [
    "office_attainment", "office_revenue_mix", "salesperson_attainment", "salesperson_drivers", "rep_status_funnel",
]
# The stored marts the datasets are derived from.
SOURCE_MARTS = ["opportunity_facts", "target_attainment", "salesperson_dimension"]


def build_dashboard_datasets(store: MartStore, quarter: str, salesperson_id: str) -> dict[str, DataFrame]:
    """Read the stored marts and derive the chart datasets. A mart that has
    never been stored is an error."""
    marts = {name: store.read(name, MART_SCHEMAS[name]) for name in SOURCE_MARTS}
    facts, att, reps = marts["opportunity_facts"], marts["target_attainment"], marts["salesperson_dimension"]
    office = attainment.office_performance(att, facts, quarter)
    return {
        "office_attainment": reports.office_attainment_report(office),
        "office_revenue_mix": reports.office_revenue_mix_report(office),
        "salesperson_attainment": reports.salesperson_attainment_report(att, reps, quarter),
        "salesperson_drivers": reports.salesperson_drivers_report(facts, reps, quarter),
        "rep_status_funnel": reports.rep_status_funnel_report(facts, salesperson_id, quarter),
    }


def stack_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """All datasets in one long table: dataset, row label, metric, value."""
    labels = {
        "office_attainment": "account_office",
        "office_revenue_mix": "account_office",
        "salesperson_attainment": "label",
        "salesperson_drivers": "name",
        "rep_status_funnel": "status",
    }
    out = None
    for name in DATASETS:
        df = datasets[name]
        label = labels[name]
        numeric = ("int", "bigint", "double", "boolean")
        metrics = [c for c, t in df.dtypes if t in numeric and c not in (label, "position")]
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        part = df.select(F.lit(name).alias("dataset"), F.col(label).alias("label"), F.explode(pairs).alias("_m")).select(
            "dataset", "label", "_m.metric", "_m.value"
        )
        out = part if out is None else out.unionByName(part)
    return out
