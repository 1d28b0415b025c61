"""The relation graph of one build, composed lazily from the raw extracts.

Each relation is built once per ``SalesModel`` and shared by everything
downstream, so one action plans the whole chain and Catalyst can prune what a
query does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import attainment, core, staging
from quotaflow.schemas import ENRICHED_OPPORTUNITIES, MART_SCHEMAS, STAGED_ACTIVITIES, STAGED_TARGETS
from quotaflow.sources.marts import MartStore
from quotaflow.sources.raw import RawTables, load_raw_tables


class SalesModel:
    """Staged, intermediate and mart relations over one set of raw extracts."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "SalesModel":
        return cls(load_raw_tables(spark, tables_dir))

    def materialize(self, folder: str, *names: str) -> "SalesModel":
        """Write the named relations once as Parquet under ``folder`` (a
        shared location, such as one under ``spark.checkpoint.dir``) and read
        them back, so everything downstream scans them instead of recomputing
        them, with short lineage. Name dependencies first, so each is computed
        from its stored inputs."""
        for name in names:
            df = getattr(self, name)
            path = f"{folder.rstrip('/')}/{name}"
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
            setattr(self, name, df.sparkSession.read.schema(df.schema).parquet(path))
            if name == "opportunity_facts":  # the deal fact holds all columns of the enriched deals
                self.enrich_opportunities = self.opportunity_facts.select(*ENRICHED_OPPORTUNITIES.fieldNames())
        return self

    # staging
    @cached_property
    def stage_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw.accounts)

    @cached_property
    def stage_salespeople(self) -> DataFrame:
        return staging.stage_salespeople(self.raw.salespeople)

    @cached_property
    def stage_opportunities(self) -> DataFrame:
        return staging.stage_opportunities(self.raw.opportunities)

    @cached_property
    def stage_activities(self) -> DataFrame:
        return staging.stage_activities(self.raw.activities)

    @cached_property
    def stage_targets(self) -> DataFrame:
        return staging.stage_targets(self.raw.targets)

    # intermediate
    @cached_property
    def enrich_opportunities(self) -> DataFrame:
        return core.enrich_opportunities(self.stage_opportunities, self.stage_accounts, self.stage_salespeople)

    @cached_property
    def activity_rollup(self) -> DataFrame:
        return core.activity_rollup(self.stage_activities)

    # marts
    @cached_property
    def account_dimension(self) -> DataFrame:
        return core.account_dimension(self.stage_accounts)

    @cached_property
    def salesperson_dimension(self) -> DataFrame:
        return core.salesperson_dimension(self.stage_salespeople)

    @cached_property
    def opportunity_facts(self) -> DataFrame:
        return core.facts_of_deals(self.stage_opportunities, self.stage_accounts, self.stage_salespeople, self.activity_rollup)

    @cached_property
    def activity_facts(self) -> DataFrame:
        return core.activity_facts(self.stage_activities, self.enrich_opportunities)

    @cached_property
    def target_attainment(self) -> DataFrame:
        return attainment.target_attainment(self.stage_targets, self.opportunity_facts)

    def office_performance(self, quarter: str) -> DataFrame:
        return attainment.office_performance(self.target_attainment, self.opportunity_facts, quarter)


class StoredMarts(SalesModel):
    """The marts of a store, for reports that read them instead of building
    them from the raw extracts. A mart that isn't stored is an error."""

    def __init__(self, store: MartStore):
        self.store = store

    def _read(self, name: str) -> DataFrame:
        return self.store.read(name, MART_SCHEMAS[name])

    @cached_property
    def salesperson_dimension(self) -> DataFrame:
        return self._read("salesperson_dimension")

    @cached_property
    def opportunity_facts(self) -> DataFrame:
        return self._read("opportunity_facts")

    @cached_property
    def target_attainment(self) -> DataFrame:
        return self._read("target_attainment")

    @property
    def stage_targets(self) -> DataFrame:
        """The targets that attainment was computed for."""
        return self.target_attainment.select(*STAGED_TARGETS.fieldNames())

    @property
    def stage_activities(self) -> DataFrame:
        """The activities that the activity fact was made from."""
        return self._read("activity_facts").select(*STAGED_ACTIVITIES.fieldNames())

    @property
    def enrich_opportunities(self) -> DataFrame:
        """The deal fact, which holds all columns of the enriched deals."""
        return self.opportunity_facts
