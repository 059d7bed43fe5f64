"""Access to the stored tables of a warehouse folder.

A warehouse root holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a directory of part files). Reading is lazy: nothing is scanned
until an action runs, so Catalyst prunes columns and pushes filters into each
scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LANDING = "landing_txn"
AGENTS = "dim_agents"
CUSTOMERS = "dim_customers"
GEOGRAPHY = "dim_geography"
TXN_TYPES = "dim_txn_types"
SNAPSHOTS = "agent_snapshots"
FLOATS = "agent_floats"
FACT = "fact_txn"
AUDIT = "audit_events"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass
class Dimensions:
    """The four dimensions the load and the views join against."""

    agents: DataFrame
    customers: DataFrame
    geography: DataFrame
    txn_types: DataFrame


@dataclass
class Warehouse:
    """Lazily opened tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def landing(self) -> DataFrame:
        return self.table(LANDING)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    @property
    def agents(self) -> DataFrame:
        return self.table(AGENTS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def geography(self) -> DataFrame:
        return self.table(GEOGRAPHY)

    @property
    def txn_types(self) -> DataFrame:
        return self.table(TXN_TYPES)

    @property
    def snapshots(self) -> DataFrame:
        return self.table(SNAPSHOTS)

    @property
    def floats(self) -> DataFrame:
        return self.table(FLOATS)

    @property
    def audit(self) -> DataFrame:
        return self.table(AUDIT)

    @property
    def dims(self) -> Dimensions:
        return Dimensions(self.agents, self.customers, self.geography, self.txn_types)
