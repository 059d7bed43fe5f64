"""Named business views over the fact and dimensions, for SQL users.

Each view is registered as a temporary view over the lazily read tables, so
a SQL query against it is planned by Catalyst together with the view body:
filters on the view reach the fact's date partitions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pos_ledger.operators import agents, briefs, commission, customers, enrich, landing_reports, liquidity
from pos_ledger.operators.parse import parse_landing
from pos_ledger.plans.daily_load import classify_batch
from pos_ledger.sources.tables import Dimensions


def business_views(
    fact: DataFrame, dims: Dimensions, as_of: dt.date | None = None, landing: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Views by name; dormancy needs the day ``as_of``, terminal risk and coverage need raw ``landing``."""
    views = {
        "fact_txn": fact,
        "dim_agents": dims.agents,
        "dim_customers": dims.customers,
        "dim_geography": dims.geography,
        "dim_txn_types": dims.txn_types,
        "v_fact_with_dimensions": enrich.fact_with_dimensions(fact, dims.agents, dims.geography, dims.customers),
        "v_top_terminals": agents.top_terminals(fact),
        "v_daily_liquidity_by_state": liquidity.daily_liquidity(fact, "state"),
        "v_daily_liquidity_by_cluster": liquidity.daily_liquidity(fact, "cluster"),
        "v_liquidity_rollup": liquidity.liquidity_rollup(fact),
        "v_commission_by_tier": commission.commission_by_tier(fact),
        "v_reconcile_commissions": commission.reconcile_commissions(fact),
        "v_tier_margins": commission.tier_margins(fact),
        "v_customer_patterns": customers.customer_patterns(fact, dims.customers),
        "v_unverified_over_limit": customers.unverified_over_limit(fact),
        "v_underperforming_agents": agents.underperforming_agents(fact, dims.agents),
    }
    if as_of is not None:
        views["v_dormant_agents"] = agents.dormant_agents(fact, dims.agents, as_of)
    if landing is not None:
        views["v_terminal_risk"] = landing_reports.terminal_risk(classify_batch(landing, dims))
        attempts = enrich.with_agent(parse_landing(landing), dims.agents)
        views["v_regional_coverage"] = landing_reports.regional_coverage(attempts, dims.agents, dims.geography)
        risk, coverage = views["v_terminal_risk"], views["v_regional_coverage"]
        views["v_network_risk_brief"] = briefs.network_risk_brief(fact, dims.agents, risk)
        if as_of is not None:
            brief = briefs.regional_operations_brief(fact, dims.agents, dims.geography, coverage, risk, as_of)
            views["v_regional_operations_brief"] = brief
    return views


def register_views(
    spark: SparkSession, fact: DataFrame, dims: Dimensions, as_of: dt.date | None = None, landing: DataFrame | None = None
) -> list[str]:
    """Create or replace every business view; returns their names."""
    views = business_views(fact, dims, as_of, landing)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def view_catalog(spark: SparkSession, names: list[str]) -> DataFrame:
    """The registered views with their columns and the rows that each returns."""
    views = [(name, spark.table(name)) for name in names]
    counted = [
        view.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("view_name"), F.lit(", ".join(view.columns)).alias("columns"), "n_rows"
        )
        for name, view in views
    ]
    return reduce(DataFrame.unionByName, counted)
