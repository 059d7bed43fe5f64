"""Dimension lookups and the landing-to-staging enrichment.

Every lookup is a left equi-join: NULL keys never match and an unmatched row
survives with NULL attributes. Each dimension is first reduced to one row per
join key (the smallest primary key wins), so a lookup can never multiply fact
rows, even when two agents share a terminal or two customers share a phone.

Join strategy: geography (about 180 rows) and transaction types (a handful)
never grow, so they are broadcast explicitly. Agents and customers grow with
the network, so they carry no hint; Spark broadcasts them only while their
measured size stays under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides, with adaptive execution splitting a hot
terminal or phone across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pos_ledger.functions.expressions import agent_commission, kyc_or_default
from pos_ledger.schemas import FACT_SCHEMA


def agent_lookup(agents: DataFrame, geography: DataFrame | None = None) -> DataFrame:
    """One row per terminal_id: the owning agent with the smallest agent_id.

    With ``geography``, the agent's location cluster and state are attached
    (NULL when the agent has no geo_id or it points at no location).
    """
    first = F.min(F.struct("agent_id", "agent_name", "tier_level", "geo_id", "business_name"))
    lookup = (
        agents.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(first.alias("a"))
        .select(
            "terminal_id",
            F.col("a.agent_id").alias("agent_id"),
            F.col("a.agent_name").alias("agent_name"),
            F.col("a.tier_level").alias("tier_level"),
            F.col("a.geo_id").alias("geo_id"),
            F.col("a.business_name").alias("business_name"),
        )
        .hint("rebalance")
    )
    if geography is not None:
        lookup = with_geography(lookup, geography)
    return lookup


def geography_lookup(geography: DataFrame) -> DataFrame:
    """One row per geo_id with its cluster, LGA, state and region."""
    first = F.min(F.struct("location_cluster", "lga", "state", "region"))
    return (
        geography.where(F.col("geo_id").isNotNull())
        .groupBy("geo_id")
        .agg(first.alias("g"))
        .select("geo_id", "g.location_cluster", "g.lga", "g.state", "g.region")
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """One row per customer_phone: the customer with the smallest customer_id."""
    first = F.min(F.struct("customer_id", "kyc_status", "account_type"))
    return (
        customers.where(F.col("customer_phone").isNotNull())
        .groupBy("customer_phone")
        .agg(first.alias("c"))
        .select(
            "customer_phone",
            F.col("c.customer_id").alias("customer_id"),
            F.col("c.kyc_status").alias("customer_kyc_status"),
            F.col("c.account_type").alias("account_type"),
        )
        .hint("rebalance")
    )


def txn_type_lookup(txn_types: DataFrame) -> DataFrame:
    """One row per txn_type_id with its name, direction and financial flag."""
    first = F.min(F.struct("txn_name", "direction", "is_financial"))
    return (
        txn_types.where(F.col("txn_type_id").isNotNull())
        .groupBy("txn_type_id")
        .agg(first.alias("t"))
        .select(
            "txn_type_id",
            F.col("t.txn_name").alias("transaction_name"),
            F.col("t.direction").alias("direction"),
            F.col("t.is_financial").alias("is_financial"),
        )
    )


def successful(df: DataFrame) -> DataFrame:
    """Attempts whose status is exactly SUCCESS (case matters; a NULL status is dropped)."""
    return df.where(F.col("status") == "SUCCESS")


def financial_only(df: DataFrame) -> DataFrame:
    """Rows whose transaction type is financial (needs the type lookup's ``is_financial``)."""
    return df.where(F.col("is_financial"))


def with_geography(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Attach cluster, LGA, state and region by the row's ``geo_id`` (a NULL or unknown id gives NULLs)."""
    return df.join(F.broadcast(geography_lookup(geography)), "geo_id", "left")


def with_agent(df: DataFrame, agents: DataFrame, geography: DataFrame | None = None) -> DataFrame:
    """Attach the owning agent (and its location) by terminal_id."""
    return df.join(agent_lookup(agents, geography), "terminal_id", "left")


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the registered customer's KYC status and account type by phone."""
    return df.join(customer_lookup(customers), "customer_phone", "left")


def with_txn_type(df: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Attach the transaction type's name, direction and financial flag."""
    return df.join(F.broadcast(txn_type_lookup(txn_types)), "txn_type_id", "left")


def to_fact_columns(df: DataFrame) -> DataFrame:
    """Project an enriched, parsed landing frame onto the staging/fact layout."""
    mapping = {
        "transaction_id": F.col("txid"),
        "transaction_timestamp": F.col("created_at"),
        "agent_name": F.col("agent_name"),
        "terminal_id": F.col("terminal_id"),
        "location_cluster": F.col("location_cluster"),
        "state": F.col("state"),
        "customer_phone": F.col("customer_phone"),
        "kyc_status": kyc_or_default("customer_kyc_status"),
        "transaction_name": F.col("transaction_name"),
        "direction": F.col("direction"),
        "transaction_amount": F.col("amount"),
        "fee_charged": F.col("fee_charged"),
        "agent_commission": agent_commission("fee_charged"),
        "transaction_date": F.to_date("created_at"),
        "logical_date": F.col("logical_date"),
        "agent_id": F.col("agent_id"),
        "tier_level": F.col("tier_level"),
        "txn_type_id": F.col("txn_type_id"),
    }
    return df.select(
        *[mapping[f.name].cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )


def staging_columns(df: DataFrame) -> DataFrame:
    """The staging/fact layout of an enriched frame (see ``to_fact_columns``)."""
    return to_fact_columns(df)


def enrich(parsed: DataFrame, agents, geography, customers, txn_types) -> DataFrame:
    """The landing-to-staging query: successful rows, all four lookups, commission.

    Does no validation and no deduplication; the status filter runs before
    the joins so only successful attempts are shuffled.
    """
    enriched = with_txn_type(
        with_customer(with_agent(successful(parsed), agents, geography), customers), txn_types
    )
    return staging_columns(enriched)


def fact_with_dimensions(fact: DataFrame, agents, geography, customers) -> DataFrame:
    """Re-attach business name, location and account type to each fact row."""
    agent = agent_lookup(agents).select("terminal_id", "business_name", "geo_id")
    geo = geography_lookup(geography).select("geo_id", "lga", "region")
    customer = customer_lookup(customers).select("customer_phone", "account_type")
    return (
        fact.select(
            "transaction_id", "transaction_date", "terminal_id", "customer_phone", "transaction_amount"
        )
        .join(agent, "terminal_id", "left")
        .join(F.broadcast(geo), "geo_id", "left")
        .join(customer, "customer_phone", "left")
        .select(
            "transaction_id",
            "transaction_date",
            "terminal_id",
            "customer_phone",
            "transaction_amount",
            "business_name",
            "geo_id",
            "lga",
            "region",
            "account_type",
        )
    )


# Reference SQL (DuckDB). `_ENRICH_TEMPLATE` enriches parsed rows taken from
# `{rows}` (a subquery with the parsed landing columns).
_ENRICH_TEMPLATE = """
SELECT p.txid AS transaction_id, p.created_at AS transaction_timestamp, a.agent_name, p.terminal_id,
  g.location_cluster, g.state, p.customer_phone, coalesce(c.kyc_status, 'UNREGISTERED') AS kyc_status,
  t.txn_name AS transaction_name, t.direction, p.amount AS transaction_amount, p.fee_charged,
  CAST(p.fee_charged * 0.70 AS DECIMAL(18,4)) AS agent_commission,
  CAST(p.created_at AS DATE) AS transaction_date, p.logical_date, a.agent_id, a.tier_level, p.txn_type_id
FROM ({rows}) p
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY agent_id) AS rn
           FROM dim_agents WHERE terminal_id IS NOT NULL) WHERE rn = 1) a ON p.terminal_id = a.terminal_id
LEFT JOIN dim_geography g ON a.geo_id = g.geo_id
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_phone ORDER BY customer_id) AS rn
           FROM dim_customers WHERE customer_phone IS NOT NULL) WHERE rn = 1) c ON p.customer_phone = c.customer_phone
LEFT JOIN dim_txn_types t ON p.txn_type_id = t.txn_type_id
"""


def enrich_sql(rows: str) -> str:
    return _ENRICH_TEMPLATE.format(rows=rows)


def _successful_parsed_sql() -> str:
    from pos_ledger.operators.parse import PARSED_LANDING_SQL

    return f"SELECT * FROM ({PARSED_LANDING_SQL}) WHERE status = 'SUCCESS'"


ENRICH_LANDING_SQL = enrich_sql(_successful_parsed_sql())

FACT_WITH_DIMENSIONS_SQL = """
SELECT f.transaction_id, f.transaction_date, f.terminal_id, f.customer_phone, f.transaction_amount,
  a.business_name, a.geo_id, g.lga, g.region, c.account_type
FROM fact_txn f
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY agent_id) AS rn
           FROM dim_agents WHERE terminal_id IS NOT NULL) WHERE rn = 1) a ON f.terminal_id = a.terminal_id
LEFT JOIN dim_geography g ON a.geo_id = g.geo_id
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_phone ORDER BY customer_id) AS rn
           FROM dim_customers WHERE customer_phone IS NOT NULL) WHERE rn = 1) c ON f.customer_phone = c.customer_phone
"""
