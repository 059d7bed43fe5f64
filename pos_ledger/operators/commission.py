"""Commission settlement, fee revenue and tier economics.

The agent earns 70% of the fee charged. Commission is stored exactly (four
places) on every fact row and rounded to kobo only once, on the payable
total, so a statement never accumulates rounding drift.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.functions.expressions import COMMISSION_RATE, month_start, scheduled_fee
from pos_ledger.schemas import SUM_COMMISSION, SUM_MONEY

# Proposed per-tier commission rates compared against the flat 70%.
PROPOSED_TIER_RATES = {"Bronze": Decimal("0.60"), "Silver": Decimal("0.70"), "Gold": Decimal("0.80")}

# Fees within this many naira of the schedule count as matching it.
FEE_TOLERANCE = Decimal("0.01")


def commission_by_tier(fact: DataFrame) -> DataFrame:
    """Per day and tier (as loaded): commission, transactions and active agents."""
    return fact.groupBy("transaction_date", "tier_level").agg(
        F.sum("agent_commission").cast(SUM_COMMISSION).alias("commission"),
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("agent_id").alias("active_agents"),
    )


def reconcile_commissions(fact: DataFrame, tolerance: Decimal = FEE_TOLERANCE) -> DataFrame:
    """Per agent and day: fees charged against the schedule, off rows, variance, payable."""
    rows = fact.where(F.col("agent_id").isNotNull()).withColumn(
        "_expected", scheduled_fee("txn_type_id", "transaction_amount")
    )
    fee_sum = F.sum("fee_charged")
    expected_sum = F.sum("_expected")
    return rows.groupBy("agent_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        fee_sum.cast(SUM_MONEY).alias("fee_charged"),
        expected_sum.cast(SUM_MONEY).alias("expected_fee"),
        F.count_if(F.abs(F.col("fee_charged") - F.col("_expected")) > F.lit(tolerance)).alias("off_rows"),
        (F.lit(COMMISSION_RATE) * (fee_sum - expected_sum)).cast(SUM_COMMISSION).alias("commission_variance"),
        F.round(F.sum("agent_commission"), 2).cast(SUM_MONEY).alias("commission_payable"),
    )


def monthly_commission_statement(fact: DataFrame) -> DataFrame:
    """Per agent and month: transactions, fees, exact and payable commission."""
    commission = F.sum("agent_commission")
    return (
        fact.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id", month_start("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("fee_charged").cast(SUM_MONEY).alias("fee_total"),
            commission.cast(SUM_COMMISSION).alias("commission_exact"),
            F.round(commission, 2).cast(SUM_MONEY).alias("commission_payable"),
        )
    )


def tier_margins(fact: DataFrame, rates: dict[str, Decimal] | None = None) -> DataFrame:
    """Fee, commission and margin per tier at 70% and at proposed per-tier rates."""
    rates = PROPOSED_TIER_RATES if rates is None else rates
    rate_map = F.create_map(*[x for tier, r in rates.items() for x in (F.lit(tier), F.lit(r))])
    per_tier = (
        fact.where(F.col("tier_level").isNotNull())
        .groupBy("tier_level")
        .agg(F.sum("fee_charged").cast(SUM_MONEY).alias("fee_total"))
    )
    rate = rate_map[F.col("tier_level")]
    c70 = (F.col("fee_total") * F.lit(COMMISSION_RATE)).cast(SUM_COMMISSION)
    proposed = (F.col("fee_total") * rate).cast(SUM_COMMISSION)
    return per_tier.select(
        "tier_level",
        "fee_total",
        c70.alias("commission_70"),
        (F.col("fee_total") - c70).cast(SUM_COMMISSION).alias("margin_70"),
        proposed.alias("commission_proposed"),
        (F.col("fee_total") - proposed).cast(SUM_COMMISSION).alias("margin_proposed"),
    )


def fee_schedule_by_type(fact: DataFrame, tolerance: Decimal = FEE_TOLERANCE) -> DataFrame:
    """Per month and type: rows over and under the schedule, and the excess charged."""
    diff = F.col("fee_charged") - F.col("_expected")
    over = diff > F.lit(tolerance)
    return (
        fact.withColumn("_expected", scheduled_fee("txn_type_id", "transaction_amount"))
        .groupBy(month_start("transaction_date").alias("month"), "txn_type_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(over).alias("over_rows"),
            F.count_if(-diff > F.lit(tolerance)).alias("under_rows"),
            F.coalesce(F.sum(F.when(over, diff)), F.lit(0)).cast(SUM_MONEY).alias("excess_fees"),
        )
    )


def monthly_fee_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Fee revenue, commission and margin by month and state, plus one total row per month."""
    fee = F.sum("fee_charged")
    commission = F.sum("agent_commission")
    return (
        fact.withColumn("month", month_start("transaction_date"))
        .rollup("month", "state")
        .agg(
            fee.cast(SUM_MONEY).alias("fee_revenue"),
            commission.cast(SUM_COMMISSION).alias("commission"),
            (fee - commission).cast(SUM_COMMISSION).alias("margin"),
            F.count(F.lit(1)).alias("txn_count"),
            F.grouping("month").alias("_gm"),
            F.grouping("state").alias("_gs"),
        )
        .where(F.col("_gm") == 0)
        .select(
            "month",
            "state",
            (F.col("_gs") == 1).alias("is_total"),
            "fee_revenue",
            "commission",
            "margin",
            "txn_count",
        )
    )


def tier_as_of_commission(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Monthly commission by the tier each agent held on the transaction date.

    An as-of lookup: the fact is first reduced to one row per (agent, day),
    which bounds the per-agent window by the calendar rather than by the
    agent's traffic. Day rows and snapshot rows are then interleaved per
    agent, and each day takes the tier of the latest snapshot on or before it.
    """
    daily = (
        fact.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id", "transaction_date")
        .agg(F.sum("agent_commission").alias("commission"), F.count(F.lit(1)).alias("txn_count"))
    )
    snaps = snapshots.groupBy("agent_id", "snapshot_date").agg(F.min("tier_level").alias("tier_level"))
    events = daily.select(
        "agent_id",
        F.col("transaction_date").alias("day"),
        F.lit(1).alias("_order"),
        F.lit(None).cast("string").alias("tier_level"),
        "commission",
        "txn_count",
    ).unionByName(
        snaps.select(
            "agent_id",
            F.col("snapshot_date").alias("day"),
            F.lit(0).alias("_order"),
            "tier_level",
            F.lit(None).cast("decimal(28,4)").alias("commission"),
            F.lit(None).cast("bigint").alias("txn_count"),
        )
    )
    upto = Window.partitionBy("agent_id").orderBy("day", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of = (
        events.withColumn("tier_as_of", F.last("tier_level", ignorenulls=True).over(upto))
        .where(F.col("_order") == 1)
    )
    return as_of.groupBy(month_start("day").alias("month"), "tier_as_of").agg(
        F.sum("commission").cast(SUM_COMMISSION).alias("commission"),
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.count_distinct("agent_id").alias("agents"),
    )


# Reference SQL (DuckDB) over `fact_txn` (and `agent_snapshots`).
_SCHEDULE_SQL = """round(CASE
    WHEN txn_type_id = 101 THEN CASE WHEN transaction_amount IS NOT NULL THEN least(transaction_amount * 0.005, 500) END
    WHEN txn_type_id = 102 THEN CASE WHEN transaction_amount IS NOT NULL THEN least(transaction_amount * 0.01, 1000) END
    WHEN txn_type_id = 103 THEN 100
    ELSE 0 END, 2)"""

COMMISSION_BY_TIER_SQL = """
SELECT transaction_date, tier_level, CAST(sum(agent_commission) AS DECIMAL(38,4)) AS commission,
  count(*) AS txn_count, count(DISTINCT agent_id) AS active_agents
FROM fact_txn GROUP BY 1, 2
"""

RECONCILE_COMMISSIONS_SQL = f"""
WITH r AS (SELECT *, {_SCHEDULE_SQL} AS expected FROM fact_txn WHERE agent_id IS NOT NULL)
SELECT agent_id, transaction_date, count(*) AS txn_count,
  CAST(sum(fee_charged) AS DECIMAL(38,2)) AS fee_charged,
  CAST(sum(expected) AS DECIMAL(38,2)) AS expected_fee,
  count(*) FILTER (WHERE abs(fee_charged - expected) > 0.01) AS off_rows,
  CAST(0.70 * (sum(fee_charged) - sum(expected)) AS DECIMAL(38,4)) AS commission_variance,
  CAST(round(sum(agent_commission), 2) AS DECIMAL(38,2)) AS commission_payable
FROM r GROUP BY 1, 2
"""

MONTHLY_COMMISSION_STATEMENT_SQL = """
SELECT agent_id, date_trunc('month', transaction_date)::DATE AS month, count(*) AS txn_count,
  CAST(sum(fee_charged) AS DECIMAL(38,2)) AS fee_total,
  CAST(sum(agent_commission) AS DECIMAL(38,4)) AS commission_exact,
  CAST(round(sum(agent_commission), 2) AS DECIMAL(38,2)) AS commission_payable
FROM fact_txn WHERE agent_id IS NOT NULL GROUP BY 1, 2
"""

TIER_MARGINS_SQL = """
WITH t AS (SELECT tier_level, sum(fee_charged) AS fee_total FROM fact_txn
           WHERE tier_level IS NOT NULL GROUP BY 1),
r AS (SELECT tier_level, fee_total,
        CASE tier_level WHEN 'Bronze' THEN 0.60 WHEN 'Silver' THEN 0.70 WHEN 'Gold' THEN 0.80 END AS rate
      FROM t)
SELECT tier_level, CAST(fee_total AS DECIMAL(38,2)) AS fee_total,
  CAST(fee_total * 0.70 AS DECIMAL(38,4)) AS commission_70,
  CAST(fee_total - fee_total * 0.70 AS DECIMAL(38,4)) AS margin_70,
  CAST(fee_total * rate AS DECIMAL(38,4)) AS commission_proposed,
  CAST(fee_total - fee_total * rate AS DECIMAL(38,4)) AS margin_proposed
FROM r
"""

FEE_SCHEDULE_BY_TYPE_SQL = f"""
WITH r AS (SELECT *, fee_charged - {_SCHEDULE_SQL} AS diff FROM fact_txn)
SELECT date_trunc('month', transaction_date)::DATE AS month, txn_type_id, count(*) AS txn_count,
  count(*) FILTER (WHERE diff > 0.01) AS over_rows,
  count(*) FILTER (WHERE -diff > 0.01) AS under_rows,
  CAST(coalesce(sum(diff) FILTER (WHERE diff > 0.01), 0) AS DECIMAL(38,2)) AS excess_fees
FROM r GROUP BY 1, 2
"""

MONTHLY_FEE_REVENUE_BY_STATE_SQL = """
WITH m AS (SELECT date_trunc('month', transaction_date)::DATE AS month, * FROM fact_txn)
SELECT month, state, false AS is_total, CAST(sum(fee_charged) AS DECIMAL(38,2)) AS fee_revenue,
  CAST(sum(agent_commission) AS DECIMAL(38,4)) AS commission,
  CAST(sum(fee_charged) - sum(agent_commission) AS DECIMAL(38,4)) AS margin, count(*) AS txn_count
FROM m GROUP BY month, state
UNION ALL
SELECT month, NULL, true, CAST(sum(fee_charged) AS DECIMAL(38,2)),
  CAST(sum(agent_commission) AS DECIMAL(38,4)),
  CAST(sum(fee_charged) - sum(agent_commission) AS DECIMAL(38,4)), count(*)
FROM m GROUP BY month
"""

TIER_AS_OF_COMMISSION_SQL = """
WITH s AS (SELECT agent_id, snapshot_date, min(tier_level) AS tier_level FROM agent_snapshots GROUP BY 1, 2),
f AS (SELECT * FROM fact_txn WHERE agent_id IS NOT NULL),
j AS (
  SELECT f.agent_id, f.transaction_date, f.agent_commission,
    (SELECT arg_max(s.tier_level, s.snapshot_date) FROM s
      WHERE s.agent_id = f.agent_id AND s.snapshot_date <= f.transaction_date) AS tier_as_of
  FROM f
)
SELECT date_trunc('month', transaction_date)::DATE AS month, tier_as_of,
  CAST(sum(agent_commission) AS DECIMAL(38,4)) AS commission, count(*) AS txn_count,
  count(DISTINCT agent_id) AS agents
FROM j GROUP BY 1, 2
"""
