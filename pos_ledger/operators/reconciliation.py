"""Delivered transactions held against the fact, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pos_ledger.schemas import SUM_MONEY

#: What a loaded row must have in common with the delivered one.
COMPARED = ("terminal_id", "customer_phone", "txn_type_id", "transaction_amount", "fee_charged")


def reconcile_landing_with_fact(incoming: DataFrame, landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys (transaction_date, transaction_id) whose fact rows are not what the deliveries call for.

    ``incoming`` has the accepted rows in the fact's layout; of several with one
    key the latest logical date counts. Findings: ``not_loaded``, ``repeated``
    (several fact rows), ``changed`` (other values) and ``not_due`` (loaded from
    a delivered day without cause). Days that were never delivered are left alone.

    Both sides are one row per key before they meet, so repeated rows and the
    null ids of a date cost one row each. The list of delivered days, which
    travels to all tasks, is as long as the calendar.
    """
    due = incoming.groupBy("transaction_date", "transaction_id").agg(
        F.max_by(F.struct(*COMPARED), "logical_date").alias("due")
    )
    delivered = landing.select("logical_date", F.lit(True).alias("_delivered")).distinct()
    loaded = (
        fact.join(F.broadcast(delivered), "logical_date", "left")
        .groupBy(F.col("transaction_date").alias("_date"), F.col("transaction_id").alias("_id"))
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("transaction_amount").alias("fact_amount"),
            F.min(F.struct(*COMPARED)).alias("loaded"),
            F.max("_delivered").alias("_delivered"),
        )
    )
    both = due.join(loaded, (F.col("transaction_date") == F.col("_date")) & (F.col("transaction_id") == F.col("_id")), "full")
    is_due = F.col("due").isNotNull()
    same = [F.col(f"due.{c}").eqNullSafe(F.col(f"loaded.{c}")) for c in COMPARED]
    all_same = same[0]
    for one in same[1:]:
        all_same = all_same & one
    finding = (
        F.when(is_due & F.col("fact_rows").isNull(), "not_loaded")
        .when(is_due & (F.col("fact_rows") > 1), "repeated")
        .when(is_due & ~all_same, "changed")
        .when(~is_due & F.col("_delivered"), "not_due")
    )
    return both.withColumn("finding", finding).where("finding is not null").select(
        F.coalesce("transaction_date", "_date").alias("transaction_date"),
        F.coalesce("transaction_id", "_id").alias("transaction_id"),
        "finding",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("due.transaction_amount", F.lit(0)).cast(SUM_MONEY).alias("due_amount"),
        F.coalesce("fact_amount", F.lit(0)).cast(SUM_MONEY).alias("fact_amount"),
    )


# Reference SQL (DuckDB); `{due}` gives the delivered rows that the fact should hold, one per key.
RECONCILE_LANDING_WITH_FACT_SQL = """
WITH d AS (SELECT * FROM ({due})), f AS (
  SELECT transaction_date, transaction_id, count(*) AS n, coalesce(sum(transaction_amount), 0) AS amount,
    bool_or(logical_date IN (SELECT logical_date FROM landing_txn)) AS delivered
  FROM fact_txn GROUP BY 1, 2
), found AS (
  SELECT coalesce(d.transaction_date, f.transaction_date) AS transaction_date,
    coalesce(d.transaction_id, f.transaction_id) AS transaction_id,
    CASE WHEN d.transaction_date IS NOT NULL AND f.n IS NULL THEN 'not_loaded'
         WHEN d.transaction_date IS NOT NULL AND f.n > 1 THEN 'repeated'
         WHEN d.transaction_date IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM fact_txn x WHERE x.transaction_date = d.transaction_date AND x.transaction_id = d.transaction_id
             AND x.terminal_id IS NOT DISTINCT FROM d.terminal_id AND x.customer_phone IS NOT DISTINCT FROM d.customer_phone
             AND x.txn_type_id IS NOT DISTINCT FROM d.txn_type_id AND x.fee_charged IS NOT DISTINCT FROM d.fee_charged
             AND x.transaction_amount IS NOT DISTINCT FROM d.transaction_amount) THEN 'changed'
         WHEN d.transaction_date IS NULL AND f.delivered THEN 'not_due' END AS finding,
    coalesce(f.n, 0) AS fact_rows, coalesce(d.transaction_amount, 0) AS due_amount, coalesce(f.amount, 0) AS fact_amount
  FROM d FULL JOIN f ON d.transaction_date = f.transaction_date AND d.transaction_id = f.transaction_id
)
SELECT * FROM found WHERE finding IS NOT NULL
"""
