"""What failed attempts cost: customers who succeeded later, went to another terminal, or gave up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.operators.classify import ACCEPTED, NOT_SUCCESSFUL
from pos_ledger.schemas import SUM_MONEY


def lost_business_after_failures(classified: DataFrame, hours: int = 24) -> DataFrame:
    """Per terminal: failed attempts, those made good there or elsewhere within ``hours``, and what was lost.

    An attempt is made good by an accepted transaction of the same customer and
    type that was created after it. ``classified`` has each delivered row once.

    Time is cut into spans of ``hours``, and successes are copied into the span
    before theirs. So every look ahead stays within one (customer, type, span),
    and a customer with very many rows is split by time.
    """
    span = hours * 3_600_000_000
    known = F.col("terminal_id").isNotNull() & F.col("customer_phone").isNotNull() & F.col("created_at").isNotNull()
    good = F.col("outcome") == ACCEPTED
    failed = (F.col("outcome") == NOT_SUCCESSFUL) & F.col("is_financial") & (F.to_date("created_at") <= F.col("logical_date"))
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', created_at)")
    rows = classified.where(known & (good | failed)).select(
        "terminal_id", "customer_phone", "txn_type_id", "amount", good.alias("good"), at.alias("at")
    )
    home = F.floor(F.col("at") / span)
    rows = rows.withColumn("span", F.explode(F.when(F.col("good"), F.array(home, home - 1)).otherwise(F.array(home))))
    key = ["customer_phone", "txn_type_id", "span"]

    def later(*group: str):
        ahead = Window.partitionBy(*group).orderBy("at").rangeBetween(1, span)
        return F.count_if("good").over(ahead) > 0

    found = rows.withColumns({"here": later(*key, "terminal_id"), "anywhere": later(*key)}).where("not good")
    lost = ~F.col("anywhere")
    return found.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_if("here").alias("recovered_here"),
        F.count_if(F.col("anywhere") & ~F.col("here")).alias("recovered_elsewhere"),
        F.count_if(lost).alias("lost"),
        F.coalesce(F.sum(F.when(lost & (F.col("amount") > 0), F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("lost_amount"),
    )


def _lost_business_sql() -> str:
    from pos_ledger.operators.classify import CLASSIFIED_LANDING_SQL

    once = f"WITH landing_txn AS (SELECT DISTINCT * FROM main.landing_txn) SELECT * FROM ({CLASSIFIED_LANDING_SQL})"
    later = """g.customer_phone = l.customer_phone AND g.txn_type_id = l.txn_type_id
    AND g.created_at > l.created_at AND g.created_at <= l.created_at + INTERVAL 24 HOUR"""
    return f"""
WITH c AS MATERIALIZED (SELECT * FROM ({once}) WHERE terminal_id IS NOT NULL AND customer_phone IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT * FROM c WHERE outcome = 'fact'),
l AS (SELECT * FROM c WHERE outcome = 'not_successful' AND created_at::DATE <= logical_date
  AND txn_type_id IN (SELECT txn_type_id FROM dim_txn_types WHERE is_financial)),
f AS (SELECT terminal_id, amount, EXISTS (SELECT 1 FROM g WHERE {later} AND g.terminal_id = l.terminal_id) AS here,
  EXISTS (SELECT 1 FROM g WHERE {later}) AS anywhere FROM l)
SELECT terminal_id, count(*), count(*) FILTER (WHERE here), count(*) FILTER (WHERE anywhere AND NOT here),
  count(*) FILTER (WHERE NOT anywhere), coalesce(sum(amount) FILTER (WHERE NOT anywhere AND amount > 0), 0)
FROM f GROUP BY 1
"""


# Reference SQL (DuckDB).
LOST_BUSINESS_SQL = _lost_business_sql()
