"""Customer views: profiles, group patterns, cohorts and risk screens."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.functions.expressions import kyc_or_default, month_start
from pos_ledger.operators.enrich import customer_lookup
from pos_ledger.operators.ranking import lower_median
from pos_ledger.schemas import SUM_MONEY
from pos_ledger.sources.workspace import stored

# Daily value above which a customer without approved KYC is flagged.
UNVERIFIED_DAILY_LIMIT = Decimal("50000.00")


def _with_phone(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_phone").isNotNull())


def customer_360(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One profile per phone: activity, value, first/last seen, terminals, days, registration."""
    registered = (
        customers.where(F.col("customer_phone").isNotNull())
        .select("customer_phone")
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    profile = _with_phone(fact).groupBy("customer_phone").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("transaction_amount").cast(SUM_MONEY).alias("total_amount"),
        F.min("transaction_timestamp").alias("first_seen"),
        F.max("transaction_timestamp").alias("last_seen"),
        F.count_distinct("terminal_id").alias("distinct_terminals"),
        F.count_distinct("transaction_date").alias("active_days"),
    )
    return profile.join(registered, "customer_phone", "left").withColumn(
        "registered", F.coalesce("registered", F.lit(False))
    )


def customer_patterns(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Counts, value, mean and distinct customers by KYC status, account type and type.

    The fact is summed per phone before it meets the customers, so rows
    without a phone are a handful there, not one busy key.
    """
    accounts = customer_lookup(customers).select("customer_phone", "account_type")
    per_phone = fact.groupBy("customer_phone", "kyc_status", "transaction_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("transaction_amount").alias("_amount")
    )
    total, count = F.sum("_amount"), F.sum("_rows")
    return (
        per_phone.join(accounts, "customer_phone", "left")
        .groupBy("kyc_status", "account_type", "transaction_name")
        .agg(
            count.alias("txn_count"),
            total.cast(SUM_MONEY).alias("total_amount"),
            (total.cast("double") / count).alias("mean_amount"),
            F.count("customer_phone").alias("distinct_customers"),
        )
    )


def kyc_upgrade_candidates(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Phones without approved KYC whose total value is at least the median of the approved ones.

    The status is the current one of the customer with the smallest id, and
    ``UNREGISTERED`` for unknown phones. Of two middle values the lower one is
    the bar. Without approved phones there are no candidates.
    """
    per_phone = _with_phone(fact).groupBy("customer_phone").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast(SUM_MONEY).alias("total_amount"),
        F.count_distinct("transaction_date").alias("active_days"),
    )
    status = kyc_or_default("customer_kyc_status")
    profiles = stored(
        per_phone.join(customer_lookup(customers), "customer_phone", "left").select(
            "customer_phone", status.alias("kyc_status"), "txn_count", "total_amount", "active_days"
        ),
        "kyc_upgrade_candidates",
    )
    approved = F.col("kyc_status") == "APPROVED"
    bar = lower_median(profiles.where(approved), "total_amount")
    return profiles.where(~approved).join(F.broadcast(bar), F.col("total_amount") >= F.col("median")).drop("median")


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Phones by first transaction month, and how many are active in each later month."""
    monthly = _with_phone(fact).select("customer_phone", month_start("transaction_date").alias("month")).distinct()
    cohorts = monthly.groupBy("customer_phone").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        monthly.join(cohorts, "customer_phone")
        .groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "active_customers", "cohort_size")
    )


def new_vs_repeat_customers(fact: DataFrame) -> DataFrame:
    """Per day: active phones, phones seen for the first time, and returning phones."""
    daily = _with_phone(fact).select("customer_phone", "transaction_date").distinct()
    first = daily.groupBy("customer_phone").agg(F.min("transaction_date").alias("_first"))
    return (
        daily.join(first, "customer_phone")
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if(F.col("transaction_date") == F.col("_first")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))
    )


def multi_terminal_customers(fact: DataFrame, min_terminals: int = 4) -> DataFrame:
    """Phones using at least ``min_terminals`` different terminals on one day."""
    return (
        _with_phone(fact)
        .where(F.col("terminal_id").isNotNull())
        .groupBy("transaction_date", "customer_phone")
        .agg(
            F.count_distinct("terminal_id").alias("terminals"),
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("transaction_amount").cast(SUM_MONEY).alias("total_amount"),
        )
        .where(F.col("terminals") >= min_terminals)
    )


def unverified_over_limit(fact: DataFrame, daily_limit: Decimal = UNVERIFIED_DAILY_LIMIT) -> DataFrame:
    """Customers without approved KYC whose daily total exceeds ``daily_limit``."""
    not_approved = F.coalesce(F.col("kyc_status") != "APPROVED", F.lit(True))
    return (
        _with_phone(fact)
        .where(not_approved)
        .groupBy("transaction_date", "customer_phone")
        .agg(
            F.sum("transaction_amount").cast(SUM_MONEY).alias("daily_total"),
            F.count(F.lit(1)).alias("txn_count"),
        )
        .where(F.col("daily_total") > F.lit(daily_limit))
    )


def velocity_bursts(fact: DataFrame, span_minutes: int = 10, min_count: int = 5) -> DataFrame:
    """Phones with at least ``min_count`` transactions in [t, t + span] for some row time t.

    Each row is placed in its span-wide time bucket and copied into the
    previous bucket as look-ahead, so every window [t, t + span] lies inside
    one (phone, bucket) group. The range-frame count then runs per group:
    a phone with heavy traffic is split by time across many tasks instead of
    landing in one.
    """
    span_us = span_minutes * 60 * 1_000_000
    micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', transaction_timestamp)"
    )
    rows = (
        _with_phone(fact)
        .where(F.col("transaction_timestamp").isNotNull())
        .select("customer_phone", F.col("transaction_timestamp").alias("start_ts"), micros.alias("_us"))
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(span_us)))
    )
    placed = rows.withColumn(
        "_copy", F.explode(F.array(F.struct(F.lit(True).alias("home"), F.col("_bucket").alias("b")),
                                   F.struct(F.lit(False).alias("home"), (F.col("_bucket") - 1).alias("b"))))
    ).select("customer_phone", "start_ts", "_us", F.col("_copy.home").alias("_home"), F.col("_copy.b").alias("_b"))
    frame = Window.partitionBy("customer_phone", "_b").orderBy("_us").rangeBetween(Window.currentRow, span_us)
    return (
        placed.withColumn("burst_count", F.count(F.lit(1)).over(frame))
        .where(F.col("_home") & (F.col("burst_count") >= min_count))
        .select("customer_phone", "start_ts", "burst_count")
        .distinct()
    )


# Reference SQL (DuckDB) over `fact_txn` and `dim_customers`.
CUSTOMER_360_SQL = """
SELECT customer_phone, count(*) AS txn_count, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount,
  min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen,
  count(DISTINCT terminal_id) AS distinct_terminals, count(DISTINCT transaction_date) AS active_days,
  customer_phone IN (SELECT customer_phone FROM dim_customers WHERE customer_phone IS NOT NULL) AS registered
FROM fact_txn WHERE customer_phone IS NOT NULL GROUP BY customer_phone
"""

CUSTOMER_PATTERNS_SQL = """
WITH c AS (SELECT customer_phone, account_type FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_phone ORDER BY customer_id) AS rn
             FROM dim_customers WHERE customer_phone IS NOT NULL) WHERE rn = 1)
SELECT f.kyc_status, c.account_type, f.transaction_name, count(*) AS txn_count,
  CAST(sum(f.transaction_amount) AS DECIMAL(38,2)) AS total_amount,
  CAST(sum(f.transaction_amount) AS DOUBLE) / count(*) AS mean_amount,
  count(DISTINCT f.customer_phone) AS distinct_customers
FROM fact_txn f LEFT JOIN c ON f.customer_phone = c.customer_phone
GROUP BY 1, 2, 3
"""

CUSTOMER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_phone, date_trunc('month', transaction_date)::DATE AS month
           FROM fact_txn WHERE customer_phone IS NOT NULL),
c AS (SELECT customer_phone, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
  CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
  count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (customer_phone) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

NEW_VS_REPEAT_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT customer_phone, transaction_date FROM fact_txn WHERE customer_phone IS NOT NULL),
f AS (SELECT customer_phone, min(transaction_date) AS first_date FROM d GROUP BY 1)
SELECT transaction_date, count(*) AS active_customers,
  count(*) FILTER (WHERE transaction_date = first_date) AS new_customers,
  count(*) - count(*) FILTER (WHERE transaction_date = first_date) AS returning_customers
FROM d JOIN f USING (customer_phone) GROUP BY 1
"""

MULTI_TERMINAL_CUSTOMERS_SQL = """
SELECT transaction_date, customer_phone, count(DISTINCT terminal_id) AS terminals, count(*) AS txn_count,
  CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
FROM fact_txn WHERE customer_phone IS NOT NULL AND terminal_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT terminal_id) >= 4
"""

UNVERIFIED_OVER_LIMIT_SQL = """
SELECT transaction_date, customer_phone, CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS daily_total,
  count(*) AS txn_count
FROM fact_txn WHERE customer_phone IS NOT NULL AND kyc_status IS DISTINCT FROM 'APPROVED'
GROUP BY 1, 2 HAVING sum(transaction_amount) > 50000.00
"""

VELOCITY_BURSTS_SQL = """
WITH r AS (SELECT customer_phone, transaction_timestamp AS ts FROM fact_txn
           WHERE customer_phone IS NOT NULL AND transaction_timestamp IS NOT NULL),
c AS (SELECT customer_phone, ts, count(*) OVER (PARTITION BY customer_phone ORDER BY ts
        RANGE BETWEEN CURRENT ROW AND INTERVAL 10 MINUTE FOLLOWING) AS burst_count FROM r)
SELECT DISTINCT customer_phone, ts AS start_ts, burst_count FROM c WHERE burst_count >= 5
"""

KYC_UPGRADE_CANDIDATES_SQL = """
WITH c AS (
  SELECT customer_phone, arg_min_null(kyc_status, customer_id) AS kyc_status FROM dim_customers GROUP BY 1
), p AS (
  SELECT f.customer_phone, coalesce(any_value(c.kyc_status), 'UNREGISTERED') AS kyc_status, count(*) AS txn_count,
    CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(38,2)) AS total_amount, count(DISTINCT transaction_date) AS active_days
  FROM fact_txn f LEFT JOIN c ON f.customer_phone = c.customer_phone WHERE f.customer_phone IS NOT NULL GROUP BY 1
)
SELECT * FROM p WHERE kyc_status <> 'APPROVED'
  AND total_amount >= (SELECT quantile_disc(total_amount, 0.5) FROM p WHERE kyc_status = 'APPROVED')
"""
