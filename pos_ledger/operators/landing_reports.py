"""Reports over the landing batches: deliveries, duplicates, late rows, rejects, terminals.

Reports that need outcomes take the output of ``classify``; every landing row,
failed attempts included, keeps its terminal and location, so failure and
reject rates can be measured per terminal, agent and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pos_ledger.functions.expressions import COMMISSION_RATE, batch_key, clean_text, safe_ratio
from pos_ledger.operators.classify import ACCEPTED, NOT_SUCCESSFUL, REJECTED
from pos_ledger.schemas import LANDING_COLUMNS, SUM_COMMISSION, SUM_MONEY


def _full_row(df: DataFrame, columns=LANDING_COLUMNS):
    return F.struct(*[F.col(c) for c in columns])


def duplicate_txids(landing: DataFrame) -> DataFrame:
    """(logical_date, txid) pairs seen on more than one landing row, with counts."""
    return (
        landing.withColumn("_txid", clean_text("txid"))
        .where(F.col("_txid").isNotNull())
        .groupBy("logical_date", F.col("_txid").alias("txid"))
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(_full_row(landing)).alias("distinct_rows"))
        .where(F.col("occurrences") > 1)
    )


def orphan_terminals(landing: DataFrame, agents: DataFrame) -> DataFrame:
    """Terminal ids in the landing files that no agent owns, with their traffic."""
    owned = agents.where(F.col("terminal_id").isNotNull()).select("terminal_id").distinct()
    return (
        landing.select(clean_text("terminalid").alias("terminal_id"), "logical_date")
        .where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("logical_date").alias("first_date"),
            F.max("logical_date").alias("last_date"),
        )
        .join(owned, "terminal_id", "left_anti")
    )


def late_rows(parsed: DataFrame) -> DataFrame:
    """Per batch day, the rows created on an earlier day."""
    late = parsed.where(F.col("created_at").isNotNull() & (F.to_date("created_at") < F.col("logical_date")))
    return late.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("created_at").alias("earliest_created_at"),
        F.count_if(F.col("status") == "SUCCESS").alias("late_successful"),
    )


def landing_file_inventory(landing: DataFrame) -> DataFrame:
    """Per batch day: files, layout (single, split or mixed), rows and exact repeats."""
    key = batch_key("logical_date")
    single_name = F.concat(F.lit("lnd_"), key, F.lit(".csv"))
    split_name = F.col("source_file").rlike("^lnd_[0-9]{8}_[0-9]+\\.csv$") & (
        F.substring("source_file", 5, 8) == key
    )
    per_day = landing.groupBy("logical_date").agg(
        F.count_distinct("source_file").alias("files"),
        F.bool_and(F.coalesce(F.col("source_file") == single_name, F.lit(False))).alias("_single"),
        F.bool_and(F.coalesce(split_name, F.lit(False))).alias("_split"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_full_row(landing)).alias("_distinct"),
    )
    layout = (
        F.when((F.col("files") == 1) & F.col("_single"), "single").when(F.col("_split"), "split").otherwise("mixed")
    )
    return per_day.select(
        "logical_date", "files", layout.alias("layout"), "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows")
    )


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Per batch day and reason: rows carrying it and their share of the day's rows."""
    day_rows = classified.groupBy("logical_date").agg(F.count(F.lit(1)).alias("day_rows"))
    by_reason = (
        classified.where(F.size("reasons") > 0)
        .select("logical_date", F.explode(F.array_distinct("reasons")).alias("reason"))
        .groupBy("logical_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return by_reason.join(day_rows, "logical_date").withColumn("share", safe_ratio("rows", "day_rows"))


def unknown_customers_by_day(classified: DataFrame, customers: DataFrame) -> DataFrame:
    """Per batch day: accepted rows, those from phones with no customer record, their value and share."""
    known = customers.where(F.col("customer_phone").isNotNull()).select("customer_phone").distinct().withColumn(
        "_known", F.lit(True)
    )
    unknown = F.col("_known").isNull()
    return (
        classified.where(F.col("outcome") == ACCEPTED)
        .select("logical_date", "customer_phone", "amount")
        .join(known, "customer_phone", "left")
        .groupBy("logical_date")
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count_if(unknown).alias("unknown"),
            F.coalesce(F.sum(F.when(unknown, F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("unknown_amount"),
        )
        .withColumn("share", safe_ratio("unknown", "accepted"))
    )


def outcome_counts():
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == NOT_SUCCESSFUL).alias("failed"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
    ]


def agent_daily_scorecard(classified: DataFrame) -> DataFrame:
    """Per agent and batch day: attempts, failures, rejects, accepted value, fees, commission.

    Expects ``classified`` to carry the agent lookup (``agent_id``).
    """
    accepted = F.col("outcome") == ACCEPTED
    fees = F.coalesce(F.sum(F.when(accepted, F.col("fee_charged"))), F.lit(0)).cast(SUM_MONEY)
    return (
        classified.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id", "logical_date")
        .agg(
            *outcome_counts(),
            F.count_if(accepted).alias("accepted"),
            F.coalesce(F.sum(F.when(accepted, F.col("amount"))), F.lit(0)).cast(SUM_MONEY).alias("accepted_amount"),
            fees.alias("accepted_fees"),
            (fees * F.lit(COMMISSION_RATE)).cast(SUM_COMMISSION).alias("commission"),
        )
    )


def regional_coverage(landing: DataFrame, agents: DataFrame, geography: DataFrame) -> DataFrame:
    """Per location: agents, attempts, failures, attempts per agent, failure rate.

    Every location appears, including those no agent serves. ``landing`` is
    parsed landing with the agent lookup (``geo_id``); an attempt's status
    alone tells whether it failed, so duplicates need not be found.
    """
    agent_counts = agents.where(F.col("geo_id").isNotNull()).groupBy("geo_id").agg(F.count(F.lit(1)).alias("agents"))
    attempts = (
        landing.where(F.col("geo_id").isNotNull())
        .groupBy("geo_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(~F.col("status").eqNullSafe("SUCCESS")).alias("failed"),
        )
    )
    return (
        geography.select("geo_id", "lga", "state", "region")
        .join(agent_counts, "geo_id", "left")
        .join(attempts, "geo_id", "left")
        .select(
            "geo_id",
            "lga",
            "state",
            "region",
            F.coalesce("agents", F.lit(0)).cast("bigint").alias("agents"),
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        )
        .withColumn("attempts_per_agent", safe_ratio("attempts", "agents"))
        .withColumn("failure_rate", safe_ratio("failed", "attempts"))
    )


def terminal_risk(classified: DataFrame, min_attempts: int = 20, factor: float = 1.25) -> DataFrame:
    """Failure and reject rates per terminal against the network rate, with a flag.

    The network rate comes from re-aggregating the per-terminal rows (one
    row per terminal), joined back as a one-row broadcast side.
    """
    per_terminal = (
        classified.where(F.col("terminal_id").isNotNull()).groupBy("terminal_id").agg(*outcome_counts())
    )
    network = per_terminal.agg(
        safe_ratio(F.sum("failed"), F.sum("attempts")).alias("network_failure_rate")
    ).withColumn("_k", F.lit(0))
    return (
        per_terminal.withColumn("_k", F.lit(0))
        .join(F.broadcast(network), "_k")
        .select(
            "terminal_id",
            "attempts",
            "failed",
            "rejected",
            safe_ratio("failed", "attempts").alias("failure_rate"),
            safe_ratio("rejected", "attempts").alias("reject_rate"),
            "network_failure_rate",
        )
        .withColumn(
            "flagged",
            (F.col("attempts") >= min_attempts)
            & F.coalesce(F.col("failure_rate") > F.lit(factor) * F.col("network_failure_rate"), F.lit(False)),
        )
    )


# Reference SQL (DuckDB). Those over classified rows are templates taking the
# classified SQL as `{classified}`.
DUPLICATE_TXIDS_SQL = """
WITH l AS (SELECT *, nullif(trim(txid), '') AS t FROM landing_txn)
SELECT logical_date, t AS txid, count(*) AS occurrences,
  count(DISTINCT (txid, createdat, terminalid, custphone, txntypecode, amount, fee_charged, status,
                  logical_date, source_file)) AS distinct_rows
FROM l WHERE t IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

ORPHAN_TERMINALS_SQL = """
WITH l AS (SELECT nullif(trim(terminalid), '') AS terminal_id, logical_date FROM landing_txn)
SELECT terminal_id, count(*) AS rows, min(logical_date) AS first_date, max(logical_date) AS last_date
FROM l WHERE terminal_id IS NOT NULL
  AND terminal_id NOT IN (SELECT terminal_id FROM dim_agents WHERE terminal_id IS NOT NULL)
GROUP BY 1
"""

LANDING_FILE_INVENTORY_SQL = """
SELECT logical_date, count(DISTINCT source_file) AS files,
  CASE WHEN count(DISTINCT source_file) = 1
         AND bool_and(coalesce(source_file = 'lnd_' || strftime(logical_date, '%Y%m%d') || '.csv', false))
       THEN 'single'
       WHEN bool_and(coalesce(regexp_full_match(source_file, 'lnd_[0-9]{8}_[0-9]+\\.csv')
                     AND substr(source_file, 5, 8) = strftime(logical_date, '%Y%m%d'), false))
       THEN 'split' ELSE 'mixed' END AS layout,
  count(*) AS rows,
  count(*) - count(DISTINCT (txid, createdat, terminalid, custphone, txntypecode, amount, fee_charged,
                             status, logical_date, source_file)) AS repeated_rows
FROM landing_txn GROUP BY 1
"""

LATE_ROWS_TEMPLATE = """
SELECT logical_date, count(*) AS late_rows, min(created_at) AS earliest_created_at,
  count(*) FILTER (WHERE status = 'SUCCESS') AS late_successful
FROM ({parsed}) WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) < logical_date GROUP BY 1
"""

REJECT_REASON_COUNTS_TEMPLATE = """
WITH c AS ({classified}),
d AS (SELECT logical_date, count(*) AS day_rows FROM c GROUP BY 1),
r AS (SELECT logical_date, unnest(list_distinct(reasons)) AS reason FROM c),
n AS (SELECT logical_date, reason, count(*) AS rows FROM r GROUP BY 1, 2)
SELECT n.logical_date, n.reason, n.rows, d.day_rows, n.rows / d.day_rows AS share
FROM n JOIN d USING (logical_date)
"""

UNKNOWN_CUSTOMERS_BY_DAY_TEMPLATE = """
WITH c AS (SELECT *, customer_phone NOT IN (SELECT customer_phone FROM dim_customers
                                           WHERE customer_phone IS NOT NULL) OR customer_phone IS NULL AS unknown
           FROM ({classified}) WHERE outcome = 'fact')
SELECT logical_date, count(*) AS accepted, count(*) FILTER (WHERE unknown) AS unknown,
  CAST(coalesce(sum(amount) FILTER (WHERE unknown), 0) AS DECIMAL(38,2)) AS unknown_amount,
  count(*) FILTER (WHERE unknown) / count(*) AS share
FROM c GROUP BY 1
"""

AGENT_DAILY_SCORECARD_TEMPLATE = """
SELECT agent_id, logical_date, count(*) AS attempts,
  count(*) FILTER (WHERE outcome = 'not_successful') AS failed,
  count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
  count(*) FILTER (WHERE outcome = 'fact') AS accepted,
  CAST(coalesce(sum(amount) FILTER (WHERE outcome = 'fact'), 0) AS DECIMAL(38,2)) AS accepted_amount,
  CAST(coalesce(sum(fee_charged) FILTER (WHERE outcome = 'fact'), 0) AS DECIMAL(38,2)) AS accepted_fees,
  CAST(0.70 * coalesce(sum(fee_charged) FILTER (WHERE outcome = 'fact'), 0) AS DECIMAL(38,4)) AS commission
FROM ({classified}) WHERE agent_id IS NOT NULL GROUP BY 1, 2
"""

REGIONAL_COVERAGE_TEMPLATE = """
WITH c AS (SELECT a.geo_id, k.outcome FROM ({classified}) k
           JOIN (SELECT terminal_id, geo_id FROM (
                   SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY agent_id) AS rn
                   FROM dim_agents WHERE terminal_id IS NOT NULL) WHERE rn = 1) a
             ON k.terminal_id = a.terminal_id
           WHERE a.geo_id IS NOT NULL),
t AS (SELECT geo_id, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'not_successful') AS failed
      FROM c GROUP BY 1),
g AS (SELECT geo_id, count(*) AS agents FROM dim_agents WHERE geo_id IS NOT NULL GROUP BY 1)
SELECT d.geo_id, d.lga, d.state, d.region, coalesce(g.agents, 0) AS agents,
  coalesce(t.attempts, 0) AS attempts, coalesce(t.failed, 0) AS failed,
  CASE WHEN coalesce(g.agents, 0) > 0 THEN coalesce(t.attempts, 0) / g.agents END AS attempts_per_agent,
  CASE WHEN coalesce(t.attempts, 0) > 0 THEN t.failed / t.attempts END AS failure_rate
FROM dim_geography d LEFT JOIN g USING (geo_id) LEFT JOIN t USING (geo_id)
"""

TERMINAL_RISK_TEMPLATE = """
WITH t AS (SELECT terminal_id, count(*) AS attempts,
             count(*) FILTER (WHERE outcome = 'not_successful') AS failed,
             count(*) FILTER (WHERE outcome = 'rejected') AS rejected
           FROM ({classified}) WHERE terminal_id IS NOT NULL GROUP BY 1),
n AS (SELECT sum(failed) / sum(attempts) AS network_failure_rate FROM t)
SELECT terminal_id, attempts, failed, rejected, failed / attempts AS failure_rate,
  rejected / attempts AS reject_rate, network_failure_rate,
  attempts >= 20 AND failed / attempts > 1.25 * network_failure_rate AS flagged
FROM t, n
"""


def _with_classified(template: str) -> str:
    from pos_ledger.operators.classify import CLASSIFIED_LANDING_SQL
    from pos_ledger.operators.parse import PARSED_LANDING_SQL

    return template.format(classified=CLASSIFIED_LANDING_SQL, parsed=PARSED_LANDING_SQL)


LATE_ROWS_SQL = _with_classified(LATE_ROWS_TEMPLATE)
REJECT_REASON_COUNTS_SQL = _with_classified(REJECT_REASON_COUNTS_TEMPLATE)
UNKNOWN_CUSTOMERS_BY_DAY_SQL = _with_classified(UNKNOWN_CUSTOMERS_BY_DAY_TEMPLATE)
AGENT_DAILY_SCORECARD_SQL = _with_classified(AGENT_DAILY_SCORECARD_TEMPLATE)
REGIONAL_COVERAGE_SQL = _with_classified(REGIONAL_COVERAGE_TEMPLATE)
TERMINAL_RISK_SQL = _with_classified(TERMINAL_RISK_TEMPLATE)
