"""Validation, deduplication and the per-row outcome of a landing batch.

Every fault a terminal file can carry has a detector here. Each landing row
gets exactly one outcome, in this order of precedence:

* ``not_successful``: status is not exactly SUCCESS (reasons stay empty);
* ``rejected``: at least one reason below holds;
* ``non_financial``: a valid row whose type is not financial;
* ``fact``: everything else, the rows merged into the fact table.

Reasons are listed in a fixed order, so equal rows always carry equal lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.operators.enrich import with_agent, with_customer, with_txn_type

NOT_SUCCESSFUL = "not_successful"
REJECTED = "rejected"
NON_FINANCIAL = "non_financial"
ACCEPTED = "fact"

# Reason codes, in the order they are reported.
REASONS = (
    "missing_txid",
    "missing_terminal",
    "missing_phone",
    "invalid_amount",
    "non_positive_amount",
    "invalid_fee",
    "malformed_timestamp",
    "future_timestamp",
    "invalid_txn_type",
    "unknown_terminal",
    "duplicate_txid",
)

CLASSIFIED_COLUMNS = (
    "txid",
    "created_at",
    "terminal_id",
    "customer_phone",
    "txn_type_id",
    "amount",
    "fee_charged",
    "status",
    "logical_date",
    "source_file",
    "outcome",
    "reasons",
)


def required_rules() -> list[tuple[str, Column]]:
    """Missing id, terminal or phone."""
    return [
        ("missing_txid", F.col("txid").isNull()),
        ("missing_terminal", F.col("terminal_id").isNull()),
        ("missing_phone", F.col("customer_phone").isNull()),
    ]


def amount_rules() -> list[tuple[str, Column]]:
    """Unparsable or non-positive amount; missing or negative fee."""
    return [
        ("invalid_amount", F.col("amount").isNull()),
        ("non_positive_amount", F.col("amount") <= 0),
        ("invalid_fee", F.col("fee_charged").isNull() | (F.col("fee_charged") < 0)),
    ]


def timestamp_rules() -> list[tuple[str, Column]]:
    """Unparsable time, or a time dated after the batch day."""
    return [
        ("malformed_timestamp", F.col("created_at").isNull()),
        ("future_timestamp", F.to_date("created_at") > F.col("logical_date")),
    ]


def reference_rules() -> list[tuple[str, Column]]:
    """Unknown transaction type; a given terminal no agent owns.

    Expects the lookups of :func:`with_references` (``is_financial`` and
    ``agent_id`` are never NULL in a matched dimension row).
    """
    return [
        ("invalid_txn_type", F.col("is_financial").isNull()),
        ("unknown_terminal", F.col("terminal_id").isNotNull() & F.col("agent_id").isNull()),
    ]


def succeeded() -> Column:
    return F.coalesce(F.col("status") == "SUCCESS", F.lit(False))


def reason_list(rules: list[tuple[str, Column]]) -> Column:
    """The codes of the rules that hold, in rule order, as array<string>."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules])
    )


def with_references(parsed: DataFrame, agents, txn_types, geography=None, customers=None) -> DataFrame:
    """Run the lookups every row needs; customers and geography only on request."""
    df = with_agent(parsed, agents, geography)
    if customers is not None:
        df = with_customer(df, customers)
    return with_txn_type(df, txn_types)


def classify(parsed: DataFrame, agents, txn_types, geography=None, customers=None) -> DataFrame:
    """Give every parsed landing row its outcome and reasons.

    Extra lookup columns (agent, location, customer, type) are kept on the
    result so one pass feeds staging, rejects and the fact merge.

    Duplicates: among successful financial rows with no other reason, the
    earliest ``created_at`` per (logical_date, created date, txid) stays;
    ties fall to the remaining columns, so identical repeated rows keep
    exactly one copy. Only such candidates share a window partition: other
    rows are spread by a hash of their content, so the rows with no id
    (about one in eighty) never gather in one task.
    """
    df = with_references(parsed, agents, txn_types, geography, customers)
    successful = succeeded()
    rules = required_rules() + amount_rules() + timestamp_rules() + reference_rules()
    df = df.withColumn("_base_reasons", reason_list(rules))
    candidate = successful & (F.size("_base_reasons") == 0) & F.coalesce(F.col("is_financial"), F.lit(False))
    df = df.withColumn("_candidate", candidate)

    tie_break = [c for c in parsed.columns if c not in ("txid", "logical_date", "created_at")]
    spread = F.xxhash64(*[F.col(c) for c in parsed.columns]).cast("string")
    window = Window.partitionBy(
        "logical_date",
        F.to_date("created_at"),
        F.when(F.col("_candidate"), F.col("txid")).otherwise(spread),
        "_candidate",
    ).orderBy(F.col("created_at").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break])
    is_duplicate = F.col("_candidate") & (F.row_number().over(window) > 1)

    reasons = F.when(is_duplicate, F.array_append("_base_reasons", F.lit("duplicate_txid"))).otherwise(
        F.col("_base_reasons")
    )
    df = df.withColumn(
        "reasons", F.when(successful, reasons).otherwise(F.array().cast("array<string>"))
    )
    outcome = (
        F.when(~successful, F.lit(NOT_SUCCESSFUL))
        .when(F.size("reasons") > 0, F.lit(REJECTED))
        .when(~F.col("is_financial"), F.lit(NON_FINANCIAL))
        .otherwise(F.lit(ACCEPTED))
    )
    return df.withColumn("outcome", outcome).drop("_base_reasons", "_candidate")


def classified_view(classified: DataFrame) -> DataFrame:
    """The public columns of a classified batch."""
    return classified.select(*CLASSIFIED_COLUMNS)


def failures_only(classified: DataFrame) -> DataFrame:
    """``classified`` with no other outcome than ``not_successful``; it is null for the rest.

    The status alone tells it, so whoever only counts failed attempts spares
    Spark the search for duplicates behind the other outcomes.
    """
    return classified.withColumn("outcome", F.when(~succeeded(), F.lit(NOT_SUCCESSFUL)))


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, with their counts."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


# Reference SQL (DuckDB) for the classified landing rows. It needs views
# `landing_txn`, `dim_agents` and `dim_txn_types`; the extra columns agent_id
# and is_financial are those of the lookups.
def _classified_sql() -> str:
    from pos_ledger.operators.parse import PARSED_LANDING_SQL

    reasons = ", ".join(
        f"CASE WHEN coalesce({cond}, false) THEN '{code}' END"
        for code, cond in [
            ("missing_txid", "p.txid IS NULL"),
            ("missing_terminal", "p.terminal_id IS NULL"),
            ("missing_phone", "p.customer_phone IS NULL"),
            ("invalid_amount", "p.amount IS NULL"),
            ("non_positive_amount", "p.amount <= 0"),
            ("invalid_fee", "p.fee_charged IS NULL OR p.fee_charged < 0"),
            ("malformed_timestamp", "p.created_at IS NULL"),
            ("future_timestamp", "CAST(p.created_at AS DATE) > p.logical_date"),
            ("invalid_txn_type", "t.is_financial IS NULL"),
            ("unknown_terminal", "p.terminal_id IS NOT NULL AND a.agent_id IS NULL"),
        ]
    )
    tie = ", ".join(
        f"{c} NULLS FIRST"
        for c in (
            "terminal_id", "customer_phone", "txn_type_id", "amount", "fee_charged", "status",
            "source_file", "raw_createdat", "raw_txntypecode", "raw_amount", "raw_fee_charged",
            "raw_txid", "raw_terminalid", "raw_custphone", "raw_status",
        )
    )
    return f"""
WITH parsed AS ({PARSED_LANDING_SQL}),
agents AS (
  SELECT terminal_id, min(agent_id) AS agent_id FROM dim_agents
  WHERE terminal_id IS NOT NULL GROUP BY terminal_id
),
types AS (
  SELECT txn_type_id, arg_min(is_financial, txn_name) AS is_financial FROM dim_txn_types
  WHERE txn_type_id IS NOT NULL GROUP BY txn_type_id
),
based AS (
  SELECT p.*, a.agent_id, t.is_financial,
         list_filter([{reasons}], lambda x: x IS NOT NULL) AS base_reasons,
         coalesce(p.status = 'SUCCESS', false) AS successful
  FROM parsed p
  LEFT JOIN agents a ON p.terminal_id = a.terminal_id
  LEFT JOIN types t ON p.txn_type_id = t.txn_type_id
),
flagged AS (
  SELECT *, successful AND len(base_reasons) = 0 AND coalesce(is_financial, false) AS candidate
  FROM based
),
ranked AS (
  SELECT *, CASE WHEN candidate THEN row_number() OVER (
      PARTITION BY logical_date, CAST(created_at AS DATE), txid, candidate
      ORDER BY created_at ASC NULLS LAST, {tie}) END AS rn
  FROM flagged
),
reasoned AS (
  SELECT *,
    CASE WHEN NOT successful THEN CAST([] AS VARCHAR[])
         WHEN candidate AND rn > 1 THEN list_append(base_reasons, 'duplicate_txid')
         ELSE base_reasons END AS reasons
  FROM ranked
)
SELECT txid, created_at, terminal_id, customer_phone, txn_type_id, amount, fee_charged, status,
  logical_date, source_file,
  CASE WHEN NOT successful THEN 'not_successful'
       WHEN len(reasons) > 0 THEN 'rejected'
       WHEN NOT is_financial THEN 'non_financial'
       ELSE 'fact' END AS outcome,
  reasons,
  raw_txid, raw_createdat, raw_terminalid, raw_custphone, raw_txntypecode, raw_amount,
  raw_fee_charged, raw_status, agent_id
FROM reasoned
"""


CLASSIFIED_LANDING_SQL = _classified_sql()

CLASSIFY_LANDING_SQL = f"""
SELECT txid, created_at, terminal_id, customer_phone, txn_type_id, amount, fee_charged, status,
  logical_date, source_file, outcome, reasons
FROM ({CLASSIFIED_LANDING_SQL})
"""
