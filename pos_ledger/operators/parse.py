"""Typing of the raw landing text.

Landing files arrive as text. Each value is trimmed, empty text becomes NULL,
and the typed columns are parsed with ``try_`` semantics so one bad value
never aborts a batch under ANSI mode: it becomes NULL and its raw text is
kept next to it for the reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pos_ledger.functions.expressions import (
    clean_text,
    normalize_phone,
    parse_money,
    parse_timestamp,
    parse_whole_number,
)

PARSED_COLUMNS = (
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
    "raw_createdat",
    "raw_txntypecode",
    "raw_amount",
    "raw_fee_charged",
)

# Raw text of the columns the parsed view replaces outright; carried only when
# rejected rows must be stored exactly as received.
EXTRA_RAW_COLUMNS = ("raw_txid", "raw_terminalid", "raw_custphone", "raw_status")


def parse_landing(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Standardise and type the landing text, one output row per input row.

    ``keep_raw`` also carries the untouched text of txid, terminal, phone and
    status, so every one of the eight file columns can be written back as
    received.
    """
    created = clean_text("createdat")
    columns = [
        clean_text("txid").alias("txid"),
        parse_timestamp(created).alias("created_at"),
        clean_text("terminalid").alias("terminal_id"),
        normalize_phone(clean_text("custphone")).alias("customer_phone"),
        parse_whole_number(clean_text("txntypecode")).alias("txn_type_id"),
        parse_money(clean_text("amount")).alias("amount"),
        parse_money(clean_text("fee_charged")).alias("fee_charged"),
        clean_text("status").alias("status"),
        F.col("logical_date"),
        F.col("source_file"),
        F.col("createdat").alias("raw_createdat"),
        F.col("txntypecode").alias("raw_txntypecode"),
        F.col("amount").alias("raw_amount"),
        F.col("fee_charged").alias("raw_fee_charged"),
    ]
    if keep_raw:
        columns += [
            F.col("txid").alias("raw_txid"),
            F.col("terminalid").alias("raw_terminalid"),
            F.col("custphone").alias("raw_custphone"),
            F.col("status").alias("raw_status"),
        ]
    return raw.select(*columns)


def _clean_sql(column: str) -> str:
    ws = " || ".join(f"chr({ord(c)})" for c in "\t\n\r\f\x0b")
    return f"nullif(trim({column}, ' ' || {ws}), '')"


# Reference SQL (DuckDB) for the parsed landing view, over a `landing_txn` view.
PARSED_LANDING_SQL = f"""
SELECT
  {_clean_sql('txid')} AS txid,
  CASE WHEN regexp_full_match({_clean_sql('createdat')}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN try_cast({_clean_sql('createdat')} AS TIMESTAMP) END AS created_at,
  {_clean_sql('terminalid')} AS terminal_id,
  nullif(regexp_replace({_clean_sql('custphone')}, '\\.0$', ''), '') AS customer_phone,
  CASE WHEN regexp_full_match({_clean_sql('txntypecode')}, '[+-]?[0-9]+')
       THEN try_cast({_clean_sql('txntypecode')} AS BIGINT) END AS txn_type_id,
  try_cast({_clean_sql('amount')} AS DECIMAL(18,2)) AS amount,
  try_cast({_clean_sql('fee_charged')} AS DECIMAL(18,2)) AS fee_charged,
  {_clean_sql('status')} AS status,
  logical_date,
  source_file,
  createdat AS raw_createdat,
  txntypecode AS raw_txntypecode,
  amount AS raw_amount,
  fee_charged AS raw_fee_charged,
  txid AS raw_txid,
  terminalid AS raw_terminalid,
  custphone AS raw_custphone,
  status AS raw_status
FROM landing_txn
"""
