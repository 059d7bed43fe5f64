"""Declared schemas of the landing files, dimensions, fact, rejects and audit log.

Money is decimal (never binary float); the commission carries four places
because it is 70% of a two-place fee and is rounded only when paid out.
Terminal timestamps carry no zone (timestamp_ntz); audit times are UTC
instants (timestamp).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
COMMISSION = T.DecimalType(18, 4)
SUM_MONEY = T.DecimalType(38, 2)
SUM_COMMISSION = T.DecimalType(38, 4)

# The eight columns of a landing file, in file order. Files are read by
# position, so a header saying `txnid` instead of `txid` reads the same.
LANDING_FILE_COLUMNS = (
    "txid",
    "createdat",
    "terminalid",
    "custphone",
    "txntypecode",
    "amount",
    "fee_charged",
    "status",
)

LANDING_FILE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LANDING_FILE_COLUMNS]
)

# Landing table: the file text plus the batch day and the file it came from.
LANDING_SCHEMA = T.StructType(
    list(LANDING_FILE_SCHEMA.fields)
    + [
        T.StructField("logical_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

DIM_AGENTS_SCHEMA = T.StructType(
    [
        T.StructField("agent_id", T.LongType(), True),
        T.StructField("agent_name", T.StringType(), True),
        T.StructField("business_name", T.StringType(), True),
        T.StructField("terminal_id", T.StringType(), True),
        T.StructField("tier_level", T.StringType(), True),
        T.StructField("signup_date", T.DateType(), True),
        T.StructField("geo_id", T.LongType(), True),
    ]
)

DIM_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_phone", T.StringType(), True),
        T.StructField("kyc_status", T.StringType(), True),
        T.StructField("account_type", T.StringType(), True),
        T.StructField("registration_date", T.DateType(), True),
    ]
)

DIM_GEOGRAPHY_SCHEMA = T.StructType(
    [
        T.StructField("geo_id", T.LongType(), True),
        T.StructField("location_cluster", T.StringType(), True),
        T.StructField("lga", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
    ]
)

DIM_TXN_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("txn_type_id", T.LongType(), True),
        T.StructField("txn_name", T.StringType(), True),
        T.StructField("direction", T.StringType(), True),
        T.StructField("is_financial", T.BooleanType(), True),
    ]
)

DIMENSION_SCHEMAS = {
    "dim_agents": DIM_AGENTS_SCHEMA,
    "dim_customers": DIM_CUSTOMERS_SCHEMA,
    "dim_geography": DIM_GEOGRAPHY_SCHEMA,
    "dim_txn_types": DIM_TXN_TYPES_SCHEMA,
}

# Primary key of each dimension.
DIMENSION_KEYS = {
    "dim_agents": "agent_id",
    "dim_customers": "customer_id",
    "dim_geography": "geo_id",
    "dim_txn_types": "txn_type_id",
}

AGENT_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("agent_id", T.LongType(), True),
        T.StructField("terminal_id", T.StringType(), True),
        T.StructField("tier_level", T.StringType(), True),
        T.StructField("geo_id", T.LongType(), True),
    ]
)

# Staging and fact share one layout: the thirteen enriched columns, then the
# batch keys and the attributes carried as of load.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("transaction_timestamp", T.TimestampNTZType(), True),
        T.StructField("agent_name", T.StringType(), True),
        T.StructField("terminal_id", T.StringType(), True),
        T.StructField("location_cluster", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("customer_phone", T.StringType(), True),
        T.StructField("kyc_status", T.StringType(), True),
        T.StructField("transaction_name", T.StringType(), True),
        T.StructField("direction", T.StringType(), True),
        T.StructField("transaction_amount", MONEY, True),
        T.StructField("fee_charged", MONEY, True),
        T.StructField("agent_commission", COMMISSION, True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("logical_date", T.DateType(), True),
        T.StructField("agent_id", T.LongType(), True),
        T.StructField("tier_level", T.StringType(), True),
        T.StructField("txn_type_id", T.LongType(), True),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Stored layout of the fact: date partitions nested in month folders, so a
# retention drop replaces one folder per month while merges replace days.
FACT_STORAGE_SCHEMA = T.StructType(
    list(FACT_SCHEMA.fields) + [T.StructField("transaction_month", T.DateType(), True)]
)
FACT_PARTITIONS = ("transaction_month", "transaction_date")

# The merge key of the fact: ids repeat across days, never within one.
FACT_KEY = ("transaction_date", "transaction_id")

REJECT_SCHEMA = T.StructType(
    list(LANDING_SCHEMA.fields)
    + [T.StructField("reject_reasons", T.ArrayType(T.StringType(), False), True)]
)
REJECT_COLUMNS = tuple(f.name for f in REJECT_SCHEMA.fields)

AUDIT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("logical_date", T.DateType(), True),
        T.StructField("task_id", T.StringType(), True),
        T.StructField("target_table", T.StringType(), True),
        T.StructField("rows_processed", T.LongType(), True),
        T.StructField("execution_status", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("started_at", T.TimestampType(), True),
    ]
)
