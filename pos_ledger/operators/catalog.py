"""The data catalog: what is in every column of every table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What each column holds, and its tags, by column name.
COLUMN_NOTES: dict[str, tuple[str, tuple[str, ...]]] = {
    "account_type": ("SAVINGS or CURRENT", ("customer",)),
    "agent_commission": ("the agent's share of the fee, unrounded", ("money",)),
    "agent_id": ("the agent", ("key",)),
    "agent_name": ("name of the agent", ("personal",)),
    "amount": ("amount in naira, as received", ("money", "raw")),
    "business_name": ("trading name of the agent", ("agent",)),
    "created_at": ("when the event was written, UTC", ("time",)),
    "createdat": ("when the attempt was made, as received", ("time", "raw")),
    "custphone": ("phone of the customer, as received", ("personal", "raw")),
    "customer_id": ("the customer", ("key",)),
    "customer_phone": ("phone of the customer", ("personal",)),
    "direction": ("cash to the agent (IN), from the agent (OUT) or NONE", ("transaction",)),
    "execution_status": ("SUCCESS, FAILED or RETRY", ("audit",)),
    "fee_charged": ("fee in naira that the customer paid", ("money",)),
    "geo_id": ("the location", ("key",)),
    "is_financial": ("whether money moves", ("transaction",)),
    "kyc_status": ("how far the customer's identity is known", ("customer",)),
    "lga": ("local government area", ("location",)),
    "location_cluster": ("label of neighbouring areas", ("location",)),
    "logical_date": ("batch day of the delivery", ("time", "partition")),
    "opening_float": ("cash in naira that the agent opens each day with", ("money",)),
    "region": ("region of the state", ("location",)),
    "registration_date": ("when the customer registered", ("time", "customer")),
    "rows_processed": ("rows that the step handled", ("audit",)),
    "run_id": ("the run of the pipeline", ("audit", "key")),
    "signup_date": ("when the agent signed up", ("time", "agent")),
    "snapshot_date": ("day that the copy was taken", ("time", "key")),
    "source_file": ("landing file that the row came in", ("audit",)),
    "started_at": ("when the step started, UTC", ("time", "audit")),
    "state": ("state of the location", ("location",)),
    "status": ("SUCCESS or FAILED, as received", ("transaction", "raw")),
    "target_table": ("what the step wrote", ("audit",)),
    "task_id": ("step of the pipeline", ("audit",)),
    "terminal_id": ("the terminal", ("key",)),
    "terminalid": ("the terminal, as received", ("raw",)),
    "tier_level": ("Bronze, Silver or Gold", ("agent",)),
    "transaction_amount": ("amount in naira", ("money",)),
    "transaction_date": ("day of the transaction", ("time", "partition")),
    "transaction_id": ("the transaction, unique within a day", ("key",)),
    "transaction_name": ("name of the transaction type", ("transaction",)),
    "transaction_timestamp": ("when the transaction was made", ("time",)),
    "txid": ("the transaction, as received", ("key", "raw")),
    "txn_name": ("name of the transaction type", ("transaction",)),
    "txn_type_id": ("the transaction type", ("key",)),
    "txntypecode": ("the transaction type, as received", ("raw",)),
    "valid_from": ("first day that the float applies", ("time", "key")),
}


def with_notes(catalog: DataFrame) -> DataFrame:
    """The catalog with the ``description`` and ``tags`` of each column; null where none are kept."""
    notes = [(name, text, list(tags)) for name, (text, tags) in COLUMN_NOTES.items()]
    known = catalog.sparkSession.createDataFrame(notes, "column_name string, description string, tags array<string>")
    return catalog.join(F.broadcast(known), "column_name", "left")


def as_text(value: Column, kind: T.DataType) -> Column:
    """Plain digits, ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def column_profiles(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: type, rows, nulls, exact number of different values, smallest and largest value.

    Each column's values are counted first, so a frequent value leaves a task
    once, and no column is gathered in one place.
    """
    fields = table.schema.fields
    columns = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("v")) for f in fields))
    values = table.select(F.explode(columns).alias("c")).groupBy("c.column_name", "c.v").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_values"),
    )
    # Order depends on the type, so the ends come from the columns themselves: one row for the table.
    ends = table.agg(*(f(f"`{c.name}`").alias(f"{f.__name__}{k}") for k, c in enumerate(fields) for f in (F.min, F.max)))
    ends = ends.select(
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        as_text(F.col(f"min{k}"), f.dataType).alias("min_value"),
                        as_text(F.col(f"max{k}"), f.dataType).alias("max_value"),
                    )
                    for k, f in enumerate(fields)
                )
            )
        ).alias("e")
    ).select("e.*")
    found = ends.join(counts, "column_name", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_values")]
    return found.select(F.lit(name).alias("table_name"), "column_name", "data_type", *zeros, "min_value", "max_value")


def table_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, one row per column."""
    return reduce(DataFrame.unionByName, (column_profiles(table, name) for name, table in tables.items()))
