"""Loading and publishing the four dimensions under their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pos_ledger.schemas import DIMENSION_SCHEMAS


class SchemaMismatch(ValueError):
    """A dimension's stored columns do not fit its declared schema."""


# Stored types accepted for each declared type (widening only).
_ACCEPTED = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.StringType(): (T.StringType(),),
    T.DateType(): (T.DateType(),),
    T.BooleanType(): (T.BooleanType(),),
}


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in order, widening compatible types; fail on anything else."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            if field.nullable and name == "dim_agents" and field.name == "geo_id":
                continue
            problems.append(f"missing column {field.name}")
        elif stored[field.name] not in _ACCEPTED.get(field.dataType, (field.dataType,)):
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        *[
            (F.col(f.name) if f.name in stored else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def load_dimension(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one dimension under its declared schema.

    CSV is parsed with ``FAILFAST`` against the declared types, so a row that
    does not fit aborts the load instead of turning into NULLs. An agents
    file without ``geo_id`` is accepted; its agents get no location.
    """
    schema = DIMENSION_SCHEMAS[name]
    if fmt == "csv":
        header = spark.read.option("header", "true").csv(path).columns
        declared = [f for f in schema.fields if f.name in header]
        raw = (
            spark.read.schema(T.StructType(declared))
            .options(header="true", mode="FAILFAST", enforceSchema="false", dateFormat="yyyy-MM-dd")
            .csv(path)
        )
        return conform(raw, schema, name)
    return conform(spark.read.format(fmt).load(path), schema, name)


def publish_dimension(df: DataFrame, root: str, name: str, snapshot_date: dt.date, fmt: str = "parquet") -> DataFrame:
    """Write the current copy and the dated snapshot of a dimension; return the snapshot.

    ``current`` is overwritten; the snapshot goes to its own
    ``snapshot_date=`` partition by dynamic overwrite, so republishing a date
    replaces that snapshot and leaves the other dates alone.
    """
    base = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").format(fmt).save(f"{base}/current")
    dated = df.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .format(fmt)
        .save(f"{base}/snapshots")
    )
    spark = df.sparkSession
    snapshot_schema = T.StructType(list(df.schema.fields) + [T.StructField("snapshot_date", T.DateType())])
    return (
        spark.read.schema(snapshot_schema)
        .format(fmt)
        .load(f"{base}/snapshots")
        .where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    )


# Reference SQL (DuckDB) for the published snapshot with the schedule's date.
PUBLISH_AGENT_SNAPSHOT_SQL = "SELECT *, DATE '2026-08-01' AS snapshot_date FROM dim_agents"


def _load_dimensions_sql() -> str:
    from pos_ledger.operators.dimension_checks import CHECK_DIMENSIONS_SQL

    return f"""
WITH c AS ({CHECK_DIMENSIONS_SQL}),
n AS (SELECT 'dim_agents' AS table_name, count(*) AS rows FROM dim_agents
      UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
      UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
      UNION ALL SELECT 'dim_txn_types', count(*) FROM dim_txn_types)
SELECT n.table_name, n.rows, coalesce(sum(c.failures), 0) = 0 AS passed
FROM n LEFT JOIN c USING (table_name) GROUP BY n.table_name, n.rows
"""


LOAD_DIMENSIONS_SQL = _load_dimensions_sql()
