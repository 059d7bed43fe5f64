"""Writers for the date-partitioned tables: replace a day, append, merge, rebuild.

There is no table format here (plain Parquet directories), so every write is
expressed as a partition overwrite:

* ``replace_days`` rewrites whole ``logical_date`` partitions (landing,
  staging, rejects). Dynamic overwrite alone would leave the old contents of
  a day that now has no rows, so such days are cleared explicitly.
* ``append_fact`` is the plain insert: it never replaces anything.
* ``merge_fact`` is the idempotent upsert on (transaction_date,
  transaction_id): it reads only the touched date partitions, keeps the
  existing rows whose key does not arrive, and replaces those partitions.
* ``rebuild_fact_dates`` replaces touched dates wholesale.

Both hand their dates to ``publish_dates``, which replaces them all at once
for every reader, however many there are and wherever a run stops. It
assumes one writer, and readers that go through ``read_fact``.

Writes go through ``rebalance`` on the partition column: adaptive execution
splits a hot day across tasks and merges small ones, so files stay near the
advisory size instead of one task per date. Rows are sorted by terminal
within each file, so Parquet row-group statistics skip terminals.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pos_ledger.schemas import FACT_COLUMNS, FACT_KEY, FACT_PARTITIONS, FACT_SCHEMA, FACT_STORAGE_SCHEMA
from pos_ledger.sources.landing_files import hadoop_fs, list_dirs, list_files, path_exists

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column (a short list: days or months, never rows)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def _partition_dir(path: str, column: str, value) -> str:
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    return f"{path}/{column}={text}"


def clear_partitions(spark: SparkSession, path: str, column: str, values, schema: T.StructType) -> None:
    """Replace each listed partition of ``path`` with an empty one; there is nothing to do for those that don't exist.

    Each partition is a static overwrite with no rows; they are submitted
    concurrently, as they are independent metadata-sized jobs.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != column])
    empty = spark.createDataFrame([], data_schema)

    def clear(value):
        empty.write.mode("overwrite").parquet(_partition_dir(path, column, value))

    values = [v for v in values if path_exists(spark, _partition_dir(path, column, v))]
    if not values:
        return
    with ThreadPoolExecutor(max_workers=min(4, len(values))) as pool:
        list(pool.map(clear, values))


def replace_days(
    df: DataFrame,
    path: str,
    days: list | None = None,
    column: str = "logical_date",
    sort_by: tuple[str, ...] = (),
    present_days: list | None = None,
) -> None:
    """Overwrite whole day partitions of ``path`` with ``df``'s rows.

    ``days`` lists every day this batch owns; those with no rows in ``df``
    are cleared, so a corrected delivery never keeps stale rows. A single day
    is written straight into its folder. Callers that
    already know which days ``df`` holds pass them as ``present_days``;
    otherwise ``df`` is persisted for the write, so listing its days does not
    compute it twice.
    """
    spark = df.sparkSession
    if days is not None and len(days) == 1:
        rows = df.drop(column).hint("rebalance")
        rows = rows.sortWithinPartitions(*sort_by) if sort_by else rows
        rows.write.mode("overwrite").parquet(_partition_dir(path, column, days[0]))
        return
    cached = days is not None and present_days is None
    if cached:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        present_days = partition_values(df, column)
    present = set(present_days or [])
    writer = df.hint("rebalance", column)
    if sort_by:
        # The partition column leads, so the writer's own ordering is already met.
        writer = writer.sortWithinPartitions(column, *sort_by)
    writer.write.mode("overwrite").options(**DYNAMIC).partitionBy(column).parquet(path)
    if cached:
        df.unpersist()
    if days:
        clear_partitions(spark, path, column, [d for d in days if d not in present], df.schema)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table in its declared column order, with all dates of the latest committed version."""
    fact = spark.read.schema(FACT_STORAGE_SCHEMA).parquet(path)
    for version in unplaced_versions(spark, path):
        newer = spark.read.schema(FACT_STORAGE_SCHEMA).parquet(f"{version}/dates")
        dates = version_dates(spark, version)
        fact = fact.where(~F.coalesce(F.col("transaction_date").isin(dates), F.lit(False))).unionByName(newer)
    return fact.select(*FACT_COLUMNS)


def write_fact(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write fact rows partitioned by month and date, clustered by terminal within a date.

    ``dynamic`` overwrites only the dates present in ``df``; a new table is
    written with ``dynamic=False``, which skips the per-partition swap.
    """
    out = (
        df.select(*FACT_COLUMNS)
        .withColumn("transaction_month", F.trunc("transaction_date", "month"))
        .hint("rebalance", "transaction_date")
        .sortWithinPartitions(*FACT_PARTITIONS, "terminal_id")
        .write.mode(mode)
    )
    if mode == "overwrite":
        out = out.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    out.partitionBy(*FACT_PARTITIONS).parquet(path)


def _mark(spark: SparkSession, path: str) -> None:
    """Create an empty file: a single step, seen by all or by nobody."""
    fs, marker = hadoop_fs(spark, path)
    fs.create(marker, True).close()


def unplaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions whose dates are not all in their place yet; more than one only after stopped runs."""
    committed = [f.rsplit("/", 1)[0] for f in list_files(spark, f"{path}/_versions/*/COMMITTED")]
    return [version for version in committed if not path_exists(spark, f"{version}/PLACED")]


def version_dates(spark: SparkSession, version: str) -> list[dt.date]:
    folders = list_dirs(spark, f"{version}/dates/transaction_month=*/transaction_date=*")
    return [dt.date.fromisoformat(folder.rsplit("=", 1)[1]) for folder in folders]


def _place(spark: SparkSession, path: str, version: str) -> None:
    """Overwrite the table's date folders with those of a version. Doing it again changes nothing."""
    rows = spark.read.schema(FACT_STORAGE_SCHEMA).parquet(f"{version}/dates")
    rows = rows.sortWithinPartitions(*FACT_PARTITIONS, "terminal_id")
    rows.write.mode("overwrite").options(**DYNAMIC).partitionBy(*FACT_PARTITIONS).parquet(path)
    _mark(spark, f"{version}/PLACED")


def finish_publishing(spark: SparkSession, path: str) -> None:
    """Put the dates in place that a stopped run had committed. Every writer of the fact calls this first."""
    for version in unplaced_versions(spark, path):
        _place(spark, path, version)


def publish_dates(rows: DataFrame, path: str) -> list[dt.date]:
    """Replace every fact date found in ``rows``, all at once; returns the dates.

    The dates are first written beside the table, as a version that nobody
    reads. A marker file commits it: from then on ``read_fact`` takes these
    dates from there, until their folders in the table are overwritten. A run
    that stops before the marker has changed nothing; one that stops after it
    has changed everything, and the next writer puts the files in place.
    """
    spark = rows.sparkSession
    finish_publishing(spark, path)
    version = f"{path}/_versions/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    write_fact(rows, f"{version}/dates", dynamic=False)
    dates = version_dates(spark, version)
    _mark(spark, f"{version}/COMMITTED")
    _place(spark, path, version)
    fs, folder = hadoop_fs(spark, version)
    fs.delete(folder, True)
    return dates


def clear_fact_months(spark: SparkSession, path: str, months) -> None:
    """Empty whole month folders of the fact (a static overwrite per month with no rows)."""
    finish_publishing(spark, path)
    empty = spark.createDataFrame([], FACT_SCHEMA)

    def clear(month):
        (
            empty.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("transaction_date")
            .parquet(_partition_dir(path, "transaction_month", month))
        )

    months = list(months)
    if months:
        with ThreadPoolExecutor(max_workers=min(4, len(months))) as pool:
            list(pool.map(clear, months))


def append_fact(staging: DataFrame, path: str) -> None:
    """The plain insert of staged rows into the fact: not idempotent by design."""
    finish_publishing(staging.sparkSession, path)
    write_fact(staging, path, mode="append")


def latest_per_key(incoming: DataFrame) -> DataFrame:
    """One row per fact key: the one from the latest logical_date (ties by the other columns)."""
    others = [c for c in FACT_COLUMNS if c not in FACT_KEY and c != "logical_date"]
    order = [F.col("logical_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(*FACT_KEY).orderBy(*order)
    return incoming.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_fact(incoming: DataFrame, path: str) -> list[dt.date]:
    """Idempotent upsert of ``incoming`` into the fact at ``path``; returns the dates touched.

    Only the date partitions the batch touches are read and replaced, all at
    once. The incoming winners are persisted, as they feed both the date list
    and the merge.
    """
    spark = incoming.sparkSession
    winners = latest_per_key(incoming.select(*FACT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = partition_values(winners, "transaction_date")
        if not dates:
            return []
        merged = winners
        if path_exists(spark, path):
            existing = read_fact(spark, path).where(F.col("transaction_date").isin(dates))
            merged = existing.join(winners.select(*FACT_KEY), list(FACT_KEY), "left_anti").unionByName(winners)
        return publish_dates(merged, path)
    finally:
        winners.unpersist()


def rebuild_fact_dates(incoming: DataFrame, path: str) -> list[dt.date]:
    """Replace every date partition that ``incoming`` touches with its rows alone; returns the dates."""
    return publish_dates(latest_per_key(incoming.select(*FACT_COLUMNS)), path)
