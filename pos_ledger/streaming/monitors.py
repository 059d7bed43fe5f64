"""Live monitors over the landing stream: liquidity, failure alerts, agent totals, rejects.

Two streams, decoupled by a table:

* ``close_days`` follows the landing files. A logical date is complete once
  a file of a later date arrives (files come in date order), or when the
  stream is drained. Each completed day is classified as a whole (so
  duplicates are judged across all of its files) and released once to the
  ``classified`` table, strictly in date order. The monitors read files by age,
  so no day overtakes an earlier one there, however many files it has.
* The monitors are streaming aggregations over the ``classified`` table:
  event-time windows with a 48-hour watermark for the hourly views, a
  running aggregation per agent, and reject counts per day and reason.
  They run in update mode; each micro-batch upserts its changed groups into
  a result table, so replays after a failure rewrite the same rows and the
  watermark keeps the window state bounded. Failure alerts run in append mode:
  an hour is judged when the watermark has passed it, and not before.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pos_ledger.functions.expressions import COMMISSION_RATE
from pos_ledger.operators.classify import ACCEPTED, NOT_SUCCESSFUL
from pos_ledger.plans.daily_load import classify_batch
from pos_ledger.schemas import MONEY, SUM_COMMISSION, SUM_MONEY
from pos_ledger.sources import sinks
from pos_ledger.sources.landing_files import hadoop_fs, partition_dirs, path_exists
from pos_ledger.sources.tables import Dimensions
from pos_ledger.sources.workspace import TableLayout, ensure_checkpoint_dir
from pos_ledger.streaming.ingest import landing_file_stream, received_days, received_path, store_received

LATENESS = "48 hours"
WINDOW = "1 hour"

CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("terminal_id", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("txn_type_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("fee_charged", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("agent_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("logical_date", T.DateType()),
    ]
)
ALERT_SCHEMA = "terminal_id string, window_start timestamp_ntz, attempts bigint, failed bigint, window_date date"
CLASSIFIED_COLUMNS = tuple(f.name for f in CLASSIFIED_SCHEMA.fields)

#: Outcome of the row that ends a delivery.
END_OF_DELIVERY = "end_of_delivery"


def classified_path(layout: TableLayout) -> str:
    return f"{layout.root}/classified"


def _days_in(spark: SparkSession, path: str) -> list[dt.date]:
    """Days with a partition folder."""
    return [dt.date.fromisoformat(v) for v in partition_dirs(spark, path, "logical_date")]


def release(rows: DataFrame, layout: TableLayout, *days: dt.date) -> None:
    """Write the rows of whole days where no monitor looks, then let the days appear in this order by renaming their folders.

    All days are written at once. Their files get the time of their release, as
    the monitors read them by age.
    """
    spark = rows.sparkSession
    closing = f"{classified_path(layout)}/_closing"
    rows.write.mode("overwrite").options(**sinks.DYNAMIC).partitionBy("logical_date").parquet(closing)
    released = 0
    for day in days:
        fs, folder = hadoop_fs(spark, f"{closing}/logical_date={day}")
        released = max(released + 1, int(time.time() * 1000))
        for file in fs.listStatus(folder):
            fs.setTimes(file.getPath(), released, -1)
        if not fs.rename(folder, hadoop_fs(spark, f"{classified_path(layout)}/logical_date={day}")[1]):
            raise OSError(f"the classified rows of {day} could not be released")


def close(spark: SparkSession, dims: Dimensions, layout: TableLayout, days: list[dt.date]) -> None:
    """Classify each given day as a whole and release its rows, unless that has been done."""
    days = sorted(set(days) - set(_days_in(spark, classified_path(layout))))
    if days:
        release(classify_batch(received_days(spark, layout, days), dims).select(*CLASSIFIED_COLUMNS), layout, *days)


def close_days_batch(spark: SparkSession, dims: Dimensions, layout: TableLayout, batch: DataFrame) -> None:
    """Store a micro-batch of landing files, then close every day before the latest one seen."""
    batch = batch.persist()
    if sinks.partition_values(batch, "logical_date"):
        store_received(batch, layout)
    batch.unpersist()
    seen = _days_in(spark, received_path(layout))
    close(spark, dims, layout, [d for d in seen if d < max(seen)])


def drain(spark: SparkSession, dims: Dimensions, layout: TableLayout) -> None:
    """Close every received day, including the last one (end of the delivery)."""
    close(spark, dims, layout, _days_in(spark, received_path(layout)))


def end_delivery(spark: SparkSession, layout: TableLayout) -> None:
    """Let the monitors close all hours: releases a row that is dated after all that can still be late.

    For a delivery that has ended for good. What arrives afterwards for the
    days before that row is too late.
    """
    days = _days_in(spark, classified_path(layout))
    if days:
        day = max(days) + dt.timedelta(days=4)
        row = {"created_at": dt.datetime.combine(day, dt.time()), "terminal_id": "", "outcome": END_OF_DELIVERY, "reasons": []}
        rows = [tuple({**row, "logical_date": day}.get(c) for c in CLASSIFIED_COLUMNS)]
        release(spark.createDataFrame(rows, CLASSIFIED_SCHEMA), layout, day)


def close_days(
    spark: SparkSession,
    source: str,
    layout: TableLayout,
    dims: Dimensions,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that turns landing files into whole classified days."""
    ensure_checkpoint_dir(spark)
    writer = (
        landing_file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _: close_days_batch(spark, dims, layout, df))
        .option("checkpointLocation", checkpoint)
        .queryName("landing_day_closer")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def classified_stream(spark: SparkSession, layout: TableLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CLASSIFIED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(classified_path(layout))


def upsert(batch: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Replace the rows of ``path`` whose keys appear in ``batch`` (NULL keys match NULL).

    With ``partition_by`` the result table is partitioned on that column and
    only the partitions the batch touches are read and rewritten, each as one
    file, so a micro-batch costs what it changes, not the size of the whole
    result. ``batch`` is read more than once, so callers persist it.
    """
    spark = batch.sparkSession
    touched = sinks.partition_values(batch, partition_by) if partition_by else None
    if partition_by and not touched:
        return
    merged = batch
    if path_exists(spark, path):
        existing = spark.read.schema(batch.schema).parquet(path)
        if partition_by:
            existing = existing.where(F.col(partition_by).isin(touched))
        cond = [existing[k].eqNullSafe(batch[k]) for k in keys]
        merged = existing.join(batch, cond, "left_anti").unionByName(batch)
    tasks = spark.sparkContext.defaultParallelism
    if partition_by:
        # Spark swaps partitions only when all new files are written, so the old ones can be read until then.
        merged.repartition(min(tasks, len(touched)), partition_by).write.mode("overwrite").options(**sinks.DYNAMIC).partitionBy(
            partition_by
        ).parquet(path)
    else:
        ensure_checkpoint_dir(spark)
        merged.coalesce(tasks).checkpoint().write.mode("overwrite").parquet(path)


def event_time(col: str = "created_at") -> Column:
    """A zone-free timestamp as the instant of the same wall-clock time in UTC.

    Watermarks need an instant; reading the wall clock as UTC keeps hour
    windows aligned to the stored times whatever the session time zone.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")
    return F.timestamp_micros(micros)


def wall_clock(instant: Column) -> Column:
    """Back from a UTC instant to the zone-free wall-clock timestamp."""
    return F.expr("timestampadd(MICROSECOND, 0, TIMESTAMP_NTZ'1970-01-01 00:00:00')") + F.make_dt_interval(
        secs=F.unix_micros(instant) / F.lit(1_000_000)
    )


def _sum_money(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(SUM_MONEY)


def hourly_liquidity(classified: DataFrame) -> DataFrame:
    """Accepted rows in one-hour windows on created_at per state, tolerating 48 hours of lateness."""
    accepted = (
        classified.where(F.col("outcome") == ACCEPTED)
        .withColumn("event_time", event_time())
        .withWatermark("event_time", LATENESS)
    )
    return accepted.groupBy(F.window("event_time", WINDOW).alias("w"), "state").agg(
        _sum_money(F.col("direction") == "IN").alias("cash_in"),
        _sum_money(F.col("direction") == "OUT").alias("payout"),
        F.count(F.lit(1)).alias("txn_count"),
    ).select(wall_clock(F.col("w.start")).alias("window_start"), "state", "cash_in", "payout", "txn_count")


def terminal_failure_windows(classified: DataFrame) -> DataFrame:
    """Attempts and failures per terminal and hour; rows rejected for a future time are left out.

    Failed attempts are not validated, so some carry a time years ahead. They
    count in their own hour, but the watermark follows a time capped at the
    end of the row's logical date: one bad clock must not make every later
    attempt too late. An hour seen on several days has a row for each
    ``counted_in``; :func:`failure_alerts` adds them up.
    """
    day_end = F.expr("timestampadd(SECOND, 86399, CAST(logical_date AS TIMESTAMP_NTZ))")
    rows = classified.where(
        F.col("terminal_id").isNotNull()
        & F.col("created_at").isNotNull()
        & ~F.array_contains(F.col("reasons"), "future_timestamp")
    )
    rows = rows.withColumn("hour", F.date_trunc("HOUR", event_time())).withColumn("created_at", F.least("created_at", day_end))
    rows = rows.withColumn("event_time", event_time()).withWatermark("event_time", LATENESS)
    return rows.groupBy("terminal_id", "hour", F.window("event_time", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == NOT_SUCCESSFUL).alias("failed"),
    ).select(
        "terminal_id",
        wall_clock(F.col("hour")).alias("window_start"),
        wall_clock(F.col("w.start")).alias("counted_in"),
        "attempts",
        "failed",
    )


def failure_alerts(windows: DataFrame, min_attempts: int = 10, rate: float = 0.5) -> DataFrame:
    windows = windows.groupBy("terminal_id", "window_start").agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"))
    return windows.where((F.col("attempts") >= min_attempts) & (F.col("failed") / F.col("attempts") > rate))


def agent_running_totals(classified: DataFrame) -> DataFrame:
    """Running totals per agent over accepted rows."""
    return (
        classified.where((F.col("outcome") == ACCEPTED) & F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("total_amount"),
            (F.coalesce(F.sum("fee_charged"), F.lit(0)) * F.lit(COMMISSION_RATE)).cast(SUM_COMMISSION).alias("commission"),
        )
    )


def reject_counts(classified: DataFrame) -> DataFrame:
    """Rejected rows per logical date and reason."""
    return (
        classified.where(F.size("reasons") > 0)
        .select("logical_date", F.explode(F.array_distinct("reasons")).alias("reason"))
        .groupBy("logical_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Monitor name -> (aggregation, group keys, partition column of its result table).
MONITORS = {
    "hourly_liquidity": (hourly_liquidity, ["window_start", "state"], "window_date"),
    "terminal_failure_windows": (terminal_failure_windows, ["terminal_id", "window_start", "counted_in"], "window_date"),
    "agent_running_totals": (agent_running_totals, ["agent_id"], None),
    "reject_counts": (reject_counts, ["logical_date", "reason"], "logical_date"),
}


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a monitor whose state has as many partitions as the cluster has cores.

    Every micro-batch opens and commits each of them, however little changes. A
    restarted monitor keeps the number it began with.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start_monitor(
    spark: SparkSession,
    layout: TableLayout,
    name: str,
    checkpoint: str,
    result_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run one monitor over the classified stream, upserting changed groups into ``result_path``."""
    build, keys, partition_by = MONITORS[name]
    aggregated = build(classified_stream(spark, layout, max_files_per_trigger))
    if partition_by == "window_date":
        aggregated = aggregated.withColumn("window_date", F.to_date("window_start"))

    def store(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        upsert(batch, result_path, keys, partition_by)
        batch.unpersist()

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .queryName(f"monitor_{name}")
    )
    return _start(spark, writer, available_now)


def start_failure_alerts(
    spark: SparkSession,
    layout: TableLayout,
    checkpoint: str,
    result_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    min_attempts: int = 10,
    rate: float = 0.5,
) -> StreamingQuery:
    """Write an alert for each terminal and hour that failed too often, as soon as the hour can get no more rows.

    Closed hours are kept in ``<result_path>/windows`` and alerts in
    ``<result_path>/alerts``, both by date. Attempts of a clock that runs ahead
    add to their hour on several days, so its alert is judged again each time.
    """
    windows, alerts = f"{result_path}/windows", f"{result_path}/alerts"
    closed = terminal_failure_windows(classified_stream(spark, layout, max_files_per_trigger))

    def judge(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("window_date", F.to_date("window_start")).persist()
        if dates := sinks.partition_values(batch, "window_date"):
            upsert(batch, windows, ["terminal_id", "window_start", "counted_in"], "window_date")
            hours = spark.read.schema(batch.schema).parquet(windows).where(F.col("window_date").isin(dates))
            found = failure_alerts(hours, min_attempts, rate).withColumn("window_date", F.to_date("window_start"))
            sinks.replace_days(found, alerts, dates, column="window_date")
        batch.unpersist()

    writer = closed.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint).queryName("failure_alerts")
    return _start(spark, writer, available_now)


def read_alerts(spark: SparkSession, result_path: str) -> DataFrame:
    """The alerts written so far."""
    if not path_exists(spark, f"{result_path}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA).drop("window_date")
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{result_path}/alerts").drop("window_date")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
