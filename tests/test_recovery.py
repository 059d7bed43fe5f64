"""Runs that stop half way, corrected deliveries and clocks that are years ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pos_ledger.plans import daily_load
from pos_ledger.sources.landing_files import list_dirs, list_files, read_landing, write_landing
from pos_ledger.sources.tables import Warehouse
from pos_ledger.sources.workspace import TableLayout
from pos_ledger.streaming import monitors
from tests.compare import spark_rows

AS_OF = dt.date(2026, 8, 1)


def test_corrected_day_replaces_the_export(spark, sf0001, scratch_dir):
    landing = Warehouse(spark, sf0001).landing
    day, other = [r[0] for r in landing.select("logical_date").distinct().orderBy("logical_date").limit(2).collect()]
    rows = landing.where(F.col("logical_date") == day)
    write_landing(landing.where(F.col("logical_date").isin(day, other)), scratch_dir)
    for count in (3, 1, 2, 0, 5):
        corrected = spark.createDataFrame(rows.limit(count).collect(), landing.schema)
        written = write_landing(corrected, scratch_dir, days=[day]).collect()
        assert sum(r.rows for r in written) == count and len(written) == min(count, 3)
        files = list_files(spark, f"{scratch_dir}/logical_date={day}/file=*/*")
        assert sorted(f.rsplit("/", 1)[1] for f in files if not f.endswith("_SUCCESS")) == sorted(r.file_name for r in written)
        if count:
            assert spark_rows(read_landing(spark, scratch_dir, day).drop("source_file")) == spark_rows(corrected.drop("source_file"))
    assert read_landing(spark, scratch_dir, other).count() == landing.where(F.col("logical_date") == other).count()


def test_a_clock_years_ahead_does_not_silence_alerts(spark, scratch_dir):
    """Made-up attempts: one failed attempt is dated 2035, and a terminal fails on the days after it."""
    layout = TableLayout(scratch_dir)
    path = monitors.classified_path(layout)
    for n in range(4):
        day = dt.date(2026, 6, 1) + dt.timedelta(days=n)
        times = [dt.datetime.combine(day, dt.time(9, k)) for k in range(12)] + [dt.datetime(2035, 12, 31)] * (n == 0)
        rows = [(t, "TERM-1", "not_successful", [], day) for t in times]
        frame = spark.createDataFrame(rows, "created_at timestamp_ntz, terminal_id string, outcome string, reasons array<string>, logical_date date")
        known = {f.name for f in frame.schema}
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in monitors.CLASSIFIED_SCHEMA if f.name not in known]
        frame.select("*", *missing).coalesce(1).write.mode("append").partitionBy("logical_date").parquet(path)
    result = f"{scratch_dir}/result"
    for _ in range(2):
        query = monitors.start_monitor(spark, layout, "terminal_failure_windows", f"{scratch_dir}/ckpt", result, max_files_per_trigger=1)
        query.awaitTermination()
    alerts = monitors.failure_alerts(monitors.read_result(spark, result)).collect()
    assert sorted(r.window_start.day for r in alerts) == [1, 2, 3, 4] and all(r.attempts == 12 for r in alerts)


def test_no_row_is_lost_however_many_files_a_day_has(spark, sf0001, scratch_dir):
    """Ten days, closed at once, reach the monitors as one file or dozens a day, and are read a few files at a time."""
    wh = Warehouse(spark, sf0001)
    days = sorted(r[0] for r in wh.landing.select("logical_date").distinct().collect())[:10]
    landing = wh.landing.where(F.col("logical_date").isin(days))
    classified = daily_load.classify_batch(landing, wh.dims)
    accepted = classified.where("outcome = 'fact'").count()
    attempts = classified.where("terminal_id is not null and created_at is not null and not array_contains(reasons, 'future_timestamp')").count()
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for files in ("1", "30"):
        layout = TableLayout(f"{scratch_dir}/{files}")
        spark.conf.set("spark.sql.shuffle.partitions", files)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        monitors.store_received(landing, layout)
        monitors.drain(spark, wh.dims, layout)
        monitors.drain(spark, wh.dims, layout)
        for key, value in before.items():
            spark.conf.set(key, value)
        if files == "30":
            assert len(list_files(spark, f"{monitors.classified_path(layout)}/*/part-*")) > 150
        counted = {}
        for name in ("hourly_liquidity", "terminal_failure_windows"):
            result = f"{layout.root}/{name}"
            monitors.start_monitor(spark, layout, name, f"{result}_ckpt", result, max_files_per_trigger=45).awaitTermination()
            counted[name] = monitors.read_result(spark, result)
        assert counted["hourly_liquidity"].agg(F.sum("txn_count")).first()[0] == accepted
        assert counted["terminal_failure_windows"].agg(F.sum("attempts")).first()[0] == attempts


def test_days_closed_together_are_written_at_once_and_appear_in_order(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, sf0001)
    layout = TableLayout(scratch_dir)
    monitors.store_received(wh.landing.where("logical_date < '2026-06-13'"), layout)
    monitors.drain(spark, wh.dims, layout)
    # Spark names the files of one write alike: part-<task>-<write>.
    names = [path.rsplit("/part-", 1)[1] for path in list_files(spark, f"{monitors.classified_path(layout)}/*/part-*")]
    assert len({name.split("-", 1)[1].split(".")[0] for name in names}) == 1
    files = spark.read.schema(monitors.CLASSIFIED_SCHEMA).parquet(monitors.classified_path(layout))
    files = files.select("logical_date", "_metadata.file_modification_time").distinct().orderBy("logical_date").collect()
    times = [released for _, released in files]
    assert len(times) == 12 and times == sorted(set(times))


def test_a_micro_batch_costs_what_it_changes(spark, sf0001, scratch_dir):
    """State has a partition for each core, whatever shuffles have, and each date touched is written as one file."""
    wh = Warehouse(spark, sf0001)
    layout = TableLayout(scratch_dir)
    monitors.store_received(wh.landing.where("logical_date < '2026-06-05'"), layout)
    monitors.drain(spark, wh.dims, layout)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        result, checkpoint = f"{scratch_dir}/result", f"{scratch_dir}/checkpoint"
        monitors.start_monitor(spark, layout, "hourly_liquidity", checkpoint, result).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list_dirs(spark, f"{checkpoint}/state/0/[0-9]*")) == spark.sparkContext.defaultParallelism
    dates = list_dirs(spark, f"{result}/window_date=*")
    assert dates and len(list_files(spark, f"{result}/window_date=*/part-*")) == len(dates)


def test_alerts_come_as_hours_close(spark, scratch_dir):
    """Made-up attempts: a terminal fails every morning, and one clock runs years ahead."""
    layout = TableLayout(scratch_dir)
    result = f"{scratch_dir}/alerts"
    first = dt.date(2026, 6, 1)

    def deliver(day):
        times = [dt.datetime.combine(day, dt.time(9, k)) for k in range(12)] + [dt.datetime(2035, 12, 31, 5)] * 6
        known = {"terminal_id": "TERM-1", "outcome": "not_successful", "reasons": [], "logical_date": day}
        rows = [tuple({**known, "created_at": t}.get(c) for c in monitors.CLASSIFIED_COLUMNS) for t in times]
        monitors.release(spark.createDataFrame(rows, monitors.CLASSIFIED_SCHEMA), layout, day)

    def alerts():
        monitors.start_failure_alerts(spark, layout, f"{scratch_dir}/ckpt", result, max_files_per_trigger=5).awaitTermination()
        return {r.window_start: (r.attempts, r.failed) for r in monitors.read_alerts(spark, result).collect()}

    mornings = [dt.datetime.combine(first + dt.timedelta(days=n), dt.time(9)) for n in range(4)]
    deliver(first)
    assert alerts() == {}
    for n in (1, 2, 3):
        deliver(first + dt.timedelta(days=n))
    # The first two days can get no more rows; the delivery goes on.
    assert alerts() == dict.fromkeys(mornings[:2], (12, 12))
    monitors.end_delivery(spark, layout)
    assert alerts() == {**dict.fromkeys(mornings, (12, 12)), dt.datetime(2035, 12, 31, 5): (24, 24)}
    assert len(alerts()) == 5
