"""Load, merge, archive and export jobs against reference SQL and their invariants."""

import pytest
from pyspark.sql import functions as F

from pos_ledger import jobs
from pos_ledger.operators import catalog, customers, enrich
from tests.compare import duck_views, spark_rows


def test_backfill_rerun_equals_single_load(spark, sf0001):
    once = spark_rows(jobs.daily_load(spark, sf0001))
    twice = spark_rows(jobs.backfill_rerun(spark, sf0001))
    assert once == twice


def test_day_by_day_equals_backfill(spark, sf0001, scratch_dir):
    from pos_ledger.plans.daily_load import read_audit, read_rejects, run_batch
    from pos_ledger.sources import sinks
    from pos_ledger.sources.tables import Warehouse
    from pos_ledger.sources.workspace import TableLayout

    wh = Warehouse(spark, sf0001)
    days = sinks.partition_values(wh.landing, "logical_date")[:6]
    together, apart = TableLayout(f"{scratch_dir}/together"), TableLayout(f"{scratch_dir}/apart")
    for layout in (together, apart):
        sinks.write_fact(wh.fact, layout.fact, dynamic=False)
    run_batch(spark, wh.landing, wh.dims, together, days, register=False)
    for day in days:
        run_batch(spark, wh.landing, wh.dims, apart, [day], register=False)
    assert spark_rows(sinks.read_fact(spark, together.fact)) == spark_rows(sinks.read_fact(spark, apart.fact))
    assert spark_rows(read_rejects(spark, together)) == spark_rows(read_rejects(spark, apart))
    events = read_audit(spark, apart)
    assert events.where(F.col("task_id") == "merge_fact").count() == len(days)
    assert events.where(F.col("execution_status") != "SUCCESS").count() == 0


def test_export_landing_files_round_trip(spark, odd, scratch_dir):
    from pos_ledger.sources.landing_files import list_files, read_landing_csv, write_landing
    from pos_ledger.sources.tables import Warehouse
    from pos_ledger.schemas import LANDING_FILE_COLUMNS

    wh = Warehouse(spark, odd)
    root = f"{scratch_dir}/files"
    first = spark_rows(write_landing(wh.landing, root))
    second = write_landing(wh.landing, root)
    assert spark_rows(second) == first
    files = list_files(spark, f"{root}/logical_date=*/file=*/*.csv")
    days = wh.landing.select("logical_date").distinct().count()
    assert len(files) == 3 * days
    back = read_landing_csv(spark, files)
    cols = list(LANDING_FILE_COLUMNS) + ["logical_date"]
    assert spark_rows(back.select(*cols)) == spark_rows(wh.landing.select(*cols))
    per_day = second.groupBy("logical_date").agg(F.sum("rows").alias("n"))
    want = wh.landing.groupBy("logical_date").agg(F.count(F.lit(1)).alias("n"))
    assert spark_rows(per_day) == spark_rows(want)


def test_catalog_describes_every_column(spark, odd):
    found = catalog.with_notes(jobs.table_catalog(spark, odd)).collect()
    con = duck_views(odd)
    for r in found:
        text = f"strftime({{}}({r.column_name}), '%Y-%m-%d %H:%M:%S')" if r.data_type.startswith("timestamp") else f"{{}}({r.column_name})::VARCHAR"
        want = con.execute(
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}), {text.format('min')}, {text.format('max')}"
            f" FROM {r.table_name}"
        ).fetchall()[0]
        assert (r.row_count, r.null_count, r.distinct_values, r.min_value, r.max_value) == want, r.column_name
        assert r.description and r.tags
    assert len(found) == sum(len(spark.read.parquet(f"{odd}/{t}.parquet").columns) for t in {r.table_name for r in found})
