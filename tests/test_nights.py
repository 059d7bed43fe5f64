"""Nights from delivered files, broken merges, the mart, repairs and reconciliation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pos_ledger.operators import  reconciliation
from pos_ledger.plans import daily_load
from pos_ledger.schemas import FACT_COLUMNS, FACT_SCHEMA
from pos_ledger.sources import sinks
from pos_ledger.sources.landing_files import  list_files
from pos_ledger.sources.tables import Warehouse
from tests.compare import spark_rows

D = dt.date


@pytest.fixture(scope="module")
def delivery(spark, sf0001):
    """The first ten days of landing, and the fact dates they touch."""
    wh = Warehouse(spark, sf0001)
    days = sorted(r[0] for r in wh.landing.select("logical_date").distinct().collect())[:10]
    landing = wh.landing.where(F.col("logical_date").isin(days))
    return wh, days, landing, wh.fact.where(F.col("transaction_date") >= F.lit(days[0] - dt.timedelta(days=2)))


@pytest.mark.parametrize("broken", ["before", "after"])
def test_broken_merge_shows_all_or_nothing(spark, delivery, scratch_dir, monkeypatch, broken):
    """A merge of several dates stops before or after its version is committed."""
    wh, days, landing, fact = delivery
    path, other = f"{scratch_dir}/fact", f"{scratch_dir}/other"
    incoming = daily_load.incoming_of(daily_load.classify_batch(landing, wh.dims))
    for table in (path, other):
        sinks.write_fact(fact, table, dynamic=False)
    sinks.merge_fact(incoming, other)
    before, after = spark_rows(fact), spark_rows(sinks.read_fact(spark, other))

    def stops(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_mark" if broken == "before" else "_place", stops)
        with pytest.raises(KeyboardInterrupt):
            sinks.merge_fact(incoming, path)
    assert spark_rows(sinks.read_fact(spark, path)) == (before if broken == "before" else after)
    sinks.merge_fact(incoming, path)
    assert spark_rows(sinks.read_fact(spark, path)) == after
    assert not sinks.unplaced_versions(spark, path)


def fact_rows(spark, rows):
    """Made-up fact rows from (date, id, amount, terminal, logical date)."""
    frame = spark.createDataFrame(rows, "d date, i string, a int, t string, l date")
    known = {"transaction_date": "d", "transaction_id": "i", "transaction_amount": "a", "terminal_id": "t", "logical_date": "l"}
    columns = [F.col(known[f.name]) if f.name in known else F.lit(None) for f in FACT_SCHEMA]
    return frame.select(*(c.cast(f.dataType).alias(f.name) for c, f in zip(columns, FACT_SCHEMA, strict=True)))


def files_of(spark, path, date):
    return list_files(spark, f"{path}/*/transaction_date={date}/part-*") + list_files(spark, f"{path}/transaction_date={date}/part-*")


def test_every_finding_of_the_reconciliation(spark):
    """Made-up deliveries and fact rows, one key for each case."""
    day, early = D(2026, 6, 1), D(2026, 1, 1)
    due = [(day, i, 5, "T1", day) for i in ("same", "missing", "twice", "other terminal", "null terminal", "redelivered")]
    due.append((day, "redelivered", 9, "T1", D(2026, 6, 2)))
    loaded = [(day, "same", 5, "T1", day), (day, "twice", 5, "T1", day), (day, "twice", 5, "T1", day)]
    loaded += [(day, "other terminal", 5, "T2", day), (day, "null terminal", 5, None, day), (day, "redelivered", 9, "T1", day)]
    loaded += [(day, "no cause", 3, "T1", day), (day, None, 1, "T1", day), (day, None, 2, "T1", early), (early, "old", 5, "T1", early)]
    delivered = fact_rows(spark, due)
    found = reconciliation.reconcile_landing_with_fact(delivered, delivered, fact_rows(spark, loaded)).collect()
    assert {r.transaction_id: (r.finding, r.fact_rows, r.due_amount, r.fact_amount) for r in found} == {
        "missing": ("not_loaded", 0, 5, 0),
        "twice": ("repeated", 2, 5, 10),
        "other terminal": ("changed", 1, 5, 5),
        "null terminal": ("changed", 1, 5, 5),
        "no cause": ("not_due", 1, 0, 3),
        None: ("not_due", 2, 0, 3),
    }


def test_fact_keeps_its_columns(spark, scratch_dir):
    sinks.write_fact(fact_rows(spark, [(D(2026, 6, 1), "a", 5, "T1", D(2026, 6, 1))]), scratch_dir, dynamic=False)
    assert sinks.read_fact(spark, scratch_dir).columns == list(FACT_COLUMNS)
