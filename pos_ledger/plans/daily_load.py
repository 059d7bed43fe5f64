"""The nightly load: landing → staging → fact, with rejects, audit and views.

``run_batch`` loads any set of logical dates in one pass. One date is the
nightly run; many dates is a backfill, and it leaves the same tables as
loading the dates one by one in date order, because

* landing, staging and rejects are replaced per logical date, and
* the fact merge keeps, per (transaction_date, transaction_id), the row of
  the latest logical date, and never touches keys that do not arrive.

Running it again over the same dates therefore changes nothing.

The batch is classified once (the lookups run on every attempt, so failed
rows keep their terminal and location) and that frame is persisted for its
three sinks: staging, the fact merge and rejects. Rows never pass through
the driver; only per-day counts for the audit log do.

Every step that breaks is tried again and logged as ``RETRY``, then as
``FAILED`` when it breaks for the last time, which ends the run. Each step can
be repeated as a whole, so running the dates again leaves the tables of an
undisturbed load.

``nightly_load`` is the whole night, from delivered files: it loads them, moves
them to the archive and drops expired landing data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pos_ledger.operators import audit_log
from pos_ledger.operators.classify import ACCEPTED, REJECTED, classify
from pos_ledger.operators.dimension_checks import check_dimensions
from pos_ledger.operators.enrich import to_fact_columns
from pos_ledger.operators.lifecycle import expire_days
from pos_ledger.operators.parse import parse_landing
from pos_ledger.schemas import AUDIT_EVENT_SCHEMA, FACT_SCHEMA, LANDING_COLUMNS, LANDING_SCHEMA, REJECT_COLUMNS, REJECT_SCHEMA
from pos_ledger.sources import file_ledger, sinks
from pos_ledger.sources.landing_files import MissingLandingFiles, delivered_files, read_landing_csv
from pos_ledger.sources.tables import Dimensions
from pos_ledger.sources.workspace import TableLayout, ensure_checkpoint_dir, log_frame


@dataclass
class BatchResult:
    run_id: str
    logical_dates: list
    counts: dict = field(default_factory=dict)
    fact_dates: list = field(default_factory=list)


def new_run_id(kind: str = "manual", shard: str = "shard00000") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
    return f"{kind}__{stamp}-{uuid.uuid4().hex[:6]}__{shard}"


class _Audit:
    """Runs the steps of a load and appends an event for each try, as it ends."""

    def __init__(self, spark: SparkSession, run_id: str, path: str, days: list, tries: int):
        self.spark, self.run_id, self.path, self.days, self.tries = spark, run_id, path, days, tries

    def step(self, task: str, target: str, work: Callable[[], dict | None]) -> None:
        """Do ``work``, which returns the rows processed for each day; a broken try is repeated."""
        for left in reversed(range(self.tries)):
            started = _now()
            try:
                per_day = work() or {}
            except Exception:
                self.write(task, target, None, audit_log.RETRY if left else audit_log.FAILED, started)
                if not left:
                    raise
            else:
                return self.write(task, target, per_day, audit_log.SUCCESS, started)

    def write(self, task: str, target: str, per_day: dict | None, status: str, started: dt.datetime) -> None:
        """``target`` may name the day's own table: ``{day:%Y%m%d}`` in it is filled in."""
        ended = _now()
        rows = [
            (self.run_id, d, task, target.format(day=d), None if per_day is None else per_day.get(d, 0), status, ended, started)
            for d in self.days
        ]
        if rows:
            log_frame(self.spark, rows, AUDIT_EVENT_SCHEMA).write.mode("append").parquet(self.path)


def _now():
    return dt.datetime.now(dt.timezone.utc)


def load_landing(landing: DataFrame, layout: TableLayout, days: list) -> None:
    """Store the batch's raw landing rows, replacing each of its days."""
    sinks.replace_days(landing.select(*LANDING_COLUMNS), layout.landing, days)


def stored_landing(spark: SparkSession, layout: TableLayout, days: list | None = None) -> DataFrame:
    """Landing rows of ``days``, or of all days still kept."""
    landing = spark.read.schema(LANDING_SCHEMA).parquet(layout.landing).select(*LANDING_COLUMNS)
    return landing if days is None else landing.where(F.col("logical_date").isin(days))


def classify_batch(landing: DataFrame, dims: Dimensions) -> DataFrame:
    """Every landing row with outcome, reasons and all four lookups."""
    return classify(
        parse_landing(landing, keep_raw=True), dims.agents, dims.txn_types, geography=dims.geography, customers=dims.customers
    )


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected rows with their raw text as received and all their reasons."""
    raw = {
        "txid": "raw_txid",
        "createdat": "raw_createdat",
        "terminalid": "raw_terminalid",
        "custphone": "raw_custphone",
        "txntypecode": "raw_txntypecode",
        "amount": "raw_amount",
        "fee_charged": "raw_fee_charged",
        "status": "raw_status",
    }
    cols = [F.col(raw[c]).alias(c) if c in raw else F.col(c) for c in LANDING_COLUMNS]
    return classified.where(F.col("outcome") == REJECTED).select(*cols, F.col("reasons").alias("reject_reasons"))


def staging_of(classified: DataFrame) -> DataFrame:
    """The staging rows: every successful attempt, enriched, unvalidated."""
    return to_fact_columns(classified.where(F.col("status") == "SUCCESS"))


def incoming_of(classified: DataFrame) -> DataFrame:
    """Rows accepted for the fact."""
    return to_fact_columns(classified.where(F.col("outcome") == ACCEPTED))


def run_batch(
    spark: SparkSession,
    landing: DataFrame,
    dims: Dimensions,
    layout: TableLayout,
    logical_dates: list | None = None,
    run_id: str | None = None,
    register: bool = True,
    archive_files: Callable[[list], object] | None = None,
    tries: int = 2,
) -> BatchResult:
    """Load the given logical dates of ``landing`` (all of them by default).

    ``archive_files`` is called last, with the days loaded, to put their files
    away; without it there is no such step. A step is given up after ``tries``.
    """
    ensure_checkpoint_dir(spark)
    run_id = run_id or new_run_id()
    if logical_dates is None:
        logical_dates = sinks.partition_values(landing, "logical_date")
    days = sorted(logical_dates)
    result = BatchResult(run_id, days)
    if not days:
        return result
    audit = _Audit(spark, run_id, layout.audit, days, tries)
    batch = landing.where(F.col("logical_date").isin(days))

    checks = check_dimensions(dims.agents, dims.customers, dims.geography, dims.txn_types).withColumn(
        "run_id", F.lit(run_id)
    )
    checks.coalesce(1).write.mode("append").parquet(layout.dimension_checks)

    def rows_of(key: str) -> dict:
        return {d: c[key] for d, c in result.counts.items()}

    def with_rows(key: str) -> list:
        return [d for d, n in rows_of(key).items() if n > 0]

    classified = None

    def store_landing() -> dict:
        nonlocal classified
        load_landing(batch, layout, days)
        classified = classify_batch(stored_landing(spark, layout, days), dims).persist(StorageLevel.MEMORY_AND_DISK)
        per_day = classified.groupBy("logical_date").agg(
            F.count(F.lit(1)).alias("landing"),
            F.count_if(F.col("status") == "SUCCESS").alias("staging"),
            F.count_if(F.col("outcome") == REJECTED).alias("rejects"),
            F.count_if(F.col("outcome") == ACCEPTED).alias("fact"),
        )
        result.counts = {r["logical_date"]: r.asDict() for r in per_day.collect()}
        return rows_of("landing")

    def build_staging() -> dict:
        present = with_rows("staging")
        sinks.replace_days(staging_of(classified), layout.staging, days, sort_by=("terminal_id",), present_days=present)
        return rows_of("staging")

    def merge() -> dict:
        result.fact_dates = sinks.merge_fact(incoming_of(classified), layout.fact)
        return rows_of("fact")

    def write_rejects() -> dict:
        sinks.replace_days(rejects_of(classified), layout.rejects, days, present_days=with_rows("rejects"))
        return rows_of("rejects")

    def refresh_views() -> None:
        from pos_ledger.plans.views import register_views

        fact = sinks.read_fact(spark, layout.fact)
        register_views(spark, fact, dims, as_of=max(days), landing=stored_landing(spark, layout))

    def put_files_away() -> None:
        archive_files(days)

    try:
        audit.step("load_landing", "lnd_{day:%Y%m%d}", store_landing)
        audit.step("build_staging", "stg_{day:%Y%m%d}", build_staging)
        audit.step("merge_fact", "fact", merge)
        audit.step("write_rejects", "rejects", write_rejects)
    finally:
        if classified is not None:
            classified.unpersist()
    if register:
        audit.step("refresh_views", "views", refresh_views)
    if archive_files:
        audit.step("archive_files", "archive", put_files_away)
    return result


def nightly_load(
    spark: SparkSession,
    incoming: str,
    archive: str,
    dims: Dimensions,
    layout: TableLayout,
    logical_dates: list[dt.date] | None = None,
    run_id: str | None = None,
    keep_days: int = 7,
    tries: int = 2,
) -> BatchResult:
    """The whole night, from delivered files: load them, put them away, and drop expired landing data.

    It loads ``logical_dates``, or every day with files in ``incoming``: one
    day as a rule, several after missed nights. Files stay there until their
    day is loaded, so a night that stops can simply run again. Stored landing
    and staging days on or before the last day minus ``keep_days`` are dropped.
    A given day without files is an error.
    """
    run_id = run_id or new_run_id("scheduled")
    delivered = delivered_files(spark, incoming)
    days = sorted(delivered if logical_dates is None else logical_dates)
    if missing := [d for d in days if d not in delivered]:
        raise MissingLandingFiles(f"no landing file for {', '.join(map(str, missing))} under {incoming}")
    files = [(f, file_ledger.modified_at(spark, f), d) for d in days for f in delivered[d]]
    if not files:
        return BatchResult(run_id, [])

    def finish(_: list) -> None:
        file_ledger.enter(spark, layout.file_ledger, files, run_id)
        file_ledger.put_away(spark, layout.file_ledger, [f for f, _, _ in files], archive)
        for table, schema in ((layout.landing, LANDING_SCHEMA), (layout.staging, FACT_SCHEMA)):
            expire_days(spark, table, schema, days[-1], keep_days)

    landing = read_landing_csv(spark, [f for f, _, _ in files])
    return run_batch(spark, landing, dims, layout, days, run_id, archive_files=finish, tries=tries)


def read_rejects(spark: SparkSession, layout: TableLayout) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(layout.rejects).select(*REJECT_COLUMNS)


def read_audit(spark: SparkSession, layout: TableLayout) -> DataFrame:
    return spark.read.schema(AUDIT_EVENT_SCHEMA).parquet(layout.audit)


# Reference SQL (DuckDB) for the tables a load leaves, over the warehouse views.
def _load_sql():
    from pos_ledger.operators.classify import CLASSIFIED_LANDING_SQL
    from pos_ledger.operators.enrich import ENRICH_LANDING_SQL, enrich_sql

    incoming = enrich_sql(f"SELECT * FROM ({CLASSIFIED_LANDING_SQL}) WHERE outcome = 'fact'")
    winners = f"""SELECT * FROM ({incoming}) QUALIFY row_number() OVER (
        PARTITION BY transaction_date, transaction_id ORDER BY logical_date DESC) = 1"""
    narrow = ("transaction_id, transaction_timestamp, terminal_id, customer_phone, transaction_amount, fee_charged, "
              "agent_commission, transaction_date, logical_date, agent_id, tier_level, txn_type_id")
    merged = f"""
WITH w AS ({winners})
SELECT * FROM fact_txn f WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.transaction_date = f.transaction_date AND w.transaction_id = f.transaction_id)
UNION ALL SELECT * FROM w
"""
    rebuilt = f"""
WITH w AS ({winners})
SELECT {narrow} FROM fact_txn WHERE transaction_date NOT IN (SELECT transaction_date FROM w)
UNION ALL SELECT {narrow} FROM w
"""
    appended = f"SELECT {narrow} FROM fact_txn UNION ALL SELECT {narrow} FROM ({ENRICH_LANDING_SQL})"
    rejects = f"""
SELECT raw_txid AS txid, raw_createdat AS createdat, raw_terminalid AS terminalid, raw_custphone AS custphone,
  raw_txntypecode AS txntypecode, raw_amount AS amount, raw_fee_charged AS fee_charged, raw_status AS status,
  logical_date, source_file, reasons AS reject_reasons
FROM ({CLASSIFIED_LANDING_SQL}) WHERE outcome = 'rejected'
"""
    return winners, merged, rebuilt, appended, rejects


INCOMING_FACT_SQL, DAILY_LOAD_SQL, REBUILD_FACT_DATES_SQL, APPEND_FACT_AS_WRITTEN_SQL, REJECT_TABLE_SQL = _load_sql()
