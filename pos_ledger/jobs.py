"""Runnable jobs: each takes a session and a warehouse root and returns a DataFrame.

The root holds the stored tables as ``<root>/<table>.parquet``. Jobs that
write (the loads, archival, exports, snapshots) work in a fresh folder under
the cluster's shared checkpoint directory and return the read-back of what
they wrote. Parameters default to the values the nightly schedule uses; each
job documents them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pos_ledger.operators import (
    agents as agent_views,
    audit_log,
    briefs,
    classify as classify_ops,
    commission,
    customers as customer_views,
    dimension_checks,
    enrich as enrich_ops,
    fact_audit,
    floats,
    history,
    landing_reports,
    liquidity,
    sketches,
)
from pos_ledger.operators.parse import PARSED_COLUMNS, parse_landing
from pos_ledger.schemas import FACT_COLUMNS
from pos_ledger.sources.tables import Warehouse

# Schedule defaults.
DORMANCY_AS_OF = dt.date(2026, 6, 7)
DORMANCY_DAYS = 7
RETENTION_AS_OF = dt.date(2026, 8, 15)
ARCHIVE_AS_OF = dt.date(2026, 8, 1)
RETENTION_MONTHS = 12
LANDING_TTL_AS_OF = dt.date(2026, 7, 31)
LANDING_TTL_DAYS = 7
SNAPSHOT_DATE = dt.date(2026, 8, 1)
AUDIT_SAMPLE_FRACTION = 0.01
AUDIT_SAMPLE_SEED = 20260801


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def classified_landing(wh: Warehouse, geography: bool = False, customers: bool = False) -> DataFrame:
    """Every landing row with its outcome, reasons and the agent lookup columns."""
    return classify_ops.classify(
        parse_landing(wh.landing, keep_raw=True),
        wh.agents,
        wh.txn_types,
        geography=wh.geography if geography else None,
        customers=wh.customers if customers else None,
    )


# ---- parsing, enrichment and classification -------------------------------


def parse_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed landing rows with the raw text of the parsed columns kept."""
    return parse_landing(_wh(spark, root).landing).select(*PARSED_COLUMNS)


def classify_landing(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per landing row, rejected rows with all their reasons."""
    return classify_ops.classified_view(classified_landing(_wh(spark, root)))


def fact_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with business name, location, LGA, region and account type re-attached."""
    wh = _wh(spark, root)
    return enrich_ops.fact_with_dimensions(wh.fact, wh.agents, wh.geography, wh.customers)


# ---- landing reports ------------------------------------------------------


def duplicate_txids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids seen on more than one landing row of a day, with counts."""
    return landing_reports.duplicate_txids(_wh(spark, root).landing)


def orphan_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminal ids in the landing files that no agent owns, with their traffic."""
    wh = _wh(spark, root)
    return landing_reports.orphan_terminals(wh.landing, wh.agents)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date, rows created on an earlier day that arrived late."""
    return landing_reports.late_rows(parse_landing(_wh(spark, root).landing))


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date: files, layout, rows and exact repeated rows."""
    return landing_reports.landing_file_inventory(_wh(spark, root).landing)


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date and reason: rejected rows and their share of the day."""
    return landing_reports.reject_reason_counts(classified_landing(_wh(spark, root)))


def unknown_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date: accepted rows from phones with no customer record."""
    wh = _wh(spark, root)
    return landing_reports.unknown_customers_by_day(classified_landing(wh), wh.customers)


def agent_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and logical date: attempts, failures, rejects, accepted value, fees, commission."""
    return landing_reports.agent_daily_scorecard(classified_landing(_wh(spark, root)))


def regional_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location: agents, attempts per agent and failure rate, including unserved locations."""
    wh = _wh(spark, root)
    attempts = enrich_ops.with_agent(parse_landing(wh.landing), wh.agents)
    return landing_reports.regional_coverage(attempts, wh.agents, wh.geography)


def terminal_risk(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: min_attempts 20, factor 1.25."""
    return landing_reports.terminal_risk(classified_landing(_wh(spark, root)), min_attempts=20, factor=1.25)


# ---- liquidity ------------------------------------------------------------


def daily_liquidity_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash in, payout, net need and withdrawals per state."""
    return liquidity.daily_liquidity(_wh(spark, root).fact, level="state")


def daily_liquidity_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash in, payout, net need and withdrawals per (state, location cluster)."""
    return liquidity.daily_liquidity(_wh(spark, root).fact, level="cluster")


def daily_liquidity_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash in, payout and net need per region, for allocating cash between regions."""
    wh = _wh(spark, root)
    return liquidity.daily_liquidity_by_region(wh.fact, wh.agents, wh.geography)


def liquidity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily liquidity for the network, each state and each cluster in one pass."""
    return liquidity.liquidity_rollup(_wh(spark, root).fact)


def state_payout_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Payout value, count and days by state and hour of day."""
    return liquidity.state_payout_by_hour(_wh(spark, root).fact)


def terminal_cash_position(spark: SparkSession, root: str) -> DataFrame:
    """Daily net cash per terminal and its running total."""
    return liquidity.terminal_cash_position(_wh(spark, root).fact)


def payout_forecast_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Next-day payout per state: same-weekday and 28-day means blended, with a backtest error."""
    return liquidity.payout_forecast(_wh(spark, root).fact)


# ---- commission and fees --------------------------------------------------


def commission_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Daily commission, transactions and active agents per tier."""
    return commission.commission_by_tier(_wh(spark, root).fact)


def reconcile_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Parameter: tolerance 0.01."""
    return commission.reconcile_commissions(_wh(spark, root).fact, tolerance=Decimal("0.01"))


def monthly_commission_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transactions, fees, exact and payable commission per agent."""
    return commission.monthly_commission_statement(_wh(spark, root).fact)


def tier_margins(spark: SparkSession, root: str) -> DataFrame:
    """Fee, commission and margin per tier at 70% and at the proposed per-tier rates."""
    return commission.tier_margins(_wh(spark, root).fact)


def fee_schedule_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per month and type: fees over and under the published schedule."""
    return commission.fee_schedule_by_type(_wh(spark, root).fact)


def monthly_fee_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fee revenue, commission and margin per state, with network totals."""
    return commission.monthly_fee_revenue_by_state(_wh(spark, root).fact)


def tier_as_of_commission(spark: SparkSession, root: str) -> DataFrame:
    """Monthly commission by the tier each agent held on the transaction date."""
    wh = _wh(spark, root)
    return commission.tier_as_of_commission(wh.fact, wh.snapshots)


# ---- agents and terminals -------------------------------------------------


def top_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: by fee_revenue, k 10."""
    return agent_views.top_terminals(_wh(spark, root).fact, by="fee_revenue", k=10)


def dormant_agents(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: as_of 2026-06-07, days 7."""
    wh = _wh(spark, root)
    return agent_views.dormant_agents(wh.fact, wh.agents, DORMANCY_AS_OF, DORMANCY_DAYS)


def underperforming_agents(spark: SparkSession, root: str) -> DataFrame:
    """Parameter: pct 0.10."""
    wh = _wh(spark, root)
    return agent_views.underperforming_agents(wh.fact, wh.agents, pct=0.10)


def agent_activation_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per signup month: agents signed up and how many ever transacted."""
    wh = _wh(spark, root)
    return agent_views.agent_activation_cohorts(wh.agents, wh.fact)


def agent_tier_review(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: first_date 2026-03-01, last_date 2026-05-31."""
    wh = _wh(spark, root)
    return agent_views.agent_tier_review(wh.fact, wh.agents, dt.date(2026, 3, 1), dt.date(2026, 5, 31))


def agent_float_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an agent's payouts exceeded its cash taken in and its opening float."""
    wh = _wh(spark, root)
    return floats.agent_float_shortfall(wh.fact, wh.floats)


def cash_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per day: cash that agents of a state can give each other, and what must be delivered."""
    wh = _wh(spark, root)
    return floats.cash_transfer_plan(wh.fact, wh.floats, wh.agents, wh.geography)


def opening_float_review(spark: SparkSession, root: str) -> DataFrame:
    """The opening float that each agent needs at its worst moment, against the one it has."""
    wh = _wh(spark, root)
    return floats.opening_float_review(wh.fact, wh.floats)


def regional_operations_brief(spark: SparkSession, root: str) -> DataFrame:
    """The operations managers' brief per region. Parameter: as_of 2026-06-07."""
    wh = _wh(spark, root)
    coverage, risk = regional_coverage(spark, root), terminal_risk(spark, root)
    return briefs.regional_operations_brief(wh.fact, wh.agents, wh.geography, coverage, risk, DORMANCY_AS_OF)


def network_risk_brief(spark: SparkSession, root: str) -> DataFrame:
    """The risk officers' brief per terminal."""
    wh = _wh(spark, root)
    return briefs.network_risk_brief(wh.fact, wh.agents, terminal_risk(spark, root))


# ---- customers ------------------------------------------------------------


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile per phone: activity, value, first and last seen, terminals, days."""
    wh = _wh(spark, root)
    return customer_views.customer_360(wh.fact, wh.customers)


def customer_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Counts, value, mean and distinct customers by KYC, account type and transaction type."""
    wh = _wh(spark, root)
    return customer_views.customer_patterns(wh.fact, wh.customers)


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Phones by first month and how many are active in each later month."""
    return customer_views.customer_retention_cohorts(_wh(spark, root).fact)


def new_vs_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active, new and returning customers."""
    return customer_views.new_vs_repeat_customers(_wh(spark, root).fact)


def multi_terminal_customers(spark: SparkSession, root: str) -> DataFrame:
    """Parameter: min_terminals 4."""
    return customer_views.multi_terminal_customers(_wh(spark, root).fact, min_terminals=4)


def unverified_over_limit(spark: SparkSession, root: str) -> DataFrame:
    """Parameter: daily_limit 50,000.00."""
    return customer_views.unverified_over_limit(_wh(spark, root).fact, daily_limit=Decimal("50000.00"))


def velocity_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: span 10 minutes, min_count 5."""
    return customer_views.velocity_bursts(_wh(spark, root).fact, span_minutes=10, min_count=5)


def kyc_upgrade_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Customers without approved KYC whose total value reaches the median of the approved ones."""
    wh = _wh(spark, root)
    return customer_views.kyc_upgrade_candidates(wh.fact, wh.customers)


# ---- approximate views ----------------------------------------------------


def approx_distinct_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per state (HyperLogLog++)."""
    return sketches.approx_distinct_customers_by_state(_wh(spark, root).fact)


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per day (HyperLogLog++)."""
    return sketches.approx_daily_active_customers(_wh(spark, root).fact)


def approx_amount_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of the amount per type."""
    return sketches.approx_amount_quantiles_by_type(_wh(spark, root).fact)


def heavy_hitter_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Parameter: share 0.01."""
    return sketches.heavy_hitter_terminals(_wh(spark, root).fact, share=0.01)


def stratified_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: fraction 0.01 per state, fixed seed."""
    sample = sketches.stratified_sample(_wh(spark, root).fact, fraction=AUDIT_SAMPLE_FRACTION, draw=sketches.stored_row_draw(AUDIT_SAMPLE_SEED))
    return sample.select("transaction_id", "transaction_date", "state", "terminal_id", "transaction_amount")


# ---- fact integrity and dimension checks ----------------------------------


def fact_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact dates whose rows repeat exactly, as a double insert leaves them."""
    return fact_audit.fact_repeat_audit(_wh(spark, root).fact)


def repeated_ids_across_dates(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids found on more than one date of the fact."""
    return fact_audit.repeated_ids_across_dates(_wh(spark, root).fact)


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Null, range, uniqueness and reference rules on the fact, with alert flags."""
    wh = _wh(spark, root)
    return fact_audit.run_quality_suite(wh.fact, wh.agents, wh.txn_types)


def check_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Key, join-key, domain, reference and hierarchy checks of the four dimensions."""
    wh = _wh(spark, root)
    return dimension_checks.check_dimensions(wh.agents, wh.customers, wh.geography, wh.txn_types)


def cluster_label_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Locations whose cluster label breaks the labelling rule or is shared by several LGAs."""
    return dimension_checks.cluster_label_mismatch(_wh(spark, root).geography)


def terminal_rule_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Agents whose terminal breaks the terminal rule or is shared."""
    return dimension_checks.terminal_rule_mismatch(_wh(spark, root).agents)


# ---- agent history --------------------------------------------------------


def agent_tier_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of agents from the monthly snapshots."""
    return history.agent_tier_history(_wh(spark, root).snapshots)


def tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Promotions and demotions between consecutive agent snapshots."""
    return history.tier_changes(_wh(spark, root).snapshots)


# ---- audit ----------------------------------------------------------------


def batch_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The wide per-run batch log derived from the audit events."""
    return audit_log.batch_audit_log(_wh(spark, root).audit)


def task_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per task: successful runs, median and slowest duration, rows processed."""
    return audit_log.task_duration_stats(_wh(spark, root).audit)


def failed_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose task failed and never succeeded."""
    return audit_log.failed_tasks(_wh(spark, root).audit)


def task_retries(spark: SparkSession, root: str) -> DataFrame:
    """Retries per day and task, and how many runs recovered."""
    return audit_log.task_retries(_wh(spark, root).audit)


def date_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Logical dates run more than once per shard, with manual reruns."""
    return audit_log.date_reruns(_wh(spark, root).audit)


# ---- loads and table lifecycle (these write under a fresh run folder) -----


def _layout(spark: SparkSession, job: str):
    from pos_ledger.sources.workspace import TableLayout, ensure_checkpoint_dir, new_run_folder

    ensure_checkpoint_dir(spark)
    return TableLayout(new_run_folder(spark, job))


def copy_touched_dates(wh: Warehouse, layout, also: tuple[dt.date, ...] = ()) -> list[dt.date]:
    """Store those dates of the fact that the landing can touch, ready to be written to; returns them."""
    from pos_ledger.sources import sinks

    created = parse_landing(wh.landing).select(F.to_date("created_at").alias("created"))
    dates = sorted({*sinks.partition_values(created, "created"), *also})
    sinks.write_fact(wh.fact.where(F.col("transaction_date").isin(dates)), layout.fact, dynamic=False)
    return dates


def with_untouched_dates(wh: Warehouse, layout, dates: list[dt.date]) -> DataFrame:
    """The whole fact: the stored dates as they are now, and all others from where they have always been."""
    from pos_ledger.sources import sinks

    untouched = ~F.coalesce(F.col("transaction_date").isin(dates), F.lit(False))
    return wh.fact.where(untouched).select(*FACT_COLUMNS).unionByName(sinks.read_fact(wh.spark, layout.fact))


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing date into the fact (validated, deduplicated, merged); return the fact."""
    from pos_ledger.plans.daily_load import run_batch

    wh = _wh(spark, root)
    layout = _layout(spark, "daily_load")
    dates = copy_touched_dates(wh, layout)
    run_batch(spark, wh.landing, wh.dims, layout)
    return with_untouched_dates(wh, layout, dates)


def backfill_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Backfill all landing dates in one call, then rerun it; return the fact after the rerun."""
    from pos_ledger.plans.daily_load import run_batch

    wh = _wh(spark, root)
    layout = _layout(spark, "backfill_rerun")
    dates = copy_touched_dates(wh, layout)
    run_batch(spark, wh.landing, wh.dims, layout)
    run_batch(spark, wh.landing, wh.dims, layout)
    return with_untouched_dates(wh, layout, dates)


def update_daily_terminal_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily mart, load every landing date, and bring the mart up to date; return it."""
    from pos_ledger.operators import mart
    from pos_ledger.plans.daily_load import run_batch
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "update_daily_terminal_mart")
    path = f"{layout.root}/daily_terminal_mart"
    mart.build_mart(wh.fact, path)
    copy_touched_dates(wh, layout)
    loaded = run_batch(spark, wh.landing, wh.dims, layout, register=False)
    mart.refresh_mart(sinks.read_fact(spark, layout.fact), path, loaded.fact_dates)
    return mart.read_mart(spark, path)


def reconcile_landing_with_fact(spark: SparkSession, root: str) -> DataFrame:
    """Delivered transactions that the fact lacks, repeats, holds with other values, or holds without cause."""
    from pos_ledger.operators.classify import ACCEPTED
    from pos_ledger.operators.reconciliation import reconcile_landing_with_fact as reconcile

    wh = _wh(spark, root)
    accepted = classified_landing(wh).where(F.col("outcome") == ACCEPTED)
    incoming = accepted.select(
        F.to_date("created_at").alias("transaction_date"),
        F.col("txid").alias("transaction_id"),
        "terminal_id",
        "customer_phone",
        "txn_type_id",
        F.col("amount").alias("transaction_amount"),
        "fee_charged",
        "logical_date",
    )
    return reconcile(incoming, wh.landing, wh.fact)


def repair_repeated_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repair the fact dates with repeated rows, twice; return the whole fact."""
    from pos_ledger.operators.repair import repair_repeated_rows
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "repair_repeated_fact_rows")
    dates = sinks.partition_values(fact_audit.fact_repeat_audit(wh.fact), "transaction_date")
    sinks.write_fact(wh.fact.where(F.col("transaction_date").isin(dates)), layout.fact, dynamic=False)
    for attempt in ("first", "rerun"):
        repair_repeated_rows(spark, layout.fact, layout.audit, attempt)
    return with_untouched_dates(wh, layout, dates)


def reject_table(spark: SparkSession, root: str) -> DataFrame:
    """Store every rejected landing row (raw text and reasons) per logical date; return the table."""
    from pos_ledger.plans.daily_load import read_rejects, rejects_of
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "reject_table")
    days = sinks.partition_values(wh.landing, "logical_date")
    sinks.replace_days(rejects_of(classified_landing(wh)), layout.rejects, days)
    return read_rejects(spark, layout)


def enrich_landing(spark: SparkSession, root: str) -> DataFrame:
    """Store the enriched successful landing rows as staging per logical date; return the table."""
    from pos_ledger.schemas import FACT_SCHEMA
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "enrich_landing")
    days = sinks.partition_values(wh.landing, "logical_date")
    staged = enrich_ops.enrich(parse_landing(wh.landing), wh.agents, wh.geography, wh.customers, wh.txn_types)
    sinks.replace_days(staged, layout.staging, days, sort_by=("terminal_id",))
    return spark.read.schema(FACT_SCHEMA).parquet(layout.staging).select(*FACT_COLUMNS)


def rebuild_fact_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every fact date the landing touches from the accepted rows alone."""
    from pos_ledger.plans.daily_load import classify_batch, incoming_of
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "rebuild_fact_dates")
    dates = copy_touched_dates(wh, layout)
    sinks.rebuild_fact_dates(incoming_of(classify_batch(wh.landing, wh.dims)), layout.fact)
    return with_untouched_dates(wh, layout, dates).select(*NARROW_FACT_COLUMNS)


def append_fact_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Append the enriched successful rows to the fact as a plain insert (not idempotent)."""
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "append_fact_as_written")
    dates = copy_touched_dates(wh, layout)
    staged = enrich_ops.enrich(parse_landing(wh.landing), wh.agents, wh.geography, wh.customers, wh.txn_types)
    sinks.append_fact(staged, layout.fact)
    return with_untouched_dates(wh, layout, dates).select(*NARROW_FACT_COLUMNS)


NARROW_FACT_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "terminal_id",
    "customer_phone",
    "transaction_amount",
    "fee_charged",
    "agent_commission",
    "transaction_date",
    "logical_date",
    "agent_id",
    "tier_level",
    "txn_type_id",
)


def aged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parameters: as_of 2026-08-15, months 12."""
    from pos_ledger.operators.lifecycle import aged_rows as aged

    return aged(_wh(spark, root).fact, RETENTION_AS_OF, RETENTION_MONTHS).select(
        "transaction_id", "transaction_date", "terminal_id", "transaction_amount"
    )


def archive_fact(spark: SparkSession, root: str) -> DataFrame:
    """Archive whole aged months (as_of 2026-08-01, 12 months), run twice; return the archive."""
    from pos_ledger.operators.lifecycle import aged_rows as aged, archive_months, read_archive
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "archive_fact")
    sinks.write_fact(aged(wh.fact, ARCHIVE_AS_OF, RETENTION_MONTHS), layout.fact, dynamic=False)
    for attempt in ("first", "rerun"):
        archive_months(spark, layout.fact, layout.archive, layout.archive_log, ARCHIVE_AS_OF, RETENTION_MONTHS, attempt)
    return read_archive(spark, layout.archive).select(
        "transaction_id",
        "transaction_timestamp",
        "terminal_id",
        "customer_phone",
        "transaction_amount",
        "fee_charged",
        "agent_commission",
        "transaction_date",
        "agent_id",
        "tier_level",
        "txn_type_id",
        "archive_month",
    )


def expire_landing(spark: SparkSession, root: str) -> DataFrame:
    """Store landing and staging per day, expire days past 7 days (as_of 2026-07-31); count what stays."""
    from pos_ledger.operators.lifecycle import expire_days
    from pos_ledger.schemas import FACT_SCHEMA, LANDING_SCHEMA
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "expire_landing")
    days = sinks.partition_values(wh.landing, "logical_date")
    sinks.replace_days(wh.landing, layout.landing, days)
    staged = enrich_ops.enrich(parse_landing(wh.landing), wh.agents, wh.geography, wh.customers, wh.txn_types)
    sinks.replace_days(staged, layout.staging, days)
    expire_days(spark, layout.landing, LANDING_SCHEMA, LANDING_TTL_AS_OF, LANDING_TTL_DAYS)
    expire_days(spark, layout.staging, FACT_SCHEMA, LANDING_TTL_AS_OF, LANDING_TTL_DAYS)
    kept = spark.read.schema(LANDING_SCHEMA).parquet(layout.landing)
    return kept.groupBy("logical_date").agg(F.count(F.lit(1)).alias("rows"))


def export_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Write each landing day as three CSV files, twice; list the files with their row counts."""
    from pos_ledger.sources.landing_files import write_landing

    wh = _wh(spark, root)
    layout = _layout(spark, "export_landing_files")
    write_landing(wh.landing, f"{layout.root}/landing_files")
    return write_landing(wh.landing, f"{layout.root}/landing_files")


def publish_agent_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish dim_agents as current copy and the 2026-08-01 snapshot (twice); return the snapshot."""
    from pos_ledger.sources.dimensions import publish_dimension

    wh = _wh(spark, root)
    layout = _layout(spark, "publish_agent_snapshot")
    publish_dimension(wh.agents, f"{layout.root}/published", "dim_agents", SNAPSHOT_DATE)
    return publish_dimension(wh.agents, f"{layout.root}/published", "dim_agents", SNAPSHOT_DATE)


def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the four dimensions under their declared schemas, store them and their checks."""
    from pos_ledger.schemas import DIMENSION_SCHEMAS
    from pos_ledger.sources.dimensions import load_dimension
    from pos_ledger.sources.tables import table_path

    layout = _layout(spark, "load_dimensions")
    loaded = {}
    for name in DIMENSION_SCHEMAS:
        df = load_dimension(spark, table_path(root, name), name)
        df.write.mode("overwrite").parquet(layout.dimension(name))
        loaded[name] = spark.read.parquet(layout.dimension(name))
    checks = dimension_checks.check_dimensions(
        loaded["dim_agents"], loaded["dim_customers"], loaded["dim_geography"], loaded["dim_txn_types"]
    )
    checks.coalesce(1).write.mode("overwrite").parquet(layout.dimension_checks)
    stored = spark.read.parquet(layout.dimension_checks)
    verdict = stored.groupBy("table_name").agg(F.sum("failures").alias("_f"))
    counts = None
    for name, df in loaded.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(verdict, "table_name", "left").select(
        "table_name", "rows", (F.coalesce(F.col("_f"), F.lit(0)) == 0).alias("passed")
    )


def refresh_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the business views over the stored tables; list them with their columns and row counts."""
    from pos_ledger.plans.views import register_views, view_catalog

    wh = _wh(spark, root)
    names = register_views(spark, wh.fact, wh.dims, as_of=DORMANCY_AS_OF, landing=wh.landing)
    return view_catalog(spark, names)


def commission_settlement_run(spark: SparkSession, root: str) -> DataFrame:
    """Settle commissions, correct the fact (repeated rows and all landing dates), and settle the difference, twice."""
    from pos_ledger.operators.repair import repair_repeated_rows
    from pos_ledger.operators.settlement import read_payments, settle
    from pos_ledger.plans.daily_load import run_batch
    from pos_ledger.sources import sinks

    wh = _wh(spark, root)
    layout = _layout(spark, "commission_settlement_run")
    payments = f"{layout.root}/commission_payments"
    settle(spark, commission.monthly_commission_statement(wh.fact), payments, "as_loaded")
    repeated = sinks.partition_values(fact_audit.fact_repeat_audit(wh.fact), "transaction_date")
    dates = copy_touched_dates(wh, layout, also=tuple(repeated))
    repair_repeated_rows(spark, layout.fact, layout.audit, "repair")
    run_batch(spark, wh.landing, wh.dims, layout, register=False)
    corrected = commission.monthly_commission_statement(with_untouched_dates(wh, layout, dates))
    for run in ("corrected", "corrected_again"):
        settle(spark, corrected, payments, run)
    return read_payments(spark, payments).where("run_id like 'corrected%'").drop("run_id")


def lost_business_after_failures(spark: SparkSession, root: str) -> DataFrame:
    """Parameter: hours 24."""
    from pos_ledger.operators.lost_business import lost_business_after_failures as lost

    wh = _wh(spark, root)
    once = parse_landing(wh.landing.distinct(), keep_raw=True)
    return lost(classify_ops.classify(once, wh.agents, wh.txn_types))


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Type, fill, distinct values and range of every column of the nine banking tables."""
    from pos_ledger.operators.catalog import table_catalog as catalog
    from pos_ledger.sources import tables

    wh = _wh(spark, root)
    names = (
        tables.LANDING, tables.FACT, tables.AGENTS, tables.GEOGRAPHY, tables.CUSTOMERS,
        tables.TXN_TYPES, tables.SNAPSHOTS, tables.FLOATS, tables.AUDIT,
    )
    return catalog({name: wh.table(name) for name in names})


# ---- graph and models -----------------------------------------------------


def shared_customer_rings(spark: SparkSession, root: str) -> DataFrame:
    """Terminals grouped into rings connected through shared customers."""
    from pos_ledger.operators.rings import shared_customer_rings as rings

    return rings(_wh(spark, root).fact)


def agent_segments(spark: SparkSession, root: str) -> DataFrame:
    """Agents clustered into four segments by volume, value, cash-in share and failure rate."""
    from pos_ledger.operators.risk import agent_segments as segments

    wh = _wh(spark, root)
    return segments(wh.fact, classify_ops.failures_only(classified_landing(wh)), k=4, seed=7)


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row's amount scored against its terminal's and customer's history (|z| > 3 flagged)."""
    from pos_ledger.operators.risk import transaction_anomaly_scores as scores

    return scores(_wh(spark, root).fact, threshold=3.0, min_history=5)


def terminal_failure_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each terminal's next-day failure rate exceeds 35%, from its attempt history."""
    from pos_ledger.operators.risk import terminal_failure_prediction as predict

    return predict(classify_ops.failures_only(classified_landing(_wh(spark, root))), threshold=0.35)
