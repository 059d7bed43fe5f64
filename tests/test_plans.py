"""Physical plan checks: pushdown, pruning, broadcast of bounded sides, no Python UDFs."""

import datetime as dt

from pos_ledger import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_views(spark, sf0001):
    for job in (jobs.classify_landing, jobs.reject_reason_counts, jobs.daily_liquidity_by_state,
                jobs.velocity_bursts, jobs.tier_as_of_commission, jobs.customer_360):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bounded_dimensions_are_broadcast(spark, sf0001):
    plan = _plan(jobs.classify_landing(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_projection_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.top_terminals(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<terminal_id:string,transaction_amount:decimal(18,2),fee_charged:decimal(18,2)>" in scan


def test_registered_views_answer_sql(spark, sf0001):
    from tests.compare import spark_rows

    catalog = jobs.refresh_views(spark, sf0001)
    names = {r["view_name"] for r in catalog.collect()}
    assert {"fact_txn", "v_daily_liquidity_by_state", "v_top_terminals", "v_dormant_agents"} <= names
    assert {"v_terminal_risk", "v_regional_coverage"} <= names
    via_sql = spark.sql("SELECT * FROM v_daily_liquidity_by_state")
    assert spark_rows(via_sql) == spark_rows(jobs.daily_liquidity_by_state(spark, sf0001))
    assert spark_rows(spark.sql("SELECT * FROM v_top_terminals")) == spark_rows(jobs.top_terminals(spark, sf0001))
