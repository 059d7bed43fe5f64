"""Invariants on generated landing batches: one outcome per row, no dependence on order or partitioning.

The generated rows are made up for the test; they mix valid values with
every kind of bad value and repeat ids and whole rows on purpose.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pos_ledger.operators.classify import classified_view, classify
from pos_ledger.operators.parse import parse_landing
from pos_ledger.schemas import DIM_AGENTS_SCHEMA, LANDING_SCHEMA
from tests.compare import spark_rows

DAY = dt.date(2026, 7, 6)

txids = st.sampled_from(["TXN-1", "TXN-2", "TXN-3", " TXN-1", None, ""])
times = st.sampled_from(
    ["2026-07-06 08:00:00", "2026-07-06 08:00:00", "2026-07-05 23:59:59", "2035-12-31 18:00:00", "INVALID_TIMESTAMP", None]
)
terminals = st.sampled_from(["TERM-7002", "TERM-7003", "TERM-9999", " TERM-7002 ", None])
phones = st.sampled_from(["2348031000001", "2348031000001.0", "2348039999999", None])
types = st.sampled_from(["101", "102", "105", "999", "x", None])
amounts = st.sampled_from(["1000.0", "501.005", "-5", "0", "NaN", "abc", "20571.22 ", None])
fees = st.sampled_from(["5.0", "0.0", "-1", "NaN", None])
statuses = st.sampled_from(["SUCCESS", "FAILED", "success", None])
rows = st.lists(st.tuples(txids, times, terminals, phones, types, amounts, fees, statuses), min_size=1, max_size=40)


def _dims(spark):
    agents = spark.createDataFrame(
        [
            (1002, "Agent B", "B Ventures", "TERM-7002", "Gold", dt.date(2025, 2, 10), 1),
            (1003, "Agent C", "C Ventures", "TERM-7003", "Silver", dt.date(2025, 3, 10), 2),
            (1001, "Agent A", "A Ventures", "TERM-7003", "Bronze", dt.date(2025, 1, 10), None),
        ],
        DIM_AGENTS_SCHEMA,
    )
    types_df = spark.createDataFrame(
        [(101, "Deposit", "IN", True), (102, "Withdrawal", "OUT", True), (105, "Balance Enquiry", "NONE", False)],
        "txn_type_id bigint, txn_name string, direction string, is_financial boolean",
    )
    return agents, types_df


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_classification_is_order_and_partition_independent(spark, batch):
    data = [r + (DAY, f"lnd_20260706_{i % 3 + 1}.csv") for i, r in enumerate(batch)]
    data = data + data[: len(data) // 3]
    landing = spark.createDataFrame(data, LANDING_SCHEMA)
    agents, types_df = _dims(spark)

    def run(df):
        return classified_view(classify(parse_landing(df, keep_raw=True), agents, types_df))

    base = run(landing.coalesce(1))
    expected = spark_rows(base)
    assert sum(expected.values()) == len(data)
    assert spark_rows(run(landing.repartition(4))) == expected
    assert spark_rows(run(landing.orderBy(F.rand(7)).repartition(3))) == expected
    outcomes = {r["outcome"] for r in base.select("outcome").collect()}
    assert outcomes <= {"not_successful", "rejected", "non_financial", "fact"}
    accepted = base.where("outcome = 'fact'")
    keys = accepted.groupBy("logical_date", F.to_date("created_at"), "txid").count()
    assert keys.where("count > 1").count() == 0
    assert base.where("outcome = 'rejected' AND size(reasons) = 0").count() == 0
    assert base.where("outcome <> 'rejected' AND outcome <> 'not_successful' AND size(reasons) > 0").count() == 0
