"""A hand-written day of landing files with one row for every fault class.

All rows, names and phone numbers below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pos_ledger.operators import customers
from pos_ledger.operators.classify import classified_view
from pos_ledger.operators.enrich import enrich
from pos_ledger.operators.parse import parse_landing
from pos_ledger.plans.daily_load import classify_batch, incoming_of, read_rejects, run_batch
from pos_ledger.sources import sinks
from pos_ledger.sources.dimensions import load_dimension
from pos_ledger.sources.landing_files import read_landing
from pos_ledger.sources.tables import Dimensions
from pos_ledger.sources.workspace import TableLayout
from tests.compare import spark_rows

DAY = dt.date(2026, 7, 6)

GEOGRAPHY = """geo_id,location_cluster,lga,state,region
1,Cluster_IKEJA,Ikeja,Lagos,South-West
2,Cluster_IBADAN,Ibadan North,Oyo,South-West
3,Cluster_IBADAN,Ibadan South-West,Oyo,South-West
"""

AGENTS = """agent_id,agent_name,business_name,terminal_id,tier_level,signup_date,geo_id
1001,Agent A,A Ventures,TERM-7001,Bronze,2025-01-10,1
1002,Agent B,B Ventures,TERM-7002,Gold,2025-02-10,1
1003,Agent C,C Ventures,TERM-7003,Silver,2025-03-10,2
1004,Agent D,D Ventures,TERM-7004,Gold,2025-04-10,3
"""

CUSTOMERS = """customer_id,customer_phone,kyc_status,account_type,registration_date
2001,2348031000001,APPROVED,SAVINGS,2025-01-01
2002,2348031000002,PENDING,CURRENT,2025-01-02
2003,2348031000003,UNREGISTERED,SAVINGS,2025-01-03
"""

TYPES = """txn_type_id,txn_name,direction,is_financial
101,Deposit,IN,True
102,Withdrawal,OUT,True
103,Bill Payment,OUT,True
104,Airtime Purchase,OUT,True
"""

HEADER = "txid,createdat,terminalid,custphone,txntypecode,amount,fee_charged,status"
ROWS = """TXN-100001,2026-07-06 08:00:00,TERM-7002,2348031000001,101,10000.0,50.0,SUCCESS
TXN-100002,2026-07-06 09:00:00,TERM-7002,2348031000002,102,20000.0,200.0,SUCCESS
TXN-100003,2026-07-06 10:00:00,TERM-7003,2348031000003,103,3000.0,100.0,SUCCESS
TXN-100004,2026-07-06 11:00:00,TERM-7004,2348031000001,104,500.0,0.0,SUCCESS
TXN-100005,2026-07-06 12:00:00,TERM-7003,2348031000001,102,4000.0,40.0,FAILED
TXN-100006,2026-07-06 13:00:00,TERM-7003,2348039999999,102,150000.0,1000.0,SUCCESS
TXN-100007,2026-07-06 14:00:00,TERM-7004,2348031000002,101,501.0,2.5,SUCCESS
TXN-100008,2026-07-06 15:00:00,TERM-7002,2348031000001,102,5000.0,100.0,SUCCESS
TXN-100009,2026-07-06 16:00:00,TERM-7002,,101,1000.0,5.0,SUCCESS
TXN-100010,2026-07-06 16:10:00,,2348031000001,101,1000.0,5.0,SUCCESS
TXN-100011,2026-07-06 16:20:00,TERM-7002,2348031000001,102,-1000.0,10.0,SUCCESS
TXN-100012,2026-07-06 16:30:00,TERM-7002,2348031000001,999,1000.0,5.0,SUCCESS
TXN-100001,2026-07-06 17:00:00,TERM-7003,2348031000002,103,2000.0,100.0,SUCCESS
TXN-100014,INVALID_TIMESTAMP,TERM-7002,2348031000001,101,1000.0,5.0,SUCCESS
TXN-100015,2035-12-31 18:00:00,TERM-7002,2348031000001,101,1000.0,5.0,SUCCESS
,2026-07-06 19:00:00,TERM-7002,2348031000001,101,1000.0,5.0,SUCCESS
TXN-100017,2026-07-06 20:00:00,TERM-7002,2348031000001,101,NaN,5.0,SUCCESS
TXN-100018,2026-07-06 21:00:00,TERM-7701,2348031000001,101,1000.0,5.0,SUCCESS"""

EXPECTED_REASONS = {
    "TXN-100009": ["missing_phone"],
    "TXN-100010": ["missing_terminal"],
    "TXN-100011": ["non_positive_amount"],
    "TXN-100012": ["invalid_txn_type"],
    "TXN-100014": ["malformed_timestamp"],
    "TXN-100015": ["future_timestamp"],
    None: ["missing_txid"],
    "TXN-100017": ["invalid_amount"],
    "TXN-100018": ["unknown_terminal"],
}


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def _dims(spark, folder, customers_csv=CUSTOMERS, agents_csv=AGENTS):
    paths = {
        "dim_geography": _write(folder / "dim_geography.csv", GEOGRAPHY),
        "dim_agents": _write(folder / "dim_agents.csv", agents_csv),
        "dim_customers": _write(folder / "dim_customers.csv", customers_csv),
        "dim_txn_types": _write(folder / "dim_transaction_types.csv", TYPES),
    }
    d = {name: load_dimension(spark, p, name, fmt="csv") for name, p in paths.items()}
    return Dimensions(d["dim_agents"], d["dim_customers"], d["dim_geography"], d["dim_txn_types"])


def _landing(spark, folder, variant="plain"):
    rows = ROWS.splitlines()
    header = HEADER
    if variant == "txnid_header":
        header = HEADER.replace("txid,", "txnid,")
    if variant == "float_phones":
        fixed = []
        for r in rows:
            cells = r.split(",")
            if cells[3]:
                cells[3] += ".0"
            fixed.append(",".join(cells))
        rows = fixed
    if variant == "split":
        for k in range(3):
            _write(folder / f"lnd_20260706_{k + 1}.csv", header + "\n" + "\n".join(rows[k::3]) + "\n")
    else:
        _write(folder / "lnd_20260706.csv", header + "\n" + "\n".join(rows) + "\n")
    return read_landing(spark, str(folder), DAY)


@pytest.fixture
def golden(spark, tmp_path):
    return _dims(spark, tmp_path / "dims"), _landing(spark, tmp_path / "landing")


def test_enrich_keeps_all_successful_rows(spark, golden):
    dims, landing = golden
    staged = enrich(parse_landing(landing), dims.agents, dims.geography, dims.customers, dims.txn_types)
    row = staged.agg(F.count(F.lit(1)).alias("n"), F.sum("agent_commission").alias("c")).first()
    assert row["n"] == 17 and row["c"] == Decimal("1121.7500")


def test_every_fault_has_its_reason(spark, golden):
    dims, landing = golden
    out = classified_view(classify_batch(landing, dims)).collect()
    by_outcome = {}
    for r in out:
        by_outcome.setdefault(r["outcome"], []).append(r)
    assert sorted(r["txid"] for r in by_outcome["fact"]) == [f"TXN-10000{i}" for i in (1, 2, 3, 4, 6, 7, 8)]
    assert [r["txid"] for r in by_outcome["not_successful"]] == ["TXN-100005"]
    rejected = {(r["txid"], r["created_at"].hour if r["created_at"] else None): r["reasons"] for r in by_outcome["rejected"]}
    assert rejected[("TXN-100001", 17)] == ["duplicate_txid"]
    for txid, reasons in EXPECTED_REASONS.items():
        assert [v for (t, _), v in rejected.items() if t == txid] == [reasons]
    assert len(rejected) == 10


def _fact(spark, dims, landing):
    return incoming_of(classify_batch(landing, dims))


@pytest.mark.parametrize("variant", ["float_phones", "txnid_header", "split"])
def test_variants_give_the_same_fact(spark, tmp_path, golden, variant):
    dims, landing = golden
    other = _landing(spark, tmp_path / f"landing_{variant}", variant)
    cols = [c for c in _fact(spark, dims, landing).columns]
    assert spark_rows(_fact(spark, dims, other).select(*cols)) == spark_rows(_fact(spark, dims, landing))


def test_loading_twice_changes_nothing(spark, tmp_path, golden):
    dims, landing = golden
    layout = TableLayout(str(tmp_path / "tables"))
    run_batch(spark, landing, dims, layout, register=False)
    first = spark_rows(sinks.read_fact(spark, layout.fact))
    rejects = spark_rows(read_rejects(spark, layout))
    run_batch(spark, landing, dims, layout, register=False)
    assert spark_rows(sinks.read_fact(spark, layout.fact)) == first
    assert spark_rows(read_rejects(spark, layout)) == rejects
    assert sum(first.values()) == 7 and sum(rejects.values()) == 10


def test_corrected_delivery_leaves_no_stale_rejects(spark, tmp_path, golden):
    dims, landing = golden
    layout = TableLayout(str(tmp_path / "tables"))
    run_batch(spark, landing, dims, layout, register=False)
    clean = landing.where(F.col("txid").isin([f"TXN-10000{i}" for i in range(1, 9)]) & (F.col("createdat") < "2026-07-06 16:00:00"))
    run_batch(spark, clean, dims, layout, [DAY], register=False)
    assert read_rejects(spark, layout).count() == 0


def test_bad_dimension_row_fails_the_load(spark, tmp_path):
    path = _write(tmp_path / "bad_agents.csv", AGENTS + "notanumber,Agent X,X Ventures,TERM-7099,Gold,2025-05-10,1\n")
    with pytest.raises(Exception):
        load_dimension(spark, path, "dim_agents", fmt="csv").collect()


def test_small_operators(spark, golden):
    from pos_ledger.functions.expressions import cluster_label, scheduled_fee, terminal_for, with_date_keys
    from pos_ledger.operators.enrich import financial_only, successful, with_txn_type

    dims, landing = golden
    parsed = parse_landing(landing)
    assert successful(parsed).count() == 17
    assert financial_only(with_txn_type(successful(parsed), dims.txn_types)).count() == 16
    row = spark.createDataFrame(
        [(1, "Ibadan South-West", 101, Decimal("501.00"))], "agent_id bigint, lga string, t bigint, a decimal(18,2)"
    ).select(
        terminal_for(F.lit(1001)).alias("term"),
        cluster_label("lga").alias("cluster"),
        scheduled_fee("t", "a").alias("fee"),
        scheduled_fee(F.lit(102), F.lit(Decimal("150000.00"))).alias("capped"),
        scheduled_fee(F.lit(101), F.lit(None).cast("decimal(18,2)")).alias("no_amount"),
    ).first()
    assert (row["term"], row["cluster"], row["fee"], row["capped"], row["no_amount"]) == (
        "TERM-7001", "Cluster_IBADAN", Decimal("2.51"), Decimal("1000.00"), None
    )
    keys = with_date_keys(parsed.where("txid = 'TXN-100002'"), "created_at").first()
    assert (keys["transaction_date"], keys["archive_month"], keys["batch_key"]) == (DAY, dt.date(2026, 7, 1), "20260706")
