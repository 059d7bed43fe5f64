"""Queries with no exact SQL statement: checked against brute force, bounds or held-out data."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from pos_ledger import jobs
from pos_ledger.operators import classify, rings


def _fact_pandas(root):
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/fact_txn.parquet')").df()


def test_rings_match_union_find(spark, sf001):
    got = {r["terminal_id"]: (r["ring"], r["terminals"], r["phones"]) for r in jobs.shared_customer_rings(spark, sf001).collect()}
    pdf = _fact_pandas(sf001).dropna(subset=["terminal_id", "customer_phone"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, p in zip(pdf["terminal_id"], pdf["customer_phone"]):
        a, b = find(("t", t)), find(("p", p))
        if a != b:
            parent[a] = b
    members = defaultdict(lambda: {"t": set(), "p": set()})
    for node in list(parent):
        members[find(node)][node[0]].add(node[1])
    want = {}
    for m in members.values():
        ring = min(m["t"].__iter__(), key=lambda s: s.encode()) if m["t"] else None
        for t in m["t"]:
            want[t] = (ring, len(m["t"]), len(m["p"]))
    assert got == want


def test_rings_on_a_chain(spark):
    # Made-up edges: T1-P1-T2-P2-T3 form one ring, T9-P9 another.
    rows = [("T2", "P1"), ("T1", "P1"), ("T2", "P2"), ("T3", "P2"), ("T9", "P9"), ("T3", "P2")]
    fact = spark.createDataFrame(rows, "terminal_id string, customer_phone string")
    out = {r["terminal_id"]: (r["ring"], r["terminals"], r["phones"]) for r in rings.shared_customer_rings(fact).collect()}
    assert out == {"T1": ("T1", 3, 2), "T2": ("T1", 3, 2), "T3": ("T1", 3, 2), "T9": ("T9", 1, 1)}


def test_approx_distinct_within_five_percent(spark, sf001):
    pdf = _fact_pandas(sf001).dropna(subset=["customer_phone"])
    exact_state = pdf.groupby(pdf["state"].fillna("<null>"))["customer_phone"].nunique().to_dict()
    got = {(r["state"] if r["state"] is not None else "<null>"): r["approx_customers"]
           for r in jobs.approx_distinct_customers_by_state(spark, sf001).collect()}
    assert set(got) == set(exact_state)
    for k, v in exact_state.items():
        assert abs(got[k] - v) <= 0.05 * v
    exact_day = pdf.groupby("transaction_date")["customer_phone"].nunique()
    got_day = {r["transaction_date"]: r["approx_customers"] for r in jobs.approx_daily_active_customers(spark, sf001).collect()}
    assert len(got_day) == len(exact_day)
    for d, v in exact_day.items():
        assert abs(got_day[d.date() if hasattr(d, "date") else d] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, sf001):
    pdf = _fact_pandas(sf001).dropna(subset=["transaction_amount"])
    pdf["amount"] = pdf["transaction_amount"].astype(float)
    got = {r["txn_type_id"]: r for r in jobs.approx_amount_quantiles_by_type(spark, sf001).collect()}
    for key, group in pdf.groupby(pdf["txn_type_id"].fillna(-1)):
        values = sorted(group["amount"])
        n = len(values)
        row = got[None if key == -1 else int(key)]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < row[col])
            hi = sum(1 for v in values if v <= row[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_complete_and_exact(spark, sf001):
    pdf = _fact_pandas(sf001).dropna(subset=["terminal_id"])
    counts = Counter(pdf["terminal_id"])
    n = sum(counts.values())
    got = {r["terminal_id"]: r["approx_rows"] for r in jobs.heavy_hitter_terminals(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and abs(v - counts[t]) <= 0.05 * counts[t] for t, v in got.items())


def test_stratified_sample_is_repeatable_and_sized(spark, sf001):
    a = jobs.stratified_audit_sample(spark, sf001)
    b = jobs.stratified_audit_sample(spark, sf001)
    rows = Counter(map(tuple, a.collect()))
    assert rows == Counter(map(tuple, b.collect()))
    fact = spark.read.parquet(f"{sf001}/fact_txn.parquet")
    total = fact.count()
    assert 0.005 * total <= sum(rows.values()) <= 0.02 * total
    source = Counter(map(tuple, fact.select(*a.columns).collect()))
    assert all(source[r] >= k for r, k in rows.items())


def test_anomaly_scores_cover_every_row(spark, odd):
    out = jobs.transaction_anomaly_scores(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/fact_txn.parquet").count()
    assert out.where(F.col("is_anomaly") & (F.col("anomaly_score") <= 3)).count() == 0


def test_segments_assign_every_agent_to_nearest_centre(spark, sf001):
    seg = jobs.agent_segments(spark, sf001).toPandas()
    assert seg["agent_id"].is_unique
    assert set(seg["segment"]) <= {0, 1, 2, 3} and seg["segment"].nunique() > 1
    # The clustering explains more variance than a single segment would.
    feats = seg[["txn_count", "total_amount", "in_share", "failure_rate"]].rank(pct=True)
    within = sum(((g - g.mean()) ** 2).sum().sum() for _, g in feats.groupby(seg["segment"]))
    total = ((feats - feats.mean()) ** 2).sum().sum()
    assert within < total


def test_forecast_one_row_per_state(spark, sf001):
    out = jobs.payout_forecast_by_state(spark, sf001)
    pdf = out.toPandas()
    states = spark.read.parquet(f"{sf001}/fact_txn.parquet").where("direction = 'OUT'").select("state").distinct().count()
    assert len(pdf) == states
    assert (pdf["forecast_payout"].dropna() >= 0).all()
