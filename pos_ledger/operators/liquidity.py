"""Cash liquidity views: how much cash agents take in and pay out, and where.

Deposits bring cash into a terminal (direction IN); withdrawals, bill
payments, airtime and transfers pay it out (direction OUT). The net need is
what has to be delivered to agents: payout minus cash taken in.

All of these are single hash aggregations with map-side partial
aggregation, so a terminal or state carrying a large share of the rows is
collapsed inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.operators.enrich import agent_lookup, geography_lookup
from pos_ledger.schemas import SUM_MONEY

WITHDRAWAL = 102


def _sum_where(cond: Column, value: str = "transaction_amount") -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 over no rows."""
    total = F.sum(F.when(cond, F.col(value)))
    return F.coalesce(total, F.lit(0)).cast(SUM_MONEY)


def liquidity_measures(with_withdrawals: bool = True) -> list[Column]:
    cash_in = _sum_where(F.col("direction") == "IN")
    payout = _sum_where(F.col("direction") == "OUT")
    measures = [
        cash_in.alias("cash_in"),
        payout.alias("payout"),
        (payout - cash_in).cast(SUM_MONEY).alias("net_need"),
    ]
    if with_withdrawals:
        measures.append(_sum_where(F.col("txn_type_id") == WITHDRAWAL).alias("withdrawals"))
    return measures


LEVEL_KEYS = {
    "state": ["state"],
    "cluster": ["state", "location_cluster"],
}


def daily_liquidity(fact: DataFrame, level: str = "state") -> DataFrame:
    """Per day and state (or state and cluster): cash in, payout, net need, withdrawals."""
    keys = LEVEL_KEYS[level]
    return fact.groupBy("transaction_date", *keys).agg(*liquidity_measures())


def daily_liquidity_by_region(fact: DataFrame, agents: DataFrame, geography: DataFrame) -> DataFrame:
    """Per day and region of the terminal's agent: cash in, payout and net need.

    Sums are taken per terminal first, so a busy terminal meets its agent as
    one row a day.
    """
    by_terminal = fact.groupBy("transaction_date", "terminal_id").agg(*liquidity_measures(with_withdrawals=False))
    regions = agent_lookup(agents).join(F.broadcast(geography_lookup(geography)), "geo_id", "left").select("terminal_id", "region")
    total = [F.sum(c).cast(SUM_MONEY).alias(c) for c in ("cash_in", "payout", "net_need")]
    return by_terminal.join(regions, "terminal_id", "left").groupBy("transaction_date", "region").agg(*total)


def liquidity_rollup(fact: DataFrame) -> DataFrame:
    """Daily liquidity at network, state and (state, cluster) level in one aggregation.

    ``rollup`` computes all three levels from one shuffle; ``grouping``
    tells a rolled-up NULL from a NULL state or cluster in the data.
    """
    return (
        fact.rollup("transaction_date", "state", "location_cluster")
        .agg(
            *liquidity_measures(with_withdrawals=False),
            F.grouping("transaction_date").alias("_gd"),
            F.grouping("state").alias("_gs"),
            F.grouping("location_cluster").alias("_gc"),
        )
        .where(F.col("_gd") == 0)
        .select(
            "transaction_date",
            F.when(F.col("_gc") == 0, "cluster").when(F.col("_gs") == 0, "state").otherwise("network").alias("level"),
            "state",
            "location_cluster",
            "cash_in",
            "payout",
            "net_need",
        )
    )


def state_payout_by_hour(fact: DataFrame) -> DataFrame:
    """Payout value, count and active days by state and hour of day (as stored, no zone shift)."""
    return (
        fact.where(F.col("direction") == "OUT")
        .groupBy("state", F.hour("transaction_timestamp").alias("hour"))
        .agg(
            F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast(SUM_MONEY).alias("payout"),
            F.count(F.lit(1)).alias("txn_count"),
            F.count_distinct("transaction_date").alias("days"),
        )
    )


def terminal_cash_position(fact: DataFrame) -> DataFrame:
    """Daily net cash per terminal and its running total over days.

    The running sum is a window over one row per (terminal, day), so its
    partitions hold days, not transactions: a busy terminal costs no more
    than a quiet one.
    """
    daily = (
        fact.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", "transaction_date")
        .agg(
            F.coalesce(
                F.sum(
                    F.when(F.col("direction") == "IN", F.col("transaction_amount"))
                    .when(F.col("direction") == "OUT", -F.col("transaction_amount"))
                    .otherwise(F.lit(0))
                ),
                F.lit(0),
            )
            .cast(SUM_MONEY)
            .alias("net_cash")
        )
    )
    running = Window.partitionBy("terminal_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_net", F.sum("net_cash").over(running).cast(SUM_MONEY))


def payout_forecast(
    fact: DataFrame, history_days: int = 28, season_weeks: int = 4, horizon_days: int = 1
) -> DataFrame:
    """Next-day payout forecast per state from the daily payout history.

    The forecast blends two simple, robust estimators computed with window
    functions over one row per (state, day):

    * the mean payout of the same weekday over the last ``season_weeks`` weeks;
    * the mean daily payout over the last ``history_days`` days.

    Days with no payout count as 0 within each state's active span. A
    backtest column reports the absolute error the same method made on each
    state's last observed day, using only the days before it.
    """
    daily = (
        fact.where(F.col("direction") == "OUT")
        .groupBy("state", "transaction_date")
        .agg(F.sum("transaction_amount").cast("double").alias("payout"))
    )
    span = daily.groupBy("state").agg(
        F.min("transaction_date").alias("first_day"), F.max("transaction_date").alias("last_day")
    )
    calendar = span.select(
        "state",
        F.explode(F.sequence("first_day", F.date_add("last_day", horizon_days))).alias("transaction_date"),
        "last_day",
    )
    series = calendar.join(daily, ["state", "transaction_date"], "left").withColumn(
        "payout", F.when(F.col("transaction_date") <= F.col("last_day"), F.coalesce("payout", F.lit(0.0)))
    )
    by_state = Window.partitionBy("state").orderBy("transaction_date")
    recent = by_state.rowsBetween(-history_days, -1)
    weekday = Window.partitionBy("state", F.dayofweek("transaction_date")).orderBy("transaction_date").rowsBetween(
        -season_weeks, -1
    )
    scored = (
        series.withColumn("recent_mean", F.avg("payout").over(recent))
        .withColumn("weekday_mean", F.avg("payout").over(weekday))
        .withColumn(
            "forecast",
            F.coalesce((F.col("recent_mean") + F.col("weekday_mean")) / 2, F.col("recent_mean")),
        )
    )
    backtest = scored.where(F.col("transaction_date") == F.col("last_day")).select(
        "state",
        F.col("payout").alias("last_actual"),
        F.abs(F.col("forecast") - F.col("payout")).alias("last_day_abs_error"),
    )
    return (
        scored.where(F.col("transaction_date") > F.col("last_day"))
        .select(
            "state",
            F.col("transaction_date").alias("forecast_date"),
            F.round("forecast", 2).alias("forecast_payout"),
            F.round("recent_mean", 2).alias("recent_mean"),
            F.round("weekday_mean", 2).alias("weekday_mean"),
        )
        .join(backtest, "state", "left")
    )


# Reference SQL (DuckDB) over a `fact_txn` view.
_LIQ = """
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE direction = 'IN'), 0) AS DECIMAL(38,2)) AS cash_in,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE direction = 'OUT'), 0) AS DECIMAL(38,2)) AS payout,
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE direction = 'OUT'), 0)
     - coalesce(sum(transaction_amount) FILTER (WHERE direction = 'IN'), 0) AS DECIMAL(38,2)) AS net_need"""

DAILY_LIQUIDITY_BY_STATE_SQL = f"""
SELECT transaction_date, state, {_LIQ},
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE txn_type_id = 102), 0) AS DECIMAL(38,2)) AS withdrawals
FROM fact_txn GROUP BY transaction_date, state
"""

DAILY_LIQUIDITY_BY_CLUSTER_SQL = f"""
SELECT transaction_date, state, location_cluster, {_LIQ},
  CAST(coalesce(sum(transaction_amount) FILTER (WHERE txn_type_id = 102), 0) AS DECIMAL(38,2)) AS withdrawals
FROM fact_txn GROUP BY transaction_date, state, location_cluster
"""

DAILY_LIQUIDITY_BY_REGION_SQL = f"""
WITH a AS (SELECT terminal_id, arg_min(coalesce(geo_id, -1), agent_id) AS geo_id FROM dim_agents GROUP BY 1)
SELECT transaction_date, region, {_LIQ}
FROM fact_txn f LEFT JOIN a ON a.terminal_id = f.terminal_id LEFT JOIN dim_geography g ON g.geo_id = a.geo_id
GROUP BY transaction_date, region
"""

LIQUIDITY_ROLLUP_SQL = f"""
SELECT transaction_date, 'network' AS level, NULL AS state, NULL AS location_cluster, {_LIQ}
FROM fact_txn GROUP BY transaction_date
UNION ALL
SELECT transaction_date, 'state', state, NULL, {_LIQ} FROM fact_txn GROUP BY transaction_date, state
UNION ALL
SELECT transaction_date, 'cluster', state, location_cluster, {_LIQ}
FROM fact_txn GROUP BY transaction_date, state, location_cluster
"""

STATE_PAYOUT_BY_HOUR_SQL = """
SELECT state, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
  CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(38,2)) AS payout,
  count(*) AS txn_count, count(DISTINCT transaction_date) AS days
FROM fact_txn WHERE direction = 'OUT' GROUP BY 1, 2
"""

TERMINAL_CASH_POSITION_SQL = """
WITH d AS (
  SELECT terminal_id, transaction_date,
    CAST(coalesce(sum(CASE WHEN direction = 'IN' THEN transaction_amount
                           WHEN direction = 'OUT' THEN -transaction_amount ELSE 0 END), 0)
         AS DECIMAL(38,2)) AS net_cash
  FROM fact_txn WHERE terminal_id IS NOT NULL GROUP BY 1, 2
)
SELECT terminal_id, transaction_date, net_cash,
  CAST(sum(net_cash) OVER (PARTITION BY terminal_id ORDER BY transaction_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_net
FROM d
"""
