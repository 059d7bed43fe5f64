"""The cash that agents open each day with: who runs short, who can help, and what float would do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.operators.enrich import geography_lookup
from pos_ledger.schemas import MONEY, SUM_MONEY


def signed_cash(amount: str = "transaction_amount") -> Column:
    """Cash that a row brings to the agent (IN) or takes away (OUT); 0 for a null amount."""
    value = F.coalesce(F.col(amount), F.lit(0))
    return F.when(F.col("direction") == "IN", value).when(F.col("direction") == "OUT", -value).otherwise(F.lit(0))


def float_periods(floats: DataFrame) -> DataFrame:
    """(agent_id, valid_from, valid_to, opening_float): each float until the agent's next one; copies count once."""
    changes = floats.groupBy("agent_id", "valid_from").agg(F.max("opening_float").alias("opening_float"))
    following = F.lead("valid_from").over(Window.partitionBy("agent_id").orderBy("valid_from"))
    return changes.withColumn("valid_to", following)


def with_opening_float(days: DataFrame, floats: DataFrame) -> DataFrame:
    """Add the ``opening_float`` that applied on each agent's ``transaction_date``, 0 if none did.

    ``days`` has one row per agent and day, and an agent has a few floats a year.
    """
    periods = float_periods(floats).withColumnRenamed("agent_id", "_agent")
    applies = (
        (F.col("agent_id") == F.col("_agent"))
        & (F.col("transaction_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to")))
    )
    known = days.join(periods, applies, "left").drop("_agent", "valid_from", "valid_to")
    return known.withColumn("opening_float", F.coalesce("opening_float", F.lit(0)).cast(MONEY))


def agent_days(fact: DataFrame, floats: DataFrame) -> DataFrame:
    """Per agent and day: cash in, payout and opening float."""
    cash = signed_cash()
    days = fact.where(F.col("agent_id").isNotNull()).groupBy("agent_id", "transaction_date").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == "IN", cash)), F.lit(0)).cast(SUM_MONEY).alias("cash_in"),
        F.coalesce(F.sum(F.when(F.col("direction") == "OUT", -cash)), F.lit(0)).cast(SUM_MONEY).alias("payout"),
    )
    return with_opening_float(days, floats)


def agent_float_shortfall(fact: DataFrame, floats: DataFrame) -> DataFrame:
    """Days on which an agent paid out more than it took in and opened with."""
    short = (F.col("payout") - F.col("cash_in") - F.col("opening_float")).cast(SUM_MONEY)
    return agent_days(fact, floats).withColumn("shortfall", short).where(F.col("shortfall") > 0)


def cash_transfer_plan(fact: DataFrame, floats: DataFrame, agents: DataFrame, geography: DataFrame) -> DataFrame:
    """Per day: which agents with cash to spare cover which short agents of their state, and what must come from outside.

    Within a day and state, shortages are laid end to end, the largest first,
    and surpluses beside them. Cash goes where the two overlap. No pairs are
    tried: the ends of all pieces, in order, cut both lines at once, and each cut
    piece belongs to the next end on either line.
    """
    states = agents.join(F.broadcast(geography_lookup(geography)), "geo_id").groupBy("agent_id").agg(F.min("state").alias("state"))
    balance = (F.col("opening_float") + F.col("cash_in") - F.col("payout")).cast(SUM_MONEY)
    days = agent_days(fact, floats).select("agent_id", "transaction_date", balance.alias("balance")).where("balance <> 0")
    days = days.join(states, "agent_id", "left").withColumn("short", F.col("balance") < 0)
    columns = ("transaction_date", "state", "from_agent_id", "to_agent_id", "amount")
    # Agents without a state are on their own.
    alone = days.where("state is null and short").select(
        "transaction_date",
        "state",
        F.lit(None).cast("bigint").alias("from_agent_id"),
        F.col("agent_id").alias("to_agent_id"),
        (-F.col("balance")).cast(SUM_MONEY).alias("amount"),
    )
    line = Window.partitionBy("transaction_date", "state", "short").orderBy(F.abs("balance").desc(), "agent_id")
    ends = days.where("state is not null").withColumn("end", F.sum(F.abs("balance")).over(line).cast(SUM_MONEY))
    cuts = ends.groupBy("transaction_date", "state", "end").agg(
        F.max(F.when(F.col("short"), F.col("agent_id"))).alias("to"), F.max(F.when(~F.col("short"), F.col("agent_id"))).alias("from")
    )
    place = Window.partitionBy("transaction_date", "state").orderBy("end")
    ahead = place.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = cuts.select(
        "transaction_date",
        "state",
        F.first("from", ignorenulls=True).over(ahead).alias("from_agent_id"),
        F.first("to", ignorenulls=True).over(ahead).alias("to_agent_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(place), F.lit(0))).cast(SUM_MONEY).alias("amount"),
    )
    return pieces.where("to_agent_id is not null").select(*columns).unionByName(alone)


def opening_float_review(fact: DataFrame, floats: DataFrame) -> DataFrame:
    """Per agent: the opening float with which no payout would have failed at any moment, against the one it has.

    Equal rows count once, since a day loaded twice would double the need.
    Cash is summed per second first, so an agent's day is a short window
    however many transactions it has.
    """
    moments = fact.where(F.col("agent_id").isNotNull()).distinct().groupBy("agent_id", "transaction_date", "transaction_timestamp")
    moments = moments.agg(F.sum(signed_cash()).alias("cash"))
    so_far = Window.partitionBy("agent_id", "transaction_date").orderBy(F.col("transaction_timestamp").asc_nulls_first())
    lowest = F.min("running")
    needs = (
        moments.withColumn("running", F.sum("cash").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("agent_id", "transaction_date")
        .agg(F.greatest(-lowest, F.lit(0)).cast(SUM_MONEY).alias("need"))
    )
    current = floats.groupBy("agent_id").agg(F.max_by("opening_float", "valid_from").alias("current_float"))
    reviewed = with_opening_float(needs, floats).groupBy("agent_id").agg(
        F.max("need").alias("needed_float"),
        # The earliest of the dates with the largest need.
        F.max_by("transaction_date", F.struct("need", -F.unix_date("transaction_date"))).alias("peak_date"),
        F.count_if(F.col("need") > F.col("opening_float")).alias("short_days"),
    )
    return reviewed.join(current, "agent_id", "left").select(
        "agent_id", "needed_float", "peak_date", F.coalesce("current_float", F.lit(0)).cast(MONEY).alias("current_float"), "short_days"
    )


# Reference SQL (DuckDB).
AGENT_DAYS_SQL = """
SELECT f.*, coalesce((SELECT arg_max(opening_float, valid_from) FROM agent_floats a
    WHERE a.agent_id = f.agent_id AND a.valid_from <= f.transaction_date), 0) AS opening_float
FROM (SELECT agent_id, transaction_date,
    coalesce(sum(transaction_amount) FILTER (WHERE direction = 'IN'), 0) AS cash_in,
    coalesce(sum(transaction_amount) FILTER (WHERE direction = 'OUT'), 0) AS payout
  FROM fact_txn WHERE agent_id IS NOT NULL GROUP BY 1, 2) f
"""

AGENT_FLOAT_SHORTFALL_SQL = f"""
SELECT agent_id, transaction_date, cash_in, payout, opening_float, payout - cash_in - opening_float AS shortfall
FROM ({AGENT_DAYS_SQL}) WHERE payout - cash_in - opening_float > 0
"""

CASH_TRANSFER_PLAN_SQL = f"""
WITH b AS (
  SELECT d.agent_id, transaction_date, opening_float + cash_in - payout AS balance, g.state
  FROM ({AGENT_DAYS_SQL}) d LEFT JOIN dim_agents a ON d.agent_id = a.agent_id LEFT JOIN dim_geography g ON a.geo_id = g.geo_id
), e AS (
  SELECT *, sum(abs(balance)) OVER (PARTITION BY transaction_date, state, balance < 0 ORDER BY abs(balance) DESC, agent_id) AS hi
  FROM b WHERE balance <> 0 AND state IS NOT NULL
), s AS (SELECT *, hi + balance AS lo FROM e WHERE balance < 0), p AS (SELECT *, hi - balance AS lo FROM e WHERE balance > 0)
SELECT s.transaction_date, s.state, p.agent_id AS from_agent_id, s.agent_id AS to_agent_id,
  least(s.hi, p.hi) - greatest(s.lo, p.lo) AS amount
FROM s JOIN p ON s.transaction_date = p.transaction_date AND s.state = p.state AND s.lo < p.hi AND p.lo < s.hi
UNION ALL
SELECT s.transaction_date, s.state, NULL, s.agent_id, s.hi - greatest(s.lo, coalesce(t.total, 0))
FROM s LEFT JOIN (SELECT transaction_date, state, max(hi) AS total FROM p GROUP BY 1, 2) t
  ON s.transaction_date = t.transaction_date AND s.state = t.state
WHERE s.hi > coalesce(t.total, 0)
UNION ALL
SELECT transaction_date, state, NULL, agent_id, -balance FROM b WHERE balance < 0 AND state IS NULL
"""

OPENING_FLOAT_REVIEW_SQL = """
WITH m AS (
  SELECT agent_id, transaction_date, transaction_timestamp,
    sum(CASE direction WHEN 'IN' THEN coalesce(transaction_amount, 0) WHEN 'OUT' THEN -coalesce(transaction_amount, 0) ELSE 0 END) AS cash
  FROM (SELECT DISTINCT * FROM fact_txn WHERE agent_id IS NOT NULL) GROUP BY 1, 2, 3
), r AS (
  SELECT agent_id, transaction_date,
    sum(cash) OVER (PARTITION BY agent_id, transaction_date ORDER BY transaction_timestamp NULLS FIRST) AS running FROM m
), n AS (SELECT agent_id, transaction_date, greatest(0, -min(running)) AS need FROM r GROUP BY 1, 2),
w AS (SELECT n.*, coalesce((SELECT arg_max(opening_float, valid_from) FROM agent_floats a
  WHERE a.agent_id = n.agent_id AND a.valid_from <= n.transaction_date), 0) AS had FROM n)
SELECT agent_id, max(need) AS needed_float, (SELECT min(x.transaction_date) FROM w x WHERE x.agent_id = w.agent_id
    AND x.need = (SELECT max(y.need) FROM w y WHERE y.agent_id = w.agent_id)) AS peak_date,
  coalesce((SELECT arg_max(opening_float, valid_from) FROM agent_floats a WHERE a.agent_id = w.agent_id), 0) AS current_float,
  count(*) FILTER (WHERE need > had) AS short_days
FROM w GROUP BY agent_id
"""
