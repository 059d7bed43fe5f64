"""Agent history from the monthly snapshots: type-2 versions and tier moves.

Windows here are partitioned by agent over snapshot rows, so each partition
holds one row per month the agent existed, never its transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pos_ledger.functions.expressions import tier_rank

VERSION_ATTRIBUTES = ("tier_level", "geo_id", "terminal_id")


def agent_tier_history(snapshots: DataFrame) -> DataFrame:
    """One validity interval per unchanged stretch of tier, location and terminal."""
    snaps = snapshots.select("agent_id", "snapshot_date", *VERSION_ATTRIBUTES).distinct()
    by_agent = Window.partitionBy("agent_id").orderBy("snapshot_date")
    changed = F.lit(False)
    for c in VERSION_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_agent))
    starts = F.lag("snapshot_date").over(by_agent).isNull() | changed
    versions = (
        snaps.withColumn("_start", starts)
        .where(F.col("_start"))
        .withColumn("valid_to", F.lead("snapshot_date").over(by_agent))
    )
    return versions.select(
        "agent_id",
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
        "tier_level",
        "geo_id",
        "terminal_id",
        F.col("valid_to").isNull().alias("is_current"),
    )


def tier_changes(snapshots: DataFrame) -> DataFrame:
    """Promotions and demotions between an agent's consecutive snapshots."""
    snaps = snapshots.select("agent_id", "snapshot_date", "tier_level").distinct()
    by_agent = Window.partitionBy("agent_id").orderBy("snapshot_date")
    pairs = snaps.withColumn("old_tier", F.lag("tier_level").over(by_agent)).withColumn(
        "_has_prev", F.lag("snapshot_date").over(by_agent).isNotNull()
    )
    old_rank, new_rank = tier_rank("old_tier"), tier_rank("tier_level")
    return pairs.where(
        F.col("_has_prev") & old_rank.isNotNull() & new_rank.isNotNull() & (old_rank != new_rank)
    ).select(
        "agent_id",
        "snapshot_date",
        "old_tier",
        F.col("tier_level").alias("new_tier"),
        F.when(new_rank > old_rank, "promotion").otherwise("demotion").alias("change"),
    )


# Reference SQL (DuckDB) over `agent_snapshots`.
AGENT_TIER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT agent_id, snapshot_date, tier_level, geo_id, terminal_id FROM agent_snapshots),
f AS (SELECT *, lag(snapshot_date) OVER w IS NULL
        OR tier_level IS DISTINCT FROM lag(tier_level) OVER w
        OR geo_id IS DISTINCT FROM lag(geo_id) OVER w
        OR terminal_id IS DISTINCT FROM lag(terminal_id) OVER w AS is_start
      FROM s WINDOW w AS (PARTITION BY agent_id ORDER BY snapshot_date)),
v AS (SELECT * FROM f WHERE is_start)
SELECT agent_id, snapshot_date AS valid_from,
  lead(snapshot_date) OVER (PARTITION BY agent_id ORDER BY snapshot_date) AS valid_to,
  tier_level, geo_id, terminal_id,
  lead(snapshot_date) OVER (PARTITION BY agent_id ORDER BY snapshot_date) IS NULL AS is_current
FROM v
"""

TIER_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT agent_id, snapshot_date, tier_level FROM agent_snapshots),
p AS (SELECT *, lag(tier_level) OVER w AS old_tier, lag(snapshot_date) OVER w AS prev_date
      FROM s WINDOW w AS (PARTITION BY agent_id ORDER BY snapshot_date)),
r AS (SELECT *, CASE old_tier WHEN 'Bronze' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 END AS o,
        CASE tier_level WHEN 'Bronze' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 END AS n FROM p)
SELECT agent_id, snapshot_date, old_tier, tier_level AS new_tier,
  CASE WHEN n > o THEN 'promotion' ELSE 'demotion' END AS change
FROM r WHERE prev_date IS NOT NULL AND o IS NOT NULL AND n IS NOT NULL AND o <> n
"""
