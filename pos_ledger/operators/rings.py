"""Rings of terminals linked through shared customers (connected components).

Terminals and phones form a bipartite graph: a fact row links its terminal
to its phone. Two terminals are in the same ring when a chain of shared
customers connects them. Components are found by min-label propagation
over the distinct (terminal, phone) edges:

    phone label    = min label of its terminals
    terminal label = min(own label, min label of its phones)

until no terminal label changes; each ring is then named by its smallest
terminal id. Every round is two partially aggregated joins over the edge
list. The labels are persisted each round and checkpointed to the shared
checkpoint directory every few rounds, so the lineage stays a few rounds
long and a lost executor recomputes those rounds, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pos_ledger.sources.workspace import ensure_checkpoint_dir


def customer_edges(fact: DataFrame) -> DataFrame:
    """Distinct (terminal_id, customer_phone) pairs of the fact."""
    return (
        fact.where(F.col("terminal_id").isNotNull() & F.col("customer_phone").isNotNull())
        .select("terminal_id", "customer_phone")
        .distinct()
    )


def terminal_components(edges: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """(terminal_id, ring) for every terminal with an edge; ring is the component's smallest terminal."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("terminal_id").distinct().withColumn("ring", F.col("terminal_id")).checkpoint()
    cached = []
    rounds = 0
    while True:
        rounds += 1
        phone_labels = (
            edges.join(labels, "terminal_id").groupBy("customer_phone").agg(F.min("ring").alias("phone_ring"))
        )
        offered = edges.join(phone_labels, "customer_phone").groupBy("terminal_id").agg(
            F.min("phone_ring").alias("offered")
        )
        updated = labels.join(offered, "terminal_id", "left").select(
            "terminal_id",
            F.least("ring", F.coalesce("offered", "ring")).alias("ring"),
            F.coalesce(F.col("offered") < F.col("ring"), F.lit(False)).alias("_changed"),
        )
        updated = updated.checkpoint() if rounds % checkpoint_every == 0 else updated.persist()
        cached.append(updated)
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            result = labels.checkpoint()
            for frame in cached:
                frame.unpersist()
            return result


def shared_customer_rings(fact: DataFrame) -> DataFrame:
    """Per terminal: its ring and the ring's distinct terminals and phones."""
    edges = customer_edges(fact)
    rings = terminal_components(edges)
    sizes = (
        edges.join(rings, "terminal_id")
        .groupBy("ring")
        .agg(F.count_distinct("terminal_id").alias("terminals"), F.count_distinct("customer_phone").alias("phones"))
    )
    return rings.join(sizes, "ring").select("terminal_id", "ring", "terminals", "phones")
