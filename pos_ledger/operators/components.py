"""Connected components in few rounds, however long the chains.

Every round pulls each node's neighbours to the smallest of them, first
among the larger ones, then among the smaller ones (alternating large-star
and small-star). Chains halve, so the rounds grow with the logarithm of the
longest chain. Neighbourhoods are never gathered: a node's smallest neighbour
is an aggregate, and it is joined back to stored edges, where adaptive
execution can split a busy node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pos_ledger.sources.workspace import Scratch, stored


def pull(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Add to each edge (u, v) the smallest ``v`` of its ``u``."""
    least = scratch.store(edges.groupBy("u").agg(F.min("v").alias("m")))
    return edges.join(least, "u")


def stars_only(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour or only larger ones, so that nothing is left to pull."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up"))))
    nodes = edges.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.up").alias("ups"), F.count("*").alias("ends"))
    return nodes.where("ups > 0 and ends > 1").isEmpty()


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node of the undirected edges (u, v); a component is named by its smallest node."""
    scratch = Scratch(edges.sparkSession, job)
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = scratch.store(edges.distinct())
    while True:
        # Smaller neighbours: each node and its smaller neighbours go to the smallest of them.
        small = pull(edges, scratch)
        small = small.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        small = scratch.store(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct())
        # All neighbours: the larger ones go to the smallest.
        both = small.unionByName(small.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = pull(both, scratch).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        edges = scratch.store(large.where("u <> v").distinct())
        scratch.keep(edges)
        if stars_only(edges):
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
    found = stored(found, job)
    scratch.keep()
    return found
