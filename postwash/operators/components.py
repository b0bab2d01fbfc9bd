"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing: every node links its larger
neighbours to its smallest neighbour, then its smaller ones.  Each component
ends as a star around its smallest node.  The number of rounds grows with the
logarithm of a component's longest chain, not with its length.

Minimums are aggregates, which Spark combines in every task before the shuffle,
and reach the edges through a join, whose large keys adaptive execution can
split: a node that a third of all edges touch needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwash.session import shared_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _link_larger(edges: DataFrame) -> DataFrame:
    near = _both_ways(edges)
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    return (near.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``u`` to the smaller ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.unionByName(least.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: a count and an order-free sum of hashes."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one.

    ``edges`` has two columns of one orderable type, in any direction; nulls,
    repeated edges and links of a node to itself change nothing.  The component
    is its smallest node.
    """
    shared_root(edges.sparkSession)  # checkpoint() needs the shared folder
    u, v = (F.col(f"`{c}`") for c in edges.columns)
    edges = (edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
             .where(u.isNotNull() & v.isNotNull() & (u != v)).distinct().checkpoint())
    before = None
    while before != (now := _state(edges)):
        before = now
        edges = _link_smaller(_link_larger(edges)).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
