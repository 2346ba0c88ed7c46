"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest end among ``u`` and its neighbours, to each edge (u, v)."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return edges.join(low, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger end to the smaller."""
    linked = _smallest_neighbour(edges)
    return (linked.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(linked.select("u", F.col("low").alias("v")))
            .where("u != v").distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id that has a link to another.

    Alternates large-star and small-star steps, which hang each node on the
    smallest one it knows, until nothing changes. Each step is an aggregate
    with partial sums and a many-to-one join, so a node with very many links
    fills no single task. Checkpoints cut the lineage of each round.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u != v").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
