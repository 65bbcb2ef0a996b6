"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint


def _smallest_neighbour(arcs: DataFrame) -> DataFrame:
    """``arcs`` (u, v) with m, the smallest of u and all its v."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m"))
    return arcs.join(least.select("u", F.least("u", "m").alias("m")), "u")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each node that has an edge, with the smallest node reachable from it: (node, component).

    Alternates two star operations: every node passes its larger neighbours, then its smaller ones,
    to the smallest node it knows.  The graph becomes a forest of stars in a number of steps that
    grows with the logarithm of its size.  Minima are aggregated before the shuffle, and each step is
    written to the shared checkpoint folder, so a hub or a lost executor costs no more than one step.
    Self-edges and edges with a NULL end are ignored.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = checkpoint(edges.where("u <> v").distinct())
    before, now = None, _digest(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = _smallest_neighbour(larger.where("u <> v").distinct())
        stars = smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = checkpoint(stars.where("u <> v").distinct())
        before, now = now, _digest(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
