"""Connected components of a graph whose edges are a table.

Each round hangs every vertex's larger neighbours on its smallest one, then its
smaller neighbours likewise (the alternating large-star and small-star steps of
Kiveris et al., 2014), until every component is a star around its smallest
vertex. A round is two aggregates and two joins, so a vertex with millions of
edges is combined before the shuffle and split by adaptive execution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.plans.workspace import Workspace


def _hung(edges: DataFrame, vertex: str, other: str) -> DataFrame:
    """Each ``other`` of a vertex beside the least vertex among it and its others."""
    least = edges.groupBy(vertex).agg(F.least(F.min(other), F.first(vertex)).alias("least"))
    return edges.join(least, vertex)


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(a, b)``: the least id that
    it reaches. Nulls and loops are no edges. Vertices need an ordering."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, done = None, 0
    while True:
        edges = work.save(edges, f"{name}-{done}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first())
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before, done = now, done + 1
        both = edges.union(edges.select("v", "u"))
        large = _hung(both, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u <> v").distinct()
        small = _hung(large, "u", "v")
        small = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(small.select("u", "least"))
        edges = small.where("u <> v").distinct()
