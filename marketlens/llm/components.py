"""Connected components of a graph whose edges are a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import saved


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For each node u of pairs (u, v): the smallest of u and its neighbours, beside every neighbour."""
    least = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return pairs.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Edges (u, v) of any orderable type to rows (node, component), the component named by its smallest node.

    Each round links larger neighbours, then smaller ones, to the smallest node around them. The number
    of rounds grows with the logarithm of the graph's size; a node with very many edges is pre-aggregated.
    """
    edges = saved(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _to_smallest(larger)
        smaller = near.select("u", F.col("low").alias("v")).union(near.select("v", "low"))
        edges = saved(smaller.where("u != v").distinct())
