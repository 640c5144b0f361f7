"""Connected components of a graph given as links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each link (u, v) with `m`, the least of u and its neighbours; the least is aggregated before the join."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. The number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, known = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            break
        known = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        joined = small.select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        edges = stored(joined, "links")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))
