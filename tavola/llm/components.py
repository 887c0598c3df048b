"""Connected components of a graph given as a DataFrame of links.

Alternating star contraction: every round links each node's neighbours to the smallest one,
so chains shorten by half and each component ends as a star round its smallest node. Rounds
are written to shared storage; neither links nor labels reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.tables import materialized


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them and the node.

    With ``larger`` only neighbours above the node move, otherwise only those below it and
    the node itself. ``links`` are (hi, lo) with hi > lo.
    """
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
    if larger:
        both = both.union(links.select("lo", "hi"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    moved = both.join(smallest, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("hi"), F.col("lowest").alias("lo"))
    else:
        moved = moved.select(F.col("other").alias("hi"), F.col("lowest").alias("lo")).union(
            smallest.select(F.col("node").alias("hi"), F.col("lowest").alias("lo")))
    return moved.where("hi > lo").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node."""
    links = materialized(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                         .distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen:
            break
        seen = mark
        links = materialized(_contract(_contract(links, larger=True), larger=False), "links")
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(links.select("lo", "lo").distinct()))
