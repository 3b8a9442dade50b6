"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node
    that can be reached.

    Every node points to its smallest neighbour, pointers are followed to their
    ends, and the links between the nodes that remain are looked at again, until
    none is left. Each step is an aggregation or an equi-join whose result is
    written to the shared folder, so lineage stays short and no group of nodes
    has to fit into one task. A null end or a node linked to itself is no link.
    """
    links = saved(_between(links, "a", "b"), "links")
    merged: list[DataFrame] = []
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("end"))
        to = saved(ends.groupBy("end.node").agg(
            F.least("end.node", F.min("end.other")).alias("to")), "pointers")
        while True:
            ahead = to.select(F.col("node").alias("to"), F.col("to").alias("ahead"))
            to = saved(to.select("node", "to").join(ahead, "to")
                       .select("node", F.col("ahead").alias("to"),
                               (F.col("ahead") != F.col("to")).alias("moved")), "pointers")
            if to.where("moved").isEmpty():
                break
        merged.append(to.select("node", "to"))
        a, b = (to.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to"))
                for end in ("a", "b"))
        links = saved(_between(links.join(a, "a").join(b, "b"), "a_to", "b_to"), "links")

    if not merged:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = merged[0].withColumnRenamed("to", "component")
    for to in merged[1:]:
        later = to.select(F.col("node").alias("component"), F.col("to").alias("later"))
        found = (found.join(later, "component", "left")
                 .select("node", F.coalesce("later", "component").alias("component")))
    return found


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links between different nodes, smaller end first."""
    return (links.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
