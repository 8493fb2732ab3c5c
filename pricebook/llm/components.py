"""Connected components of a graph that is too large for one machine, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import sized, stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node of ``links`` (a, b; 64-bit integers).

    Each step points nodes at the smallest neighbour they know; the links shrink to one star per component.
    The smallest neighbours are stored before they are joined: a small table is broadcast, and a large one lets
    adaptive execution split the links of a node that has very many.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
        large = both.join(sized(least, 16), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        small = large.join(sized(least, 16), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
