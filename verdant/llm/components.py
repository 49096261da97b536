"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.common import kept


def connected(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to one node of its component: (node, root).

    Every round merges each node into the neighbour, or itself, that comes
    first in that round's random order, and keeps the links between merged
    nodes.  That about halves the nodes, however long a chain of links is, so
    the rounds grow with the logarithm of the longest chain.  Nothing but the
    question whether links remain reaches the driver.
    """
    links = kept(links.select("a", "b").where("a <> b").distinct(), "links")
    merges = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("at"), F.col(c).alias("node"))
        first = F.least(F.min(order("b")), F.min(order("a")))
        merge = kept(both.groupBy("a").agg(first["node"].alias("to")).withColumnRenamed("a", "node"), "merges")
        merges.append(merge)
        at = lambda name: merge.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        moved = links.join(at("a"), "a").join(at("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        links = kept(moved.where("a <> b").distinct(), "links")

    def then(later: DataFrame, earlier: DataFrame) -> DataFrame:
        step = later.select(F.col("node").alias("to"), F.col("root"))
        return earlier.join(step, "to", "left").select("node", F.coalesce("root", "to").alias("root"))

    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    last = merges[-1].select("node", F.col("to").alias("root"))
    return reduce(then, reversed(merges[:-1]), last)
