"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Long
    chains shorten by half or better each time. Links stay distributed, and
    each round is written to the shared folder.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links-0")
    before = None
    for step in range(1, 100):
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(low, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(
            F.explode(F.array(F.struct(F.col("node").alias("node"), F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link"))
        links = stored(small.select("link.*").where("node != root").distinct(), f"links-{step}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if state == before:
            return links
        before = state
    raise RuntimeError("connected components did not settle")
