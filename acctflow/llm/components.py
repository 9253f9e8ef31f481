"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond". A node's
smallest neighbour comes from a partially aggregated `groupBy`, so a hub with
many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours (larger or smaller ones) on its smallest neighbour."""
    flipped = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    around = links.unionByName(flipped) if large else links
    least = around.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select(F.col("src").alias("_node"), F.least("src", "least").alias("_least"))
    joined = around.join(least, F.col("src") == F.col("_node"))
    if large:
        moved = joined.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    else:
        own = least.select(F.col("_node").alias("src"), F.col("_least").alias("dst"))
        moved = joined.select(F.col("dst").alias("src"), F.col("_least").alias("dst")).unionByName(own)
    return moved.filter("src <> dst").distinct()


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of `links` (src, dst); the component is its smallest node.

    Links have no direction; loops, repeats and nulls add nothing. Each
    round is written to the checkpoint folder, so a lost executor costs one
    round at most.
    """
    now = checkpointed(links.filter("src <> dst")
                       .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    mark = None
    for _ in range(max_rounds):
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == mark:
            roots = now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            return roots.unionByName(now.select(F.col("src").alias("node"), F.col("dst").alias("component")))
        mark = seen
        now = checkpointed(_star(_star(now, large=True), large=False))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
