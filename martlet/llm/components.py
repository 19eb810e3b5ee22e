"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has numeric columns ``a, b``; returns ``node, root``. Each round takes the
    smallest root among a node's neighbours and then follows that root's own root, so long
    chains close in a logarithmic number of rounds. Every round is written to the shared
    scratch folder; nothing but the count of changed nodes reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b")
                  .distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        nearby = (both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("_n"))
                  .agg(F.min("root").alias("_near")))
        lowered = roots.join(nearby, F.col("node") == F.col("_n")).select(
            "node", F.col("root").alias("_old"), F.least("root", "_near").alias("_low"))
        jump = roots.select(F.col("node").alias("_t"), F.col("root").alias("_far"))
        moved = stored(lowered.join(jump, F.col("_low") == F.col("_t"))
                       .select("node", F.least("_low", "_far").alias("root"), "_old"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root != _old").isEmpty():
            return roots
