"""Connected components of a graph given as links, by alternating stars.

Each round runs two joins: the first hangs every neighbour larger than a node
below the node's smallest neighbour, the second gathers the smaller ones there
too.  Chains shrink geometrically, so the rounds grow with the logarithm of the
longest chain.  A busy node is combined before the shuffle (`min` per node) and
its links join under adaptive skew handling; no node's links meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.sources.lake import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has two columns of one orderable type; direction, repeats, loops and
    links with a null end do not matter.  Returns (node, component), one row per
    node of a link between two different nodes.  Runs until nothing changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .distinct().checkpoint())
    while True:
        ends = edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(
            edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")))
        nearest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("top"))
        large = (edges.join(nearest.withColumnRenamed("node", "lo"), "lo")
                 .select("hi", F.col("top").alias("lo")).distinct())
        top = large.groupBy("hi").agg(F.min("lo").alias("top"))
        small = (large.join(top, "hi")
                 .select(F.explode(F.array(F.struct("hi", "top"), F.struct(F.col("lo").alias("hi"), "top"))).alias("e"))
                 .select(F.col("e.hi").alias("hi"), F.col("e.top").alias("lo"))
                 .where("hi != lo").distinct().checkpoint())
        # A forest of stars: every node has one link, and no centre hangs below another node.
        loose = (small.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hi")
                 .union(small.select(F.col("lo").alias("hi")).join(small.select("hi"), "hi", "left_semi")))
        edges = small
        if loose.isEmpty():
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
