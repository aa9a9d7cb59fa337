"""Merkle tree over a dataset: one digest that changes if any row does, and a proof for each row.

Rows are leaves, in a tree for each group and a tree over the groups' roots.
Each pass groups the nodes by parent and spreads a parent's children into
columns by their slot.  Hashing the joined columns gives the parent; leaving
out a child's own column gives its siblings.  With a small fanout, a pass
climbs several levels, so that a corpus of any size takes few shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.llm.shared import stored

# Columns a pass spreads children into, unless the fanout itself is larger.
SLOTS = 16


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text; `-` for null."""
    fields = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add `place` (0, 1, ... within `tree`, ordered by `key` and digest) and `size`, without one task per tree."""
    order = ["tree", "key", "digest"]
    ranges = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)))
    parts = ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    offsets = parts.select("tree", "part", F.sum("n").over(tree).alias("size"),
                           (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (ranges.join(offsets, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def _parents(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Climb `levels` levels: (tree, size, place, digest) and `paths`, the siblings met from each slot."""
    width = fanout ** levels
    slot = F.pmod("place", F.lit(width))
    spread = nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("place")).agg(
        *[F.max(F.when(slot == k, F.col("digest"))).alias(f"0_{k}") for k in range(width)])
    paths = [[] for _ in range(width)]
    for level in range(levels):
        # A tree of one node has its root already.
        growing = F.col("size") > 1
        above = {}
        for first in range(0, fanout ** (levels - level), fanout):
            run = [f"{level}_{k}" for k in range(first, first + fanout)]
            above[f"{level + 1}_{first // fanout}"] = F.when(
                growing & F.col(run[0]).isNotNull(), F.sha2(F.concat_ws("", *run), 256)).otherwise(F.col(run[0]))
            for k, own in enumerate(run):
                step = F.when(growing, F.struct(F.concat_ws("", F.lit(""), *run[:k]).alias("before"),
                                                F.concat_ws("", F.lit(""), *run[k + 1:]).alias("after")))
                above[f"{level}_{first + k}_step"] = step
                below = fanout ** level
                for leaf in range((first + k) * below, (first + k + 1) * below):
                    paths[leaf].append(f"{level}_{first + k}_step")
        spread = spread.withColumns(above).withColumn("size", F.ceil(F.col("size") / fanout))
    return spread.select("tree", "size", "place", F.col(f"{levels}_0").alias("digest"),
                         F.array(*[F.array_compact(F.array(*steps)) for steps in paths]).alias("paths"))


def _grown(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Leaves with their `path` to the root of their tree, and (tree, digest) of the roots."""
    levels = max(1, int(math.log(SLOTS, fanout) + 1e-9))
    leaves = stored(_numbered(leaves))
    passes, nodes = [], leaves.select("tree", "size", "place", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1 or not passes:
        passes.append(stored(_parents(nodes, fanout, levels)))
        nodes = passes[-1].drop("paths")
        largest = -(-largest // fanout ** levels)
    width = F.lit(fanout ** levels)
    above = passes[-1].withColumn("path", F.slice(F.col("paths")[0], 1, 0))
    for below in [*reversed(passes[:-1]), leaves]:
        upper = above.select("tree", F.col("place").alias("parent"), F.col("paths").alias("upper_paths"),
                             F.col("path").alias("upper_path"))
        above = (below.withColumn("parent", F.floor(F.col("place") / width)).join(upper, ["tree", "parent"])
                 .withColumn("path", F.concat(F.col("upper_paths")[F.pmod("place", width).cast("int")], "upper_path"))
                 .drop("parent", "upper_paths", "upper_path"))
    return above, nodes.select("tree", "digest")


def merkle_tree(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id",
                keep: tuple[str, ...] = (), fanout: int = 2) -> DataFrame:
    """Digests and proof of every row.

    `leaf` names the column with the row's digest (see `record_digest`).  Within a
    group, leaves stand in the order of `order`, nulls first and ties by digest;
    groups stand in the order of their names' bytes, null first.  Every `fanout`
    consecutive nodes (the last run may be shorter, even one) become one, until one
    is left.  Returns `order`, `leaf`, `subroot` (of the group), `root` and `path`:
    for each level from the leaf up, the joined digests of the siblings before and
    after.  `keep` names further columns to carry along.  No rows give no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(named.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                F.struct(F.lit(0).alias("_"), *keep).alias("kept")))
    leaves, subroots = _grown(leaves, fanout)
    groups, roots = _grown(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), fanout)
    groups = groups.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("upper"))
    root = roots.first()
    return (leaves.join(groups, "tree")
            .select(F.col("key").alias(order), F.col("digest").alias(leaf), "subroot",
                    F.lit(root["digest"] if root else None).cast("string").alias("root"),
                    F.concat("path", "upper").alias("path"), *[F.col("kept")[k].alias(k) for k in keep]))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all siblings on the way to the root, from left to right and from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a row's digest and its path give; it differs from the tree's if the row was changed."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
