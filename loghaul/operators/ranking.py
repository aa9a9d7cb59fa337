"""Skew-safe ranking helpers.

`top_n_per_group` ranks already-aggregated rows inside each group in two
stages.  The first stage ranks within (group, salt) where the salt is a hash of
the ranked item, so one hot group is spread over `buckets` tasks; only the top
`n` of each bucket survive.  The second stage ranks the at most `buckets * n`
survivors of each group.  The union of per-bucket top-n sets always contains
the group's top-n, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(rows: DataFrame, group: Sequence[str], item: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank", buckets: int = 32) -> DataFrame:
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in item]), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = (rows.withColumn("_salt", salt)
              .withColumn("_r", F.row_number().over(w1))
              .where(F.col("_r") <= n).drop("_r", "_salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)


def global_top_n(rows: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top-n rows overall, ranked 1..n.

    `orderBy(...).limit(n)` plans as a per-partition top-n followed by a merge
    of at most n rows per partition; numbering the n survivors is then trivial.
    """
    top = rows.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
