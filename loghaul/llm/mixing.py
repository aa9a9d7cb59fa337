"""Mix sources to target weights by systematic sampling.

Every document has an expected number of copies, its source's target divided by
the source's size.  Within a source the expected copies are summed up in order
of size, one random offset is added, and a document is emitted once for every
integer the sum passes on it.  Neighbours in that order have similar sizes, so
the words taken come within a few documents of the target.

The running sum needs no task that sees a whole source: documents are dealt to
cells (source, size class, part), the cells' totals are summed in order, and
each cell continues from its own start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.llm.shared import WORD, joined, numbered, row_key, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
CELL_ROWS = 200_000


def text_size(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share out the total size: (source, source_size, target) from (source, source_size).

    Sources take `weights` in order of code point, null last, again and again.
    A target stops at `max_copies` times its source's size; what is over goes to
    the others by weight until none is above.  Equivalent to one common factor:
    sources are capped in order of size per weight, and the factor is what is
    left over divided by the weight that is left.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = rank.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    steps = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                    ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
             .withColumn("total", F.sum("source_size").over(everything))
             .withColumn("left_size", F.col("total")
                         - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_copies)
             .withColumn("left_weight", F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
             .withColumn("capped", F.col("source_size") * max_copies * F.col("left_weight")
                         <= F.col("left_size") * F.col("weight"))
             # The factor is set by the first source that is not capped; those behind it are larger per weight.
             .withColumn("factor", F.first(F.when(~F.col("capped"), F.col("left_size") / F.col("left_weight")), True)
                         .over(rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return steps.select("source", "source_size", F.least(F.col("source_size") * F.lit(float(max_copies)),
                                                         F.coalesce(F.col("factor") * F.col("weight"),
                                                                    F.lit(float("inf")))).alias("target"))


def mix_copies(docs: DataFrame, id_column: str = "doc_id", weights: Sequence[float] = WEIGHTS,
               max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of `docs`: the id, `row_key`, `source`, `size`,
    `source_size`, `target` and `copies` (0 to `max_copies`).
    Depends only on the rows and the seed.  Empty and null texts have size 0; a
    source of such texts has target 0 and gives nothing.  Null is a source of its own.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"), row_key(id_column, "text").alias("row_key"), "source",
                               text_size(F.col("text")).alias("size")))
    # One row per source from here on; a window over all of them is small.
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                                    max_copies)
                     .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(0.0))
                     .withColumn("offset", F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))),
                                                  F.lit(1 << 40)) / F.lit(float(1 << 40))))
    # Four size classes an octave; a class is cut into parts of about CELL_ROWS documents.
    sized = sized.withColumn("size_class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
    parts = sized.groupBy("source", "size_class").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("parts"))
    dealt = (joined(sized, stored(parts), "source", "size_class")
             .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "row_key"), "parts")))
    cell = ["source", "size_class", "part"]
    before = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(dealt.groupBy(cell).agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    at = F.col("start") + F.row_number().over(Window.partitionBy(cell).orderBy("size", "id", "row_key"))
    placed = joined(joined(dealt, starts, *cell).withColumn("at", at), targets, "source")
    passed = F.floor(F.col("offset") + F.col("expected") * F.col("at"))
    return placed.select(F.col("id").alias(id_column), "row_key", "source", "size", "source_size", "target",
                         (passed - F.floor(F.col("offset") + F.col("expected") * (F.col("at") - 1))).alias("copies"))


def mixed_words(docs: DataFrame, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Words the mix takes from each document, repeats counted."""
    return mix_copies(docs, id_column, seed=seed).select(
        id_column, "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies")


def mix(docs: DataFrame, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with `copy` counting from 1.

    Rows that repeat id and text share the copies taken of them all; an earlier
    column `copy` is replaced.
    """
    taken = stored(mix_copies(docs, id_column, seed=seed).groupBy(F.col("row_key").alias("_row_key"))
                   .agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0"))
    keyed = docs.withColumn("_row_key", row_key(id_column, "text"))
    found = keyed.join(taken.where("_rows = 1").drop("_rows"), "_row_key")
    if not taken.where("_rows > 1").isEmpty():
        repeats = numbered(keyed.join(taken.where("_rows > 1"), "_row_key"), "_row_key", "_number")
        passed = lambda number: F.floor(F.col("_copies") * number / F.col("_rows"))
        found = found.unionByName(repeats.withColumn("_copies", passed(F.col("_number")) - passed(F.col("_number") - 1))
                                  .where("_copies > 0").drop("_rows", "_number"))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .drop("_row_key", "_copies"))
