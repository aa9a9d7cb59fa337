"""Exact duplicates through an extendible-hash index on shared files.

Texts meet by their bytes: a hash aggregation on the key and the text itself
merges equal texts in each map task before anything is shuffled, so a text with
any number of copies travels as one record per task.  The merged records fill
the index.  Its directory doubles (one more leading bit of the key) for every
bucket that is overfull; an owner task per bucket sorts the bucket's key range
and chains different texts whose keys collide.  Every document then looks its
text up in the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.llm.shared import row_key, stored

# The directory has at most 2**MAX_DEPTH entries, whatever the input.
MAX_DEPTH = 14


def directory(keys: DataFrame, capacity: int) -> DataFrame:
    """Buckets by leading key bits: (cell, depth, bucket), one row per used cell.

    A cell is a value of the first MAX_DEPTH bits.  Its bucket is the shortest
    prefix of those bits that holds at most `capacity` records; a cell that is
    itself overfull keeps its records as one long chain.
    """
    cells = keys.groupBy(_cell("key").alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
    prefix = F.expr(f"shiftright(cell, {MAX_DEPTH} - depth)")
    filled = depths.groupBy("depth", prefix.alias("prefix")).agg(F.sum("n").alias("held"))
    return (depths.withColumn("prefix", prefix).join(filled, ["depth", "prefix"])
            .where((F.col("held") <= capacity) | (F.col("depth") == MAX_DEPTH))
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("at"))
            .select("cell", "at.depth", F.shiftleft("at.depth", 20).bitwiseOR(F.col("at.prefix").cast("int"))
                    .alias("bucket")))


def _cell(key: str):
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def text_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               capacity: int = 1_000_000) -> DataFrame:
    """The index: one record per distinct text, in bucket files on shared storage.

    Returns (bucket, key, link, sha256, group_size, keep_id, row_key): `link`
    numbers the different texts of one key, `keep_id` is the largest id that has
    the text, and `row_key` is that of the row with both.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = stored(
        docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
        .groupBy("key", "text").agg(F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id"))
        .select("key", F.sha2("text", 256).alias("sha256"), "group_size", "keep_id",
                row_key("keep_id", "text").alias("row_key")))
    buckets = stored(directory(records, capacity))
    chain = Window.partitionBy("bucket", "key").orderBy("sha256")
    # The directory is bounded by MAX_DEPTH, so it may go to every task.
    return stored(records.withColumn("cell", _cell("key")).join(F.broadcast(buckets), "cell")
                  .repartition("bucket").withColumn("link", F.row_number().over(chain))
                  .select("bucket", "key", "link", "sha256", "group_size", "keep_id", "row_key"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     capacity: int = 1_000_000) -> DataFrame:
    """Which documents repeat a text, and which one of each group stays.

    Returns one row per row of `docs`: the id, `keep_id` (largest id with the
    text), `group_size`, `kept` and `text_sha256`.  A null text equals an empty
    one.  Rows that repeat id and text are all kept or all dropped; a null id
    never outranks another and is kept only in a group without ids.
    """
    index = text_index(docs, id_column, text_column, capacity)
    text = F.coalesce(F.col(text_column), F.lit(""))
    seen = docs.select(F.col(id_column), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("sha256"))
    return (seen.join(index.drop("row_key"), ["key", "sha256"])
            .select(id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("sha256").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: every text stays with the largest id that has it.

    Rows that share an id but not the text are judged apart; of rows that repeat both, one stays.
    """
    keyed = docs.withColumn("_row_key", row_key(id_column, text_column))
    index = text_index(docs, id_column, text_column).select(F.col("row_key").alias("_row_key"))
    # The join deals rows out by this key already, so that repeats are found without another shuffle.
    return keyed.join(index, "_row_key", "left_semi").dropDuplicates(["_row_key", id_column]).drop("_row_key")
