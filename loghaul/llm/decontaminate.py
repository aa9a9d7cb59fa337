"""Find benchmark passages in training text with a positional inverted index.

The index stores, for every word a benchmark item uses, where each training
document has it.  It is partitioned by document, so building it shuffles
nothing.  A search starts from the two rarest words of every window of an item:
their position lists, shifted by the words' places in the item, are intersected,
and only alignments where both agree are compared word by word.

The benchmark side is stored first, so the planner knows its size: a small one
is broadcast, a large one is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.llm.shared import joined, row_key, rows_among, stored

WINDOW = 10
# Words are runs of letters A-Z in either case, digits and anything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: Column) -> Column:
    """The words of a text with A-Z in lower case; other letters stay as they are."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


def item_terms(items: DataFrame, id_column: str, text_column: str = "text") -> DataFrame:
    """(item, place, term, item_words) of every item with words."""
    return (items.select(F.col(id_column).alias("item"), terms(F.col(text_column)).alias("words"))
            .select("item", F.size("words").alias("item_words"), F.posexplode("words").alias("place", "term")))


def postings(docs: DataFrame, vocabulary: DataFrame, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """(doc, row_key, at, term_id): where each document has a word of `vocabulary` (term, term_id)."""
    return (docs.select(F.col(id_column).alias("doc"), row_key(id_column, text_column).alias("row_key"),
                        F.posexplode(terms(F.col(text_column))).alias("at", "term"))
            .join(vocabulary, "term").select("doc", "row_key", "at", "term_id"))


class BenchmarkIndex:
    """Positional index of `docs` for the words of `items`.

    Items that repeat an id and text count once; rows that share an id but not
    the text are searched as separate texts and reported under that id.  Null
    texts have no words.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                 text: str = "text", window: int = WINDOW):
        self.window = window
        texts = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        texts = texts.distinct().withColumn("key", F.xxhash64(F.col("item_id").cast("string"), "text"))
        self.items = stored(texts.select("key", "item_id"))
        places = stored(item_terms(texts, "key"))
        vocabulary = stored(places.groupBy("term").agg(F.xxhash64("term").alias("term_id")))
        self.places = stored(places.join(vocabulary, "term").select("item", "item_words", "place", "term_id"))
        self.postings = stored(postings(docs, vocabulary, doc_id, text))

    def hits(self) -> DataFrame:
        """Rare words found: (doc, row_key, item, place, shift, needed), shift = position - place."""
        counts = stored(self.postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("n")))
        spread = (self.places.join(counts, "term_id")
                  .withColumn("first", F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - self.window + 1),
                                                            F.greatest(F.lit(0), F.least(
                                                                F.col("place"), F.col("item_words") - self.window))))))
        rarest = Window.partitionBy("item", "first").orderBy("n", "place")
        seeds = stored(spread.withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
                       .select("item", "place", "term_id", F.least(F.lit(2), "item_words").alias("needed")).distinct())
        return self.postings.join(seeds, "term_id").select(
            "doc", "row_key", "item", "place", (F.col("at") - F.col("place")).alias("shift"), "needed")

    def phrase_matches(self, hits: DataFrame | None = None) -> DataFrame:
        """Exact matches: (doc, row_key, item_id, start, end), stretches of a document equal to `window` or
        more consecutive words of an item, or to a whole shorter item."""
        aligned = stored((self.hits() if hits is None else hits).groupBy("row_key", "item", "shift")
                         .agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed")).where("n >= needed")
                         .select("row_key", "item", "shift"))
        there = stored(aligned.select("row_key").distinct())
        expected = aligned.join(self.places, "item").select(
            "row_key", "item", "shift", "place", "item_words", "term_id",
            (F.col("shift") + F.col("place")).alias("at"))
        same = self.postings.join(there, "row_key", "left_semi").join(expected, ["row_key", "at", "term_id"])
        row = Window.partitionBy("doc", "row_key", "item", "shift").orderBy("place")
        # Repeated rows have every word several times; a dense rank counts it once.
        runs = (same.withColumn("run", F.col("place") - F.dense_rank().over(row))
                .groupBy("doc", "row_key", "item", "shift", "run", "item_words")
                .agg(F.min("at").alias("start"), (F.max("at") + 1).alias("end"))
                .where(F.col("end") - F.col("start") >= F.least(F.lit(self.window), "item_words")))
        return runs.join(self.items.withColumnRenamed("key", "item"), "item").select(
            "doc", "row_key", "item_id", "start", "end")

    def near_matches(self, slop: int = 5, hits: DataFrame | None = None) -> DataFrame:
        """Proximity matches: (doc, row_key, item_id) where two rare words of an item stand within `slop`
        words of their distance in the item, in any order; exact matches are among them."""
        row = Window.partitionBy("doc", "row_key", "item").orderBy("shift", "place")
        close = ((F.col("shift") - F.lag("shift").over(row) <= slop) & (F.col("place") != F.lag("place").over(row)))
        found = ((self.hits() if hits is None else hits).withColumn("close", close | (F.col("needed") == 1))
                 .where("close").select("doc", "row_key", "item").distinct())
        return found.join(self.items.withColumnRenamed("key", "item"), "item").select(
            "doc", "row_key", "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                  text: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark words in every document.

    Returns one row per row of `docs`: the id, `n_words`, `n_hit` (words inside a
    match), `n_items`, `items_sha256` (of the sorted, comma-joined item ids) and
    `contaminated`.  Documents without words, or without items to search, have
    zeros and the digest of an empty list.  Rows that share a document id, or
    have none, are searched one by one.
    """
    matches = stored(BenchmarkIndex(docs, items, doc_id, item_id, text, window).phrase_matches())
    row = ["doc", "row_key"]
    covered = (matches.select(*row, F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct()
               .groupBy(*row).agg(F.count(F.lit(1)).alias("n_hit")))
    named = (matches.select(*row, F.col("item_id").cast("string").alias("name")).distinct().groupBy(*row)
             .agg(F.count(F.lit(1)).alias("n_items"), F.array_join(F.sort_array(F.collect_list("name")), ",").alias("n")))
    found = stored(joined(covered, named, *row, how="left"))
    sizes = docs.select(F.col(doc_id).alias("doc"), row_key(doc_id, text).alias("row_key"),
                        F.coalesce(F.regexp_count(text, F.lit(TERM)), F.lit(0)).cast("long").alias("n_words"))
    return (joined(sizes, found, *row, how="left")
            .select(F.col("doc").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.sha2(F.coalesce("n", F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = stored(BenchmarkIndex(docs, items, doc_id).phrase_matches().select("row_key").distinct())
    return rows_among(docs, found, "left_anti", doc_id, "text")
