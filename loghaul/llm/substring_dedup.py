"""Remove passages that an earlier document has already, by super-k-mer partitioning.

Consecutive windows of words that share a minimiser travel as one packed string
to the minimiser's bucket.  Copies of a packed string are combined before the
shuffle, so a passage in any number of documents reaches the bucket once per
distinct surrounding.  There the windows are sorted by content, and each learns
the smallest document that has it.  A bucket with too many different surroundings
for one task is split: its windows are grouped one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.llm.passages import (candidate_packs, covered, keyed_texts, single_windows, split_buckets, super_kmers,
                                  whole_buckets, window_runs, with_ranges)
from loghaul.llm.shared import RangeHash, chunks, spaced, stored, text_bytes, word_hashes, words

WINDOW = 50
# Words in a minimiser: longer than common boilerplate lines, so those do not gather in one bucket.
PART = 16
# Different packed strings of one minimiser that a task handles together.
CAPACITY = 2_000


def _cut(window: int, part: int):
    def cut(column: pa.Array) -> tuple:
        offsets, data = text_bytes(column)
        found = words(offsets, data)
        count = np.bincount(found.row, minlength=len(column))
        row_end = np.cumsum(count)
        packs = super_kmers(word_hashes(data, found), row_end[found.row], window, part)
        if not len(packs.start):
            return packs, found.row, row_end - count, data, found.start, found.end, window
        return packs, found.row, row_end - count, *spaced(data, found), window

    return cut


def _windows(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and content hash of every window."""
    offsets, data = text_bytes(column)
    found = words(offsets, data)
    count = np.bincount(found.row, minlength=len(column))
    row_end = np.cumsum(count)
    first = np.flatnonzero(np.arange(len(found.row)) + window <= row_end[found.row])
    row = found.row[first]
    return row, first - (row_end - count)[row], RangeHash(word_hashes(data, found))(first, first + window)


def first_owners(packs: DataFrame, window: int) -> DataFrame:
    """(anchor, content, from, to, owner): runs of a pack's windows and the smallest id that has them.

    `packs` is (anchor, content, pack, low, high) with the smallest and largest
    id of each distinct pack; runs that no other id needs are left out.
    """

    def owners(table: pa.Table) -> pa.RecordBatch:
        row, at, name = _windows(table.column("pack").combine_chunks(), window)
        low, high = (table.column(c).to_numpy() for c in ("low", "high"))
        order = np.lexsort((low[row], name))
        new = np.append(True, name[order][1:] != name[order][:-1]) if len(order) else np.zeros(0, bool)
        owner = np.empty(len(order), low.dtype)
        owner[order] = low[row][order][new][np.cumsum(new) - 1]
        # Join neighbouring windows with the same owner.
        begin = np.append(True, (row[1:] != row[:-1]) | (owner[1:] != owner[:-1])) if len(row) else new
        begin = np.flatnonzero(begin)
        stop = np.append(begin[1:], len(row))
        useful = owner[begin] < high[row[begin]]
        begin, stop = begin[useful], stop[useful]
        return pa.RecordBatch.from_arrays(
            [table.column("anchor").combine_chunks().take(pa.array(row[begin])),
             table.column("content").combine_chunks().take(pa.array(row[begin])),
             pa.array(at[begin]), pa.array(at[stop - 1]), pa.array(owner[begin])],
            ["anchor", "content", "from", "to", "owner"])

    return (packs.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(lambda batches: map(owners, whole_buckets(batches)),
                        "anchor bigint, content bigint, from bigint, to bigint, owner bigint"))


def overfull_owners(packs: DataFrame, window: int) -> DataFrame:
    """The same for buckets too large for one task: their windows are shuffled one by one."""
    windows = single_windows(packs, lambda column: _windows(column, window))
    owners = windows.groupBy("name").agg(F.min("low").alias("owner"), F.max("high").alias("last")).where("owner < last")
    return window_runs(windows.join(owners, "name").where("owner < high"), "owner")


def repeated_passages(texts: DataFrame, window: int = WINDOW, part: int = PART, capacity: int = CAPACITY) -> DataFrame:
    """(id, text_key, start, end): words covered by windows that a document with a smaller id has too."""
    seen = candidate_packs(texts.where("id is not null"), _cut(window, min(part, window)))
    usual, overfull = [packs.groupBy("anchor", "content", "pack").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                       for packs in split_buckets(seen, capacity)]
    owners = first_owners(usual, window).unionByName(overfull_owners(overfull, window))
    return (seen.select("id", "text_key", "start", "anchor", "content").join(stored(owners), ["anchor", "content"])
            .where("owner < id")
            .select("id", "text_key", (F.col("start") + F.col("from")).alias("start"),
                    (F.col("start") + F.col("to") + window).alias("end")))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = WINDOW, part: int = PART, capacity: int = CAPACITY) -> DataFrame:
    """Drop words that belong to a window of `window` words which a smaller id has too.

    Returns one row per row of `docs`: the id, `n_words`, `n_removed` and `kept`,
    the remaining words joined by one space.  Null texts have no words.  Ids are
    integers; rows that share an id are one document and do not repeat each
    other.  Rows with a null id keep all words.
    """
    texts = keyed_texts(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(*[batch.column(c).to_pylist() for c in ("text", "starts", "ends")]):
                found = text.encode().split()
                sizes.append(len(found))
                gone = covered(len(found), starts, ends) if starts else ()
                removed.append(int(np.sum(gone)))
                kept.append(b" ".join([w for w, g in zip(found, gone) if not g] if starts else found).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["id", "n_words", "n_removed", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return (with_ranges(texts, repeated_passages(texts, window, part, capacity))
            .mapInArrow(run, f"id {kind}, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("id", id_column))
