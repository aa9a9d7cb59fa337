"""Remove byte strings that occur more than once, with a logarithmic family of suffix arrays.

A suffix matters here only by its first `length` bytes, so a suffix array lists
the places of a text where such a string starts, ordered by that string (by its
64-bit hash: only equality counts).  Texts arrive in batches.  Each batch gets an
array of its own, is merge-scanned against the arrays that exist for strings they
share, and joins them; arrays of equal size merge, so n batches leave about
log(n) arrays and every suffix is merged about log(n) times.

Equal strings share a minimiser, so a task keeps such a family for a stretch of
minimisers at a time.  Strings whose minimiser occurs once never leave their
document.  Copies of one packed string are counted before the shuffle.  Where too
many different strings share a minimiser for one task, they are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.llm.passages import (candidate_packs, covered, keyed_texts, single_windows, split_buckets, super_kmers,
                                  whole_buckets, window_runs, with_ranges)
from loghaul.llm.shared import BYTE_VALUES, RangeHash, chunks, stored, text_bytes

LENGTH = 400
# Bytes in a minimiser: longer than common boilerplate lines.
PART = 64
# Different packed strings of one minimiser that a task indexes together.
CAPACITY = 10_000


class SuffixLevels:
    """Suffix arrays of all batches so far; tells which suffixes have an equal start elsewhere."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, names: np.ndarray, known: np.ndarray) -> None:
        """Index a batch of suffixes by their starts' hashes; `known` marks those already seen twice."""
        base = len(self.repeated)
        self.repeated = np.append(self.repeated, known)
        order = np.argsort(names, kind="stable")
        names, places = names[order], order + base
        same = np.flatnonzero(names[1:] == names[:-1])
        self.repeated[places[same]] = self.repeated[places[same + 1]] = True
        for held, at in self.levels:
            low = np.searchsorted(held, names)
            found = low < len(held)
            found[found] = held[low[found]] == names[found]
            self.repeated[places[found]] = True
            # The first of equal suffixes on a level; the others were marked when they met it.
            self.repeated[at[low[found]]] = True
        self.levels.append((names, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, at), (b, bt) = self.levels.pop(), self.levels.pop()
            names, places = np.append(b, a), np.append(bt, at)
            order = np.argsort(names, kind="stable")  # two sorted runs: one merge
            self.levels.append((names[order], places[order]))


def _cut(length: int, part: int):
    def cut(column: pa.Array) -> tuple:
        offsets, data = text_bytes(column)
        size = np.diff(offsets)
        row = np.repeat(np.arange(len(column)), size)
        packs = super_kmers(BYTE_VALUES[data], np.repeat(offsets[1:], size), length, part)
        return packs, row, offsets[:-1], data, np.arange(len(data)), np.arange(1, len(data) + 1), length

    return cut


def _suffixes(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and hash of every string of `length` bytes."""
    offsets, data = text_bytes(column)
    size = np.diff(offsets)
    first = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(offsets[1:], size))
    row = np.repeat(np.arange(len(column), dtype=np.int32), size)[first]
    return row, first - offsets[row], RangeHash(BYTE_VALUES[data])(first, first + length)


def indexed_repeats(packs: DataFrame, length: int) -> DataFrame:
    """(anchor, content, from, to): runs of a pack's strings that also start elsewhere.

    `packs` is (anchor, content, pack, copies).
    """

    def repeats(table: pa.Table) -> pa.RecordBatch:
        index, rows, places, base = SuffixLevels(), [], [], 0
        for piece in chunks(iter(table.to_batches()), "pack"):
            row, at, name = _suffixes(piece.column("pack"), length)
            index.add(name, piece.column("copies").to_numpy()[row] > 1)
            rows.append(row + np.int32(base))
            places.append(at.astype(np.int32))
            base += piece.num_rows
        row, place = np.concatenate(rows)[index.repeated], np.concatenate(places)[index.repeated]
        begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1))[:len(row)])
        stop = np.append(begin[1:], len(row))[:len(begin)] - 1
        anchor, content = (table.column(c).combine_chunks().take(pa.array(row[begin])) for c in ("anchor", "content"))
        return pa.RecordBatch.from_arrays([anchor, content, pa.array(place[begin].astype(np.int64)),
                                           pa.array(place[stop].astype(np.int64))], ["anchor", "content", "from", "to"])

    return (packs.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(lambda batches: map(repeats, whole_buckets(batches)),
                        "anchor bigint, content bigint, from bigint, to bigint"))


def overfull_repeats(packs: DataFrame, length: int) -> DataFrame:
    """The same for buckets too large for one task: their strings are shuffled one by one."""
    suffixes = single_windows(packs, lambda column: _suffixes(column, length))
    again = suffixes.groupBy("name").agg(F.sum("copies").alias("n")).where("n > 1").select("name")
    return window_runs(suffixes.join(again, "name"))


def repeated_strings(texts: DataFrame, length: int = LENGTH, part: int = PART, capacity: int = CAPACITY) -> DataFrame:
    """(id, text_key, start, end): bytes covered by strings of `length` bytes that also start elsewhere."""
    seen = candidate_packs(texts, _cut(length, min(part, length)))
    usual, overfull = [packs.groupBy("anchor", "content", "pack").agg(F.count(F.lit(1)).alias("copies"))
                       for packs in split_buckets(seen, capacity)]
    found = indexed_repeats(usual, length).unionByName(overfull_repeats(overfull, length))
    return (seen.select("id", "text_key", "start", "anchor", "content").join(stored(found), ["anchor", "content"])
            .select("id", "text_key", (F.col("start") + F.col("from")).alias("start"),
                    (F.col("start") + F.col("to") + length).alias("end")))


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            length: int = LENGTH, part: int = PART, capacity: int = CAPACITY) -> DataFrame:
    """Drop the bytes covered by any `length`-byte string that also starts elsewhere, itself included.

    Returns one row per row of `docs`: the id, `n_bytes`, `n_removed`, `n_spans`
    (separate stretches removed) and `kept` (binary: a cut may split a
    character).  Null is the empty text.  Rows with equal texts repeat each
    other, also when they share an id.
    """
    texts = keyed_texts(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            offsets, data = text_bytes(batch.column("text"))
            removed, spans, kept = [], [], []
            for a, b, starts, ends in zip(offsets, offsets[1:], *[batch.column(c).to_pylist()
                                                                  for c in ("starts", "ends")]):
                gone = covered(b - a, starts, ends)
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)),
                                              pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                              pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return (with_ranges(texts, repeated_strings(texts, length, part, capacity))
            .mapInArrow(run, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_column))
