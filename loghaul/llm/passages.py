"""Find passages that occur more than once, by minimisers.

A window of consecutive units (words or bytes) is represented by its minimiser,
the part of it with the smallest hash.  Equal windows have the same minimiser at
the same place, whatever stands around them, so comparing windows within one
minimiser's bucket finds every repeat.  Neighbouring windows mostly share their
minimiser and travel together as one packed string (a super-k-mer).

Minimisers that occur once in the corpus cannot be part of a repeat.  A bit
filter of fixed size holds those that occur again; what it lets through by
chance is only compared in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.llm.shared import RangeHash, chunks, stored

# 64-bit words of the filter: 16 MB, whatever the input.
FILTER_WORDS = 1 << 21
LOW = np.uint64(0xFFFFFFFF)


class Packs(NamedTuple):
    """Super-k-mers of several texts, in units: first window, number of windows, minimiser, hash of the content."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every `span` neighbours, from running minima of blocks in either direction."""
    n = len(values)
    blocks = np.append(values, np.full(-n % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - span + 1], ahead[span - 1:n])


def super_kmers(values: np.ndarray, row_end: np.ndarray, window: int, part: int) -> Packs:
    """Cut texts into runs of windows with one minimiser.

    `values` has a 64-bit value for each unit, `row_end` the end of its text.
    """
    if len(values) < window:
        return Packs(*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2)
    hashes = RangeHash(values)
    at = np.arange(len(values) - part + 1)
    parts = hashes(at, at + part)
    # The place in the low half: of equal parts the first counts, in every copy of a window alike.
    place = sliding_min((parts & ~LOW) | at.astype(np.uint64), window - part + 1) & LOW
    first = np.arange(len(place))
    whole = first + window <= row_end[first]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (place[1:] != place[:-1])
    start = np.flatnonzero(new)
    windows = np.add.reduceat(whole, start, dtype=np.int64) if len(start) else start
    return Packs(start, windows, parts[place[start].astype(np.int64)], hashes(start, start + windows + window - 1))


def repeated_anchors(texts: DataFrame, cut: Callable[[pa.Array], tuple]) -> np.ndarray:
    """Bit filter of the minimisers that occur more than once in `texts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            anchor, n = np.unique(cut(batch.column("text"))[0].anchor, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    again = (texts.select("text").mapInArrow(run, "anchor bigint, n bigint")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    bits = (again.groupBy(F.expr(f"anchor & {FILTER_WORDS - 1}").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(anchor, 40) & 63 as int)))").alias("bits"))
            .toArrow())
    held = np.zeros(FILTER_WORDS, np.int64)
    held[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return held.view(np.uint64)


def held(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    word = (anchor & np.uint64(FILTER_WORDS - 1)).astype(np.int64)
    return (bits[word] >> ((anchor >> np.uint64(40)) & np.uint64(63))) & np.uint64(1) == 1


def candidate_packs(texts: DataFrame, cut: Callable[[pa.Array], tuple]) -> DataFrame:
    """(id, text_key, start, windows, anchor, content, pack): super-k-mers whose minimiser occurs again.

    `texts` is (id, text_key, text); `cut` gives, for a column of texts, their
    packs, each unit's row, each row's first unit, the bytes, and the byte where each unit
    starts and ends.  `start` counts from the row's first unit.
    """
    bits = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts, cut))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            packs, row, first, data, begin, end, window = cut(batch.column("text"))
            packs = Packs(*[x[held(bits.value, packs.anchor)] for x in packs])
            if not len(packs.start):
                continue
            data, rows = data.tobytes(), row[packs.start]
            last = packs.start + packs.windows + window - 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), batch.column("text_key").take(pa.array(rows)),
                 pa.array(packs.start - first[rows]), pa.array(packs.windows),
                 pa.array(packs.anchor.view(np.int64)), pa.array(packs.content.view(np.int64)),
                 pa.array([data[a:b] for a, b in zip(begin[packs.start].tolist(), end[last].tolist())], pa.binary())],
                ["id", "text_key", "start", "windows", "anchor", "content", "pack"])

    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.mapInArrow(run, f"id {kind}, text_key bigint, start bigint, windows bigint, anchor bigint, "
                                        "content bigint, pack binary"))


def split_buckets(packs: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Packs of the buckets that one task can hold, and those of the others.

    A bucket is overfull if more than `capacity` different packs share its minimiser.
    """
    overfull = stored(packs.select("anchor", "content").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > capacity).select("anchor"))
    return packs.join(overfull, "anchor", "left_anti"), packs.join(overfull, "anchor", "left_semi")


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `anchor` so that no bucket is cut."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        # The last bucket may go on in the next batch.
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut or (held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def single_windows(packs: DataFrame, windows: Callable[[pa.Array], tuple]) -> DataFrame:
    """One row for each window of each pack: the other columns, its place `at` and the hash `name` of its content.

    `windows` gives row, place and hash of all windows in a column of packs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "pack"):
            row, at, name = windows(batch.column("pack"))
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(row)) for c in kept],
                                              pa.array(at), pa.array(name.view(np.int64))], [*kept, "at", "name"])

    kept = [c for c in packs.columns if c != "pack"]
    kinds = [f"{c} {packs.schema[c].dataType.simpleString()}" for c in kept]
    return packs.mapInArrow(run, ", ".join([*kinds, "at bigint", "name bigint"]))


def window_runs(windows: DataFrame, *same: str) -> DataFrame:
    """(anchor, content, from, to, *same): neighbouring windows of a pack joined, where they agree in `same`."""
    keys = ["anchor", "content", *same]
    # A pack has few windows, so these groups are small.
    step = F.col("at") - F.row_number().over(Window.partitionBy(*keys).orderBy("at"))
    return (windows.select(*keys, "at").distinct().withColumn("step", step).groupBy(*keys, "step")
            .agg(F.min("at").alias("from"), F.max("at").alias("to"))
            .select("anchor", "content", "from", "to", *same))


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, text_key, text) with null as the empty text; the key tells apart rows that share an id."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add to each text the arrays `starts` and `ends` of its (id, text_key, start, end) ranges."""
    found = stored(ranges.distinct().groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("r"))
                   .select(F.col("id").alias("_id"), F.col("text_key").alias("_key"),
                           F.col("r.start").alias("starts"), F.col("r.end").alias("ends")))
    return texts.join(found, texts["id"].eqNullSafe(found["_id"]) & (F.col("text_key") == F.col("_key")),
                      "left").select("id", "text", "starts", "ends")


def covered(length: int, starts, ends) -> np.ndarray:
    """Units inside any of the ranges."""
    steps = np.zeros(length + 1, np.int64)
    if starts is not None:
        np.add.at(steps, np.asarray(starts, np.int64), 1)
        np.add.at(steps, np.asarray(ends, np.int64), -1)
    return np.cumsum(steps[:-1]) > 0
