"""Helpers the text operators share: stored intermediates and words as arrays.

Inside tasks, texts are handled as the bytes of Arrow columns.  White space is
ASCII, so bytes split a UTF-8 text into the same words as characters do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.sources.lake import checkpoint_root, new_run_id

WORD = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Text handled at once in a task; a longer document is handled alone.
CHUNK_BYTES = 1 << 20
# An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the session's shared checkpoint folder and read it back.

    Later reads survive a lost executor, start from a short plan, and let the
    planner see the table's true size, so that it broadcasts only small ones.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """A key of id and text: tells apart rows that share an id or have none, but not exact repeats."""
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))


def joined(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on `keys`, null equal to null, with one set of key columns."""
    right = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    matches = [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return left.join(right, matches, how).drop(*[f"_{k}" for k in keys])


def numbered(rows: DataFrame, key: str, to: str, run: int = 100_000) -> DataFrame:
    """Number the rows of each `key` from 1, in column `to`; no task needs to see all rows of a key.

    Rows are stored in runs of at most `run`; each run continues from those before it.
    """
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id())).withColumn("_run", F.floor(F.col("_at") / run))
    before = Window.partitionBy(key).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, "_run").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    place = F.row_number().over(Window.partitionBy(key, "_run").orderBy("_at"))
    return (rows.withColumn("_place", place).join(starts, [key, "_run"]).withColumn(to, F.col("_start") + F.col("_place"))
            .drop("_at", "_run", "_place", "_start"))


def rows_among(docs: DataFrame, found: DataFrame, how: str, id_column: str, text_column: str) -> DataFrame:
    """The rows of `docs` whose `row_key` is in `found` (`how` "left_semi") or is not ("left_anti")."""
    keyed = docs.withColumn("_row_key", row_key(id_column, text_column))
    return keyed.join(found.select(F.col("row_key").alias("_row_key")), "_row_key", how).drop("_row_key")


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about CHUNK_BYTES of `column`."""
    for batch in batches:
        offsets, _ = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string or binary column without nulls."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return at - at[0], np.frombuffer(data, np.uint8)[at[0]:at[-1]]


class Words(NamedTuple):
    """Words of several texts: byte range and row of each, in order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Find the words of every row; no word crosses a row."""
    filled = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts, ends = filled.copy(), filled.copy()
    starts[1:] &= ~filled[:-1] | first[1:-1]
    ends[:-1] &= ~filled[1:] | first[1:-1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def spaced(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one space after each, and every word's start and end there."""
    kept = ~SPACE[data]
    after = found.end[found.end < len(data)]
    kept[after[SPACE[data[after]]]] = True
    place = np.cumsum(kept) - 1
    return np.where(SPACE[data], np.uint8(32), data)[kept], place[found.start], place[found.end - 1] + 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64; kept for the next chunk."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class RangeHash:
    """64-bit hash of any range of a sequence of 64-bit values, in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.shift = powers(UNBASE, len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return RangeHash(BYTE_VALUES[data])(found.start, found.end)
