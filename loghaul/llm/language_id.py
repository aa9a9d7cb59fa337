"""Language of a text by cross-parsing against labelled text of each language.

A suffix automaton of a language's sample knows every string of the sample.  A
text is cut into phrases, each the longest string found there, so a text of the
same language needs few phrases.  Each phrase costs the bits that name a place
in the sample, which makes samples of different length comparable; the language
with the lowest cost wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loghaul.llm.shared import chunks, text_bytes

# A language is learned from the first PIECE characters of at most SAMPLE
# labelled documents, chosen by a hash of their id, whatever the corpus.
SAMPLE = 250
PIECE = 400
# Texts are parsed in stretches of this many bytes, many at a time.
STRETCH = 256
LANES = 8192


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of `codes`; state 0 is the empty string."""
    steps, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = state
            at = link[at]
        if at >= 0:
            after = steps[at][code]
            if length[after] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = copy
                while at >= 0 and steps[at].get(code) == after:
                    steps[at][code] = copy
                    at = link[at]
                after = copy
            link[state] = after
        last = state
    return steps


class Parser:
    """Counts the phrases of many texts at once for every language of `samples`.

    Letters are the bytes of lower-case UTF-8; a run of other ASCII characters
    counts as one space.
    """

    def __init__(self, samples: dict[str, bytes]):
        letters = sorted({b for text in samples.values() for b in text if b >= 128} | set(range(97, 123)))
        # Code 0 is a space, 1 a byte in no sample, 2 the filling after a text's end.
        self.codes = np.where(np.arange(256) < 128, 0, 1).astype(np.uint8)
        self.codes[letters] = np.arange(3, len(letters) + 3)
        self.width = len(letters) + 3
        self.languages = sorted(samples)
        self.tables, self.phrase_bits = [], []
        for language in self.languages:
            data = np.frombuffer(samples[language], np.uint8)
            codes, _ = self._normalised(np.array([0, len(data)]), data)
            self.tables.append(self._table(suffix_automaton(codes.tolist())))
            self.phrase_bits.append(np.log2(len(codes) + 2))

    def _normalised(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = self.codes[data]
        kept = codes != 0
        kept[1:] |= codes[:-1] != 0
        return codes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]

    def _table(self, steps: list[dict[int, int]]) -> np.ndarray:
        """Next row start and, in the lowest bit, whether a new phrase begins, by row start and code."""
        # One more state follows a letter that the sample lacks.
        first = np.full(self.width, len(steps), np.int64)
        for code, state in steps[0].items():
            first[code] = state
        table = np.tile(first * self.width * 2 + 1, (len(steps) + 1, 1)).astype(np.int32)
        table[0] -= 1
        rows = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        codes = np.fromiter((c for s in steps for c in s), np.int64, len(rows))
        after = np.fromiter((t for s in steps for t in s.values()), np.int64, len(rows))
        table[rows, codes] = after * self.width * 2
        table[:, 2] = np.arange(len(table)) * self.width * 2
        return table.ravel()

    def bits(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Cost in bits of each text (row) in each language (column)."""
        codes, offsets = self._normalised(offsets, data)
        stretches = -(-np.diff(offsets) // STRETCH)
        row = np.repeat(np.arange(len(stretches)), stretches)
        within = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = offsets[row] + within * STRETCH
        end = np.minimum(start + STRETCH, offsets[row + 1])
        found = np.zeros((len(stretches), len(self.languages)))
        for lane in range(0, len(row), LANES):
            lanes = slice(lane, lane + LANES)
            at = start[lanes] + np.arange(STRETCH)[:, None]
            block = np.where(at < end[lanes], codes[np.minimum(at, len(codes) - 1)], np.uint8(2)).astype(np.int32)
            for k, table in enumerate(self.tables):
                state = np.zeros(block.shape[1], np.int32)
                phrases = np.ones(block.shape[1], np.int32)
                for column in block:
                    state = table.take((state >> 1) + column)
                    phrases += state & 1
                found[:, k] += np.bincount(row[lanes], phrases, len(stretches)) * self.phrase_bits[k]
        return found


@lru_cache(maxsize=1)
def parser_for(samples: tuple[tuple[str, bytes], ...]) -> Parser:
    """The parser of these samples, built once for all tasks of a Python worker."""
    return Parser(dict(samples))


def samples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            lang_column: str = "lang") -> dict[str, bytes]:
    """Lower-case text of each language, at most SAMPLE * PIECE characters."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "piece")
    pieces = (docs.select(F.col(lang_column).alias("lang"), F.col(id_column).alias("id"),
                          F.lower(F.substring(text_column, 1, PIECE)).alias("piece"))
              .where(F.col("lang").isNotNull() & F.col("piece").rlike(r"\p{L}"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE))
    joined = pieces.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("piece")), "\n").alias("text"))
    return {r["lang"]: r["text"].encode() for r in joined.collect()}


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              lang_column: str = "lang") -> DataFrame:
    """The language of every text, learned from the labelled documents that are not held out.

    Returns one row per row of `docs`: the id, `held_out`, `lang_pred` and
    `score` (0 to 1), the share of the best language if each bit more of cost
    made a language 7 % less likely.  A null text and one without a letter give
    `und` and 0, and so does every text if no label is known.  Languages of equal
    cost go by their code.  A null id counts as not held out but is not learned from.
    """
    learned = samples(docs.where(~held_out(id_column)), id_column, text_column, lang_column)
    fixed = tuple(sorted(learned.items()))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = parser_for(fixed)
        for batch in chunks(batches, "_text"):
            bits = parser.bits(*text_bytes(batch.column("_text")))
            best = bits.argmin(1)
            share = 1 / np.exp2((bits.min(1)[:, None] - bits) / 10).sum(1)
            named = np.array([*parser.languages], object)[best]
            known = batch.column("_letters").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), batch.column("held_out"), pa.array(np.where(known, named, "und"), pa.string()),
                 pa.array(np.where(known, share, 0.0))], [id_column, "held_out", "lang_pred", "score"])

    text = F.coalesce(F.lower(text_column), F.lit(""))
    rows = docs.select(id_column, F.coalesce(held_out(id_column), F.lit(False)).alias("held_out"), text.alias("_text"),
                       text.rlike(r"\p{L}").alias("_letters"))
    if not learned:
        return rows.select(id_column, "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(parsed, f"`{id_column}` {id_type}, held_out boolean, lang_pred string, score double")
