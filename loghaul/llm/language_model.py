"""Score texts with a log-bilinear neural language model.

The model predicts each word from the one before, in two steps: the word's class,
then the word in its class.  Frequent words are classes of their own, other known ones
(MINIMUM uses or more) are grouped by what comes before them, and rare ones by
their ending, which tells languages and word forms apart.  Every known word has a
context vector of its own; rare words share that of their class.  The probability of a class is its frequency times the
exponential of the product of its vector with the context's, over their sum for
all classes; in its class a word has its share of uses.  So the probabilities of
all words after a context add up to one.

What training needs from the corpus are counts: of every word, and of every class
after every word, over all training documents.  Noise-contrastive estimation first
fits a small model of classes alone, which gives the classes' vectors, and then
the context vectors, each of which is a problem of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loghaul.llm.shared import LOWER, chunks, stored, text_bytes, word_hashes, words

# Classes: the end of a text, frequent words, groups of the other known words, and endings of the rare ones.
FREQUENT = 319
GROUPS = 128
ENDINGS = 192
RARE = 1 + FREQUENT + GROUPS
CLASSES = RARE + ENDINGS
# Uses that make a word known; every task holds the known words.  Rarer words' counts are joined.
MINIMUM = 5
SIZE, NOISE, STEPS, RATE = 48, 8, 600, 0.03
# Different words or pairs of a chunk each that a task adds up before it hands them on.
HELD = 2_000_000
# Context vectors: dimensions with a bias of the class, steps and rate of a fit, and the weight of the first
# vector in uses.
WIDTH, FITS, PACE, PRIOR = 10, 12, 0.1, 10.0


class Tokens(NamedTuple):
    """Words of several texts: hash of the lower-case word, ending, row."""

    word: np.ndarray
    ending: np.ndarray
    row: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    offsets, data = text_bytes(column)
    data = LOWER[data]
    found = words(offsets, data)
    last = data[found.end - 1].astype(np.int64) if len(data) else np.zeros(0, np.int64)
    before = np.where(found.end - found.start > 1, data[found.end - 2], 0) if len(data) else last
    return Tokens(word_hashes(data, found).view(np.int64), (last * 31 + before) % ENDINGS, found.row)


def added_up(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Add up counts over many chunks.

    Takes and gives sorted keys, their counts and further columns that depend on the key alone.
    """

    def sums():
        key, n, *others = map(np.concatenate, zip(*held))
        order = np.argsort(key, kind="stable")  # merges sorted runs
        key = key[order]
        begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        return key[begin], np.add.reduceat(n[order], begin), *(o[order[begin]] for o in others)

    held, size = [], 0
    for part in parts:
        if len(part[0]):
            held.append(part)
            size += len(part[0])
        if size > HELD:
            yield sums()
            held, size = [], 0
    if held:
        yield sums()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of all words of `texts`, by hash."""

    def counted(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        found = tokens(batch.column("text"))
        word, first, n = np.unique(found.word, return_index=True, return_counts=True)
        return word, n, found.ending[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, n, ending in added_up(map(counted, chunks(batches))):
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending), pa.array(n)], ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "word bigint, ending bigint, n bigint")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """Counts every task holds: sorted known words with count and class, and the uses of each class by all its words.

    Contexts are numbered as entries: the classes, then the known words.
    """

    word: np.ndarray
    count: np.ndarray
    of_word: np.ndarray
    mass: np.ndarray

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (-1: not among the known words), class and entry of each token.

        The entry is the word's own, or that of its class for a frequent or rare word.
        """
        if not len(self.word):
            return np.full(len(found.word), -1), RARE + found.ending, RARE + found.ending
        at = np.minimum(np.searchsorted(self.word, found.word), len(self.word) - 1)
        known = self.word[at] == found.word
        of_word = np.where(known, self.of_word[at], RARE + found.ending)
        return np.where(known, self.count[at], -1), of_word, np.where(known & (of_word > FREQUENT), CLASSES + at, of_word)

    def classed(self, of_word: np.ndarray) -> Vocabulary:
        """The same words in other classes, whose uses are counted anew.

        Every word counts once more than seen, and all unseen ones of an ending once together.
        """
        own = np.bincount(of_word, self.count + 1, CLASSES).astype(float)
        own[RARE:] += self.mass[RARE:]
        return self._replace(of_word=of_word, mass=own)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The known words, those that are not frequent still in the class of their ending."""
    known = counts.where(F.col("n") >= MINIMUM).select("word", "ending", "n").toArrow()
    word, ending, n = (known[c].to_numpy().astype(np.int64) for c in ("word", "ending", "n"))
    order = np.argsort(word)
    word, of_word, n = word[order], RARE + ending[order], n[order]
    top = np.lexsort((word, -n))[:FREQUENT]
    of_word[top] = np.arange(1, len(top) + 1)
    mass = np.ones(CLASSES)
    for r in counts.where(F.col("n") < MINIMUM).groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[RARE + r["ending"]] += r["n"]
    return Vocabulary(word, n, of_word, mass)


def in_task(spark: SparkSession, compute: Callable, *given):
    """Result of `compute(*given)`, run by an executor; for matrices of classes, whose size is fixed.

    Spark's driver would use all its cores' threads for each small product.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(compute(*given))], pa.binary())], ["found"])

    return pickle.loads(spark.range(0, 1, 1, 1).mapInArrow(run, "found binary").first()["found"])


def places(pairs: np.ndarray, size: int = 8) -> np.ndarray:
    """Coordinates of classes as contexts: near each other if similar classes follow (correspondence analysis)."""
    data = (pairs + 1e-3) / (pairs + 1e-3).sum()
    context, follower = data.sum(1), data.sum(0)
    left, scale, _ = np.linalg.svd(data / np.sqrt(np.outer(context, follower)))
    return left[:, 1:size + 1] * scale[1:size + 1] / np.sqrt(context)[:, None]


def grouped(texts: DataFrame, known, place: np.ndarray, seed: int = 0) -> np.ndarray:
    """Classes of the known words, the infrequent ones grouped by the mean place of the words before them."""
    size = place.shape[1]
    vocabulary = known.value
    infrequent = np.flatnonzero(vocabulary.of_word > FREQUENT)
    if not len(infrequent):
        return vocabulary.of_word

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(known.value.word), size))
        for batch in chunks(batches):
            found = tokens(batch.column("text"))
            _, of_word, entry = known.value.look_up(found)
            line, _ = _classes(found, of_word, batch.num_rows)
            entry, _ = _classes(found, entry, batch.num_rows)
            own = np.flatnonzero(entry >= CLASSES)
            before = np.append(0, line)[own]
            for k in range(size):
                total[:, k] += np.bincount(entry[own] - CLASSES, place[before, k], len(total))
        met = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(met), *[pa.array(total[met, k]) for k in range(size)]],
                                         ["word", *[f"p{k}" for k in range(size)]])

    sums = (texts.select("text").mapInArrow(run, "word bigint, " + ", ".join(f"p{k} double" for k in range(size)))
            .groupBy("word").agg(*[F.sum(f"p{k}").alias(f"p{k}") for k in range(size)]).toArrow())
    mean = np.zeros((len(vocabulary.word), size))
    mean[sums["word"].to_numpy()] = np.column_stack([sums[f"p{k}"].to_numpy() for k in range(size)])
    # Chance moves a rarer word's mean further, so it is drawn towards the middle.
    mean = (mean[infrequent] / (vocabulary.count[infrequent] + PRIOR)[:, None]).astype(np.float32)
    centres = mean[np.random.default_rng(seed).choice(len(mean), min(GROUPS, len(mean)), replace=False)]
    for _ in range(8):  # k-means
        near = np.concatenate([(np.einsum("ik,jk->ij", part, centres) - (centres ** 2).sum(1) / 2).argmax(1)
                               for part in np.array_split(mean, len(mean) // 20_000 + 1)])
        held = np.bincount(near, minlength=len(centres))
        moved = np.column_stack([np.bincount(near, mean[:, k], len(centres)) for k in range(size)])
        centres = np.where(held[:, None] > 0, moved / np.maximum(held, 1)[:, None], centres).astype(np.float32)
    of_word = vocabulary.of_word.copy()
    of_word[infrequent] = 1 + FREQUENT + near
    return of_word


def _classes(found: Tokens, of_word: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens, each row closed by an end (0), and their rows."""
    n = len(of_word) + rows
    line, row = np.zeros(n, np.int64), np.zeros(n, np.int64)
    place = np.arange(len(of_word)) + found.row
    line[place], row[place] = of_word, found.row
    ends = np.cumsum(np.bincount(found.row, minlength=rows)) + np.arange(rows)
    row[ends] = np.arange(rows)
    return line, row


def pair_counts(texts: DataFrame, known) -> np.ndarray:
    """Uses of each class after each other class; a text's first token follows an end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in chunks(batches):
            found = tokens(batch.column("text"))
            line, _ = _classes(found, known.value.look_up(found)[1], batch.num_rows)
            total += np.bincount(np.append(0, line[:-1]) * CLASSES + line, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    return _square(texts.select("text").mapInArrow(run, "pair bigint, n bigint"))


def _square(counts: DataFrame) -> np.ndarray:
    """Sums of (pair, n) as a matrix."""
    pairs = counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most CLASSES squared rows
    total = np.zeros(CLASSES * CLASSES)
    total[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return total.reshape(CLASSES, CLASSES)


def train(pairs: np.ndarray, size: int = SIZE, steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """Fit the model to pair counts; returns log10 P(class | class before), one row per context."""
    n = len(pairs)
    data = (pairs + 1e-3) / (pairs + 1e-3).sum()  # a trace of every pair keeps unseen contexts defined
    data = data.astype(np.float32)
    context, noise = data.sum(1), data.sum(0)
    rng = np.random.default_rng(seed)
    weights = [w.astype(np.float32) for w in (rng.normal(0, 0.1, (n, size)), np.eye(size), rng.normal(0, 0.1, (n, size)),
                                              np.log(noise))]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    drawn = NOISE * np.outer(context, noise)
    for step in range(1, steps + 1):
        before, turn, after, bias = weights
        aim = before @ turn
        real = 1 / (1 + np.exp(np.clip(np.log(NOISE * noise) - aim @ after.T - bias, -50, 50)))
        slope = data * (1 - real) - drawn * real
        pull = slope @ after
        slopes = [pull @ turn.T, before.T @ pull, slope.T @ aim, slope.sum(0)]
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    before, turn, after, bias = (w.astype(float) for w in weights)
    scores = before @ turn @ after.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def classes_after(texts: DataFrame, known) -> DataFrame:
    """(word, met, n): for each entry, the classes found after it and how often; two lists of CLASSES values at most."""

    def counted(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        found = tokens(batch.column("text"))
        _, of_word, entry = known.value.look_up(found)
        line, _ = _classes(found, of_word, batch.num_rows)
        entry, _ = _classes(found, entry, batch.num_rows)
        return np.unique(np.append(0, entry[:-1]) * CLASSES + line, return_counts=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, n in added_up(map(counted, chunks(batches))):
            yield pa.RecordBatch.from_arrays([pa.array(pair // CLASSES, pa.int32()), pa.array(pair % CLASSES, pa.int16()),
                                              pa.array(n, pa.int32())], ["word", "met", "n"])

    # Dealt out by word first, so that the sums need no shuffle of their own.
    return (texts.select("text").mapInArrow(run, "word int, met smallint, n int")
            .repartition("word").groupBy("word", "met").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.collect_list("met").alias("met"), F.collect_list("n").alias("n")))


def class_pairs(after: DataFrame, of_entry) -> np.ndarray:
    """Uses of each class after each other class, from those after each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES)
        for batch in batches:
            word, met, n = counts_of(batch)
            total += np.bincount(of_entry.value[word] * CLASSES + met, n, len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])

    return _square(after.mapInArrow(run, "pair bigint, n double"))


def counts_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entry, class after it and uses, one of each per pair."""
    met, n = batch.column("met"), batch.column("n")
    return (np.repeat(batch.column("word").to_numpy(), met.value_lengths().to_numpy()),
            met.flatten().to_numpy(), n.flatten().to_numpy())


def first_vectors(table: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all classes as context and as target, from the class model's log10 probabilities.

    The last two dimensions are biases: of the context (times 1), and of the target.
    """
    context, noise = ((pairs.sum(axis) + 1) / (pairs + 1 / len(pairs)).sum() for axis in (1, 0))
    near = table * np.log(10) - np.log(noise)
    # Frequent classes count more, so that the first dimensions are what most uses share.
    left, scale, right = np.linalg.svd(np.sqrt(np.outer(context, noise)) * near)
    kept = WIDTH - 2
    before, after = np.zeros((len(table), WIDTH), np.float32), np.zeros((len(table), WIDTH), np.float32)
    before[:, :kept] = left[:, :kept] * scale[:kept] ** 0.5 / np.sqrt(context)[:, None]
    after[:, :kept] = right[:kept].T * scale[:kept] ** 0.5 / np.sqrt(noise)[:, None]
    before[:, -1] = after[:, -2] = 1
    return before, after


class Noise(NamedTuple):
    """Pull of the noise on a class's context vector: its value there and its slope (a matrix)."""

    pull: np.ndarray
    slope: np.ndarray


def _real(near: np.ndarray) -> np.ndarray:
    """Probability that a pair of this product is data, not noise."""
    return 1 / (1 + np.exp(np.clip(np.float32(np.log(NOISE)) - near, -30, 30)))


def noise_pull(before: np.ndarray, after: np.ndarray, frequency: np.ndarray) -> Noise:
    """The noise at its expectation over all classes, which are few enough not to draw any."""
    real, weight = _real(before @ after.T), NOISE * frequency
    slope = np.stack([(after * (weight * p * (1 - p))[:, None]).T @ after for p in real])
    return Noise((real @ (after * weight[:, None])).astype(np.float32), slope.astype(np.float32))


def fit(at: np.ndarray, n: np.ndarray, met: np.ndarray, of_context: np.ndarray, before: np.ndarray, after: np.ndarray,
        noise: Noise) -> np.ndarray:
    """Fit context vectors by noise-contrastive estimation, those of the classes being held.

    Row i says that context `at[i]` (sorted, none left out) had class `met[i]` after it `n[i]` times.  A context
    starts from the vector of its own class and stays near it, so the noise's pull is taken as linear around that.
    """
    begin = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    total = np.add.reduceat(n, begin)
    share = (n / total[at]).astype(np.float32)
    prior = (PRIOR / total).astype(np.float32)[:, None]
    moved = np.zeros((len(begin), before.shape[1]), np.float32)
    first, second = np.zeros_like(moved), np.zeros_like(moved)
    start, pull, bend = before[of_context], noise.pull[of_context], noise.slope[of_context]
    other = after[met]
    for step in range(1, FITS + 1):
        real = share * (1 - _real(np.einsum("ij,ij->i", (start + moved)[at], other)))
        slope = np.add.reduceat(real[:, None] * other, begin)
        slope -= pull + np.einsum("ijk,ik->ij", bend, moved) + prior * moved
        slope[:, -1] = 0
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        rate = PACE * min(1, 2 * (1 - step / (FITS + 1)))
        moved += rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return start + moved


class Model(NamedTuple):
    """Vectors of all entries as context and of all classes, log frequency of each class, log normaliser of each entry."""

    before: np.ndarray
    after: np.ndarray
    frequency: np.ndarray
    normaliser: np.ndarray

    def log10(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """log10 P(class after | entry before)."""
        near = np.einsum("ij,ij->i", self.before[before], self.after[after])
        return (near + self.frequency[after] - self.normaliser[before]) / np.log(10)


def normaliser(before: np.ndarray, after: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Log of each context's sum over all classes."""
    near = before @ after.T
    top = near.max(1)
    return top + np.log(np.exp(near - top[:, None]) @ frequency.astype(np.float32))


def class_model(pairs: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, Noise, np.ndarray]:
    """Vectors of all classes as context and as target, the noise's pull on them, and their normalisers."""
    before, after = first_vectors(train(pairs), pairs)
    return before, after, noise_pull(before, after, frequency), normaliser(before, after, frequency)


def word_model(texts: DataFrame, known) -> Model:
    """Fit a context vector for every entry to the classes after it, from the vector of its own class."""
    context = texts.sparkSession.sparkContext
    classes = np.concatenate([np.arange(CLASSES), known.value.of_word])
    counts, of_entry = stored(classes_after(texts, known)), context.broadcast(classes)
    by_class = class_pairs(counts, of_entry)
    # Uses are drawn towards independence, which matters where classes are rarely seen together.
    smoothed = by_class + PRIOR * (by_class.sum(0) + 1) / (by_class.sum() + CLASSES)
    frequency = (by_class.sum(0) + 1) / (by_class.sum() + CLASSES)
    before, after, noise, sums = in_task(texts.sparkSession, class_model, smoothed, frequency)
    held = context.broadcast((before, after, noise))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            before, after, noise = held.value
            names = batch.column("word").to_numpy()
            _, met, n = counts_of(batch)
            at = np.repeat(np.arange(len(names)), batch.column("met").value_lengths().to_numpy())
            new = fit(at, n, met, of_entry.value[names], before, after, noise)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array([v.tobytes() for v in new], pa.binary()),
                 pa.array(normaliser(new, after, frequency).astype(np.float32))], ["word", "vector", "normaliser"])

    found = counts.mapInArrow(run, "word int, vector binary, normaliser float").toArrow()
    vectors, sums = before[classes], sums[classes]
    if found.num_rows:
        word = found["word"].to_numpy()
        vectors[word] = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float32).reshape(-1, WIDTH)
        sums[word] = found["normaliser"].to_numpy()
    return Model(vectors, after, np.log(frequency).astype(np.float32), sums)


def text_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", folds: int = 7,
                fold: int = 2) -> DataFrame:
    """Score every document with a model trained on the others than one fold.

    Returns one row per row of `docs`: the id, `held_out`, `n_tokens` (words and
    one end), `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (add-one unigram) and `score`, the model's log10 probability of the text.
    Both give all words never seen one share together.  Null is the empty text,
    which is only an end.  A null id counts as training.
    """
    context = docs.sparkSession.sparkContext
    out = F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        out.alias("held_out"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    learned = texts.where("not held_out")
    counts = stored(word_counts(learned))
    n_words, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_ends = learned.count()
    total, types = n_words + n_ends, n_types + (n_ends > 0)
    known = context.broadcast(vocabulary(counts))
    place = in_task(docs.sparkSession, places, pair_counts(learned, known))
    known = context.broadcast(known.value.classed(grouped(learned, known, place)))
    model = context.broadcast(word_model(learned, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, found = batch.num_rows, tokens(batch.column("text"))
            count, of_word, entry = known.value.look_up(found)
            line, row = _classes(found, of_word, rows)
            entry, _ = _classes(found, entry, rows)
            added = lambda at, x: np.bincount(at, x, minlength=rows)
            seen, log_count = count >= 0, np.log10(np.maximum(count, 0) + 1.0)
            n = np.bincount(row, minlength=rows)
            share = log_count - np.log10(known.value.mass[of_word])
            score = added(row, model.value.log10(np.append(0, entry[:-1]), line)) + added(found.row, share)
            base = added(found.row, log_count) + np.log10(n_ends + 1.0) - n * np.log10(total + types + 1.0)
            rare = np.flatnonzero(~seen)
            offsets = np.searchsorted(found.row[rare], np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("row", "id", "held_out")], pa.array(n),
                 pa.array(added(found.row, seen).astype(np.int64) + int(n_ends > 0)), pa.array(base), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.word[rare]))],
                ["row", "id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(run, f"row bigint, id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                                          "base_score double, score double, rare array<bigint>"))
    # The rare words' counts, which both scores lack so far.
    missing = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
               .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log_count")))
    extra = F.coalesce("log_count", F.lit(0.0))
    return scored.drop("rare").join(missing, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + extra).alias("base_score"), (F.col("score") + extra).alias("score"))
