"""Toxicity by a weighted lexicon, matched with Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other alphabets,
accents, and digits or signs that stand for letters.  An automaton then finds
the lexicon's words and word beginnings; the longest match wins, so an exception
phrase ("trash can") hides the word inside it.  The matches' weights, relative to
the text's length, give the score.

The lexicon and the few numbers that turn weights into a probability are fitted
on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaul.llm.shared import stored

# Look-alikes: Cyrillic, Greek and accented Latin letters, each above the letter it stands for.
FOLD = str.maketrans(
    "авсеіјкмнорѕтухԁ" "αβεικνορτυχ" "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ",
    "abceijkmhopstyxd" "abeiknoptux" "aaaaaaceeeeiiiinooooouuuuyy")
LETTERS = str.maketrans("0134578@$!", "oieastbasi")
# Digits and signs stand for letters only next to one; "!" only before one.
SIGNS = re.compile(r"[0134578@$!]+(?=[^\W\d_])|(?<=[^\W\d_])[0134578@$]+")
SPACES = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c!.,;:?\"'()[]{}<>|/\\-_*#%&+=~^`"})
# Harmless phrases that hold an insult; they match with weight zero.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clown school", "sore loser", "white trash bag")

# Bounds of the fit: labelled documents in the sample, entries of the lexicon.
SAMPLE = 10_000
ENTRIES = 5_000
# An entry must be in this share of the sample's toxic texts, and in three of them.
MIN_SHARE = 0.02
MIN_WEIGHT = 1.5


class Model(NamedTuple):
    """Lexicon entries (a leading space marks a word's start, a trailing one its end) and the final fit."""

    weights: dict[str, float]
    coefficients: tuple[float, ...]


def folded(text: str) -> str:
    """The text in folded form, words separated by spaces, with a space at either end."""
    text = SIGNS.sub(lambda found: found[0].translate(LETTERS), text.lower().translate(FOLD))
    return f" {text.translate(SPACES)} "


def automaton(weights: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, (weight, len(entry)))
    for phrase in exceptions:
        found.add_word(folded(phrase)[:-1], (0.0, len(phrase) + 1))
    found.make_automaton()
    return found


def features(text: str, lexicon: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Constant, weight of all matches per root of the length in words, and per word."""
    text = folded(text)
    words = len(text.split())
    total = sum(weight for _, (weight, _) in lexicon.iter_long(text))
    return 1.0, total / (words + 1) ** 0.5, 100 * total / (words + 20)


def probability(rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.log1p(rows[:, 1:]) @ coefficients[1:] + coefficients[0], -30, 30)))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(entry, toxic, clean, texts): uses of whole words and of word beginnings by label."""
    uses, texts = (Counter(), Counter()), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            found = Counter()
            for word, n in Counter(folded(text).split()).items():
                for length in range(4, min(len(word), 9)):
                    found[f" {word[:length]}"] += n
                found[f" {word} "] += n
            uses[int(label)].update(found)
            if label:
                texts.update(found.keys())
    if texts:
        entries = list(texts)
        yield pd.DataFrame({"entry": entries, "toxic": [uses[1][e] for e in entries],
                            "clean": [uses[0][e] for e in entries], "texts": [texts[e] for e in entries]})
    # Entries seen only in clean texts matter where another task saw them in toxic ones.
    only = [(e, n) for e, n in uses[0].items() if e not in texts]
    if only:
        yield pd.DataFrame({"entry": [e for e, _ in only], "toxic": 0, "clean": [n for _, n in only], "texts": 0})


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          sample: int = SAMPLE) -> Model:
    """Fit on up to `sample` labelled documents, chosen by a hash of their id.

    `labels` is (id, toxic).  Half of the sample gives the lexicon, the other half
    the weight of its matches, so that chance words do not count.  Without a toxic
    document in the sample, nothing is toxic.
    """
    chosen = stored(labels.where("toxic is not null").select(F.col(id_column).alias("id"), "toxic")
                    .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample))
    rows = stored(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
                  .join(chosen, "id").withColumn("half", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(2))))
    sizes = {r["toxic"]: r for r in rows.where("half = 0").groupBy((F.col("toxic") > 0).cast("int").alias("toxic"))
             .agg(F.sum(F.length("text")).alias("length"), F.count(F.lit(1)).alias("texts")).collect()}
    if 1 not in sizes or not sizes[1]["length"]:
        return Model({}, (-5.0, 0.0, 0.0))
    clean_length = sizes[0]["length"] if 0 in sizes else 0
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log(sizes[1]["length"] / (clean_length or 1)))
    entries = (rows.where("half = 0").select("text", (F.col("toxic") > 0).cast("int").alias("toxic"))
               .mapInPandas(_word_counts, "entry string, toxic bigint, clean bigint, texts bigint")
               .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                     F.sum("texts").alias("texts"))
               .withColumn("weight", ratio).where((F.col("texts") >= max(3, MIN_SHARE * sizes[1]["texts"])) & (F.col("weight") >= MIN_WEIGHT))
               .orderBy(F.desc(F.col("weight") * F.col("texts")), "entry").limit(ENTRIES).collect())
    weights = {r["entry"]: float(r["weight"]) for r in entries}
    lexicon = automaton(weights)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = pd.DataFrame([features(t, lexicon) for t in batch["text"]], columns=["one", "root", "rate"])
            yield table.assign(toxic=(batch["toxic"] > 0).astype(float).to_numpy())

    # At most `sample` rows of four numbers.
    seen = rows.where("half = 1").mapInPandas(measured, "one double, root double, rate double, toxic double").toPandas()
    return Model(weights, tuple(_logistic(seen[["one", "root", "rate"]].to_numpy(), seen["toxic"].to_numpy())))


def _logistic(rows: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    x, beta = np.column_stack([rows[:, 0], np.log1p(rows[:, 1:])]), np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (label - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta


def score(model: Model):
    """Column function: probability that a text is toxic; null and empty texts have one too."""
    from pyspark.sql.functions import pandas_udf

    coefficients = np.array(model.coefficients)
    held = []

    @pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(automaton(model.weights))
        rows = np.array([features(t or "", held[0]) for t in texts]).reshape(-1, 3)
        return pd.Series(probability(rows, coefficients))

    return toxicity


def held_out(id_column: str = "doc_id"):
    """A fifth of all documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Score every document with a model of the labels that are not held out.

    Returns one row per row of `docs`: the id, `held_out`, `score` (0 to 1) and
    `predicted`.  Empty and null texts get the score of a text without matches.
    A null id counts as not held out.
    """
    model = learn(docs, labels.where(~held_out(id_column)), id_column)
    return docs.select(id_column, F.coalesce(held_out(id_column), F.lit(False)).alias("held_out"),
                       score(model)("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with a score below 0.5, with all their columns."""
    model = learn(docs, labels.where(~held_out(id_column)), id_column)
    return docs.where(score(model)("text") < 0.5)
