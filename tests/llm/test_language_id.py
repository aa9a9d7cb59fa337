import random
import re

import numpy as np
from pyspark.sql import functions as F

from loghaul.llm import language_id

# Syllables of made-up languages.
LANGUAGES = {"aa": ["ka", "lo", "mi", "ré", "ste", "nor"], "bb": ["ba", "do", "fi", "nü", "ras", "tem"],
             "cc": ["ka", "do", "mi", "nü", "ol", "esk"]}


def text(lang, seed, n):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 3))) for _ in range(n)).capitalize()


def longest_matches(sample, data):
    """Phrases of `data` by trying every length."""
    phrases, at = 0, 0
    while at < len(data):
        size = 1
        while at + size < len(data) and data[at:at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


def test_phrases_are_the_longest_strings_of_the_sample():
    samples = {lang: text(lang, 0, 300).lower().encode() for lang in LANGUAGES}
    parser = language_id.Parser(samples)
    texts = [text("aa", 1, 12).lower(), "", "x", text("cc", 2, 30).lower()[:language_id.STRETCH], "é!? ..  1 q"]
    data = [t.encode() for t in texts]
    ends = [0, *[sum(map(len, data[:k + 1])) for k in range(len(data))]]
    found = parser.bits(np.array(ends), np.frombuffer(b"".join(data), np.uint8))
    for row, t in zip(found, texts):
        clean = re.sub("[^a-zà-ÿ]+", " ", t)
        for cost, bits, lang in zip(row, parser.phrase_bits, parser.languages):
            assert round(cost / bits) == longest_matches(samples[lang], clean.encode()), (t, lang)


def test_held_out_languages_are_found(spark):
    rows = [(i, text(lang, i, 1 + i % 40), lang if i % 5 else None, 7) for i in range(600)
            for lang in [sorted(LANGUAGES)[i % 3]]]
    # A long text, and texts without letters or language.
    rows += [(1000, text("bb", 1, 60_000), None, 7), (1001, None, "aa", 7), (1002, "", "bb", 7), (1003, "12 !?", "cc", 7),
             (None, text("cc", 1, 20), "aa", 7), (1004, "ж", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(4)
    found = {r["doc_id"]: r for r in language_id.languages(docs).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found.values())
    checked = [i for i in range(600) if found[i]["held_out"] and 1 + i % 40 >= 5]
    right = sum(found[i]["lang_pred"] == sorted(LANGUAGES)[i % 3] for i in checked)
    assert len(checked) > 80 and right >= 0.98 * len(checked)
    assert found[1000]["lang_pred"] == "bb" and found[None]["lang_pred"] == "cc" and not found[None]["held_out"]
    assert {found[i]["lang_pred"] for i in (1001, 1002, 1003)} == {"und"} and found[1004]["lang_pred"] in LANGUAGES


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.languages(docs).collect()] == [(1, False, "und", 0.0)]
    assert language_id.languages(docs.where(F.lit(False))).count() == 0
