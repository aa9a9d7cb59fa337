import hashlib
import re

from loghaul.llm import decontaminate
from tests.llm.conftest import prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination_equals_a_search_for_every_window(spark, texts, docs, no_docs):
    passage = texts[2].split()
    items = [("a", " ".join(passage[20:45])), ("b", " ".join(passage[90:96]) + ", " + prose(90, 20)), ("b2", "one two"),
             ("c", None), ("d", "..."), ("e", prose(91, 30)), ("f", "ab " * 12), ("g", texts[17][-90:]), ("g", "No, no!"),
             ("a", " ".join(passage[20:45])), ("h", "É É"), ("i", " ".join(passage[0:9]) + " " + prose(92, 5))]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in decontaminate.contamination(docs, table).collect()}
    assert len(found) == len(texts)
    hit_items = set()
    for i, text in texts.items():
        words, hit, names = terms(text), set(), set()
        for name, item in items:
            own = terms(item)
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        hit_items |= names
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(words), len(hit), len(names), digest, bool(hit)), i
    assert {"a", "b2", "f", "g"} <= hit_items and "e" not in hit_items
    assert decontaminate.contamination(no_docs, table).count() == 0
    assert decontaminate.contamination(docs, table.limit(0)).where("contaminated").count() == 0
    clean = decontaminate.drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, r in found.items() if not r["contaminated"]}


def test_near_matches_allow_words_in_between(spark):
    docs = spark.createDataFrame([(1, "zug w1 w2 mole w3"), (2, "zug w1 w2 w3 w3 mole"), (3, "mole w1 " + "w2 " * 30 + "zug")],
                                 "doc_id int, text string")
    index = decontaminate.BenchmarkIndex(docs, spark.createDataFrame([("q", "zug w1 w2 mole")], "item_id string, text string"))
    assert {r["doc"] for r in index.phrase_matches().collect()} == {1}
    assert {r["doc"] for r in index.near_matches(slop=3).collect()} == {1, 2}
