"""Rows that share an id, have none, or repeat: no text may be lost with another one's id."""

import pytest
from pyspark.sql import functions as F

from loghaul.llm import decontaminate, exact_dedup, mixing, simhash
from tests.llm.conftest import prose

ITEM = prose(70, 12)
# Made-up texts: A is shared by several rows, LEAK holds a benchmark item.
A, B, C, D, LEAK = prose(71, 60), prose(72, 60), prose(73, 60), prose(74, 60), prose(75, 20) + " " + ITEM


@pytest.fixture(scope="module")
def odd_ids(spark):
    rows = [(1, A), (1, B), (2, A), (None, A), (None, C), (None, LEAK), (3, LEAK), (3, D), (4, LEAK), (4, LEAK)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("source", F.lit("s")).cache()


def found(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_exact_duplicates_leave_other_texts_of_an_id(odd_ids):
    expected = [(1, B), (2, A), (None, C), (3, D), (4, LEAK)]
    assert found(exact_dedup.drop_exact_duplicates(odd_ids)) == sorted(expected, key=str)


def test_near_duplicates_leave_other_texts_of_an_id(odd_ids):
    expected = [(1, A), (1, B), (None, C), (3, LEAK), (3, D)]
    assert found(simhash.drop_near_duplicates(odd_ids)) == sorted(expected, key=str)


def test_contamination_is_found_for_each_row(spark, odd_ids):
    items = spark.createDataFrame([("q", ITEM)], "item_id string, text string")
    hits = sorted((str(r["doc_id"]), r["n_hit"]) for r in decontaminate.contamination(odd_ids, items).collect())
    assert hits == sorted([("1", 0), ("1", 0), ("2", 0), ("None", 0), ("None", 0), ("None", 12), ("3", 12), ("3", 0),
                           ("4", 12), ("4", 12)])
    assert found(decontaminate.drop_contaminated(odd_ids, items)) == found(odd_ids.where(odd_ids.text != LEAK))


def test_mix_meets_its_target_with_repeated_rows(spark):
    # Made-up sources: one whose rows all repeat, one of single rows.
    rows = [(i % 8, f"{i % 8} " + "w " * 99, "a") for i in range(800)] + [(1000 + i, "w " * 100, "b") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    targets = {r["source"]: r["target"] for r in mixing.mix_copies(docs).select("source", "target").distinct().collect()}
    taken = {r["source"]: r["count"] * 100 for r in mixing.mix(docs).groupBy("source").count().collect()}
    assert targets.keys() == taken.keys() == {"a", "b"}
    assert all(abs(taken[s] / targets[s] - 1) < 0.01 for s in taken)


def test_mix_counts_copies_for_each_row(odd_ids):
    # One source takes every document once.
    assert found(mixing.mix(odd_ids)) == found(odd_ids)
