import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, key int, n double"
WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "ste") for b in ("ba", "do", "fi", "nü", "ras", "t")]


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up documents with shared passages, near copies and odd texts."""
    shared = prose(1, 120)
    found = {1: prose(2, 80), 2: prose(3, 200), 3: prose(4, 30) + " " + shared, 4: shared + "\n" + prose(5, 60),
             5: shared, 6: shared, 7: None, 8: "", 9: " \t\n ", 10: "One", 11: "one  Two\x0bthree",
             12: "ab " * 600, 13: "x" * 2000, 14: prose(3, 200).replace("ka", "KA"), 15: prose(3, 199) + " other",
             16: "É é ß " + "ka" * 300, 17: prose(6, 3000), 18: "no no no no", 19: prose(7, 70), 20: prose(7, 70)}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with nulls in other columns and names that operators use inside."""
    rows = [(i, t, None, None if i % 4 == 0 else f"s{i % 4}", None, None, None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
