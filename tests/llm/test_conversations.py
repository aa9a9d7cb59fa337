import hashlib
import itertools
import random
import re

from loghaul.llm import conversations

GRAMMAR = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and repaired lines by trying all edits, cheapest first; `turns` is [(role, text, fault)]."""
    found = []

    def extend(k, cost, audit, lines, inserts):
        if k == len(turns):
            if GRAMMAR.fullmatch("".join(line[:1] for line in lines)):
                found.append((cost, audit, lines))
        else:
            role, text, fault = turns[k]
            extend(k + 1, cost + 2, audit + "D", lines, inserts)
            if fault not in ("blank", "duplicate"):
                cut = 5 if fault else 0
                extend(k + 1, cost + cut, audit + "K", [*lines, f"{role}:{text}"], inserts)
                for other in ROLES.values():
                    extend(k + 1, cost + cut + 1, audit + "R", [*lines, f"{other}:{text}"], inserts)
        if inserts:
            for other in ROLES.values():
                extend(k, cost + 5, audit + "I", [*lines, f"{other}:"], inserts - 1)

    extend(0, 0, "", [], 2)
    return min(found)


def facts(rows):
    """Everything the report says, from rows (turn, role, text) in order."""
    seen, turns, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        end = text.strip(conversations.SPACES)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, lines = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, n):
    """Made-up chat turns with every kind of fault; every third chat repeats a row."""
    rng = random.Random(seed)
    turns = [(rng.choice([None, k, k, k + 1]), rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool", ""]),
              rng.choice(["Yes.", "No!", "Why? \n", "cut off", " \x0b", None, f"Turn {k}.", f"Türn {k}.", f"{k}?"]))
             for k in range(n)]
    return turns + turns[:1] if seed % 3 == 0 else turns


def test_report_equals_trying_all_edits(spark):
    chats = {seed: made_up(seed, seed % 6) for seed in range(90)} | {None: made_up(91, 5)}
    rows = [(conv, *turn, 0) for conv, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault int").repartition(4)
    ids = spark.createDataFrame([(conv,) for conv in chats] * 2, "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_report(table, ids).collect()}
    assert found.keys() == chats.keys()
    for conv, turns in chats.items():
        clean = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
        clean.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
        assert found[conv] == facts(clean), turns

    repaired = {}
    for r in conversations.repaired_turns(table).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for conv in chats:
        assert hashlib.sha256("\n".join(repaired.get(conv, [])).encode()).hexdigest() == found[conv][-1]


def test_a_long_conversation_is_decided_as_it_is_read(spark):
    edits = []
    repair = conversations.Repair(lambda *edit: edits.append(edit))
    held = 0
    for k in range(20_000):
        repair.add("user" if k % 2 == 0 or k % 1000 == 1 else "assistant", f"{k}.", None)
        held = max(held, len(repair.pending))
    assert repair.finish() == 20 and held <= 2 * conversations.PENDING
    assert [text for _, _, text in edits] == [f"{k}." for k in range(20_000)]
    assert {k for k, edit in enumerate(edits) if edit[0] == "R"} == set(range(1, 20_000, 1000))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.repair_report(none).count() == 0 and conversations.repaired_turns(none).count() == 0
