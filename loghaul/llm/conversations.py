"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong role.

A conversation should be an optional system turn and then pairs of a user and
an assistant turn, or nothing.  A generalised LR parser reads the turns and
tries all edits at once: keep a turn, give it another role, delete it, or insert
an empty one.  Its parses share their stacks, and parses with equal stack tops
are merged into the cheapest.  A conversation is read as a stream: decided
turns are passed on, so a long one needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Inserting a pair lets any parse go on like any other, so a dearer lead is final.
FINAL_LEAD = 2 * INSERT
# Turns held back before the parser looks for decided ones.
PENDING = 256

ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Parser tables.  A role's initial moves the top of a stack to a new top ...
SHIFT = {("start", "s"): "system", ("opening", "u"): "first user", ("first user", "a"): "first pair",
         ("pairs", "u"): "next user", ("next user", "a"): "next pair"}
# ... and a finished rule takes as many tops off as it has parts and puts its name there.
REDUCE = {"system": (1, "opening"), "first pair": (2, "pairs"), "next pair": (3, "pairs")}
COMPLETE = ("start", "pairs")


@lru_cache(maxsize=None)
def pushed(stack: tuple, initial: str) -> tuple | None:
    """The stack (top, rest) after a turn of that role, or None if the grammar has none there."""
    if stack[0] == "start" and initial == "u":
        stack = ("opening", stack)  # without a system turn
    top = SHIFT.get((stack[0], initial))
    if top is None:
        return None
    stack = (top, stack)
    while stack[0] in REDUCE:
        parts, name = REDUCE[stack[0]]
        for _ in range(parts):
            stack = stack[1]
        stack = (name, stack)
    return stack


class Parse(NamedTuple):
    """Cost and edits of a parse; `roles` has the resulting initial for each letter of `audit`."""

    cost: int
    audit: str
    roles: str


class Repair:
    """Reads the turns of one conversation; `decided` receives (edit, role, text) of each edit in order."""

    def __init__(self, decided):
        self.decided = decided
        self.pending: list[tuple[str, str]] = []
        self.parses = {("start", None): Parse(0, "", "")}
        self.cost = 0

    def _merge(self, parses: dict, stack: tuple | None, parse: Parse) -> bool:
        if stack is None or (stack in parses and parses[stack] <= parse):
            return False
        parses[stack] = parse
        return True

    def _insert(self) -> None:
        """Add the parses that go on with inserted turns."""
        fresh = list(self.parses)
        while fresh:
            stack = fresh.pop()
            cost, audit, roles = self.parses[stack]
            for initial in "ua":
                after = pushed(stack, initial)
                if self._merge(self.parses, after, Parse(cost + INSERT, audit + "I", roles + initial)):
                    fresh.append(after)

    def add(self, role: str, text: str, fault: str | None) -> None:
        self._insert()
        after: dict = {}
        cut = TRUNCATED if fault == "truncated" else 0
        for stack, (cost, audit, roles) in self.parses.items():
            self._merge(after, stack, Parse(cost + DELETE, audit + "D", roles + "-"))
            if fault not in ("blank", "duplicate"):
                self._merge(after, pushed(stack, role[:1]), Parse(cost + cut, audit + "K", roles + role[:1]))
                for initial in "ua":
                    self._merge(after, pushed(stack, initial), Parse(cost + cut + REROLE, audit + "R", roles + initial))
        limit = min(after.values()).cost + FINAL_LEAD
        self.parses = {stack: parse for stack, parse in after.items() if parse.cost <= limit}
        self.pending.append((role, text))
        if len(self.pending) % PENDING == 0:
            self._settle(os.path.commonprefix([p.audit for p in self.parses.values()]))

    def _settle(self, audit: str) -> None:
        """Pass on the edits all parses agree on, and the turns they consume."""
        roles = next(iter(self.parses.values())).roles
        used = 0
        for edit, initial in zip(audit, roles):
            role, text = ("", "") if edit == "I" else self.pending[used]
            used += edit != "I"
            self.decided(edit, role if edit in "KD" else ROLES[initial], text)
        del self.pending[:used]
        least = min(self.parses.values()).cost
        self.cost += least
        self.parses = {stack: Parse(cost - least, edits[len(audit):], initials[len(audit):])
                       for stack, (cost, edits, initials) in self.parses.items()}

    def finish(self) -> int:
        """Decide the rest and return the cost of all edits."""
        self._insert()
        best = min((parse, stack) for stack, parse in self.parses.items() if stack[0] in COMPLETE)
        self.parses = {best[1]: best[0]}
        self._settle(best[0].audit)
        return self.cost


def faults(conv: str, turn: str, role: str, text: str) -> Column:
    """First fault of each turn: blank, duplicate (role and text came earlier), truncated, or null."""
    end = F.rtrim(text, F.lit(SPACES))
    earlier = F.row_number().over(Window.partitionBy(conv, role, text).orderBy(turn)) > 1
    return (F.when(end == "", "blank").when(earlier, "duplicate")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _in_order(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Turns of each conversation one after the other in one task; a row without role for each of `ids`."""
    rows = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").alias("conv")).distinct(), allowMissingColumns=True)
    # Hashing by conversation serves the search for duplicates and the reading in order.
    return (rows.repartition("conv").withColumn("fault", faults("conv", "turn", "role", "text"))
            .sortWithinPartitions("conv", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate")))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(is the first of its conversation, conversation, turn, role, text, fault) of each row."""
    last = ()
    for batch in batches:
        for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
            yield ((conv,) != last, conv, *row)
            last = (conv,)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair.

    `turns` has conv_id, turn, role and text.  Returns conv_id, `place` (1, 2, ...
    in the repaired conversation), `edit` (K kept, R other role, I inserted), role
    and text.  See `repair_report` for how odd input is read.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conv, repair, place = [], None, None, 0

        def decided(edit: str, role: str, text: str) -> None:
            nonlocal place
            if edit != "D":
                place += 1
                rows.append({"conv_id": conv, "place": place, "edit": edit, "role": role, "text": text})

        for first, next_conv, _, role, text, fault in _conversations(batches):
            if first:
                if repair:
                    repair.finish()
                conv, repair, place = next_conv, Repair(decided), 0
            repair.add(role, text, fault)
            if len(rows) >= PENDING:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
        if repair:
            repair.finish()
        yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = _in_order(turns, None)
    schema = pa.schema([("conv_id", _arrow_type(ordered)), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    conv_type = ordered.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(repaired, f"conv_id {conv_type}, place long, edit string, role string, text string")


def repair_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    `turns` has conv_id, turn, role and text; `ids` (conv_id) adds conversations
    that may have no turns left.  Returns a row for each conversation: `gaps` in
    the turn numbers, `blank`, `duplicate` and `truncated` turns (the first fault
    of each), `illegal` neighbours, the `cost` and letters (`audit`: K keep, R
    other role, D delete, I insert) of the cheapest edits, equal ones by letter,
    and the SHA-256 of the repaired conversation, a line `role:text` per turn.

    Null turns come first, and turns with one number in the order of role and
    text.  A null role or text counts as one space.  A role is known by its first
    letter, so that an unknown one is renamed or deleted.  Rows without a
    conversation form one of their own.
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, report = [], None
        for first, conv, turn, role, text, fault in _conversations(batches):
            if first:
                if report:
                    rows.append(report.finish())
                report = _Report(conv)
            if role is not None:
                report.add(turn, role, text, fault)
            if len(rows) >= PENDING:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
        if report:
            rows.append(report.finish())
        yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = _in_order(turns, ids)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", _arrow_type(ordered)), *[(c, pa.int64()) for c in counts],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    conv_type = ordered.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(reported, f"conv_id {conv_type}, {', '.join(f'{c} long' for c in counts)}, "
                                        "audit string, repaired_sha256 string")


def _arrow_type(ordered: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(ordered.schema["conv"].dataType)


class _Report:
    """Counts of one conversation while its turns pass by."""

    def __init__(self, conv):
        self.conv, self.repair = conv, Repair(self._decided)
        self.found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.turn = self.initial = None
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def _decided(self, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            if self.turn is not None and turn > self.turn:
                self.found["gaps"] += turn - self.turn - 1
            self.turn = turn
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.found["illegal"] += 1
        self.initial = role[:1]
        if fault:
            self.found[fault] += 1
        self.repair.add(role, text, fault)

    def finish(self) -> dict:
        cost = self.repair.finish()
        return {"conv_id": self.conv, **self.found, "cost": cost, "audit": "".join(self.audit),
                "repaired_sha256": self.digest.hexdigest()}
