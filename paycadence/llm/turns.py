"""Finding faults in logged conversations, and mending them with as few and as cheap edits as possible.

A sound conversation is empty, or starts with at most one system turn and then alternates between user and assistant,
ending with the assistant. Turns can be kept, given another role or deleted, and empty turns inserted.

The cheapest edits are a shortest path through a graph of (turns read, last role written). A path's weight is one
integer: its high digits are the cost, its low digits the letters of the edits, two places for each turn. Ordinary
integer comparison thus finds the least cost and, of equal costs, the first audit in letter order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import BLANKS, as_bytes, rows_of

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4  # digits in the order of their letters; 0 is no edit
LETTERS = str.maketrans("1234", "DIKR", "0")
RENAMING, DELETING, INSERTING, TRUNCATED = 3, 4, 3, 3  # costs
FAULTS = "blank", "duplicate", "truncated"
NEXT = {"": "user", "s": "user", "a": "user", "u": "assistant"}  # role that must follow, by the last one written
SPAN = 64  # turns whose letters a weight holds
TOGETHER = 1000  # turns of conversations that are passed on together
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def find_faults(turns: Iterable[tuple[bytes, bytes]]) -> list[str | None]:
    """The first fault of each (role, text): no character but blanks, said before, or not ending with . ! or ?"""
    seen, out = set(), []
    for turn in turns:
        said = turn[1].rstrip(BLANKS)
        out.append("blank" if not said else "duplicate" if turn in seen else None if said[-1:] in b".!?" else "truncated")
        seen.add(turn)
    return out


class Paths:
    """The lightest path to each state (last role written: "", s, u or a).

    Weights keep the letters of SPAN turns. After that, those of each path go to its list of earlier letters, and a
    digit for the paths' order takes their place, so weights stay short however long the conversation.
    """

    def __init__(self) -> None:
        self.weights: dict[str, int] = {"": 0}
        self.earlier: dict[str, tuple | None] = {"": None}
        self.digits = 0

    def step(self, edits: Iterable[tuple[str, str, int, int]]) -> None:
        """Extend all paths by one of the edits: (state before, state after, cost, two octal digits of letters)."""
        self.digits += 2
        best: dict[str, tuple[int, str]] = {}
        for before, after, cost, letters in edits:
            if before in self.weights:
                # A digit above the letters keeps the order of earlier ones
                weight = (self.weights[before] << 6) + (cost << 3 * self.digits + 3) + letters
                if after not in best or weight < best[after][0]:
                    best[after] = weight, before
        self.weights = {state: weight for state, (weight, _) in best.items()}
        self.earlier = {state: self.earlier[before] for state, (_, before) in best.items()}
        if self.digits == 2 * SPAN:
            self.shorten()

    def letters(self, state: str) -> str:
        return format(self.weights[state] & (1 << 3 * self.digits) - 1, f"0{self.digits}o") if self.digits else ""

    def shorten(self) -> None:
        mask = (1 << 3 * self.digits + 3) - 1
        order = sorted({w & mask for w in self.weights.values()})
        self.earlier = {s: (self.letters(s), self.earlier[s]) for s in self.weights}
        self.weights = {s: (w >> 3 * self.digits + 3 << 3) + order.index(w & mask) for s, w in self.weights.items()}
        self.digits = 0

    def lightest(self) -> tuple[int, str]:
        """Cost and letters (octal digits, two for each step) of the lightest path to the only state left."""
        (state,) = self.weights
        parts, at = [self.letters(state)], self.earlier[state]
        while at:
            parts.append(at[0])
            at = at[1]
        return self.weights[state] >> 3 * self.digits + 3, "".join(reversed(parts))


def edits_of(initial: str, fault: str | None) -> Iterator[tuple[str, str, int, int]]:
    """The edits that a turn allows: from each state, with or without a turn inserted before it."""
    for state in NEXT:
        for inserted in (0, 1):
            last, cost, letters = (NEXT[state][0], INSERTING, INSERT << 3) if inserted else (state, 0, 0)
            place = lambda letter: letters + (letter if inserted else letter << 3)
            yield state, last, cost + DELETING, place(DELETE)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault else 0
            fitting = NEXT[last]
            yield state, fitting[0], cost + RENAMING, place(REROLE)
            if initial == fitting[0] or (initial == "s" and last == ""):
                yield state, initial, cost, place(KEEP)


EDITS = {(initial, fault): list(edits_of(initial, fault)) for initial in ("s", "u", "a", "") for fault in (None, *FAULTS)}
#: After the last turn: nothing, or the turns that a started exchange lacks
ENDINGS = [("", "end", 0, 0), ("a", "end", 0, 0), ("u", "end", INSERTING, INSERT << 3), ("s", "end", 2 * INSERTING, (INSERT << 3) + INSERT)]


def mend(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[dict]]:
    """Cost, audit (initials of the edits in order) and turns of the cheapest sound conversation."""
    paths = Paths()
    for (role, _), fault in zip(turns, faults):
        paths.step(EDITS[role[:1] if role[:1] in ("s", "u", "a") else "", fault])
    paths.step(ENDINGS)
    cost, digits = paths.lightest()
    out, last = [], ""

    def write(role: str, text: str) -> None:
        nonlocal last
        out.append({"role": role, "text": text})
        last = role[0]

    for at in range(0, len(digits), 2):
        for letter in digits[at : at + 2]:
            if letter == str(INSERT):
                write(NEXT[last], "")
            elif letter in (str(KEEP), str(REROLE)):
                role, text = turns[at // 2]
                write(role if letter == str(KEEP) else NEXT[last], text)
    return cost, digits.translate(LETTERS), out


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits that mend it and the mended turns.

    rows: conv_id, turn, role, text. Turns go by number, nulls first, and those of equal number by role and text. Null
    roles and texts count as empty. gaps: turn numbers missing between the first and last; blank, duplicate, truncated:
    turns with this as their first fault; illegal: neighbours whose roles may not follow each other; cost and audit: the
    edits (Delete, Insert, Keep, Rerole); repaired: the mended turns. A conversation is one row of the result, so one
    task holds it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for ids, numbers, roles, texts in rows_of(batches, "conv_id", "turn", "role", "text"):
                yield from zip(ids.to_pylist(), numbers.to_pylist(), as_bytes(roles), as_bytes(texts))

        found, held = [], 0
        for conv, group in groupby(turns(), key=lambda t: t[0]):
            _, numbers, roles, texts = zip(*group)
            known = {n for n in numbers if n is not None}
            faults = find_faults(zip(roles, texts))
            names = [r.decode() for r in roles]
            pairs = [a[:1] + b[:1] for a, b in zip(names, names[1:])]
            cost, audit, repaired = mend(list(zip(names, (t.decode() for t in texts))), faults)
            row = {"conv_id": conv, "gaps": max(known) - min(known) + 1 - len(known) if known else 0, "illegal": sum(p not in ("su", "ua", "au") for p in pairs)}
            found.append(row | {f: faults.count(f) for f in FAULTS} | {"cost": cost, "audit": audit, "repaired": repaired})
            held += len(names)
            if held > TOGETHER:
                yield pa.RecordBatch.from_pylist(found, SCHEMA)
                found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, SCHEMA)

    turns = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(run, REPORT)


SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "gaps", *FAULTS, "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
