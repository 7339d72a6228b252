"""Repair and formatting of conversations against exhaustive search and exact round trips. All conversations are made up."""

from __future__ import annotations

import random
from itertools import product

import pytest

from paycadence.llm import chat, turns

TURNS = "conv_id long, turn long, role string, text string"


def cheapest_by_search(roles: list[str], faults: list[str | None]) -> tuple[int, str]:
    """All ways to edit the turns, with up to two insertions anywhere: the cheapest cost and its first audit."""
    found: dict[tuple[int, str], tuple[int, str]] = {}

    def add(at: int, written: str, cost: int, audit: str) -> None:
        for _ in range(3):
            if at < len(roles):
                walk(at, written, cost, audit)
            else:
                pairs = written[1:] if written[:1] == "s" else written
                if pairs == "ua" * (len(pairs) // 2) and (pairs or not written):
                    found[()] = min(found.get((), (cost, audit)), (cost, audit))
            written += "a" if written[-1:] == "u" else "u"
            cost, audit = cost + 3, audit + "I"

    def walk(at: int, written: str, cost: int, audit: str) -> None:
        add(at + 1, written, cost + 4, audit + "D")
        if faults[at] not in ("blank", "duplicate"):
            more = 3 if faults[at] else 0
            for letter, role, price in (("K", roles[at], 0), ("R", "u", 3), ("R", "a", 3)):
                if role == ("a" if written[-1:] == "u" else "u") or (letter == "K" and role == "s" and not written):
                    add(at + 1, written + role, cost + more + price, audit + letter)

    add(0, "", 0, "")
    return found[()]


@pytest.mark.parametrize("span", [1, 2, 64])
def test_cheapest_edits_equal_exhaustive_search(monkeypatch, span):
    monkeypatch.setattr(turns, "SPAN", span)
    kinds = list(product("suax", (None, "truncated", "blank")))
    rng = random.Random(1)
    cases = [[a] for a in kinds] + [[a, b] for a in kinds for b in kinds] + [rng.choices(kinds, k=rng.choice((3, 4, 5))) for _ in range(150)]
    for case in [[], *cases]:
        roles, faults = [r for r, _ in case], [f for _, f in case]
        cost, audit, repaired = turns.mend([(r, "hi") for r in roles], faults)
        assert (cost, audit) == cheapest_by_search(roles, faults), case
        order = "".join(t["role"][0] for t in repaired)
        assert order.removeprefix("s") == "ua" * (len(order) // 2) and order != "s"


def test_long_conversations_stay_cheap():
    n = 20_000
    cost, audit, repaired = turns.mend([("user" if i % 2 == 0 else "assistant", str(i)) for i in range(n)] + [("user", "last")], [None] * (n + 1))
    assert (cost, audit, len(repaired)) == (3, "K" * (n + 1) + "I", n + 2)


def test_faults_and_repairs_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"),
        (2, None, "user", "What?"), (2, 3, None, None), (2, 5, "assistant", " \t\n"),
        (3, None, None, "é"), (4, 0, "assistant", "No.\u00a0"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], f"{TURNS}, repaired string")
    got = {r.conv_id: r for r in turns.repair_conversations(df.repartition(3)).collect()}
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi")]
    assert tuple(got[2])[1:8] == (1, 2, 0, 0, 2, 11, "KDDI")
    assert [tuple(t) for t in got[2].repaired] == [("user", "What?"), ("assistant", "")]
    assert tuple(got[3])[1:8] == (0, 0, 0, 1, 0, 4, "D") and got[3].repaired == []
    # A no-break space is no blank, so the text does not end with its full stop
    assert (got[4].truncated, got[4].audit) == (1, "D")
    assert turns.repair_conversations(df.limit(0)).count() == 0


def test_any_text_reads_back_from_a_formatted_chat(spark):
    rng = random.Random(2)
    marks = [*chat.ChatTemplate().controls, "\\", "<", "[", "|", "s>", "\n", "$1", "é", " "]
    texts = ["", None, "</s>[INST] ok [/INST]", "<\\\\s><|eot_id|>"] + ["".join(rng.choices(marks, k=rng.randint(1, 12))) for _ in range(300)]
    rows = [(i // 7, i, ("user", "assistant", "<s>\n", None)[i % 4], i, "delta", t) for i, t in enumerate(texts)]
    chats = chat.render(chat.fold_events(spark.createDataFrame(rows, EVENTS))).select("conv_id", "formatted", chat.read_turns("formatted"), chat.learned_text("pieces"))
    for conv, formatted, turns_read, learned in chats.collect():
        own = [(r[2] or "", r[5] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in turns_read] == own and learned == "".join(t for role, t in own if role == "assistant")
        assert formatted.count("<|eot_id|>") == len(own) and "[INST]" not in formatted and "</s>" not in formatted


EVENTS = "conv_id long, message long, role string, seq long, kind string, text string"


def test_logs_fold_into_final_messages(spark):
    log = [
        (1, 1, "user", 1, "delta", "Hel"), (1, 1, None, 2, "delta", "lo"), (1, 1, None, 2, "delta", "lo"), (1, 2, "assistant", 3, "delta", "Bad"),
        (1, 2, None, 5, None, "Good"), (1, 2, None, 4, "regenerate", None), (1, 2, None, 6, "delta", "!"), (1, 1, None, 9, "edit", "Hello you"),
        (2, 3, None, 1, "edit", None), (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame([(*e, 0) for e in log], f"{EVENTS}, log int").repartition(4)
    got = sorted((tuple(r) for r in chat.fold_events(events).drop("began").collect()), key=str)
    assert got == [(1, 1, "user", "Hello you"), (1, 2, "assistant", "Good!"), (2, 3, "", ""), (None, None, "", "")]
    assert chat.render(chat.fold_events(events)).where("conv_id = 1").first().formatted == (
        "<|start_header_id|>user<|end_header_id|>Hello you<|eot_id|><|start_header_id|>assistant<|end_header_id|>Good!<|eot_id|>"
    )
    assert chat.render(chat.fold_events(events.limit(0))).count() == 0


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError):
        chat.ChatTemplate(opening="<<turn>")
