"""Mined collocations against a count of every phrase, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from paycadence.llm import collocations


def mined_by_hand(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, c in counts.items():
        found = {p: n for p, n in c.items() if len(p) > 1 and n >= least}
        covered = {p[i:j] for p, n in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * n >= 80 * c[p[i:j]]}
        rows = []
        for p in found.keys() - covered:
            score, cut = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("held", [50, 10**6])
def test_collocations_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    rng = random.Random(3)
    words = ["a", "B", "é", "É", "dd", "x y", "-"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    docs = [(t, rng.choice(["en", "en", "de", None])) for t in texts] + [(None, "en"), ("", None), ("one two " * 400, "en"), (texts[0], "en"), (texts[0], "en")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, phrase string").repartition(3)
    for least, top in ((4, 1000), (9, 5)):
        got = collocations.mine_collocations(df, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == mined_by_hand(docs, least, top)


def test_no_documents_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_stored_rows_do_not_grow_with_the_phrases_of_a_block(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 50)
    monkeypatch.setattr(collocations, "PART_BITS", 2, raising=False)
    stored, keep = {}, collocations.keep

    def counted(df, name):
        out = keep(df, name)
        stored[name] = out.count()
        return out

    monkeypatch.setattr(collocations, "keep", counted)
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(100)), "en")] * 60, "text string, lang string").repartition(2)
    assert {r.a for r in collocations.mine_collocations(docs).collect()} == {60}
    # 60 blocks of 100 words each have a row, and one for each of four parts; the 100 phrases of each length are listed once
    assert max(stored.values()) <= 60 * 5 + 100
