"""Repeated lines and near-duplicate documents against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from paycadence.llm import graph, lines, simhash

WORDS = "the of and river stone light under house seven walking green paper glass road winter".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


def made_up(seed: int, n: int) -> list[str | None]:
    """Made-up prose with repeated lines, odd blanks and near copies."""
    rng = random.Random(seed)
    common = [" ".join(rng.choices(WORDS, k=rng.randint(1, 8))) for _ in range(6)]
    out: list[str | None] = [None, "", " \t\n", "é" * 9, "É" * 10, "É" * 10, "é" * 10, "one", "one two", "ONE\vtwo", "a\nb\n\n\nb"]
    while len(out) < n:
        body = [rng.choice(common) if rng.random() < 0.4 else " ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 12))]
        text = "\n".join(f" {x}\r" if rng.random() < 0.2 else x.upper() if rng.random() < 0.1 else x for x in body)
        out += [text] * rng.choice([1, 1, 1, 2]) + ([text.replace("river", "stone", 1)] if rng.random() < 0.4 else [])
    return out


def lines_by_hand(texts: list[str | None]) -> dict[int, tuple]:
    first: dict[str, int] = {}
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r"))
    for i, t in enumerate(texts):
        for x in (t or "").split("\n"):
            first.setdefault(key(x), i)
    out = {}
    for i, t in enumerate(texts):
        every = (t or "").split("\n")
        left = [x for x in every if len(key(x)) < 10 or first[key(x)] == i]
        out[i] = (len(every), len(every) - len(left), "\n".join(left))
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_lines_stay_in_their_first_document(spark, partitions):
    texts = made_up(1, 120)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = lines.drop_repeated_lines(documents(spark, texts).repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in rows} == lines_by_hand(texts)


def test_a_line_held_by_most_rows_spans_ranges(spark):
    texts = ["the same line everywhere"] * 3000 + ["another line for once"]
    rows = lines.drop_repeated_lines(documents(spark, texts).repartition(5)).collect()
    assert sorted(r.doc_id for r in rows if r.text) == [0, 3000]


def test_bitmaps_keep_one_bit_a_line(spark):
    (row,) = lines.keep_bitmaps(documents(spark, ["shared words here\nx", "own\nshared words here\nlast"])).collect()
    assert (row.doc_id, row.n_lines, row.n_dropped) == (1, 3, 1)
    assert zlib.decompress(bytes(row.keep)) == bytes([0b10100000])


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    owner = {i: i for i in prints}
    for i in sorted(prints):
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= bits and owner[i] != owner[j]:
                low, high = sorted((owner[i], owner[j]))
                owner = {k: low if v == high else v for k, v in owner.items()}
    return owner


def test_near_duplicate_groups(spark):
    texts = made_up(2, 150)
    rows = simhash.near_duplicate_groups(documents(spark, texts).repartition(3)).collect()
    prints = {i: fingerprint_by_hand(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups_by_hand(prints)


@pytest.fixture
def no_broadcasts(spark):
    """A session in which any table sent through the driver to all tasks is an error."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_links_do_not_pass_through_the_driver(spark, no_broadcasts):
    prints = spark.createDataFrame([(i,) for i in (0, 7, 15, 2**40, 2**62 - 1)], "fingerprint long").distinct()
    assert sorted(map(tuple, simhash.fingerprint_links(prints).collect())) == [(0, 7), (0, 2**40), (7, 15)]


def test_keys_meet_for_every_pattern_of_three_bits():
    rng = np.random.default_rng(5)
    start = rng.integers(0, 2**63, 4, dtype=np.uint64)
    for bits in [rng.choice(64, n, replace=False) for n in (1, 2, 3) for _ in range(400)] + [np.arange(i, i + 3) for i in range(62)]:
        other = start ^ np.uint64(sum(1 << int(b) for b in bits))
        left, _ = simhash.fuzzy_keys(start)
        _, right = simhash.fuzzy_keys(other)
        pairs = lambda parts: {(int(r), int(k)) for rows, keys in parts for r, k in zip(rows, keys)}
        assert {r for r, _ in pairs(left) & pairs(right)} == {0, 1, 2, 3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1, 40) if i != 7] + [(500, 500), (None, 3), (900, 800), (800, 900)]
    found = {r.node: r.component for r in graph.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 40)}, 800: 800, 900: 800}


def test_components_do_not_pass_through_the_driver(spark, no_broadcasts):
    links = spark.createDataFrame([(3, 2), (2, 1), (9, 8)], "a long, b long")
    assert sorted(map(tuple, graph.connected(links).collect())) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0


def test_extra_columns_stay(spark):
    docs = documents(spark, ["a line of text\nb"]).selectExpr("*", "1 AS line", "2 AS first", "'x' AS key", "3 AS n_dropped")
    (row,) = lines.drop_repeated_lines(docs).collect()
    assert (row.line, row["first"], row.key, row.n_dropped) == (1, 2, "x", 0)
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256(b"a line of text\nb").hexdigest()
