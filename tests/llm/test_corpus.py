"""Corpus operators against brute force, round trips and held-out rows, over small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paycadence.llm import hosts, languages, leaks, mixing, neighbours, repeats, scoring, shardindex, warc
from paycadence.llm.attention import SPAN, AttentionModel, windows

DOCS = "doc_id long, text string, lang string, source string"
WORDS = {"en": "the and river stone light under house seven walking green".split(), "de": "der und haus grün weg straße zehn unter licht stein".split()}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    """Made-up text of n words."""
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def removed_by_hand(texts: list[bytes], length: int = 200) -> list[tuple]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append((len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("crowded", [False, True])
def test_repeated_bytes(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(repeats, "CROWDED", 0)
    rng = random.Random(3)
    passage = prose(rng, 60)
    texts = [None, "", "a" * 199, "b" * 200, "c" * 201, "ab" * 300, "é" * 150]
    for _ in range(30):
        cut = rng.randint(0, 150)
        texts.append(prose(rng, 20) + passage[cut : cut + rng.randint(190, 230)] + prose(rng, 20, "de"))
    texts += [texts[-1], texts[-2][:250]]
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    expected = removed_by_hand([(t or "").encode() for t in texts])
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == dict(enumerate(expected))


def test_merged_shards_equal_one_index():
    strings = np.random.default_rng(0).integers(97, 99, (50, 12)).astype(np.uint8)
    whole, merged = shardindex.ShardIndex.build(strings), shardindex.merged_index(strings, 7)
    assert (whole.columns == merged.columns).all()
    found = merged.repeated(5, np.ones(50, int))
    for c in range(8):
        seen = Counter(s[c : c + 5].tobytes() for s in strings)
        assert found[:, c].tolist() == [seen[s[c : c + 5].tobytes()] > 1 for s in strings]


@pytest.mark.parametrize("max_words", [8, 1000])
def test_scores_count_every_token_once(spark, max_words):
    rng = random.Random(4)
    texts = [None, "", "Unseen\tword"] + [prose(rng, rng.randint(1, 120), "de" if i % 3 else "en") for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") % 5 != 2, max_words=max_words).collect()}
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert rows[i].base_score == pytest.approx(base) and -1e6 < rows[i].score < 0
    held = [rows[i] for i in range(7, len(texts), 5)]
    # Also with few frequent words: the counts of the others serve both scores
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_words_are_split_and_numbered():
    # Made up to hold every kind of blank, and characters that only look like one
    texts = [None, "", " \t", "The river\x0b\x0c the\r\n\nÉ \x1c\xa0 RIVER ", "stone"]
    index = [b"\n", b"the", b"absent"]
    ids, ends, rare = scoring.number_words(pa.array(texts), pa.array(index, pa.binary()))
    words = index + rare.to_pylist()
    assert len(set(words)) == len(words)
    begins = [0, *ends[:-1].tolist()]
    assert [[words[i] for i in ids[b:e]] for b, e in zip(begins, ends)] == [[b"\n", *(t or "").encode().lower().split(), b"\n"] for t in texts]


def test_portions_hold_every_row_once():
    texts = ["a" * 600, None, "b" * 60, "", "c" * 6000, *["d" * 30] * 50, "e" * 900]
    rows = pa.table({"doc_id": range(len(texts)), "text": texts})
    found = list(scoring.portions(iter(rows.to_batches(max_chunksize=7)), 100))
    assert [x for part, _ in found for x in part["text"].to_pylist()] == texts
    for part, size in found:
        sizes = [len(t or "") // 6 + 1 for t in part["text"].to_pylist()]
        assert sum(sizes) == size and sum(sizes[:-1]) < 100


def test_each_word_is_hashed_once_however_often_it_stands(monkeypatch):
    hashed, crc32 = Counter(), scoring.zlib.crc32
    monkeypatch.setattr(scoring.zlib, "crc32", lambda word: hashed.update([word]) or crc32(word))
    words, counts = scoring.split_words(pa.array(["light stone light " * 30, None, "stone " * 50]))
    (table,) = scoring.bucket_counts(words.dictionary_encode(), counts)
    assert table.sum(1).tolist() == [91, 1, 51]
    assert hashed[b"light"] == hashed[b"stone"] == 1


def test_words_seen_once_teach_spelling(spark):
    rng = random.Random(6)
    # Words made up for the test: each stands in one document only
    texts = [prose(rng, 20) + " " + "".join(rng.choices("qx", k=9)) for _ in range(120)] + ["qxqxxqxqqx", "jkjkkjkjjk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") < 120, max_words=8).collect()}
    assert rows[120].n_known == rows[121].n_known == 1
    assert rows[120].score > rows[121].score + 2


def test_a_pass_of_training_takes_every_word_once(monkeypatch):
    seen, gradients = Counter(), AttentionModel.gradients

    def count(self, x, likely, real):
        seen.update(np.moveaxis(likely, 2, 0)[0][real].round(4).tolist())
        return gradients(self, x, likely, real)

    monkeypatch.setattr(AttentionModel, "gradients", count)
    sizes = [1, 2, SPAN, SPAN + 1, SPAN + 2, 700]
    words = sum(sizes)
    # The first expert's probability tells the words apart
    likely = np.log(np.stack([np.linspace(0.1, 0.9, words), np.ones(words)], 1)).astype(np.float32)
    AttentionModel(10, 2, width=4).train(np.arange(words), np.cumsum(sizes), np.arange(words) % 10, np.ones(words, int), likely, batch=4)
    leading = np.cumsum(sizes) - sizes
    assert seen == Counter(np.exp(np.delete(likely[:, 0], leading)).round(4).tolist())


def test_attention_sees_no_later_word_and_gradients_fit():
    rng = np.random.default_rng(1)
    model = AttentionModel(10, 3, width=4)
    x, likely, real = rng.normal(size=(2, SPAN, 4)).astype(np.float32), rng.random((2, SPAN, 3)).astype(np.float32), np.ones((2, SPAN), bool)
    other = x.copy()
    other[:, 20:] += 1
    assert np.allclose(model.forward(x)["weights"][:, :20], model.forward(other)["weights"][:, :20], atol=1e-6)
    _, g, _ = model.gradients(x, likely, real)
    for name in ("query", "value", "out"):
        at, step = (1, 2), 1e-2
        model.p[name][at] += step
        up = model.gradients(x, likely, real)[0]
        model.p[name][at] -= 2 * step
        down = model.gradients(x, likely, real)[0]
        model.p[name][at] += step
        assert (up - down) / (2 * step) == pytest.approx(g[name][at], abs=2e-4)
    for n in (1, SPAN - 1, SPAN, SPAN + 1, 500):
        assert [i for s, f in windows(n) for i in range(s + f, min(n, s + SPAN))] == list(range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 30, lang), lang, None) for i in range(200) for lang in [("en", "de")[i % 2]]]
    model = languages.learn_languages(spark.createDataFrame(rows[:150], DOCS))
    odd = [(900, None, None, None), (901, "", "en", None), (902, "12 34 ²", None, None), (903, "straßen", None, None)]
    found = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(rows[150:] + odd, DOCS), model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang, _ in rows[150:])
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert languages.learn_languages(spark.createDataFrame([], DOCS)).predict(["words"]) == [("und", 0.0)]


def test_languages_learn_from_words_with_odd_digits(spark):
    model = languages.learn_languages(spark.createDataFrame([(i, "an area of 10² or ① m²", "en", None) for i in range(4)], DOCS))
    assert [lang for lang, _ in model.predict(["m²", "10²", None])] == ["en", "und", "und"] and model.index["²"] >= 0


def test_benchmark_items_are_found_where_they_stand(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    items = [(i, fresh(rng.randint(15, 60))) for i in range(20)] + [(50, None), (51, " "), (52, "two words")]
    changed = items[4][1].split()
    changed[2] = "other"
    texts = [(1, f"{fresh(40)} {items[3][1].upper()}! {fresh(9)}"), (2, " ".join([fresh(30), *changed])), (3, fresh(200)), (4, None), (5, ""), (6, items[7][1][: len(items[7][1]) // 2]), (7, "just two words")]
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    places = {(r.doc_id, r.item_id): r for r in found}
    expected = {(1, 3), (7, 52)} | ({(2, 4)} if len(changed) > 30 else set())
    assert expected <= set(places) <= expected | {(2, 4)}
    assert places[1, 3].first_word == 40 and places[1, 3].similarity == 1


def test_large_benchmarks_are_searched_in_blocks(spark):
    rng = random.Random(7)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20))) for i in range(25)]
    docs = spark.createDataFrame([(i, f"before {items[i][1]} between {items[-1 - i][1]}") for i in range(10)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(map(tuple, leaks.find_leaks(docs, benchmark, max_items=n).collect())) for n in (25, 7))
    assert parts == whole and [r[:3] for r in parts] == sorted((i, j, 1.0) for i in range(10) for j in (i, 24 - i))


def test_url_parts_and_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = {
        "http://WWW.Example.com/en/1?x=/en/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "x://b.net/es/1#a": ("b.net", "/es/1", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = hosts.judge_urls(pages, labels, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(urls.values())


def test_hosts_lean_on_their_domain(spark):
    bad = [("a.bad.org", 1)] * 300 + [("b.bad.org", 1)] * 300 + [("c.bad.org", None)] + [("a.good.org", 0)] * 600 + [("b.good.org", 1)]
    rates = {r.host: r.bad_rate for r in hosts.host_reputation(spark.createDataFrame(bad, "host string, bad int")).collect()}
    assert rates["a.bad.org"] > 0.9 > rates["a.good.org"] and rates["c.bad.org"] > 0.7 and rates["b.good.org"] < 0.5


def test_archives_round_trip(spark):
    pages = [(3, "http://a/é b", "same"), (1, None, "same"), (2, "http://b/", None), (5, "http://c/", ""), (9, "http://d/", "x\r\n\r\ny" * 9000), (None, "http://e/", "z")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 5: ("revisit", 2, 0), 9: ("response", None, 54000)}
    assert bytes(rows[9].payload) == pages[4][2].encode() and rows[3].url == "http://a/é b"
    (one,) = warc.read_records(index.where("page_id = 9")).collect()
    assert one.payload_digest == warc.payload_digest(pages[4][2].encode())


def test_nearest_vectors_with_crowds_and_copies(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    x[100:300] = x[100] + rng.normal(size=(200, 16)) * 0.01
    x[300:400] = x[300]
    x = x.astype(np.float32).astype(float)
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, shard_rows=300).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        scores = np.round(x @ x[q], 9)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        hits += len(set(best) & set(by_query[q]))
    assert set(by_query) == set(range(0, 900, 20)) and hits >= 0.95 * 20 * 45


def test_mix_meets_targets_without_needless_repeats(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(1, 60)), None, rng.choice(["a", "b", "B", None, "small"] if i < 900 else ["a"])) for i in range(1500)] + [(2000, None, None, "a"), (2001, "", None, "b")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "7 AS size")
    mixed, targets = mixing.mix_sources(docs, F.array("source"))
    got, quotas = mixed.collect(), sorted(targets.collect(), key=lambda q: (q.source is None, q.source))
    assert [q.source for q in quotas] == ["B", "a", "b", "small", None] and len(got) == len(rows)
    sizes = {i: len(re.findall("[^\\x20\\x09-\\x0D]+", t or "")) for i, t, _, _ in rows}
    assert all(r["size"] == sizes[r.doc_id] and r.taken == r.copies * r["size"] <= 3 * r["size"] for r in got)
    for q in quotas:
        own = [r for r in got if r.source == q.source]
        assert abs(sum(r.taken for r in own) - q.target) <= 5 and max(r.copies for r in own) - min(r.copies for r in own if r["size"]) <= 1
    assert sum(q.target for q in quotas) == pytest.approx(sum(sizes.values()))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5), F.array("source"))[0].collect()), key=str)


def test_mix_takes_any_number_of_sources(spark):
    # Three words for each of 10,050 sources, besides two that overlap
    rows = spark.range(10_050).selectExpr("id AS doc_id", "'one two three' AS text", "array(concat('s', lpad(id, 5, '0'))) AS own")
    both = spark.createDataFrame([(20_000, "a b c d", ["x", "y"]), (20_001, "a b", ["x"]), (20_002, "a b", None)], "doc_id long, text string, own array<string>")
    mixed, quotas = mixing.mix_sources(rows.union(both), F.col("own"))
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    target = {r.source: r.target for r in quotas.collect()}
    assert len(taken) == 10_053 and len(target) == 10_052 and taken[20_002] == 0
    unit = target["s00000"]
    assert [target[f"s{i:05}"] for i in (1, 2, 3, 10_049)] == pytest.approx([2 * unit, 3 * unit, unit, 3 * unit])
    assert all(taken[i] == 3 * (round(target[f"s{i:05}"]) // 3) for i in range(10_050))
    assert taken[20_000] > 0


def test_flow_spares_documents_of_two_sources():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 10, "b": 12}, 3)
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 2}
    assert mixing.route({("a",): 10, ("b",): 2}, {"a": 5, "b": 6}, 3) == {("a",): 5, ("b",): 6}


def test_empty_tables(spark):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert repeats.remove_repeats(docs).count() == 0
    assert scoring.score_texts(docs, F.lit(True)).count() == 0
    assert mixing.mix_sources(docs, F.array("source"))[0].count() == 0
    assert warc.read_records(warc.write_archives(pages)).count() == 0
    assert neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).count() == 0
    assert hosts.judge_urls(pages, spark.createDataFrame([], "doc_id long, quality int, toxic int"), {}).count() == 0
