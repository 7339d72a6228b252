"""Language identification by word frequency, with shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import rows_of

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5  # characters of an n-gram
CACHE = 200_000  # words whose scores a task remembers at a time


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with marks at its ends. They begin with their length, so no word equals one."""
    marked = f"<{word}>"
    return [f"{n}{marked[i : i + n]}" for i in range(len(marked) - n + 1)]


def count_features(docs: DataFrame) -> DataFrame:
    """lang, feature and n: how often the words of each language and their n-grams occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in rows_of(batches, "lang", "text"):
            words: dict[str, Counter] = {}
            for lang, text in zip(langs.to_pylist(), texts.to_pylist()):
                words.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            for lang, counts in words.items():
                every = Counter(counts)
                for word, n in counts.items():
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            every[gram] += n
                yield pa.record_batch([pa.array([lang] * len(every)), pa.array(list(every)), pa.array(list(every.values()))], ["lang", "feature", "n"])

    return docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(run, "lang string, feature string, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies by language of words and n-grams."""

    def __init__(self, counts: pa.Table) -> None:
        """counts: lang, feature and n, as count_features gives them."""
        langs, features = (counts[name].combine_chunks().dictionary_encode() for name in ("lang", "feature"))
        self.langs = sorted(langs.dictionary.to_pylist())
        place = np.array([self.langs.index(lang) for lang in langs.dictionary.to_pylist()], int)
        self.index: dict[str, int] = {feature: i for i, feature in enumerate(features.dictionary.to_pylist())}
        seen = np.full((len(self.index), len(self.langs)), 0.5)
        seen[features.indices.to_numpy(), place[langs.indices.to_numpy()]] += counts["n"].to_numpy()
        # Words, and n-grams of each length, are distributions of their own. No word begins with 0 to 9, but some do with other digits
        kind = np.array([int(f[0]) if f[0] in "12345" else 0 for f in self.index], int)
        totals = np.array([seen[kind == k].sum(0) for k in range(LONGEST + 1)])
        self.logs = np.log(seen / totals[kind]) if len(seen) else seen
        # Rows of word scores already worked out, kept from one batch of a task to the next
        self.known: dict[str, int] = {}
        self.table: list[np.ndarray] = []

    def word(self, word: str) -> np.ndarray:
        """Scores by language: of the word, or else the mean over its longest n-grams of which any is known."""
        at = self.index.get(word)
        if at is not None:
            return self.logs[at]
        for n in range(LONGEST, 0, -1):
            found = [i for g in grams(word, n) if (i := self.index.get(g)) is not None]
            if found:
                return self.logs[found].mean(0)
        return np.zeros(len(self.langs))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its posterior probability under equal priors; ("und", 0) without a letter or a model."""
        out = []
        for text in texts:
            words = LETTERS.findall(text.lower()) if text else []
            if not self.langs or not any(c.isalpha() for w in words for c in w):
                out.append(("und", 0.0))
                continue
            total = np.zeros(len(self.langs))
            for start in range(0, len(words), CACHE):
                part = words[start : start + CACHE]
                if len(self.table) > CACHE:
                    self.known, self.table = {}, []
                for w in set(part).difference(self.known):
                    self.known[w] = len(self.table)
                    self.table.append(self.word(w))
                n = Counter(part)
                total += np.fromiter(n.values(), float, len(n)) @ np.array([self.table[self.known[w]] for w in n])
            odds = np.exp(total - total.max())
            best = int(total.argmax())
            out.append((self.langs[best], float(odds[best] / odds.sum())))
        return out


def learn_languages(docs: DataFrame, max_docs: int = 20_000, max_features: int = 300_000) -> LanguageModel:
    """A model from labelled documents (text, lang).

    It learns from max_docs documents at most, taken by the hash of their id, and keeps the max_features most
    frequent words and n-grams. Both bounds hold for any input, so the model is small enough for every task.
    """
    labelled = docs.where("lang is not null and text is not null")
    share = min(1.0, max_docs / max(1, labelled.select("doc_id").count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    top = count_features(chosen).where("n > 1").orderBy(F.desc("n"), "feature", "lang").limit(max_features)
    return LanguageModel(top.toArrow())


def fill_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs whose text holds a letter, row by row; a missing lang is filled in, or stays null if the model is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts, langs = batch.column(names.index("text")).to_pylist(), batch.column(names.index("lang")).to_pylist()
            worded = [any(map(str.isalpha, t or "")) for t in texts]
            missing = [i for i, lang in enumerate(langs) if lang is None and worded[i]]
            for i, (lang, _) in zip(missing, model.predict([texts[i] for i in missing])):
                langs[i] = None if lang == "und" else lang
            columns = [pa.array(langs, pa.string()) if n == "lang" else batch.column(n) for n in names]
            yield pa.record_batch(columns, names).filter(pa.array(worded, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document; "und" with score 0 for null texts and those without a letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, "doc_id", "text"):
            langs, scores = zip(*model.predict(texts.to_pylist()))
            yield pa.record_batch([ids.cast(pa.int64()), pa.array(langs), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
