"""Log probabilities of texts: a smoothed word frequency baseline, and a self-attention model over subword ids."""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycadence.llm.attention import AttentionModel
from paycadence.llm.common import keep, rows_of

END = b"\n"  # no word holds a line break
KINDS = 6  # experts
DISCOUNT = 0.75  # of a count, left to words seen less often
COUNTED = 4_000_000  # words that a task counts before it passes the counts on
BUCKETS = 2048  # that words fall into by a hash, to tell kinds of documents apart
BLOCK = 200  # documents in a table of buckets
TOGETHER = 1_000_000  # words that a task learns from or scores at a time
STEPS = 100  # of training in each task, at least
PART = 4095  # parts of one in a packed weight


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in a row, A-Z lower-cased, and how many each text has. A null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, counts = lists.flatten().cast(pa.binary()), pc.list_value_length(lists).to_numpy()
    # Blanks at a text's start or end leave an empty word there
    full = pc.binary_length(words).to_numpy() > 0
    if full.all():
        return words, counts
    return words.filter(pa.array(full)), np.add.reduceat(full, np.cumsum(counts) - counts, dtype=int)


def portions(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """The rows of all batches in portions of about so many words of text, each with its estimated number of words."""
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            filled, start = size + np.cumsum(lengths // 6 + 1, dtype=int), 0
            while start < len(filled) and filled[-1] >= words:
                stop = int(np.searchsorted(filled, words)) + 1
                size = int(filled[stop - 1])
                yield pa.concat_batches([*waiting, batch[start:stop]]), size
                filled, start, waiting = filled - size, stop, []
            waiting, size = [*waiting, batch[start:]], int(filled[-1])
    if size:
        yield pa.concat_batches(waiting), size


class Subwords:
    """Byte-pair ids from the first merges of a public rank file; the last id stands for the text's end."""

    def __init__(self, path: str, size: int) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks, self.size, self.coder = {t: r for t, r in ranks.items() if r < size}, size + 1, None
        self.opens = np.zeros(size, bool)
        self.opens[[r for t, r in self.ranks.items() if t.startswith(b" ")]] = True

    def __getstate__(self) -> dict:
        return self.__dict__ | {"coder": None}

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if not len(words):
            return np.zeros(0, int), np.zeros(0, int)
        self.coder = self.coder or tiktoken.Encoding("ranks", pat_str=" [^ ]+", mergeable_ranks=self.ranks, special_tokens={})
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[0].as_py()
        ids = self.coder.encode_to_numpy(" " + joined.decode(), disallowed_special=()).astype(int)
        # No word holds a space, so only the first id of each begins with one
        return ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))


def number_words(texts: pa.Array, index: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers of the words of all texts, each text between end marks, and where each text ends in them.

    A word's number is its place in the index, which the end mark leads. Words that the index lacks get the numbers
    after its own, in the order of the array returned.
    """
    words, counts = split_words(texts)
    # Words are numbered as they first occur, so those of the index keep their places
    coded = pa.concat_arrays([index, words]).dictionary_encode()
    ends = np.cumsum(counts + 2)
    ids = np.zeros(ends[-1], int)
    ids[np.arange(len(words)) + np.repeat(2 * np.arange(len(counts)) + 1, counts)] = coded.indices[len(index) :].to_numpy()
    return ids, ends, coded.dictionary[len(index) :]


def bucket_counts(coded: pa.DictionaryArray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """How many words of each text, with its end, fall into each bucket: a table for each BLOCK of texts.

    coded: the words of all texts in a row; counts: how many each text has. Long texts count no more than usual ones.
    """
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    places = (np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS)[coded.indices.to_numpy()]
    edges = np.append(0, np.cumsum(counts))
    for i in range(0, len(counts), BLOCK):
        own = counts[i : i + BLOCK]
        at = places[edges[i] : edges[i + len(own)]] + np.repeat(np.arange(len(own)) * BUCKETS, own)
        table = np.bincount(at, minlength=len(own) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
        table[:, zlib.crc32(END) % BUCKETS] += 1
        # Else a few long documents make up kinds of their own
        table *= np.minimum(1, 300 / table.sum(1))[:, None]
        yield table


def find_kinds(docs: DataFrame, rounds: int = 10) -> np.ndarray:
    """Log probability of each bucket of words in each kind of document: a mixture over all texts, by EM."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in portions(batches, TOGETHER):
            words, counts = split_words(rows["text"])
            for table in bucket_counts(words.dictionary_encode(), counts):
                row, place = np.nonzero(table)
                packed = [np.bincount(row).astype(np.uint16), place.astype(np.uint16), table[row, place].astype(np.float16)]
                yield pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in packed], ["sizes", "places", "n"])

    blocks = keep(docs.select("text").mapInArrow(count, "sizes binary, places binary, n binary"), "buckets")
    # At first, kinds favour words at random, so that texts with the same words come together
    kinds, before = np.random.default_rng(0).normal(size=(BUCKETS, KINDS)).astype(np.float32), -np.inf
    for turn in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], kinds: np.ndarray = kinds) -> Iterator[pa.RecordBatch]:
            weights, fits = np.zeros((BUCKETS, KINDS)), 0.0
            for columns in rows_of(batches, "sizes", "places", "n"):
                for sizes, places, n in zip(*(c.to_pylist() for c in columns)):
                    sizes = np.frombuffer(sizes, np.uint16)
                    table = np.zeros((len(sizes), BUCKETS), np.float32)
                    table[np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(places, np.uint16)] = np.frombuffer(n, np.float16)
                    fit = table @ kinds
                    top = fit.max(1, keepdims=True)
                    share = np.exp(fit - top)
                    fits += float((np.log(share.sum(1)) + top[:, 0]).sum())
                    weights += table.T @ (share / share.sum(1, keepdims=True))
            if weights.any():
                yield pa.record_batch([pa.array(np.arange(weights.size + 1)), pa.array(np.append(weights.ravel(), fits))], ["at", "value"])

        sums = blocks.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()["value"].to_numpy()
        if not len(sums):
            break
        weights, fits = sums[:-1].reshape(BUCKETS, KINDS), sums[-1]
        general = (weights.sum(1, keepdims=True) + 0.01) / (weights.sum() + 0.01 * BUCKETS)
        weights = weights + 20 * general
        kinds = np.log(weights / weights.sum(0)).astype(np.float32)
        if turn > 1 and fits - before < 1e-4 * abs(fits):
            break
        before = fits
    return kinds


def count_words(docs: DataFrame, kinds: np.ndarray) -> DataFrame:
    """word, n, and by_kind (array): how often each word stands in the texts, also by the kind of document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in portions(batches, COUNTED):
            words, counts = split_words(rows["text"])
            coded = words.dictionary_encode()
            own = np.concatenate([(table @ kinds).argmax(1) for table in bucket_counts(coded, counts)])
            # Each text has one end, which goes after all other words
            distinct = pa.concat_arrays([coded.dictionary, pa.array([END], pa.binary())])
            last = len(distinct) - 1
            found = np.bincount(np.repeat(own, counts) * len(distinct) + coded.indices.to_numpy(), minlength=KINDS * len(distinct)).reshape(KINDS, -1)
            found[:, last] = np.bincount(own, minlength=KINDS)
            kind, word = np.nonzero(found)
            yield pa.record_batch([distinct.take(pa.array(word)), pa.array(kind.astype(np.int32)), pa.array(found[kind, word])], ["word", "kind", "n"])

    rows = docs.select("text").mapInArrow(run, "word binary, kind int, n long")
    by_kind = F.array(*(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)) for k in range(KINDS)))
    return rows.groupBy("word").agg(F.sum("n").alias("n"), by_kind.alias("by_kind"))


def subword_pairs(pieces: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Places in a table of size by size of the subwords that follow each other; each word has its end around it."""
    marked = np.append(np.insert(pieces, np.cumsum(lengths) - lengths, size - 1), size - 1)
    return marked[:-1] * size + marked[1:]


class Spelling:
    """Log probability, by kind of document, of words spelled in subwords.

    seen says how often two subwords follow each other, at places of a table by kind, first and second subword; rest is
    the log probability of a word that must be spelled. Tasks get the counts and fill the table themselves.
    """

    def __init__(self, size: int, places: np.ndarray, seen: np.ndarray, rest: np.ndarray) -> None:
        self.size, self.places, self.seen, self.rest = size, places, seen, rest
        pairs = np.zeros(KINDS * size * size, np.float32)
        pairs[places] = seen
        self.pairs = pairs.reshape(KINDS, size, size)
        every = self.pairs.sum(0)
        general = ((every.sum(0) + 0.5) / (every.sum() + 0.5 * size)).astype(np.float32)
        smooth = (every + 5 * general) / (every.sum(1, keepdims=True) + 5)
        for own in self.pairs:
            own[:] = np.log((own + 5 * smooth) / (own.sum(1, keepdims=True) + 5))

    def __reduce__(self) -> tuple:
        return Spelling, (self.size, self.places, self.seen, self.rest)

    def __call__(self, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One row for each word, one column for each kind."""
        steps = self.pairs.reshape(KINDS, -1)[:, subword_pairs(pieces, lengths, self.size)]
        return (np.add.reduceat(steps, np.cumsum(lengths + 1) - lengths - 1, axis=1) + self.rest[:, None]).T


def count_spellings(counts: DataFrame, subwords: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of the subwords that follow each other in the words of each kind, as Spelling takes them.

    Spelling serves rare words, so a word's spelling counts once for each kind that has it.
    """
    size = subwords.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(KINDS * size * size, np.int32)
        for words, by_kind in rows_of(batches, "word", "by_kind"):
            pieces, lengths = subwords(words)
            pair = subword_pairs(pieces, lengths, size)
            has = np.repeat(by_kind.flatten().to_numpy().reshape(-1, KINDS) > 0, lengths + 1, axis=0)
            for kind in range(KINDS):
                np.add.at(seen, kind * size * size + pair[has[:, kind]], 1)
        places = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(places.astype(np.int32)), pa.array(seen[places].astype(np.int64))], ["place", "n"])

    found = counts.where(F.col("word") != F.lit(END)).select("word", "by_kind").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").cast("int").alias("n")).toArrow()
    return found["place"].to_numpy(), found["n"].to_numpy()


class Experts:
    """For each kind of document: words by their share, and those never seen spelled out in subwords."""

    def __init__(self, subwords: Subwords, spellings: tuple[np.ndarray, np.ndarray], words: pa.Array, counts: np.ndarray, totals: np.ndarray, types: np.ndarray, distinct: int) -> None:
        self.subwords = subwords
        # Absolute discounting: what is taken off the counts of a kind goes to words by their overall share,
        # and what all words leave over, taken off twice, to words spelled out
        overall = np.maximum(counts.sum(1) - DISCOUNT, 0) / max(1, totals.sum())
        share = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types * overall[:, None]) / np.maximum(totals, 1)
        left = DISCOUNT**2 * types * distinct / np.maximum(totals, 1) / max(1, totals.sum())
        self.spell = Spelling(subwords.size, *spellings, np.log(np.where(totals > 0, np.clip(left, 0.001, 1), 1)))
        self.likely = np.log(np.maximum(share, 1e-12)).astype(np.float32)
        pieces, lengths = subwords(words[1:])
        self.pieces, self.lengths = np.append(subwords.size - 1, pieces), np.append(1, lengths)  # the end mark leads
        # What a kind gives to all words but these, seen or not
        self.others = np.log(np.where(totals > 0, np.clip(1 - share.sum(0), 0.001, 1), 1e-12))


def pack_weights(weights: np.ndarray) -> np.ndarray:
    """Each row of weights as one number: all but the last as 12-bit parts of one, the last being what they leave."""
    parts = np.floor(weights[:, :-1] * PART).astype(np.int64)
    return (parts << (12 * np.arange(KINDS - 1))).sum(1)


def packed_weights(column: str) -> list[Column]:
    """The weights that pack_weights made one number of; they sum up to one."""
    first = [F.shiftright(column, 12 * k).bitwiseAND(PART) / PART for k in range(KINDS - 1)]
    return [*first, 1 - sum(first)]


def word_shares(counts: DataFrame, totals: np.ndarray, types: np.ndarray) -> DataFrame:
    """word, n and shares: each word's probability by kind, as Experts has it for frequent words."""
    overall = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / float(max(1, totals.sum()))
    own = [(F.greatest(F.col("by_kind")[k] - DISCOUNT, F.lit(0.0)) + DISCOUNT * float(types[k]) * overall) / float(max(1, totals[k])) for k in range(KINDS)]
    return counts.select("word", "n", F.array(*own).alias("shares"))


def learn_weights(docs: DataFrame, total: int, words: pa.Array, experts: Experts, model: AttentionModel, rounds: int = 2) -> None:
    """Train the model on every word of all texts (total words): each task on its own, then the mean over tasks.

    Each round takes its share of the texts and starts from the mean of the round before.
    """
    names = sorted(model.p)
    spell, likely, subwords = experts.spell, experts.likely, experts.subwords
    others = experts.others - spell.rest  # most words outside the index have counts, so they are likelier than unseen ones
    pieces, lengths = experts.pieces, experts.lengths

    for turn in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], rate: float = 0.02 / 4**turn) -> Iterator[pa.RecordBatch]:
            n = 0
            for rows, size in portions(batches, TOGETHER):
                ids, ends, rare = number_words(rows["text"], words)
                more = subwords(rare)
                log = np.vstack([likely, (spell(*more) + others).astype(np.float32)]) if len(rare) else likely
                model.train(ids, ends, np.append(pieces, more[0]), np.append(lengths, more[1]), log, 1 if n else STEPS, rate=rate)
                n += size
            if n:
                values = np.concatenate([model.p[name].ravel() for name in names]).astype(float)
                yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values * n), pa.array(np.full(len(values), n))], ["at", "value", "n"])

        # Few texts go to few tasks, as each must see enough of them
        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text").coalesce(1 + total // TOGETHER)
        # One row for each parameter, whatever the number of tasks
        mean = own.mapInArrow(run, "at long, value double, n long").groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("at").toArrow()["value"].to_numpy()
        start = 0
        for name in names if len(mean) else ():
            shape, size = model.p[name].shape, model.p[name].size
            model.p[name] = mean[start : start + size].reshape(shape).astype(np.float32)
            start += size


class TextScorer:
    """What tasks need to score texts: frequent words with counts, vectors and expert probabilities."""

    def __init__(self, words: pa.Array, counts: np.ndarray, experts: Experts, model: AttentionModel, total: int, distinct: int) -> None:
        self.index = words
        self.experts, self.model = experts, model
        self.likely, experts.likely = experts.likely, None
        self.vectors, experts.pieces, experts.lengths = model.vectors(experts.pieces, experts.lengths), None, None
        self.floor = total + 0.5 * (distinct + 1)
        self.base = np.log10((counts + 0.5) / self.floor)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        """By text: tokens, baseline and model's log10 probability over frequent words, and the rare words.

        A rare word comes with its log10 probability if spelled out and the experts' weights for it, packed.
        """
        n = len(self.index)
        at, ends, rare = number_words(texts, self.index)
        likely, vectors, base = self.likely, self.vectors, self.base
        if len(rare):
            more = self.experts.subwords(rare)
            likely = np.vstack([likely, self.experts.spell(*more).astype(np.float32)])
            vectors = np.vstack([vectors, self.model.vectors(*more)])
            base = np.concatenate([base, np.zeros(len(rare))])
        begins = np.concatenate([[0], ends[:-1]])
        scores, weights = self.model.score(at, ends, vectors, likely)
        scores /= math.log(10)
        gone = np.flatnonzero(at >= n)
        fields = [rare.take(pa.array(at[gone] - n)), pa.array(scores[gone].astype(np.float32)), pa.array(pack_weights(weights[gone]))]
        found = pa.ListArray.from_arrays(pa.array(np.searchsorted(gone, [0, *ends]), pa.int32()), pa.StructArray.from_arrays(fields, ["word", "spelled", "weights"]))
        scores[gone] = 0
        known = base[at]
        known[begins] = 0
        return ends - begins - 1, np.add.reduceat(known, begins), np.add.reduceat(scores, begins), found


def score_texts(docs: DataFrame, learn: Column, subword_file: str | None = None, subwords: int = 1024, max_words: int = 100_000) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    Tokens are the words of a text, A-Z lower-cased, and its end. Documents for which learn holds are learned from:
    all their words give the counts behind base_score (log10, add one half), the kinds of documents, the experts with
    their spelling, and the attention. score is the log10 probability of the same tokens by the attention model. The max_words most frequent words (of two occurrences
    or more) go to every task; the counts of the others are joined, for both scores. Null texts are empty: one token. Rows with equal doc_id are scored each.
    subword_file: byte-pair ranks in tiktoken's format, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    coder = Subwords(subword_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), subwords)
    learned = docs.where(learn).select("text")
    counts = keep(count_words(learned, find_kinds(learned)), "word-counts")
    sums = counts.agg(F.sum("n"), F.count("*"), *(F.sum(F.col("by_kind")[k]) for k in range(KINDS)), *(F.count_if(F.col("by_kind")[k] > 0) for k in range(KINDS))).first()
    total, distinct = sums[0] or 0, sums[1]
    totals, types = np.array([x or 0 for x in sums[2:]], float).reshape(2, KINDS)
    top = counts.where((F.col("n") > 1) & (F.col("word") != F.lit(END))).orderBy(F.desc("n"), "word").limit(max_words).toArrow()
    ends = counts.where(F.col("word") == F.lit(END)).first()
    words = pa.concat_arrays([pa.array([END], pa.binary()), *top["word"].chunks])
    by_kind = np.vstack([ends.by_kind if ends else [0] * KINDS, top["by_kind"].combine_chunks().flatten().to_numpy().reshape(-1, KINDS)]).astype(float)
    del top
    experts = Experts(coder, count_spellings(counts, coder), words, by_kind, totals, types, distinct)
    model = AttentionModel(coder.size, KINDS)
    learn_weights(learned, total, words, experts, model)
    scorer = TextScorer(words, by_kind.sum(1), experts, model, total, distinct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in portions(batches, TOGETHER):
            n, base, scores, rare = scorer.score(rows["text"])
            yield pa.record_batch([rows["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(base), pa.array(scores), rare], ["doc_id", "n_tokens", "base", "score", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, base double, score double, rare array<struct<word: binary, spelled: float, weights: long>>")
    scored = keep(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.inline("rare")).join(word_shares(counts, totals, types), "word", "left")
    by_count = F.log10(sum(w * F.col("shares")[k] for k, w in enumerate(packed_weights("weights"))))
    floor = total + 0.5 * (distinct + 1)
    rare = rare.groupBy("row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / floor)).alias("more"), F.sum(F.coalesce(by_count, "spelled")).alias("rest"), F.sum(F.when(F.col("n") > 0, 0).otherwise(1)).alias("unknown"))
    known = F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - (0 if ends else 1)
    return scored.drop("rare").join(rare, "row", "left").select("doc_id", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))
