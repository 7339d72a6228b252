"""Passages of benchmark items inside documents, copied or slightly changed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import as_bytes, keep, rows_of

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLOCKS, WIDTH = 8, 8  # a fingerprint's 64 bits in blocks


def normal_words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased and ASCII punctuation removed."""
    return text.lower().translate(None, MARKS).split()


def simhashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of the windows of n shingle hashes that begin at starts."""
    bits = np.unpackbits(hashes[:, None].view(np.uint8), axis=1, bitorder="little").astype(np.int32)
    upto = np.vstack([np.zeros(64, np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = 2 * (upto[starts + n] - upto[starts]) > n
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64)[:, 0]


class BenchmarkIndex:
    """Items by word, by shingle and by the blocks of their fingerprint."""

    def __init__(self, items: list[tuple[int, bytes]], shingle: int, max_bits: int) -> None:
        self.shingle, self.max_bits = shingle, max_bits
        self.items: list[tuple[int, int, int, Counter]] = []  # id, words, shingle width, shingle weights
        self.vocabulary: set[bytes] = set()
        self.holders: dict[int, list[int]] = {}
        self.blocks: dict[tuple[int, int], list[int]] = {}
        prints = []
        for item_id, text in items:
            words = normal_words(text)
            if not words:
                continue
            width = min(shingle, len(words))
            hashes = self.hashes(words, width)
            at = len(self.items)
            self.items.append((item_id, len(words), width, Counter(hashes)))
            self.vocabulary.update(words)
            for h in set(hashes):
                self.holders.setdefault(h, []).append(at)
            own = int(simhashes(np.array(hashes, np.uint64), np.array([0]), len(hashes))[0])
            prints.append(own)
            for b in range(BLOCKS):
                self.blocks.setdefault((b, own >> b * WIDTH & 255), []).append(at)
        self.prints = np.array(prints, np.uint64)
        self.widths = sorted({width for _, _, width, _ in self.items})
        self.masks = [sum(1 << i for i in bits) for n in range(max_bits // BLOCKS + 1) for bits in combinations(range(WIDTH), n)]

    @staticmethod
    def hashes(words: list[bytes], width: int) -> list[int]:
        return [xxhash.xxh64_intdigest(b" ".join(words[i : i + width])) for i in range(len(words) - width + 1)]

    def near(self, fingerprint: int) -> list[int]:
        """All items within max_bits: one of the blocks then differs in max_bits / BLOCKS bits or fewer."""
        found = {i for b in range(BLOCKS) for m in self.masks for i in self.blocks.get((b, fingerprint >> b * WIDTH & 255 ^ m), ())}
        at = np.array(sorted(found), int)
        return at[np.bitwise_count(self.prints[at] ^ np.uint64(fingerprint)) <= self.max_bits].tolist()

    def search(self, text: bytes, similarity: float) -> dict[int, tuple[float, int, int]]:
        """For each item found in the text: similarity, first word and words of its best window.

        A window as similar as asked shares that part of its shingles with the item, so windows that share
        fewer with the items that the text touches need no fingerprint.
        """
        words = normal_words(text)
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        best: dict[int, tuple[float, int, int]] = {}
        for width in self.widths:
            runs = np.convolve(known, np.ones(width, int), "valid") == width if len(words) >= width else np.zeros(0, bool)
            touched = {int(i): h for i in np.flatnonzero(runs) if (h := xxhash.xxh64_intdigest(b" ".join(words[i : i + width]))) in self.holders}
            if not touched:
                continue
            hit = np.zeros(len(runs) + 1, int)
            hit[np.array(list(touched)) + 1] = 1
            upto = np.cumsum(hit)
            for n in {self.items[i][1] - width + 1 for h in touched.values() for i in self.holders[h] if self.items[i][2] == width}:
                if n > len(runs):
                    n = len(runs)
                starts = np.flatnonzero(upto[n:] - upto[:-n] >= similarity * n)
                # Neighbouring windows together, so that long texts are not hashed as a whole
                for group in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1) if len(starts) else ():
                    first = int(group[0])
                    hashes = self.hashes(words[first : int(group[-1]) + n + width - 1], width)
                    for start, own in zip(group.tolist(), simhashes(np.array(hashes, np.uint64), group - first, n).tolist()):
                        window = Counter(hashes[start - first : start - first + n])
                        for i in self.near(own):
                            item_id, _, item_width, weights = self.items[i]
                            shared = sum((window & weights).values())
                            score = shared / (n + sum(weights.values()) - shared)
                            if item_width == width and score >= similarity and score > best.get(item_id, (0.0,))[0]:
                                best[item_id] = (score, start, n + width - 1)
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, shingle: int = 5, max_bits: int = 24, max_items: int = 100_000) -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words (the best window) for each benchmark item that a document holds.

    Windows as long as an item get a SimHash over their word shingles. Hamming blocks find all items within max_bits,
    and the weighted Jaccard similarity of the shingles decides. At a similarity of 0.8 fingerprints differ in about 10
    of 64 bits, with a deviation of 3. Items shorter than a shingle are one shingle; blank and null items and texts match
    nothing. Items go to every task, so a benchmark of more than max_items is dealt by the hash of item_id into blocks of
    about that size. All documents are searched for one block after another, and each block's finds are written.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = -(-items.count() // max_items)
    if blocks <= 1:
        return _search(docs, items, similarity, shingle, max_bits)
    own = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [keep(_search(docs, items.where(own == b), similarity, shingle, max_bits), "leaks") for b in range(blocks)]
    return reduce(DataFrame.unionAll, found)


def _search(docs: DataFrame, items: DataFrame, similarity: float, shingle: int, max_bits: int) -> DataFrame:
    """The finds of items that fit into every task."""
    index = BenchmarkIndex(sorted((r.item_id, r.text.encode()) for r in items.collect()), shingle, max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, "doc_id", "text"):
            found = [(doc, item, *best) for doc, text in zip(ids.to_pylist(), as_bytes(texts)) for item, best in index.search(text, similarity).items()]
            columns = list(zip(*found)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, similarity double, first_word int, n_words int")
