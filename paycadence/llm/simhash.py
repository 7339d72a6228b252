"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits, each read as a word of the
perfect binary Golay code [23, 12]. Every word lies within 3 bits of exactly one codeword, so of two
words that differ in one bit, the codeword nearest to the one is within 4 bits of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import as_bytes, keep, rows_of
from paycadence.llm.graph import connected

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, of the Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the word shingles of a text, each as often as it occurs; 0 if there is no word."""
    words = text.lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every document. Null and blank texts have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, "doc_id", "text"):
            found = np.array([fingerprint(t, shingle) for t in as_bytes(texts)], np.uint64).view(np.int64)
            yield pa.record_batch([ids.cast(pa.int64()), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: its error patterns of up to 4 bits, lightest first, and how many; and the syndrome of each bit."""
    bits = []
    for i in range(23):
        rest = 1 << i
        for j in range(22, 10, -1):
            if rest >> j & 1:
                rest ^= GENERATOR << (j - 11)
        bits.append(rest)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for at in combinations(range(23), weight):
            syndrome = 0
            for i in at:
                syndrome ^= bits[i]
            patterns[syndrome].append(sum(1 << i for i in at))
    counts = np.array([len(p) for p in patterns])
    table = np.zeros((1 << 11, counts.max()), np.int64)
    for syndrome, found in enumerate(patterns):
        table[syndrome, : len(found)] = found
    return table, counts, np.array(bits)


def fuzzy_keys(prints: np.ndarray) -> tuple[list[tuple], list[tuple]]:
    """Two lists of (rows, keys) such that fingerprints up to 3 bits apart share a key between the lists.

    With 3 differing bits over three segments, either every segment differs in at most one bit, or one
    segment holds two or more of them and the other two hold at most one together. The first case is
    keyed by one codeword of each segment; the second by the bits of one segment and a codeword of
    another, for each ordered pair of segments. One list takes the nearest codeword where the other takes
    all codewords within 4 bits. Twelve neighbouring bits tell the codewords of a cyclic code apart.
    """
    table, counts, bits = golay_tables()
    raw, near, around = [], [], []
    for start, width in SEGMENTS:
        word = (prints.astype(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        syndrome = np.zeros(len(word), np.int64)
        for i in range(width):
            syndrome ^= (word >> i & 1) * bits[i]
        raw.append(word)
        near.append((word ^ table[syndrome, 0]) >> 11)
        around.append((counts[syndrome], (word[:, None] ^ table[syndrome]) >> 11))
    every = np.arange(len(prints))

    def spread(rows: np.ndarray, base: np.ndarray, segment: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """A key for each codeword around the segment, put into base at shift."""
        n, words = around[segment]
        which = np.repeat(np.arange(len(rows)), n[rows])
        nth = np.arange(len(which)) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows])
        return rows[which], base[which] | words[rows[which], nth] << shift

    left = [spread(every, near[1] << 12 | near[2] << 24, 0, 0)]
    right = [spread(*spread(every, near[0], 1, 12), 2, 24)]
    for kind, (i, j) in enumerate(((i, j) for i in range(3) for j in range(3) if i != j), 1):
        base = kind << 40 | raw[i] << 12
        left.append((every, base | near[j]))
        right.append(spread(every, base, j, 0))
    return left, right


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in 1 to max_bits (3 at most) bits.

    The join is on keys that single out a few fingerprints, and Spark splits a key that many share. Both sides are
    shuffled: a fingerprint has dozens of keys, so a table small enough to be broadcast would give rows that are not.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints up to 3 bits apart")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (column,) in rows_of(batches, "fingerprint"):
            values = column.to_numpy(zero_copy_only=False)
            for side, parts in enumerate(fuzzy_keys(values.view(np.uint64))):
                for rows, keys in parts:
                    yield pa.record_batch([pa.array(np.full(len(keys), side, np.int8)), pa.array(keys), pa.array(values[rows])], ["side", "key", "fingerprint"])

    keyed = prints.select("fingerprint").mapInArrow(run, "side byte, key long, fingerprint long")
    a = keyed.where("side = 0").select("key", F.col("fingerprint").alias("a"))
    b = keyed.where("side = 1").select("key", F.col("fingerprint").alias("b"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return a.join(b.hint("merge"), (a["key"] == b["key"]) & near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document with an id.

    Documents are linked if their fingerprints differ in max_bits bits or fewer; component_id is the
    smallest doc_id that links lead to, so a document alone carries its own. Null, blank and repeated
    texts take part like any other; rows without doc_id are left out; a repeated id gives repeated rows.
    Equal fingerprints are gathered first: the work on links grows with distinct fingerprints only.
    """
    marked = keep(fingerprints(docs.where("doc_id is not null"), shingle), "fingerprints")
    classes = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    links = fingerprint_links(classes, max_bits)
    for side in ("a", "b"):
        links = links.join(classes.select(F.col("fingerprint").alias(side), F.col("first").alias(f"{side}_id")).hint("merge"), side)
    groups = connected(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    owners = classes.join(groups.withColumnRenamed("node", "first").hint("merge"), "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(owners.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
