"""Removing long byte strings that occur more than once, anywhere in a corpus.

Every window of LENGTH bytes has an anchor: the piece of GRAM bytes in it whose hash is smallest. Equal windows have
equal anchors at the same place, so windows only need comparing with those around equal anchors. Neighbouring windows
with one anchor form a segment. Segments whose anchor occurs once are done. The distinct others are brought together
by anchor, aligned, and compared through merged Burrows-Wheeler transforms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import as_bytes, keep, rows_of
from paycadence.llm.shardindex import PAD, merged_index

LENGTH, GRAM = 200, 40
SPREAD = LENGTH - GRAM  # bytes of a window before or after its anchor
BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 1 << 21
TOGETHER = 16_384  # segments compared at a time
CROWDED = 16_384  # distinct segments around one anchor from which windows are counted one by one
SEGMENT = ["anchor", "content", "lead", "n"]


def powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray, salt: int) -> np.ndarray:
    h = (h ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Hashes of any piece of a text, from running sums."""

    def __init__(self, size: int) -> None:
        self.up, self.down = powers(BASE, size + 1), powers(pow(BASE, -1, 1 << 64), size + 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], dtype=np.uint64)])

    def pieces(self, sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[begin]) * self.down[begin]


def segments(data: np.ndarray, ends: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Segments of texts that lie one after another in data: first window, number of windows, bytes before the
    anchor, hash of the anchor and hash of the segment."""
    sums = hasher.sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * hasher.down[: len(at)], 1)
    # The place in the low bits makes the first of equal hashes the smallest
    low = np.uint64((1 << 22) - 1)
    keyed = np.full(-(-len(at) // (SPREAD + 1)) * (SPREAD + 1), ~np.uint64(0))
    keyed[: len(at)] = grams & ~low | at.astype(np.uint64)
    blocks = keyed.reshape(-1, SPREAD + 1)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - LENGTH + 1
    anchor = (np.minimum(after[:n], before[SPREAD : SPREAD + n]) & low).astype(np.int64)
    # Windows that reach into the next text are none
    inside = np.ones(n + LENGTH, bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - LENGTH + 1) : end] = False
    inside = inside[:n]
    new = np.ones(n + 1, bool)
    new[1:n] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(new)
    first, count = cuts[:-1], np.diff(cuts)
    # Two texts' windows never touch, as those between them are none
    real = inside[first]
    first, count = first[real], count[real]
    place = anchor[first]
    return first, count, place - first, grams[place], mixed(hasher.pieces(sums, first, first + count + LENGTH - 1), 2)


def find_segments(docs: DataFrame) -> DataFrame:
    """doc_id, at (first window), and what tells a segment: anchor, content (hashes), lead (bytes before the anchor), n (windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(CHUNK + LENGTH)
        names = ["doc_id", "at", *SEGMENT]

        def emit(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
            ends = np.cumsum([len(p[2]) for p in parts])
            first, n, lead, anchor, content = segments(data, ends, hasher)
            owner = np.searchsorted(ends, first, side="right")
            begins = np.concatenate([[0], ends[:-1]]) - np.array([p[1] for p in parts])
            columns = [np.array([p[0] for p in parts])[owner], first - begins[owner], anchor.view(np.int64), content.view(np.int64), lead.astype(np.int16), n.astype(np.int16)]
            return pa.record_batch([pa.array(c) for c in columns], names)

        for ids, texts in rows_of(batches, "doc_id", "text"):
            parts, size = [], 0
            for doc, text in zip(ids.to_pylist(), as_bytes(texts)):
                for i in range(0, max(0, len(text) - LENGTH + 1), CHUNK // 2):
                    part = text[i : i + CHUNK // 2 + LENGTH - 1]
                    if size + len(part) > CHUNK:
                        yield emit(parts)
                        parts, size = [], 0
                    parts.append((doc, i, part))
                    size += len(part)
            if parts:
                yield emit(parts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at long, anchor long, content long, lead short, n short")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over distinct segments sorted by anchor: which of their windows (bits) occur again."""
    names = [*SEGMENT, "times", "bytes"]
    waiting: list[tuple] = []

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        strings = np.full((len(rows), SPREAD + LENGTH), PAD, np.uint8)
        for row, (_, _, lead, _, _, text) in enumerate(rows):
            strings[row, SPREAD - lead : SPREAD - lead + len(text)] = np.frombuffer(text, np.uint8)
        found = merged_index(strings).repeated(LENGTH, np.array([r[4] for r in rows]))
        out = []
        for row, (anchor, content, lead, n, _, _) in enumerate(rows):
            hits = found[row, SPREAD - lead : SPREAD - lead + n]
            if hits.any():
                out.append((anchor, content, lead, n, np.packbits(hits).tobytes()))
        types = (pa.int64(), pa.int64(), pa.int16(), pa.int16(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], [*SEGMENT, "hits"])

    for columns in rows_of(batches, *names):
        waiting += zip(*(c.to_pylist() for c in columns))
        if len(waiting) > TOGETHER:
            last = waiting[-1][0]
            cut = next((i for i in range(len(waiting) - 1, 0, -1) if waiting[i - 1][0] != last), 0)
            if cut:
                yield compare(waiting[:cut])
                waiting = waiting[cut:]
    if waiting:
        yield compare(waiting)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id and spans (array of at and hits): the windows of a document, as bits from at on, that start anywhere else too."""
    every = find_segments(docs)
    often = every.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1").select("anchor")
    shared = keep(every.join(often, "anchor"), "segments")
    distinct = shared.groupBy(*SEGMENT).agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "at")).alias("place"))
    crowds = distinct.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    placed = distinct.join(crowds, "anchor").select(*SEGMENT, "times", "crowded", F.col("place.doc_id").alias("_doc"), F.col("place.at").alias("at"))
    wanted = placed.groupBy("_doc").agg(F.collect_list(F.struct(*SEGMENT, "times", "crowded", "at")).alias("parts"))
    source = docs.join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc")).select("text", "parts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, parts in rows_of(batches, "text", "parts"):
            for text, own in zip(as_bytes(texts), parts.to_pylist()):
                rows = [(*(p[c] for c in (*SEGMENT, "times", "crowded")), text[p["at"] : p["at"] + p["n"] + LENGTH - 1]) for p in own]
                types = (pa.int64(), pa.int64(), pa.int16(), pa.int16(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*SEGMENT, "times", "crowded", "bytes"])

    texts = keep(source.mapInArrow(cut, "anchor long, content long, lead short, n short, times long, crowded boolean, bytes binary"), "segment-texts")
    sorted_ = texts.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    hits = sorted_.mapInArrow(_compare, "anchor long, content long, lead short, n short, hits binary")
    hits = hits.unionByName(_count_windows(texts.where("crowded")))
    return shared.join(hits, SEGMENT).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "hits")).alias("spans"))


def _count_windows(texts: DataFrame) -> DataFrame:
    """The same for anchors with so many distinct segments that no task should hold them: their windows are counted."""
    windows = texts.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    windows = windows.select(*SEGMENT, "times", "i", F.sha2(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)), 256).alias("window"))
    often = windows.groupBy("window").agg(F.sum("times").alias("seen")).where("seen > 1").select("window")
    found = windows.join(often, "window").groupBy(*SEGMENT).agg(F.collect_set("i").alias("starts"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *segment, starts in rows_of(batches, *SEGMENT, "starts"):
            hits = [np.packbits(np.isin(np.arange(n), own)).tobytes() for n, own in zip(segment[3].to_pylist(), starts.to_pylist())]
            yield pa.record_batch([*segment, pa.array(hits, pa.binary())], [*SEGMENT, "hits"])

    return found.mapInArrow(pack, "anchor long, content long, lead short, n short, hits binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) for each document with an id.

    Each byte goes that lies in a string of 200 bytes which also starts elsewhere, in the same document or another;
    overlaps count, and all strings are judged on the input. kept may begin or end inside a character. Null texts are
    empty. A document repeated with its id counts as two, and both lose their text.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    spans = repeated_windows(docs).withColumnRenamed("doc_id", "_doc")
    joined = docs.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, spans in rows_of(batches, "doc_id", "text", "spans"):
            out = []
            for text, own in zip(as_bytes(texts), spans.to_pylist()):
                kept, runs = text, 0
                if own:
                    change = np.zeros(len(text) + 1, np.int32)
                    for part in own:
                        starts = part["at"] + np.flatnonzero(np.unpackbits(np.frombuffer(part["hits"], np.uint8), count=part["n"]))
                        change[starts] += 1
                        change[starts + LENGTH] -= 1
                    gone = np.cumsum(change)[:-1] > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), len(text) - len(kept), runs, kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([ids.cast(pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*out), types))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
