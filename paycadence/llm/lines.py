"""Repeated lines across documents: keep each in the first document that holds it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import BLANKS, as_bytes, keep, rows_of


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line with a key of min_chars code points or more: 128-bit hash, document, position, lines in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, "doc_id", "text"):
            keys, owners, at, total = [], [], [], []
            for doc, text in zip(ids.to_pylist(), as_bytes(texts)):
                lines = text.split(b"\n")
                for i, line in enumerate(lines):
                    key = line.strip(BLANKS)
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        keys.append(xxhash.xxh3_128_digest(key.lower()))
                        owners.append(doc)
                        at.append(i)
                        total.append(len(lines))
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(owners, pa.int64()), pa.array(at, pa.int32()), pa.array(total, pa.int32())], ["key", "doc_id", "line", "n_lines"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "key binary, doc_id long, line int, n_lines int")


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by key, document and line: the lines that don't lie in their key's first document.

    A range may begin or end amid a key. So the rows of its first key are all passed on with that key, to be
    judged when the key's first document is known, and two rows without a line say which document comes
    first here for the range's first and last key.
    """
    head = last = None
    first = 0
    names = ["key", "doc_id", "line", "n_lines"]
    for keys, docs, lines, totals in rows_of(batches, *names):
        values, owners = keys.to_pylist(), docs.to_numpy()
        new = np.array([a != b for a, b in zip(values, [last, *values[:-1]])])
        starts = np.flatnonzero(new)
        group = np.cumsum(new)
        firsts = np.concatenate([[first], owners[starts]])[group]
        if head is None:
            head = values[0]
            yield pa.record_batch([pa.array([head], pa.binary()), pa.array([owners[0]]), pa.array([-1], pa.int32()), pa.array([0], pa.int32())], names)
        open_ = np.array([v == head for v in values])
        out = open_ | (owners != firsts)
        shown = pa.array([v if o else None for v, o in zip(values, open_)], pa.binary())
        yield pa.record_batch([shown, docs, lines, totals], names).filter(pa.array(out))
        last, first = values[-1], int(firsts[-1])
    if head is not None:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([first]), pa.array([-1], pa.int32()), pa.array([0], pa.int32())], names)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines of each document stay: doc_id, n_lines, n_dropped and keep (one bit a line, first line
    in the highest bit, zlib-compressed), for the documents that lose any.

    A line's key is the line without blanks at its ends, A-Z lower-cased. A key of min_chars code points or
    more stays only in the smallest doc_id that holds it; shorter lines always stay. Hashes are range-partitioned
    together with document and position, so a line that a third of all documents hold spreads over many ranges.
    Null and empty texts are one empty line. Rows without doc_id take no part; rows with equal doc_id count as
    copies of one document.
    """
    sorted_ = line_keys(docs, min_chars).repartitionByRange("key", "doc_id", "line").sortWithinPartitions("key", "doc_id", "line")
    found = keep(sorted_.mapInArrow(_later_lines, "key binary, doc_id long, line int, n_lines int"), "later-lines")
    # Two rows for each range at most, whatever the input
    ends = found.where("line < 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    dropped = found.where("line >= 0").join(F.broadcast(ends), "key", "left").where("first is null or doc_id > first")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, totals, lines in rows_of(batches, "doc_id", "n_lines", "lines"):
            maps = []
            for n, gone in zip(totals.to_pylist(), lines.to_pylist()):
                bits = np.ones(n, bool)
                bits[gone] = False
                maps.append(zlib.compress(np.packbits(bits).tobytes(), 1))
            yield pa.record_batch([ids, totals, pa.array([len(x) for x in lines.to_pylist()], pa.int32()), pa.array(maps, pa.binary())], ["doc_id", "n_lines", "n_dropped", "keep"])

    by_doc = dropped.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("lines"))
    return by_doc.mapInArrow(pack, "doc_id long, n_lines int, n_dropped int, keep binary")


def kept_lines(text: bytes, bitmap: bytes | None) -> bytes:
    """The text's lines whose bit is set; all of them without a bitmap."""
    if bitmap is None:
        return text
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
    return b"\n".join(line for line, bit in zip(lines, bits) if bit)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """docs with text cut down to the lines that stay, plus n_lines (before) and n_dropped. Null texts stay null.

    Columns of docs with those two names are replaced.
    """
    maps = keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("_doc"), F.col("n_dropped").cast("long").alias("_dropped"), "keep")
    joined = docs.drop("n_lines", "n_dropped", "keep").join(maps.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "keep")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, maps = batch.column("text"), batch.column("keep").to_pylist()
            lines = [t.count(b"\n") + 1 for t in as_bytes(texts)]
            kept = pa.array([kept_lines(t, m) for t, m in zip(as_bytes(texts), maps)], pa.binary()).cast(pa.string())
            kept = pa.compute.if_else(texts.is_valid(), kept.cast(texts.type), pa.scalar(None, texts.type))
            columns = [kept if n == "text" else batch.column(n) for n in names]
            yield pa.record_batch([*columns, pa.array(lines, pa.int64()), batch.column("_dropped").fill_null(0)], [*names, "n_lines", "n_dropped"])

    schema = docs.select(*names).schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(run, schema)
