"""Web pages in WARC archives: an index of every record, and reads of selected records by byte range."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import as_bytes, keep, rows_of
from paycadence.session import run_dir

INDEX = "page_id long, url string, digest string, record_type string, refers_to long, file string, offset long, length long"
GAP, MOST = 64 << 10, 8 << 20  # bytes between records that are read along, and in one read


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A gzip member with one response record, or a revisit of the record of page first, which has no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """Header fields, length of the full payload, and the payload (None for a revisit) of one record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    return fields, length, payload if fields["WARC-Type"] == "response" else None


def write_archives(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) and return the stored index of all records.

    Of equal payloads of min_bytes or more, the smallest page_id is written as response and the others as revisits.
    Null html is an empty payload; rows without page_id are left out. Each task writes one archive into a new folder
    beneath the shared one, under a name of its own: the index names only archives of tasks that ended well.
    """
    spark = pages.sparkSession
    folder, date = run_dir(spark, "warc"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sums = own.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1(F.col("html").cast("binary")).alias("sum"))
    firsts = sums.groupBy("sum").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # By page, so that a payload which many pages share doesn't bring them together
    revisits = sums.join(firsts, "sum").where("page_id != first").select(F.col("page_id").alias("_page"), "first").distinct()
    rows = own.join(revisits.hint("shuffle_hash"), F.col("page_id") == F.col("_page"), "left").drop("_page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for ids, urls, htmls, firsts in rows_of(batches, "page_id", "url", "html", "first"):
            if out is None:
                store, path = fs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "", 1))
                store.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                out, offset = store.open_output_stream(f"{path}/{name}", compression=None), 0
            index = []
            for page, url, payload, first in zip(ids.to_pylist(), urls.to_pylist(), as_bytes(htmls), firsts.to_pylist()):
                digest = payload_digest(payload)
                data = record(page, url, payload, digest, first, date)
                out.write(data)
                index.append((page, url, digest, "response" if first is None else "revisit", first, f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            names = [part.split()[0] for part in INDEX.split(", ")]
            types = [{"long": pa.int64(), "string": pa.string()}[part.split()[1]] for part in INDEX.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*index), types)], names)
        if out is not None:
            out.close()

    return keep(rows.mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of index rows (any selection): page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Rows are sorted by archive and offset, and neighbouring records are read at once. The length and digest of a revisit
    are those of the full payload, which itself stays null. A payload that doesn't fit its digest raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files, offsets, lengths, urls in rows_of(batches, "file", "offset", "length", "url"):
            spans: list[list] = []  # archive, begin, end, rows
            places = list(zip(files.to_pylist(), offsets.to_pylist(), lengths.to_pylist()))
            for row, (file, offset, length) in enumerate(places):
                last = spans[-1] if spans else None
                if last and last[0] == file and 0 <= offset - last[2] <= GAP and offset + length - last[1] <= MOST:
                    last[2] = offset + length
                    last[3].append(row)
                else:
                    spans.append([file, offset, offset + length, [row]])
            for file, begin, end, rows in spans:
                store, path = fs.FileSystem.from_uri(file if "://" in file else file.replace("file:", "", 1))
                with store.open_input_file(path) as archive:
                    data = archive.read_at(end - begin, begin)
                out = []
                for row in rows:
                    at = places[row][1] - begin
                    fields, size, payload = parse(data[at : at + places[row][2]])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if payload is not None and (payload_digest(payload), len(payload)) != (digest, size):
                        raise ValueError(f"damaged record at {places[row][1]} of {file}")
                    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
                    out.append((number("WARC-Record-ID"), urls[row].as_py(), fields["WARC-Type"], number("WARC-Refers-To"), size, digest, payload))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    ranged = index.select("file", "offset", "length", "url").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ranged.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
