"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary trained on its own records;
every record is a Zstandard frame of its own, so a reader can start at any record.  A payload that
several pages share is stored once, as the response of the page with the largest id; the others are
revisit records that refer to it.

Spark's text writer stores the archives, so they are committed like any other output, on any file
system, and a lost task leaves nothing behind.  The separator it puts after each record is an
empty skippable frame, which readers pass over.  Spark starts a new file after a fixed number of
frames; archives that are full before are filled up with empty ones, so each file is one archive of
bounded size, however much one task writes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import stored

#: An empty skippable frame: its magic number, 0x184D2A50, and the length 0.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Starts the frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Bytes of a dictionary, and of the first records of an archive that it is trained on.
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 8 << 20
#: Frames of an archive, and the bytes of its records that end it before.
ARCHIVE_FRAMES = 4096
ARCHIVE_BYTES = 64 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page, url: str | None, payload: bytes, sha1: str, refers, date: str) -> bytes:
    """One WARC record; ``refers`` is the page whose response holds the payload, or None."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame, if the first records can train one, then a frame per record."""
    import zstandard as zstd

    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    options = {}
    try:
        words = zstd.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 16)), first, k=1024, d=8)
        yield struct.pack("<II", DICTIONARY_MAGIC, len(words.as_bytes())) + words.as_bytes()
        options["dict_data"] = words
    except zstd.ZstdError:  # too few or too short records
        pass
    pack = zstd.ZstdCompressor(level=3, **options).compress
    yield from map(pack, first)
    yield from map(pack, records)


def _bounded(records: Iterator[bytes]) -> Iterator[bytes]:
    """The records of one archive; its dictionary takes a frame too."""
    size = 0
    for n, record in enumerate(records, 2):
        yield record
        size += len(record)
        if n == ARCHIVE_FRAMES or size >= ARCHIVE_BYTES:
            return


def _archives(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of as many archives as the records fill, each with ``ARCHIVE_FRAMES`` frames."""
    for first in records:
        n = 0
        for frame in _compressed(_bounded(chain([first], records))):
            n += 1
            yield frame
        yield from [b""] * (ARCHIVE_FRAMES - n)


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write every row of ``pages`` as one record of the archives in the new folder ``path``.

    A null html is an empty payload, a null url an empty one.  Rows with the largest id of their payload are
    responses, also if they are repeated; a row without an id is a response if no row with its payload has
    an id.  Other columns are ignored whatever their names.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("sha1"))
    # Only payloads that occur again need to find their response.  Their table is written first: its known size
    # lets Spark send it to all tasks if it is small, and the pages then never travel.
    again = (rows.groupBy("sha1").agg(F.max("id").alias("refers"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("sha1", "refers"))
    again = stored(again, "repeated-payloads")
    rows = (rows.join(again, "sha1", "left")
            .withColumn("refers", F.when(~F.col("refers").eqNullSafe(F.col("id")), F.col("refers")))
            .select("id", "url", F.encode("html", "utf-8").alias("html"), "sha1", "refers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*(x.as_py() for x in row), date) for b in batches for row in zip(*b.columns, strict=True))
        held, size = [], 0
        for frame in _archives(records):
            held.append(frame)
            size += len(frame)
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    (rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", ARCHIVE_FRAMES).text(path))


def _frames(data: bytes) -> Iterator[bytes]:
    """Contents of all records of one archive."""
    import zstandard as zstd

    view, at, unpack = memoryview(data), 0, zstd.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                unpack = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(data[at + 8:at + 8 + size]))
            at += 8 + size
            continue
        frame, parts, step = unpack.decompressobj(), [], 16 << 10
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            fed = view[at:at + step]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
            step *= 2
        yield b"".join(parts)


def _parsed(record: bytes) -> tuple:
    """Page, payload length and digest, type, page referred to, url and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        length = int(http.rpartition(b"Content-Length: ")[2])
        return page, length, said, "revisit", fields["WARC-Refers-To"][len("<urn:page:"):-1], fields["WARC-Target-URI"], None
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != said:
        raise ValueError(f"the payload of page {page} does not match its digest")
    return page, len(payload), said, "response", None, fields["WARC-Target-URI"], payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: ``page``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``
    and, with ``payloads``, ``payload`` (null for revisits).  Ids are text, null where the page had none.

    Payloads are held against their digests.
    """
    names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"][:6 + payloads]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()][:6 + payloads]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        columns[0] = [None if p == "None" else p for p in columns[0]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (x.as_py() for b in batches for x in b.column(0)):
            rows, size = [], 0
            for record in _frames(data):
                rows.append(_parsed(record))
                size += len(record)
                if size > 16 << 20:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    schema = "page string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string"
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, schema + ", payload binary" * payloads))
