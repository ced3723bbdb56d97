"""Web archives in seekable Zstandard bundles.

A bundle is one file.  It groups WARC records into independent Zstandard frames
and ends with two skippable frames: an index from record identifiers to a frame
and the offset in it, and the seek table of the Zstandard seekable format.  Any
Zstandard tool can decompress the file; this module can also take out single
records by decompressing only their frames.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import utf8

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20
#: Magic numbers of the seekable format: skippable frame, its first number for own use, and footer.
SEEK_TABLE_MAGIC, INDEX_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
#: The footer's last three bytes are one UTF-8 character.  Spark's text writer adds it
#: as the line end, so that it can write a bundle, its only line, byte for byte.
BUNDLE_END = struct.pack("<I", FOOTER_MAGIC)[1:].decode()
NO_ID = 1 << 64
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)


def record_id(page_id: int | None) -> str:
    """The WARC identifier of a page: a URN whose digits hold the number."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id % NO_ID)}>"


def page_of(identifier: str | None) -> int | None:
    """The page number in a WARC identifier."""
    if identifier is None or (n := uuid.UUID(identifier[10:-1]).int) == NO_ID:
        return None
    return n - NO_ID if n >> 63 else n


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["is_revisit"]
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe="".join(map(chr, range(33, 127))))
    if revisit:
        fields["WARC-Refers-To"] = record_id(page["refers_to"])
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Bundle:
    """A bundle in the making."""

    def __init__(self):
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[str] = []
        self.open, self.bytes = bytearray(), 0

    def add(self, identifier: str, record: bytes) -> None:
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self.end_frame()
        self.index.append(f"{len(self.frames)} {len(self.open)} {identifier}\n")
        self.open += record

    def end_frame(self) -> None:
        frame = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.frames.append(frame)
        self.sizes.append((len(frame), len(self.open)))
        self.open, self.bytes = bytearray(), self.bytes + len(frame)

    def finish(self) -> bytes:
        """The whole file except for ``BUNDLE_END``."""
        if self.open:
            self.end_frame()
        index = zstandard.ZstdCompressor().compress("".join(self.index).encode())
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, FOOTER_MAGIC)
        return b"".join([
            *self.frames,
            struct.pack("<II", INDEX_MAGIC, len(index)), index,
            struct.pack("<II", SEEK_TABLE_MAGIC, len(table)), table,
        ])[:-3]


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The pages whose payload a page with a larger number also has, and that page."""
    same = pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    return (
        pages.select("page_id", "sha1").join(same, "sha1").where("page_id < refers_to")
        .select("page_id", "sha1", "refers_to").distinct()
    )


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html`` to bundles in ``folder``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes the one
    with the largest ``page_id`` is stored as response, the others as revisits of it.
    A NULL ``html`` is an empty payload, a NULL ``url`` gives a record without target
    URI, and a page with a NULL ``page_id`` is always a response.  Each repeated row
    gets a record.  Other columns are ignored.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = utf8(F.col("html"))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Building the hash table from the revisits spares the pages a sort.
    revisits = _revisits(rows, least_revisit_bytes).hint("shuffle_hash")
    marked = rows.join(revisits, ["page_id", "sha1"], "left").select(
        "page_id", "url", "payload", "sha1", "refers_to",
        F.col("refers_to").isNotNull().alias("is_revisit"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = _Bundle()
        for batch in batches:
            for i in range(batch.num_rows):
                page = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                bundle.add(record_id(page["page_id"]), _record(page, date))
                if bundle.bytes >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()])], names=["bundle"])
                    bundle = _Bundle()
        if bundle.index:
            yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()])], names=["bundle"])

    marked.mapInArrow(pack, "bundle binary").select(F.col("bundle").cast("string")).write.option(
        "lineSep", BUNDLE_END
    ).option("maxRecordsPerFile", 1).text(folder)


def _layout(content: bytes) -> tuple[list[tuple[int, int]], list[tuple[int, int, str]]]:
    """(start, length) of every frame, and (frame, offset, identifier) of every record."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != FOOTER_MAGIC:
        raise ValueError("not a seekable Zstandard bundle")
    table = len(content) - 9 - 8 * count
    frames, start = [], 0
    for size, _ in struct.iter_unpack("<II", content[table:-9]):
        frames.append((start, size))
        start += size
    index = zstandard.ZstdDecompressor().decompress(content[start + 8 : table - 8])
    found = (line.split(" ", 2) for line in index.decode().splitlines())
    return frames, [(int(f), int(o), i) for f, o, i in found]


def _parsed(frame: bytes, offset: int) -> tuple:
    """One record's row; a response's payload must match its digest."""
    end = frame.index(b"\r\n\r\n", offset)
    head = dict(x.split(": ", 1) for x in frame[offset:end].decode().split("\r\n")[1:])
    block = frame[end + 4 : end + 4 + int(head["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
    if kind == "response" and (
        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    return (
        page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), kind,
        page_of(head.get("WARC-Refers-To")), digest, size, payload if kind == "response" else None,
    )


def read_archives(
    spark: SparkSession, folder: str, page_ids: list[int] | None = None, payloads: bool = True
) -> DataFrame:
    """Read the records of all bundles in ``folder``, or only those of some pages.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to`` (the
    page that a revisit repeats), ``payload_digest`` (upper-case base32 SHA-1),
    ``payload_bytes`` and ``payload``, which is NULL for revisits and without ``payloads``.
    Digest and length of a revisit are those of the payload that it repeats.  With
    ``page_ids`` only frames that hold such a record are decompressed.
    """
    wanted = None if page_ids is None else {record_id(p) for p in page_ids}
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0):
                content = cell.as_py()
                frames, index = _layout(content)
                by_frame: dict[int, list[int]] = {}
                for frame, offset, identifier in index:
                    if wanted is None or identifier in wanted:
                        by_frame.setdefault(frame, []).append(offset)
                for frame, offsets in by_frame.items():
                    start, size = frames[frame]
                    raw = zstandard.ZstdDecompressor().decompress(content[start : start + size])
                    rows = [_parsed(raw, offset) for offset in offsets]
                    columns = [list(x) for x in zip(*rows, strict=True)]
                    if not payloads:
                        columns[-1] = [None] * len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                    )

    bundles = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return bundles.where("length > 0").select("content").mapInArrow(unpack, RECORDS)
