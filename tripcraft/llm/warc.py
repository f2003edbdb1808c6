"""Web archives: a writer, and a sequential reader that checks what it reads.

Each record is a gzip member of its own, so that a reader can start at any
record. The reader inflates a file piece by piece, takes as many bytes as
the record's Content-Length says, and compares digests before it hands the
record on. Pages with equal content are stored once; the others become
revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.shared_files import read_blocks, write_new
from tripcraft.session import fresh_path, materialized

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_SHARED_BYTES = 1000
END = b"\r\n\r\n"


class DamagedRecord(ValueError):
    """A record that is cut short, badly framed, or doesn't match its digest."""


@dataclass
class Record:
    """One record: its named fields in lower case, and its block."""

    fields: dict[str, str]
    block: bytes

    @property
    def http_fields(self) -> dict[str, str]:
        return _fields(self.block.partition(END)[0])

    @property
    def payload(self) -> bytes:
        return self.block.partition(END)[2]


def record_id(page_id: int | None) -> str:
    """A UUID (version 8) that holds the page id, so that references lead back to pages. Pages without id get one that stands for none."""
    n = 0 if page_id is None else page_id % 2**64
    value = (8 << 76) | ((page_id is None) << 75) | ((n >> 62) << 64) | (2 << 62) | (n & (2**62 - 1))
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def page_of(record: str) -> int | None:
    """The page id that ``record_id`` put into a record's id."""
    value = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    if value >> 75 & 1:
        return None
    n = (value >> 64 & 3) << 62 | value & (2**62 - 1)
    return n - 2**64 if n >= 2**63 else n


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _member(fields: dict[str, str], block: bytes, level: int) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + END) + packer.flush()


def response(page_id: int | None, url: str | None, payload: bytes, date: str, original: int | None = None, level: int = 3) -> bytes:
    """The gzip member of one page: a response, or with ``original`` a revisit of that page's response."""
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date, "WARC-Payload-Digest": _digest(payload)}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if original is not None:
        fields |= {"WARC-Refers-To": record_id(original), "WARC-Profile": SAME_PAYLOAD}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    if original is None:
        block += payload
    return _member(fields | {"WARC-Block-Digest": _digest(block), "Content-Type": "application/http;msgtype=response"}, block, level)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _framed(data: bytes) -> Record:
    """The record in an inflated member, cut by its content length and checked against its digests."""
    head, found, rest = data.partition(END)
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not found or not head.startswith(b"WARC/") or not length.isdecimal() or len(rest) != int(length) + len(END) or not rest.endswith(END):
        raise DamagedRecord(f"badly framed record: {head[:200]!r}")
    record = Record(fields, rest[: int(length)])
    for name, part in (("warc-block-digest", record.block), ("warc-payload-digest", record.payload)):
        if name in fields and fields[name] != _digest(part) and not (name == "warc-payload-digest" and fields.get("warc-type") == "revisit"):
            raise DamagedRecord(f"digest of {fields.get('warc-record-id')} doesn't match")
    return record


def read_records(blocks: Iterable[bytes]) -> Iterator[Record]:
    """The records of an archive in order, holding one record at a time."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    begun = False
    for block in blocks:
        while block:
            begun = True
            try:
                parts.append(unpacker.decompress(block))
            except zlib.error as e:
                raise DamagedRecord(str(e)) from e
            block = unpacker.unused_data
            if unpacker.eof:
                yield _framed(b"".join(parts))
                unpacker, parts, begun = zlib.decompressobj(wbits=31), [], False
    if begun:
        raise DamagedRecord("the archive ends within a record")


def with_originals(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Pages with ``original``: the largest page id of equal content, where another row has it; null for content that is stored.

    Only content of ``least_bytes`` or more is shared. Rows that repeat the
    largest id are all stored, and so are groups in which no row has an id.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)))
    groups = sized.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return sized.join(groups, "digest", "left").select("page_id", "url", "html", F.when(F.col("page_id").eqNullSafe(F.col("largest")), None).otherwise(F.col("largest")).alias("original"))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``, ``original``) to archives in ``folder``, one per task; returns the file names."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x for batch in batches for x in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "html", "original")), strict=True))
        if (first := next(rows, None)) is None:
            return
        members = (response(page, url, (html or "").encode(), date, original) for part in ([first], rows) for page, url, html, original in part)
        yield pa.RecordBatch.from_pydict({"name": [write_new(folder, ".warc.gz", members)]})

    return pages.mapInArrow(run, "name string")


def read_archives(names: DataFrame, folder: str) -> DataFrame:
    """Every record of the named archives: page, payload size and digest (both of the full payload), type, and the page it refers to."""
    schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()})

    def described(record: Record) -> dict:
        f = record.fields
        return {
            "page_id": page_of(f["warc-record-id"]),
            "payload_bytes": int(record.http_fields["content-length"]),
            "payload_digest": base64.b32decode(f["warc-payload-digest"].removeprefix("sha1:")).hex(),
            "record_type": f["warc-type"],
            "refers_to": page_of(f["warc-refers-to"]) if "warc-refers-to" in f else None,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column("name").to_pylist()):
            rows = []
            for record in read_records(read_blocks(folder, name)):
                rows.append(described(record))
                if len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    return names.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then read the archives back: one row per page."""
    folder = fresh_path(spark, "archives")
    return read_archives(materialized(write_archives(with_originals(spark.read.parquet(f"{tables}/pages.parquet")), folder)), folder)
