"""Find out which fingerprints of a corpus recur, without moving texts or long keys.

Documents are dealt into chunks of bounded size. Each chunk asks about the
fingerprints it holds: every distinct one once, as four bytes in an array for
the bucket that it falls into. A bucket sees what all chunks ask and answers
with one bit for each. So a passage that half of all documents share reaches
its bucket once per chunk, not once per document, and no group grows with the
number of copies.

Texts travel to their chunks compressed, all that a batch has for a chunk in
one piece, since Spark's own compression hardly makes short rows smaller.

``chunk_bytes`` is how much text a task holds. Larger chunks ask less often;
on a large cluster 256 MB is a good size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
ANSWERS = "chunk long, topic int, bucket int, bits binary"
ZSTD = pa.Codec("zstd", 3)


@dataclass(frozen=True)
class Chunks:
    """Documents (``chunk``, ``docs``: some of its documents, packed) and the number of buckets that answer them."""

    docs: DataFrame
    buckets: int


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> Chunks:
    """Deal documents into chunks by their id; rows with the same id, or with none, stay together."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(size / chunk_bytes))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    return Chunks(dealt.mapInArrow(_pack, "chunk long, docs binary"), max(min(chunks, 32), chunks // 32))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk that a batch has documents of."""
    for batch in batches:
        chunk = batch.column("chunk").to_numpy()
        by = np.argsort(chunk, kind="stable")
        docs, cuts = batch.select(["doc_id", "text"]).take(pa.array(by)), np.flatnonzero(np.diff(chunk[by], prepend=-1))
        packed = []
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(by)], strict=False):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression=ZSTD)) as out:
                out.write_batch(docs.slice(a, b - a))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(chunk[by][cuts]), pa.array(packed, pa.binary())], ["chunk", "docs"])


def in_order(table: pa.Table) -> pa.Table:
    """A chunk's documents by id, then text, so that every pass over a chunk sees them alike; those without id come last."""
    docs = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in table["docs"])
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def ranks(doc_ids: pa.ChunkedArray) -> np.ndarray:
    """Ids as integers to order documents by; those without id count as the last."""
    return doc_ids.fill_null(2**63 - 1).to_numpy()


def codes(prints: np.ndarray, buckets: int) -> np.ndarray:
    """A fingerprint's bucket in the upper half, what is sent there in the lower half."""
    return (prints & np.uint64(0xFFFFFFFF)) % np.uint64(buckets) << np.uint64(32) | prints >> np.uint64(32)


def bucket_ranges(sorted_codes: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """For each bucket that has codes: its number and where they lie."""
    cuts = np.searchsorted(sorted_codes, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
    return [(b, int(cuts[b]), int(cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts))]


def recurring(chunks: Chunks, prints: Callable[[pa.Table], np.ndarray], *common: int) -> DataFrame:
    """Ask which of the ``prints`` of each chunk another chunk has too (topic 0) and, for each ``common``, which more than so many chunks have (topics from 1 on)."""
    buckets = chunks.buckets

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        own = np.unique(codes(prints(table), buckets))
        ranges = bucket_ranges(own, buckets)
        low = own.astype(np.uint32)
        return pa.table({"chunk": pa.array([key[0].as_py()] * len(ranges), pa.int64()), "bucket": pa.array([b for b, _, _ in ranges], pa.int32()), "prints": pa.array([low[x:y].tobytes() for _, x, y in ranges], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint32) for x in table["prints"].to_pylist()]
        _, which, counts = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(x) for x in asked])[:-1]
        topics = [counts > least for least in (1, *common)]
        return pa.concat_tables(
            pa.table({"chunk": table["chunk"], "topic": pa.array(np.full(len(asked), topic, np.int32)), "bucket": table["bucket"], "bits": pa.array([np.packbits(x).tobytes() for x in np.split(yes[which], ends)], pa.binary())})
            for topic, yes in enumerate(topics)
        )

    asked = chunks.docs.groupBy("chunk").applyInArrow(ask, "chunk long, bucket int, prints binary")
    return asked.groupBy("bucket").applyInArrow(answer, ANSWERS)


def answers_to(sorted_codes: np.ndarray, buckets: int, answers: pa.Table, topic: int = 0) -> np.ndarray:
    """The answer to each distinct code that a chunk asked about."""
    found = {b: bits for t, b, bits in zip(*(answers[k].to_pylist() for k in ("topic", "bucket", "bits")), strict=True) if t == topic}
    out = np.zeros(len(sorted_codes), bool)
    for b, x, y in bucket_ranges(sorted_codes, buckets):
        out[x:y] = np.unpackbits(np.frombuffer(found[b], np.uint8), count=y - x)
    return out


def recur(prints: np.ndarray, buckets: int, answers: pa.Table) -> np.ndarray:
    """For each print of a chunk: whether it occurs again, in this chunk or another."""
    own, which, counts = np.unique(codes(prints, buckets), return_inverse=True, return_counts=True)
    return ((counts > 1) | answers_to(own, buckets, answers))[which]


def planes(values: np.ndarray) -> bytes:
    """Integers with their equal upper bytes side by side, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()
