"""Removal of word sequences that occurred earlier in the corpus.

Every run of ``WINDOW`` words that stands earlier somewhere else is removed.
Hashing all such runs would send as much data as the corpus has words. Instead
words are hashed only at the places of a difference cover: of the places
modulo 7, the set {0, 1, 3} has a pair for every difference, so however two
equal runs lie, there is an offset under 7 at which both have a hashed place.
14 words from there still lie within the 20 of the run. A run can only recur
if such an anchor does, and most text ends here. Around recurring anchors,
matches are extended to whole runs, and those are compared by a longer digest:
the first one in order of documents stays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import recurrence as rec
from tripcraft.llm import texts

WINDOW = 20
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


class _Chunk:
    """Words of a chunk's documents in order, as hashes."""

    def __init__(self, table: pa.Table):
        self.table = rec.in_order(table)
        self.data, self.offsets = texts.text_bytes(self.table["text"])
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for a, b in texts.slices(self.offsets):
            part = self.data[self.offsets[a] : self.offsets[b]]
            words = texts.find_words(part, self.offsets[a : b + 1] - self.offsets[a])
            hashes.append(texts.span_hashes(part, words.starts, words.ends))
            counts.append(np.diff(words.first))
        self.words, self.first = np.concatenate(hashes), np.cumsum(np.concatenate(counts))
        self.place = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.whole = texts.window_starts(self.first, WINDOW)  # a whole run starts here

    def anchors(self) -> np.ndarray:
        """Places of the difference cover from which an anchor's words lie in one document that has a whole run."""
        long_enough = np.repeat(np.diff(self.first) >= WINDOW, np.diff(self.first))
        return np.flatnonzero(np.isin(self.place % PERIOD, COVER) & long_enough & texts.window_starts(self.first, ANCHOR))

    def anchor_prints(self) -> np.ndarray:
        at = self.anchors()
        return texts.window_hashes(self.words, ANCHOR)[at] if len(at) else np.zeros(0, np.uint64)

    def candidates(self, buckets: int, answers: pa.Table) -> np.ndarray:
        """Starts of whole runs around recurring anchors."""
        at = self.anchors()
        if not len(at):
            return at
        at = at[rec.recur(self.anchor_prints(), buckets, answers)]
        near = np.zeros(len(self.words), bool)
        for back in range(PERIOD):
            near[(at - back)[self.place[at] >= back]] = True
        return np.flatnonzero(near & self.whole)

    def distinct_runs(self, buckets: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Candidate starts; the first start of each distinct run, in order of its code; and the run's code and second digest."""
        starts = self.candidates(buckets, answers)
        if not len(starts):
            return starts, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        code = rec.codes(texts.window_hashes(self.words, WINDOW, 3)[starts], buckets)
        more = texts.window_hashes(self.words, WINDOW, 5)[starts]
        order = np.lexsort((starts, more, code))
        new = np.concatenate([[True], (np.diff(code[order]) != 0) | (np.diff(more[order]) != 0)])
        first = order[new]
        return starts, starts[first], code[first], more[first]


def _earlier(chunks: rec.Chunks, answers: DataFrame) -> DataFrame:
    """For each distinct candidate run of a chunk: whether an earlier document of another chunk has it."""
    buckets = chunks.buckets

    def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"chunk": pa.array([], pa.int64()), "bucket": pa.array([], pa.int32()), **{k: pa.array([], pa.binary()) for k in ("low", "more", "doc")}})
        chunk = _Chunk(table)
        _, first, code, more = chunk.distinct_runs(buckets, answers)
        doc = rec.ranks(chunk.table["doc_id"])[np.searchsorted(chunk.first, first, side="right") - 1]
        ranges = rec.bucket_ranges(code, buckets)
        return pa.table(
            {
                "chunk": pa.array([key[0].as_py()] * len(ranges), pa.int64()),
                "bucket": pa.array([b for b, _, _ in ranges], pa.int32()),
                "low": pa.array([code[x:y].astype(np.uint32).tobytes() for _, x, y in ranges], pa.binary()),
                "more": pa.array([more[x:y].tobytes() for _, x, y in ranges], pa.binary()),
                "doc": pa.array([rec.planes(doc[x:y]) for _, x, y in ranges], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        low = [np.frombuffer(x, np.uint32) for x in table["low"].to_pylist()]
        sizes, low = [len(x) for x in low], np.concatenate(low)
        more = np.concatenate([np.frombuffer(x, np.uint64) for x in table["more"].to_pylist()])
        doc = np.concatenate([rec.from_planes(x) for x in table["doc"].to_pylist()])
        order = np.lexsort((doc, more, low))
        new = np.concatenate([[True], (np.diff(low[order]) != 0) | (np.diff(more[order]) != 0)])
        later = np.zeros(len(low), bool)
        later[order] = ~new
        bits = [np.packbits(x).tobytes() for x in np.split(later, np.cumsum(sizes)[:-1])]
        return pa.table({"chunk": table["chunk"], "topic": pa.array(np.ones(len(bits), np.int32)), "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})

    asked = chunks.docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(ask, "chunk long, bucket int, low binary, more binary, doc binary")
    return asked.groupBy("bucket").applyInArrow(answer, rec.ANSWERS)


def remove_repeated_words(docs: DataFrame, chunk_bytes: int = rec.CHUNK_BYTES) -> DataFrame:
    """Remove every word inside a run of ``WINDOW`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one; runs are judged on the texts as given. Returns for each row ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single
    spaces. A null text has no words. Rows with equal ids count as consecutive
    documents in the order of their texts, and rows without id as the last ones.
    """
    chunks = rec.chunked(docs, chunk_bytes)
    buckets = chunks.buckets
    anchors = rec.recurring(chunks, lambda table: _Chunk(table).anchor_prints())
    answers = anchors.union(_earlier(chunks, anchors))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        starts, first, code, more = chunk.distinct_runs(buckets, answers)
        again = np.zeros(len(chunk.words), bool)
        again[starts] = True
        if len(first):
            again[first] = rec.answers_to(code, buckets, answers, topic=1)
        gone = texts.covered(np.flatnonzero(again), WINDOW, len(again))
        removed = np.concatenate([[0], np.cumsum(gone)])[chunk.first]
        kept = []
        for i in range(len(chunk.table)):
            words = chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes().split()
            if removed[i + 1] > removed[i]:
                words = compress(words, (~gone[chunk.first[i] : chunk.first[i + 1]]).tolist())
            kept.append(b" ".join(words))
        return pa.table({"doc_id": chunk.table["doc_id"], "n_words": np.diff(chunk.first), "n_removed": np.diff(removed), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return chunks.docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    found = remove_repeated_words(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
