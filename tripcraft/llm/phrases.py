"""Phrases whose words stand together more often than chance, mined by sampling (Toivonen's algorithm).

A phrase can only be frequent if the phrases inside it are. So a sample of the
texts first proposes phrases that may be frequent, with a lower limit than the
real one. One pass over all documents then counts them, and with them their
negative border: every phrase whose first and last words but one are proposed
phrases, though it is none itself. If nothing in the border turns out frequent,
all frequent phrases are known. Otherwise a further pass counts the phrases
around those found, of all lengths at once. That closes the search: a frequent
phrase that the first pass did not count holds one that it found in the border.

Most of what these passes count is not frequent, so they count by slot: a slot is the first 32 bits of a phrase's print,
and its count can't be below that of any phrase in it. A last pass then counts the phrases of the slots that reached the
limit one by one, with their words. Proposed phrases travel to the tasks as a bitmap of fixed size (``SLOTS``), however
many there are. Phrases that share a slot or a bit cost a little counting and change no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm import texts
from tripcraft.session import materialized

LONGEST = 5
LEAST = 100
SAMPLE = 4  # one piece of text in so many is in the sample
SLOTS = 24  # the bitmap has 2 ** SLOTS bits: 2 MB
RANK_PARTS = 64
SLICE_BYTES = 1 << 20
HELD_ROWS = 300_000
HELD_SLOTS = 2_000_000
PART_BITS = 22  # slots are counted in parts of 2 ** PART_BITS, one at a time

#: Characters that end a piece of text; no phrase reaches across them.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SPACE = BREAK.copy()
_SPACE[[0x09, 0x20]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: The phrases in one part of the slots: the slots met, and how often each.
SLOT_COUNTS = pa.schema([("part", pa.int32()), ("slots", pa.binary()), ("times", pa.binary())])


def _has(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which prints have their bit set."""
    slot = prints >> np.uint64(64 - SLOTS)
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0


def _bits(counted: DataFrame) -> np.ndarray:
    """A bitmap of the phrases in ``counted``."""
    slot = F.shiftrightunsigned("print", 64 - SLOTS) + 1
    rows = counted.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(1 << SLOTS - 3, np.uint8)
    for bucket, part in rows.collect():  # at most 2 ** (SLOTS - 15) rows of 4 KB
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
    return bits


@dataclass
class _Windows:
    """Phrases of one length: the words that they begin at, their prints, and which are proposed or hold a shorter found one."""

    at: np.ndarray
    prints: np.ndarray
    proposed: np.ndarray
    around: np.ndarray


class _Pieces:
    """The words of some texts, in lower case, with one space behind each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        words = texts.find_words(data, offsets, _SPACE)
        self.of = words.text_of_word()
        self.hashes = texts.span_hashes(data, words.starts, words.ends, lower=True)
        self.seeds = seeds[self.of]
        lengths = words.ends - words.starts
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.ends = self.starts + lengths
        self.letters = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
        solid = np.flatnonzero(~_SPACE[data])
        self.letters[solid + np.repeat(self.starts - words.starts, lengths)] = _LOWER[data[solid]]
        piece = np.concatenate([[0], np.cumsum(BREAK[data])])[words.starts] + self.of
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(piece)]]) if len(piece) else np.zeros(1, np.int64)
        self.left = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(len(piece))  # words from here to the end of the piece

    def windows(self, longest: int, bits: np.ndarray, found: np.ndarray | None = None) -> Iterator[_Windows]:
        """For each length the phrases whose first and last words but one are proposed phrases.

        Phrases that hold one of the bitmap ``found`` count as proposed here.
        """
        at, hashes = np.arange(len(self.hashes)), np.zeros(len(self.hashes), np.uint64)
        inside, holds = np.ones(len(hashes) + 1, bool), np.zeros(len(hashes) + 1, bool)
        for k in range(1, longest + 1):
            at = at[(self.left[at] >= k) & inside[at] & (inside[at + 1] if k > 1 else True)]
            hashes[at] = texts.mix(hashes[at]) + self.hashes[at + k - 1]
            prints = texts.mix(hashes[at] ^ self.seeds[at])
            proposed, around = _has(bits, prints), holds[at] | holds[at + 1]
            holding = around | _has(found, prints) if found is not None else around
            inside[:] = holds[:] = False
            inside[at], holds[at] = proposed | holding, holding
            yield _Windows(at, prints, proposed, around)

    def phrases(self, at: np.ndarray, k: int) -> pa.Array:
        """The phrases of k words that begin at these words."""
        starts, sizes = self.starts[at], self.ends[at + k - 1] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.letters[places]))

    def counted(self, found: _Windows, k: int, langs: pa.Array) -> pa.Table:
        """How often each proposed phrase occurs, with language and words."""
        _, first, counts = np.unique(found.prints[found.proposed], return_index=True, return_counts=True)
        at = found.at[found.proposed][first]
        return pa.table([langs.take(pa.array(self.of[at])), self.phrases(at, k), counts], ["lang", "phrase", "n"])


def _merged(parts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The counts of all parts, with equal phrases added up as far as ``HELD_ROWS`` at a time allow."""
    held: list[pa.Table] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) > HELD_ROWS:
            held = [_added(held)]
            if len(held[0]) > HELD_ROWS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _added(held).to_batches()


def _added(parts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "phrase"]
    added = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("n", "sum")]).select([*keys, "n_sum"]).rename_columns([*keys, "n"])
    pa.default_memory_pool().release_unused()  # a worker would keep what the grouping took
    return added


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Pieces, pa.Array]]:
    """The words of about a megabyte of texts at a time, and the languages of these texts."""
    for batch in batches:
        data, offsets = texts.text_bytes(batch.column("text"))
        seeds = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
        for a, b in texts.slices(offsets, SLICE_BYTES):
            yield _Pieces(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], seeds[a:b]), batch.column("lang").slice(a, b - a)


def _phrases_in(docs: DataFrame, longest: int, bits: np.ndarray, least: int) -> DataFrame:
    """The phrases in the bitmap that occur ``least`` times or more in ``docs`` (``lang``, ``seed``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merged(own.counted(found, k, langs) for own, langs in _texts(batches) for k, found in enumerate(own.windows(longest, bits), 1))

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _packed(prints: list[np.ndarray]) -> pa.RecordBatch:
    """How often each slot was met, as ``SLOT_COUNTS`` rows."""
    slots, times = np.unique(np.concatenate(prints), return_counts=True)
    parts, first = np.unique(slots >> np.uint32(PART_BITS), return_index=True)
    offsets = pa.py_buffer((np.append(first, len(slots)) * 4).astype(np.int32))
    columns = [slots & np.uint32((1 << PART_BITS) - 1), times.astype(np.uint32)]
    packed = [pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(x)]) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *packed], schema=SLOT_COUNTS)


def _count(docs: DataFrame, lengths: range, bits: np.ndarray, found: np.ndarray | None = None) -> DataFrame:
    """How often each slot is met by phrases of these lengths in ``docs`` whose parts are in the bitmap.

    With a bitmap ``found``, only longer phrases around those in it are counted. Each task counts for itself; ``_reached`` adds up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for own, _ in _texts(batches):
            for k, now in enumerate(own.windows(lengths.stop - 1, bits, found), 1):
                if k in lengths:
                    prints = now.prints if found is None else now.prints[now.around]
                    held.append((prints >> np.uint64(32)).astype(np.uint32))
            if sum(map(len, held)) > HELD_SLOTS:
                yield _packed(held)
                held = []
        if held:
            yield _packed(held)

    return docs.mapInArrow(run, "part int, slots binary, times binary")


def _reached(counts: DataFrame, least: int) -> DataFrame:
    """The slots whose phrases together occur ``least`` times or more, each as the first ``print`` in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, met, part = np.zeros(1 << PART_BITS, np.int64), [], 0

        def found() -> pa.RecordBatch:
            at = np.unique(np.concatenate(met))
            slots = at[times[at] >= least].astype(np.uint64) + np.uint64(part << PART_BITS)
            times[at] = 0
            return pa.RecordBatch.from_arrays([pa.array((slots << np.uint64(32)).view(np.int64))], ["print"])

        for batch in batches:
            for own, slots, more in zip(*(batch.column(k) for k in ("part", "slots", "times")), strict=True):
                if met and own.as_py() != part:
                    yield found()
                    met = []
                part, at = own.as_py(), np.frombuffer(slots.as_buffer(), np.uint32)
                times[at] += np.frombuffer(more.as_buffer(), np.uint32)
                met.append(at.copy())
                if len(met) > 1000:
                    met = [np.flatnonzero(times).astype(np.uint32)]
        if met:
            yield found()

    return counts.repartition("part").sortWithinPartitions("part").mapInArrow(run, "print long")


def _count_words(docs: DataFrame) -> DataFrame:
    """The number of words of each language, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = texts.text_bytes(batch.column("text"))
            sizes = [np.diff(texts.find_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], _SPACE).first) for a, b in texts.slices(offsets, SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(np.concatenate(sizes))], ["lang", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _proposed(docs: DataFrame, longest: int, least: int, sample: int) -> np.ndarray:
    """Phrases of the sample that may be frequent in all documents, found length by length."""
    # Phrases stay within pieces of text. Drawing pieces and not documents also proposes what a single long text repeats.
    drawn = F.filter(F.split("text", r"[.,;:!?\n-\r]"), lambda piece, i: F.pmod(F.xxhash64("doc_id", i, piece), F.lit(sample)) == 0)
    part = materialized(docs.select("lang", "seed", F.array_join(drawn, "\n").alias("text")))
    # Of a phrase that occurs `least` times, the sample holds least / sample on average, and seldom less than a quarter of that.
    limit, bits = max(1, least // (4 * sample)), np.zeros(1 << SLOTS - 3, np.uint8)
    for k in range(1, longest + 1):
        bits = bits | _bits(_reached(_count(part, range(k, k + 1), bits), limit))
    return bits


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, sample: int = SAMPLE) -> DataFrame:
    """Every phrase of up to ``longest`` words that stands ``least`` times or more in the texts of a language.

    Returns ``lang``, ``phrase`` and ``n`` (all occurrences, overlaps included). Words are told apart without regard to
    the case of A-Z. A null language counts as ``und``; null and empty texts hold nothing; repeated rows count each.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("seed", F.xxhash64("lang"))
    bits, lengths = _proposed(docs, longest, least, sample), range(1, longest + 1)
    docs = docs.select("lang", "seed", "text")
    frequent = _bits(_reached(_count(docs, lengths, bits), least))
    found = frequent & ~bits
    if found.any():
        frequent |= _bits(_reached(_count(docs, lengths, frequent, found), least))
    return materialized(_phrases_in(docs, longest, frequent, least))


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST, longest: int = LONGEST, sample: int = SAMPLE) -> DataFrame:
    """The ``most`` strongest phrases of two words or more in each language, best first.

    A phrase is cut in two at each place. With ``a`` occurrences of the phrase, ``l`` and ``r`` of its two parts and
    ``n`` words in the language, a cut scores 1000 a n / (l r), rounded down; the lowest cut counts, and the first of
    equal ones. A phrase that only occurs inside one longer phrase is left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``. See ``frequent_phrases`` for nulls and repeated rows.
    """
    totals = _count_words(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")).withColumnRenamed("n", "total")
    phrases = frequent_phrases(docs, least, longest, sample).withColumn("parts", F.split("phrase", " ")).withColumn("words", F.size("parts"))
    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase"), F.col("n").alias("longer"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    cuts = (
        phrases.where("words > 1")
        .join(inside, ["lang", "phrase"], "left")
        .where("longer is null or longer < n")
        .select("lang", "phrase", F.col("n").alias("a"), "parts", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    )
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(F.broadcast(totals), "lang")  # one row for each language
        .withColumn("score", F.expr("(1000 * cast(a as decimal(18, 0)) * cast(total as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Most phrases drop out in one of many parts of a language, before the rest is ranked as a whole.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
