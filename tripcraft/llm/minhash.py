"""Near-duplicate documents by b-bit MinHash.

1. A document's set of word n-grams gets ``HASHES`` minima under random hash functions. Whole minima, taken four at
   a time, are its bands; of each minimum the lowest four bits stay, packed into a signature of 64 bytes.
2. Equal sets are merged. Sets that share a band, directly or through others, form a cluster. Two sets of similarity
   0.8 share none of the 32 bands with a probability of 5 in 100 million.
3. Within a cluster, bit counts tell how many minima differ. Corrected for bits that agree by chance, that estimates
   the similarity, and pairs far below the threshold are left. The others are confirmed on their full sets.
4. A large cluster is dealt into blocks. Some of its sets go to every block and tie together what is alike there. Only
   sets that still stand outside the largest group are then compared with the other blocks.
5. Links are followed to the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import texts
from tripcraft.llm.components import components
from tripcraft.session import fresh_path, materialized

HASHES, BAND, BITS = 128, 4, 4
BLOCK_GRAMS = 1_000_000
PIVOTS = 8
MARGIN = 5  # standard deviations that an estimate may lie below the threshold

_SEEDS = texts.mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_LOWEST = np.uint64(0x1111111111111111)  # the lowest of each four bits


def gram_sets(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct word n-grams of some texts at a time, in order within each text, and how many each text has.

    Texts with fewer words have one n-gram of all their words.
    """
    data, offsets = texts.text_bytes(column)
    for a, b in texts.slices(offsets, 1 << 20):
        part = data[offsets[a] : offsets[b]]
        words = texts.find_words(part, offsets[a : b + 1] - offsets[a])
        hashes, of, counts = texts.span_hashes(part, words.starts, words.ends, lower=True), words.text_of_word(), np.diff(words.first)
        whole = np.flatnonzero(texts.window_starts(words.first, n))
        short = np.flatnonzero((counts > 0) & (counts < n))
        grams = np.concatenate([texts.window_hashes(hashes, n)[whole] if len(whole) else hashes[:0], *(texts.window_hashes(hashes[words.first[i] : words.first[i + 1]], int(counts[i]), 11) for i in short)])
        of = np.concatenate([of[whole], short])
        by = np.lexsort((grams, of))
        grams, of = grams[by], of[by]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
        yield grams[new], np.bincount(of[new], minlength=b - a)


def minima(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of ``HASHES`` minima for each set that has members."""
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    found = np.empty((len(first), HASHES), np.uint32)
    upper = (grams >> np.uint64(32)).astype(np.uint32)
    for i, seed in enumerate(_SEEDS):
        found[:, i] = np.minimum.reduceat((upper ^ np.uint32(seed >> np.uint64(32))) * np.uint32(seed & np.uint64(0xFFFFFFFF) | np.uint64(1)), first) if len(first) else 0
    return found


def bands(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for each four minima and their place."""
    keys = np.broadcast_to(_SEEDS[: HASHES // BAND], (len(found), HASHES // BAND))
    for i in range(BAND):
        keys = texts.mix(keys + found[:, i::BAND])
    return keys.view(np.int64)


def packed(found: np.ndarray) -> np.ndarray:
    """The lowest four bits of each minimum, 16 of them in an integer."""
    low = texts.mix(found.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(len(found), HASHES * BITS // 64, len(shifts)) << shifts, axis=2)


def estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to others; bits that agree by chance are taken off."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    same = 1 - np.bitwise_count(differ & _LOWEST).sum(axis=1) / HASHES
    return (same - 2**-BITS) / (1 - 2**-BITS)


def connecting(labels: np.ndarray, asking: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets with different labels, for links that have an asking end; none more than needed."""
    chance = 2**-BITS
    same = num / den * (1 - chance) + chance
    least = num / den - MARGIN * math.sqrt(same * (1 - same) / HASHES) / (1 - chance)
    labels, sizes, links = labels.copy(), np.array([len(x) for x in sets]), []
    names, codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
    codes, own = np.split(codes.astype(np.int32), np.cumsum(sizes)[:-1]), np.zeros(len(names), np.int32)
    for i in np.flatnonzero(asking).tolist():
        others = np.flatnonzero(labels != labels[i])
        others = others[(num * sizes[others] <= den * sizes[i]) & (num * sizes[i] <= den * sizes[others])]
        others = others[estimated(signatures[i], signatures[others]) >= least]
        if not len(others):
            continue
        own[codes[i]] = 1
        common = np.add.reduceat(own[np.concatenate([codes[j] for j in others.tolist()])], np.cumsum(sizes[others]) - sizes[others])
        own[codes[i]] = 0
        similar = others[den * common >= num * (sizes[i] + sizes[others] - common)]
        joined, first = np.unique(labels[similar], return_index=True)
        links += [(i, j) for j in similar[first].tolist()]
        labels[np.isin(labels, joined)] = labels[i]
    return links


def _signed(docs: DataFrame, n: int) -> DataFrame:
    """Every document with the size and digest of its set, its signature and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for grams, sizes in gram_sets(batch.column("text"), n):
                found, some = minima(grams, sizes), sizes > 0
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(grams))])
                ends = np.cumsum(sizes)
                digests = texts.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
                which = pa.array(np.where(some, np.cumsum(some) - 1, 0), mask=~some)
                keys = bands(found)
                columns = {
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_id": pa.array(digests, mask=~some),
                    "signature": pa.array([x.tobytes() for x in packed(found)], pa.binary()).take(which),
                    "bands": pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()).take(which),
                }
                own = batch.slice(at, len(sizes))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("print"), *columns.values()], ["doc_id", "print", *columns])
                at += len(sizes)

    return docs.select("doc_id", F.xxhash64("text").alias("print"), "text").mapInArrow(run, "doc_id long, print long, n_shingles long, set_id long, signature binary, bands array<long>")


def _clusters(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``cluster`` of every set that shares a band with another."""
    meeting = sets.select("set_id", F.explode("bands").alias("band"))
    hubs = meeting.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last").drop("last")
    return components(meeting.join(hubs, "band").select("set_id", "hub").distinct()).toDF("set_id", "cluster")


def _with_members(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The wanted sets (``doc_id`` and ``print`` name a document of each) with their members, from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for grams, sizes in gram_sets(batch.column("text"), n):
                own, ends = batch.slice(at, len(sizes)), np.cumsum(sizes)
                members = pa.array([grams[b - size : b].tobytes() for b, size in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([own.column("set_id"), own.column("cluster"), own.column("signature"), members], ["set_id", "cluster", "signature", "members"])
                at += len(sizes)

    texts_of = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_print"), "text")
    found = wanted.join(texts_of, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("text_print")))
    return found.select("set_id", "cluster", "signature", "text").mapInArrow(run, "set_id long, cluster long, signature binary, members binary")


def _links(dealt: DataFrame, keys: list[str], num: int, den: int) -> DataFrame:
    """Links within each group of ``keys``, between sets of different ``label`` of which one is ``asking``."""

    def run(table: pa.Table) -> pa.Table:
        # A set can come twice: as one of the block and as one that asks, or from a repeated row.
        table = table.sort_by([("set_id", "ascending"), ("asking", "descending")])
        ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
        sets = [np.frombuffer(x, np.uint64) for x in table["members"].to_pylist()]
        links = np.array(connecting(table["label"].to_numpy(), table["asking"].to_numpy(), signatures, sets, num, den), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return dealt.select(*keys, "set_id", "label", "asking", "signature", "members").groupBy(*keys).applyInArrow(run, "a long, b long")


def similar_sets(sets: DataFrame, num: int, den: int, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets of a ``cluster`` with a similarity of num / den or more."""
    size, number = F.octet_length("members"), F.xxhash64("set_id")
    blocks = sets.groupBy("cluster").agg(F.ceil(F.sum(size) / (8 * block_grams)).alias("blocks"), F.count("*").alias("sets"))
    placed = sets.join(blocks, "cluster").withColumn("block", F.pmod(number, "blocks"))
    everywhere = F.when(F.pmod(F.xxhash64(number), "sets") < PIVOTS, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    dealt = placed.withColumn("block", F.explode(everywhere)).select("*", F.col("set_id").alias("label"), F.lit(True).alias("asking"))
    links = materialized(_links(dealt, ["cluster", "block"], num, den))
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    labelled = large.join(components(links).toDF("set_id", "label"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    largest = labelled.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    labelled = materialized(labelled.join(largest, "cluster").withColumn("asking", F.col("label") != F.col("largest")))
    asking = labelled.where("asking")
    groups = asking.groupBy("cluster").agg(F.ceil(F.sum(size) / (8 * block_grams)).alias("groups"))
    asked = labelled.withColumn("asking", F.lit(False)).join(groups, "cluster").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    asking = asking.join(groups, "cluster").withColumn("group", F.pmod(F.xxhash64(number), "groups")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return links.union(_links(asked.unionByName(asking), ["cluster", "block", "group"], num, den))


def near_duplicates(docs: DataFrame, n: int = 5, similarity: tuple[int, int] = (4, 5), block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """For each document the size of its set of word n-grams, and the smallest ``doc_id`` of those that links lead to.

    Documents link when the Jaccard similarity of their sets reaches ``similarity``, a fraction of at least 0.8: for
    lower ones the bands would miss too much. Words are compared without regard to the case of A-Z. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` and ``kept`` (whether the document leads its group). Null and empty texts have no
    n-grams and link with nothing. Repeated rows stay. Rows without id link others, but lead no group; a group of such
    rows alone has no ``component_id`` and isn't kept.
    """
    num, den = similarity
    if 5 * num < 4 * den:
        raise ValueError("similarity must be at least 0.8")
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "signatures")
    _signed(docs, n).write.parquet(path)
    signed = spark.read.parquet(path)
    sets = signed.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "print")).alias("document"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    wanted = sets.drop("bands").join(_clusters(sets), "set_id").select("set_id", "cluster", "signature", "document.*")
    members = fresh_path(spark, "sets")
    _with_members(docs, wanted, n).write.parquet(members)
    groups = components(similar_sets(spark.read.parquet(members), num, den, block_grams)).toDF("set_id", "component")
    grouped = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    found = grouped.join(least, "component", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), 2)
