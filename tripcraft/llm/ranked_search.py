"""Ranked search: the documents that match a text best, by the Best Position Algorithm.

Every term has an impact list: the documents that hold it, those it says most about
first. A search reads the lists of its terms side by side. Each document that turns
up is looked up directly in all of them, which gives its whole score and marks its
places there as seen. Up to a list's best position every place has been seen, often
far beyond the last one read. A document not met yet can only stand behind
it, so the impacts next to the best positions bound what it can score. The search
ends once that is strictly below the last score to report, so that ties are whole.

Documents are indexed once, for the terms of the searched items alone, and dealt
into shards of bounded size. Counts over all documents decide the weights, so
the best of each shard are the candidates for the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm import texts
from tripcraft.session import fresh_path

BLOCK_BYTES = 4 << 20
SHARD_POSTINGS = 2_000_000
FIRST_READS = 16
LENGTH_SHARE = 90  # percent of the length correction that depends on a document's length

#: ASCII bytes other than letters and digits end a term.
_SPACE = np.zeros(256, bool)
_SPACE[:0x80] = [not chr(byte).isalnum() for byte in range(0x80)]


def _terms(column: pa.Array, keep: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each range of texts: the number of terms of each, and text and hash of every term, or of those to ``keep`` the number."""
    data, offsets = texts.text_bytes(column)
    for a, b in texts.slices(offsets, 1 << 20):
        part = data[offsets[a] : offsets[b]]
        words = texts.find_words(part, offsets[a : b + 1] - offsets[a], _SPACE)
        hashes, of = texts.span_hashes(part, words.starts, words.ends, lower=True), words.text_of_word()
        if keep is not None:
            number = np.minimum(np.searchsorted(keep, hashes), len(keep) - 1)
            same = np.flatnonzero(keep[number] == hashes)
            hashes, of = number[same], of[same]
        yield a, b, np.diff(words.first), of, hashes


class Items:
    """Texts to search for: each one's distinct terms, as numbers into the sorted hashes of all of them."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [i for i, _ in items]
        found = [(of + a, hashes) for a, _, _, of, hashes in _terms(pa.array([x for _, x in items], pa.string()))]
        of, hashes = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *found))
        self.terms, number = np.unique(hashes, return_inverse=True)
        self.own = [np.unique(x) for x in np.split(number[np.argsort(of, kind="stable")], np.cumsum(np.bincount(of, minlength=len(items)))[:-1])]


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The distinct rows of ``item_id`` and ``text`` in blocks of about ``block_bytes``, each small enough to send to every task."""
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    for block in range(blocks):
        part = items.where((F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) & F.col("text").isNotNull())
        yield Items([tuple(row) for row in part.select("item_id", "text").distinct().collect()])


def _indexed(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document with its number of terms, and which of ``terms`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, sizes, of, number in _terms(batch.column("text"), terms):
                keys, counts = np.unique(of * len(terms) + number, return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(b - a + 1) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys % len(terms), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(sizes.astype(np.int64)), *lists], ["doc_id", "size", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<int>")


class ImpactLists:
    """The impact lists of a shard's documents, and for each document its places in them."""

    def __init__(self, corrections: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        """``sizes`` tells how many of the ``terms`` and ``counts`` belong to each document."""
        of = np.repeat(np.arange(len(sizes)), sizes)
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * corrections[of]))
        order = np.lexsort((of, -impacts, terms))
        self.documents, self.impacts = of[order], impacts[order]
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.begin = np.concatenate([[0], np.cumsum(sizes)])
        self.terms, self.places = terms, np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))

    def look_up(self, documents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents over the wanted terms, and their places in the lists of these."""
        sizes = self.begin[documents + 1] - self.begin[documents]
        which = np.repeat(np.arange(len(documents)), sizes)
        own = np.arange(len(which)) + np.repeat(self.begin[documents] - np.cumsum(sizes) + sizes, sizes)
        hit = wanted[self.terms[own]]
        places, scores = self.places[own[hit]], np.zeros(len(documents), np.int64)
        np.add.at(scores, which[hit], self.impacts[places])
        return scores, places

    def best(self, terms: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` documents with the highest scores above 0, and these scores; of equal ones, the first documents."""
        begin, end = self.first[terms], self.first[terms + 1]
        wanted = np.zeros(len(self.first), bool)
        wanted[terms] = True
        met, seen = np.zeros(len(self.begin), bool), np.zeros(len(self.places) + 1, bool)
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        upto, depth, reads = begin.copy(), 0, FIRST_READS
        while True:
            at = begin[:, None] + np.arange(depth, depth + reads)
            new = np.unique(self.documents[at[at < end[:, None]]])
            new = new[~met[new]]
            met[new] = True
            found, places = self.look_up(new, wanted)
            seen[places] = True
            documents, scores = np.concatenate([documents, new]), np.concatenate([scores, found])
            top = np.lexsort((documents, -scores))[:most]
            documents, scores = documents[top], scores[top]
            bound = 0
            for i, (a, b) in enumerate(zip(upto.tolist(), end.tolist(), strict=True)):
                if a < b:
                    behind = seen[a:b]
                    step = int(behind.argmin())
                    upto[i] = a = b if behind[step] else a + step
                    bound += int(self.impacts[a]) if a < b else 0
            if not bound or (len(scores) == most and bound < scores[-1]):
                return documents[scores > 0], scores[scores > 0]
            depth, reads = depth + reads, 2 * reads


def _search(index: DataFrame, items: Items, most: int) -> DataFrame:
    """The best documents for each item of a block, from the index of its terms."""
    held = index.where("size > 0").agg(F.count("*"), F.sum("size"), F.sum(F.size("terms"))).first()
    documents, total, postings = (x or 0 for x in held)
    weights = np.zeros(len(items.terms), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # at most the terms of the block
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    shards = max(1, math.ceil(postings / SHARD_POSTINGS))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        flat = [table[x].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in ("terms", "counts")]
        corrections = 100 - LENGTH_SHARE + LENGTH_SHARE * table["size"].to_numpy() * documents // total
        lists = ImpactLists(corrections, sizes, *flat, weights)
        found = [lists.best(own, most) for own in items.own]
        return pa.table(
            {
                "item": np.repeat(np.arange(len(found)), [len(x) for x, _ in found]),
                "item_id": pa.array([i for i, (x, _) in zip(items.ids, found, strict=True) for _ in x], pa.int64()),
                "doc_id": table["doc_id"].take(pa.array(np.concatenate([np.zeros(0, np.int64), *(x for x, _ in found)]))),
                "score": np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)]),
            }
        )

    dealt = index.where(F.size("terms") > 0).withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", "terms"), F.lit(shards)))
    found = dealt.groupBy("shard").applyInArrow(search, "item long, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, compared without regard to the case of A-Z. Rare terms
    weigh more, repeated ones less each time, and long documents count less. Only scores above 0 are reported; equal ones
    rank by ``doc_id``, null last. Repeated documents each rank. Repeated items are searched once; items that share an id
    but not the text are ranked each on its own. Null and empty texts match nothing.
    """
    spark, out = docs.sparkSession, None
    for block in item_blocks(items):
        if len(block.terms):
            path = fresh_path(spark, "term-index")
            _indexed(docs, block.terms).write.parquet(path)
            found = _search(spark.read.parquet(path), block, most)
            out = found if out is None else out.union(found)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if out is None else out


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return best_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
