"""Find benchmark items in documents, also with small edits.

Whoever changes up to k characters of a text of n leaves at least
n + 1 - q (k + 1) of its substrings of q characters whole (the q-gram lemma).
So the substrings that a document shares with an item are counted along
diagonals (place in the document less place in the item), in overlapping bands wide
enough for k insertions. Only bands with enough of them are aligned, and an
item counts as found in each document where an alignment needs no more than k edits.

Case and white space don't count. Items go to every task in blocks of bounded
size; each block is searched for in all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import texts
from tripcraft.llm.suffixes import leading_words

Q = 8  # as many bytes as one integer holds; short items need less
EDIT_SHARE = 0.08
BLOCK_BYTES = 4 << 20
WINDOW = 128
ALIGNED_BYTES = 1 << 20
PAIRS = 1_000_000


def normalized(text: str | None) -> bytes:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


class Items:
    """Benchmark items, indexed by q-grams short enough for some to survive the edits that an item may have."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        found: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for i, text in items:
            if size := len(x := normalized(text)):
                found[max(1, min(Q, size // (int(edit_share * size) + 1)))].append((i, x))
        self.parts = [_Index(part, q, edit_share) for q, part in sorted(found.items())]

    def leaks(self, documents: list[bytes]) -> list[tuple[int, int, int]]:
        """Document number, item id and edits of every item found."""
        return [x for part in self.parts for x in part.leaks(documents)]


class _Index:
    """Items that share one length of q-grams."""

    def __init__(self, items: list[tuple[int, bytes]], q: int, edit_share: float):
        self.items, self.q, self.edit_share = items, q, edit_share
        self.ids = [i for i, _ in items]
        self.text = [np.frombuffer(x, np.uint8) for _, x in items]
        self.size = np.array([len(x) for _, x in items], np.int64)
        self.edits = (edit_share * self.size).astype(np.int64)
        self.needed = np.maximum(self.size + 1 - q * (self.edits + 1), 1)
        self.band = self.edits + 1
        self.reach = int((self.size + self.edits).max(initial=0))
        # In the densest of the windows that cover an occurrence, at least this many q-grams are shared.
        self.dense = int(np.ceil(self.needed / np.ceil((self.size + self.edits) / WINDOW)).min(initial=1 << 30))
        grams = [self._grams(x)[: len(x) - q + 1] for x in self.text]
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in grams)])
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        by = np.argsort(grams, kind="stable")
        self.item, self.place = item[by], place[by]
        self.grams, self.first, self.count = np.unique(grams[by], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[_slot(self.grams)] = True

    def _grams(self, data: np.ndarray) -> np.ndarray:
        """The q bytes from each place as one integer."""
        return leading_words(data) >> np.uint64(8 * (8 - self.q))

    @cached_property
    def halves(self) -> tuple[_Index, _Index]:
        half = len(self.items) // 2
        return _Index(self.items[:half], self.q, self.edit_share), _Index(self.items[half:], self.q, self.edit_share)

    def leaks(self, documents: list[bytes]) -> list[tuple[int, int, int]]:
        """Document number, item id and edits of every item found."""
        data = np.frombuffer(b"\n".join(documents) + b"\n", np.uint8)
        starts = np.cumsum([0, *(len(x) + 1 for x in documents)])
        grams = self._grams(data)
        maybe = np.flatnonzero(self.maybe[_slot(grams)])
        known = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
        same = self.grams[known] == grams[maybe]
        at, known = maybe[same], known[same]
        if len(at) < self.dense:
            return []
        if int(self.size.max()) == self.q and not self.edits.any():  # the items are single q-grams
            document, known = np.divmod(np.unique((np.searchsorted(starts, at, side="right") - 1) * len(self.grams) + known), len(self.grams))
            ranges = zip(document.tolist(), self.first[known].tolist(), (self.first + self.count)[known].tolist(), strict=True)
            return [(i, self.ids[item], 0) for i, a, b in ranges for item in self.item[a:b].tolist()]
        # Every occurrence has a dense window; keep what lies no further from one than an occurrence is long.
        run = np.flatnonzero(at[self.dense - 1 :] - at[: len(at) - self.dense + 1] < WINDOW)
        dense = at[texts.covered(run, self.dense, len(at))]
        if not len(dense):
            return []
        behind = np.searchsorted(dense, at)
        gap = np.minimum(np.abs(at - dense[np.minimum(behind, len(dense) - 1)]), np.abs(at - dense[np.maximum(behind - 1, 0)]))
        near = gap <= self.reach
        at, known = at[near], known[near]
        # A q-gram of many items pairs with all of them, so few documents or items are taken at once where these are many.
        pairs = np.cumsum(self.count[known])
        if pairs[-1] > PAIRS and len(documents) > 1:
            half = len(documents) // 2
            return self.leaks(documents[:half]) + [(i + half, item, edits) for i, item, edits in self.leaks(documents[half:])]
        if pairs[-1] > PAIRS and len(self.items) > 1:
            return [x for part in self.halves for x in part.leaks(documents)]
        cuts = np.unique(np.searchsorted(pairs, np.arange(PAIRS, pairs[-1], PAIRS)))
        keys, counts = map(np.concatenate, zip(*map(self._bands, np.split(at, cuts), np.split(known, cuts)), strict=True))
        keys, which = np.unique(keys, return_inverse=True)
        counts = np.bincount(which, counts)
        item, band = keys >> 40, keys & (1 << 40) - 1
        enough = counts >= self.needed[item]
        item, band = item[enough], band[enough]
        begin = band * self.band[item] - self.reach
        best: dict[tuple[int, int], int] = {}
        for i in np.unique(item):
            own = begin[item == i]
            some = max(1, ALIGNED_BYTES // int(self.size[i]))
            for a in range(0, len(own), some):
                for document, edits in self._aligned(data, starts, int(i), own[a : a + some]):
                    best[document, int(i)] = min(edits, best.get((document, int(i)), edits))
        return [(document, self.ids[i], edits) for (document, i), edits in best.items()]

    def _bands(self, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and band of the q-grams found at these places, in one number, and how many each band has."""
        each = np.repeat(np.arange(len(at)), self.count[known])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(self.count[known]) - self.count[known], self.count[known])
        entry = self.first[known][each] + nth
        item = self.item[entry]
        band = (at[each] - self.place[entry] + self.reach) // self.band[item]
        return np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)  # a band reaches over the next one's width

    def _aligned(self, data: np.ndarray, starts: np.ndarray, i: int, begin: np.ndarray) -> list[tuple[int, int]]:
        """Every document that holds item i along one of the bands, and the least number of edits there."""
        text, reach = self.text[i], int(self.edits[i])
        width = 2 * int(self.band[i]) + 2 * reach + 1
        places = (begin - reach)[:, None] + np.arange(width + len(text))
        inside = (places >= 0) & (places < len(data))
        region = np.where(inside, data[np.clip(places, 0, len(data) - 1)], 10)
        wall = np.where(region == 10, len(text) + 1, 0)  # no alignment goes on from one document into the next
        steps = np.cumsum(wall + 1, axis=1)
        cost = np.zeros((len(begin), width), np.int64)  # the item may begin anywhere in the band
        for row, byte in enumerate(text):
            now = slice(row, row + width)
            change = cost + (region[:, now] != byte) + wall[:, now]
            change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(change - steps[:, now], axis=1) + steps[:, now]
        band, end = np.nonzero(cost <= reach)
        document = np.searchsorted(starts, begin[band] - reach + end + len(text) - 1, side="right") - 1
        edits = cost[band, end]
        by = np.lexsort((edits, document))
        documents, first = np.unique(document[by], return_index=True)
        return list(zip(documents.tolist(), edits[by][first].tolist(), strict=True))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def item_blocks(benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The benchmark (``item_id``, ``text``) in blocks of about ``block_bytes``, each small enough to send to every task."""
    blocks = math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    for block in range(blocks):
        part = benchmark.where((F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) & F.col("text").isNotNull())
        yield Items(sorted({(row.item_id, row.text) for row in part.select("item_id", "text").collect()}, key=str), edit_share)


def _found(items: Items, column: pa.Array, size: int = 1000) -> Iterator[tuple[int, int, int]]:
    for a in range(0, len(column), size):
        for document, item, edits in items.leaks([normalized(x) for x in column.slice(a, size).to_pylist()]):
            yield a + document, item, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """A row for each document and item found in it: ``doc_id``, ``item_id`` and ``edits``.

    Null and empty texts hold nothing, and empty items are in nothing. Repeated
    documents are each reported.
    """

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, item_ids, edits = zip(*found, strict=True) if (found := list(_found(items, batch.column("text")))) else ((), (), ())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "item_id": pa.array(item_ids, pa.int64()), "edits": pa.array(edits, pa.int32())})

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits int")

    out = None
    for items in item_blocks(benchmark, edit_share):
        out = search(items) if out is None else out.union(search(items))
    return search(Items([])) if out is None else out


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no item of the benchmark, with all their columns."""

    def keep(items: Items, docs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[i for i, _, _ in _found(items, batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    for items in item_blocks(benchmark, edit_share):
        docs = keep(items, docs)
    return docs


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
