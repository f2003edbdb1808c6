"""Token sequences in length-delimited binary files, with an index for shuffled reads.

A data file holds one record for each document:

    length of the body    8 bytes, little endian
    masked CRC-32 of the length    4 bytes
    body: 1 byte (1 if the document has an id), the id (8 bytes), the token ids
    masked CRC-32 of the body    4 bytes

Token ids take 2 or 4 bytes each, whichever the vocabulary needs; the file's
first 8 bytes are the format's name and that width. Beside each data file
stands an index file with 16 bytes per record: its position in the data file
and its number of tokens. With it a training job reads any records in any
order without scanning. Checksums are masked (turned by 15 bits and shifted by
a constant) so that a checksum over data that itself holds checksums stays
useful.
"""

from __future__ import annotations

import os
import struct
import sys
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.shared_files import open_for_seeking, write_new
from tripcraft.llm.vocabulary import vocabulary_folder, vocabulary_text
from tripcraft.session import fresh_path, materialized

MAGIC = b"TOKREC"
MASK_SHIFT = 0xA282EAD8
END_OF_TEXT = 2
KEPT_WORDS = 500_000
MARK = "\x01"  # stands between words that are encoded together

LENGTH, CHECK, DOCUMENT = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?q")
INDEX = np.dtype([("at", "<u8"), ("n_tokens", "<u8")])


class DamagedFile(ValueError):
    """A record whose length or body doesn't match its checksum."""


def masked_crc(data: bytes) -> int:
    """CRC-32, turned right by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_SHIFT) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    body = DOCUMENT.pack(doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()
    length = LENGTH.pack(len(body))
    return b"".join((length, CHECK.pack(masked_crc(length)), body, CHECK.pack(masked_crc(body))))


def write_file(folder: str, sequences: Iterable[tuple[int | None, np.ndarray]], width: int) -> dict[str, object]:
    """Write sequences and their index; returns the two names and how many records and tokens the file has."""
    places: list[tuple[int, int]] = []

    def pieces() -> Iterator[bytes]:
        yield MAGIC + struct.pack("<H", width)
        at = len(MAGIC) + 2
        for doc_id, ids in sequences:
            yield (record := frame(doc_id, ids, width))
            places.append((at, len(ids)))
            at += len(record)

    name = write_new(folder, ".tokens", pieces())
    index = np.array(places, INDEX)
    return {"name": name, "index": write_new(folder, ".index", [index.tobytes()]), "records": len(index), "tokens": int(index["n_tokens"].sum())}


def read_index(folder: str, name: str) -> np.ndarray:
    """Position and number of tokens of each record."""
    with open_for_seeking(folder, name) as source:
        return np.frombuffer(source.read(), INDEX)


def read_at(folder: str, name: str, places: Iterable[int]) -> Iterator[tuple[int | None, np.ndarray]]:
    """The records at these positions of a data file, in the order asked for."""
    with open_for_seeking(folder, name) as source:
        magic = source.read(len(MAGIC) + 2)
        if magic[: len(MAGIC)] != MAGIC:
            raise DamagedFile(f"{name} is no token file")
        kind = f"<u{struct.unpack('<H', magic[len(MAGIC) :])[0]}"
        for place in places:
            if source.tell() != place:
                source.seek(int(place))
            head = source.read(LENGTH.size + CHECK.size)
            if len(head) < 12 or CHECK.unpack(head[8:])[0] != masked_crc(head[:8]):
                raise DamagedFile(f"length at {place} of {name} doesn't match its checksum")
            size = LENGTH.unpack(head[:8])[0]
            body = source.read(size + CHECK.size)
            if len(body) < size + CHECK.size or CHECK.unpack(body[size:])[0] != masked_crc(body[:size]):
                raise DamagedFile(f"body at {place} of {name} doesn't match its checksum")
            known, doc_id = DOCUMENT.unpack(body[: DOCUMENT.size])
            yield doc_id if known else None, np.frombuffer(body[DOCUMENT.size : size], kind)


@cache
def _unassigned() -> np.ndarray:
    """For each code point whether Python's Unicode tables don't know it yet; the tokenizer library may."""
    return np.array([unicodedata.category(chr(i)) == "Cn" for i in range(sys.maxunicode + 1)])


def holds_unassigned(text: str) -> bool:
    """Whether Python may normalize the text differently from the tokenizer library."""
    return not text.isascii() and bool(_unassigned()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].any())


def _normalized(text: str) -> str:
    """Composed characters in lower case, each for itself: a sigma doesn't depend on its place in the word."""
    return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()


class WordTokens:
    """Ids of texts under a vocabulary that drops white space: pieces between spaces never influence each other, so each is encoded once and kept."""

    def __init__(self, vocabulary_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.kind = np.dtype(f"<u{self.width}")
        self.words: dict[str, bytes] = {"": b""}
        self.whole = Tokenizer.from_str(vocabulary_json)  # for texts that may name special tokens
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [x.content.lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.normalizer = normalizers.Sequence([])  # texts are normalized as a whole, which is much cheaper
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def _add(self, words: list[str]) -> None:
        """Encode words in one text and cut the result at the marks between them."""
        ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        cuts = np.flatnonzero(ids == self.mark) if len(words) > 1 else np.zeros(0, np.int64)
        data = ids.tobytes()
        starts, ends = [0, *((cuts + 1) * self.width).tolist()], [*(cuts * self.width).tolist(), len(data)]
        self.words.update(zip(words, map(data.__getitem__, map(slice, starts, ends)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        ready = [self.whole.normalizer.normalize_str(x) if holds_unassigned(x) else _normalized(x) for x in texts]
        named = {i for i, x in enumerate(ready) if any(y in x for y in self.special)}
        split = [[] if i in named else x.split(" ") for i, x in enumerate(ready)]
        if len(self.words) > KEPT_WORDS:
            self.words = {"": b""}
        new = list({x for words in split for x in words if x not in self.words})
        plain = [x for x in new if MARK not in x]
        for a in range(0, len(plain), 1000):  # many words in one call cost half as much as one by one
            self._add(plain[a : a + 1000])
        for word in new:
            if MARK in word:
                self._add([word])
        found = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), self.kind) for words in split]
        for i in named:
            found[i] = np.array(self.whole.encode(texts[i], add_special_tokens=False).ids, self.kind)
        return found


@cache
def _word_tokens(vocabulary_json: str) -> WordTokens:
    return WordTokens(vocabulary_json)


def write_documents(docs: DataFrame, folder: str, vocabulary_json: str, end: int = END_OF_TEXT, files: int | None = None) -> DataFrame:
    """Encode texts and write them in ascending order of ``doc_id``, each closed by the id ``end``.

    Returns a row for each file: ``part`` (its place in the order), the names of
    its data and index file, and its numbers of records and tokens. A null text
    is empty. Documents without id come first, equal ids in the order of their
    texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(vocabulary_json)

        def sequences() -> Iterator[tuple[int | None, np.ndarray]]:
            for whole in batches:
                for a in range(0, len(whole), 500):
                    batch = whole.slice(a, 500)
                    found = words.encode([x or "" for x in batch.column("text").to_pylist()])
                    for doc_id, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                        yield doc_id, np.append(ids, words.kind.type(end))

        written = write_file(folder, sequences(), words.width)
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), **written}])

    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part long, name string, index string, records long, tokens long")


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the written files: ``doc_id``, ``start`` (tokens of all records before it) and its ``ids`` as 32-bit integers in bytes."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).repartition(max(1, files.count()), "name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            index = read_index(folder, row["index"])
            starts = row["before"] + np.cumsum(index["n_tokens"]) - index["n_tokens"]
            for a in range(0, len(index), 500):
                doc_ids, ids = zip(*read_at(folder, row["name"], index["at"][a : a + 500]), strict=True)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts[a : a + 500], pa.int64()), "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())})

    return placed.select("name", "index", "before").mapInArrow(run, "doc_id long, start long, ids binary")


def token_offsets(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Write the tokens of every document to files and read them back: place, number and checksum of each document's tokens."""
    folder = fresh_path(spark, "tokens")
    model = vocabulary_text(vocabulary_folder(vocabulary), "word_bpe_49k.json")
    files = materialized(write_documents(spark.read.parquet(f"{tables}/documents.parquet"), folder, model))
    return read_documents(files, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
