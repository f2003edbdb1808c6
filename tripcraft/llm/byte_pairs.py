"""Byte-pair encoding and decoding of documents with a given vocabulary.

A text is cut into short words, and each word is merged on its own. While a
word is merged, two arrays stay side by side: its parts, and for each part
the rank of joining it with the next. The smallest rank is searched, the
boundary it stands for is deleted, and only the ranks beside it are looked
up again. For short words this scan beats any queue. Runs without a break
can be very long, and a queue of ranks takes over for those.

Words repeat, so each task keeps the ids of the words it has seen, up to a
fixed number.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripcraft.llm.vocabulary import byte_letters, vocabulary_folder, vocabulary_text

#: Contractions, letters, digits, other marks (each with the space before it), and white space, as this kind of vocabulary splits texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SHORT_WORD = 256
KEPT_WORDS = 500_000
ROWS = 500  # texts encoded at a time
NO_MERGE = 1 << 60


class BytePairs:
    """Encoder and decoder for one vocabulary file in the JSON format of byte-level BPE."""

    def __init__(self, vocabulary_json: str):
        model = json.loads(vocabulary_json)
        ids, back = model["model"]["vocab"], {letter: byte for byte, letter in enumerate(byte_letters())}
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.base = [ids[letter] for letter in byte_letters()]
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = bytes(back[letter] for letter in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.split = regex.compile(SPLIT)
        self.at_special = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        self.words: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.base[byte] for byte in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        look = self.ranks.get
        ranks = [look(pair, NO_MERGE) for pair in pairwise(parts)]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = self.merges[parts[i], parts[i + 1]][1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = look((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = look((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a very long word, with a queue of ranks and links between the parts that are left."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(self.ranks[pair], i, *pair) for i, pair in enumerate(pairwise(parts)) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j >= n or parts[i] != left or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = self.merges[left, right][1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (rank, a, parts[a], parts[b]))
        return [x for x in parts if x >= 0]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a piece of text, as 32-bit integers. Its words are kept too, as most stand beside other marks elsewhere."""
        words = self.split.findall(chunk)
        if len(words) == 1:
            found = array("i", self.merge(chunk.encode())).tobytes()
        else:
            found = b"".join([self.words.get(x) or self._chunk(x) for x in words])
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        if len(chunk) <= SHORT_WORD:
            self.words[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. The names of special tokens count as those tokens."""
        parts = self.at_special.split(text) if self.at_special and any(x in text for x in self.special) else [text]
        out, have = [], self.words.get
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                # No word reaches across a space between two solid characters, and the space belongs to the word behind it.
                first, *rest = _between_solid(part)
                out.append(have(first) or self._chunk(first))
                out += [have(x) or self._chunk(x) for x in map(" ".__add__, rest)]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids. Bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_UNSAFE = regex.compile(r"\s | \s|^ | $")
_SAFE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


def _between_solid(text: str) -> list[str]:
    return _SAFE_SPACE.split(text) if _UNSAFE.search(text) else text.split(" ")


@cache
def _pairs(vocabulary_json: str) -> BytePairs:
    """One encoder for each worker process, with the words it has seen."""
    return BytePairs(vocabulary_json)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, a few at a time."""
    return (batch.slice(a, ROWS) for batch in batches for a in range(0, len(batch), ROWS))


def encode_documents(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """``doc_id`` and the token ids of every text, in order; a null text has none. Rows keep a null or repeated id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(vocabulary_json)
        for batch in _parts(batches):
            found = [pairs.encode(x or "") for x in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(vocabulary_json)
        for batch in _parts(batches):
            ids = batch.column("ids")
            flat, offsets = ids.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))])
            decoded = [pairs.decode(flat[a:b]) for a, b in pairwise(offsets.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def token_digests(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """For every document the number of tokens, and digests of its ids and of the text decoded from them.

    A text is encoded and decoded again in one step, so neither ids nor decoded texts leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(vocabulary_json)
        digits = [str(i) for i in range(len(pairs.bytes_of))]
        for batch in _parts(batches):
            rows = []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py() or "")
                listed = ",".join(map(digits.__getitem__, ids.tolist()))
                rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``vocabulary`` names the folder of tokenizer files."""
    model = vocabulary_text(vocabulary_folder(vocabulary), "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), model)
