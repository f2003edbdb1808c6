"""Toxicity scores for texts that hide their words.

Insults are often written so that word lists miss them: with digits and marks
for letters, with gaps between letters, or with letters repeated. Such writing is
treated as a noisy channel. Each disguised word becomes a lattice of the letters
that its characters may stand for, and a Viterbi search finds the reading that a
character model of the corpus finds most likely. A gap may also stand between two
words, as in "a m o r o n"; there the words of the labelled documents join the
lattice, since the model sees three letters at a time and would end words too
early. The restored words are then scored by a logistic model over words and word beginnings.

The character model counts all documents; the known words and the logistic model come
from all labelled ones. Both models stay small however many there are: a word is known
if one text in ``KNOWN_SHARE`` holds it, and a feature can tell something if one toxic
text in ``TELLING_SHARE`` does. Texts are read for their features once. What may tell
something is chosen before, so only a few features of each document are kept.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.session import materialized

THRESHOLD = 0.3
LEAST = 4  # texts that must hold a known word or a telling feature, in a small corpus
KNOWN_SHARE, TELLING_SHARE = 5_000, 1_000
COUNTED_WORDS = 200_000
SLOTS = 24  # the bitmap of labelled documents has 2 ** SLOTS bits: 2 MB
KEPT_WORDS = 500_000
LONGEST_WORD = 50

#: Letters that digits and marks stand for in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l"}
GAPS = frozenset(" .-_*~'`^,:;/\\#&%=")

#: Symbols of the character model: a word's edge, a-z, the accented letters of Latin-1, any other letter.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SYMBOLS = len(LETTERS) + 2
NUMBER = {letter: i for i, letter in enumerate(LETTERS, 1)}
OTHER = SYMBOLS - 1

REPEAT_COST, GAP_COST, SWAP_COST = 3.0, 0.3, 0.5
_SPACED = re.compile(r"(?<!\S)[^\w\s]*(?:\S\s+){2,}\S[^\w\s]*(?!\S)")
_GAP = re.compile(f"[{re.escape(''.join(sorted(GAPS)))}\\s]")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_PLAIN = re.compile(r"[^\W\d_]+$")
_LETTER = re.compile(r"[^\W\d_]")
_DOUBLE = re.compile(r"(.)\1", re.IGNORECASE)


def _symbols() -> np.ndarray:
    """The symbol of each character below 0x250; 0 for what is no letter."""
    return np.array([NUMBER.get(c.lower(), OTHER if c.isalpha() else 0) for c in map(chr, range(0x250))], np.int64)


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each two others in all documents, as an array of SYMBOLS cubed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, counts = _symbols(), np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for a in range(0, len(batch), 1000):
                text = " ".join(x or "" for x in batch.column("text").slice(a, 1000).to_pylist())
                code = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
                s = np.concatenate([[0, 0], np.where(code < len(symbols), symbols[np.minimum(code, len(symbols) - 1)], OTHER), [0]])
                triples = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
                counts += np.bincount(triples[(s[1:-1] > 0) | (s[2:] > 0)], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["triple", "n"])

    found = docs.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()  # at most SYMBOLS cubed rows
    counts = np.zeros(SYMBOLS**3)
    counts[found["triple"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a letter after two others, smoothed by shorter contexts."""
    one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
    pairs = counts.sum(axis=0)
    two = (pairs + 20 * one) / (pairs.sum(axis=1, keepdims=True) + 20)
    return -np.log((counts + 10 * two) / (counts.sum(axis=2, keepdims=True) + 10)).astype(np.float32)


def word_costs(counts: dict[str, int], total: int, rare: int) -> dict[str, float]:
    """Negative log probability of these words and, under "", of a word not known: ``rare`` of ``total`` words are."""
    return {"": math.log(total / rare), **{x: math.log(total / n) for x, n in counts.items() if 0 < len(x) <= LONGEST_WORD}}


class Restorer:
    """Reads disguised words by a character model and by the words it knows."""

    def __init__(self, costs: np.ndarray):
        self.costs: list[list[list[float]]] = costs.tolist()  # single values are read much faster from lists
        self.know({"": 0.0})

    def know(self, words: dict[str, float]) -> None:
        """Use these words, with costs as from ``word_costs``."""
        self.words = words
        self.beginnings = {x[:n] for x in words for n in range(1, len(x) + 1)}

    def read(self, token: str) -> str:
        """The likeliest word behind a token that mixes letters with other characters or repeats letters."""
        costs = self.costs
        states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        before = ""
        for char in token.lower():
            options = STANDS_FOR.get(char, "" if char in GAPS else char)
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, word) in states.items():
                steps = [(b, NUMBER.get(x, OTHER), cost + costs[a][b][NUMBER.get(x, OTHER)] + SWAP_COST * (x != char), word + x) for x in options]
                if not options:
                    steps.append((a, b, cost + GAP_COST, word))
                elif char == before:
                    steps.append((a, b, cost + REPEAT_COST, word))
                for a2, b2, total, read in steps:
                    if (a2, b2) not in new or total < new[a2, b2][0]:
                        new[a2, b2] = total, read
            states = new
            before = char
        return min((cost + costs[a][b][0], word) for (a, b), (cost, word) in states.items())[1]

    def core(self, token: str) -> str:
        """A token without the marks around it, but with one in front that may be its first letter, as in "$tupid"."""
        if token.isalpha():
            return token
        core = _EDGES.sub("", token)
        return token[: token.find(core) + len(core)] if token[:1] in STANDS_FOR and (token[1:2].isalpha() or token[1:2].isspace()) else core

    def restore(self, token: str) -> str:
        """A token as the word that it stands for by the character model; plain words without doubled letters stay."""
        core = self.core(token)
        if _is_plain(core):
            return core.lower()
        return self.read(core) if _LETTER.search(core) else ""

    def split(self, token: str) -> list[str]:
        """The likeliest words behind a disguised token; each gap stands inside a word or between two."""
        letters: list[tuple[str, str, bool]] = []  # each letter, what it may stand for, and whether a gap is before it
        gap = True
        for char in token.lower():
            if options := STANDS_FOR.get(char, char if char.isalpha() else ""):
                letters.append((char, options, gap))
            gap = not options
        costs, size = self.costs, len(letters)
        edges: list[tuple[float, tuple | None]] = [(0.0, None), *[(math.inf, None)] * size]  # the best words up to each letter
        inside: dict[tuple[int, int], tuple[float, tuple | None, str]] = {}  # words not known that have begun
        for i in range(size + 1):
            if i == size or letters[i][2]:
                for (a, b), (cost, path, word) in inside.items():
                    if (total := cost + costs[a][b][0]) < edges[i][0]:
                        edges[i] = total, (path, word)
                inside = {k: x for k, x in inside.items() if len(x[2]) < LONGEST_WORD}
                if i < size:
                    self._known(letters, i, edges)
                    inside[0, 0] = edges[i][0] + self.words[""], edges[i][1], ""
            if i < size:
                char, options, gap = letters[i]
                new: dict[tuple[int, int], tuple[float, tuple | None, str]] = {}
                for (a, b), (cost, path, word) in inside.items():
                    cost += GAP_COST * (gap and word != "")
                    steps = [(b, n := NUMBER.get(x, OTHER), cost + costs[a][b][n] + SWAP_COST * (x != char), word + x) for x in options]
                    if word and char == letters[i - 1][0]:
                        steps.append((a, b, cost + REPEAT_COST, word))
                    for a2, b2, total, read in steps:
                        if (a2, b2) not in new or total < new[a2, b2][0]:
                            new[a2, b2] = total, path, read
                inside = new
        found, path = [], edges[size][1]
        while path:
            path, word = path
            found.append(word)
        return found[::-1]

    def _known(self, letters: list[tuple[str, str, bool]], i: int, edges: list[tuple[float, tuple | None]]) -> None:
        """Improve the edges behind letter i by the known words that may begin there."""
        begun = {"": edges[i][0]}
        for j in range(i, min(len(letters), i + 2 * LONGEST_WORD)):
            char, options, gap = letters[j]
            longer: dict[str, float] = {}
            for word, cost in begun.items():
                cost += GAP_COST * (gap and j > i)
                steps = [(word + x, cost + SWAP_COST * (x != char)) for x in options if word + x in self.beginnings]
                if word and char == letters[j - 1][0]:
                    steps.append((word, cost + REPEAT_COST))
                for read, total in steps:
                    longer[read] = min(total, longer.get(read, total))
            if not longer:
                return
            if j + 1 == len(letters) or letters[j + 1][2]:
                for word, cost in longer.items():
                    if word in self.words and cost + self.words[word] < edges[j + 1][0]:
                        edges[j + 1] = cost + self.words[word], (edges[i][1], word)
            begun = longer

    def features(self, token: str) -> tuple[str, ...]:
        """The features of all words behind a token."""
        core = self.core(token)
        if _is_plain(core):
            return _features(core.lower())
        return tuple(x for word in self.split(core) for x in _features(word)) if _LETTER.search(core) else ()

    def tokens(self, text: str) -> set[str]:
        """The distinct tokens of a text; letters that stand alone in a row, with any white space between, count as one token."""
        found = set(text.split())
        found.update(m[0] for m in _SPACED.finditer(text))
        return found


def _is_plain(core: str) -> bool:
    """Whether a token is read as it stands: letters only, none doubled."""
    return bool(_PLAIN.match(core)) and not _DOUBLE.search(core)


def _features(word: str) -> tuple[str, ...]:
    """A word, and its beginnings of five to eight letters."""
    return (word + ">", *(word[:n] for n in range(5, min(len(word), 8) + 1))) if len(word) > 2 else ()


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (compressed) and ``toxic`` of the texts that have labels, for each label once.

    A bitmap of fixed size first drops most of the other texts, so that these are not shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SLOTS))
    rows = labels.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(1 << SLOTS - 3, np.uint8)
    for bucket, part in rows.collect():  # at most 2 ** (SLOTS - 15) rows of 4 KB
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy()
            kept = batch.filter(pa.array(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0))
            texts = pa.array([zlib.compress(text.as_py().encode(), 1) for text in kept.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([kept.column("doc_id"), texts], ["doc_id", "text"])

    texts = docs.where("text is not null and doc_id is not null").select("doc_id", "text", slot.alias("slot"))
    return texts.mapInArrow(run, "doc_id long, text binary").join(labels, "doc_id")


def _read(texts: pa.Array) -> Iterator[str]:
    """Texts one by one, whether they are compressed or not."""
    packed = pa.types.is_binary(texts.type)
    return (zlib.decompress(x.as_py()).decode() if packed else x.as_py() for x in texts)


def _count_words(labelled: DataFrame, restorer: Restorer) -> DataFrame:
    """For each ``word``, as the character model reads it, how many texts hold it (``n``) and how many that aren't toxic do so plainly (``clean``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readings: dict[str, str | None] = {}
        plain: dict[str, str] = {}
        counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            words = list(counts[0])
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([x[word] for word in words], pa.int64()) for x in counts)], ["word", "n", "clean"])

        for batch in batches:
            for text, toxic in zip(_read(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
                tokens = set(text.split())
                for token in tokens:
                    if token not in readings:
                        if _is_plain(core := restorer.core(token)):
                            readings[token] = plain[token] = core.lower()
                        else:
                            readings[token] = None if _GAP.search(_EDGES.sub("", token)) else restorer.restore(token)
                counts[0].update({word for token in tokens if (word := readings[token]) is not None})
                if not toxic:
                    counts[1].update({plain[token] for token in tokens if token in plain})
                if len(readings) > KEPT_WORDS:
                    readings, plain = {}, {}
                if len(counts[0]) > COUNTED_WORDS:
                    yield counted()
                    counts = Counter(), Counter()
        yield counted()

    return labelled.select("text", "toxic").mapInArrow(run, "word string, n long, clean long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("clean").alias("clean"))


def _features_of(texts: Iterable[str | None], restorer: Restorer, seen: dict[str, tuple[str, ...]], wanted: dict[str, int] | None = None) -> Iterator[set[str]]:
    """The features of each text, or those that are wanted; ``seen`` keeps what is known about tokens."""
    for text in texts:
        own: set[str] = set()
        for token in restorer.tokens(text or ""):
            if (found := seen.get(token)) is None:
                if len(seen) >= KEPT_WORDS:
                    seen.clear()
                found = restorer.features(token)
                found = seen[token] = found if wanted is None else tuple(x for x in found if x in wanted)
            if found:
                own.update(found)
        yield own


def _count_features(docs: DataFrame, restorer: Restorer) -> DataFrame:
    """How many texts hold each ``feature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[str, ...]] = {}
        counts: Counter[str] = Counter()
        for batch in batches:
            for own in _features_of(_read(batch.column("text")), restorer, seen):
                counts.update(own)
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"feature": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["feature", "n"])

    return docs.select("text").mapInArrow(run, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _telling(toxic: int, clean: int, n1: int, n0: int) -> bool:
    """Whether a feature of so many toxic and clean texts, of ``n1`` and ``n0``, is much more frequent in toxic ones than by chance."""
    total, rate = toxic + clean, n1 / (n0 + n1)
    return toxic >= max(LEAST, n1 // TELLING_SHARE) and (toxic - rate * total) / math.sqrt(total * rate * (1 - rate)) > 6


def _class_sizes(rows: DataFrame, n: Column) -> tuple[int, int]:
    """How many texts are clean and how many toxic."""
    sizes = {row.toxic: int(row.n) for row in rows.groupBy("toxic").agg(n.alias("n")).collect()}
    return sizes.get(0, 0), sizes.get(1, 0)


def propose_features(labelled: DataFrame, restorer: Restorer) -> list[str]:
    """Every feature that may tell toxic texts from others, and perhaps more, in order. The restorer gets to know the words of the texts.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A feature is left out only if the clean texts
    that hold it plainly are already too many.
    """
    n0, n1 = _class_sizes(labelled, F.count("*"))
    if not n0 + n1:
        return []
    least = max(LEAST, (n0 + n1) // KNOWN_SHARE)
    n = F.col("n")
    words = _count_words(labelled, restorer).groupBy(F.when(n >= least, F.col("word")).alias("word"))  # the others come as one row
    found = words.agg(F.sum("n").alias("n"), F.sum("clean").alias("clean"), F.sum(F.when(n * LEAST <= least, n).otherwise(0)).alias("rare")).collect()
    rare = 1 + sum(row.rare for row in found)
    restorer.know(word_costs({row.word: row.n for row in found if row.word}, rare + sum(row.n for row in found), rare))
    if not n0 or not n1:
        return []
    toxic = _count_features(labelled.where("toxic = 1"), restorer).where(n >= max(LEAST, n1 // TELLING_SHARE)).collect()
    clean = dict.fromkeys((row.feature for row in toxic), 0)
    for row in found:
        for feature in _features(row.word or ""):
            if feature in clean:
                clean[feature] = max(clean[feature], row.clean)
    return sorted(row.feature for row in toxic if _telling(row.n, clean[row.feature], n1, n0))


def find_features(docs: DataFrame, restorer: Restorer, wanted: list[str]) -> DataFrame:
    """``doc_id`` and those ``features`` of its text that are wanted, as their places in the list; null for a null text."""
    places = {feature: i for i, feature in enumerate(wanted)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                texts = part.column("text").to_pylist()
                found = [None if text is None else sorted(places[x] for x in own) for text, own in zip(texts, _features_of(texts, restorer, seen, places), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<int>")


def fit(rows: DataFrame, names: list[str]) -> dict[str, float]:
    """Weights of telling features and, under "", the constant term, from the ``features`` of texts (places in ``names``) and ``toxic`` (0 or 1)."""
    sets = materialized(rows.groupBy("features", "toxic").agg(F.count("*").alias("n")))
    n0, n1 = _class_sizes(sets, F.sum("n"))
    if not n0 + n1:
        return {"": -3.0}
    held = sets.select(F.explode("features").alias("feature"), "toxic", "n").groupBy("feature")
    counts = held.agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("n")).collect() if n0 and n1 else []
    chosen = sorted(row.feature for row in counts if _telling(row.toxic, row.n - row.toxic, n1, n0))
    if not chosen:
        return {"": math.log((n1 + 1) / (n0 + 1))}
    words = sets.withColumn("features", F.col("features").cast("array<string>"))
    vectors = CountVectorizerModel.from_vocabulary([str(x) for x in chosen], inputCol="features", outputCol="vector").transform(words)
    model = LogisticRegression(featuresCol="vector", labelCol="toxic", weightCol="n", regParam=0.5 / (n0 + n1), standardization=False, maxIter=300).fit(vectors)
    # Rounded, since the last digits depend on the order in which tasks end.
    return {"": round(model.intercept, 4), **dict(zip([names[x] for x in chosen], model.coefficients.toArray().round(4).tolist(), strict=True))}


def score_documents(found: DataFrame, names: list[str], weights: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) by a document's ``features``; null and empty texts get the score of a text that says nothing."""
    values = [weights.get(x, 0.0) for x in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [weights[""] + sum(values[x] for x in own or ()) for own in batch.column("features").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))], ["doc_id", "score"])

    return found.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for measuring: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from all labels that aren't held out: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    restorer = Restorer(letter_costs(count_letters(docs)))
    usable = labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    wanted = propose_features(materialized(with_labels(docs, usable)), restorer)
    found = materialized(find_features(docs, restorer, wanted))
    scored = score_documents(found, wanted, fit(found.where("features is not null").join(usable, "doc_id"), wanted))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
