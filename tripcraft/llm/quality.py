"""Line-first quality rules.

Pages mix prose with menus, link lists and legal boilerplate. Judging whole
documents throws good prose away with its surroundings, so each line is
judged first: lines that fail are removed, and a document is rejected only
when it loses too much of its text that way, or when what is left is junk as
a whole (hardly any words, or the same words again and again).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripcraft.llm import texts

BLANK = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Phrases of legal, cookie and navigation lines that carry no content.
BOILERPLATE = (
    "licensed under the",
    "all rights reserved",
    "accept all cookies",
    "uses cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "enable javascript",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))
_MENU = re.compile(r"\s[|>»•·/]\s|\s[|>»•·]$")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of what a document may lose."""

    phrase_share: float = 0.2  # a line with more of its characters in stock phrases is boilerplate; prose may mention one
    symbol_share: float = 0.1  # a line with more marks of SYMBOLS per character is markup or noise
    shout_share: float = 0.2  # a line with more '!' per word is shouting
    menu_share: float = 0.2  # a line with more separators per word is navigation
    lost_share: float = 0.5  # a document that loses more of its characters is rejected
    repeat_share: float = 0.5  # and so is one with more of its words in repeated 3-word windows
    least_words: int = 50  # and one with fewer words


def line_fault(line: str, rules: LineRules = LineRules()) -> str | None:
    """The rule that a line fails: 'boilerplate', 'navigation' or 'punctuation'; None for a good or blank line."""
    line = line.strip(BLANK)
    if not line:
        return None
    if sum(map(len, _BOILERPLATE.findall(line.lower()))) > rules.phrase_share * len(line):
        return "boilerplate"
    words = line.count(" ") + 1
    if len(_MENU.findall(line)) > rules.menu_share * words:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > rules.symbol_share * len(line) or line.count("!") > max(1, rules.shout_share * words):
        return "punctuation"
    return None


def clean_text(text: str, rules: LineRules = LineRules()) -> tuple[str, int]:
    """The text without its failing lines, and how many non-blank characters went with them."""
    kept, lost = [], 0
    for line in text.split("\n"):
        if line_fault(line, rules):
            lost += len(line.strip(BLANK))
        else:
            kept.append(line)
    return "\n".join(kept), lost


def _repeat_words(data: np.ndarray, words: texts.Words) -> np.ndarray:
    """For each text, its words inside 3-word windows that the text holds at least twice."""
    n, of = len(words.first) - 1, words.text_of_word()
    keys = texts.window_hashes(texts.span_hashes(data, words.starts, words.ends), 3)
    inside = np.flatnonzero(texts.window_starts(words.first, 3))
    if not len(inside):
        return np.zeros(n, np.int64)
    keys = keys[inside] ^ texts.mix(of[inside].astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.bincount(of[texts.covered(inside[counts[which] > 1], 3, len(of))], minlength=n)


def _measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Word figures of each text of a column."""
    data, offsets = texts.text_bytes(column)
    parts = []
    for a, b in texts.slices(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        words = texts.find_words(part, own)
        letters = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(letters[words.ends] - letters[words.starts])])
        symbols = np.concatenate([[0], np.cumsum(np.isin(part, list(SYMBOLS.encode())))])
        parts.append((np.diff(words.first), np.diff(chars[words.first]), np.diff(symbols[own]), _repeat_words(part, words)))
    names = ("n_words", "word_chars", "n_symbols", "n_repeat_words")
    return {k: np.concatenate([p[i] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64) for i, k in enumerate(names)}


def _repeated_lines(text: str) -> int:
    counts = Counter(x for x in text.split("\n") if x.strip(BLANK))
    return counts.total() - len(counts)


def _verdicts(column: pa.Array, rules: LineRules) -> dict[str, list | np.ndarray]:
    """Measures, cleaned text and verdict for each text of a column."""
    found: dict = _measures(column)
    repeated, cleaned, within = [], [], []
    for text in column.to_pylist():
        text = text or ""
        repeated.append(_repeated_lines(text))
        left, lost = clean_text(text, rules)
        cleaned.append(left)
        within.append(lost <= rules.lost_share * len(text))
    found["n_dup_lines"] = np.array(repeated, np.int64)
    found["base_failed"] = (found["n_words"] < rules.least_words) | (found["n_repeat_words"] > rules.repeat_share * found["n_words"])
    found["kept"] = ~found["base_failed"] & np.array(within, bool)
    found["cleaned"] = cleaned
    return found


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Documents worth keeping, in their own columns, with failing lines removed from their text.

    Every row is judged by itself, so repeated rows share their fate. A null
    or empty text has no words and is rejected. Columns other than ``text``
    pass through untouched, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, text):
            at = batch.schema.get_field_index(text)
            found = _verdicts(batch.column(at), rules)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(found["cleaned"], batch.schema.field(at).type))
            yield batch.filter(pa.array(found["kept"]))

    return docs.mapInArrow(run, docs.schema)


def measure_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """For each document its word and line figures, whether it fails as a whole, and the verdict.

    A null text has no words. Rows keep their ``doc_id``, null or repeated.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            found = _verdicts(batch.column("text"), rules)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[k]) for k in (*counts, "base_failed", "kept"))], ["doc_id", *counts, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {', '.join(f'{k} long' for k in counts)}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return measure_documents(spark.read.parquet(f"{tables}/documents.parquet"))
