"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripcraft.llm import phrases


def _rows():
    """Made-up texts in three languages, with phrases that return, repeated words, odd rows and a long text."""
    pick = random.Random(7)
    words = [*"abcdefgh", "É", "ß", "New", "york", "\x00", "漢字", "x" * 400]
    fixed = ["new York city", "a a a", "b c d e f g", "É ß"]
    rows = []
    for i in range(300):
        units = [pick.choice(fixed) if pick.random() < 0.3 else pick.choice(words) for _ in range(pick.randint(0, 25))]
        rows.append((i, pick.choice(["en", "fr", None]), "".join(x + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for x in units)))
    return [*rows, rows[0], (None, "en", "new york city"), (900, "en", None), (901, "xx", ""), (902, "en", "B C D " * 500)]


def _expected(rows, most, least, longest):
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lower = "".join(x.lower() if x.isascii() else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    frequent = {x: n for x, n in counts.items() if n >= least}
    found = []
    for (lang, words), a in frequent.items():
        inside = any(lang == x[0] and len(x[1]) > len(words) and n >= a and any(x[1][i : i + len(words)] == words for i in range(len(x[1]))) for x, n in frequent.items())
        if len(words) > 1 and not inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, out = Counter(), set()
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.add((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize(("most", "least", "longest", "sample"), [(1000, 10, 5, 2), (20, 4, 5, 50), (1000, 3, 2, 1), (1000, 30, 3, 1000)])
def test_collocations_match_plain_counts(spark, most, least, longest, sample):
    """Small samples miss frequent phrases, so further passes must find them."""
    rows = _rows()
    docs = spark.createDataFrame([(*x, 1, "p") for x in rows], "doc_id long, lang string, text string, n long, phrase string")
    found = phrases.collocations(docs, most, least, longest, sample)
    expected = _expected(rows, most, least, longest)
    assert {tuple(row) for row in found.collect()} == expected
    assert len(expected) > 10


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.collocations(empty).count() == 0
