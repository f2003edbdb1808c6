"""Removal of repeated passages and near duplicates, against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from llm.corpus_rows import ODD, WORD, corpus, in_order, table
from tripcraft.llm import recurrence, repeated_words
from tripcraft.llm.components import components
from tripcraft.llm.suffixes import suffix_array


@given(st.binary(min_size=1, max_size=300) | st.text("ab", min_size=1, max_size=300).map(str.encode))
@settings(max_examples=150, deadline=None)
def test_suffixes_are_in_order(data):
    order = suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert sorted(order) == list(range(len(data)))
    heads = [data[i : i + 104].ljust(104, b"\0") for i in order]
    assert heads == sorted(heads)


def _covered(units, size, seen):
    gone = [False] * len(units)
    for i in range(len(units) - size + 1):
        run = units[i : i + size]
        if run in seen:
            gone[i : i + size] = [True] * size
        seen.add(run)
    return gone


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 3000])
def test_repeated_words(spark, chunk_bytes):
    rows, seen, expected = in_order(corpus(2)), set(), Counter()
    for doc_id, text in rows:
        words = tuple(WORD.findall(text or ""))
        gone = _covered(words, repeated_words.WINDOW, seen)
        expected[doc_id, len(words), sum(gone), " ".join(x for x, g in zip(words, gone) if not g)] += 1
    found = repeated_words.remove_repeated_words(table(spark, rows), chunk_bytes).collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(row.n_removed for row in found) > 500


def _groups(rows, n, num, den):
    sets = []
    for _, text in rows:
        words = WORD.findall("".join(x.lower() if x.isascii() else x for x in text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and den * len(a & b) >= num * len(a | b) and group[i] != group[j]:
                group = [group[j] if x == group[i] else x for x in group]
    least = defaultdict(list)
    for i, g in enumerate(group):
        least[g] += [rows[i][0]] if rows[i][0] is not None else []
    return Counter((rows[i][0], len(sets[i]), min(least[g], default=None)) for i, g in enumerate(group))


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (500, 500)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_texts_travel_compressed(spark):
    rows = [(i, f"line {i % 7} of a made-up text\n" * 50) for i in range(200)]
    packed = recurrence.chunked(table(spark, [*rows, *ODD]), 100_000).docs.toArrow()
    assert sum(len(x.as_py()) for x in packed["docs"]) < sum(len(text) for _, text in rows) / 5
    found = recurrence.in_order(packed)
    assert Counter(zip(found["doc_id"].to_pylist(), found["text"].to_pylist(), strict=True)) == Counter((doc_id, text) for doc_id, text, *_ in [*rows, *ODD])
