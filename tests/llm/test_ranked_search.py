"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from llm.corpus_rows import corpus, table
from tripcraft.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(x.lower() if x.isascii() else x for x in text or ""))


def _expected(docs, items, most):
    held = [(i, Counter(_terms(x))) for i, x in docs]
    number, total = sum(bool(x) for _, x in held), sum(sum(x.values()) for _, x in held)
    has = Counter(t for _, x in held for t in x)
    out = Counter()
    for item, text in set(items):
        scores = []
        for i, own in held:
            m = 10 + 90 * sum(own.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * has[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(_terms(text)) if own[t])
            scores.append((-score, i is None, i or 0, i))
        out.update((item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scores)[:most], 1) if x[0] < 0)
    return out


@pytest.mark.parametrize(("most", "postings"), [(10, 2_000_000), (3, 300)])
def test_best_documents_match_plain_scores(spark, monkeypatch, most, postings):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    docs = corpus(8, 150)
    items = [(i, x) for i, x in corpus(9, 25)] + [(1, "the same id"), (None, docs[3][1]), (2000, docs[5][1]), (2001, "nowhere at all"), (2002, "?!")]
    found = ranked_search.best_documents(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), most)
    expected = _expected(docs, items, most)
    assert Counter(map(tuple, found.collect())) == expected
    assert len(expected) > 50


@given(st.lists(st.dictionaries(st.integers(0, 5), st.integers(1, 3), max_size=6), min_size=1, max_size=120), st.sets(st.integers(0, 5), min_size=1), st.integers(1, 5))
@settings(max_examples=200, deadline=None)
def test_best_positions_stop_in_time(documents, wanted, most):
    """Few different impacts give many ties at the end of a search."""
    flat = [(t, n) for x in documents for t, n in sorted(x.items())]
    terms, counts = np.array(flat, np.int64).reshape(-1, 2).T
    weights = np.array([5, 5, 3, 0, 1, 9])
    lists = ranked_search.ImpactLists(np.full(len(documents), 50), np.array([len(x) for x in documents]), terms, counts, weights)
    found, scores = lists.best(np.array(sorted(wanted)), most)
    plain = [sum(int(weights[t]) * (10**9 * n // (1000 * n + 400)) for t, n in x.items() if t in wanted) for x in documents]
    expected = sorted((-s, i) for i, s in enumerate(plain) if s > 0)[:most]
    assert list(zip((-scores).tolist(), found.tolist())) == expected


def test_nothing_to_search(spark):
    docs = table(spark, corpus(8, 5))
    nothing = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "item_id long, text string")
    assert ranked_search.best_documents(docs, nothing).count() == 0
    assert ranked_search.best_documents(docs.where("false"), docs.selectExpr("doc_id as item_id", "text")).count() == 0
