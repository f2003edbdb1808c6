"""b-bit MinHash against comparing all sets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from llm.corpus_rows import ODD, corpus, table
from llm.test_repeats import _groups
from tripcraft.llm import minhash


def test_estimates_are_close():
    pick = np.random.default_rng(1)
    grams = pick.integers(0, 2**64, 3000, np.uint64)
    for share in (0.0, 0.3, 0.8, 1.0):
        a, b = grams[:1000], np.concatenate([grams[: int(1000 * share)], grams[1000 : 2000 - int(1000 * share)]])
        signatures = minhash.packed(minhash.minima(np.concatenate([a, b]), np.array([1000, 0, 1000])))
        similarity = share / (2 - share)
        assert abs(minhash.estimated(signatures[0], signatures[1:])[0] - similarity) < 0.15


@pytest.mark.parametrize(("n", "similarity", "block_grams"), [(2, (4, 5), 250_000), (2, (4, 5), 60), (5, (9, 10), 400)])
def test_groups_match_all_pairs(spark, n, similarity, block_grams):
    """Small blocks deal every cluster out; links between blocks must still be found."""
    rows = corpus(4, 90)
    chain = [f"w{i}" for i in range(60)]  # each text links with the next, the ends don't
    rows += [(1000 + i, " ".join(chain[i : i + 30])) for i in range(0, 30)]
    found = minhash.near_duplicates(table(spark, rows), n, similarity, block_grams).collect()
    expected = _groups(rows, n, *similarity)
    assert Counter(tuple(row)[:3] for row in found) == expected
    assert all(row.kept == (row.doc_id is not None and row.doc_id == row.component_id) for row in found)
    assert sum(doc_id != least for doc_id, _, least in expected.elements()) > 20


def test_nothing_to_compare(spark):
    assert minhash.near_duplicates(table(spark, ODD).where("false")).count() == 0
    assert {row.component_id for row in minhash.near_duplicates(table(spark, [(1, "a b c"), (2, None)])).collect()} == {1, 2}
    with pytest.raises(ValueError):
        minhash.near_duplicates(table(spark, ODD), similarity=(1, 2))
