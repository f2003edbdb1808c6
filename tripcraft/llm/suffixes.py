"""Suffix arrays of byte strings by two-stage sorting.

A suffix is either smaller or larger than the one that starts a byte later.
Only the smaller ones are sorted directly. The larger ones then follow from a
scan over the buckets of first bytes in ascending order: a suffix stands in
its bucket in the order in which its successor was met. Each bucket is
handled as a whole with array operations.

Orders are exact up to ``DEPTH`` bytes, which is all that a search for
repeats of a fixed length needs; suffixes that agree so far stand in any order.
"""

from __future__ import annotations

import numpy as np

DEPTH = 104


def leading_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one big-endian integer; places behind the end count as 0."""
    out = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        out = out[: len(out) - size] << np.uint64(8 * size) | out[size:]
    return out[: len(text)]


def _sorted_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at these places in order of their first ``depth`` bytes, eight at a time; each step looks only at what is still tied."""
    order = at[np.argsort(words[at], kind="stable")]
    key = words[order]
    tied = np.flatnonzero(key[1:] == key[:-1])
    new = np.ones(len(order) + 1, bool)
    new[tied + 1] = False
    for skip in range(8, depth, 8):
        open_ = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(open_):
            break
        group = np.cumsum(new[open_])
        places = order[open_] + skip
        key = np.where(places < len(words), words[np.minimum(places, len(words) - 1)], 0)
        by = np.lexsort((key, group))
        order[open_], key = order[open_][by], key[by]
        new[open_[1:]] |= key[1:] != key[:-1]
    return order


def suffix_array(text: np.ndarray, words: np.ndarray | None = None, depth: int = DEPTH) -> np.ndarray:
    """Places of all suffixes of ``text`` (bytes) in ascending order of their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    words = leading_words(text) if words is None else words
    # Equal neighbours are in the same relation as the next pair that differs; the last suffix is larger than nothing.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    grows = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    smaller = np.repeat(grows, np.diff(change, prepend=-1))

    direct = _sorted_directly(words, np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in np.unique(text).tolist():
        # Larger suffixes come first in a bucket: those that a smaller byte follows, then, wave by wave, those behind the same byte.
        wave = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        bucket = [wave]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
            bucket.append(wave)
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        done = np.concatenate(bucket)
        out.append(done)
        before = done[done > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        by = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[by], prepend=-1))
        for part in np.split(before[by], cuts[1:]):
            if len(part):
                waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def same_prefix(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``: whether it has at least ``length`` bytes in common with the one before."""
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for skip in [*range(0, length - 7, 8), length - 8]:
        left = left[words[order[left] + skip] == words[order[left - 1] + skip]]
    same[left] = True
    return same
