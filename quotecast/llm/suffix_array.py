"""Suffix order by difference cover, in whole-array steps.

The suffixes that start at two of three positions are sorted by triples of
characters.  Where triples repeat, their names form a shorter text whose
suffixes are sorted in the same way.  The remaining suffixes are one character
followed by a sorted suffix, and find their places among the others by binary
search.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; ``text`` holds positive integers."""
    text, n = np.asarray(text, np.int64), len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    ahead = np.concatenate([text, np.zeros(3, np.int64)])
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([ones, twos])
    names, count = _names(_packed(ahead[sample], ahead[sample + 1], ahead[sample + 2]))
    if count < len(sample):
        order = suffix_array(names + 1)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(len(sample))
    else:
        order = np.empty(len(sample), np.int64)
        order[names] = np.arange(len(sample))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_packed(ahead[rest], rank[rest + 1]))]
    # How many sampled suffixes of either kind come before each of the rest.
    before = np.arange(len(rest))
    for kind in (1, 2):
        own = sampled[sampled % 3 == kind]
        both = np.concatenate([own, rest])
        keys = (_packed(ahead[both], rank[both + 1]) if kind == 1
                else _packed(ahead[both], ahead[both + 1], rank[both + 2]))
        before += np.searchsorted(keys[:len(own)], keys[len(own):])
    result = np.empty(n, np.int64)
    among_rest = np.zeros(n, bool)
    among_rest[before] = True
    result[among_rest], result[~among_rest] = rest, sampled
    return result


def _names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense numbers of the keys in their order, and how many there are."""
    order = np.argsort(keys)
    ordered = keys[order]
    steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    names = np.empty(len(keys), np.int64)
    names[order] = steps
    return names, int(steps[-1]) + 1


def _packed(*columns: np.ndarray) -> np.ndarray:
    """One integer for each row of columns, in the same order."""
    key, size = columns[0], int(columns[0].max()) + 1
    for column in columns[1:]:
        width = int(column.max()) + 1
        if size * width >= 1 << 63:
            key, size = _names(key)
        key, size = key * width + column, size * width
    return key
