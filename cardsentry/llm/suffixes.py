"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours.

Only suffixes that are smaller than their successor are sorted directly.  The
order of the others follows from them: a suffix that is larger than its successor
stands, among those with its first byte, in the order of these successors, so
scanning the buckets from the smallest byte up puts every one in its place.

Comparisons go as deep as ``depth`` bytes; suffixes that agree that far may come
in any order, and the end of the text compares like zero bytes.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = padded[: len(text)] << np.uint64(56)
    for k in range(1, 8):
        word |= padded[k : k + len(text)] << np.uint64(56 - 8 * k)
    return word


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is not."""
    n = len(text)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    # Within a run of one byte the byte after the run decides.
    decided = np.where(step != 0, np.arange(n), n - 1)
    after = np.minimum.accumulate(decided[::-1])[::-1]
    return step[after] > 0


def _sorted_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, ties only."""
    n = len(words)
    at = at[np.argsort(words[at], kind="stable")]
    first = words[at]
    group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]])) if len(at) else at
    for offset in range(8, depth, 8):
        tied = np.zeros(len(at), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            break
        suffixes, groups = at[places], group[places]
        beyond = suffixes + offset
        key = np.where(beyond < n, words[np.minimum(beyond, n - 1)], np.uint64(0))
        order = np.lexsort((key, groups))
        at[places], key, groups = suffixes[order], key[order], groups[order]
        new = np.zeros(len(at), np.int64)
        new[places[1:]] = (groups[1:] == groups[:-1]) & (key[1:] != key[:-1])
        group = group + np.cumsum(new)
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of a byte array, in the order of their first ``depth`` bytes."""
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    rises = _smaller_than_successor(text)
    direct = _sorted_directly(_words(text), np.flatnonzero(rises), depth)
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    buckets: list[np.ndarray] = []
    # Suffixes still to come, by first byte: the predecessors of those placed so far.
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))  # the last suffix follows the empty one

    def induce(placed: np.ndarray, byte: int) -> np.ndarray:
        """Queue the larger predecessors of suffixes; return those in the same bucket."""
        before = placed[placed > 0] - 1
        before = before[~rises[before]]
        first = text[before]
        own = before[first == byte]
        others, first = before[first != byte], first[first != byte]
        order = np.argsort(first, kind="stable")
        others, first = others[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(others, cuts) if len(others) else ():
            waiting[text[part[0]]].append(part)
        return own

    for byte in range(256):
        found, wave = [], np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        while len(wave):
            found.append(wave)
            wave = induce(wave, byte)
        found.append(direct[direct_ends[byte] : direct_ends[byte + 1]])
        induce(found[-1], byte)
        buckets += found
    return np.concatenate(buckets)


def agrees_with_previous(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares at least ``length`` bytes with the one before it in order.

    Eight bytes are compared at a time, and only for pairs that agree so far.
    """
    n, words = len(text), _words(text)
    found = np.zeros(len(suffixes), bool)
    pairs = np.flatnonzero(np.maximum(suffixes[1:], suffixes[:-1]) + length <= n) + 1
    for offset in range(0, length, 8):
        a, b = words[suffixes[pairs] + offset], words[suffixes[pairs - 1] + offset]
        if (rest := length - offset) < 8:
            shift = np.uint64(64 - 8 * rest)
            a, b = a >> shift, b >> shift
        pairs = pairs[a == b]
    found[pairs] = True
    return found
