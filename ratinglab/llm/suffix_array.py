"""Suffix arrays of a bounded byte array, in numpy.

``sorted_suffixes`` sorts by eight bytes first and then doubles the compared
length as Larsson and Sadakane do: a suffix's rank stands for its first ``h``
bytes, pairs of ranks stand for ``2h``, and only groups that are still tied
take part in a step. ``common_prefixes`` is Kasai's scan, run over many texts
at a time.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(data: np.ndarray) -> np.ndarray:
    """Start positions in the order of their suffixes."""
    n = len(data)
    words = _words(data)[:n]
    order = np.argsort(words)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    _set_ranks(rank, order, words[order], 0)
    tied = _tied(rank, order)
    length = 8
    while len(tied):
        suffixes = order[tied]
        after = rank[np.minimum(suffixes + length, n)]
        by_pair = np.argsort(rank[suffixes] * (n + 2) + after + 1)
        suffixes, after = suffixes[by_pair], after[by_pair]
        groups = rank[suffixes]
        order[tied] = suffixes
        new = np.ones(len(tied), bool)
        new[1:] = (groups[1:] != groups[:-1]) | (after[1:] != after[:-1])
        heads = np.maximum.accumulate(np.where(new, tied, 0))
        rank[suffixes] = heads
        again = np.zeros(len(tied), bool)
        again[1:] = ~new[1:]
        again[:-1] |= ~new[1:]
        tied = tied[again]
        length *= 2
    return order


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them; zeros follow the end."""
    padded = np.zeros(len(data) + 16, np.uint64)
    padded[: len(data)] = data
    words = padded[:-1] << np.uint64(8) | padded[1:]
    words = words[:-2] << np.uint64(16) | words[2:]
    return words[:-4] << np.uint64(32) | words[4:]


def _set_ranks(rank: np.ndarray, order: np.ndarray, keys: np.ndarray, base: int) -> None:
    """A suffix's rank is the place where its group of equal keys starts."""
    new = np.ones(len(order), bool)
    new[1:] = keys[1:] != keys[:-1]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(base, base + len(order)), 0))


def _tied(rank: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Places in the order whose group has more than one suffix."""
    groups = rank[order]
    same = groups[1:] == groups[:-1]
    tied = np.zeros(len(order), bool)
    tied[1:] = same
    tied[:-1] |= same
    return np.flatnonzero(tied)


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """For each place in the order, bytes shared with the suffix before it, up to ``limit``.

    ``starts`` are the texts' first positions. The suffix one byte on shares at
    least one byte less with its own predecessor, so each text is scanned once
    from its start, all texts side by side.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    ends = np.append(starts[1:], n)
    words = _words(data)
    padded = np.append(data, np.uint8(0))
    shared = np.zeros(n, np.int64)
    lanes = np.arange(len(starts))
    height = np.zeros(len(starts), np.int64)
    step = 0
    while len(lanes):
        at = starts[lanes] + step
        lanes, at = lanes[at < ends[lanes]], at[at < ends[lanes]]
        if not len(lanes):
            break
        other = before[at]
        tall = np.where(other < 0, 0, np.maximum(height[lanes] - 1, 0))
        for wide, source in ((8, words), (1, padded)):
            grow = np.flatnonzero(other >= 0)
            while len(grow):
                a, b = at[grow] + tall[grow], other[grow] + tall[grow]
                more = (tall[grow] + wide <= limit) & (np.maximum(a, b) + wide <= n)
                more &= source[np.minimum(a, n)] == source[np.minimum(b, n)]
                grow = grow[more]
                tall[grow] += wide
        height[lanes] = tall
        shared[at] = tall
        step += 1
    return shared[order]
