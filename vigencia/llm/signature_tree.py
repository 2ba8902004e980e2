"""Exact Jaccard links among a block of sets, by a signature tree.

A leaf holds one set's token bitmap and size; a node holds the OR of its
children's bitmaps, their range of sizes and their largest slack (tokens that
share a bit with another token of the same set). Two sets have at most as many
tokens in common as their bitmaps have bits in common, plus the slack of either.
The tree is walked against itself, and a pair of nodes goes no further when that
bound or the sizes rule out every pair of sets below it.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
FANOUT = 8
_CHUNK = 40_000  # node pairs compared at once
_TOKENS = 2_000_000  # tokens compared at once


class SignatureTree:
    """Levels from the leaves (the sets, in the order given) to at most FANOUT top nodes."""

    def __init__(self, sets: list[np.ndarray]):
        n = np.array([len(s) for s in sets], np.int64)
        bits = np.zeros((len(sets), BITS // 64), np.uint64)
        for i, s in enumerate(sets):
            row = np.zeros(BITS, bool)
            row[(s % np.uint64(BITS)).astype(np.int64)] = True
            bits[i] = np.packbits(row).view(np.uint64)
        slack = n - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, n, n, slack)]
        while len(self.levels[-1][1]) > FANOUT:
            bits, low, high, slack = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at),
            ))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold two sets whose Jaccard similarity reaches the threshold."""
        bits, low, high, slack = self.levels[level]
        sized = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        keep = np.flatnonzero(sized)
        for at in range(0, len(keep), _CHUNK):
            k = keep[at : at + _CHUNK]
            x, y = a[k], b[k]
            most = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(slack[x], slack[y])
            most = np.minimum(most, np.minimum(high[x], high[y]))
            sized[k] = (100 + percent) * most >= percent * (low[x] + low[y])
        return sized

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of leaves i < j that no bound rules out, by i."""
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][1]))
        for level in range(top, -1, -1):
            ok = self._possible(level, a, b, percent)
            a, b = a[ok], b[ok]
            if level:
                below = len(self.levels[level - 1][1])
                step = np.arange(FANOUT)
                x = np.broadcast_to((a[:, None] * FANOUT + step)[:, :, None], (len(a), FANOUT, FANOUT)).ravel()
                y = np.broadcast_to((b[:, None] * FANOUT + step)[:, None, :], (len(b), FANOUT, FANOUT)).ravel()
                ok = (x <= y) & (y < below)
                a, b = x[ok], y[ok]
        ok = a < b
        a, b = a[ok], b[ok]
        order = np.argsort(a, kind="stable")
        return a[order], b[order]


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many tokens one sorted set has in common with each other set."""
    out, at = [], 0
    while at < len(others):
        end, held = at, 0
        while end < len(others) and (end == at or held + len(others[end]) <= _TOKENS):
            held += len(others[end])
            end += 1
        some = others[at:end]
        tokens = np.concatenate(some)
        place = np.minimum(np.searchsorted(one, tokens), len(one) - 1)
        starts = np.cumsum([0, *map(len, some[:-1])])
        out.append(np.add.reduceat((one[place] == tokens).astype(np.int64), starts))
        at = end
    return np.concatenate(out)


def linked_groups(sets: list[np.ndarray], percent: int = 75) -> np.ndarray:
    """For each non-empty sorted set, the position of the first set that links reach from it.

    Pairs that earlier links already connect are not compared, so a block of
    near copies costs about one comparison a set, not one a pair.
    """
    label = np.arange(len(sets))
    if len(sets) < 2:
        return label
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
    near = [sets[i] for i in order]
    a, b = SignatureTree(near).pairs(percent)
    starts = np.searchsorted(a, np.arange(len(near) + 1))
    for i in range(len(near)):
        js = b[starts[i] : starts[i + 1]]
        js = js[label[js] != label[i]]
        if len(js):
            others = [near[j] for j in js]
            common = _overlaps(near[i], others)
            union = len(near[i]) + np.array([len(s) for s in others]) - common
            for group in np.unique(label[js[100 * common >= percent * union]]):
                label[label == group] = label[i]
    first = np.full(len(near), len(near))
    np.minimum.at(first, label, np.array(order))
    out = np.empty(len(near), np.int64)
    out[order] = first[label]
    return out
