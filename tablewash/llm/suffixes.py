"""Suffix arrays of many short texts at once, in NumPy.

The letters may be anything that compares equal or not, such as word hashes.
All texts of a batch share one suffix array; suffixes of different texts have
nothing in common.
"""

from __future__ import annotations

import numpy as np

from tablewash.llm.wordarrays import mix


class SuffixArray:
    """``order``: suffixes sorted; ``place``: where each suffix stands; ``common``: letters shared with the one before.

    Sorting doubles the compared length until all suffixes differ.  The ranks of
    every doubling are kept: they tell in a few steps how far two places agree,
    forwards and backwards, exactly.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` of all texts in a row, and how many each text has."""
        total = len(letters) + len(sizes)
        ends = np.cumsum(sizes + 1) - 1             # every text ends with a letter of its own
        inside = np.ones(total, dtype=bool)
        inside[ends] = False
        text = np.repeat(np.arange(len(sizes)), sizes + 1)
        keys = np.zeros(total, dtype=np.uint64)
        keys[inside] = letters
        keys = mix(keys ^ mix(text.astype(np.uint64)))
        keys[ends] = mix(np.arange(len(sizes)).astype(np.uint64) + np.uint64(1 << 60))
        self.text, self.begin = text, (ends - sizes)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        rank = np.empty(total, dtype=np.int32)
        slots, values = np.arange(total, dtype=np.int32), keys[self.order]
        self.ranks = []
        while True:
            # Equal values are neighbours; all of them get the rank of the first.
            new = np.ones(len(slots), dtype=bool)
            new[1:] = values[1:] != values[:-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))
            rank = rank.copy()
            rank[self.order[slots]] = slots[first]
            self.ranks.append(rank)
            alone = new & np.append(new[1:], True)
            slots = slots[~alone]
            if not len(slots):
                break
            at, step = self.order[slots], 1 << (len(self.ranks) - 1)
            values = rank[at].astype(np.int64) * total + rank[at + step]
            best = np.argsort(values, kind="stable")
            self.order[slots], values = at[best], values[best]
        self.place = rank
        self.common = np.full(total, -1, dtype=np.int32)
        self.common[1:] = 0
        near = np.flatnonzero(self.ranks[0][self.order[1:]] == self.ranks[0][self.order[:-1]]) + 1
        self.common[near] = self.agree(self.order[near - 1], self.order[near])

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters from ``a`` on equal those from ``b`` on."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            same = self.ranks[k][a] == self.ranks[k][b]
            a[same] += 1 << k
            b[same] += 1 << k
        return a - start

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters before ``a`` equal those before ``b``."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            step = 1 << k
            inside = (a >= step) & (b >= step)
            same = inside & (self.ranks[k][np.maximum(a - step, 0)] == self.ranks[k][np.maximum(b - step, 0)])
            a[same] -= step
            b[same] -= step
        return start - a


def splits(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every slot that shares letters with the one before: ``slot, left, right``.

    Slots ``left..slot-1`` and ``slot..right-1`` are two neighbouring parts of
    an interval of suffixes that share ``common[slot]`` letters and no suffix of
    one part shares more with one of the other.  Any two suffixes with a common
    beginning are divided by exactly one slot.
    """
    least = [common]
    while 1 << len(least) <= len(common):
        step, last = 1 << (len(least) - 1), least[-1]
        wider = np.full_like(last, -1)
        wider[:-step] = np.minimum(last[:-step], last[step:])
        least.append(wider)
    slot = np.flatnonzero(common > 0)
    depth = common[slot]
    left, right = slot.copy(), slot + 1
    for k in reversed(range(len(least))):
        step = 1 << k
        more = (left >= step) & (least[k][np.maximum(left - step, 0)] > depth)
        left[more] -= step
        more = (right < len(common)) & (least[k][np.minimum(right, len(common) - 1)] >= depth)
        right[more] += step
    return slot, left - 1, right
