"""Suffix arrays of byte strings in numpy: sorting, common prefixes, and search."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one big-endian number, so numbers order as the bytes do."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))[at].astype(np.uint64)


def suffix_array(text: np.ndarray, padding: int) -> np.ndarray:
    """Start positions of all suffixes in order; ``text`` ends in ``padding`` (at least 8) zero bytes that start none.

    Larsson and Sadakane's refinement: a suffix sorted by its first h bytes is
    placed among its equals by the rank of the suffix h bytes further on. Only
    suffixes that still have equals are sorted again.
    """
    size = len(text) - padding
    key = words_at(text, np.arange(size))
    order = np.argsort(key)
    tied = np.arange(size)
    rank = np.full(size + 1, -1, np.int64)
    key, h = key[order], 8
    while True:
        start = np.ones(len(tied), bool)
        start[1:] = key[1:] != key[:-1]
        rank[order[tied]] = tied[start][np.cumsum(start) - 1]
        tied = tied[~(start & np.append(start[1:], True))]
        if not len(tied):
            return order
        at = order[tied]
        # Suffixes of at most h bytes come before longer ones, the shorter first.
        after = np.where(at + h < size, rank[np.minimum(at + h, size)] + h + 1, size - at)
        key = rank[at] << 32 | after
        again = np.argsort(key)
        order[tied], key, h = at[again], key[again], 2 * h


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that each suffix in ``order`` shares with the one before it.

    Kasai's observation: a suffix that starts s bytes later shares at most s
    bytes less with its neighbour. Every 64th position is compared from scratch;
    then the positions half way between known ones start from what those leave over.
    """
    size = len(order)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(size, np.int64)
    step = 64
    at, known = np.arange(0, size, step), None
    while True:
        known = np.zeros(len(at), np.int64) if known is None else known
        shared[at] = known
        active = at[(before[at] >= 0) & (known < limit)]
        while len(active):
            here = shared[active]
            different = words_at(text, active + here) ^ words_at(text, before[active] + here)
            # Leading equal bytes: those above the highest bit that differs.
            bits = np.frexp((different >> np.uint64(11)).astype(np.float64))[1] + 11
            equal = np.where(different == 0, 8, np.where(different < 1 << 11, np.where(different < 256, 7, 6), (64 - bits) // 8))
            shared[active] = here + equal
            active = active[(equal == 8) & (here + 8 < limit)]
        step //= 2
        if not step:
            return np.minimum(shared, limit)[order]
        at = np.arange(step, size, 2 * step)
        known = np.maximum(shared[at - step] - step, 0)


def find_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each row occurs in ``table``, whose rows are sorted; binary search for all rows at once."""
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(table), np.int64)
    found = np.zeros(len(rows), bool)
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        there, wanted = table[middle], rows[active]
        first = (there != wanted).argmax(axis=1)
        pick = np.arange(len(active))
        a, b = there[pick, first], wanted[pick, first]
        found[active[a == b]] = True
        low[active] = np.where(a < b, middle + 1, low[active])
        high[active] = np.where(a > b, middle, high[active])
        active = active[(a != b) & (low[active] < high[active])]
    return found
