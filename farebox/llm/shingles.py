"""Hashed word shingles of texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A-Z in lower case; space, tab, newline, vertical tab, form feed and carriage return part words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 32 or 9 <= b <= 13 else b for b in range(256))
STEP = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
FINISH = np.uint64(0xFF51AFD7ED558CCD)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * FINISH
    return (x ^ (x >> np.uint64(29))) * MIX ^ (x >> np.uint64(32))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text (NULL has none)."""
    data = b" " + b" \n ".join([(t or "").encode().translate(FOLD) for t in texts]) + b" "
    text = np.frombuffer(data, np.uint8)
    solid = text > 32
    solid |= (text < 32) & (text != 10)  # other control characters are word characters; \n parts texts
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    # Words of up to eight bytes at a time, as integers; longer words take more rounds.
    padded = np.frombuffer(data + b" " * 8, np.uint8)
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))
    sizes = stops - starts
    hashes = sizes.astype(np.uint64) * STEP
    active, at = np.arange(len(starts)), starts.copy()
    while len(active):
        left = np.minimum(stops[active] - at, 8).astype(np.uint64)
        part = eights[at] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[active] = mix(hashes[active] ^ part)
        at = at + 8
        more = at < stops[active]
        active, at = active[more], at[more]
    parts = np.flatnonzero(text == 10)
    bounds = np.concatenate([[0], np.searchsorted(starts, parts), [len(starts)]])
    return hashes, np.diff(bounds)


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the number of them.

    A text with fewer than ``words`` words has one shingle, of all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts
    windows = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(starts, windows)
    shingles = np.zeros(len(at), np.uint64)
    sizes = np.minimum(counts, words)[owner]
    for k in range(words):
        within = sizes > k
        shingles = np.where(within, mix(shingles * STEP + hashes[np.minimum(at + k, len(hashes) - 1)]), shingles) if len(at) else shingles
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(counts))
