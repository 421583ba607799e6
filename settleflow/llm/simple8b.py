"""Simple-8b: word-aligned coding of token ids.

Each 64-bit word holds a selector in its top four bits and, below it, as many
ids as fit in 60 bits at one width. Selector 0 stands for a run of zeros. An id
of 2**60 or more is an escape: its word holds a place in the list of such ids,
which follows the words. Every word can be decoded on its own, so whole blocks
are decoded with a few array operations for each selector.
"""

from __future__ import annotations

import numpy as np

#: Ids in a word and bits for each, by selector from 1.
SHAPES = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
          (2, 30), (1, 60)]
ZEROS = 120
ESCAPE = 15
_COUNTS = np.array([ZEROS, *(n for n, _ in SHAPES), 1], dtype=np.int64)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place the selector that packs most ids if a word starts there."""
    best = np.full(len(ids), ESCAPE, dtype=np.uint8)
    for selector in [*range(len(SHAPES), 0, -1), 0]:
        count, bits = SHAPES[selector - 1] if selector else (ZEROS, 0)
        if len(ids) < count:
            continue
        small = ids < np.uint64(1 << bits)
        joined = 1  # places from which so many ids are small
        while joined < count:
            step = min(joined, count - joined)
            small = small[:-step] & small[step:]
            joined += step
        best[: len(small)][small] = selector
    return best


def encode(ids: np.ndarray) -> bytes:
    """The coded form of non-negative ids: number of words, words, escaped ids, each in 64 bits."""
    ids = ids.astype(np.uint64)
    best = _selectors(ids)
    steps = _COUNTS[best].tolist()
    places, place = [], 0
    while place < len(steps):
        places.append(place)
        place += steps[place]
    at = np.array(places, dtype=np.int64)
    chosen = best[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(SHAPES, 1):
        mine = np.flatnonzero(chosen == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= ids[at[mine] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return np.concatenate([np.array([len(words)], np.uint64), words, ids[at[escaped]]]).astype("<u8").tobytes()


def decode(coded: bytes) -> np.ndarray:
    """The ids of a coded block."""
    data = np.frombuffer(coded, dtype="<u8")
    words, escapes = data[1 : 1 + int(data[0])], data[1 + int(data[0]) :]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    after = np.cumsum(_COUNTS[selectors])
    before = after - _COUNTS[selectors]
    ids = np.zeros(int(after[-1]) if len(after) else 0, dtype=np.uint64)
    for selector, (count, bits) in enumerate(SHAPES, 1):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            ids[before[mine] + k] = (words[mine] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selectors == ESCAPE)
    ids[before[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids
