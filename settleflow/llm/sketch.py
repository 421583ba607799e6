"""Fast similarity sketches: one MinHash coordinate per bin, all of them filled.

A set is thrown into the bins in rounds. In round ``i`` every element gets a
fresh hash, whose top bits name a bin and whose other bits are its value there;
a bin keeps the smallest value of the earliest round that reached it. After as
many rounds as there are bins, each bin that is still empty takes the smallest
hash of all elements in a round of its own, so no coordinate is ever missing.
Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, with concentration as for independent MinHash functions, at the
cost of about one pass over the set instead of one for each coordinate.
"""

from __future__ import annotations

import numpy as np

from settleflow.llm.words import mix

BINS = 128
_BIN_BITS = 7
_ROUND_BITS = 8
_STEP = 0xD1B54A32D192ED03


def _seeds(first: int, last: int) -> np.ndarray:
    return mix(np.arange(first + 1, last + 1, dtype=np.uint64) * np.uint64(_STEP))


def similarity_sketch(elements: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes: one value for each of the bins."""
    sketch = np.zeros(BINS, dtype=np.uint64)
    empty = np.ones(BINS, dtype=bool)
    at_once = int(min(BINS, max(1, 512 // len(elements))))
    bins = np.arange(BINS, dtype=np.uint64)
    first = 0
    while first < BINS and empty.any():
        last = min(BINS, first + at_once)
        hashes = mix(elements[None, :] ^ _seeds(first, last)[:, None])
        low = np.uint64(64 - _BIN_BITS)
        rounds = np.arange(first, last, dtype=np.uint64)[:, None] << np.uint64(64 - _BIN_BITS - _ROUND_BITS)
        value = (hashes << np.uint64(_BIN_BITS)) >> np.uint64(_BIN_BITS + _ROUND_BITS)
        ranked = ((hashes >> low) << low) | rounds | value
        ranked = np.sort(ranked[empty[hashes >> low]] if first else ranked.ravel())
        if not len(ranked):
            first = last
            continue
        place = np.searchsorted(ranked, bins << low)
        found = ranked[np.minimum(place, len(ranked) - 1)]
        fill = empty & (place < len(ranked)) & ((found >> low) == bins)
        sketch[fill] = mix(found[fill])
        empty &= ~fill
        first = last
    for b in np.flatnonzero(empty):
        sketch[b] = mix(elements ^ _seeds(BINS + b, BINS + b + 1)).min()
    return sketch


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each full band of ``rows`` consecutive coordinates."""
    bands = len(sketch) // rows
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch[: bands * rows].reshape(bands, rows).T:
        keys = mix(keys * np.uint64(_STEP) + column)
    return keys
