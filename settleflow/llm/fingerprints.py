"""SimHash fingerprints of whole texts.

A text's three-word shingles are hashed by XXH64; a bit of its fingerprint is
set if it is set in more than half of the hashes, so texts that share most
shingles differ in few bits. The bits of all texts at hand are counted
together, eight counters to a word.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42
_TOGETHER = 1 << 18
_BYTES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, width: int) -> Iterable[int]:
    words = text.split()  # at ASCII white space
    if len(words) <= width:
        return (xxh64_intdigest(b" ".join(words), SEED),) if words else ()
    joined = b" ".join(words)
    ends = list(accumulate(map((1).__add__, map(len, words)), initial=0))
    return [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(ends, ends[width:])]


def _majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fingerprint of each group of hashes; no group is empty."""
    starts = np.cumsum(sizes) - sizes
    parts = (sizes + 254) // 255  # a counter of eight bits holds that many
    owner = np.repeat(np.arange(len(sizes)), parts)
    cuts = starts[owner] + 255 * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    prints = np.zeros(len(sizes), dtype=np.uint64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTES, cuts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), np.cumsum(parts) - parts, axis=0)
        set_bits = (2 * counts > sizes[:, None]).astype(np.uint8)
        prints |= set_bits.view("<u8").ravel() << np.uint64(bit)
    return prints


def simhash(texts: Iterable[bytes | None], width: int = 3) -> np.ndarray:
    """The fingerprint of each UTF-8 text, with A-Z lower-cased; zero for one without words."""
    prints: list[np.ndarray] = []
    hashes: list[int] = []
    sizes: list[int] = []

    def flush() -> None:
        counted, found = np.array(sizes, dtype=np.int64), np.zeros(len(sizes), dtype=np.uint64)
        if hashes:
            found[counted > 0] = _majorities(np.array(hashes, dtype=np.uint64), counted[counted > 0])
        prints.append(found)
        hashes.clear()
        sizes.clear()

    for text in texts:
        before = len(hashes)
        hashes.extend(_shingle_hashes((text or b"").lower(), width))
        sizes.append(len(hashes) - before)
        if len(hashes) >= _TOGETHER:
            flush()
    flush()
    return np.concatenate(prints)
