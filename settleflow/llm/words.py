"""Word hashes and shingle sets of whole texts, computed on byte buffers.

Texts are lower-cased in A-Z only and cut into words by a table that says for
each byte of the UTF-8 form whether it belongs to a word. Every word gets a
64-bit hash of its bytes. All of it runs on whole buffers with numpy, in
pieces of bounded size, so a text of any length needs little memory beyond
its own bytes and eight bytes for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Words are runs of anything but a space and the characters from tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of digits, letters a-z and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for buffers of up to ``n`` bytes."""
    size = max(2 * _PIECE, 1 << (n + 1).bit_length())
    if size not in _tables:
        _tables.clear()
        _tables[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever in a buffer the span lies."""
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def _hash_buffer(buffer: bytes, word_bytes: np.ndarray, first: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words of one lower-cased buffer."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(data, starts, np.minimum(ends, starts + first) if first else ends), starts


def _last_gap(buffer: bytes, start: int, stop: int, word_bytes: np.ndarray) -> int:
    """The place after the last separator in ``buffer[start:stop]``; if none, after the next one."""
    gaps = np.flatnonzero(~word_bytes[np.frombuffer(buffer, np.uint8, stop - start, start)])
    while not len(gaps) and stop < len(buffer):
        start, stop = stop, min(len(buffer), stop + _PIECE)
        gaps = np.flatnonzero(~word_bytes[np.frombuffer(buffer, np.uint8, stop - start, start)])
    return start + int(gaps[-1]) + 1 if len(gaps) else len(buffer)


def _long_text(buffer: bytes, word_bytes: np.ndarray, first: int | None) -> np.ndarray:
    found, start = [], 0
    while start < len(buffer):
        stop = start + _PIECE
        stop = len(buffer) if stop >= len(buffer) else _last_gap(buffer, start, stop, word_bytes)
        found.append(_hash_buffer(buffer[start:stop], word_bytes, first)[0])
        start = stop
    return np.concatenate(found)


def word_hashes(texts: Iterable[str | None], word_bytes: np.ndarray = SPACED,
                first: int | None = None) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order, or of their ``first`` bytes; none for a null or empty text."""
    pending: list[bytes] = []
    size = 0
    for text in texts:
        buffer = (text or "").encode("utf-8", "surrogatepass").lower()
        if len(buffer) >= _PIECE:
            yield from _many(pending, word_bytes, first)
            pending, size = [], 0
            yield _long_text(buffer, word_bytes, first)
            continue
        pending.append(buffer)
        size += len(buffer) + 1
        if size >= _PIECE:
            yield from _many(pending, word_bytes, first)
            pending, size = [], 0
    yield from _many(pending, word_bytes, first)


def _many(buffers: list[bytes], word_bytes: np.ndarray, first: int | None) -> Iterator[np.ndarray]:
    if not buffers:
        return
    hashes, starts = _hash_buffer(b" ".join(buffers), word_bytes, first)
    ends = np.cumsum([len(b) + 1 for b in buffers])
    cuts = np.searchsorted(starts, ends)
    begin = 0
    for cut in cuts:
        yield hashes[begin:cut]
        begin = cut


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole sequence if it is shorter but not empty."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return mix(out)


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The distinct window hashes of a text, ascending."""
    return np.unique(windows(words, width))
