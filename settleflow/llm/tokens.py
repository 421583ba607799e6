"""Token ids of whole texts, with every distinct piece of text encoded once.

A byte-level BPE never merges across certain places, such as the one between a
word and the space after it. Texts are cut there, equal pieces are recognised
by a hash of their bytes, and the tokenizer only sees pieces that this worker
doesn't know yet. The ids are the same as for whole texts. A tokenizer of any
other build gets the texts whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from settleflow.llm.words import span_hashes

_PIECE = 1 << 20
_KNOWN = 600_000
_TOGETHER = 64

# Byte classes: letters, digits, other printable ASCII, the apostrophe, the space, other ASCII white space, the rest.
_LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE, _BREAK, _OTHER, _END = range(8)
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[0x21:0x7F] = _MARK
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_CLASS[0x30:0x3A] = _DIGIT
_CLASS[0x27] = _APOSTROPHE
_CLASS[0x20] = _SPACE
_CLASS[0x09:0x0E] = _BREAK
_WHITE = np.isin(np.arange(8), [_SPACE, _BREAK])
_SOLID = np.isin(np.arange(8), [_LETTER, _DIGIT, _MARK, _APOSTROPHE])


def _cut_table() -> np.ndarray:
    """Whether a token always ends between two neighbouring bytes of these classes."""
    cut = np.zeros((8, 8), dtype=bool)
    for a in (_LETTER, _DIGIT, _MARK, _APOSTROPHE):
        cut[a, [_SPACE, _BREAK]] = True
        cut[_BREAK, a] = True
    for a, b in ((_LETTER, _DIGIT), (_LETTER, _MARK), (_DIGIT, _MARK), (_DIGIT, _APOSTROPHE)):
        cut[a, b] = cut[b, a] = True
    cut[_LETTER, _APOSTROPHE] = True  # but not the other way: 's and the like are tokens
    return cut


_CUT = _cut_table()


def _classes(data: np.ndarray) -> np.ndarray:
    kinds = _CLASS[data]
    # Two-byte letters from U+00C0 to U+00FF; the two others there are the multiplication and division signs.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _LETTER
    return kinds


def _cuts(kinds: np.ndarray) -> np.ndarray:
    """Ascending places before which the text may be cut, without the first."""
    here = _CUT[kinds[:-1], kinds[1:]]
    here[:-1] |= _WHITE[kinds[1:-1]] & _SOLID[kinds[2:]]  # of a run of white space the last is apart
    return np.flatnonzero(here) + 1


class Encoder:
    """Encodes texts with the tokenizer of a file, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        build = json.loads(self.tokenizer.to_str())
        splitter = build.get("pre_tokenizer") or {}
        self.cuts = (
            build["model"]["type"] == "BPE" and not build.get("normalizer") and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        )
        # Text that spells an added token is that token, and ends the text before it.
        added = build.get("added_tokens") or []
        self.cuts = self.cuts and not any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        self.added = {t["content"]: t["id"] for t in added}
        self.find_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.cuts = self.cuts and len(line_break) == 1
        self.line_break = line_break[0] if line_break else None
        self.names = np.zeros(0, dtype=np.uint64)  # hashes of the known pieces, ascending
        self.starts = np.zeros(0, dtype=np.int32)  # where the ids of each begin
        self.sizes = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encode_plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of pieces without line breaks, many to a call with line breaks between them."""
        lines = ["\n".join(pieces[k : k + _TOGETHER]) + "\n" for k in range(0, len(pieces), _TOGETHER)]
        found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)
        ends = np.flatnonzero(ids == self.line_break)
        return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)

    def _encode_pieces(self, pieces: list[str], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, sizes and ids of pieces; those not ``plain`` hold breaks or rare characters and are encoded one by one."""
        few, ids = self._encode_plain([pieces[k] for k in np.flatnonzero(plain)])
        rest = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[k] for k in np.flatnonzero(~plain)], add_special_tokens=False)]
        sizes, starts = np.zeros((2, len(pieces)), dtype=np.int32)
        sizes[plain], sizes[~plain] = few, [len(x) for x in rest]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return starts, sizes, np.concatenate([ids, np.fromiter(chain.from_iterable(rest), dtype=np.uint32)])

    def _many(self, buffers: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of texts that fit one buffer."""
        if not buffers:
            return
        buffer = b"\0".join(buffers) + b"\0"
        data = np.frombuffer(buffer, dtype=np.uint8)
        ends = np.cumsum([len(b) + 1 for b in buffers]) - 1
        kinds = _classes(data)
        kinds[ends] = _END
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[_cuts(kinds)] = True
        edge[ends] = edge[ends + 1] = edge[0] = True
        edges = np.flatnonzero(edge)
        starts, stops = edges[:-1], edges[1:]
        text = kinds[starts] != _END
        starts, stops = starts[text], stops[text]
        distinct, first, which = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
        place = np.searchsorted(self.names, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = place < len(self.names)
        known[inside] = self.names[place[inside]] == distinct[inside]
        begins, lengths, pool = np.zeros(len(distinct), dtype=np.int32), np.zeros(len(distinct), dtype=np.int32), self.ids
        begins[known], lengths[known] = self.starts[place[known]], self.sizes[place[known]]
        new = np.flatnonzero(~known)
        if len(new):
            begin, end = starts[first[new]], stops[first[new]]
            plain = (np.maximum.reduceat(kinds, starts)[first[new]] <= _SPACE) & (kinds[end - 1] < _SPACE)
            pieces = [buffer[a:b].decode("utf-8") for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            begins[new], lengths[new], fresh = self._encode_pieces(pieces, plain)
            begins[new] += len(pool)
            pool = np.concatenate([pool, fresh])
            if len(self.names) + len(new) <= _KNOWN:  # common pieces come early and stay; later ones are for the texts at hand only
                self.names = np.insert(self.names, place[new], distinct[new])
                self.starts = np.insert(self.starts, place[new], begins[new])
                self.sizes = np.insert(self.sizes, place[new], lengths[new])
                self.ids = pool
        sizes = lengths[which]
        after = np.cumsum(sizes, dtype=np.int64)
        total = int(after[-1]) if len(after) else 0
        ids = pool[np.repeat(begins[which] - (after - sizes), sizes) + np.arange(total)]
        done = 0
        for pieces in np.searchsorted(starts, ends).tolist():
            stop = int(after[pieces - 1]) if pieces else 0
            yield ids[done:stop]
            done = stop

    def _long(self, buffer: bytes) -> np.ndarray:
        """Ids of one text beyond the size of a buffer, which is cut where tokens end."""
        found, start = [], 0
        while start < len(buffer):
            stop = start + _PIECE
            while stop < len(buffer):
                near = _classes(np.frombuffer(buffer, np.uint8, min(4096, len(buffer) - stop), stop))
                # Both neighbours of the space are letters, digits or marks, so the cut before it is safe.
                solid = np.flatnonzero(_SOLID[near[:-2]] & (near[1:-1] == _SPACE) & _SOLID[near[2:]])
                if len(solid):
                    stop += int(solid[0]) + 1
                    break
                stop += max(1, len(near) - 2)
            found.extend(self._many([buffer[start:stop]]))
            start = stop
        return np.concatenate(found)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For each text its ids; none for a null or empty text."""
        pending: list[bytes] = []
        size = 0
        for text in texts:
            text = text or ""
            if not self.cuts:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                continue
            if self.find_added and len(parts := self.find_added.split(text)) > 1:
                yield from self._many(pending)
                pending, size = [], 0
                marks = [np.array([self.added[mark]], dtype=np.uint32) for mark in parts[1::2]]
                plain = list(self.encode(parts[::2]))
                yield np.concatenate([plain[0], *chain.from_iterable(zip(marks, plain[1:], strict=True))])
                continue
            buffer = text.encode("utf-8")
            if size + len(buffer) > _PIECE:
                yield from self._many(pending)
                pending, size = [], 0
            if len(buffer) > _PIECE:
                yield self._long(buffer)
                continue
            pending.append(buffer)
            size += len(buffer) + 1
        yield from self._many(pending)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this worker for a tokenizer file; loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
