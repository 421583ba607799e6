"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are assignments to a credential's name, access key ids and long
hexadecimal strings. Beyond those, a window slides over each long unbroken
string and keeps the count of every character in it; where the Shannon entropy
of the window exceeds what its character class allows for words and names, the
string counts as a secret, unless an allowed pattern explains it. Known forms
and allowed words beside a random string, as in a path, don't hide it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans, in the order that ties follow.
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
#: Character classes with the entropy in bits that a window must exceed; a string belongs to the first that fits.
#: Letters and digits need less where they alternate as they hardly do in names: small alphabets can't reach more.
CLASSES = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z]+"), 4.0),
    (re.compile(r"(?=(?:[a-z]*[0-9]+[a-z]){2})[a-z0-9]+"), 3.3),
    (re.compile(r"(?=[A-Z]*[0-9]+[A-Z])[A-Z0-9]+"), 3.25),
    (re.compile(r"(?=(?:.*?(?:[a-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z][A-Z0-9])){3})[A-Za-z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.85),
)
_PART = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_TOKEN = re.compile(r"[A-Za-z0-9]{20,}")
_WORD = re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z0-9])")
_SEGMENT = re.compile(r"[A-Za-z0-9_-]+")
#: Strings that look random but aren't secret.
ALLOWED = (
    r"(?i)example|sample|placeholder|x{8}",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # identifiers in the form of a UUID
    r"(?i)0123456789|abcdefghij",
    r"^[a-z]+([_/-][a-z]+)+$",  # words joined to a name or path
)

_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_span(text: str, limit: float, window: int = WINDOW) -> tuple[int, int] | None:
    """From the first to the last window of ``text`` whose entropy exceeds ``limit`` bits; None without any."""
    most = (log2(window) - limit) * window
    counts = Counter(text[:window])
    total = sum(_TERMS[n] for n in counts.values())
    first = last = None
    for end in range(window, len(text) + 1):
        if total < most:
            first = end - window if first is None else first
            last = end
        if end < len(text):
            old, new = text[end - window], text[end]
            total += _TERMS[counts[old] - 1] - _TERMS[counts[old]]
            counts[old] -= 1
            total += _TERMS[counts[new] + 1] - _TERMS[counts[new]]
            counts[new] += 1
    return None if first is None else (first, last)


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover, both ascending."""
    starts, ends = [], []
    for a, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _without(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The stretches of ``start`` to ``end`` that the ascending ``spans`` leave, if a window fits in."""
    for a, b in spans:
        if a < end and start < b:
            if a - start >= WINDOW:
                yield start, a
            start = b
    if end - start >= WINDOW:
        yield start, end


def _random_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Stretches of an unbroken string that look random: in the whole of it, and in each token between separators."""
    found: list[tuple[int, int]] = []
    for start, end in {(0, len(text)), *(m.span() for m in _TOKEN.finditer(text))}:
        part = text[start:end]
        limit = next(bits for form, bits in CLASSES if form.fullmatch(part))
        if limit is not None and not allowed.search(part) and (span := random_span(part, limit)):
            found.append((start + span[0], start + span[1]))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def find_secrets(text: str | None, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in the whole text, by start and kind; ends are exclusive."""
    found: list[tuple[str, int, int]] = []
    if not text:
        return found
    if _NAMES.search(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    allowed = allowed or _allowed(ALLOWED)
    runs = [(m.start(), m[0]) for m in _RUN.finditer(text)]
    for start, run in runs:
        found += [("access", start + m.start(), start + m.end()) for m in _ACCESS.finditer(run) if len(m[0]) >= 20]
        found += [("hex", start + m.start(), start + m.end()) for m in _HEX.finditer(run)]
    starts, ends = _joined([(a, b) for _, a, b in found])
    for start, run in runs:
        for part in _PART.finditer(run):
            harmless = [m.span() for m in _WORD.finditer(run, *part.span()) if allowed.search(m[0])]
            harmless += [m.span() for m in _SEGMENT.finditer(run, *part.span()) if allowed.fullmatch(m[0])]
            first, last = start + part.start(), start + part.end()
            near = slice(bisect_right(ends, first), bisect_left(starts, last))
            cut = sorted([*zip(starts[near], ends[near]), *((start + a, start + b) for a, b in harmless)])
            for begin, end in _without(first, last, cut):
                found += [("entropy", begin + a, begin + b) for a, b in _random_spans(text[begin:end], allowed)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _allowed(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in patterns))


def secret_spans(text: Column | str, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The secrets of a text column as an array of kind, start and end in code points; empty for null texts."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        pattern = _allowed(allowed)
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, pattern)]
                          for t in texts], dtype=object)
    return spans(text)


def redact(text: str | None, mark: str = "[secret]", allowed: re.Pattern | None = None) -> str | None:
    """The text with every stretch that secrets cover replaced by ``mark``."""
    if not text:
        return text
    parts, done = [], 0
    for _, start, end in find_secrets(text, allowed):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(text: Column | str, mark: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> Column:
    """A text column with its secrets replaced by ``mark``; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        pattern = _allowed(allowed)
        return pd.Series([redact(t, mark, pattern) for t in texts], dtype=object)
    return clean(text)
