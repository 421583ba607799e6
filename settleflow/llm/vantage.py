"""Vantage-point trees over 64-bit fingerprints, to find all pairs that differ in few bits.

Two fingerprints that differ in at most three bits differ in at most one bit
of their upper or of their lower half. There is one tree for each half. A node
holds a vantage point and a radius; fingerprints within the radius go one way,
the others the other way. By the triangle inequality two halves that differ in
one bit are at distances from the vantage point that differ by at most one. So
only fingerprints on the boundary are copied to the far side, as guests, and
every pair meets in one leaf of one tree at least.

In tight clusters most points lie on any boundary. A node is split only where
that saves comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 3
_REACH = BITS // 2
_TRIED = 12
_LOOKED_AT = 4096


@dataclass(frozen=True)
class Tree:
    """Vantage point, radius and near child of each node; the far child is the next one, and a leaf has child 0."""

    points: np.ndarray
    radii: np.ndarray
    kids: np.ndarray


def halves(prints: np.ndarray, half: int) -> np.ndarray:
    return (prints >> np.uint64(32 * half)).astype(np.uint32)


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[int, int] | None:
    """The vantage point and radius that save most comparisons; none if they save less than a tenth."""
    seen = points if len(points) <= _LOOKED_AT else rng.choice(points, _LOOKED_AT, replace=False)
    best, least = None, 0.9 * len(seen) ** 2
    for vantage in rng.choice(points, min(_TRIED, len(points)), replace=False):
        counts = np.bincount(np.bitwise_count(seen ^ vantage), minlength=33).astype(np.float64)
        near = np.cumsum(counts)
        far = len(seen) - near
        cost = near**2 + far**2 + 2 * counts * far
        radius = int(np.argmin(cost))
        if cost[radius] < least:
            best, least = (int(vantage), radius), cost[radius]
    return best


def grow(sample: np.ndarray, leaf_points: float, *, seed: int = 0) -> Tree:
    """A tree over half fingerprints whose leaves hold about ``leaf_points`` of the sample."""
    rng = np.random.default_rng(seed)
    points, radii, kids, todo = [0], [0], [0], [(0, sample)]
    while todo:
        node, held = todo.pop()
        chosen = _split(held, rng) if len(held) > max(leaf_points, 16) else None
        if chosen:
            points[node], radii[node] = chosen
            kids[node] = len(points)
            near = np.bitwise_count(held ^ np.uint32(chosen[0])) <= chosen[1]
            todo += ((len(points), held[near]), (len(points) + 1, held[~near]))
            points += (0, 0)
            radii += (0, 0)
            kids += (0, 0)
    return Tree(np.array(points, dtype=np.uint32), np.array(radii, dtype=np.int16), np.array(kids, dtype=np.int32))


def route(tree: Tree, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, leaf and whether it is a guest there, for every leaf that a point has to visit; each is at home in one."""
    row, node, guest = np.arange(len(points)), np.zeros(len(points), dtype=np.int32), np.zeros(len(points), dtype=bool)
    done = []
    while len(row):
        leaf = tree.kids[node] == 0
        done.append((row[leaf], node[leaf], guest[leaf]))
        row, node, guest = row[~leaf], node[~leaf], guest[~leaf]
        beyond = np.bitwise_count(points[row] ^ tree.points[node]).astype(np.int16) - tree.radii[node]
        near, kids = beyond <= 0, tree.kids[node]
        # A pair is found from its near side alone, so those at home on the far side need not visit the near one.
        across = np.where(guest, (beyond > -_REACH) & (beyond <= _REACH), (beyond > -_REACH) & near)
        row = np.concatenate([row, row[across]])
        node = np.concatenate([kids + ~near, (kids + near)[across]])
        guest = np.concatenate([guest, np.ones(int(across.sum()), dtype=bool)])
    rows, leaves, guests = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (row, node, guest)
    return rows, leaves, guests


def linked(left: np.ndarray, right: np.ndarray, *, together: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of links that connect whatever pairs of at most three different bits connect.

    Of many pairs that say the same only a few are returned.
    """
    columns = np.arange(len(right))
    rows, others = [], []
    for first in range(0, len(left), together):
        block = left[first : first + together]
        row, column = np.nonzero(np.bitwise_count(block[:, None] ^ right[None, :]) <= BITS)
        if not len(row):
            continue
        # Every column is tied to its first row here, and each other row once to that first row by a column they share.
        lead = np.full(len(right), len(block), dtype=np.int64)
        np.minimum.at(lead, column, row)
        met = lead < len(block)
        rows.append(first + lead[met])
        others.append(columns[met])
        _, shared = np.unique(row * len(block) + lead[column], return_index=True)
        rows.append(first + row[shared])
        others.append(column[shared])
    empty = np.zeros(0, dtype=np.int64)
    return np.concatenate([empty, *rows]), np.concatenate([empty, *others])
