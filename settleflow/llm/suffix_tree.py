"""Longest common extensions of two places in a sequence, from a suffix tree.

The tree is built online by Ukkonen's algorithm. An Euler tour writes down the
string depth of every node it passes; the common extension of two suffixes is
the depth of their lowest common ancestor, the smallest depth in the tour
between their leaves. Questions come in bulk, so the table of minima over
powers of two is kept one level at a time.
"""

from __future__ import annotations

import numpy as np


def _grow(symbols: list[int]) -> tuple[list[int], list[int], dict[int, int], list[int]]:
    """Start and end of the label of every node's edge, children by ``node * base + symbol``, and the leaf of each suffix."""
    size, base = len(symbols), max(symbols) + 1
    start, stop, link, leaves = [0], [0], [0], []
    edges: dict[int, int] = {}
    node = edge = length = waiting = 0
    for place, symbol in enumerate(symbols):
        waiting += 1
        fresh = 0  # an inner node made in this phase that has no suffix link yet
        while waiting:
            if not length:
                edge = place
            key = node * base + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                if fresh:
                    link[fresh], fresh = node, 0
            else:
                begin = start[child]
                width = min(stop[child], place + 1) - begin
                if length >= width:
                    edge, length, node = edge + width, length - width, child
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if fresh:
                        link[fresh] = node
                    break
                middle = len(start)
                start.append(begin)
                stop.append(begin + length)
                link.append(0)
                start[child] = begin + length
                edges[key] = middle
                edges[middle * base + symbols[begin + length]] = child
                edges[middle * base + symbol] = middle + 1
                if fresh:
                    link[fresh] = middle
                fresh = middle
            leaves.append(len(start))
            start.append(place)
            stop.append(size)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = place - waiting + 1
    return start, stop, edges, leaves


def _tour(parents: np.ndarray, kids: np.ndarray) -> np.ndarray:
    """When an Euler tour enters and leaves each node, from all edges sorted by parent.

    Every step knows the one after it. Each then learns its distance to the end by doubling how far it looks.
    """
    nodes = len(kids) + 1
    enter, leave = np.arange(nodes, dtype=np.int32), np.arange(nodes, 2 * nodes, dtype=np.int32)
    after = np.concatenate([leave, leave])  # a leaf is left at once
    new = np.flatnonzero(np.diff(parents, prepend=-1))
    after[parents[new]] = enter[kids[new]]
    after[leave[kids[:-1]]] = np.where(parents[1:] == parents[:-1], enter[kids[1:]], leave[parents[:-1]])
    after[leave[kids[-1]]] = leave[parents[-1]]
    far = np.ones(2 * nodes, dtype=np.int32)
    far[leave[0]] = 0
    while (after != leave[0]).any():
        far += far[after]
        after = after[after]
    return (far[0] - 1 - far).reshape(2, nodes)


class Extensions:
    """Answers how far the suffixes of a sequence agree; its last symbol must be the smallest and occur once.

    ``rank`` orders the suffixes.
    """

    def __init__(self, symbols: list[int]):
        start, stop, edges, leaves = _grow(symbols)
        keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
        order = np.argsort(keys)
        kids = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[order]
        at = _tour(keys[order] // (max(symbols) + 1), kids)
        width = np.array(stop, dtype=np.int32) - np.array(start, dtype=np.int32)
        steps = np.zeros(2 * len(kids) + 1, dtype=np.int32)
        steps[at[0, kids] + 1], steps[at[1, kids] + 1] = width[kids], -width[kids]
        self.tour = np.cumsum(steps, dtype=np.int32)
        self.rank = at[0, leaves].astype(np.int64) + 1

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of symbols on which the suffixes agree."""
        low, high = np.sort([self.rank[left], self.rank[right]], axis=0)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        out, least = np.zeros(len(low), dtype=np.int64), self.tour
        for k in range(int(level.max(initial=-1)) + 1):
            here = np.flatnonzero(level == k)
            out[here] = np.minimum(least[low[here]], least[high[here] + 1 - (1 << k)])
            least = np.minimum(least[: -(1 << k)], least[1 << k :])
        return out
