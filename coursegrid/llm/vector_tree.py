"""A tree of split points that rules out whole groups of vectors for a range of inner products.

Every node has a few split points; a vector goes to the nearest one, which leaves a multiway partition
by hyperplanes. For each pair of split points, a node knows the smallest and largest distance from the
one to the vectors of the other. A query looks for vectors whose inner product with it lies in a
window. With the lengths of the vectors, a window is a ring of distances around the query, and a
subtree is left out if the distances to the split points show that none of it can lie in the ring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

FANOUT = 8


@dataclass
class Node:
    """Split points, of which the last is the origin, and what hangs below the others."""

    centres: np.ndarray
    children: list[int] = field(default_factory=list)  # a node, or -1 - leaf
    near: np.ndarray | None = None
    far: np.ndarray | None = None


@dataclass
class VectorTree:
    nodes: list[Node]
    leaves: int
    slack: float = 0.0

    def walk(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node reached: its number, the rows there, their distances and the branch they take."""
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            found = distances(vectors[rows], self.nodes[node].centres)
            branch = found[:, :-1].argmin(axis=1)
            yield node, rows, found, branch
            for i, child in enumerate(self.nodes[node].children):
                own = rows[branch == i]
                if child >= 0 and len(own):
                    waiting.append((child, own))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector belongs to."""
        leaf = np.zeros(len(vectors), np.int64)
        for node, rows, _, branch in self.walk(vectors):
            below = np.array(self.nodes[node].children)[branch]
            leaf[rows[below < 0]] = -1 - below[below < 0]
        return leaf

    def reached(self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold a vector in one of each query's windows, with those queries.

        ``lows`` and ``highs`` have a row of windows for each query.
        """
        squares = (queries**2).sum(axis=1)
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            away = distances(queries[rows], node.centres)
            for j, child in enumerate(node.children):
                near, far = node.near[:, j], node.far[:, j]
                if near[-1] > far[-1]:  # nothing is stored there
                    continue
                least = np.maximum(np.maximum(away - far, near - away).max(axis=1) - self.slack, 0)
                most = (away + far).min(axis=1) + self.slack
                inner = squares[rows, None] + near[-1] ** 2 - 2 * highs[rows]
                outer = squares[rows, None] + (far[-1] + self.slack) ** 2 - 2 * lows[rows]
                slack = self.slack * (1 + far[-1])
                open_ = (least[:, None] ** 2 <= outer + slack) & (most[:, None] ** 2 >= inner - slack) & (lows[rows] <= highs[rows])
                own = rows[open_.any(axis=1)]
                if len(own):
                    if child >= 0:
                        waiting.append((child, own))
                    else:
                        yield -1 - child, own


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def grown(sample: np.ndarray, leaf_size: int) -> VectorTree:
    """A tree whose leaves hold about ``leaf_size`` vectors of the sample; equal vectors share a leaf."""
    tree = VectorTree([], 0)
    waiting = [(None, sample)]
    while waiting:
        above, own = waiting.pop()
        centres = _spread(own, FANOUT if len(own) > leaf_size else 1)
        if above is not None and len(centres) < 2:
            tree.nodes[above].children.append(-1 - tree.leaves)
            tree.leaves += 1
            continue
        if above is not None:
            tree.nodes[above].children.append(len(tree.nodes))
        node = Node(np.vstack([centres, np.zeros((1, sample.shape[1]))]))
        branch = distances(own, centres).argmin(axis=1)
        number = len(tree.nodes)
        tree.nodes.append(node)
        if len(centres) == 1:
            node.children.append(-1)
            tree.leaves = 1
        else:
            waiting += [(number, own[branch == i]) for i in reversed(range(len(centres)))]
    return tree


def _spread(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different vectors, each as far as possible from those before."""
    if not len(vectors):
        return vectors
    chosen = [0]
    away = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < most and away.max() > 0 and not (vectors[away.argmax()] == vectors[chosen]).all(axis=1).any():
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]
