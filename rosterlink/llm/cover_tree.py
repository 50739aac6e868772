"""Cover trees that find vectors by inner product, exactly.

Vectors get one more component that makes all of them equally long, so that a
larger inner product with a query is the same as a smaller distance. A node
covers its vectors by a centre and a radius. The next level covers them again
by balls of half that radius; balls of few vectors stay with the node. The
distance to a centre, give or take the radius, bounds all inner products of a
node, so a search visits nodes by their best bound and leaves out those that
can't hold a result.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Nodes are not split below so many vectors, and balls of fewer stay with their node.
LEAF, FEWEST = 32, 8
# Bounds are widened by this share of the squared lengths, far more than rounding can change them.
SLACK = 1e-9

NODE = np.dtype([("centre", "<i4"), ("radius", "<f8"), ("first", "<i4"), ("last", "<i4"), ("child", "<i4"), ("end", "<i4")])


class Tree(NamedTuple):
    """Vectors in the order of their nodes; a node has its own vectors and a range of child nodes."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray


def build(keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree of some thousand vectors, at least one."""
    lengths = (vectors**2).sum(axis=1)
    added = np.sqrt(lengths.max() - lengths)
    products = vectors @ vectors.T + np.outer(added, added)
    distance = np.sqrt(np.maximum(2 * (lengths.max() - products), 0))
    np.fill_diagonal(distance, 0)
    waiting, nodes, order, placed = [np.arange(len(keys))], [], [], 0
    for members in waiting:  # grows as nodes are split
        centre = members[0]
        radius, own, child = distance[centre, members].max(), [members], len(waiting)
        if len(members) > LEAF and radius > 0:
            own, left = [], members
            while len(left):
                near = distance[left[0], left] <= radius / 2
                (waiting if near.sum() >= FEWEST else own).append(left[near])
                left = left[~near]
        size = sum(map(len, own))
        nodes.append((centre, radius, placed, placed + size, child, len(waiting)))
        order += own
        placed += size
    order, nodes = np.concatenate(order), np.array(nodes, NODE)
    nodes["centre"] = np.argsort(order)[nodes["centre"]]
    return Tree(keys[order], labels[order], vectors[order], nodes)


class Search:
    """The best ``count`` vectors for each query, over any number of trees.

    Wanted are vectors with another key, with the query's label or with any
    other, and an inner product from ``low`` to ``high``. Larger ones come
    first, of equal ones those with the smaller key.
    """

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, count: int, same_label: bool,
                 low: np.ndarray | None = None, high: np.ndarray | None = None):
        self.keys, self.labels, self.vectors, self.same_label = keys, labels, vectors, same_label
        self.low = np.full(len(keys), -np.inf) if low is None else low
        self.high = np.full(len(keys), np.inf) if high is None else high
        self.scores = np.full((len(keys), count), -np.inf)
        self.found = np.zeros((len(keys), count), np.int64)
        self.lengths = (vectors**2).sum(axis=1)[:, None]

    def run(self, trees: list[Tree]) -> None:
        """Look through the trees' nodes, those with the best bound first."""
        heap: list[tuple[float, int, int, np.ndarray]] = []
        longest = [(tree.vectors**2).sum(axis=1).max() for tree in trees]

        def push(number: int, child: int, end: int) -> None:
            """Queue the nodes that may hold results."""
            most = self._bounds(trees[number], child, end, longest[number])
            for i in np.flatnonzero(np.isfinite(most).any(axis=0)):
                heappush(heap, (-most[:, i].max(), number, child + int(i), most[:, i].copy()))

        for number in range(len(trees)):
            push(number, 0, 1)
        while heap:
            _, number, node, bound = heappop(heap)
            active = np.flatnonzero(np.isfinite(bound) & (bound >= self.scores[:, -1]))
            if len(active):
                tree = trees[number]
                _, _, first, last, child, end = tree.nodes[node].item()
                if first < last:
                    self._verify(active, tree.keys[first:last], tree.labels[first:last], tree.vectors[first:last])
                if child < end:
                    push(number, child, end)

    def _bounds(self, tree: Tree, child: int, end: int, longest: float) -> np.ndarray:
        """The most that each query's inner products with each node can be; less than all if it can't hold a result."""
        nodes = tree.nodes[child:end]
        total = self.lengths + longest
        distance = np.sqrt(np.maximum(total - 2 * self.vectors @ tree.vectors[nodes["centre"]].T, 0))
        most = (total - np.maximum(distance - nodes["radius"], 0)**2) / 2 + SLACK * total
        least = (total - (distance + nodes["radius"])**2) / 2 - SLACK * total
        possible = (most >= self.low[:, None]) & (least <= self.high[:, None]) & (most >= self.scores[:, -1:])
        return np.where(possible, most, -np.inf)

    def _verify(self, queries: np.ndarray, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score vectors exactly and keep the best."""
        scores = self.vectors[queries] @ vectors.T
        wanted = ((labels == self.labels[queries, None]) == self.same_label) & (keys != self.keys[queries, None])
        wanted &= (scores >= self.low[queries, None]) & (scores <= self.high[queries, None])
        count = self.scores.shape[1]
        enough = self.scores[queries, -1]
        if len(keys) > count:
            best = np.partition(np.where(wanted, scores, -np.inf), -count, axis=1)[:, -count]
            enough = np.maximum(enough, best)
        row, column = np.nonzero(wanted & (scores >= enough[:, None]))
        touched = np.unique(row)
        if not len(touched):
            return
        query = np.concatenate([np.repeat(touched, count), row])
        score = np.concatenate([self.scores[queries[touched]].ravel(), scores[row, column]])
        key = np.concatenate([self.found[queries[touched]].ravel(), keys[column]])
        order = np.lexsort((key, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = order[rank < count], query[rank < count], rank[rank < count]
        self.scores[queries[query], rank], self.found[queries[query], rank] = score[order], key[order]
