"""A multiway tree over vectors that rules out whole subtrees by stored distance ranges (a GNAT).

Every node has a few split points, and a vector goes to the child of the nearest one. For each split point
and each child the node stores the range of distances between them. When a search wants vectors at a distance from
``near`` to ``far`` of a query, the triangle inequality tells from these ranges which children can't hold any.

Searches by inner product become searches by distance when all vectors get one more component that makes
them equally long: then distance² = query² + length² - 2 * product.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Children of a node.
FANOUT = 16


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of each row of ``a`` to each row of ``b``."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def lengthen(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with one more component, so that each has the given length."""
    rest = np.maximum(length * length - (vectors.astype(float) ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


@dataclass
class Node:
    points: np.ndarray
    children: list[Node | int]  # a number is a leaf
    number: int
    low: np.ndarray = field(init=False)  # [i, j]: the least distance of point i to a vector below child j
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        self.low = np.full((len(self.points),) * 2, np.inf)
        self.high = np.full((len(self.points),) * 2, -np.inf)


@dataclass
class DistanceTree:
    """The tree; without a root, all vectors are in leaf 0. ``rows`` counts the vectors of each leaf."""

    root: Node | None
    nodes: list[Node]
    rows: np.ndarray
    length: float

    @classmethod
    def build(cls, sample: np.ndarray, length: float, total: int, leaf_rows: int) -> DistanceTree:
        """Split points from ``sample`` (lengthened vectors), for leaves of about ``leaf_rows`` of ``total`` vectors."""
        tree = cls(None, [], np.zeros(1, np.int64), length)
        leaves = 0

        def grow(rows: np.ndarray) -> Node | int:
            nonlocal leaves
            if len(rows) * total > leaf_rows * len(sample) and len(rows) > FANOUT:
                points = _spread_points(rows)
                if len(points) > 1:
                    nearest = distances(rows, points).argmin(axis=1)
                    node = Node(points, [], len(tree.nodes))
                    tree.nodes.append(node)
                    node.children = [grow(rows[nearest == child]) for child in range(len(points))]
                    return node
            leaves += 1
            return leaves - 1

        root = grow(sample)
        tree.root, tree.rows = (root if isinstance(root, Node) else None), np.zeros(leaves, np.int64)
        return tree

    def place(self, vectors: np.ndarray, measure: bool = False) -> np.ndarray:
        """The leaf of each vector. With ``measure``, the nodes' distance ranges take the vectors in."""
        leaves = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))] if self.root else []
        while todo:
            node, rows = todo.pop()
            apart = distances(vectors[rows], node.points)
            nearest = apart.argmin(axis=1)
            for child in np.unique(nearest):
                below = nearest == child
                if measure:
                    np.minimum(node.low[:, child], apart[below].min(axis=0), out=node.low[:, child])
                    np.maximum(node.high[:, child], apart[below].max(axis=0), out=node.high[:, child])
                if isinstance(node.children[child], Node):
                    todo.append((node.children[child], rows[below]))
                else:
                    leaves[rows[below]] = node.children[child]
        return leaves

    def reach(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each query and leaf, whether the leaf may hold vectors whose product with the query is from ``least`` to ``most``."""
        squares = (queries * queries).sum(axis=1) + self.length**2
        slack = 1e-6 * (self.length + 1)  # for rounding
        near = np.sqrt(np.maximum(squares - 2 * most, 0)) - slack
        far = np.sqrt(np.maximum(squares - 2 * least, 0)) + slack
        longer = np.column_stack([queries, np.zeros(len(queries))])
        reached = np.zeros((len(queries), len(self.rows)), bool)
        todo = [(self.root or 0, np.flatnonzero(near <= far))]
        while todo:
            node, rows = todo.pop()
            if not isinstance(node, Node):
                reached[rows, node] = True
                continue
            apart = distances(longer[rows], node.points)[:, :, None]
            closest = np.maximum(apart - node.high, node.low - apart).max(axis=1)
            farthest = (apart + node.high).min(axis=1)
            possible = (closest <= far[rows, None]) & (farthest >= near[rows, None])
            todo += [(child, rows[possible[:, i]]) for i, child in enumerate(node.children) if possible[:, i].any()]
        return reached


def _spread_points(rows: np.ndarray) -> np.ndarray:
    """Up to ``FANOUT`` different rows, each the farthest from those before it."""
    chosen = [0]
    apart = distances(rows, rows[:1])[:, 0]
    while len(chosen) < FANOUT and apart.max() > 1e-3:
        chosen.append(int(apart.argmax()))
        np.minimum(apart, distances(rows, rows[chosen[-1:]])[:, 0], out=apart)
    return rows[chosen]
