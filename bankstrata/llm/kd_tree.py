"""KD-tree over integer vectors for exact maximum inner product search."""

from heapq import heappop, heappush
from io import BytesIO
from math import inf
from typing import NamedTuple

import numpy as np

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# A search result stored as `(-score, id)`, so that higher scores sort first.
Hit = tuple[int, int]


class KdTree(NamedTuple):
    """Array-backed KD-tree with points in leaf order and a tight bounding box per node.

    Each row of `nodes` is `(start, stop, min id, left child)`. The right child is stored directly
    after the left child. Leaves have a left child index of 0.
    """

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "KdTree":
        """Split at the widest dimension's median until leaves have at most `leaf_rows` points."""
        order = np.argsort(ids, kind="stable")
        ranges = [(0, len(ids))]
        lows, highs, nodes = [], [], []
        for start, stop in ranges:
            rows = order[start:stop]
            node_points = points[rows]
            is_leaf = stop - start <= leaf_rows
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            nodes.append((start, stop, ids[rows].min(), 0 if is_leaf else len(ranges)))
            if not is_leaf:
                split_dim = np.argmax(highs[-1] / 2 - lows[-1] / 2)
                mid = (start + stop) // 2
                order[start:stop] = rows[
                    np.argsort(node_points[:, split_dim], kind="stable")
                ]
                ranges += [(start, mid), (mid, stop)]
        return cls(ids[order], points[order], *map(np.array, (lows, highs, nodes)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = BytesIO()
        np.savez(
            buffer,
            **{
                name: _downcast_integers(array)
                for name, array in self._asdict().items()
            },
        )
        return buffer.getvalue()


class KDTreeSearcher:
    """Best-first KD-tree search for queries with component magnitudes up to `max_query_abs`.

    Uses float64 when it can represent every inner product exactly, and Python integers otherwise.
    """

    def __init__(self, tree: KdTree, max_query_abs: float):
        self._width = tree.points.shape[1]
        root_box = np.array([tree.lows[0], tree.highs[0]], np.float64)
        max_abs_score = np.abs(root_box).max(axis=0).sum() * max_query_abs
        self._kind = np.float64 if max_abs_score < 2**53 else object
        self._points = tree.points.astype(self._kind)
        self._boxes = np.hstack([tree.lows, tree.highs]).astype(self._kind)
        self._ids = tree.ids
        self._nodes = tree.nodes.tolist()
        self.leaves_scanned = 0

    def improve(
        self,
        top_hits: list[Hit],
        query: np.ndarray,
        k: int,
        skip_id: int | None,
        bar: Hit | None = None,
    ) -> list[Hit]:
        """Return the top `k` of `top_hits` and this tree's points, using `bar` as a cutoff.

        Nodes are visited in order of their bounding box's upper bound, until no remaining node can
        match the kth hit. Dimensions present only in the query or only in the points are ignored.
        """
        query = np.pad(query, (0, max(0, self._width - len(query))))[: self._width]
        query = query.astype(self._kind)
        bound_weights = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        upper_bounds = _clip_to_int64(self._boxes @ bound_weights).tolist()
        cutoff = top_hits[-1] if len(top_hits) == k else bar or (inf, inf)
        frontier = [(-upper_bounds[0], self._nodes[0][2], 0)]
        while frontier and frontier[0][:2] <= cutoff:
            start, stop, _, left = self._nodes[heappop(frontier)[2]]
            if left:
                for child in (left, left + 1):
                    heappush(
                        frontier, (-upper_bounds[child], self._nodes[child][2], child)
                    )
            elif leaf_hits := self._scan(start, stop, query, -cutoff[0]):
                top_hits = sorted(
                    top_hits
                    + [hit for hit in leaf_hits if hit <= cutoff and hit[1] != skip_id]
                )[:k]
                cutoff = top_hits[-1] if len(top_hits) == k else cutoff
        return top_hits

    def _scan(
        self, start: int, stop: int, query: np.ndarray, min_score: float
    ) -> list[Hit]:
        """Return the hits in a leaf that score at least `min_score`."""
        self.leaves_scanned += 1
        scores = _clip_to_int64(self._points[start:stop] @ query)
        rows = (scores >= min_score).nonzero()[0].tolist()
        return [(-int(scores[row]), int(self._ids[start + row])) for row in rows]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(LONG_MIN, LONG_MAX) if scores.dtype == object else scores


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    return integers.astype(
        np.min_scalar_type(min(integers.min(), -1 - integers.max(initial=0)))
    )
