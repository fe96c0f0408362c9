"""Ball tree for exact maximum inner product search over one shard of integer vectors.

The inner product of a query with any vector in a node is at most ``dot(query, centre) +
norm(query) * radius``. The branch-and-bound search visits nodes in descending order of this bound
and prunes those that cannot improve on a query's current kth best match. Queries traverse the tree
in batches, so scoring a leaf is a single matrix multiplication.

Vectors are integers stored as doubles. Bounds are rounded up, and scores are exact.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass, fields

import numpy as np

# Scores outside the int64 range are clamped to plus or minus this value.
MAX_SCORE = 2**63 - 1

# Sentinel (score, id) that ranks below every real match.
NO_MATCH = (-MAX_SCORE - 1, MAX_SCORE)

_FLOAT64_EXACT_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


class TopKMatches:
    """Running top ``k`` matches for each query in a batch, sorted best first.

    Each list is initialized with the query's *floor*: a (score, id) lower bound that ``k`` matches
    found elsewhere are known to reach. Only matches that outrank the floor are inserted.
    """

    def __init__(
        self, queries: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        self.queries = queries
        self.norms = _norms(queries)
        self.scores, self.ids = (
            np.repeat(floor[:, None], k, axis=1) for floor in (scores, ids)
        )
        self.compared = 0
        self._floor = scores[:, None], ids[:, None]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each match that outranks the floor."""
        is_match = (self.scores != self._floor[0]) | (self.ids != self._floor[1])
        return np.nonzero(is_match)[0], self.ids[is_match], self.scores[is_match]

    def own_scores(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the inner product of each selected query with itself."""
        query_rows = self.queries[query_idx, None]
        return np.array(
            [_inner_products(query, query).item() for query in query_rows], np.int64
        )

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the selected queries whose top k would admit the given score and id."""
        kth_score = self.scores[query_idx, -1]
        return (scores > kth_score) | (
            (scores == kth_score) & (ids < self.ids[query_idx, -1])
        )

    def offer(
        self, query_idx: np.ndarray, vectors: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the top k of the selected queries. Vectors must be sorted by ascending id."""
        queries = self.queries[query_idx, : vectors.shape[1]]
        k = self.scores.shape[1]
        scores = _inner_products(queries, vectors[:, : queries.shape[1]].astype(float))
        self.compared += scores.size
        improved = self.beaten_by(
            query_idx, scores.max(axis=1), ids[scores.argmax(axis=1)]
        )
        query_idx = query_idx[improved]
        scores = scores[improved]
        top_idx = np.argsort(~scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack(
            [self.scores[query_idx], np.take_along_axis(scores, top_idx, axis=1)]
        )
        ids = np.hstack([self.ids[query_idx], ids[top_idx]])
        best_idx = np.lexsort((ids, ~scores))[:, :k]
        self.scores[query_idx] = np.take_along_axis(scores, best_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, best_idx, axis=1)


@dataclass(frozen=True)
class BallTree:
    """Array-backed ball tree. Vectors are stored in leaf order, and each node covers a range.

    Node 0 is the root. A node's children are ``left`` and ``left + 1``; ``left`` is 0 for a leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    least_id: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
        """Build a tree from one or more vectors by repeatedly splitting between distant pivots."""
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        nodes = []
        for start, stop in ranges:
            members = order[start:stop]
            points = vectors[members]
            centre = points.mean(axis=0)
            distances, left = _norms(points - centre), 0
            if len(members) > leaf_size:
                sort_idx, split = _split_points(
                    points, points[distances.argmax()], ids[members]
                )
                order[start:stop], left = members[sort_idx], len(ranges)
                ranges += [(start, start + split), (start + split, stop)]
            else:
                order[start:stop] = members[np.argsort(ids[members])]
            nodes.append(
                (start, stop, left, centre, distances.max(), ids[members].min())
            )
        return cls(
            ids[order], _downcast_ints(vectors[order]), *map(np.array, zip(*nodes))
        )

    @classmethod
    def load(cls, data: bytes) -> BallTree:
        """Deserialize a tree that was serialized with ``bytes()``."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in fields(cls)))

    def __bytes__(self) -> bytes:
        stream = io.BytesIO()
        for field in fields(self):
            np.save(stream, getattr(self, field.name))
        return stream.getvalue()

    def bounds(
        self, node: int, top_k: TopKMatches, query_idx: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the scores within a node for each selected query."""
        queries = top_k.queries[query_idx, : self.centre.shape[1]]
        centre = self.centre[node]
        radius = self.radius[node]
        padded_radius = radius + _ROUNDING_TOLERANCE * (radius + _norms(centre))
        bound = np.floor(
            queries @ centre[: queries.shape[1]]
            + top_k.norms[query_idx] * padded_radius
        )
        fits_int64 = np.abs(bound) < 2.0**63
        return np.where(
            fits_int64, np.where(fits_int64, bound, 0).astype(np.int64), MAX_SCORE
        )

    def search(self, top_k: TopKMatches) -> None:
        """Update ``top_k`` in place with the best matches in this tree."""
        all_query_idx = np.arange(len(top_k.queries))
        visited = self._visit_likeliest_leaves(top_k)
        frontier = []

        def enqueue(node: int, query_idx: np.ndarray) -> None:
            bounds = self.bounds(node, top_k, query_idx)
            heapq.heappush(frontier, (-int(bounds.max()), node, query_idx, bounds))

        enqueue(0, all_query_idx)
        while frontier:
            _, node, query_idx, bounds = heapq.heappop(frontier)
            can_improve = top_k.beaten_by(query_idx, bounds, self.least_id[node])
            query_idx = query_idx[can_improve & (visited[query_idx] != node)]
            if len(query_idx) and self.left[node]:
                enqueue(self.left[node], query_idx)
                enqueue(self.left[node] + 1, query_idx)
            elif len(query_idx):
                self._offer(node, top_k, query_idx)

    def _visit_likeliest_leaves(self, top_k: TopKMatches) -> np.ndarray:
        """Seed each query that has no kth score by greedily following the higher bound to a leaf."""
        visited = np.full(len(top_k.queries), -1)
        queue = [(0, np.flatnonzero(top_k.scores[:, -1] == NO_MATCH[0]))]
        for node, query_idx in queue:
            if len(query_idx) and (left := self.left[node]):
                left_bound, right_bound = (
                    self.bounds(child, top_k, query_idx) for child in (left, left + 1)
                )
                queue += [
                    (left, query_idx[left_bound >= right_bound]),
                    (left + 1, query_idx[left_bound < right_bound]),
                ]
            elif len(query_idx):
                self._offer(node, top_k, query_idx)
                visited[query_idx] = node
        return visited

    def _offer(self, leaf: int, top_k: TopKMatches, query_idx: np.ndarray) -> None:
        members = slice(self.start[leaf], self.stop[leaf])
        top_k.offer(query_idx, self.vectors[members], self.ids[members])


def _split_points(
    points: np.ndarray, pivot: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the sort order along the axis from a pivot to its farthest point, and a split index.

    The split is at the widest gap that leaves at least a quarter of the points on each side, which
    keeps most clusters intact.
    """
    axis = points[_norms(points - pivot).argmax()] - pivot
    projections = points @ axis
    order = np.lexsort((ids, projections))
    quarter = len(points) // 4
    gaps = np.diff(projections[order][quarter : len(points) - quarter])
    return order, quarter + 1 + int(gaps.argmax()) if gaps.any() else len(points) // 2


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using Python ints when the norms are too large for float64."""
    if _norms(queries).max() * _norms(vectors).max() < _FLOAT64_EXACT_LIMIT:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(queries) @ to_int(vectors).T, -MAX_SCORE, MAX_SCORE).astype(
        np.int64
    )


def _downcast_ints(vectors: np.ndarray) -> np.ndarray:
    """Cast integer-valued vectors to the smallest dtype that holds them."""
    max_abs = np.abs(vectors).max(initial=0)
    safe_dtypes = (
        dtype
        for dtype in (np.int8, np.int16, np.int32)
        if max_abs <= np.iinfo(dtype).max
    )
    return vectors.astype(next(safe_dtypes, float))
